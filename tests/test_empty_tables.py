"""Test that jobs handle empty input tables."""

import pytest

from tallyard.cli import TABLE_JOBS
from tallyard.sources.tables import SCHEMAS
from tests.support import append_to_tables

SINGLE_ROW_OUTPUTS = {"grand_order_total", "latest_day_order_run"}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("empty"))
    append_to_tables(tables_dir, **{name: [] for name in SCHEMAS})
    return tables_dir


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_empty_input_returns_expected_row_count(
    spark, side_by_side, empty_tables, name
):
    result = side_by_side(lambda name: TABLE_JOBS[name](spark, empty_tables).collect())
    assert len(result) == (1 if name in SINGLE_ROW_OUTPUTS else 0)
