"""Helpers for building test data and comparing results."""

import hashlib
import io
import math
import os
import warnings
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.sources.tables import SCHEMAS, table_path


def feb(day, hour=0, minute=0, second=0):
    """Return a datetime in February 2025. Out-of-range values roll over."""
    return datetime(2025, 2, 1) + timedelta(
        days=day - 1, hours=hour, minutes=minute, seconds=second
    )


def arrow_table(schema, data):
    """Build an Arrow table from tuples or dicts. Fields missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in data
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(spark, schema, data):
    return spark.createDataFrame(arrow_table(schema, data), StructType.fromDDL(schema))


def append_to_tables(tables_dir, **rows_by_table):
    """Append one Parquet file to each named table, with a later modification time than its existing files."""
    for name, data in rows_by_table.items():
        folder = Path(table_path(tables_dir, name))
        folder.mkdir(parents=True, exist_ok=True)
        file_number = len(list(folder.iterdir())) + 1
        pq.write_table(
            arrow_table(SCHEMAS[name], data), folder / f"{file_number}.parquet"
        )
        os.utime(folder / f"{file_number}.parquet", (file_number, file_number))


def read_source_rows(tables_dir, name):
    """Read a table's rows as dicts without using Spark."""
    return pq.read_table(table_path(tables_dir, name)).to_pylist()


def _to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)], repr(row)


def collect_rows(df, *columns):
    """Collect rows as tuples, sorted with nulls first."""
    rows = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_parquet_rows(spark, path, *columns):
    return collect_rows(spark.read.parquet(path), *columns)


def read_text_lines(path):
    return sorted(
        line
        for part_file in Path(path).rglob("part-*")
        for line in part_file.read_text().splitlines()
    )


def list_data_files(path):
    """Return the relative paths of data files under `path`. The names change whenever Spark rewrites them."""
    return {
        str(part_file.relative_to(path)) for part_file in Path(path).rglob("part-*")
    }


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(df, expected):
    """Assert that `df` contains exactly the expected rows, including duplicates, in any order."""
    actual = sorted(_to_tuples(df.toArrow()), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(sql, tables_dir):
    """Run a DuckDB query against the tables in `tables_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table / "*.parquet" if table.is_dir() else table)
            ).create_view(table.stem)
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql, tables_dir):
    return _to_tuples(run_sql(sql, tables_dir))


def assert_matches_sql(df, sql, tables_dir):
    expected = run_sql(sql, tables_dir)
    assert expected.num_rows > 0
    assert df.columns == expected.column_names
    assert_same_rows(df, _to_tuples(expected))


def assert_near_quantile(estimate, sorted_values, q):
    """Assert that `estimate` is in `sorted_values`, ranked within half a percentile of quantile `q`."""
    low = math.floor((q - 0.005) * len(sorted_values))
    high = math.ceil((q + 0.005) * len(sorted_values))
    assert estimate in sorted_values[max(low - 1, 0) : high]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def sha256(content):
    return None if content is None else hashlib.sha256(content).hexdigest()


def make_zip(*members, method=zipfile.ZIP_STORED):
    """Build ZIP archive bytes from `(name, content)` pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def extract_safe_members(content):
    """Extract members with `zipfile`, skipping directories and unsafe paths. Return None for an invalid archive."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            members = {
                entry.filename: archive.read(entry) for entry in archive.infolist()
            }
    except zipfile.BadZipFile:
        return None
    return {
        name: data
        for name, data in members.items()
        if name == name.strip("/") and "/../" not in f"/{name}/"
    }


def format_log_record(message, level="INFO", timestamp=feb(1)):
    """Format a log record as a plain-text line."""
    return f"[{timestamp:%Y-%m-%d %H:%M:%S},000] {{job.py:7}} {level} - {message}"


def make_log_line(
    job_id,
    line_no,
    text,
    shipped_at=feb(1),
    env_id=1,
    path="w/t/2025-02-01T00:00:00+00:00/1.log",
):
    return (job_id, env_id, path, line_no, text, shipped_at)


def make_attempt(job_id, task_name="load", run_state="success", **fields):
    defaults = {"workflow_id": 1, "env_id": 1, "run_ts": feb(1), "attempt": 1}
    return {
        "job_id": job_id,
        "task_name": task_name,
        "run_state": run_state,
        **defaults,
        **fields,
    }


def make_payload_row(
    payload_id, text, event_ts=feb(1), received_at=None, workflow_id=1
):
    return (payload_id, workflow_id, event_ts, received_at or event_ts or feb(1), text)
