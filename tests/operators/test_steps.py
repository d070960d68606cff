from functools import partial

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tallyard.operators.steps import chain, step
from tests.support import make_df, collect_rows


def label(df, into, text="own default"):
    return df.withColumn(into, lit(text))


def test_override_applies_only_to_its_own_step(spark):
    steps = chain(
        step(label, into="a"),
        step(label, into="b", text="override"),
        partial(label, into="c", text="bound"),
        chain(step(label, into="d")),
        lambda df: df.drop("id"),
        text="shared",
    )
    assert collect_rows(spark.range(1).transform(steps)) == [
        ("shared", "override", "bound", "shared")
    ]


def test_scalar_step_preserves_bigint_precision_and_nulls(spark):
    df = make_df(spark, "n BIGINT", [(2**62 + 1,), (None,)])
    steps = chain(
        step(lambda n: n and n + 1, "scalar", "bigint", into="next"), column="n"
    )
    assert collect_rows(df.transform(steps)) == [(None, None), (2**62 + 1, 2**62 + 2)]


def test_scalar_step_returns_declared_type(spark):
    to_map = step(
        lambda n: {str(n): n}, "scalar", "map<string,int>", column="id", into="tally"
    )
    assert [
        row["tally"]
        for row in spark.range(2, numPartitions=1).transform(to_map).collect()
    ] == [{"0": 0}, {"1": 1}]


def test_rows_step_can_emit_any_number_of_rows(spark):
    expand_rows = step(
        lambda row: ({"n": n} for n in range(row["id"] * 15_000)), "rows", "n INT"
    )
    assert spark.range(3).transform(expand_rows).count() == 45_000


@pytest.mark.parametrize("in_pieces", [False, True])
def test_grouped_step_receives_rows_in_sort_order(spark, many_tasks, in_pieces):
    def concatenate(group):
        return {"text": "".join(row["text"] for row in group)}

    data = [(None if n % 10 else "rare", n, f"{n},") for n in range(500)]
    concat_step = step(
        concatenate, "grouped", "text STRING", keys=["k"], order_by=["n"]
    )
    result = concat_step(
        make_df(spark, "k STRING, n INT, text STRING", data[::-1]),
        merge=concatenate if in_pieces else None,
    )
    assert collect_rows(result) == [
        (key, "".join(text for k, _, text in data if k == key))
        for key in (None, "rare")
    ]


@pytest.mark.parametrize(
    ("kind", "schema"), [("scalar", "int"), ("rows", "n INT"), ("grouped", "n INT")]
)
def test_error_in_user_code_fails_job(spark, kind, schema):
    failing_chain = chain(
        step(lambda _: 1 // 0, kind, schema), column="id", into="n", keys=["id"]
    )
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        spark.range(1, numPartitions=1).transform(failing_chain).collect()


def test_step_rejects_unknown_kind_or_missing_schema():
    with pytest.raises(ValueError, match="kind"):
        step(len, "window")
    with pytest.raises(ValueError, match="schema"):
        step(len, "scalar")
