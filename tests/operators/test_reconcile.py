import pytest
from pyspark.errors import PySparkException

from tallyard.operators.reconcile import (
    audit_versions,
    compute_mirror_changes,
    upsert,
    resolve_layers,
)
from tests.support import make_df, collect_rows

FILES_SCHEMA = "path STRING, time INT, size INT, body STRING"


def test_mirroring_syncs_target_with_source_and_is_idempotent(spark):
    source = [
        ("new", 1, 1, "s"),
        ("older", 1, 1, "s"),
        ("nulls", None, 1, "s"),
        ("moved", None, 1, "s"),
    ] * 2
    target = [
        ("extra", 1, 1, "t"),
        ("older", 2, 1, "t"),
        ("nulls", None, 1, "t"),
        ("moved", 1, None, "t"),
    ]
    source = make_df(spark, FILES_SCHEMA, source)
    target = make_df(spark, FILES_SCHEMA, target)
    changes_df = compute_mirror_changes(source, target, ["path"], ["time", "size"])
    assert collect_rows(changes_df, "path", "action", "body") == [
        ("extra", "delete", None),
        ("moved", "update", "s"),
        ("new", "insert", "s"),
        ("nulls", "keep", "t"),
        ("older", "update", "s"),
    ]
    rerun_df = compute_mirror_changes(
        source,
        changes_df.filter("action != 'delete'").drop("action"),
        ["path"],
        ["time", "size"],
    )
    assert set(collect_rows(rerun_df, "action")) == {("keep",)}


def test_upsert_replaces_entire_rows_and_never_deletes(spark):
    base_df = make_df(spark, FILES_SCHEMA, [("a", 1, 1, "old"), ("b", 1, 1, "old")])
    incoming_df = make_df(
        spark, FILES_SCHEMA, [("b", None, None, None), ("c", 0, 0, "new")]
    )
    actual = collect_rows(
        upsert(base_df, incoming_df, ["path"]), "path", "body", "action"
    )
    assert actual == [
        ("a", "old", "keep"),
        ("b", None, "update"),
        ("c", "new", "insert"),
    ]


@pytest.mark.parametrize(
    "listing", [[(None, 1, 1, "")], [("a", None, 1, ""), ("a", 1, None, "")]]
)
def test_upsert_rejects_null_and_conflicting_keys(spark, listing):
    with pytest.raises(PySparkException, match="Null or conflicting key in the source"):
        upsert(
            make_df(spark, FILES_SCHEMA, []),
            make_df(spark, FILES_SCHEMA, listing),
            ["path"],
        ).select("path").collect()


def test_versions_are_compared_as_strings(spark):
    expected_df = make_df(
        spark, "name STRING, expected STRING", [(name, "1.2") for name in "abcd"]
    )
    observed_df = make_df(
        spark,
        "name STRING, actual STRING",
        [("a", "1.2"), ("b", "1.2.0"), ("c", None), ("e", "9")],
    )
    statuses = collect_rows(
        audit_versions(expected_df, observed_df, ["name"]), "name", "status"
    )
    assert statuses == [
        ("a", "ok"),
        ("b", "mismatch"),
        ("c", "missing"),
        ("d", "missing"),
    ]


@pytest.mark.parametrize(
    ("empty_is_unset", "winner"), [(True, ("low", "later")), (False, ("high", ""))]
)
def test_resolves_to_highest_precedence_layer_with_a_value(
    spark, empty_is_unset, winner
):
    assignments = [
        ("low", 1, "earlier"),
        ("low", 2, "later"),
        ("high", 3, ""),
        ("high", 4, None),
        ("other", 5, "x"),
    ]
    df = make_df(spark, "layer STRING, n INT, v STRING", assignments).selectExpr(
        "*", "1 AS k"
    )
    assert collect_rows(
        resolve_layers(df, ["k"], "v", ["high", "low"], ["n"], empty_is_unset),
        "layer",
        "v",
    ) == [winner]
