from tallyard.plans import custom
from tallyard.plans.custom.sql import SMOOTHED_DURATIONS_SQL
from tallyard.plans.custom.user_steps import ARRIVAL_COUNTS
from tallyard.sources.tables import stream_table
from tests.support import (
    assert_matches_sql,
    make_attempt,
    append_to_tables,
    feb,
    make_payload_row,
    collect_rows,
)


def test_portable_paths_normalize_case_and_unicode(spark, tables):
    paths = [
        "Größe/É .PY",
        "GRO\N{COMBINING DIAERESIS}SSE/e\N{COMBINING ACUTE ACCENT} .py",
    ] * 2
    append_to_tables(
        tables,
        stored_files=[
            {"env_id": 1, "side": "local", "file_path": path} for path in paths
        ],
    )
    result = custom.custom_scalar_step(spark, tables)
    assert collect_rows(result) == [
        (1, "local", path, "grösse/é .py") for path in sorted(paths)
    ]


def test_smoothing_one_group_across_partitions_matches_sql(spark, tables, many_tasks):
    attempts = [
        make_attempt(
            n, started_at=feb(1, n // 2), ended_at=feb(1, n // 2, second=n * 37 % 101)
        )
        for n in range(40)
    ]
    append_to_tables(tables, task_runs=attempts)
    assert_matches_sql(
        custom.custom_grouped_step(spark, tables), SMOOTHED_DURATIONS_SQL, tables
    )


def test_chain_returns_same_results_in_batch_and_streaming(spark, tables, out):
    append_to_tables(
        tables,
        order_payloads=[
            make_payload_row(1, "", feb(1, 5), feb(2)),
            make_payload_row(2, "", None),
        ],
    )
    append_to_tables(
        tables,
        order_payloads=[
            make_payload_row(1, "", feb(1, 5), feb(2)),
            make_payload_row(3, "", feb(1, 4), feb(2)),
        ],
    )
    counts_df = stream_table(
        spark, tables, "order_payloads", files_per_batch=1
    ).transform(ARRIVAL_COUNTS)
    writer = (
        counts_df.writeStream.format("memory")
        .queryName("arrivals")
        .outputMode("complete")
    )
    writer.trigger(availableNow=True).start(checkpointLocation=out).awaitTermination()
    expected = [
        (None, feb(1).date(), 1, None),
        (feb(1).date(), feb(2).date(), 2, feb(1, 5)),
    ]
    assert (
        collect_rows(spark.table("arrivals"))
        == collect_rows(custom.step_chain_defaults(spark, tables))
        == expected
    )
