"""Test that streaming jobs produce the same result regardless of batching, duplicate input or restarts."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyard import streaming
from tallyard.plans.orders.sql import ORDER_TABLE_DAILY_REPORT_SQL, PAYLOAD_VIEWS
from tallyard.sources.tables import stream_table
from tallyard.streaming import sql
from tallyard.streaming.environments import archive_quarantine_table
from tallyard.streaming.logs import ingested_lines_table
from tallyard.streaming.orders import payload_quarantine_table
from tallyard.streaming.runner import run_stream
from tallyard.streaming.windows import windowed_daily_totals
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_attempt,
    append_to_tables,
    feb,
    make_log_line,
    format_log_record,
    collect_rows,
    extract_safe_members,
    sha256,
    read_source_rows,
    read_parquet_rows,
    read_text_lines,
)


def make_ordered_batches(data, time_col):
    sorted_rows = sorted(data, key=lambda row: row[time_col] or datetime.min)
    batch_size = len(sorted_rows) // 3
    return (
        sorted_rows[:batch_size],
        sorted_rows[batch_size:-batch_size],
        sorted_rows[-batch_size:],
    )


def make_shuffled_batches(data):
    """Split rows into three shuffled batches, with some rows from the first duplicated in the last."""
    shuffled_rows = random.Random(9).sample(data, len(data))
    return (
        shuffled_rows[0::3],
        shuffled_rows[1::3],
        shuffled_rows[2::3] + shuffled_rows[0::6],
    )


@pytest.fixture
def interrupted(spark, tables, out, monkeypatch):
    """Run a job over three input batches, failing after the second is written but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return original_foreach_batch(writer, write_then_fail)

    def run(job, **batches_by_table):
        for batch_index in range(3):
            append_to_tables(
                tables,
                **{
                    name: batches[batch_index]
                    for name, batches in batches_by_table.items()
                },
            )
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(
                        DataStreamWriter, "foreachBatch", failing_foreach_batch
                    )
                    job(spark, tables, out)
            else:
                result = job(spark, tables, out)
        return result

    return run


@pytest.fixture(scope="module")
def payloads(sample_tables):
    return read_source_rows(sample_tables, "order_payloads")


def test_report_lines_are_written_exactly_once(
    spark, interrupted, payloads, tables, out
):
    result = interrupted(
        streaming.stream_order_reports, order_payloads=make_shuffled_batches(payloads)
    )
    assert_matches_sql(result, sql.REPORT_LINES_SQL, tables)
    assert [(line,) for line in read_text_lines(f"{out}/report")] == collect_rows(
        result, "report"
    )
    processed_ids = collect_rows(result, "payload_id") + read_parquet_rows(
        spark, f"{out}/quarantine", "payload_id"
    )
    assert sorted(processed_ids) == sorted({(row["payload_id"],) for row in payloads})


def test_each_payload_is_aggregated_marked_late_or_quarantined(
    spark, interrupted, payloads, tables, out
):
    result = interrupted(
        streaming.stream_daily_totals, order_payloads=make_shuffled_batches(payloads)
    )
    assert_matches_sql(result, sql.TIMELY_DAILY_TOTALS_SQL, tables)
    n_late, n_rejected = (
        len(read_parquet_rows(spark, f"{out}/{folder}"))
        for folder in ("late", "quarantine")
    )
    assert n_late and n_rejected
    assert set(read_parquet_rows(spark, f"{out}/late", *payloads[0])) <= {
        tuple(row.values()) for row in payloads
    }
    n_aggregated = sum(n for (n,) in collect_rows(result, "n_payloads"))
    assert n_aggregated + n_late + n_rejected == len(
        {row["payload_id"] for row in payloads}
    )


def test_ledger_is_independent_of_arrival_order(
    spark, interrupted, payloads, tables, out
):
    result = interrupted(
        streaming.stream_order_ledger, order_payloads=make_shuffled_batches(payloads)
    )
    assert_matches_sql(result, sql.CURRENT_LEDGER_SQL, tables)
    invalid_payloads_sql = f"{PAYLOAD_VIEWS} SELECT payload_id FROM payloads ANTI JOIN dated USING (payload_id)"
    assert_matches_sql(
        payload_quarantine_table(spark, out).read().select("payload_id"),
        invalid_payloads_sql,
        tables,
    )


def test_log_lines_are_stored_and_counted_exactly_once(
    spark, interrupted, sample_tables, tables, out
):
    lines = read_source_rows(sample_tables, "task_logs")
    result = interrupted(
        streaming.stream_log_ingest, task_logs=make_shuffled_batches(lines)
    )
    assert_matches_sql(result, sql.HOURLY_LINE_COUNTS_SQL, tables)
    columns = ["job_id", "line_no", "line_text"]
    assert_same_rows(
        ingested_lines_table(spark, out).read().select(columns),
        {tuple(map(row.get, columns)) for row in lines},
    )


@pytest.mark.parametrize("ahead", ["task_runs", "task_logs"])
def test_failure_alerts_join_error_logs_when_either_stream_is_ahead(
    interrupted, sample_tables, tables, ahead
):
    time_cols = {"task_runs": "ended_at", "task_logs": "shipped_at"}
    batches_by_table = {
        name: make_ordered_batches(read_source_rows(sample_tables, name), time_col)
        for name, time_col in time_cols.items()
    }
    first, second, third = batches_by_table[ahead]
    batches_by_table[ahead] = (first + second, third, [])
    assert_matches_sql(
        interrupted(streaming.stream_failure_alerts, **batches_by_table),
        sql.FAILURE_ALERTS_SQL,
        tables,
    )


def test_failure_alert_window_bounds_are_inclusive(spark, tables):
    offsets = [-600.000001, 600, -600, 600.000001]
    append_to_tables(
        tables,
        task_runs=[
            make_attempt(job_id, run_state="failed", ended_at=feb(2))
            for job_id in (1, 2)
        ],
        task_logs=[
            make_log_line(1, n, format_log_record(f"e{n}", "ERROR"), feb(2, second=s))
            for n, s in enumerate(offsets)
        ]
        * 2,
    )
    alerts_df = streaming.stream_failure_alerts(spark, tables)
    assert collect_rows(alerts_df, "job_id", "n_errors", "first_error") == [
        (1, 2, "e1"),
        (2, 0, None),
    ]


def test_heartbeat_timeouts_are_detected_across_restarts(
    interrupted, sample_tables, tables
):
    batches = make_ordered_batches(
        read_source_rows(sample_tables, "heartbeats"), "received_at"
    )
    assert_matches_sql(
        interrupted(streaming.stream_silent_jobs, heartbeats=batches),
        sql.HEARTBEAT_ALERTS_SQL,
        tables,
    )


@pytest.mark.parametrize(
    ("job", "statement", "names", "rows_per_step"),
    [
        (streaming.stream_silent_jobs, sql.HEARTBEAT_ALERTS_SQL, ["heartbeats"], 5000),
        (
            streaming.stream_failure_alerts,
            sql.FAILURE_ALERTS_SQL,
            ["task_runs", "task_logs"],
            400,
        ),
    ],
    ids=["silences", "failures"],
)
def test_unordered_backlog_is_processed_in_steps_with_state_eviction(
    spark, sample_tables, tables, monkeypatch, job, statement, names, rows_per_step
):
    step_metrics = []
    original_stop = StreamingQuery.stop

    def record_metrics_and_stop(query):
        step_metrics.append(
            [
                progress.stateOperators
                for progress in query.recentProgress
                if progress.stateOperators
            ]
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_metrics_and_stop)
    for name in names:
        for batch_index in range(3):
            append_to_tables(
                tables, **{name: read_source_rows(sample_tables, name)[batch_index::3]}
            )
    assert_matches_sql(
        job(spark, tables, rows_per_step=rows_per_step), statement, tables
    )

    state_row_counts = [
        [sum(operator.numRowsTotal for operator in batch) for batch in step]
        for step in step_metrics
        if step
    ]
    assert len(state_row_counts) >= 3
    assert all(step[-1] < step[0] / 2 for step in state_row_counts[:-1])
    assert any("rocksdb" in metric for metric in step_metrics[0][0][0].customMetrics)


def test_late_future_and_post_completion_heartbeats_raise_no_false_alerts(
    spark, tables, out
):
    def make_heartbeat(job_id, sent, received=None, state="running"):
        return (
            job_id,
            1,
            "task",
            state,
            feb(1, second=sent),
            feb(1, second=received or sent),
        )

    # Job 1 has a gap filled by a late heartbeat. Job 2 times out twice. Job 3 sends a heartbeat long after
    # finishing. Job 4's clock is two hours ahead, and job 5's heartbeat just exceeds the allowed lateness.
    append_to_tables(
        tables,
        heartbeats=[
            make_heartbeat(1, 0),
            make_heartbeat(2, 0),
            make_heartbeat(3, 0, state="failed"),
            make_heartbeat(4, 7200, received=1),
        ],
    )
    append_to_tables(
        tables,
        heartbeats=[
            make_heartbeat(2, 300.000001),
            make_heartbeat(1, 600, received=900, state="success"),
        ],
    )
    append_to_tables(tables, heartbeats=[])
    append_to_tables(
        tables,
        heartbeats=[
            make_heartbeat(1, 300, received=900),
            make_heartbeat(5, 300, received=900.000001),
        ],
    )
    append_to_tables(
        tables, heartbeats=[make_heartbeat(3, 4000), make_heartbeat(6, 7000)]
    )
    live_alerts_df = streaming.stream_silent_jobs(
        spark, tables, out, end=None, rows_per_step=1
    )
    expected_timeouts = [(2, feb(1)), (2, feb(1, second=300.000001))]
    assert collect_rows(live_alerts_df, "job_id", "last_seen") == expected_timeouts
    final_alerts_df = streaming.stream_silent_jobs(
        spark, tables, out, end=feb(1, second=7500)
    )
    assert collect_rows(final_alerts_df, "job_id", "last_seen") == [
        *expected_timeouts,
        (6, feb(1, second=7000)),
    ]


def test_plugin_install_uses_latest_upload_regardless_of_arrival_order(
    spark, interrupted, sample_tables, out
):
    archives = read_source_rows(sample_tables, "plugin_archives")
    installed_files, unreadable_ids = {}, []
    for archive in sorted(
        archives, key=lambda row: (row["uploaded_at"], row["archive_id"])
    ):
        members = extract_safe_members(archive["archive_bytes"])
        if members is None:
            unreadable_ids.append((archive["archive_id"],))
        for name, content in (members or {}).items():
            installed_files[archive["env_id"], name] = (
                archive["archive_id"],
                len(content),
                sha256(content),
            )
    result = interrupted(
        streaming.stream_plugin_install, plugin_archives=make_shuffled_batches(archives)
    )
    assert_same_rows(
        result, [(*key, *metadata) for key, metadata in installed_files.items()]
    )
    quarantined_df = (
        archive_quarantine_table(spark, out).read().filter("reason = 'unreadable'")
    )
    assert collect_rows(quarantined_df, "archive_id") == sorted(unreadable_ids)


def test_version_drift_is_raised_and_cleared_by_latest_report(
    interrupted, sample_tables, tables
):
    append_to_tables(
        tables,
        **{
            name: read_source_rows(sample_tables, name)
            for name in ("environments", "version_pins")
        },
    )
    batches = make_shuffled_batches(read_source_rows(sample_tables, "package_reports"))
    result = interrupted(streaming.stream_version_drift, package_reports=batches)
    assert_matches_sql(result, sql.VERSION_DRIFT_SQL, tables)


def test_order_totals_match_batch_report_regardless_of_arrival_order(
    interrupted, sample_tables, tables
):
    orders = read_source_rows(sample_tables, "orders")
    totals_df = interrupted(
        streaming.stream_order_table_totals,
        orders=[orders[batch_index::3] for batch_index in range(3)],
    )
    assert_matches_sql(
        totals_df,
        f"SELECT {', '.join(totals_df.columns)} FROM ({ORDER_TABLE_DAILY_REPORT_SQL})",
        tables,
    )


def test_daily_window_accepts_late_orders_until_watermark_passes(
    spark, tables, out, caplog
):
    for orders in (
        [(1, 1.0, feb(1)), (2, 2.0, feb(3))],
        [(3, 4.0, feb(1)), (4, 8.0, feb(9))],
        [],
        [(5, 16.0, feb(1))],
    ):
        append_to_tables(tables, orders=orders)
    daily_totals_df = windowed_daily_totals(
        stream_table(spark, tables, "orders", 1),
        "o_orderdate",
        "o_totalprice",
        "2 days",
    )
    totals = {}
    run_stream(
        daily_totals_df,
        out,
        lambda batch_df, _: totals.update(
            {row[0]: row for row in collect_rows(batch_df)}
        ),
        output_mode="update",
    )
    assert sorted(totals.values()) == [
        (feb(1).date(), 2, 5),
        (feb(3).date(), 1, 2),
        (feb(9).date(), 1, 8),
    ]
    assert "1 rows arrived behind the watermark" in caplog.text
