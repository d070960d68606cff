"""Tests for the order jobs' persisted output and rerun behavior. The invalid payloads are synthetic."""

import math
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tallyard.plans import orders
from tallyard.plans.orders.sql import ORDER_LINES_SQL, ORDER_TOTAL_TRENDS_SQL
from tallyard.plans.orders.trends import distinct_orders_by_period
from tallyard.sources.snapshots import Snapshots
from tests.support import (
    assert_near_quantile,
    make_attempt,
    list_data_files,
    append_to_tables,
    feb,
    make_payload_row,
    collect_rows,
    sql_rows,
    read_parquet_rows,
    read_text_lines,
)


def day(day_of_month):
    return date(2025, 2, day_of_month)


def expected_reports(*totals):
    return sorted(f"Total order value is: {total}" for total in totals)


@pytest.fixture(scope="module")
def dated_orders(sample_tables):
    lines = sql_rows(ORDER_LINES_SQL, sample_tables)
    return [
        (event_ts.date(), (workflow_id, order_id), amount)
        for _, _, workflow_id, event_ts, order_id, amount in lines
        if event_ts
    ]


def test_total_report_quarantines_or_fails_on_invalid_payloads(spark, tables, out):
    append_to_tables(
        tables,
        order_payloads=[
            make_payload_row(1, '{"a": 1.5, "b": 2}'),
            make_payload_row(2, '{"a":'),
            make_payload_row(3, None),
        ]
        * 2,
    )
    for _ in range(2):
        assert collect_rows(orders.order_total_report(spark, tables, out)) == [
            (1, 2, 3.5, *expected_reports("3.50"))
        ]
    with pytest.raises(PySparkException, match="Invalid payload"):
        orders.order_total_report(spark, tables, out, on_error="fail")
    assert read_text_lines(f"{out}/report") == expected_reports("3.50")
    assert read_parquet_rows(spark, f"{out}/quarantine") == [
        (2, "malformed", '{"a":'),
        (3, "absent", None),
    ]


def test_daily_report_rerun_overwrites_only_target_partition(spark, tables, out):
    initial_payloads = [
        make_payload_row(1, "{}"),
        make_payload_row(2, '{"a": 1.005}', feb(2)),
        make_payload_row(3, "[]"),
        make_payload_row(4, "{}", event_ts=None),
    ]
    append_to_tables(tables, order_payloads=initial_payloads * 2)
    orders.daily_order_report(spark, tables, out)
    files_before = list_data_files(f"{out}/totals/run_date=2025-02-01")

    append_to_tables(
        tables,
        order_payloads=[
            make_payload_row(5, '{"a": 9}'),
            make_payload_row(6, '{"a": 2}', feb(2)),
            make_payload_row(7, "x", feb(2)),
        ],
    )
    result = orders.daily_order_report(spark, tables, out, day=day(2))
    assert collect_rows(result.drop("report")) == [
        (day(1), 1, 0, Decimal(0)),
        (day(2), 2, 2, Decimal("3.01")),
    ]
    assert list_data_files(f"{out}/totals/run_date=2025-02-01") == files_before
    assert read_text_lines(f"{out}/report") == expected_reports("0.00", "3.01")
    reasons = read_parquet_rows(spark, f"{out}/quarantine", "payload_id", "reason")
    assert reasons == [(3, "not_object"), (4, "undated"), (7, "malformed")]


def test_orders_with_invalid_date_or_price_are_quarantined(spark, tables, out):
    prices = [2.675, -1.0, None, math.nan, -math.inf, 1e15]
    append_to_tables(
        tables,
        orders=[(key, price, feb(1)) for key, price in enumerate(prices)]
        + [(9, 1.0, None)],
    )
    assert collect_rows(
        orders.order_table_daily_report(spark, tables, out), "n_orders"
    ) == [(2,)]
    assert read_text_lines(f"{out}/report") == expected_reports("1.68")
    assert read_parquet_rows(spark, f"{out}/quarantine", "o_orderkey") == [
        (2,),
        (3,),
        (4,),
        (5,),
        (9,),
    ]


def test_nightly_runs_accumulate_one_row_per_day(spark, tables, out):
    append_to_tables(
        tables,
        order_payloads=[
            make_payload_row(1, '{"a": 4}', feb(1, 23)),
            make_payload_row(2, "x"),
            make_payload_row(3, "{}", feb(3)),
        ],
    )
    for as_of_day in (2, 3, 2):
        orders.latest_day_order_run(spark, tables, out, as_of=feb(as_of_day, 0, 10))
    assert read_parquet_rows(
        spark, f"{out}/totals", "run_date", "n_payloads", "n_invalid"
    ) == [(day(1), 1, 1), (day(2), 0, 0)]
    assert read_text_lines(f"{out}/report") == expected_reports("4.00", "0.00")


def test_backfill_is_resumable_and_idempotent(spark, tables, out):
    append_to_tables(
        tables,
        workflows=[
            {"workflow_id": workflow_id, "start_date": day(1)} for workflow_id in (1, 2)
        ],
        order_payloads=[
            make_payload_row(n, f'{{"a": {n}}}', feb(n)) for n in (1, 2, 4)
        ],
        task_runs=[
            make_attempt(1),
            make_attempt(2, run_state="failed", run_ts=feb(2)),
            make_attempt(3, run_ts=feb(3, 8)),
        ],
    )
    assert (
        collect_rows(orders.order_backfill(spark, tables, out, last_day=day(1))) == []
    )
    assert collect_rows(orders.order_backfill(spark, tables, out, last_day=day(2))) == [
        (1, day(2), 1, 2)
    ]
    backfilled_rows = collect_rows(
        orders.order_backfill(spark, tables, out, last_day=day(4), days_per_commit=1)
    )
    assert backfilled_rows == [(1, day(2), 1, 2), (1, day(3), 0, 0), (1, day(4), 1, 4)]
    files_before = list_data_files(out)
    assert (
        collect_rows(orders.order_backfill(spark, tables, out, last_day=day(4)))
        == backfilled_rows
    )
    assert list_data_files(out) == files_before


def test_repair_rewrites_only_partitions_with_late_payloads(spark, tables, out):
    on_time_payloads = [
        make_payload_row(1, '{"a": 1}'),
        make_payload_row(2, '{"a": 2}', workflow_id=2),
        make_payload_row(3, '{"a": 4}', feb(2)),
    ]
    append_to_tables(tables, order_payloads=on_time_payloads)
    assert collect_rows(orders.late_payload_repair(spark, tables, out)) == []
    files_before = list_data_files(f"{out}/totals/run_date=2025-02-02")

    append_to_tables(
        tables,
        order_payloads=[
            make_payload_row(4, '{"a": 8}', feb(1, 23), received_at=feb(2))
        ],
    )
    for _ in range(2):
        assert collect_rows(orders.late_payload_repair(spark, tables, out)) == [
            (1, day(1), 1, 1, 9)
        ]
    assert read_parquet_rows(spark, f"{out}/totals") == [
        (1, 4, day(2)),
        (1, 9, day(1)),
        (2, 2, day(1)),
    ]
    assert list_data_files(f"{out}/totals/run_date=2025-02-02") == files_before


def test_repaired_totals_match_full_recomputation(spark, tables, out):
    append_to_tables(
        tables,
        order_payloads=[
            make_payload_row(1, '{"a": 1}', feb(1), feb(2)),
            make_payload_row(2, '{"a": 2}', feb(2)),
        ],
    )
    orders.late_payload_repair(spark, tables, out)
    append_to_tables(
        tables,
        order_payloads=[
            make_payload_row(3, '{"a": 4}', feb(2, 23)),
            make_payload_row(4, '{"a": 8}', feb(3)),
        ],
    )
    orders.late_payload_repair(spark, tables, out)
    assert read_parquet_rows(spark, f"{out}/totals") == [
        (1, 1, day(1)),
        (1, 6, day(2)),
        (1, 8, day(3)),
    ]
    files_before = list_data_files(f"{out}/totals")
    orders.late_payload_repair(spark, tables, out)
    assert list_data_files(f"{out}/totals") == files_before


def test_ledger_upserts_in_arrival_order_and_retains_previous_snapshot(
    spark, tables, out
):
    incoming_payloads = [
        make_payload_row(1, '{"b": 3, "c": 4}', None, feb(5)),
        make_payload_row(2, '{"c": 5}', feb(1), feb(5)),
    ]
    append_to_tables(
        tables,
        order_payloads=[
            make_payload_row(9, '{"a": 1, "b": 2}', feb(4)),
            make_payload_row(8, "x"),
            *incoming_payloads,
        ],
    )
    ledger_rows = collect_rows(
        orders.order_ledger_upsert(spark, tables, out, since=day(5))
    )
    assert ledger_rows == [
        (1, "a", 1, 9, "keep"),
        (1, "b", 3, 1, "update"),
        (1, "c", 5, 2, "insert"),
    ]
    rerun_rows = collect_rows(
        orders.order_ledger_upsert(spark, tables, out, since=day(5)).drop("action")
    )
    assert rerun_rows == [row[:-1] for row in ledger_rows]
    assert read_parquet_rows(
        spark, Snapshots(spark, f"{out}/ledger").folder(1), "order_id", "amount"
    ) == [("a", 1), ("b", 2)]
    assert read_parquet_rows(spark, f"{out}/quarantine", "payload_id") == [(8,)]


def test_restatements_of_one_order_are_detected_across_partitions(
    spark, tables, many_tasks
):
    append_to_tables(
        tables,
        order_payloads=[
            make_payload_row(n, f'{{"hot": {n // 2}}}', feb(1, second=n // 7))
            for n in range(400)
        ]
        * 2,
    )
    assert collect_rows(
        orders.order_restatements(spark, tables), "payload_id", "difference"
    ) == [(n, 1) for n in range(2, 400, 2)]


def test_distinct_orders_are_estimated_within_five_percent(
    spark, sample_tables, dated_orders, out
):
    orders_by_period = defaultdict(list)
    first_day = min(dated_orders)[0]
    for order_date, order_key, _ in dated_orders:
        for period in (
            ("day", order_date),
            ("month", order_date.replace(day=1)),
            ("all", first_day),
        ):
            orders_by_period[period].append(order_key)
    result = collect_rows(orders.approx_distinct_orders(spark, sample_tables, out))
    assert [row[:2] for row in result] == sorted(orders_by_period)
    for grain, start, n_entries, estimate in result:
        assert n_entries == len(orders_by_period[grain, start])
        assert estimate == pytest.approx(
            len(set(orders_by_period[grain, start])), rel=0.05, abs=2
        )
    assert (
        collect_rows(distinct_orders_by_period(spark.read.parquet(f"{out}/sketches")))
        == result
    )


def test_amount_quantiles_are_within_rank_tolerance(spark, sample_tables, dated_orders):
    amounts_by_date = defaultdict(list)
    for order_date, _, amount in dated_orders:
        amounts_by_date[order_date].append(amount)
    result = collect_rows(orders.approx_amount_quantiles(spark, sample_tables))
    assert [row[:2] for row in result] == sorted(
        (order_date, len(values)) for order_date, values in amounts_by_date.items()
    )
    for order_date, _, *estimates in result:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert_near_quantile(estimate, sorted(amounts_by_date[order_date]), q)


def test_forecast_beats_last_week_and_zero_baselines_on_holdout(
    spark, sample_tables, out
):
    totals = {
        row[:2]: row[2] for row in sql_rows(ORDER_TOTAL_TRENDS_SQL, sample_tables)
    }
    forecasts = collect_rows(orders.daily_total_forecast(spark, sample_tables, out))
    assert len(forecasts) == 7 * len(
        {workflow_id for workflow_id, run_date in totals if run_date < day(22)}
    )
    for workflow_id, run_date, actual, last_week, _ in forecasts:
        assert (actual, last_week) == (
            totals.get((workflow_id, run_date), 0),
            totals.get((workflow_id, day(run_date.day - 7)), 0),
        )
    [(_, forecast_error, last_week_error, zero_error)] = read_parquet_rows(
        spark, f"{out}/quality"
    )
    assert forecast_error == pytest.approx(
        sum(abs(float(row[2]) - row[4]) for row in forecasts)
    )
    assert forecast_error < min(last_week_error, zero_error)


def test_forecast_has_no_future_data_leakage(spark, tables):
    append_to_tables(
        tables,
        order_payloads=[make_payload_row(n, '{"a": 30}', feb(n)) for n in range(1, 22)],
    )
    forecasts_before = collect_rows(
        orders.daily_total_forecast(spark, tables), "run_date", "forecast_total"
    )
    append_to_tables(
        tables,
        order_payloads=[
            make_payload_row(n, '{"a": 9999}', feb(22), workflow_id=n - 97)
            for n in (98, 99)
        ],
    )
    assert (
        collect_rows(
            orders.daily_total_forecast(spark, tables), "run_date", "forecast_total"
        )
        == forecasts_before
    )


def test_forecast_learns_weekly_seasonality(spark, tables):
    append_to_tables(
        tables,
        order_payloads=[
            make_payload_row(n, '{"a": 30}', feb(n))
            for n in range(1, 22)
            if feb(n).weekday() < 5
        ],
    )
    for run_date, forecast in collect_rows(
        orders.daily_total_forecast(spark, tables), "run_date", "forecast_total"
    ):
        assert forecast == pytest.approx(30 if run_date.weekday() < 5 else 0, rel=0.3)
