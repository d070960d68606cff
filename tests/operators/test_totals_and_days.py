from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql.functions import col, count

from tallyard.functions.times import (
    from_event_time,
    truncate_to_hour,
    seconds_between,
    to_event_time,
)
from tallyard.operators.days import filter_lookback, find_missing_days
from tallyard.operators.totals import daily_totals, grand_total, latest_daily_total
from tests.support import feb, make_df, collect_rows

SALES_SCHEMA = "ts TIMESTAMP_NTZ, amount DOUBLE"
TICK = timedelta(microseconds=1)


def test_grand_total_is_exact_regardless_of_partitioning(spark):
    sales_df = make_df(
        spark,
        SALES_SCHEMA,
        [(None, amount) for amount in [9e14, 0.01, -9e14, 2.675, -0.005, None] * 50],
    )
    for n_partitions in (1, 7):
        assert collect_rows(
            grand_total(sales_df.repartition(n_partitions), "amount")
        ) == [(Decimal("134.00"),)]


def test_daily_totals_split_at_midnight_and_exclude_null_timestamps(spark):
    sales_df = make_df(
        spark,
        SALES_SCHEMA,
        [(feb(2) - TICK, 1.0), (feb(2), 2.0), (feb(2, 23), 3.0), (None, 4.0)],
    )
    assert collect_rows(daily_totals(sales_df, "ts", "amount", n=count("*"))) == [
        (date(2025, 2, 1), 1, Decimal(1)),
        (date(2025, 2, 2), 2, Decimal(5)),
    ]


def test_latest_daily_total_is_zero_for_empty_day(spark):
    sales_df = make_df(spark, SALES_SCHEMA, [(feb(1), 1.0), (feb(3), 2.0)])
    assert collect_rows(latest_daily_total(sales_df, "ts", "amount", feb(3, 5))) == [
        (date(2025, 2, 2), Decimal(0))
    ]


def test_lookback_includes_only_complete_utc_days(spark):
    sales_df = make_df(
        spark,
        SALES_SCHEMA,
        [(ts, 0.0) for ts in (feb(1) - TICK, feb(1), feb(3) - TICK, feb(3), None)],
    )
    as_of_ahead_of_utc = datetime(2025, 2, 4, 2, tzinfo=timezone(timedelta(hours=9)))
    assert collect_rows(filter_lookback(sales_df, "ts", as_of_ahead_of_utc), "ts") == [
        (feb(1),),
        (feb(3) - TICK,),
    ]


def test_find_missing_days_reports_only_started_schedules(spark):
    schedules_df = make_df(
        spark,
        "id INT, start DATE",
        [(1, date(2025, 2, 1)), (2, date(2025, 2, 9)), (3, None)],
    )
    completed_df = make_df(
        spark,
        "id INT, run_date DATE",
        [(1, date(2025, 2, 2))] * 2 + [(2, date(2025, 2, 1))],
    )
    missing_df = find_missing_days(
        schedules_df, completed_df, "start", date(2025, 2, 3), ["id"]
    )
    assert collect_rows(missing_df, "id", "run_date") == [
        (1, date(2025, 2, 1)),
        (1, date(2025, 2, 3)),
    ]


def test_time_arithmetic_ignores_session_time_zone_dst(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 1)
    timestamps_df = make_df(
        spark,
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
        [(dst_gap_ts, dst_gap_ts + timedelta(hours=1))],
    )
    a, b = col("a"), col("b")
    result = timestamps_df.select(
        seconds_between(a, b), truncate_to_hour(a), from_event_time(to_event_time(a))
    )
    assert collect_rows(result) == [(3600.0, datetime(2025, 3, 9, 2), dst_gap_ts)]
