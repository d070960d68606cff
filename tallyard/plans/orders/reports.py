"""Order reports: totals per payload, per day and overall."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, zeroifnull

from tallyard import period
from tallyard.functions.money import AMOUNT_LIMIT
from tallyard.functions.times import to_utc_date, last_complete_day
from tallyard.operators.days import filter_date_range
from tallyard.operators.payloads import payload_total
from tallyard.operators.totals import (
    daily_totals,
    format_total,
    grand_total,
    latest_daily_total,
)
from tallyard.plans.orders.payloads import (
    payload_count_aggs,
    filter_rejected,
    validate_payloads,
    filter_valid,
    with_exact_total,
)
from tallyard.sources.files import (
    read_with_schema_of,
    write_daily_partitions,
    write_report,
    write_table,
)
from tallyard.sources.folders import output_folder, stage
from tallyard.sources.tables import read_table

# Rejection reason for an `orders` row, or null if it is valid. NaN compares greater than any limit.
ORDER_ROW_REJECT_REASON = f"""CASE
    WHEN o_orderdate IS NULL THEN 'undated'
    WHEN o_totalprice IS NULL THEN 'absent'
    WHEN abs(o_totalprice) >= {AMOUNT_LIMIT}D THEN 'out_of_range'
END"""


def payload_reports(payloads: DataFrame, on_error: str = "flag") -> DataFrame:
    """Validate payloads and add a floating-point total and report line to each valid one, without a shuffle."""
    validated = validate_payloads(payloads, for_money=False, on_error=on_error)
    return format_total(payload_total(validated)).drop("order_ids", "amounts")


def order_total_report(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    on_error: str = "flag",
) -> DataFrame:
    """Sum each payload's amounts and write one report line per payload.

    Amounts are summed as doubles, so any JSON number is accepted, as are NaN and +/-Infinity.
    Overwrites `totals`, `report` and `quarantine`. With `on_error='fail'`, an invalid payload fails the
    job before any existing output is modified.
    """
    output_path = output_folder(spark, output_dir)
    payloads = read_table(spark, tables_dir, "order_payloads").select(
        "payload_id", "payload"
    )
    reports = stage(payload_reports(payloads, on_error).distinct())
    write_table(filter_rejected(reports), f"{output_path}/quarantine")
    write_report(filter_valid(reports), "report", f"{output_path}/report")
    return write_table(filter_valid(reports), f"{output_path}/totals")


def daily_order_report(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    day: date | None = None,
) -> DataFrame:
    """Compute the exact order total for each UTC day and write one report line per day.

    `totals` and `quarantine` are partitioned by day, and `report` is a text report of all stored totals.
    If `day` is given, only that day is processed and overwritten. Returns the totals for all stored days.
    """
    output_path = output_folder(spark, output_dir)
    payloads = read_table(spark, tables_dir, "order_payloads").select(
        "payload_id", "event_ts", "payload"
    )
    if day is not None:
        payloads = filter_date_range(payloads, "event_ts", day, day)
    validated = stage(
        with_exact_total(validate_payloads(payloads, dated=True)).distinct()
    )
    rejected = filter_rejected(
        validated.withColumn("run_date", to_utc_date("event_ts")), "run_date"
    )
    write_daily_partitions(rejected, f"{output_path}/quarantine", "run_date", day)
    totals = format_total(
        daily_totals(
            filter_valid(validated), "event_ts", "amount", **payload_count_aggs()
        )
    )
    write_daily_partitions(totals, f"{output_path}/totals", "run_date", day)
    stored_totals = read_with_schema_of(totals, f"{output_path}/totals")
    write_report(stored_totals.orderBy("run_date"), "report", f"{output_path}/report")
    return stored_totals


def order_table_daily_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily report from the `orders` table, which has one row per order instead of JSON payloads.

    Overwrites `totals`, `report` and `quarantine`. Rows without a valid date or price are quarantined.
    """
    output_path = output_folder(spark, output_dir)
    orders = read_table(spark, tables_dir, "orders").withColumn(
        "reason", expr(ORDER_ROW_REJECT_REASON)
    )
    write_table(orders.filter("reason IS NOT NULL"), f"{output_path}/quarantine")
    totals = daily_totals(
        orders.filter("reason IS NULL"),
        "o_orderdate",
        "o_totalprice",
        n_orders=count("*"),
    )
    stored_totals = write_table(format_total(totals), f"{output_path}/totals")
    write_report(stored_totals.orderBy("run_date"), "report", f"{output_path}/report")
    return stored_totals


def _counts_by_validity() -> dict[str, Column]:
    return {
        "n_payloads": expr("count_if(reason IS NULL)"),
        "n_invalid": expr("count(reason)"),
        "n_orders": expr("coalesce(sum(n_orders), 0)"),
    }


def latest_day_order_run(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = period.AS_OF,
) -> DataFrame:
    """Compute the order total for the last complete day at `as_of`, as a nightly run without backfill.

    Overwrites that day's partition in `totals` and `report` and returns its total. A day without payloads reports 0.
    """
    output_path = output_folder(spark, output_dir)
    day = last_complete_day(as_of)
    payloads = read_table(spark, tables_dir, "order_payloads").select(
        "payload_id", "event_ts", "payload"
    )
    validated = with_exact_total(validate_payloads(payloads)).drop("payload").distinct()
    total = format_total(
        latest_daily_total(
            validated, "event_ts", "amount", as_of, **_counts_by_validity()
        )
    )
    stored_total = write_table(
        total.drop("run_date"), f"{output_path}/totals/run_date={day}"
    )
    write_report(stored_total, "report", f"{output_path}/report/run_date={day}")
    return stored_total.select(lit(day).alias("run_date"), "*")


def grand_order_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return exact order totals, including undated payloads, with one row per workflow and one overall row."""
    payloads = read_table(spark, tables_dir, "order_payloads").select(
        "payload_id", "workflow_id", "payload"
    )
    validated = with_exact_total(validate_payloads(payloads)).drop("payload").distinct()
    count_aggs = _counts_by_validity()
    workflow_totals = stage(
        grand_total(validated, "amount", ["workflow_id"], **count_aggs)
    )
    # Aggregate separately because a rollup returns no rows for an empty table.
    overall_total = grand_total(
        workflow_totals,
        "total_order_value",
        **{name: zeroifnull(F.sum(name)) for name in count_aggs},
    )
    return workflow_totals.selectExpr("'workflow' AS scope", "*").unionByName(
        overall_total.selectExpr("'all' AS scope", "*"), allowMissingColumns=True
    )
