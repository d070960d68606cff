"""Repair jobs for stored daily totals: backfilling missing days and reprocessing late-arriving payloads."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from tallyard import period
from tallyard.functions import money
from tallyard.functions.times import to_utc_date, is_midnight
from tallyard.operators.days import find_missing_days, filter_dates, filter_date_range
from tallyard.operators.skew import get_column_bounds
from tallyard.operators.totals import daily_totals
from tallyard.plans.orders.payloads import get_dated_totals
from tallyard.sources.files import (
    empty_dataframe,
    write_daily_partitions,
    overwrite_partitions,
    write_table,
)
from tallyard.sources.folders import Folder, output_folder, stage
from tallyard.sources.tables import read_table

_WORKFLOW_DAY_KEY = ["workflow_id", "run_date"]
_PUBLISHED_SCHEMA = (
    f"workflow_id BIGINT, total_order_value {money.TOTAL_TYPE}, run_date DATE"
)
_BACKFILL_SCHEMA = f"workflow_id BIGINT, run_date DATE, n_orders BIGINT, total_order_value {money.TOTAL_TYPE}"
_IS_LATE = "CAST(received_at AS DATE) > CAST(event_ts AS DATE)"


def _split_date_range(
    first_day: date | None, last_day: date | None, max_days: int
) -> list[tuple[date, date]]:
    """Split an inclusive date range into consecutive ranges of up to `max_days` days (empty without a `first_day`)."""
    if max_days < 1:
        raise ValueError("A commit must cover at least one day.")
    starts = (
        [
            first_day + timedelta(days=offset)
            for offset in range(0, (last_day - first_day).days + 1, max_days)
        ]
        if first_day
        else []
    )
    return [
        (start, min(start + timedelta(days=max_days - 1), last_day)) for start in starts
    ]


def _compute_totals_for_days(
    payloads: DataFrame, workflow_days: DataFrame
) -> DataFrame:
    """Compute a total for each row of `workflow_days`, defaulting to 0. Only matching payloads are parsed."""
    matched = payloads.withColumn("run_date", to_utc_date("event_ts")).join(
        workflow_days, _WORKFLOW_DAY_KEY, "left_semi"
    )
    totals = daily_totals(
        get_dated_totals(matched),
        "event_ts",
        "amount",
        ["workflow_id"],
        n_orders=F.sum("n_orders"),
    )
    return workflow_days.join(totals, _WORKFLOW_DAY_KEY, "left").select(
        *_WORKFLOW_DAY_KEY,
        zeroifnull("n_orders").alias("n_orders"),
        money.cast_to_total(col("total_order_value")).alias("total_order_value"),
    )


def _find_missing_days(
    spark: SparkSession, tables_dir: str, backfilled: DataFrame, last_day: date
) -> DataFrame:
    """For workflows with payloads, find the days not covered by a scheduled load or a previous backfill."""
    workflow_ids = (
        read_table(spark, tables_dir, "order_payloads").select("workflow_id").distinct()
    )
    workflows = read_table(spark, tables_dir, "workflows").join(
        workflow_ids, "workflow_id", "left_semi"
    )
    completed_days = (
        read_table(spark, tables_dir, "task_runs")
        .filter("task_name = 'load' AND run_state = 'success'")
        .filter(is_midnight("run_ts"))
        .select("workflow_id", to_utc_date("run_ts").alias("run_date"))
        .unionByName(backfilled.select(*_WORKFLOW_DAY_KEY))
    )
    return find_missing_days(
        workflows, completed_days, "start_date", last_day, ["workflow_id"]
    ).select(*_WORKFLOW_DAY_KEY)


def order_backfill(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    last_day: date = period.LAST_COMPLETE_DAY,
    days_per_commit: int = 366,
) -> DataFrame:
    """Backfill totals for the days through `last_day` on which an order workflow had no successful scheduled load.

    Appends to `totals` in batches of `days_per_commit` days and returns the full table. The stored totals
    also serve as the checkpoint, so data and progress stay consistent after an interruption and the next
    run processes only the days still missing.
    """
    path = f"{output_folder(spark, output_dir)}/totals"
    empty_dataframe(spark, _BACKFILL_SCHEMA).write.mode("ignore").parquet(path)
    reader = spark.read.schema(_BACKFILL_SCHEMA)
    missing_days = stage(
        _find_missing_days(spark, tables_dir, reader.parquet(path), last_day)
    )
    payloads = read_table(spark, tables_dir, "order_payloads")
    for start, end in _split_date_range(
        *get_column_bounds(missing_days, "run_date"), days_per_commit
    ):
        batch_days = missing_days.filter(col("run_date").between(start, end))
        _compute_totals_for_days(
            filter_date_range(payloads, "event_ts", start, end), batch_days
        ).write.mode("append").parquet(path)
    return reader.parquet(path)


def _find_payloads_to_reprocess(payloads: DataFrame, published: DataFrame) -> DataFrame:
    """Return payloads for days that had late arrivals or may have been incomplete when `published` was last written."""
    _, high_watermark = get_column_bounds(published, "run_date")
    needs_reprocessing = expr(_IS_LATE) | (
        col("run_date") >= (high_watermark or date.min)
    )
    dated_payloads = payloads.withColumn("run_date", to_utc_date("event_ts")).filter(
        "run_date IS NOT NULL"
    )
    days = [
        day
        for (day,) in dated_payloads.filter(needs_reprocessing)
        .select("run_date")
        .distinct()
        .collect()
    ]
    return filter_dates(payloads, "event_ts", days)


def _compute_full_and_on_time_totals(payloads: DataFrame) -> DataFrame:
    """Compute each workflow's daily total with and without late-arriving payloads."""
    return daily_totals(
        get_dated_totals(payloads, "received_at"),
        "event_ts",
        "amount",
        ["workflow_id"],
        n_on_time=expr(f"count_if(NOT {_IS_LATE})"),
        n_late=expr(f"count_if({_IS_LATE})"),
        published_total=money.exact_sum(
            expr(f"CASE WHEN NOT {_IS_LATE} THEN amount END")
        ),
    )


def late_payload_repair(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct the daily totals that were published before all of their payloads had arrived.

    A payload is late if it was received after its event date. If `totals` does not exist yet, it is
    bootstrapped from on-time payloads. Only stale partitions are then overwritten. Returns `repairs`,
    with the published and repaired totals for each workflow and day that had late payloads.
    """
    output_root = output_folder(spark, output_dir)
    path = f"{output_root}/totals"
    reader = spark.read.schema(_PUBLISHED_SCHEMA)
    payloads = read_table(spark, tables_dir, "order_payloads")
    if Folder(spark, path).is_complete():
        totals = stage(
            _compute_full_and_on_time_totals(
                _find_payloads_to_reprocess(payloads, reader.parquet(path))
            )
        )
    else:
        totals = stage(_compute_full_and_on_time_totals(payloads))
        on_time = totals.filter("n_on_time > 0").selectExpr(
            *_WORKFLOW_DAY_KEY, "published_total AS total_order_value"
        )
        write_daily_partitions(on_time, path, "run_date")

    current = totals.select(*_WORKFLOW_DAY_KEY, "total_order_value")
    stale_days = stage(
        current.join(reader.parquet(path), current.columns, "left_anti")
        .select("run_date")
        .distinct()
    )
    overwrite_partitions(
        current.join(stale_days, "run_date", "left_semi"), path, ["run_date"]
    )
    repairs = (
        totals.filter("n_late > 0")
        .drop("n_on_time")
        .withColumnRenamed("total_order_value", "repaired_total")
    )
    return write_table(repairs, f"{output_root}/repairs")
