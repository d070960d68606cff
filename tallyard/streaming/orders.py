"""Streaming order jobs that update their outputs incrementally as payloads arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyard.functions.money import AMOUNT_TYPE, TOTAL_TYPE, round_to_cents
from tallyard.functions.times import to_utc_date, seconds_between
from tallyard.operators.recency import newest
from tallyard.operators.totals import daily_totals, grand_total
from tallyard.plans.orders.payloads import (
    ORDER_KEY,
    QUARANTINE_SCHEMA,
    explode_order_amounts,
    payload_count_aggs,
    filter_rejected,
    validate_payloads,
    filter_valid,
    with_exact_total,
)
from tallyard.plans.orders.reports import ORDER_ROW_REJECT_REASON, payload_reports
from tallyard.sources.files import write_report, write_table
from tallyard.sources.folders import output_folder
from tallyard.sources.tables import SCHEMAS, stream_table
from tallyard.streaming.runner import FILES_PER_BATCH, with_cached_batch, run_stream
from tallyard.streaming.tables import AppendOnlyTable, UpsertTable

_EVENT_ORDER = ["event_ts", "payload_id"]


def payload_quarantine_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the deduplicated table of payloads rejected by `stream_order_ledger`."""
    return UpsertTable(
        spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA, lambda df: df.distinct()
    )


def running_totals_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of daily totals maintained by `stream_daily_totals`."""

    def merge_totals(partial_totals: DataFrame) -> DataFrame:
        count_aggs = {name: F.sum(name) for name in ("n_payloads", "n_orders")}
        return grand_total(
            partial_totals, "total_order_value", ["run_date"], **count_aggs
        )

    schema = f"run_date DATE, n_payloads BIGINT, n_orders BIGINT, total_order_value {TOTAL_TYPE}"
    return UpsertTable(spark, f"{output_dir}/totals", schema, merge_totals)


def order_ledger_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the ledger table maintained by `stream_order_ledger`."""
    schema = f"workflow_id BIGINT, order_id STRING, amount {AMOUNT_TYPE}, event_ts TIMESTAMP_NTZ, payload_id BIGINT"
    return UpsertTable(
        spark,
        f"{output_dir}/ledger",
        schema,
        partial(newest, keys=ORDER_KEY, order_by=_EVENT_ORDER),
    )


def stream_order_reports(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Append one line to `report` per incoming payload, ignoring duplicate deliveries.

    Invalid payloads are written to `quarantine`, and `payloads` records every processed payload.
    """
    out = output_folder(spark, output_dir)
    schema = f"{QUARANTINE_SCHEMA}, report STRING, received_at TIMESTAMP_NTZ"
    processed = AppendOnlyTable(
        spark, f"{out}/payloads", schema, ["payload_id"], "received_at"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_payloads = processed.append(batch, batch_id, prepare=payload_reports)
        write_report(
            filter_valid(new_payloads), "report", f"{out}/report/batch={batch_id}"
        )
        write_table(filter_rejected(new_payloads), f"{out}/quarantine/batch={batch_id}")

    run_stream(
        stream_table(spark, tables_dir, "order_payloads", files_per_batch),
        out,
        write_batch,
        interval,
    )
    return processed.read().filter("report IS NOT NULL").select("payload_id", "report")


def stream_daily_totals(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    late_after_hours: int = 24,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain exact daily order totals in `totals`.

    A payload received more than `late_after_hours` after its event time goes to `late` instead, for backfill.
    Unlike a watermark, this check depends only on the payload, so batch boundaries cannot affect the totals.
    Invalid and undated payloads are written to `quarantine`, and `payloads` records every processed payload.
    """
    out = output_folder(spark, output_dir)
    schema = f"{SCHEMAS['order_payloads']}, reason STRING, late_text STRING, n_orders BIGINT, amount {TOTAL_TYPE}"
    processed = AppendOnlyTable(
        spark, f"{out}/payloads", schema, ["payload_id"], "received_at"
    )
    totals = running_totals_table(spark, out)
    is_late = (
        seconds_between(col("event_ts"), col("received_at")) > late_after_hours * 3600
    )

    def summarize(payloads: DataFrame) -> DataFrame:
        return with_exact_total(
            validate_payloads(
                payloads.withColumn("late_text", when(is_late, col("payload"))),
                dated=True,
            )
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_payloads = processed.append(batch, batch_id, prepare=summarize)
        write_table(filter_rejected(new_payloads), f"{out}/quarantine/batch={batch_id}")
        late_payloads = (
            filter_valid(new_payloads)
            .filter(is_late)
            .withColumnRenamed("late_text", "payload")
        )
        write_table(
            late_payloads.select(*batch.columns), f"{out}/late/batch={batch_id}"
        )
        totals.apply(
            daily_totals(
                filter_valid(new_payloads).filter(~is_late),
                "event_ts",
                "amount",
                **payload_count_aggs(),
            ),
            batch_id,
        )

    run_stream(
        stream_table(spark, tables_dir, "order_payloads", files_per_batch),
        out,
        write_batch,
        interval,
    )
    return totals.read()


def stream_order_ledger(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert orders into `ledger`, keeping each order's latest record by event time regardless of arrival order."""
    out = output_folder(spark, output_dir)
    ledger = order_ledger_table(spark, out)
    quarantine = payload_quarantine_table(spark, out)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.apply(filter_rejected(batch), batch_id)
        ledger.apply(explode_order_amounts(batch, _EVENT_ORDER), batch_id)

    payloads = stream_table(spark, tables_dir, "order_payloads", files_per_batch).drop(
        "received_at"
    )
    run_stream(
        validate_payloads(payloads, dated=True),
        out,
        with_cached_batch(write_batch),
        interval,
    )
    return ledger.read()


def stream_order_table_totals(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily totals of the `orders` table in `totals` as new order files arrive.

    Each batch's totals are added to the stored totals, so late orders are never dropped. Rows without a valid
    date or price are skipped here; the batch report quarantines them.
    """

    def merge_totals(partial_totals: DataFrame) -> DataFrame:
        return grand_total(
            partial_totals,
            "total_order_value",
            ["run_date"],
            n_orders=F.sum("n_orders"),
        )

    out = output_folder(spark, output_dir)
    schema = f"run_date DATE, n_orders BIGINT, total_order_value {TOTAL_TYPE}"
    totals = UpsertTable(spark, f"{out}/totals", schema, merge_totals)
    orders = stream_table(spark, tables_dir, "orders", files_per_batch).filter(
        f"{ORDER_ROW_REJECT_REASON} IS NULL"
    )
    total_cols = {
        "run_date": to_utc_date("o_orderdate"),
        "n_orders": lit(1),
        "total_order_value": round_to_cents(col("o_totalprice")),
    }
    run_stream(orders.withColumns(total_cols), out, totals.apply, interval)
    return totals.read()
