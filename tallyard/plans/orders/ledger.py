"""Order ledger jobs: the current amount and change history of each order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tallyard import period
from tallyard.functions.money import TOTAL_TYPE
from tallyard.functions.times import timestamp_literal
from tallyard.operators.recency import newest
from tallyard.operators.skew import lookup, ordered_scan
from tallyard.plans.orders.payloads import (
    ORDER_KEY,
    explode_order_amounts,
    filter_rejected,
    validate_payloads,
)
from tallyard.sources.files import write_table
from tallyard.sources.folders import cached, output_folder, stage
from tallyard.sources.snapshots import Snapshots
from tallyard.sources.tables import read_table

_ARRIVAL_ORDER = ["received_at", "payload_id"]


def upsert_orders(ledger: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge `incoming` orders into the ledger and label each order with its merge `action`.

    The latest arrival from either side wins, so replaying old payloads never overwrites newer amounts.
    """
    columns = [*ORDER_KEY, *_ARRIVAL_ORDER, "amount"]
    combined = ledger.selectExpr(*columns, "false AS is_new").union(
        incoming.selectExpr(*columns, "true AS is_new")
    )
    action_expr = "CASE WHEN every(is_new) THEN 'insert' WHEN any(is_new) THEN 'update' ELSE 'keep' END AS action"
    merged = combined.groupBy(*ORDER_KEY).agg(
        F.max(struct(*_ARRIVAL_ORDER, "amount")).alias("latest"), expr(action_expr)
    )
    return merged.select(*ORDER_KEY, "latest.*", "action")


def order_ledger_upsert(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    since: date = period.LAST_WEEK_START,
) -> DataFrame:
    """Upsert the orders received on or after `since` into the stored ledger of current amounts.

    If `ledger` does not exist, it is bootstrapped from the payloads received earlier. Each load adds a
    snapshot and writes its invalid payloads to its own `quarantine` partition.
    """
    output_root = output_folder(spark, output_dir)
    ledger = Snapshots(spark, f"{output_root}/ledger")
    payloads = read_table(spark, tables_dir, "order_payloads").drop("event_ts")
    is_incoming = col("received_at") >= timestamp_literal(since)
    if not ledger.versions():
        with cached(validate_payloads(payloads.filter(~is_incoming))) as history:
            write_table(
                filter_rejected(history).distinct(),
                f"{output_root}/quarantine/load=before-{since:%Y-%m-%d}",
            )
            ledger.write(
                newest(
                    explode_order_amounts(history, _ARRIVAL_ORDER),
                    ORDER_KEY,
                    _ARRIVAL_ORDER,
                )
            )
    with cached(validate_payloads(payloads.filter(is_incoming))) as incoming:
        write_table(
            filter_rejected(incoming).distinct(),
            f"{output_root}/quarantine/load=since-{since:%Y-%m-%d}",
        )
        snapshot = ledger.write(
            upsert_orders(
                ledger.read(), explode_order_amounts(incoming, _ARRIVAL_ORDER)
            )
        )
    return snapshot.select(*ORDER_KEY, "amount", "payload_id", "action")


def order_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every change to an order's amount, comparing payloads in event-time order.

    Most orders never change, so an aggregation first finds those that do, and only those are sorted.
    """
    sort_cols = ["event_ts", "payload_id"]
    payloads = read_table(spark, tables_dir, "order_payloads").filter(
        "event_ts IS NOT NULL"
    )
    orders = stage(explode_order_amounts(validate_payloads(payloads), sort_cols))
    restated_keys = (
        orders.groupBy(*ORDER_KEY)
        .agg(expr("min(amount) < max(amount) AS varies"))
        .filter("varies")
    )
    # Without the rebalance, deduplication would reuse the join's partitioning and leave a hot key in one task.
    order_versions = (
        lookup(orders, restated_keys, ORDER_KEY, "left_semi")
        .hint("rebalance")
        .distinct()
    )
    return (
        ordered_scan(
            order_versions, ORDER_KEY, sort_cols, previous={"previous_amount": "amount"}
        )
        .filter("amount != previous_amount")
        .selectExpr(
            *ORDER_KEY,
            "payload_id",
            "event_ts",
            "previous_amount",
            "amount",
            f"CAST(amount - previous_amount AS {TOTAL_TYPE}) AS difference",
        )
    )
