"""Transformations of `order_payloads` shared by the order jobs.

Payloads are parsed map-side and projected to the columns a job needs before deduplication, so the
shuffle carries a few numbers per payload instead of its raw text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallyard.functions import money
from tallyard.operators.payloads import explode_amounts, parse_amounts

ORDER_KEY = ["workflow_id", "order_id"]
QUARANTINE_SCHEMA = "payload_id BIGINT, reason STRING, payload STRING"


def validate_payloads(
    payloads: DataFrame,
    *,
    dated: bool = False,
    for_money: bool = True,
    on_error: str = "flag",
) -> DataFrame:
    """Parse payloads and add `n_orders` and a rejection `reason`, which is null for valid payloads.

    If `dated` is set, payloads without `event_ts` are also rejected. Only rejected payloads retain their raw text.
    """
    undated_clause = "WHEN event_ts IS NULL THEN 'undated'" if dated else ""
    return (
        parse_amounts(payloads, "payload", on_error, for_money)
        .withColumn(
            "reason", expr(f"CASE WHEN NOT is_valid THEN verdict {undated_clause} END")
        )
        .withColumns(
            {
                "payload": expr("CASE WHEN reason IS NOT NULL THEN payload END"),
                "n_orders": expr("BIGINT(array_size(amounts))"),
            }
        )
        .drop("verdict", "is_valid", "n_overridden")
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the payloads that passed validation."""
    return validated.filter("reason IS NULL").drop("reason", "payload")


def filter_rejected(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the payloads to quarantine, with their rejection reason, raw text and any `extra_cols`."""
    return validated.filter("reason IS NOT NULL").select(
        "payload_id", "reason", "payload", *extra_cols
    )


def with_exact_total(validated: DataFrame) -> DataFrame:
    """Replace each payload's order arrays with `amount`, the exact sum of its amounts rounded to cents."""
    return validated.withColumn(
        "amount", money.sum_rounded_amounts(col("amounts"))
    ).drop("order_ids", "amounts")


def get_dated_totals(payloads: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct valid, dated payloads with their workflow, event time, `n_orders`, `amount` and `extra_cols`."""
    totals = with_exact_total(
        filter_valid(validate_payloads(payloads.filter("event_ts IS NOT NULL")))
    )
    return totals.select(
        "payload_id", "workflow_id", "event_ts", "n_orders", "amount", *extra_cols
    ).distinct()


def explode_order_amounts(validated: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Explode valid payloads into one row per order, with its key, `amount` rounded to cents and `extra_cols`."""
    orders = explode_amounts(filter_valid(validated))
    return orders.select(
        *ORDER_KEY, money.round_to_cents(col("amount")).alias("amount"), *extra_cols
    )


def payload_count_aggs() -> dict[str, Column]:
    """Return the payload and order count aggregates reported alongside a total of valid payloads."""
    return {
        "n_payloads": expr("count(*)"),
        "n_orders": expr("coalesce(sum(n_orders), 0)"),
    }
