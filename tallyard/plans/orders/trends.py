"""Order value trends, approximate distinct order counts and amount quantiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    percentile_approx,
    sequence,
    transform,
    trunc,
    xxhash64,
)

from tallyard.functions import money
from tallyard.functions.times import to_utc_date
from tallyard.operators.totals import daily_totals
from tallyard.plans.orders.payloads import (
    get_dated_totals,
    validate_payloads,
    filter_valid,
)
from tallyard.sources.files import write_table
from tallyard.sources.folders import output_folder
from tallyard.sources.tables import read_table

# 2**14 registers give a sketch of about 8 kB with a standard error below 1%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def order_total_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each workflow's daily, rolling 7-day and month-to-date order totals.

    Missing days between a workflow's first and last payload are filled with 0. Payloads are aggregated
    first, so the window functions process one row per workflow and day regardless of payload volume.
    """
    payloads = get_dated_totals(read_table(spark, tables_dir, "order_payloads"))
    workflow_window = Window.partitionBy("workflow_id").orderBy("run_date")
    gap_filled_totals = (
        daily_totals(payloads, "event_ts", "amount", ["workflow_id"])
        .withColumn(
            "through",
            coalesce(date_sub(lead("run_date").over(workflow_window), 1), "run_date"),
        )
        .withColumn("day", explode(sequence("run_date", "through")))
        .select(
            "workflow_id",
            col("day").alias("run_date"),
            money.cast_to_total(
                expr("CASE WHEN day = run_date THEN total_order_value END")
            ).alias("day_total"),
        )
    )
    month_window = Window.partitionBy(
        "workflow_id", trunc("run_date", "month")
    ).orderBy("run_date")
    return gap_filled_totals.withColumns(
        {
            "week_total": money.cast_to_total(
                F.sum("day_total").over(
                    workflow_window.rowsBetween(-6, Window.currentRow)
                )
            ),
            "month_total": money.cast_to_total(F.sum("day_total").over(month_window)),
        }
    )


def _read_dated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads = read_table(spark, tables_dir, "order_payloads").filter(
        "event_ts IS NOT NULL"
    )
    return filter_valid(validate_payloads(payloads)).withColumn(
        "run_date", to_utc_date("event_ts")
    )


def distinct_orders_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct order counts per day, per month and overall by merging stored daily sketches."""
    periods_expr = "stack(3, 'day', run_date, 'month', trunc(run_date, 'month'), 'all', NULL) AS (grain, period)"
    return (
        sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("run_date")).alias("period_start"),
            F.sum("n_entries").alias("n_entries"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_orders"),
        )
        .drop("period")
    )


def approx_distinct_orders(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct order counts per day, per month and overall.

    Writes one HyperLogLog sketch per day to `sketches`. Longer periods merge the daily sketches
    without rescanning the payloads.
    """
    order_hashes = transform(
        "order_ids", lambda order_id: xxhash64("workflow_id", order_id)
    )
    sketches = (
        _read_dated_payloads(spark, tables_dir)
        .select("payload_id", "run_date", order_hashes.alias("orders"))
        .distinct()
        .select("run_date", explode("orders").alias("order"))
        .groupBy("run_date")
        .agg(
            count("*").alias("n_entries"),
            hll_sketch_agg("order", _SKETCH_BITS).alias("sketch"),
        )
    )
    return distinct_orders_by_period(
        write_table(sketches, f"{output_folder(spark, output_dir)}/sketches")
    )


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each day's median, 90th and 99th percentile order amount without a full sort."""
    quantiles = percentile_approx("amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        _read_dated_payloads(spark, tables_dir)
        .selectExpr(
            "payload_id", "run_date", "CAST(amounts AS ARRAY<DOUBLE>) AS amounts"
        )
        .distinct()
        .select("run_date", explode("amounts").alias("amount"))
        .groupBy("run_date")
        .agg(count("*").alias("n_orders"), quantiles.alias("q"))
        .selectExpr("run_date", "n_orders", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )
