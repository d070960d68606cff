"""Seven-day forecast of each workflow's daily order value.

Daily value is modelled as payload count times value per payload. The count combines the workflow's
own daily rate with the weekly seasonality across all workflows. The value per payload is the
workflow's median, which is robust to outliers.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    median,
    sequence,
    try_element_at,
    weekday,
    zeroifnull,
)

from tallyard import period
from tallyard.functions import money
from tallyard.operators.totals import daily_totals
from tallyard.plans.orders.payloads import get_dated_totals
from tallyard.sources.files import write_table
from tallyard.sources.folders import output_folder, stage
from tallyard.sources.tables import read_table

WEEK = 7

# The median minimizes absolute error, and a Poisson distribution's median is about this far below its mean.
_MEDIAN_SHORTFALL = 1 / 3


def _weekday_factors(history: DataFrame, first_day: date) -> DataFrame:
    """Return a single row mapping each weekday to its mean payload count relative to an average day."""
    calendar = sequence(F.min("run_date"), lit(first_day - timedelta(days=1)))
    weekday_means = (
        history.agg(explode(calendar).alias("run_date"))
        .join(
            history.groupBy("run_date").agg(F.sum("n_payloads").alias("n")),
            "run_date",
            "left",
        )
        .groupBy(weekday("run_date").alias("weekday"))
        .agg(avg(zeroifnull("n")).alias("n"))
    )
    levels = weekday_means.selectExpr(
        "map_from_entries(collect_list(struct(weekday, n))) AS levels", "avg(n) AS mean"
    )
    return levels.selectExpr("transform_values(levels, (weekday, n) -> n / mean)")


def forecast_next_week(totals: DataFrame, first_day: date) -> DataFrame:
    """Compute `forecast_total` for the seven days starting at `first_day`, using only earlier daily totals."""
    history = totals.filter(col("run_date") < first_day)
    value_per_payload = col("total_order_value").cast("double") / col("n_payloads")
    workflow_stats = history.groupBy("workflow_id").agg(
        (F.sum("n_payloads") / datediff(lit(first_day), F.min("run_date"))).alias(
            "rate"
        ),
        median(value_per_payload).alias("worth"),
    )
    forecast_dates = sequence(lit(first_day), lit(first_day + timedelta(days=WEEK - 1)))
    factors = _weekday_factors(history, first_day).scalar()
    seasonal_factor = coalesce(try_element_at(factors, weekday("run_date")), lit(1.0))
    predicted_count = greatest(
        col("rate") * seasonal_factor - _MEDIAN_SHORTFALL, lit(0.0)
    )
    return workflow_stats.withColumn("run_date", explode(forecast_dates)).select(
        "workflow_id",
        "run_date",
        (predicted_count * col("worth")).alias("forecast_total"),
    )


def daily_total_forecast(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date = period.LAST_WEEK_START,
) -> DataFrame:
    """Forecast each workflow's order value for the week starting at `first_day`, using only earlier payloads.

    `forecasts` holds each forecast with the day's actual total and the total from a week earlier.
    `quality` compares the forecast error with two baselines: seasonal naive (repeat last week) and zero.
    """
    output_root = output_folder(spark, output_dir)
    payloads = get_dated_totals(read_table(spark, tables_dir, "order_payloads"))
    totals = stage(
        daily_totals(
            payloads, "event_ts", "amount", ["workflow_id"], n_payloads=count("*")
        )
    )
    join_keys = ["workflow_id", "run_date"]
    actuals = totals.selectExpr(*join_keys, "total_order_value AS actual")
    last_week = totals.selectExpr(
        "workflow_id",
        f"date_add(run_date, {WEEK}) AS run_date",
        "total_order_value AS earlier",
    )
    forecasts = (
        forecast_next_week(totals, first_day)
        .join(actuals, join_keys, "left")
        .join(last_week, join_keys, "left")
        .select(
            *join_keys,
            money.cast_to_total(col("actual")).alias("actual_total"),
            money.cast_to_total(col("earlier")).alias("last_week_total"),
            "forecast_total",
        )
    )
    stored_forecasts = write_table(forecasts, f"{output_root}/forecasts")
    error_metrics = stored_forecasts.selectExpr(
        "count(*) AS n_forecasts",
        "sum(abs(actual_total - forecast_total)) AS forecast_error",
        "CAST(sum(abs(actual_total - last_week_total)) AS DOUBLE) AS last_week_error",
        "CAST(sum(abs(actual_total)) AS DOUBLE) AS zero_error",
    )
    write_table(error_metrics, f"{output_root}/quality")
    return stored_forecasts
