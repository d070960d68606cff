"""Compute exact totals and format them as report lines.

Each aggregation accepts additional aggregates as keyword arguments, such as `n_orders=F.count("*")`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import DecimalType

from tallyard.functions import money
from tallyard.functions.times import to_utc_date, last_complete_day
from tallyard.operators.days import filter_lookback

# Default prefix for report lines.
REPORT_LABEL = "Total order value is: "


def grand_total(
    df: DataFrame, amount: str, by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Compute `total_order_value` per group: the exact sum of `amount` after rounding each value to cents.

    Without `by`, the result always has one row, with a total of 0 for empty input.
    """
    total = money.exact_sum(F.col(amount).cast(money.TOTAL_TYPE))
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return df.groupBy(*by).agg(*agg_exprs, total.alias("total_order_value"))


def daily_totals(
    df: DataFrame, ts_col: str, amount: str, by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Compute totals by `run_date`, the UTC date of `ts_col`. Null timestamps and days without rows are omitted."""
    dated = df.filter(F.col(ts_col).isNotNull()).withColumn(
        "run_date", to_utc_date(ts_col)
    )
    return grand_total(dated, amount, [*by, "run_date"], **measures)


def latest_daily_total(
    df: DataFrame, ts_col: str, amount: str, as_of: date, **measures: Column
) -> DataFrame:
    """Return exactly one row with the total for the last complete day at `as_of`, even if that day has no data."""
    total = grand_total(filter_lookback(df, ts_col, as_of, days=1), amount, **measures)
    return total.select(lit(last_complete_day(as_of)).alias("run_date"), "*")


def format_total(
    df: DataFrame, col: str = "total_order_value", label: str = REPORT_LABEL
) -> DataFrame:
    """Add `report`: the label followed by the total to two decimal places, or null if the total is null."""
    if isinstance(df.schema[col].dataType, DecimalType):
        formatted_total = F.col(col).cast("decimal(38,2)").cast("string")
    else:
        formatted_total = money.format_two_decimals(F.col(col).cast("double"))
    return df.withColumn("report", concat(lit(label), formatted_total))
