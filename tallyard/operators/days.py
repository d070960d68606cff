"""Date filters, lookback windows over complete days, and detection of missing daily runs."""

from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from tallyard.functions.times import timestamp_literal, last_complete_day


def _is_within(ts_col: str, start: date, end: date) -> Column:
    return (col(ts_col) >= timestamp_literal(start)) & (
        col(ts_col) < timestamp_literal(end + timedelta(days=1))
    )


def filter_date_range(df: DataFrame, ts_col: str, start: date, end: date) -> DataFrame:
    """Filter to the UTC dates from `start` to `end` inclusive. Supports predicate pushdown."""
    return df.filter(_is_within(ts_col, start, end))


def filter_dates(df: DataFrame, ts_col: str, days: Collection[date]) -> DataFrame:
    """Filter to the given UTC dates, using timestamp ranges to support predicate pushdown."""
    days, one_day = set(days), timedelta(days=1)
    starts, ends = (
        sorted(day for day in days if day + step not in days)
        for step in (-one_day, one_day)
    )
    return df.filter(
        reduce(
            or_,
            [_is_within(ts_col, *date_range) for date_range in zip(starts, ends)],
            lit(False),
        )
    )


def filter_lookback(
    df: DataFrame, ts_col: str, as_of: date, days: int = 2
) -> DataFrame:
    """Filter to the last `days` days that were complete at `as_of`."""
    end = last_complete_day(as_of)
    return filter_date_range(df, ts_col, end - timedelta(days=days - 1), end)


def find_missing_days(
    df: DataFrame, runs_df: DataFrame, start_col: str, end: date, by: Sequence[str]
) -> DataFrame:
    """Return a row per schedule in `df` and `run_date` missing from `runs_df`, from `start_col` to `end` inclusive.

    `runs_df` must have the `by` columns and `run_date`. Schedules whose start is null or after `end` produce no rows.
    """
    started_df = df.filter(col(start_col) <= end)
    expected_df = started_df.withColumn(
        "run_date", explode(sequence(start_col, lit(end)))
    )
    join_keys = [*by, "run_date"]
    return expected_df.join(
        runs_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )
