"""Arithmetic on UTC `timestamp_ntz` values, independent of the session and system time zones."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    hour,
    lit,
    make_dt_interval,
    minute,
    timestamp_micros,
    unix_micros,
)

_EPOCH = date(1970, 1, 1)
_MICROSECOND = "INTERVAL 1 MICROSECOND"


def _to_naive_utc(value: date) -> datetime:
    if not isinstance(value, datetime):
        return datetime.combine(value, time())
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def last_complete_day(as_of: date) -> date:
    """Return the latest complete UTC day as of `as_of`."""
    return _to_naive_utc(as_of).date() - timedelta(days=1)


def timestamp_literal(value: date) -> Column:
    """Build a `timestamp_ntz` literal. Dates map to the start of the day, and naive datetimes are treated as UTC."""
    return expr(f"TIMESTAMP_NTZ '{_to_naive_utc(value).isoformat(sep=' ')}'")


def to_utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return col(column).cast("date")


def truncate_to_hour(ts: Column) -> Column:
    """Truncate `ts` to the start of the hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(lit(0), hour(ts))


def truncate_to_minute(ts: Column) -> Column:
    """Truncate `ts` to the start of the minute."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(ts), minute(ts)
    )


def is_midnight(column: str) -> Column:
    """Check whether a timestamp column is exactly midnight."""
    return col(column) == to_utc_date(column).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the whole microseconds from `start` to `end`, negative if `end` is earlier."""
    return call_function("div", end - start, expr(_MICROSECOND))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / 1e6


def epoch_micros(ts: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(_EPOCH), ts)


def to_event_time(ts: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to the equivalent `timestamp`, the only type that watermarks accept."""
    return timestamp_micros(epoch_micros(ts))


def from_event_time(ts: Column) -> Column:
    """Convert a `timestamp` back to a UTC `timestamp_ntz`; the inverse of `to_event_time`."""
    return timestamp_literal(_EPOCH) + expr(_MICROSECOND) * unix_micros(ts)
