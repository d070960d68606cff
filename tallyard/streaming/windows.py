"""Event-time streaming operators. Each uses a watermark to bound its state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, session_window, window

from tallyard.functions import money
from tallyard.functions.times import from_event_time, seconds_between, to_event_time


def with_event_time(
    sdf: DataFrame, ts_col: str, delay: str, output_col: str = "event_time"
) -> DataFrame:
    """Add an event-time column derived from `ts_col`, with a watermark of `delay`."""
    return sdf.withColumn(output_col, to_event_time(col(ts_col))).withWatermark(
        output_col, delay
    )


def windowed_daily_totals(
    sdf: DataFrame, ts_col: str, amount_col: str, lateness: str
) -> DataFrame:
    """Compute a running `n_orders` and exact `total_order_value` per `run_date`, the UTC day of `ts_col`.

    A day's window is closed and its state evicted once event time is `lateness` past its end. Later rows
    are dropped, so this suits a time-ordered stream, such as one produced by `run_in_time_order`.
    """
    return (
        with_event_time(sdf, ts_col, lateness)
        .groupBy(window("event_time", "1 day"))
        .agg(
            count("*").alias("n_orders"),
            money.exact_sum(money.round_to_cents(col(amount_col))).alias(
                "total_order_value"
            ),
        )
        .select(
            from_event_time(col("window.start")).cast("date").alias("run_date"),
            "n_orders",
            "total_order_value",
        )
    )


def _last_seen(threshold_s: int) -> Column:
    session_end = from_event_time(col("session_window.end"))
    return (session_end - expr(f"INTERVAL {threshold_s:d} SECONDS")).alias("last_seen")


def stream_stale_keys(
    sdf: DataFrame,
    key: str,
    ts_col: str,
    received: str,
    threshold_s: int = 300,
    lateness_s: int = 600,
    **measures: Column,
) -> DataFrame:
    """Emit a row with `last_seen` each time a key is inactive for more than `threshold_s`.

    The stream must be ordered by `received`. Rows received more than `lateness_s` after `ts_col` are dropped,
    and a gap is reported only once no late row could still fill it. `measures` aggregate the session
    that preceded the gap. Activity is grouped into session windows, so state is one row per session.
    """
    on_time_sdf = sdf.filter(seconds_between(col(ts_col), col(received)) <= lateness_s)
    delay = f"{lateness_s + 1} seconds"
    # Spark uses the minimum of the two watermarks. This branch adds no rows, only an arrival-time watermark,
    # so a producer whose clock runs ahead cannot cause other producers' rows to be treated as late.
    arrival_watermark_sdf = with_event_time(on_time_sdf, received, delay).filter(
        "event_time IS NULL"
    )
    return (
        with_event_time(on_time_sdf, ts_col, delay)
        .unionByName(arrival_watermark_sdf)
        .groupBy(key, session_window("event_time", f"{threshold_s} seconds"))
        .agg(
            count("*").alias("n_rows"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .select(key, _last_seen(threshold_s), *measures)
    )


def read_open_sessions(
    spark: SparkSession,
    checkpoint_path: str,
    key: str,
    threshold_s: int,
    *measures: str,
) -> DataFrame:
    """Read the open sessions from the state store of a stopped `stream_stale_keys` query, in its output schema.

    The state store holds aggregates by position, so `measures` must name them in their original order. Each
    must be an aggregate whose buffer is also its final value, such as a count, sum or max.
    """
    state_df = spark.read.format("statestore").load(checkpoint_path).select("value.*")
    leading_cols = state_df.columns[: len(state_df.columns) - len(measures)]
    return state_df.toDF(*leading_cols, *measures).select(
        key, _last_seen(threshold_s), *measures
    )
