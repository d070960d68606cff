"""Helpers for running checkpointed streaming queries."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyard.session import default_settings
from tallyard.sources.folders import cached

BatchWriter = Callable[[DataFrame, int], None]

# Maximum files per micro-batch for order-independent streams, so that a backlog is committed incrementally.
FILES_PER_BATCH = 1000

_STREAM_SETTINGS = {
    # Merge sessions before the shuffle to avoid sending all of a hot key's rows to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Store state on disk instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_log = logging.getLogger(__name__)


def checkpoint_folder(output_dir: str) -> str:
    """Return a stream's checkpoint path, colocated with its output because the two are only valid together."""
    return f"{output_dir}/checkpoint"


def _warn_of_dropped_rows(query: StreamingQuery) -> None:
    n_dropped = sum(
        operator.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    if n_dropped:
        _log.warning(
            "%d rows arrived behind the watermark and were not counted.", n_dropped
        )


def with_cached_batch(write_batch: BatchWriter) -> BatchWriter:
    """Wrap `write_batch` to materialize and cache each batch while it is written, skipping empty batches.

    Use this for writers that read a batch several times, and for stateful streams, which only commit
    their state when the whole batch is consumed.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if batch.count():
                write_batch(batch, batch_id)

    return on_batch


def run_stream(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: BatchWriter,
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Run a streaming query that calls `write_batch` with each micro-batch and its batch ID.

    On restart, Spark replays the uncommitted batch with the same ID, so `write_batch` must overwrite its
    earlier output for that ID. With an `interval` such as '1 minute', the query runs until it is stopped;
    otherwise it processes the available data and returns.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(stream_df.sparkSession, _STREAM_SETTINGS):
        query = writer.start(checkpointLocation=checkpoint_folder(output_dir))
    try:
        query.awaitTermination()
    finally:
        query.stop()
    _warn_of_dropped_rows(query)
