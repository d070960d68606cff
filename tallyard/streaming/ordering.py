"""Feed a stateful stream in time order and in bounded steps, regardless of file arrival order.

A watermark only advances between batches. Processing a backlog as one batch would load all of it into
state, while processing it file by file would drop rows from older files that fall behind the watermark.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from tallyard.functions.times import timestamp_literal, truncate_to_minute
from tallyard.sources.files import write_table
from tallyard.sources.folders import Folder, StagedSteps, stage
from tallyard.streaming.runner import BatchWriter, run_stream

ROWS_PER_STEP = 50_000_000


def _compute_step_ranges(
    df: DataFrame, time_col: str, rows_per_step: int
) -> list[tuple[datetime, datetime]]:
    """Return each step's min and max timestamp. Steps cover whole minutes, so the ranges are deterministic."""
    minute_stats = df.groupBy(truncate_to_minute(col(time_col))).agg(
        count("*").alias("n"),
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
    )
    step = floor((F.sum("n").over(Window.orderBy("first")) - col("n")) / rows_per_step)
    step_ranges = (
        minute_stats.withColumn("step", step)
        .groupBy("step")
        .agg(F.min("first"), F.max("last"))
    )
    return sorted((start, end) for _, start, end in step_ranges.collect())


def run_in_time_order(
    stream_df: DataFrame,
    time_col: str,
    transform: Callable[[DataFrame], DataFrame],
    output_dir: str,
    write_batch: BatchWriter,
    rows_per_step: int = ROWS_PER_STEP,
    interval: str | None = None,
) -> None:
    """Like `run_stream(transform(stream_df), ...)`, but `transform` receives all available rows in `time_col` order.

    A stateless stream reads and sorts the new files, then writes them to the `feed` directory in steps of
    `rows_per_step` rows, plus at most one extra minute of data. The stateful stream processes each step as
    one micro-batch. Completed steps are not rewritten, so a restart does not produce duplicates.
    """
    spark = stream_df.sparkSession
    feed_dir = f"{output_dir}/feed"

    def process_steps(df: DataFrame, batch_id: int) -> None:
        for step_no, (start, end) in enumerate(
            _compute_step_ranges(df, time_col, rows_per_step)
        ):
            step_dir = f"{feed_dir}/{batch_id}-{step_no}"
            if not Folder(spark, step_dir).is_complete():
                write_table(
                    df.filter(
                        col(time_col).between(
                            timestamp_literal(start), timestamp_literal(end)
                        )
                    ),
                    step_dir,
                )
                Folder(spark, step_dir).mark_complete()
            if not Folder(spark, feed_dir).find(f"{batch_id}-{step_no + 1}"):
                run_stream(
                    transform(
                        spark.readStream.schema(stream_df.schema).parquet(
                            f"{feed_dir}/*"
                        )
                    ),
                    output_dir,
                    write_batch,
                )

    def sort_and_process_batch(batch: DataFrame, batch_id: int) -> None:
        with StagedSteps() as staged:
            # Sort each file by time so that a step scans only its own time range.
            process_steps(
                stage(batch.distinct().sortWithinPartitions(time_col)), batch_id
            )
            staged.remove_all()

    run_stream(
        stream_df.filter(col(time_col).isNotNull()),
        f"{output_dir}/intake",
        sort_and_process_batch,
        interval,
    )
