"""Parse raw log lines into structured records and multiline entries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    sort_array,
    struct,
)

from tallyard.operators.logs import parse_console_lines, parse_logs
from tallyard.sources.tables import read_table

LINE_KEY = ["job_id", "line_no"]
# Each block spans 2**10 line numbers, so block size is bounded regardless of log length.
BLOCK_ID_EXPR = "shiftright(line_no, 10)"


def deduplicate_lines(logs: DataFrame, *columns: str) -> DataFrame:
    """Return distinct lines with their text and any extra `columns`. Log shipping can deliver duplicates."""
    return logs.select(*LINE_KEY, "line_text", *columns).distinct()


def group_lines_into_blocks(
    logs: DataFrame, keys: Sequence[str], fields: Sequence[str] = ("line_text",)
) -> DataFrame:
    """Group each log's consecutive lines by `block` into sorted, deduplicated `lines` arrays.

    Order-dependent processing runs per block, so a very large log is distributed across tasks.
    """
    lines = sort_array(collect_set(struct("line_no", *fields)))
    return logs.groupBy(*keys, expr(BLOCK_ID_EXPR).alias("block")).agg(
        lines.alias("lines")
    )


def parse_records_with_levels(logs: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Return records with a level in `levels`. Only lines containing one, or a possible escape of one, are parsed."""
    prefilter = " OR ".join(
        f"contains(line_text, r'{text}')" for text in [*levels, "\\u00"]
    )
    return parse_logs(logs.filter(prefilter), "line_text").filter(
        col("log_level").isin(*levels)
    )


def parsed_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse text and JSON log lines into timestamp, source, level and message. Other lines are kept unparsed."""
    parsed = parse_logs(
        deduplicate_lines(read_table(spark, tables_dir, "task_logs")), "line_text"
    )
    return parsed.select(
        *LINE_KEY,
        "layout",
        "logged_at",
        "filename",
        "lineno",
        "log_level",
        "message",
        "line_text",
    )


def console_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip ANSI colour codes from console output and parse lines in the full or simple layout."""
    parsed = parse_console_lines(
        deduplicate_lines(read_table(spark, tables_dir, "task_logs")), "line_text"
    )
    fields = ["logged_at", "filename", "lineno", "log_level", "message"]
    return parsed.select(*LINE_KEY, "is_coloured", "layout", *fields, "plain_text")


def _parse_block_entries(logs: DataFrame) -> DataFrame:
    """Build the log entries within each block. `at_edge` flags possible fragments of entries that span blocks."""
    parsed = parse_logs(logs, "line_text").withColumn(
        "text", expr("coalesce(message, line_text, '')")
    )
    starts_expr = "array_compact(transform(lines, (line, i) -> IF(i = 0 OR line.logged_at IS NOT NULL, i, NULL)))"
    entries_expr = r"""zip_with(starts, array_append(slice(starts, 2, size(starts)), size(lines)), (start, stop) -> struct(
        lines[start].line_no AS line_no,
        lines[start].logged_at AS logged_at,
        lines[start].log_level AS log_level,
        BIGINT(stop - start) AS n_lines,
        array_join(transform(sequence(start, stop - 1), i -> lines[i].text), '\n') AS full_message
    ))"""
    blocks = group_lines_into_blocks(
        parsed, ["job_id"], ["logged_at", "log_level", "text"]
    )
    return (
        blocks.withColumn("starts", expr(starts_expr))
        .withColumn("last_pos", expr("size(starts) - 1"))
        .selectExpr("job_id", "last_pos", f"posexplode({entries_expr}) AS (pos, entry)")
        .selectExpr(
            "job_id", "entry.*", "pos = last_pos OR entry.logged_at IS NULL AS at_edge"
        )
    )


def _merge_entries_across_blocks(fragments: DataFrame) -> DataFrame:
    """Merge each continuation fragment into the nearest preceding timestamped fragment in the same log."""
    window = (
        Window.partitionBy("job_id")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    messages = sort_array(collect_list(struct("line_no", "full_message")))[
        "full_message"
    ]
    return (
        fragments.withColumn("entry", count("logged_at").over(window))
        .groupBy("job_id", "entry")
        .agg(
            F.min("line_no").alias("line_no"),
            F.max("logged_at").alias("logged_at"),
            F.max("log_level").alias("log_level"),
            F.sum("n_lines").alias("n_lines"),
            array_join(messages, "\n").alias("full_message"),
        )
        .drop("entry")
    )


def multiline_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each log record with its continuation lines, such as a stack trace.

    Lines before a log's first record form a separate entry. Entries are built within each block,
    and only the one or two at its boundaries are shuffled again to be merged across blocks.
    """
    entries = _parse_block_entries(read_table(spark, tables_dir, "task_logs"))
    return (
        entries.filter("NOT at_edge")
        .drop("at_edge")
        .unionByName(_merge_entries_across_blocks(entries.filter("at_edge")))
    )
