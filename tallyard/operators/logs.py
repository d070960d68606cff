"""Parse log lines and log file paths."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnull,
    lit,
    regexp_replace,
    split,
    transform,
    try_element_at,
    when,
)

from tallyard.functions import json_text
from tallyard.functions.binding import let, with_once

# Text records have the format `[TIME] {FILE:NUMBER} LEVEL - MESSAGE`, with single or double braces.
_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}"
_FILE = r"[^{}:]++"
_LINE_NUMBER = r"[0-9]{1,9}"
_LEVEL = r"[A-Z]++"
_HEADER = rf"\A\[{_TIME}\] \{{(?:{_FILE}:{_LINE_NUMBER}|\{{{_FILE}:{_LINE_NUMBER}\}})\}} {_LEVEL} - "
_SIMPLE_HEADER = rf"\A({_TIME}) ({_LEVEL} - )"
_COLOUR_CODE = r"\x1b\[[0-9;]*+m"

# The same five fields in a JSON record, as (name, JSON type, validation pattern).
_JSON_FIELDS = (
    ("asctime", "string", _TIME),
    ("filename", "string", _FILE),
    ("lineno", "number", _LINE_NUMBER),
    ("levelname", "string", _LEVEL),
    ("message", "string", r"(?s:.*)"),
)
# Fast path for typical logger output: exactly these fields, in this order, with no escape sequences.
_PLAIN_JSON = (
    rf'\A\{{"asctime": ?"({_TIME})", ?"filename": ?"([^{{}}:"\\\x00-\x1f]++)", ?"lineno": ?(0|[1-9][0-9]{{0,8}}), ?'
    rf'"levelname": ?"({_LEVEL})", ?"message": ?"({json_text.UNESCAPED_CHARACTER}*+)"\}}\z'
)

# Log file paths have the format `WORKFLOW/TASK/RUN_TIME/ATTEMPT.log`.
_PATH = r"\A[^/]++/[^/]++/(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\+00:00/[0-9]{1,9}\.log\z"


def _format_json_record(members: Column) -> Column:
    def extract_field(name: str, json_type: str, pattern: str) -> Column:
        def get_valid_value(member: Column) -> Column:
            return when(
                (member["kind"] == json_type)
                & member["value"].rlike(rf"\A{pattern}\z"),
                member["value"],
            )

        matching_members = F.filter(members, lambda member: member["key"] == name)
        return try_element_at(transform(matching_members, get_valid_value), lit(-1))

    time, file, lineno, level, message = (extract_field(*spec) for spec in _JSON_FIELDS)
    return concat(
        lit("["),
        time,
        lit("] {"),
        file,
        lit(":"),
        lineno,
        lit("} "),
        level,
        lit(" - "),
        message,
    )


@cache
def _to_text_record(line_col: str) -> Column:
    """Normalize a text or JSON log line to the text layout. Return null if it matches neither."""
    line = col(line_col)
    return (
        when(line.rlike(_HEADER), line)
        .when(
            line.rlike(_PLAIN_JSON),
            regexp_replace(line, _PLAIN_JSON, "[$1] {$2:$3} $4 - $5"),
        )
        .when(
            json_text.starts_with_object(line) & json_text.is_strict_json(line),
            let(json_text.object_members(line), _format_json_record),
        )
    )


def _with_log_fields(
    df: DataFrame, record: Column, layout: Column, fallback_layout: str
) -> DataFrame:
    """Add the five fields of a text `record` and its `layout`, using `fallback_layout` if it has no valid timestamp."""
    timestamp_sql = (
        "try_cast(replace(substr(_record, 2, 23), ',', '.') AS TIMESTAMP_NTZ)"
    )
    # The record already matched the header, so splitting on delimiters is safe and much faster than a regex.
    return (
        with_once(df, "_record", record)
        .withColumn("logged_at", expr(timestamp_sql))
        .withColumn(
            "layout", when(isnull("logged_at"), fallback_layout).otherwise(layout)
        )
        .withColumn(
            "_head",
            expr(
                "CASE WHEN logged_at IS NOT NULL THEN substring_index(_record, '} ', 1) END"
            ),
        )
        .withColumn("_tail", expr("substr(_record, length(_head) + 3)"))
        .selectExpr(
            "*",
            "substring_index(substring_index(_head, '{', -1), ':', 1) AS filename",
            "INT(substring_index(substring_index(_head, ':', -1), '}', 1)) AS lineno",
            "substring_index(_tail, ' ', 1) AS log_level",
            "substr(_tail, instr(_tail, ' ') + 3) AS message",
        )
        .drop("_record", "_head", "_tail")
    )


def parse_logs(df: DataFrame, line_col: str) -> DataFrame:
    """Parse each line, adding `layout`, `logged_at`, `filename`, `lineno`, `log_level` and `message`.

    The layout is 'text' or 'json' for valid records. All other lines, including those with an invalid
    date, are 'raw' and have nulls in the five parsed fields.
    """
    layout = when(col(line_col).startswith("["), "text").otherwise("json")
    return _with_log_fields(df, _to_text_record(line_col), layout, "raw")


def parse_console_lines(df: DataFrame, line_col: str) -> DataFrame:
    """Add `plain_text` (ANSI colour codes stripped), the `parse_logs` columns parsed from it, and `is_coloured`.

    The layout is 'full' for the text layout, 'simple' for `TIME LEVEL - MESSAGE` (no filename or line
    number), and 'other' for anything else.
    """
    plain_text = col("plain_text")
    full_record = regexp_replace(plain_text, _SIMPLE_HEADER, "[$1] {-:0} $2")
    record = when(plain_text.rlike(_HEADER), plain_text).when(
        plain_text.rlike(_SIMPLE_HEADER), full_record
    )
    layout = when(plain_text.startswith("["), "full").otherwise("simple")
    stripped_df = with_once(
        df, "plain_text", regexp_replace(line_col, _COLOUR_CODE, "")
    )
    location = {
        name: when(col("layout") == "full", col(name))
        for name in ("filename", "lineno")
    }
    is_coloured = ~plain_text.eqNullSafe(col(line_col))
    return _with_log_fields(stripped_df, record, layout, "other").withColumns(
        {**location, "is_coloured": is_coloured}
    )


def parse_log_paths(df: DataFrame, path_col: str) -> DataFrame:
    """Add `workflow_name`, `task_name`, `run_ts` and `attempt` parsed from each path; all null if it is malformed."""
    path = col(path_col)
    fields = {
        "workflow_name": "_parts[0]",
        "task_name": "_parts[1]",
        "attempt": "INT(replace(_parts[3], '.log'))",
    }
    return (
        with_once(df, "_parts", when(path.rlike(_PATH), split(path, "/")))
        .withColumn("run_ts", expr("try_cast(left(_parts[2], 19) AS TIMESTAMP_NTZ)"))
        .withColumns(
            {
                name: expr(f"IF(run_ts IS NULL, NULL, {value})")
                for name, value in fields.items()
            }
        )
        .drop("_parts")
    )
