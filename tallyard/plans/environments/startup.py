"""Jobs that report on environment startup scripts and the variables they set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from tallyard.functions.binding import let
from tallyard.functions.json_text import last_value_wins
from tallyard.functions.secrets import MASK, mask_uri_password, is_sensitive
from tallyard.operators.masking import mask_fields
from tallyard.operators.skew import lookup
from tallyard.operators.text import drop_lines
from tallyard.sources.files import write_report, write_table
from tallyard.sources.folders import output_folder
from tallyard.sources.tables import read_table

# Python version that the images are built for.
PYTHON_VERSION = "3.10"
# Exit code returned by `timeout` when a command exceeds its time limit.
TIMEOUT_EXIT_CODE = 124
TIME_LIMIT_S = 300
# Matches read-only declarations in a shell variable dump. These variables cannot be reloaded.
READ_ONLY_DECLARATION = r"^declare -[aAilnrtux]*r "

_WRITABLE_ASSIGNMENT = (
    r'(?md)^declare -(?:-|[A-Za-z]++(?<!r)) ([A-Za-z0-9_]++)="((?:[^"\\\n]++|\\.)*+)"$'
)
# Match any assignment in a dump, capturing its flags, name and value ("...", $'...' or an array).
_QUOTED = r""""(?:[^"\\]++|\\.)*+"|\$'(?:[^'\\]++|\\.)*+'"""
_ANY_ASSIGNMENT = (
    rf"""(?smd)^declare -(\S++) (\w++)=({_QUOTED}|\((?:{_QUOTED}|[^")])*+\))\r?$"""
)


def _parse_declared_variables() -> Column:
    """Parse the writable scalar variables in `startup_dump` into an ordered array of `(key, value)` structs."""
    names, raw_values = (
        regexp_extract_all("startup_dump", lit(_WRITABLE_ASSIGNMENT), group)
        for group in (1, 2)
    )
    values = transform(
        raw_values, lambda text: regexp_replace(text, r"(?s)\\(.)", "$1")
    )
    return zip_with(
        names,
        values,
        lambda name, value: struct(name.alias("key"), value.alias("value")),
    )


def extract_startup_settings(environments: DataFrame) -> DataFrame:
    """Return the variables set by each startup script as settings in the 'startup' layer."""
    return environments.select(
        "env_id", posexplode(_parse_declared_variables())
    ).selectExpr(
        "pos AS setting_id",
        "env_id",
        "'startup' AS layer",
        "col.key AS setting_name",
        "col.value AS setting_value",
    )


def evaluate_startup_outcomes(
    environments: DataFrame, python_version: str = PYTHON_VERSION
) -> DataFrame:
    """Return the script outcome, reloadable variables and Python version check for each environment."""
    outcome = (
        when(isnull("startup_exit"), "skipped")
        .when(col("startup_exit") == TIMEOUT_EXIT_CODE, "timed_out")
        .otherwise("finished")
    )
    python_ok = (
        concat("python_version", lit("."))
        .startswith(f"{python_version}.")
        .eqNullSafe(True)
    )
    return drop_lines(environments, "startup_dump", READ_ONLY_DECLARATION).select(
        "env_id",
        outcome.alias("outcome"),
        col("startup_dump").alias("stored_env"),
        "n_kept",
        "n_dropped",
        python_ok.alias("python_ok"),
    )


def startup_script_check(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    python_version: str = PYTHON_VERSION,
) -> DataFrame:
    """Check that each startup script finished in time and left the expected Python version active.

    Writes the results to `dumps`, with read-only declarations removed from each variable dump. Timeouts
    and version mismatches are reported in `problems` and never fail the job.
    """
    output_path = output_folder(spark, output_dir)
    outcomes = evaluate_startup_outcomes(
        read_table(spark, tables_dir, "environments"), python_version
    )
    result = write_table(outcomes, f"{output_path}/dumps")
    problem_messages = array(
        when(col("outcome") == "timed_out", "the startup script timed out"),
        when(~col("python_ok"), f"the interpreter is not Python {python_version}"),
    )
    problems = result.select(
        "env_id", explode(array_compact(problem_messages)).alias("problem")
    )
    line = format_string("Environment %d: %s.", "env_id", "problem")
    write_report(problems.withColumn("line", line), "line", f"{output_path}/problems")
    return result


def startup_time_report(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    limit_s: int = TIME_LIMIT_S,
) -> DataFrame:
    """Report each startup script's duration, its time remaining under the limit and the median for its image.

    `run_seconds` is null unless the script finished without timing out and has a valid duration. Writes one
    line per environment to `report`. Timeouts are reported there and never fail the job.
    """
    output_path = output_folder(spark, output_dir)
    exit_code = col("startup_exit")
    seconds = col("startup_seconds")
    has_valid_duration = (
        (exit_code != TIMEOUT_EXIT_CODE) & (seconds >= 0) & (seconds < 1e9)
    )
    # Wrap the tag in a struct to make the join key null-safe.
    durations = read_table(spark, tables_dir, "environments").withColumns(
        {
            "run_seconds": when(has_valid_duration, seconds).cast("decimal(18,3)"),
            "image": struct("image_tag"),
        }
    )
    # Partial aggregation shuffles one count per distinct millisecond value instead of one row per environment.
    median = F.median((col("run_seconds") * 1000).cast("long")) / 1000
    duration_text = concat(
        lit("Execution time: "), col("run_seconds").cast("string"), lit("s.")
    )
    report = (
        when(exit_code.isNull(), "No startup script found, skipping execution.")
        .when(
            exit_code == TIMEOUT_EXIT_CODE,
            f"Startup script timed out after {limit_s} seconds.",
        )
        .otherwise(
            concat_ws(" ", lit("Finished running startup script."), duration_text)
        )
    )
    times = lookup(
        durations,
        durations.groupBy("image").agg(median.alias("image_median_seconds")),
        "image",
    ).select(
        "env_id",
        "image_tag",
        "run_seconds",
        (limit_s - col("run_seconds")).cast("decimal(18,3)").alias("spare_seconds"),
        "image_median_seconds",
        report.alias("report"),
    )
    result = write_table(times, f"{output_path}/times")
    write_report(result, "report", f"{output_path}/report")
    return result


def _redacted_variables(keywords: Sequence[str]) -> Column:
    """Return a map of all assigned, writable variables in `startup_dump`, with embedded secrets masked."""

    def parse_assignment(assignment: Column) -> Column:
        flags, name, raw_value = (
            regexp_extract(assignment, _ANY_ASSIGNMENT, group) for group in (1, 2, 3)
        )
        array_keys = when(
            raw_value.startswith("("),
            regexp_replace(raw_value, f"(?s)=(?:{_QUOTED})", ""),
        )
        value = (
            when(
                raw_value.startswith('"'),
                regexp_replace(raw_value, r'(?s)\\(.)|"', "$1"),
            )
            .when(is_sensitive(array_keys, keywords), MASK)
            .otherwise(raw_value)
        )
        return when(
            ~flags.endswith("r"),
            struct(name.alias("identity"), mask_uri_password(value).alias("value")),
        )

    assignments = regexp_extract_all("startup_dump", lit(_ANY_ASSIGNMENT), 0)
    return map_from_entries(
        let(array_compact(transform(assignments, parse_assignment)), last_value_wins)
    )


def masked_startup_variables(
    spark: SparkSession, tables_dir: str, *, keywords: Sequence[str] = ()
) -> DataFrame:
    """Return the variables set by each startup script as a JSON object, with secrets masked.

    Scripts often export tokens and connection strings, so raw dumps are unsafe to attach to support requests.
    Values may span multiple lines. Arrays are left unparsed, or fully masked if any key is sensitive.
    `keywords` marks additional names as sensitive.
    """
    return (
        read_table(spark, tables_dir, "environments")
        .filter("startup_dump IS NOT NULL")
        .withColumn("variables", _redacted_variables(keywords))
        .transform(mask_fields, "variables", keywords)
        .selectExpr(
            "env_id",
            "size(variables) AS n_variables",
            "to_json(variables) AS variables_json",
        )
    )
