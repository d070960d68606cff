"""Payload ingestion jobs: reading, filtering, validation and flattening."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyard import period
from tallyard.operators.days import filter_lookback
from tallyard.operators.payloads import explode_amounts, parse_amounts
from tallyard.sources.files import read_payloads
from tallyard.sources.tables import read_table


def scan_landing_folders(
    spark: SparkSession, lines_dir: str, files_dir: str
) -> DataFrame:
    """Read raw payloads from the landing directories, along with their source files.

    `lines_dir` holds one payload per line. `files_dir` holds one payload per file, which is the only
    layout that supports multiline payloads.
    """
    line_payloads = read_payloads(spark, lines_dir).selectExpr("'line' AS layout", "*")
    file_payloads = read_payloads(spark, files_dir, whole_file=True).selectExpr(
        "'file' AS layout", "*"
    )
    return line_payloads.unionByName(file_payloads)


def payload_lookback(
    spark: SparkSession,
    tables_dir: str,
    *,
    as_of: datetime = period.AS_OF,
    days: int = 2
) -> DataFrame:
    """Select raw payloads with `event_ts` in the last `days` complete days, for a new daily job's initial load."""
    return filter_lookback(
        read_table(spark, tables_dir, "order_payloads"), "event_ts", as_of, days
    )


def payload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each payload is valid for monetary totals, with the reason if it is not."""
    parsed = parse_amounts(
        read_table(spark, tables_dir, "order_payloads"), "payload", on_error="flag"
    )
    return parsed.selectExpr(
        "payload_id",
        "is_valid",
        "verdict",
        "BIGINT(array_size(amounts)) AS n_orders",
        "BIGINT(n_overridden) AS n_overridden",
    ).distinct()


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten valid payloads into one row per order, with the amount as an unrounded double."""
    payloads = (
        read_table(spark, tables_dir, "order_payloads").drop("received_at").distinct()
    )
    orders = explode_amounts(parse_amounts(payloads, "payload", on_error="flag"))
    return orders.selectExpr(
        "payload_id",
        "pos",
        "workflow_id",
        "event_ts",
        "order_id",
        "CAST(amount AS DOUBLE) AS amount",
    )
