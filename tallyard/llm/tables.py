"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality BIGINT",
}


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema, widening narrower numeric types in the files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
