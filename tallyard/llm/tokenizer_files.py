"""Locate and read tokenizer vocabulary files."""

import os

from pyspark.sql import SparkSession

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path to `file_name` in `directory`, which defaults to the local directory in $TOKENIZER_DIR."""
    if directory is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name the folder that holds {file_name}, or set TOKENIZER_DIR."
        )
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{file_name}"


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file as bytes from any file system that Spark supports."""
    return bytes(
        spark.read.format("binaryFile").load(path).select("content").first()[0]
    )
