"""Token counting backed by a persistent cache, so each distinct text is tokenized only once."""

import hashlib
import json
import re
from collections.abc import Callable
from functools import partial

import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, unhex

from tallyard.llm import arrays
from tallyard.llm.frames import add_columns, columns_except, checkpoint, text_or_empty
from tallyard.llm.tokenizer_files import read_tokenizer
from tallyard.llm.workers import BoundedCache, once_per_worker
from tallyard.operators.skew import lookup
from tallyard.sources.folders import Folder

_CACHE_SCHEMA = "digest binary, n_tokens long"
# Unicode whitespace. Byte-level tokenizers always start a new token at the start of a whitespace run.
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[{_WHITE_SPACE}]*[^{_WHITE_SPACE}]+|[{_WHITE_SPACE}]+")


def _encodes_word_by_word(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    uses_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    whitespace_tokens = [
        token
        for token in config.get("added_tokens", [])
        if token["lstrip"]
        or token["rstrip"]
        or re.search(f"[{_WHITE_SPACE}]", token["content"])
    ]
    return uses_regex and not (
        pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
        or whitespace_tokens
    )


class TokenCounter:
    """Counts tokens with the `tokenizers` library, caching per word when words are encoded independently."""

    def __init__(self, tokenizer_json: bytes):
        tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = _encodes_word_by_word(json.loads(tokenizer_json))
        self._counts = BoundedCache(
            lambda text: len(tokenizer.encode(text, add_special_tokens=False))
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`, without adding special tokens."""
        return sum(
            map(
                self._counts.__getitem__,
                _WORD.findall(text) if self._by_word else [text],
            )
        )


def _read_cache(spark: SparkSession, path: str) -> DataFrame:
    if not Folder(spark, path).find("part-*"):
        return spark.sql(
            "SELECT CAST(NULL AS binary) AS digest, CAST(NULL AS long) AS n_tokens WHERE false"
        )
    return spark.read.schema(_CACHE_SCHEMA).parquet(path)


def _find_cache_misses(contents_df: DataFrame, cache_df: DataFrame) -> DataFrame:
    """Return one row per uncached `digest`, with its `content`.

    The missing digests are checkpointed first so that Spark knows their size and, if there are few, can
    filter on them during the scan.
    """
    missing_df = checkpoint(
        contents_df.select("digest").distinct().join(cache_df, "digest", "left_anti")
    )
    return contents_df.dropDuplicates(["digest"]).join(
        missing_df, "digest", "left_semi"
    )


def count_tokens(
    docs_df: DataFrame,
    tokenizer_file: str,
    cache_dir: str,
    *,
    normalize: Callable[[Column], Column] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_tokens`, tokenizing only distinct uncached texts and appending their counts to `cache_dir`.

    Before counting and hashing, nulls become empty strings and `normalize` is applied if given. The cache
    is partitioned by a hash of the tokenizer file and library version, and keyed by the SHA-256 of the
    text. Document IDs are not used. Duplicate entries from concurrent runs are harmless.

    Only digests are joined to the cache. If the missing digests are small enough to broadcast, cached texts
    are not shuffled; otherwise texts are shuffled once, after map-side deduplication.
    """
    spark = docs_df.sparkSession
    tokenizer_json = read_tokenizer(spark, tokenizer_file)
    path = f"{cache_dir}/tokenizer={hashlib.sha256(tokenizer_json + tokenizers.__version__.encode()).hexdigest()}"
    content = (
        coalesce(normalize(text_or_empty(text_col)), lit(""))
        if normalize
        else text_or_empty(text_col)
    )
    digest = unhex(sha2(content, 256)).alias("digest")
    get_counter = once_per_worker(spark, partial(TokenCounter, tokenizer_json))

    def count(texts) -> list:
        return [[get_counter().count(text) for text in arrays.to_strings(texts)]]

    misses_df = _find_cache_misses(
        docs_df.select(digest, content.alias("content")), _read_cache(spark, path)
    )
    add_columns(misses_df, count, "n_tokens long", col("content")).drop(
        "content"
    ).write.mode("append").parquet(path)

    counts_df = _read_cache(spark, path).dropDuplicates(["digest"])
    keyed_df = docs_df.select(
        digest, struct(*columns_except(docs_df, ["n_tokens"])).alias("row")
    )
    return lookup(keyed_df, counts_df, "digest").select("row.*", "n_tokens")
