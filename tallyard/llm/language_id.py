"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has its own Bloom filter, and all filters share the same hash functions. They are interleaved,
with one bit per language in every slot, so a single probe tests an n-gram against all languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    crc32,
    explode,
    floor,
    lit,
    shiftrightunsigned,
)

from tallyard.llm import arrays
from tallyard.llm.frames import add_columns, column, checkpoint, text_or_empty
from tallyard.llm.training import build_bitset, bounded_sample
from tallyard.llm.workers import once_per_worker
from tallyard.operators.skew import ordered_scan

UNDETERMINED = "und"

_ORDERS = (2, 3, 4)
_SLOT_BITS = 20
_N_PROBES = 2
# Minimum frequency for an n-gram to enter a language's filter, relative to its highest frequency in any language.
_MIN_RELATIVE_RATE = 0.1
# Minimum frequency per character. Without it, rare n-grams in a large corpus would saturate the filter.
_MIN_RATE = 1e-7
_TRIAL_ROWS, _TRIAL_BYTES = 20_000, 32 << 20
# A language's rejection threshold is this fraction of the 10th percentile of its held-out scores.
_SCORE_MARGIN, _LOW_QUANTILE = 0.6, 0.1
_N_FOLDS = 5
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _hash_ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their text indices for each order. N-grams spanning two texts get index `len(texts)`."""
    code_points, offsets = arrays.normalize_code_points(texts, "LM")
    text_indices = arrays.offsets_to_parent_indices(offsets)
    hashes = code_points * arrays.STRIDE
    for order in range(2, max(_ORDERS) + 1):
        hashes = (
            (hashes ^ (hashes >> 32))[:-1] + code_points[order - 1 :]
        ) * arrays.STRIDE
        text_indices[np.maximum(offsets[1:] - order + 1, 0)] = len(texts)
        if order in _ORDERS:
            yield hashes, text_indices[: len(hashes)]


def _probe_slots(hashes: np.ndarray, probe: int) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS * (probe + 1))).view(np.int64) & (
        (1 << _SLOT_BITS) - 1
    )


@dataclass(frozen=True)
class LanguageFilters:
    """A trained model. Bit `i % 8` of `planes[i // 8]` is the filter for `languages[i]` (1 MB per eight languages)."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: list[str]) -> np.ndarray:
        """Return the fraction of each text's n-grams found in each language's filter, corrected for false positives."""
        histograms = np.zeros((len(self.planes), (len(texts) + 1) * 256))
        for hashes, text_indices in _hash_ngrams(texts):
            slots = [_probe_slots(hashes, probe) for probe in range(_N_PROBES)]
            for plane, histogram in zip(self.planes, histograms):
                masks = np.bitwise_and.reduce(
                    [plane.take(slot_indices) for slot_indices in slots]
                )
                histogram += np.bincount(
                    text_indices << 8 | masks, minlength=len(histogram)
                )
        histograms = histograms.reshape(len(self.planes), -1, 256)[:, :-1]
        hits = np.hstack(histograms @ _BITS_OF_BYTE)[:, : len(self.languages)]
        hit_rates = hits / np.maximum(histograms[0].sum(axis=1, keepdims=True), 1)
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Return the predicted language and its score for each text, breaking ties alphabetically."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = self.shares(texts)
        has_letter = [any(map(str.isalpha, text)) for text in texts]
        predictions = [
            self.languages[i] if is_scorable else UNDETERMINED
            for i, is_scorable in zip(scores.argmax(axis=1), has_letter)
        ]
        return predictions, scores.max(axis=1).clip(0, 1) * has_letter


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language. Rows with a null n-gram hold character counts."""
    for batch in batches:
        language_ids = batch["language"].to_numpy()
        for language_id in np.unique(language_ids):
            texts = batch["text"].filter(language_ids == language_id)
            for row_slice in arrays.slices_by_size(
                arrays.from_binary(texts)[1], 1 << 19
            ):
                for hashes, text_indices in _hash_ngrams(
                    chunk := arrays.to_strings(texts[row_slice])
                ):
                    ngrams, counts = np.unique(
                        hashes[text_indices < len(chunk)].view(np.int64),
                        return_counts=True,
                    )
                    yield pa.record_batch(
                        {
                            "language": np.full(len(ngrams), language_id),
                            "ngram": ngrams,
                            "n": counts,
                        }
                    )
                n_chars = sum(map(len, chunk))
                yield pa.record_batch(
                    {
                        "language": [language_id],
                        "ngram": pa.nulls(1, pa.int64()),
                        "n": [n_chars],
                    }
                )


def _prepare_examples(labelled: DataFrame, text_col: str, label_col: str) -> DataFrame:
    examples = labelled.select(
        column(label_col).cast("string").alias("label"),
        text_or_empty(text_col).alias("text"),
    )
    return examples.filter(col("label").isNotNull() & (col("text") != ""))


def train_language_filters(
    labelled: DataFrame,
    *,
    max_rows: int | None = None,
    max_bytes: int | None = None,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageFilters:
    """Train a Bloom filter for each label from the n-gram counts of all its texts.

    Rows with a null label or no text are ignored, and duplicates count once. For a quick run, set `max_rows` or
    `max_bytes` to train on a sample balanced across labels; the unset limit defaults to 20,000 rows or 32 MB.
    """
    examples = _prepare_examples(labelled, text_col, label_col)
    if max_rows or max_bytes:
        examples = checkpoint(
            bounded_sample(
                examples, max_rows or _TRIAL_ROWS, max_bytes or _TRIAL_BYTES, by="label"
            )
        )
    languages = tuple(
        sorted(row.label for row in examples.select("label").distinct().collect())
    )
    language_id = (
        array_position(lit(list(languages)).cast("array<string>"), col("label")) - 1
    )
    indexed_examples = examples.distinct().select(language_id.alias("language"), "text")
    partial_counts = indexed_examples.mapInArrow(
        _count_ngrams, "language long, ngram long, n long"
    )
    totals = checkpoint(
        partial_counts.groupBy("language", "ngram").agg(F.sum("n").alias("n"))
    )
    char_counts = totals.filter("ngram IS NULL").selectExpr("language", "n AS n_chars")
    rates = totals.filter("ngram IS NOT NULL").join(broadcast(char_counts), "language")
    rates = rates.withColumn("rate", col("n") / col("n_chars")).filter(
        col("rate") >= _MIN_RATE
    )
    frequent_ngrams = rates.withColumn(
        "top", F.max("rate").over(Window.partitionBy("ngram"))
    )
    frequent_ngrams = frequent_ngrams.filter(
        col("rate") >= _MIN_RELATIVE_RATE * col("top")
    )

    n_slots = 1 << _SLOT_BITS
    n_planes = (len(languages) + 7) // 8
    probes = [
        shiftrightunsigned("ngram", 64 - _SLOT_BITS * (probe + 1)) % n_slots
        for probe in range(_N_PROBES)
    ]
    slots = frequent_ngrams.select("language", explode(array(*probes)).alias("slot"))
    bit_index = (floor(col("language") / 8) * n_slots + col("slot")) * 8 + col(
        "language"
    ) % 8
    bitset = build_bitset(slots.select(bit_index.alias("bit")), n_planes * n_slots // 8)
    planes = bitset.astype("<u8").view(np.uint8).reshape(n_planes, n_slots)
    n_set_bits = np.array(
        [np.count_nonzero(planes[i // 8] & (1 << i % 8)) for i in range(len(languages))]
    )
    return LanguageFilters(languages, planes, (n_set_bits / (n_slots + 1)) ** _N_PROBES)


def identify_languages(
    docs: DataFrame, model: LanguageFilters, *, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `lang_score`, the fraction of the text's n-grams that are typical of the predicted language.

    Texts that are null or have no letters get 'und' with score 0, as do all texts if the model is empty.
    Reads only the text column and requires no shuffle.
    """
    get_model = once_per_worker(docs.sparkSession, lambda: model)
    output_schema = "lang_pred string, lang_score double"
    return add_columns(
        docs,
        lambda texts: get_model().predict(arrays.to_strings(texts)),
        output_schema,
        text_or_empty(text_col),
    )


def _score_quantiles(scored: DataFrame, quantile: float) -> dict[str, float]:
    """Compute the exact, interpolated `lang_score` quantile per label without collecting its scores in one task."""
    score_counts = checkpoint(
        scored.groupBy("label", col("lang_score").alias("score")).agg(
            count("*").alias("n")
        )
    )
    target_ranks = score_counts.groupBy("label").agg(
        ((F.sum("n") - 1) * quantile).alias("place")
    )
    ranked = ordered_scan(
        score_counts,
        ["label"],
        ["score"],
        running={"through": "n"},
        following={"higher": "score"},
    )
    quantile_rows = ranked.join(broadcast(target_ranks), "label").filter(
        "through - n <= place AND place < through"
    )
    quantile_expr = (
        "score + greatest(place - (through - 1), 0) * zeroifnull(higher - score)"
    )
    return dict(quantile_rows.selectExpr("label", quantile_expr).collect())


def compute_rejection_thresholds(
    labelled: DataFrame, *, text_col: str = "text", label_col: str = "lang"
) -> dict[str, float]:
    """Return, for each label, the `lang_score` below which a text is treated as an unknown language.

    Uses every distinct labelled text: one fifth is held out and scored by filters trained on the rest. Thresholds
    are per language because scores depend on the script and the number of examples. Languages with no correctly
    classified held-out text get no threshold.
    """
    examples = _prepare_examples(labelled, text_col, label_col)
    is_held_out = crc32("text") % _N_FOLDS == 0
    model = train_language_filters(examples.filter(~is_held_out), label_col="label")
    correct_predictions = identify_languages(
        examples.filter(is_held_out).distinct(), model
    ).filter(col("lang_pred") == col("label"))
    return {
        label: score * _SCORE_MARGIN
        for label, score in _score_quantiles(correct_predictions, _LOW_QUANTILE).items()
    }
