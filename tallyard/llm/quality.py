"""A fastText-style classifier over averaged embeddings of hashed words and character n-grams (Joulin et al., 2016)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyard.llm import arrays
from tallyard.llm.frames import CHUNK_BYTES, add_columns, column, text_or_empty
from tallyard.llm.training import bounded_sample
from tallyard.llm.workers import once_per_worker

_BUCKET_BITS = 18
_CHARACTER_ORDERS = 3
_ADAGRAD_FLOOR = 0.1
# The bias is updated at full weight on every step, so it uses a lower learning rate than the other parameters.
_BIAS_RATE = 0.02


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and per-text offsets for each feature type. Features are case-sensitive."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - _BUCKET_BITS)).view(np.int64)

    def lag_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        shifted = np.concatenate(([arrays.STRIDE], hashes))
        shifted[offsets] = arrays.STRIDE
        return shifted[:-1]

    word_hashes, offsets = arrays.hash_words(*arrays.from_binary(texts))
    yield to_buckets(word_hashes), offsets
    # Hashing bigrams by difference maps all doubled words to one bucket, so repetition is learned as a single feature.
    yield to_buckets(word_hashes - lag_hashes(word_hashes, offsets)), offsets
    texts = arrays.to_strings(texts)
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    offsets, context = arrays.counts_to_offsets(
        [len(text) for text in texts]
    ), np.uint64(1)
    for _ in range(_CHARACTER_ORDERS):
        ngrams = (context + code_points) * arrays.STRIDE
        yield to_buckets(ngrams), offsets
        context = lag_hashes(ngrams ^ (ngrams >> 32), offsets)


def _build_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    keys = np.concatenate(
        [
            arrays.offsets_to_parent_indices(offsets) << _BUCKET_BITS | buckets
            for buckets, offsets in _extract_features(texts)
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    for start, end in pairwise(
        np.searchsorted(keys >> _BUCKET_BITS, np.arange(len(texts) + 1))
    ):
        buckets = (keys[start:end] % (1 << _BUCKET_BITS)).astype(np.int32)
        yield buckets, (counts[start:end] / counts[start:end].sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket embeddings and the softmax layer that maps a text's mean embedding to two class probabilities."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def _fit(
    bags: list, labels: np.ndarray, n_dimensions: int, epochs: int, learning_rate: float
) -> QualityModel:
    """Fit the model with stochastic gradient descent, one text per step.

    Averaging gives each feature a tiny weight, so each embedding's updates are scaled by its past gradients (AdaGrad).
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _BUCKET_BITS, n_dimensions), np.float32)
    output = rng.normal(size=(2, n_dimensions)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    grad_sq_sums = np.full(len(embeddings), _ADAGRAD_FLOOR, np.float32)
    order = [
        index for _ in range(epochs) for index in rng.permutation(len(bags)).tolist()
    ]
    for step, index in enumerate(order):
        (buckets, frequencies), rate = bags[index], learning_rate * (
            1 - step / len(order)
        )
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        error = _softmax(output @ mean + bias)
        error[labels[index]] -= 1
        gradient = error @ output
        grad_sq_sums[buckets] = updated_sums = grad_sq_sums[
            buckets
        ] + frequencies**2 * (gradient @ gradient)
        embeddings[buckets] = vectors - np.outer(
            rate * frequencies / np.sqrt(updated_sums), gradient
        )
        output -= rate * np.outer(error, mean)
        bias -= rate * _BIAS_RATE * error
    return QualityModel(embeddings, output, bias)


def train_quality_model(
    labelled_docs: DataFrame,
    *,
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
    n_dimensions: int = 8,
    epochs: int = 4,
    learning_rate: float = 3.0,
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train a binary classifier on a random sample of at most `max_rows` rows and `max_bytes` of text.

    Rows not labelled 0 or 1 are ignored, and duplicate rows count once. Training is deterministic
    regardless of partitioning. With no training rows, the model scores every text 0.5.
    """
    examples = labelled_docs.select(
        column(label_col).cast("int").alias("label"),
        text_or_empty(text_col).alias("text"),
    )
    sample = bounded_sample(
        examples.filter(col("label").isin(0, 1)), max_rows, max_bytes
    )
    sample = sample.toArrow().sort_by([("text", "ascending"), ("label", "ascending")])
    texts = sample["text"].combine_chunks()
    chunks = arrays.slices_by_size(arrays.from_binary(texts)[1], CHUNK_BYTES)
    bags = [bag for rows in chunks for bag in _build_feature_bags(texts[rows])]
    return _fit(bags, sample["label"].to_numpy(), n_dimensions, epochs, learning_rate)


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add `quality_score`, the probability of label 1. Null or empty texts have no features, so only the bias applies.

    Uses only the text column and requires no shuffle.
    """
    # The output layer is linear, so apply it to the embeddings up front; tasks then average two logits per feature.
    weights = model.output @ model.embeddings.T
    get_weights = once_per_worker(docs.sparkSession, lambda: weights)
    bias = model.bias[:, None]

    def score_batch(texts: pa.Array) -> list:
        totals = np.zeros((2, len(texts)))
        counts = np.zeros(len(texts))
        for buckets, offsets in _extract_features(texts):
            counts += (lengths := np.diff(offsets))
            totals[:, lengths > 0] += np.add.reduceat(
                get_weights().take(buckets, axis=1), offsets[:-1][lengths > 0], axis=1
            )
        return [_softmax(totals / np.maximum(counts, 1) + bias)[1]]

    return add_columns(
        docs, score_batch, "quality_score double", text_or_empty(text_col)
    )
