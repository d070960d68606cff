"""Deduplicate exact substrings across a corpus using suffix arrays, keeping the first occurrence.

A *window* is a substring of `min_bytes` bytes. Its *anchor* (minimizer) is its 32-byte substring with the smallest
hash, so equal windows have equal anchors. Consecutive windows usually share an anchor and are shuffled together as
a *segment*. Segments with the same anchor form a *bucket*, which contains every occurrence of each of its windows;
these are adjacent in the bucket's suffix array. No corpus-wide suffix array is built.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tallyard.llm import arrays
from tallyard.llm.frames import (
    CHUNK_BYTES,
    DOC_KEY,
    add_columns,
    join_by_doc_key,
    select_keyed_texts,
    checkpoint,
    text_or_empty,
)
from tallyard.llm.suffix_array import build_suffix_arrays
from tallyard.operators.skew import lookup
from tallyard.sources.folders import StagedSteps

_ANCHOR_BYTES = 32
_SORT_BATCH_BYTES = 1 << 19
_POSITION_KEY = [*DOC_KEY, "start"]
_SEGMENTS_SCHEMA = (
    "doc_id long, text_hash int, start long, bucket long, lead long, bytes binary"
)
_WINDOW_RUNS_SCHEMA = "doc_id long, text_hash int, start long, end long"
_RESULT_SCHEMA = (
    "kept_bytes binary, removed_spans array<struct<start: long, end: long>>"
)


class _Segments(NamedTuple):
    """Segments of a batch of texts. Positions are batch-relative, and `end` is one past the last window's start."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor_at: np.ndarray
    anchor: np.ndarray


def _find_segments(data: np.ndarray, offsets: np.ndarray, width: int) -> _Segments:
    n_windows = np.maximum(np.diff(offsets) - width + 1, 0)
    if not n_windows.any():
        return _Segments(*np.zeros((5, 0), np.int64))
    hashes = arrays.pack_byte_8grams(data) * arrays.STRIDE
    for half in (8, 16):
        hashes = ((hashes ^ (hashes >> 29))[:-half] + hashes[half:]) * arrays.STRIDE
    # Pack the position into the low bits, so that the minimum also gives its position and ties resolve to the leftmost.
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    n_candidates = width - _ANCHOR_BYTES + 1
    while step := min(covered, n_candidates - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    is_boundary = np.concatenate(([True], minima[1:] != minima[:-1], [True]))
    is_boundary[offsets[:-1][n_windows > 0]] = True
    bounds = np.flatnonzero(is_boundary)
    row = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    start = bounds[:-1]
    end = np.minimum(bounds[1:], offsets[row] + n_windows[row])
    anchor_at = (minima[start] & 0xFFFFFFFF).astype(np.int64)
    return _Segments(
        *[
            field[start < end]
            for field in (row, start, end, anchor_at, hashes[anchor_at].view(np.int64))
        ]
    )


def _select_segments(
    data: np.ndarray, offsets: np.ndarray, width: int, indices: pa.ListArray
) -> _Segments:
    """Return the segments at the given indices within each text."""
    segments = _find_segments(data, offsets, width)
    indices, index_offsets = arrays.from_lists(indices)
    selected = (
        np.searchsorted(segments.row, arrays.offsets_to_parent_indices(index_offsets))
        + indices.to_numpy()
    )
    return _Segments(*[field[selected] for field in segments])


def _compute_anchors(texts: pa.Array, width: int) -> list:
    segments = _find_segments(*arrays.from_binary(texts), width)
    return [
        arrays.to_lists(
            np.searchsorted(segments.row, np.arange(len(texts) + 1)), segments.anchor
        )
    ]


def _find_candidate_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return, per document, the indices of segments with a non-unique anchor. Only these can hold duplicate windows."""
    with_anchors = add_columns(
        texts,
        partial(_compute_anchors, width=width),
        "anchors array<long>",
        col("text"),
    )
    anchors = with_anchors.select(
        *DOC_KEY, posexplode("anchors").alias("number", "anchor")
    )
    duplicate_anchors = (
        anchors.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
    )
    candidates = lookup(anchors, duplicate_anchors, "anchor", "left_semi")
    return candidates.groupBy(*DOC_KEY).agg(collect_set("number").alias("suspects"))


def _extract_segments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in arrays.slices_by_size(
            arrays.from_binary(batch["text"])[1], CHUNK_BYTES
        ):
            data, offsets = arrays.from_binary(batch["text"][rows])
            segments = _select_segments(data, offsets, width, batch["suspects"][rows])
            lengths = segments.end - segments.start + width - 1
            for chunk in arrays.slices_by_size(
                arrays.counts_to_offsets(lengths), 8 * CHUNK_BYTES
            ):
                row, start, _, anchor_at, anchor = (field[chunk] for field in segments)
                content = arrays.to_binary(
                    data[arrays.concat_ranges(start, lengths[chunk])],
                    arrays.counts_to_offsets(lengths[chunk]),
                )
                position = {name: batch[name][rows].take(row) for name in DOC_KEY} | {
                    "start": start - offsets[row]
                }
                yield pa.record_batch(
                    {
                        **position,
                        "bucket": anchor,
                        "lead": anchor_at - start,
                        "bytes": content,
                    }
                )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest copy of each segment. Later copies cannot hold a first occurrence, so they are not shuffled."""
    earliest = segments.groupBy("bucket", "lead", "bytes").agg(
        F.min(struct(*_POSITION_KEY)).alias("place")
    )
    return earliest.select("place.*", "bucket", "lead", "bytes")


def _split_segments(segments: DataFrame, width: int, max_windows: int) -> DataFrame:
    """Split segments into runs of at most `max_windows` windows, bucketed by the bytes common to each run's windows.

    Runs are aligned on the anchor, which is `lead` bytes into the segment, so equal windows still share a bucket.
    """
    anchor_offset = col("lead")
    last_window = length("bytes") - width
    runs = segments.withColumn(
        "run",
        explode(
            sequence(
                floor((anchor_offset - last_window) / max_windows),
                floor(anchor_offset / max_windows),
            )
        ),
    )
    shared_start = anchor_offset - col("run") * max_windows
    first = greatest(shared_start - max_windows + 1, lit(0))
    last = least(shared_start, last_window)
    return runs.select(
        *DOC_KEY,
        (col("start") + first).alias("start"),
        xxhash64(
            "run", substring("bytes", shared_start + 1, width - max_windows + 1)
        ).alias("bucket"),
        (anchor_offset - first).alias("lead"),
        substring("bytes", first + 1, last - first + width).alias("bytes"),
    )


def _split_oversized_buckets(
    segments: DataFrame, width: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield all distinct segments, in buckets of at most `max_bucket` segments.

    Splitting stops at one window per run, where each bucket holds a single distinct window.
    """
    max_windows = width - _ANCHOR_BYTES + 1
    while True:
        segments = checkpoint(_deduplicate_segments(segments))
        oversized = checkpoint(
            segments.groupBy("bucket")
            .count()
            .filter(col("count") > max_bucket)
            .select("bucket")
        )
        if max_windows == 1 or oversized.isEmpty():
            yield segments
            return
        yield segments.join(oversized, "bucket", "left_anti")
        max_windows = max(max_windows // 8, 1)
        segments = _split_segments(
            segments.join(oversized, "bucket", "left_semi"), width, max_windows
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by bucket, so that no bucket is split across batches."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        bucket_offsets = arrays.run_offsets(np.diff(pending["bucket"].to_numpy()) != 0)
        *complete, last = arrays.slices_by_size(
            arrays.from_binary(pending["bytes"])[1][bucket_offsets], _SORT_BATCH_BYTES
        )
        for buckets in complete:
            yield pending[bucket_offsets[buckets.start] : bucket_offsets[buckets.stop]]
        pending = pending[bucket_offsets[last.start] :]
    if pending is not None:
        yield pending


def _find_first_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that are first occurrences. Each bucket's segments must be in corpus order."""
    for batch in _rebatch_by_bucket(batches):
        data, offsets = arrays.from_binary(batch["bytes"])
        suffixes = build_suffix_arrays(
            data, offsets[arrays.run_offsets(np.diff(batch["bucket"].to_numpy()) != 0)]
        )
        parent_indices = arrays.offsets_to_parent_indices(offsets)
        suffixes = suffixes[suffixes + width <= offsets[1:][parent_indices[suffixes]]]
        windows = np.ndarray(len(data) - width + 1, f"S{width}", data, strides=1)[
            suffixes
        ]
        is_first = np.zeros(len(data), bool)
        is_first[
            np.minimum.reduceat(
                suffixes, arrays.run_offsets(windows[1:] != windows[:-1])[:-1]
            )
        ] = True
        starts, ends = arrays.find_true_runs(is_first, offsets)
        row = parent_indices[starts]
        shift = batch["start"].to_numpy()[row] - offsets[row]
        key = {name: batch[name].take(row) for name in DOC_KEY}
        yield pa.record_batch({**key, "start": starts + shift, "end": ends + shift})


def _find_first_occurrences(segments: DataFrame, width: int) -> DataFrame:
    """Return, per document, the runs of windows in `segments` that are first occurrences."""
    with_counts = segments.withColumn(
        "n_segments", count("*").over(Window.partitionBy("bucket"))
    )
    end = col("start") + length("bytes") - width + 1
    single_segment = with_counts.filter(col("n_segments") == 1).select(
        *_POSITION_KEY, end.alias("end")
    )
    # Batch buckets of similar size together, since they need a similar number of suffix sorting rounds.
    multi_segment = with_counts.filter(col("n_segments") > 1).sortWithinPartitions(
        "n_segments", "bucket", *_POSITION_KEY
    )
    runs = multi_segment.mapInArrow(
        partial(_find_first_windows, width=width), _WINDOW_RUNS_SCHEMA
    ).unionByName(single_segment)
    return runs.groupBy(*DOC_KEY).agg(
        collect_list(struct("start", "end")).alias("firsts")
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any range."""
    starts, ends = np.sort(starts), np.sort(ends)
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    bounds = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [size]))
    return (np.arange(len(bounds) - 1) % 2 == 1).repeat(np.diff(bounds))


def _remove_repeated_spans(
    texts: pa.Array,
    suspects: pa.ListArray,
    firsts: pa.ListArray,
    width: int,
    whole_characters: bool,
) -> list:
    data, offsets = arrays.from_binary(texts)
    segments = _select_segments(data, offsets, width, suspects)
    firsts, first_offsets = arrays.from_lists(firsts)
    shift = offsets[arrays.offsets_to_parent_indices(first_offsets)]
    is_first = _coverage_mask(
        firsts.field("start").to_numpy() + shift,
        firsts.field("end").to_numpy() + shift,
        len(data),
    )
    starts, ends = arrays.find_true_runs(
        _coverage_mask(segments.start, segments.end, len(data)) & ~is_first, offsets
    )
    starts, ends = arrays.find_true_runs(
        _coverage_mask(starts, ends + width - 1, len(data)), offsets
    )
    if whole_characters:
        is_continuation_byte = np.append(data >> 6 == 0b10, False)
        for _ in range(3):
            starts = starts + is_continuation_byte[starts]
            ends = ends - is_continuation_byte[ends]
    span_offsets = np.searchsorted(starts, offsets)
    shift = offsets[arrays.offsets_to_parent_indices(span_offsets)]
    kept_offsets = offsets - arrays.counts_to_offsets(ends - starts)[span_offsets]
    return [
        arrays.to_binary(data[~_coverage_mask(starts, ends, len(data))], kept_offsets),
        arrays.to_lists(span_offsets, {"start": starts - shift, "end": ends - shift}),
    ]


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    whole_characters: bool = False,
    max_bucket: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also starts earlier in the corpus.

    Adds `kept_bytes` and `removed_spans` (maximal removed ranges, as half-open offsets in the UTF-8 text).
    Occurrences are ordered by document id, then text hash, then offset within the document.
    Matches may overlap but never cross documents. With `whole_characters`, partially covered
    characters are kept, so that `kept_bytes` is valid UTF-8. Null texts produce empty results, and
    rows with a null id keep all their bytes.

    Buckets with more than `max_bucket` distinct segments are split, which does not affect the result.
    """
    if min_bytes < _ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {_ANCHOR_BYTES}.")
    texts = select_keyed_texts(docs, id_col, text_col).filter(col("doc_id").isNotNull())
    with StagedSteps() as steps:
        candidates = checkpoint(_find_candidate_segments(texts, min_bytes))
        segments = texts.join(candidates, DOC_KEY).mapInArrow(
            partial(_extract_segments, width=min_bytes), _SEGMENTS_SCHEMA
        )
        buckets = reduce(
            DataFrame.unionByName,
            _split_oversized_buckets(segments, min_bytes, max_bucket),
        )
        dedup_lookup = checkpoint(
            candidates.join(
                _find_first_occurrences(buckets, min_bytes), DOC_KEY, "left"
            )
        )
        steps.keep_newest()
    joined, lookup_col = join_by_doc_key(docs, dedup_lookup, id_col, text_col)
    deduplicate = partial(
        _remove_repeated_spans, width=min_bytes, whole_characters=whole_characters
    )
    inputs = (
        text_or_empty(text_col),
        col(lookup_col)["suspects"],
        col(lookup_col)["firsts"],
    )
    return add_columns(joined, deduplicate, _RESULT_SCHEMA, *inputs).drop(lookup_col)
