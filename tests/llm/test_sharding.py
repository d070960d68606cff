import random
import re
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyard.llm.sharding import assign_shards, write_shards
from tests.llm.support import make_documents_df
from tests.support import get_executed_plan, collect_rows


def test_shards_are_contiguous_and_balanced_within_one_document(spark, many_tasks):
    rng = random.Random(0)
    texts = ["é" * rng.randint(0, 300) for _ in range(500)]
    actual = collect_rows(
        assign_shards(make_documents_df(spark, texts), 7),
        "doc_id",
        "shard",
        "slot",
        "size",
    )
    assert [size for *_, size in actual] == [len(text.encode()) + 1 for text in texts]
    shards = [
        (shard, list(shard_rows))
        for shard, shard_rows in groupby(actual, lambda row: row[1])
    ]
    assert [shard for shard, _ in shards] == list(range(7))
    for _, shard_rows in shards:
        assert [slot for _, _, slot, _ in shard_rows] == list(range(len(shard_rows)))
        assert (
            abs(
                sum(size for *_, size in shard_rows)
                - sum(size for *_, size in actual) / 7
            )
            < 601
        )


def test_null_ids_sort_first_and_duplicate_rows_get_adjacent_slots(spark, many_tasks):
    sharded_df = assign_shards(
        make_documents_df(spark, [(2, "abc"), (1, "abc"), (1, "abc"), (None, "abc")]), 1
    )
    assert collect_rows(sharded_df, "slot", "doc_id") == [
        (0, None),
        (1, 1),
        (2, 1),
        (3, 2),
    ]


def test_oversized_document_leaves_some_shards_empty(spark):
    assert collect_rows(
        assign_shards(make_documents_df(spark, ["a", "b" * 1000, "c"]), 5),
        "shard",
        "slot",
    ) == [(0, 0), (2, 0), (4, 0)]


def test_shards_are_written_in_slot_order(spark, many_tasks, out):
    write_shards(
        assign_shards(
            make_documents_df(spark, [f"{doc_id:03}" for doc_id in range(300)]), 3
        ),
        out,
    )
    for shard in range(3):
        part_files = sorted(Path(out, f"shard={shard}").glob("part-*"))
        texts = [
            text
            for path in part_files
            for text in pq.ParquetFile(path).read()["text"].to_pylist()
        ]
        assert texts == [
            f"{doc_id:03}" for doc_id in range(100 * shard, 100 * shard + 100)
        ]


def test_plan_has_no_python_udfs(spark):
    assert not re.search(
        "Python|Pandas|InArrow",
        get_executed_plan(assign_shards(make_documents_df(spark, ["a"]), 2)),
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="n_shards"):
        assign_shards(make_documents_df(spark, ["a"]), 0)
