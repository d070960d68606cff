import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tallyard.llm.top_k import (
    _squared_norms,
    _prune_candidates,
    _to_dimension_major,
    quantize,
    top_k_inner_products,
)
from tests.support import make_df, collect_rows


def make_vectors_df(spark, data):
    return make_df(spark, "vec_id long, vector array<long>", data)


@pytest.mark.parametrize(("spread", "block_rows"), [(1, 8192), (1, 25), (10**8, 60)])
def test_search_matches_brute_force_with_ties_and_large_scores(
    spark, spread, block_rows
):
    matrix = np.random.default_rng(0).integers(-spread, spread + 1, (200, 50))
    matrix[::3] = matrix[0]
    df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    expected = []
    for query_id in range(0, 200, 4):
        ranked = sorted(
            (-int(matrix[query_id] @ vector), vec_id)
            for vec_id, vector in enumerate(matrix)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:5], start=1)
        ]
    assert (
        collect_rows(
            top_k_inner_products(
                df.filter("vec_id % 4 = 0"), df, 5, block_rows=block_rows
            )
        )
        == expected
    )


def test_score_bounds_prune_most_candidates():
    matrix = np.random.default_rng(0).integers(-100, 100, (5000, 64))
    components = _to_dimension_major(pa.array(matrix.tolist()), 64)
    candidates, _ = _prune_candidates(
        matrix[0], components, _squared_norms(components), np.arange(1, 5000), 10
    )
    assert 10 <= len(candidates) < 1500


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    data = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [3]),
        (2, []),
        (3, None),
        (4, [1, None]),
        (None, [9, 9]),
        (5, [-1, -1, 7]),
    ]
    df = make_vectors_df(spark, data).withColumns(
        {name: lit("mine") for name in ("id", "score", "rank", "row")}
    )
    actual = collect_rows(top_k_inner_products(df.filter("vec_id IN (0, 3)"), df, 10))
    assert actual == [(0, 1, 1, 3), (0, 2, 2, 0), (0, 3, 5, -3)]


def test_returns_no_rows_when_either_input_is_empty(spark):
    df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        collect_rows(top_k_inner_products(df, empty_df, 3))
        == collect_rows(top_k_inner_products(empty_df, df, 3))
        == []
    )


def test_large_magnitude_vectors_are_scored_exactly_unless_score_overflows(spark):
    df = make_vectors_df(
        spark, [(1, [2**40, 2**40, 3]), (2, [2**40, -(2**40), 5]), (3, [0, 0, 1])]
    )
    assert collect_rows(top_k_inner_products(df, df, 1)) == [
        (1, 1, 2, 15),
        (2, 1, 1, 15),
        (3, 1, 2, 5),
    ]
    with pytest.raises(PythonException, match="OverflowError"):
        top_k_inner_products(df, df, 1, exclude_same_id=False).collect()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    data = list(
        enumerate([[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]])
    )
    quantized_df = make_df(spark, "n int, v array<float>", data).select(
        "n", quantize(col("v"), 1024)
    )
    assert [vector for _, vector in collect_rows(quantized_df)] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
    ]
