"""Tests for bit-sliced top-k search, checked against brute-force inner products."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from doorstep.llm import queries, top_k
from doorstep.llm.bit_slices import SlicedBlock
from tests.llm.corpus import read_stored_rows


def brute_force_top_k(rows, query_stride, k):
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    neighbours = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scores = [
            (
                -sum(x * y for x, y in zip(vectors[query_id], vector, strict=False)),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbours


def run_top_k_search(spark, rows, query_stride, k, **options):
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors_df = top_k.quantise_embeddings(
        embeddings_df.withColumns({"vector": lit(1), "score": lit(2)})
    )
    neighbours_df = top_k.search(
        vectors_df.filter(col("vec_id") % query_stride == 0), vectors_df, k, **options
    )
    return sorted(map(tuple, neighbours_df.collect()))


@pytest.mark.parametrize(
    "n_rows, reach", [(1, 3), (64, 1), (65, 2), (300, 200), (100, 2**24)]
)
def test_bit_sliced_scores_match_inner_products(n_rows, reach):
    rng = np.random.default_rng(n_rows)
    values, weights = (rng.integers(-reach, reach + 1, (n, 7)) for n in (n_rows, 20))
    weights[0] = 0
    eligible = rng.random((20, n_rows)) < 0.9
    actual = SlicedBlock.of(np.arange(n_rows), values).top(weights, eligible, 5)
    scores = weights @ values.T
    assert set(zip(*actual, strict=True)) == {
        (query, row, scores[query, row])
        for query, order in enumerate(np.argsort(-scores, axis=1, kind="stable"))
        for row in order[eligible[query, order]][:5]
    }


def test_score_overflow_raises_error():
    large_values = np.full((2, 4), 2**40)
    with pytest.raises(OverflowError):
        SlicedBlock.of(np.arange(2), large_values).top(
            large_values, np.ones((2, 2), bool), 1
        )


def test_handles_ties_and_edge_case_rows_across_blocks(spark):
    rng = random.Random(1)
    rows = [(n, [rng.uniform(-1, 1) for _ in range(6)]) for n in range(-20, 200)]
    rows += [(n, [0.9] * 6) for n in range(200, 300)] + [rows[20], (None, [1.0] * 6)]
    rows += [
        (300, None),
        (310, [None] * 6),
        (320, [math.nan] * 6),
        (330, [-math.inf] * 6),
    ]
    rows += [(340, []), (350, [0.0] * 6), (360, [3.0, -2.0]), (370, [0.1] * 9)]
    assert run_top_k_search(
        spark, rows, 10, 5, block_rows=70, batch_queries=15
    ) == brute_force_top_k(rows, 10, 5)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-1.0])], [(1, [1.0])]]
)
def test_handles_fewer_than_k_rows(spark, rows):
    assert run_top_k_search(spark, rows, 50, 5) == brute_force_top_k(rows, 50, 5)


def test_query_matches_brute_force_on_sample_embeddings(spark, small_dir):
    expected = brute_force_top_k(
        read_stored_rows(small_dir, "embeddings", "vec_id", "embedding"), 50, 5
    )
    neighbours_df = queries.nearest_embeddings(spark, small_dir)
    assert sorted(map(tuple, neighbours_df.collect())) == expected
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
