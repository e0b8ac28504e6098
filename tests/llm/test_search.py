"""Tests for bit-sliced top-k search against brute-force inner products."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formbook.llm.bit_slices import BitSlices
from formbook.llm.queries import nearest_vectors
from formbook.llm.queries_sql import NEAREST_VECTORS
from formbook.llm.search import build_index, quantize, top_inner_products
from tests.helpers import assert_same_rows
from tests.llm.helpers import run_corpus_sql

SCHEMA = "vec_id long, embedding array<double>"


def reference_top_k(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in {*vectors} - {query_id}
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return sorted(results)


@given(
    rows=st.integers(1, 140),
    width=st.integers(1, 9),
    reach=st.sampled_from([0, 1, 2, 200, 10**8]),
    k=st.integers(1, 7),
    seed=st.integers(0, 99),
)
@settings(deadline=None)
def test_bit_sliced_top_k_is_exact_with_many_ties(rows, width, reach, k, seed):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(rows) - 5
    vectors = rng.integers(-reach, reach + 1, (rows, width))
    actual = BitSlices.build(ids, vectors).top(ids[:6], vectors[:6], k)
    expected = reference_top_k(
        dict(zip(ids.tolist(), vectors.tolist())), ids[:6].tolist(), k
    )
    assert sorted(actual.T.tolist()) == sorted(
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    )


def test_scores_near_int64_limit_are_exact():
    ids = np.arange(3)
    vectors = np.array([[2**31, -(2**31)], [-(2**31), 2**30], [2**31, 3]])
    actual = BitSlices.build(ids, vectors).top(ids[:1], vectors[:1], 2)
    assert sorted(actual[2].tolist()) == [-(2**62) - 2**61, 2**62 - 3 * 2**31]


def test_scores_exceeding_int64_raise_overflow_error():
    ids = np.arange(2)
    vectors = np.full((2, 4), 2**31)
    with pytest.raises(OverflowError):
        BitSlices.build(ids, vectors).top(ids, vectors, 1)


def test_multi_block_search_is_exact_with_invalid_and_duplicate_rows(spark):
    vectors = dict(
        enumerate(np.random.default_rng(5).integers(-3, 4, (60, 4)).tolist())
    )
    vectors |= {
        **dict.fromkeys(range(60, 90), [3, 3, 3, 3]),
        90: [],
        91: [9],
        93: [1, 1, 1, 1, 50],
    }
    valid_rows = [
        (vec_id, [value / 256 + 0.001 for value in vector])
        for vec_id, vector in vectors.items()
    ]
    invalid_rows = [
        (102, None),
        (105, [9.0, None]),
        (108, [float("nan")]),
        (111, [float("inf")]),
        (None, [9.0]),
    ]
    df = spark.createDataFrame(
        valid_rows + valid_rows[:9] + invalid_rows, SCHEMA
    ).selectExpr("*", "'x' AS vector", "1 AS block")
    quantized_df = quantize(df)
    result_df = top_inner_products(
        build_index(quantized_df, 20),
        quantized_df.filter("vec_id % 3 = 0"),
        5,
        block_queries=12,
    )
    assert sorted(map(tuple, result_df.collect())) == reference_top_k(
        vectors, range(0, 94, 3), 5
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [(0, []), (1, []), (2, [(0, 1, 1, 65536), (1, 1, 0, 65536)])]
)
def test_returns_all_candidates_when_fewer_than_k(spark, rows, expected):
    vectors_df = quantize(
        spark.range(rows).selectExpr("id AS vec_id", "array(1F) AS embedding")
    )
    assert (
        sorted(top_inner_products(build_index(vectors_df), vectors_df, 5).collect())
        == expected
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        nearest_vectors(spark, medium_dir), run_corpus_sql(NEAREST_VECTORS, medium_dir)
    )
