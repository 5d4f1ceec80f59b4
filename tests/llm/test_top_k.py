"""Tests for top-k inner product search using the threshold algorithm."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import with_conflicting_columns
from varve.llm.top_k import Vectors, threshold_search, top_k_search


def vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-2, 2), min_size=2, max_size=2), min_size=1, max_size=40
    ),
    st.integers(1, 4),
)
def test_search_matches_brute_force_with_many_ties(rows, k):
    candidates = Vectors(np.arange(len(rows)), np.array(rows))
    actual = threshold_search(
        Vectors(candidates.ids[-2:], candidates.matrix[-2:]), candidates, k
    ).columns()
    expected = brute_force.top_k(list(enumerate(rows))[-2:], list(enumerate(rows)), k)
    assert list(zip(*actual.values())) == [
        (query_id, neighbor_id, score) for query_id, _, neighbor_id, score in expected
    ]


def test_search_terminates_early_once_threshold_cannot_beat_kth_score():
    matrix = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    result = threshold_search(
        Vectors(np.array([-1]), matrix[:1]), Vectors(np.arange(len(matrix)), matrix), 5
    )
    assert result.scores[0].tolist() == sorted(matrix @ matrix[0], reverse=True)[:5]
    assert result.products < len(matrix) / 5


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randint(-3, 3) for _ in range(rng.choice([0, 2, 4, 4, 4]))])
        for vec_id in range(150)
    ]
    rows += [rows[77], (200, [2**30 + 1] * 4), (201, [2**30 + 3] * 4)]
    rows += [(vec_id, [1, 1, 1, 1]) for vec_id in range(300, 370)]
    query_rows = rows[:20] + rows[151:155]
    invalid_rows = [(None, [9]), (500, None), (501, [9, None])]
    queries = vectors(spark, query_rows + invalid_rows)
    candidates = vectors(spark, rows + invalid_rows)
    actual = top_k_search(queries, candidates, 5, shard_rows=40, block_rows=10)
    assert_same_rows(actual, brute_force.top_k(query_rows, rows, 5))


def test_returns_all_candidates_when_fewer_than_k_and_saturates_on_overflow(spark):
    df = vectors(spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)])])
    assert_same_rows(
        top_k_search(df.where("vec_id = 1"), df, 5),
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, 1 - 2**63)],
    )
    assert top_k_search(df, df.where("false"), 5).isEmpty()
