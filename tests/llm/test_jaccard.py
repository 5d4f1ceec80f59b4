"""Tests for the Jaccard similarity join, count trees and connected components."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, make_df, setting
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
)
from varve.llm.components import connected_components
from varve.llm.count_tree import candidate_pairs, intersection_sizes
from varve.llm.jaccard import SimilarityConfig, drop_near_duplicates, near_duplicates
from varve.llm.shingles import shingle_sets
from varve.operators.joins import BROADCAST_SETTING


@pytest.fixture(scope="module")
def texts():
    """Generate duplicates, a large near-threshold cluster, a chain, boilerplate, a pair at exactly 0.8 and edge cases."""
    rng = random.Random(3)
    base = generate_text(rng, 90)
    boilerplate = generate_text(rng, 60)
    chain = generate_text(rng, 260).split()
    corpus = [
        base,
        base,
        base.upper(),
        *(make_near_duplicate(rng, base, rng.randint(1, 3)) for _ in range(90)),
    ]
    corpus += [" ".join(chain[start : start + 100]) for start in range(0, 160, 8)]
    corpus += [
        f"{boilerplate} {generate_text(rng, rng.randint(0, 25))}" for _ in range(40)
    ]
    corpus += [generate_text(rng, rng.randint(1, 60)) for _ in range(30)]
    corpus += [
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7",
        *EDGE_CASE_TEXTS,
        None,
        "",
    ]
    rng.shuffle(corpus)
    return corpus


def test_count_tree_finds_all_similar_pairs_with_exact_intersection_sizes(texts):
    texts = [text for text in texts if brute_force.words(text)]
    sets = shingle_sets(pa.array(texts), 5)
    exact = list(map(brute_force.shingle_set, texts))
    left, right = candidate_pairs(sets, None, 80)
    candidates = set(map(frozenset, zip(left, right)))
    assert len(candidates) == len(left)
    pairs = combinations(range(len(texts)), 2)
    assert candidates >= {
        frozenset((a, b))
        for a, b in pairs
        if brute_force.meets_jaccard_threshold(exact[a], exact[b])
    }
    assert intersection_sizes(sets, left, right).tolist() == [
        len(exact[a] & exact[b]) for a, b in zip(left, right)
    ]

    cross_pairs = set(zip(*candidate_pairs(sets.take(np.arange(5)), sets, 80)))
    assert cross_pairs >= {
        (a, b)
        for a, b in product(range(5), range(len(texts)))
        if brute_force.meets_jaccard_threshold(exact[a], exact[b])
    }


def test_count_tree_prunes_unrelated_sets_of_equal_size():
    rng = random.Random(4)
    left, _ = candidate_pairs(
        shingle_sets(pa.array([generate_text(rng, 300) for _ in range(300)]), 5),
        None,
        80,
    )
    assert left.size == 0


def test_connected_components_handles_long_paths_and_star_graphs(spark, folder):
    rng = random.Random(5)
    path = rng.sample(range(1000), 40)
    pairs = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1990, 2000)),
        (-1, -2),
        (-1, -2),
    ]
    edges = make_df(
        spark, "high bigint, low bigint", [(max(pair), min(pair)) for pair in pairs]
    )
    expected = brute_force.components({node for pair in pairs for node in pair}, pairs)
    assert_same_rows(
        connected_components(edges, folder),
        [pair for pair in expected.items() if pair[0] != pair[1]],
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_small_tiles_without_broadcasts_match_brute_force(spark, texts, count_links):
    with setting(spark, BROADCAST_SETTING, -1):
        actual = near_duplicates(
            documents(spark, texts), SimilarityConfig(tile_sets=12), count_links
        )
    expected = brute_force.near_duplicates(dict(enumerate(texts)))
    assert_same_rows(actual, [row[: len(actual.columns)] for row in expected])


def test_custom_shingle_width_and_threshold_match_brute_force(spark, texts):
    actual = near_duplicates(
        documents(spark, texts), SimilarityConfig(width=2, percent=55), count_links=True
    )
    assert_same_rows(actual, brute_force.near_duplicates(dict(enumerate(texts)), 2, 55))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, "c"),
        (3, "d"),
        (4, None),
        (5, None),
        (None, "a b"),
    ]
    docs = with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(1, "a b"), (3, "d"), (4, None), (5, None), (None, "a b")],
    )
