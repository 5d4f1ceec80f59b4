"""Tests for detecting and removing benchmark contamination."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, make_df, get_physical_plan, to_tuples
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from varve.llm.decontamination import (
    ContaminationLimits,
    decontaminate,
    find_contamination,
)
from varve.llm.suffix_automaton import SuffixAutomaton
from varve.llm.window_filter import WindowFilter

TOKENS = st.lists(st.integers(0, 2), max_size=12)
TEXTS = st.lists(st.sampled_from(["a", "A,", "é", "7"]), max_size=9).map(" ".join)


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(TOKENS, max_size=5), TOKENS, st.integers(1, 5))
def test_automaton_finds_all_window_matches(items, tokens, window_size):
    automaton = SuffixAutomaton(enumerate(items), window_size)
    hits = automaton.windows_in(tokens)
    actual = [
        (start, end, item_id)
        for start, end, hit, _ in hits
        for item_id in automaton.items_with([hit])
    ]
    assert sorted(actual) == sorted(
        {
            (start, start + size, item_id)
            for item_id, item in enumerate(items)
            if (size := min(window_size, len(item)))
            for item_start in range(len(item) - size + 1)
            for start in range(len(tokens))
            if tokens[start : start + size] == item[item_start : item_start + size]
        }
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(TEXTS, max_size=4),
    st.lists(TEXTS, min_size=1, max_size=4),
    st.integers(1, 5),
)
def test_filter_is_exact_when_sparse_and_has_no_false_negatives_when_saturated(
    items, texts, window_size
):
    sparse_filter = WindowFilter(window_size, 4096)
    saturated_filter = WindowFilter(window_size, 1)
    for window_filter in (sparse_filter, saturated_filter):
        window_filter.add(pa.array(items[:2], pa.string()))
        window_filter.add(pa.array(items[2:], pa.string()))
    has_match = [
        brute_force.contamination(text, list(enumerate(items)), window_size)[1] > 0
        for text in texts
    ]
    assert sparse_filter.may_hold_window(pa.array(texts)).tolist() == has_match
    assert saturated_filter.may_hold_window(pa.array(texts))[has_match].all()


def test_corpus_is_scanned_twice_regardless_of_automaton_count(spark):
    rng = random.Random(3)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [(item_id, generate_text(rng, 20, "cc")) for item_id in range(8)]
    texts = [generate_text(rng, 50) for _ in range(30)] + [
        f"{generate_text(rng, 9)} {text}" for _, text in items
    ]
    docs = documents(spark, texts)
    limits = ContaminationLimits(automaton_bytes=400)
    report = find_contamination(
        docs.mapInArrow(count_rows, docs.schema),
        make_benchmark_df(spark, items),
        limits,
    )
    expected = [
        (doc_id, *brute_force.contamination(text, items, 13))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(report.select("doc_id", "n_words", "n_hit", "items"), expected)
    assert rows_read.value == 2 * len(texts)


@pytest.mark.parametrize(
    "automaton_bytes", [10**6, 80], ids=["one automaton", "several"]
)
def test_report_matches_brute_force(spark, automaton_bytes):
    rng = random.Random(1)

    def make_text(num_words):
        words = rng.choices(["a", "B", "é", "7", "dd"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(item_id, make_text(rng.randint(2, 9))) for item_id in range(5, 14)]
    items += [(5, make_text(6)), (None, "x"), (1, None), (2, "?")]
    texts = [make_text(rng.randrange(40)) for _ in range(60)] + EDGE_CASE_TEXTS
    docs = documents(spark, texts)
    report = find_contamination(
        docs.union(docs),
        make_benchmark_df(spark, items),
        ContaminationLimits(4, automaton_bytes=automaton_bytes),
    )
    expected = [
        (doc_id, *brute_force.contamination(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(report.select("doc_id", "n_words", "n_hit", "items"), expected * 2)


def test_removes_spans_exceeding_length_or_coverage_limit(spark):
    rng = random.Random(2)
    short_item = generate_text(rng, 13, "cc")
    long_item = generate_text(rng, 51, "cc")
    filler = "Wörd " * 247
    texts = [
        f"{filler}{short_item}!",
        f"{filler}more {short_item}!",
        f"{filler * 4}({long_item}) end",
        None,
    ]
    docs = documents(spark, texts)
    benchmark_df = make_benchmark_df(spark, [(1, short_item), (2, long_item)])
    report = find_contamination(docs, benchmark_df).orderBy("doc_id")
    assert to_tuples(
        report.select("contaminated", "longest_match", "cleaned_text")
    ) == [
        (True, 13, f"{filler}!"),
        (False, 13, None),
        (False, 51, f"{filler * 4}() end"),
        (False, 0, None),
    ]
    cleaned_df = decontaminate(docs, benchmark_df)
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, texts[1]), (2, f"{filler * 4}() end"), (3, None)],
    )
    assert_same_rows(cleaned_df.drop("text"), docs.where("doc_id > 0").drop("text"))
    assert get_physical_plan(cleaned_df).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(cleaned_df)


def test_empty_benchmark_produces_no_matches(spark):
    report = find_contamination(documents(spark, ["a b"]), make_benchmark_df(spark, []))
    assert to_tuples(report) == [(0, 2, 0, 0, [], [], False, None)]
