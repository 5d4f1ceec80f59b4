"""Tests for text batching, word tokenization, shingling and document sampling."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_join, explode, lit, sequence

from tests.helpers import assert_same_rows, make_df, to_tuples
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS
from varve.llm.batches import BLOCK_BYTES, block_slices
from varve.llm.shingles import shingle_sets, shingle_summary
from varve.llm.training import sample_labelled_docs
from varve.llm.words import WHITESPACE_DELIMITED, TokenizedTexts

NON_NULL_EDGE_CASE_TEXTS = [text or "" for text in EDGE_CASE_TEXTS]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aAbé \n\x00", max_size=40) | st.sampled_from(NON_NULL_EDGE_CASE_TEXTS),
        max_size=6,
    )
)
def test_batched_words_and_shingles_match_per_text_reference(texts):
    block = pa.array(["skipped", *texts], pa.string())[1:]
    tokenized = TokenizedTexts.of(block, WHITESPACE_DELIMITED)
    expected = [brute_force.words(text) for text in texts]
    words = tokenized.strings().to_pylist()
    assert words == sum(expected, [])
    assert np.diff(tokenized.bounds).tolist() == list(map(len, expected))
    assert (
        len(set(words))
        == len(set(tokenized.hashes()))
        == len(set(zip(words, tokenized.hashes())))
    )

    actual_sets = shingle_sets(block, 3)
    expected_sets = [brute_force.shingle_set(text, 3) for text in texts]
    assert actual_sets.sizes.tolist() == list(map(len, expected_sets))
    assert len(set(actual_sets.values)) == len(set().union(*expected_sets))


def test_blocks_respect_byte_and_row_limits_without_splitting_texts():
    texts = pa.array(["x" * 2 * BLOCK_BYTES, *["y" * 100_000] * 100, *[""] * 10_000])
    blocks = [texts[block_slice] for block_slice in block_slices(texts)]
    assert pa.concat_arrays(blocks) == texts
    assert len(blocks[0]) == 1
    assert all(
        block.nbytes < 1.1 * BLOCK_BYTES and len(block) < 2000 for block in blocks[1:]
    )


def test_oversized_text_and_invalid_utf8_are_not_truncated(spark):
    long_text = array_join(sequence(lit(1), lit(1_500_000)), " ")
    # The bytes are deliberately invalid UTF-8.
    texts = spark.range(1).select(
        explode(array(long_text, lit(b"a \xff b").cast("string"))).alias("text")
    )
    assert to_tuples(texts.select(shingle_summary("text", 1)["size"])) == [
        (1_500_000,),
        (3,),
    ]


def test_sample_is_bounded_deterministic_and_optionally_class_balanced(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "'x' AS text", "id < 40 AS label"
    )
    sample = sample_labelled_docs(docs, docs, 100)
    assert 70 < sample.count() <= 100
    assert_same_rows(
        sample, sample_labelled_docs(docs.repartition(5), docs.repartition(3), 100)
    )
    majority, minority = sorted(
        to_tuples(
            sample_labelled_docs(docs, docs, 100, balanced=True)
            .groupBy("label")
            .count()
        )
    )
    assert minority == (True, 40) and 30 < majority[1] <= 60


def test_sample_deduplicates_ids_and_skips_nulls(spark):
    rows = [(1, "a", 0), (1, "b", 1), (2, "c", None), (None, "d", 1)]
    docs = make_df(spark, "doc_id bigint, text string, label bigint", rows)
    assert to_tuples(sample_labelled_docs(docs, docs, 100)) == [(1, "b", 1)]
