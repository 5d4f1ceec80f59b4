"""Tests for the quality and language classifiers: held-out accuracy and edge cases."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows, make_df, get_physical_plan, to_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from varve.llm.language import LanguageModel, make_codewords, ngram_weights
from varve.llm.quality import QualityModel, term_weights


def make_quality_samples(rng: random.Random, count: int) -> list[tuple[str, int]]:
    """Generate labelled texts: 1 for prose, 0 for all-caps, pipe-delimited or repetitive text."""
    corruptions = [
        lambda words: "!! ".join(words).upper(),
        " | ".join,
        lambda words: " ".join(sorted(words[:3] * 12)),
    ]
    texts = (
        generate_text(rng, rng.randint(20, 80), rng.choice(list(SYLLABLES)))
        for _ in range(count)
    )
    return [
        (rng.choice(corruptions)(text.split()), 0) if rng.random() < 0.3 else (text, 1)
        for text in texts
    ]


def test_quality_model_is_accurate_on_held_out_texts(spark):
    rng = random.Random(1)
    (texts, labels), held_out = zip(
        *make_quality_samples(rng, 300)
    ), make_quality_samples(rng, 100)
    model = QualityModel.fit(
        documents(spark, texts),
        make_df(spark, "doc_id bigint, label bigint", enumerate(labels)),
    )
    docs = documents(spark, [text for text, _ in held_out] + EDGE_CASE_TEXTS)
    scores = [
        score
        for (score,) in to_tuples(docs.orderBy("doc_id").select(model.score("text")))
    ]
    assert (
        sum((score >= 0.7) == label for score, (_, label) in zip(scores, held_out))
        >= 97
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[100] == scores[101] == pytest.approx(np.mean(labels))


def test_blockwise_vote_matches_exact_knn():
    rng = random.Random(2)
    texts, labels = zip(*make_quality_samples(rng, 200))
    labels = np.array([label ^ (rng.random() < 0.3) for label in labels])
    model = QualityModel.from_terms(
        term_weights(pa.array(texts)), labels, dimensions=16, neighbours=5
    )
    held_out = pa.array([text for text, _ in make_quality_samples(rng, 600)])
    for score, terms in zip(model.vote(held_out), term_weights(held_out)):
        latent = terms @ model.projection
        cosines = model.vectors @ latent / np.linalg.norm(latent)
        nearest = np.argsort(-cosines)
        if cosines[nearest[4]] - cosines[nearest[5]] > 1e-5:
            assert score == pytest.approx(
                np.average(labels[nearest[:5]], weights=cosines[nearest[:5]] ** 4),
                abs=1e-3,
            )


def test_vote_includes_all_tied_neighbours():
    model = QualityModel.from_terms(
        term_weights(pa.array(["same"] * 4)), [1, 1, 1, 0], dimensions=1, neighbours=1
    )
    assert model.vote(pa.array(["same"])) == pytest.approx([0.75])


def test_language_model_identifies_held_out_texts_and_requires_letters(spark):
    rng = random.Random(3)
    languages = rng.choices(list(SYLLABLES), [10, 1, 1, 1], k=500)
    rows = [
        (doc_id, generate_text(rng, rng.randint(3, 40), language), language)
        for doc_id, language in enumerate(languages)
    ]
    edge_cases = [
        (500, None, "aa"),
        (501, "", None),
        (502, "12 ?!", "bb"),
        (503, "\U0001f600", None),
        (504, "xxx yyy", None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, lang string", rows + edge_cases)
    )
    model = LanguageModel.fit(docs.where("doc_id >= 200"))
    predictions = to_tuples(
        docs.orderBy("doc_id")
        .select(model.identify("text").alias("found"))
        .select("found.*")
    )
    assert [language for language, _, _ in predictions[:200]] == languages[:200]
    assert predictions[500:504] == [("und", 0, True)] * 4
    assert predictions[504][1] < 0.5

    identified_df = model.keep_identified(docs.where("doc_id < 504"))
    assert_same_rows(identified_df, docs.where("doc_id < 500"))
    assert get_physical_plan(identified_df).count(") ArrowEvalPython") == 1


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 20])
def test_decoding_corrects_bit_errors(languages):
    codewords = make_codewords(languages)
    min_distance = min(
        (left != right).sum() for left, right in combinations(codewords, 2)
    )
    assert 2 * min_distance > codewords.shape[1]
    model = LanguageModel(
        list(map(str, range(languages))), codewords, None, np.ones(codewords.shape)
    )
    corrupted = codewords.copy()
    corrupted[:, : (min_distance - 1) // 2] *= -1
    assert model.decode(corrupted).argmax(axis=1).tolist() == list(range(languages))


def test_text_matching_two_languages_is_ambiguous_regardless_of_batch():
    model = LanguageModel.from_ngrams(
        ngram_weights(pa.array(["same", "same", "other"])), ["aa", "bb", "cc"]
    )
    assert model.predict(pa.array(["same", "other"]), 1.25)["ambiguous"].tolist() == [
        True,
        False,
    ]
    assert np.array_equal(
        ngram_weights(pa.array(["x", "same", "y"]))[1],
        ngram_weights(pa.array(["SAME"]))[0],
    )


def test_models_handle_unlabelled_and_single_class_data(spark):
    docs = documents(spark, ["some text"])
    unlabelled_df = docs.withColumns(
        {"lang": lit(None).cast("string"), "label": lit(None).cast("int")}
    )
    columns = [
        QualityModel.fit(docs, unlabelled_df).score("text"),
        LanguageModel.fit(unlabelled_df).identify("text")["lang_pred"].alias("none"),
        LanguageModel.fit(docs.withColumn("lang", lit("aa")))
        .identify("text")["lang_pred"]
        .alias("one"),
    ]
    assert to_tuples(docs.select(columns)) == [(0.5, "und", "aa")]
