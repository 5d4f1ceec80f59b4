"""Tests for every corpus query and the pipeline on typical, edge-case and empty tables."""

import hashlib
import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    read_records,
    run_queries,
    to_tuples,
)
from tests.llm import brute_force
from tests.llm.samples import (
    SYLLABLES,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_packing import tokenizer_path
from varve.llm import queries, queries_sql
from varve.llm.batches import materialize_to_parquet

EXPECTED = {
    queries.near_duplicate_groups: queries_sql.JACCARD_COMPONENTS,
    queries.nearest_vectors: queries_sql.HIGHEST_INNER_PRODUCTS,
    queries.benchmark_overlap: queries_sql.WORDS_IN_BENCHMARK_WINDOWS,
}
# (number of folds, held-out fold, prediction column, label table, label column, minimum accuracy on typical data)
CLASSIFIERS = {
    queries.toxicity_scores: (5, 0, "predicted", "labels", "toxic", 0.93),
    queries.quality_scores: (4, 2, "predicted", "labels", "quality", 0.97),
    queries.document_languages: (4, 2, "lang_pred", "documents", "lang", 0.98),
}
OTHER_QUERIES = [
    corpus_pipeline.run,
    queries.language_model_scores,
    queries.packed_sequences,
    queries.archived_pages,
    queries.personal_data_spans,
]


@pytest.fixture(scope="module", params=["usual", "odd", "empty"])
def kind(request):
    return request.param


@pytest.fixture(scope="module")
def corpus(kind, request, tmp_path_factory):
    if kind == "usual":
        return str(request.getfixturevalue("test_data") / "sf0.01")
    return write_corpus(tmp_path_factory.mktemp(kind), size=40 if kind == "odd" else 0)


@pytest.fixture(scope="module")
def texts(corpus):
    return {row["doc_id"]: row["text"] for row in read_records(corpus, "documents")}


@pytest.fixture(scope="module")
def result_of(spark, corpus):
    futures = run_queries(spark, corpus, [*OTHER_QUERIES, *EXPECTED, *CLASSIFIERS])
    return lambda query: futures[query].result()


def fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, result_of, corpus):
    assert_matches_sql(result_of(query), EXPECTED[query], corpus)


@pytest.mark.parametrize("query", CLASSIFIERS, ids=lambda query: query.__name__)
def test_classifier_scores_every_document_and_meets_min_held_out_accuracy(
    query, result_of, corpus, texts, kind
):
    num_folds, held_out_fold, prediction_col, label_table, label_col, min_accuracy = (
        CLASSIFIERS[query]
    )
    expected = [(doc_id, fold(doc_id, num_folds) == held_out_fold) for doc_id in texts]
    assert_same_rows(result_of(query).select(["doc_id", "held_out"]), expected)
    rows = result_of(query).to_pylist()
    labels = {
        row["doc_id"]: row[label_col] for row in read_records(corpus, label_table)
    }
    assert all(0 <= row["score"] <= 1 for row in rows)
    correct = [
        row[prediction_col] == labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert kind != "usual" or sum(correct) >= min_accuracy * len(correct)


def test_language_model_counts_are_exact_and_held_out_score_beats_unigram_baseline(
    result_of, texts, kind
):
    rows = result_of(queries.language_model_scores).to_pylist()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    train_texts = [text for doc_id, text in texts.items() if fold(doc_id, 7) != 2]
    for row, expected in zip(
        rows,
        brute_force.unigram_scores(train_texts, [texts[row["doc_id"]] for row in rows]),
    ):
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == pytest.approx(
            expected, rel=1e-10
        )
    assert {row["train_tokens"] for row in rows} <= {
        sum(len(brute_force.words(text)) + 1 for text in train_texts)
    }
    base_score, model_score = (
        sum(row[column] for row in rows if row["held_out"])
        for column in ("base_score", "score")
    )
    assert kind != "usual" or model_score > 0.95 * base_score


def test_pieces_cover_every_token_once_and_are_packed_contiguously(result_of, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), 2048):
            piece = token_ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece),
                    zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
                    len(token_ids),
                )
            )
    pieces = result_of(queries.packed_sequences)
    assert_same_rows(pieces.select(range(5)), expected)

    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        to_tuples(pieces.select(["sequence_id", "offset", "length"]))
    ):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        *offsets, end = accumulate((length for _, length in spans), initial=0)
        assert offsets == [offset for offset, _ in spans] and end <= 2048


def test_archive_round_trips_every_page(result_of, corpus):
    pages = {row["page_id"]: row["html"] for row in read_records(corpus, "pages")}
    assert_same_rows(
        result_of(queries.archived_pages).select(range(5)),
        brute_force.expected_archive_records(pages),
    )


def test_base_spans_are_counted_hashed_and_listed_first(result_of, texts):
    rows = result_of(queries.personal_data_spans).to_pylist()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        spans = brute_force.base_spans(texts[row["doc_id"]])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in brute_force.PII_PATTERNS
        )
        assert row["base_sha256"] == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row["spans"].startswith(serialized)


def test_pipeline_packs_most_documents_without_truncation(result_of, texts):
    remaining_tokens = {}
    for row in result_of(corpus_pipeline.run).to_pylist():
        remaining_tokens[row["doc_id"]] = (
            remaining_tokens.get(row["doc_id"], row["doc_tokens"]) - row["length"]
        )
        assert zlib.crc32(row["ids"]) == row["ids_crc32"]
    assert not any(remaining_tokens.values())
    assert remaining_tokens.keys() <= texts.keys() and len(
        remaining_tokens
    ) >= 0.55 * len(texts)


def test_each_stage_takes_effect_and_preserves_schema(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, size=1)
    rng = random.Random(1)
    clean_rows = [
        (doc_id, generate_text(rng, 100, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 3)
    ]
    # The email address is synthetic.
    pii_text = f"{generate_text(rng, 50)} ann@example.org"
    contaminated_text = (
        f"{generate_text(rng, 50)} {read_records(corpus_dir, 'benchmark')[0]['text']}"
    )
    bad_rows = [
        (20, None, "aa"),
        (21, "123", None),
        (22, make_near_duplicate(rng, clean_rows[0][1], 1), None),
        (23, contaminated_text, "aa"),
    ]
    rows = [
        (*row, -1)
        for row in [*clean_rows, clean_rows[1], *bad_rows, (24, pii_text, "aa")]
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, lang string, n_chars bigint", rows)
    )

    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize_to_parquet(stage(spark, docs, corpus_dir))
        assert result.dtypes == docs.dtypes
        dropped_docs = docs.drop("text", "n_chars").exceptAll(
            result.drop("text", "n_chars")
        )
        dropped_ids[name] = sorted(row.doc_id for row in dropped_docs.collect())
        docs = result
    assert dropped_ids == {
        "language_id": [20, 21],
        "near_duplicates": [1, 22],
        "decontamination": [23],
        "pii": [],
    }
    expected = [*clean_rows, (24, pii_text.replace("ann@example.org", "[EMAIL]"), "aa")]
    assert_same_rows(
        docs.select("doc_id", "text", "lang", "n_chars"),
        [(*row, len(row[1])) for row in expected],
    )
    assert_same_rows(
        corpus_pipeline.pack_sequences(spark, docs, corpus_dir).select("doc_id"),
        docs.select("doc_id"),
    )
