"""Tests for tokenization and sequence packing."""

import os
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, to_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from varve.llm import packing, tokenizing
from varve.llm.batches import materialize_to_parquet
from varve.llm.queries import TOKENIZER_FILE


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_even_when_word_cache_is_full(
    name, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 8000)
    path, rng = tokenizer_path(name), random.Random(1)
    tokenizer = tokenizing.BlockTokenizer(path)
    reference = Tokenizer.from_file(path)
    fragments = [*"aZ'sé1.Σ́ \n\t\x0b\x1c\x85\xa0　", "<|endoftext|>", "'ll"]
    blocks = [
        ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(100)]
        for _ in range(6)
    ]
    for texts in [
        [""],
        ["a \x01 x\x01"],
        *blocks,
        [text or "" for text in EDGE_CASE_TEXTS],
        blocks[0],
    ]:
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert tokenizer.encode(pa.array(texts)).to_arrow().to_pylist() == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10), max_size=50))
def test_tournament_tree_matches_naive_first_fit(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + length <= 10
        )
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert packing.first_fit(lengths, 10) == expected


def test_rejects_piece_exceeding_sequence_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        packing.first_fit([11], 10)


def test_packing_round_trips_document_tokens(spark):
    rng = random.Random(2)
    texts = [
        generate_text(rng, rng.randrange(60)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    pieces = materialize_to_parquet(
        packing.tokenize_and_split(
            documents(spark, texts), tokenizer_path(), end_id=1, capacity=64
        )
    )
    packed = materialize_to_parquet(packing.pack_pieces(pieces, groups=3, capacity=64))
    assert_same_rows(
        packing.pack_pieces(packed.repartition(5), groups=3, capacity=64), packed
    )

    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed, pad_id=-1, capacity=64).collect()
    }
    unpacked = defaultdict(list)
    for piece in packed.orderBy("start").collect():
        unpacked[piece.doc_id] += sequences[piece.sequence_id].input_ids[
            piece.offset : piece.offset + piece.length
        ]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert unpacked == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in enumerate(encodings)
    }
    total_tokens = sum(map(len, unpacked.values()))
    assert total_tokens == sum(
        token != -1 for row in sequences.values() for token in row.input_ids
    )
    assert total_tokens > 0.98 * 64 * len(sequences)


@pytest.mark.parametrize(
    ("copies", "ids"), [(3, [1, 1, 1, 0, 0, 0, 0, 0]), (4, [1, 1, 1, 1])]
)
def test_duplicate_rows_are_all_packed_and_power_of_two_length_is_not_padded(
    spark, copies, ids
):
    docs = spark.createDataFrame([(None, None)] * copies, "doc_id bigint, text string")
    packed = packing.pack_pieces(
        packing.tokenize_and_split(docs, tokenizer_path(), 1, 8),
        packing.estimate_group_count(docs, 8),
        8,
    )
    assert to_tuples(packing.assemble_sequences(packed, 0, 8)) == [
        (0, list(range(copies)), copies, ids)
    ]


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_hot_id_rows_are_spread_across_groups(spark, hot_id):
    doc_id_expr = f"if(id % 3 = 0, {hot_id}, 100 + id) AS doc_id"
    pieces = spark.range(900, numPartitions=6).selectExpr(
        doc_id_expr, "0L AS start", "3L AS length"
    )
    hot_hashes = packing.find_hot_id_hashes(pieces, group_pieces=50)
    packed = packing.pack_pieces(
        pieces, groups=20, capacity=10**4, frequent=hot_hashes
    ).collect()
    assert (
        len(hot_hashes) == 1
        and len({(row.sequence_id, row.offset) for row in packed}) == len(packed) == 900
    )
    assert max(row.offset for row in packed) < 3 * 200
