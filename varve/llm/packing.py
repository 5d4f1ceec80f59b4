"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

``tokenize_and_split`` turns documents into pieces, ``pack_pieces`` assigns each piece a sequence and offset, and
``assemble_sequences`` concatenates the token ids.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from varve.llm.batches import (
    Columns,
    map_partition_batches,
    sanitize_text,
    prepare_workers,
    iter_text_blocks,
)
from varve.llm.ragged import RaggedArray, sizes_to_bounds, concat_ranges
from varve.llm.tokenizing import block_tokenizer

_SEQUENCES_PER_GROUP = 2**32
_MAX_HOT_IDS = 1000


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Null or empty text yields a single piece containing ``end_id``. Duplicate rows yield duplicate pieces.

    Returns:
        One row per piece with ``doc_id``, ``start`` (token offset within the document), ``length``, ``doc_tokens``
        and ``ids``, encoded as little-endian unsigned 32-bit integers.
    """

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            encoded = block_tokenizer(tokenizer_file).encode(block["text"])
            ids = np.insert(encoded.values, encoded.bounds[1:], end_id)
            doc_lengths = encoded.sizes + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(block)), piece_counts)
            starts = capacity * concat_ranges(0, piece_counts)
            lengths = np.minimum(doc_lengths[doc_idx] - starts, capacity)
            buffers = [
                None,
                pa.py_buffer(sizes_to_bounds(lengths * ids.itemsize)),
                pa.py_buffer(ids),
            ]
            yield {
                "doc_id": block["doc_id"].take(doc_idx),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_idx],
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(doc_idx), buffers
                ).cast(pa.binary()),
            }

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return map_partition_batches(
        texts,
        tokenize_partition,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def estimate_group_count(
    docs: DataFrame, capacity: int = 2048, group_pieces: int = 2048
) -> int:
    """Estimate the group count for at most about ``group_pieces`` pieces per group, even at one token per byte."""
    max_pieces = docs.agg(
        F.sum(1 + floor(coalesce(octet_length("text"), lit(0)) / capacity))
    ).first()[0]
    return 1 + (max_pieces or 0) // group_pieces


def find_hot_id_hashes(docs: DataFrame, group_pieces: int = 2048) -> list[int]:
    """Return hashes of doc ids (including null) frequent enough to fill a group, using a fixed-size top-k sketch."""
    sketch = call_function(
        "approx_top_k", xxhash64(col("doc_id").cast("bigint")), lit(_MAX_HOT_IDS)
    )
    return [
        id_hash
        for id_hash, row_count in docs.agg(sketch).first()[0]
        if row_count >= group_pieces
    ]


def pack_pieces(
    pieces: DataFrame,
    groups: int,
    capacity: int = 2048,
    seed: int = 0,
    frequent: Sequence[int] = (),
) -> DataFrame:
    """Add or replace the ``sequence_id`` and ``offset`` columns of ``pieces``, preserving all other columns.

    Pieces are partitioned by a seeded hash into groups that are packed independently. This avoids skew from large
    sources or long documents and keeps task retries deterministic. Ties on length are broken by hash. Sequence ids
    are unique but not consecutive.

    Duplicate pieces of the same doc id hash to the same group, so the hot keys in ``frequent`` (see
    ``find_hot_id_hashes``) are salted with their input partition id.
    """
    piece_hash = xxhash64("doc_id", "start", "length", lit(seed))
    if frequent:
        piece_hash = when(
            xxhash64("doc_id").isin(*frequent),
            xxhash64(piece_hash, spark_partition_id()),
        ).otherwise(piece_hash)
    unassigned = pieces.drop("sequence_id", "offset")
    bucketed = unassigned.select(
        struct("*").alias("piece"), "length", piece_hash.alias("draw")
    )
    bucketed = bucketed.withColumn("group", pmod("draw", lit(groups)))
    output_template = bucketed.select(
        "piece",
        *(lit(None).cast("bigint").alias(name) for name in ("sequence_id", "offset")),
    )

    def pack_group(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        longest_first = np.lexsort((group["draw"].to_numpy(), -lengths))
        bins, offsets = np.array(first_fit(lengths[longest_first].tolist(), capacity))[
            np.argsort(longest_first)
        ].T
        sequence_ids = group["group"].to_numpy() * _SEQUENCES_PER_GROUP + bins
        return pa.table(
            {"piece": group["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    prepare_workers(pieces.sparkSession)
    return (
        bucketed.groupBy("group")
        .applyInArrow(pack_group, output_template.schema)
        .select("piece.*", "sequence_id", "offset")
    )


def first_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length to the first bin with enough space and return the ``(bin, offset)`` pairs.

    Uses a max segment tree whose leaves hold each bin's free capacity. For each length, a top-down search finds the
    bin and a bottom-up pass updates its ancestors.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} tokens does not fit a sequence of {capacity}"
        )
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    max_free = [capacity] * (2 * num_leaves)
    assignments = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (max_free[2 * node] < length)
        assignments.append((node - num_leaves, capacity - max_free[node]))
        max_free[node] -= length
        while node > 1:
            node //= 2
            max_free[node] = max(max_free[2 * node], max_free[2 * node + 1])
    return assignments


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``piece_offsets``, ``n_tokens`` and ``input_ids``.

    ``input_ids`` is padded to ``capacity`` unless the token count is a power of two.
    """

    def pad_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            id_buffers = batch["ids"].to_pylist()
            sizes = np.array([len(buffer) // 4 for buffer in id_buffers], np.int64)
            bounds = sizes_to_bounds(
                np.where(np.bitwise_count(sizes) == 1, sizes, capacity)
            )
            ids = np.full(bounds[-1], pad_id, np.int32)
            ids[concat_ranges(bounds[:-1], sizes)] = np.frombuffer(
                b"".join(id_buffers), "<u4"
            )
            yield {
                "sequence_id": batch["sequence_id"],
                "piece_offsets": batch["piece_offsets"],
                "n_tokens": sizes,
                "input_ids": RaggedArray(ids, bounds).to_arrow(),
            }

    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    concatenated = grouped.select(
        "sequence_id",
        col("pieces.offset").alias("piece_offsets"),
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
    )
    schema = "sequence_id bigint, piece_offsets array<bigint>, n_tokens bigint, input_ids array<int>"
    return map_partition_batches(concatenated, pad_sequences, schema)
