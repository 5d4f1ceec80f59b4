"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task searches one
shard for one block, and Spark merges the per-shard results. Nothing is broadcast, so both sides can be any size.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from varve.llm.batches import Columns, apply_per_group
from varve.llm.ragged import RaggedArray, bounds_to_row_ids, concat_ranges

_INT64_MAX = np.iinfo(np.int64).max
_EMPTY_SLOT = np.iinfo(np.int64).min
_ROWS_PER_MATMUL = 512


class Vectors(NamedTuple):
    """A matrix of integer vectors, one per row, and their ids."""

    ids: np.ndarray
    matrix: np.ndarray


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``; null if the vector is null or has a null or non-finite component."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k_search(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 2048,
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query, or all if there are fewer.

    Both inputs need ``vec_id`` and an integer array ``vector``; rows where either is null are ignored. A query never
    matches its own id, and ties go to the smaller id. Shorter vectors are zero-padded, and scores are clamped to the
    64-bit range. Rows with duplicate ids are ranked together, without deduplication.

    Returns:
        A DataFrame of ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.
    """

    def search_group(group: pa.Table) -> Columns:
        vectors = RaggedArray.of(group["vector"])
        matrix = np.zeros((len(group), vectors.sizes.max(initial=1)), np.int64)
        matrix[bounds_to_row_ids(vectors.bounds), concat_ranges(0, vectors.sizes)] = (
            vectors.values
        )
        ids = group["vec_id"].to_numpy()
        is_query = group["asks"].to_numpy()
        return threshold_search(
            Vectors(ids[is_query], matrix[is_query]),
            Vectors(ids[~is_query], matrix[~is_query]),
            k,
        ).columns()

    num_shards = 1 + candidates_df.count() // shard_rows
    num_blocks = 1 + queries_df.count() // block_rows
    blocks_df = _partition_and_replicate(
        queries_df, "block", num_blocks, "shard", num_shards
    ).withColumn("asks", lit(True))
    shards_df = _partition_and_replicate(
        candidates_df, "shard", num_shards, "block", num_blocks
    ).withColumn("asks", lit(False))
    combined_df = blocks_df.unionByName(shards_df)
    matches_df = apply_per_group(
        combined_df,
        ["shard", "block"],
        search_group,
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _partition_and_replicate(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each valid row into a bucket and replicate it once per bucket of the other input.

    The hash includes the input partition id to avoid skew from heavily duplicated ids.
    """
    valid_df = df.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.select(
        col("vec_id").cast("bigint"),
        col("vector").cast("array<bigint>"),
        pmod(xxhash64("vec_id", spark_partition_id()), lit(num_buckets))
        .cast("int")
        .alias(bucket_col),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
    )


class TopKAccumulator:
    """Tracks the running top ``k`` candidates per query, best first, and the number of inner products computed."""

    def __init__(self, query_ids: np.ndarray, k: int) -> None:
        self.query_ids = query_ids
        self.scores = np.full((len(query_ids), k), _EMPTY_SLOT)
        self.ids = np.zeros_like(self.scores)
        self.products = 0

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates into the top k. ``scores`` has a row per index in ``query_rows`` and a column per id."""
        self.products += scores.size
        k = self.scores.shape[1]
        rows, columns = np.nonzero(
            (scores >= self.scores[query_rows, -1:])
            & (ids != self.query_ids[query_rows, None])
        )
        all_rows = np.append(np.repeat(np.arange(len(query_rows)), k), rows)
        all_scores = np.append(self.scores[query_rows], scores[rows, columns])
        all_ids = np.append(self.ids[query_rows], ids[columns])
        order = np.lexsort((all_ids, ~all_scores, all_rows))
        top_indices = order[
            np.searchsorted(all_rows[order], np.arange(len(query_rows)))[:, None]
            + np.arange(k)
        ]
        self.scores[query_rows], self.ids[query_rows] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )

    def columns(self) -> Columns:
        """Return the filled slots as ``query_id``, ``vec_id`` and ``score`` columns."""
        filled = np.nonzero(self.scores != _EMPTY_SLOT)
        return {
            "query_id": self.query_ids[filled[0]],
            "vec_id": self.ids[filled],
            "score": self.scores[filled],
        }


def threshold_search(queries: Vectors, candidates: Vectors, k: int) -> TopKAccumulator:
    """Run the threshold algorithm for all queries in lockstep.

    Candidates are sorted by value in each dimension. A query scans a dimension in descending order if its own
    component is positive and in ascending order if it is negative. A candidate is scored when it is first seen.
    The score of the values at the current depth is an upper bound for every unseen candidate, so a query stops once
    that threshold is below its kth score. An equal threshold is not enough, as a smaller id could still tie.
    """
    top_k = TopKAccumulator(queries.ids, k)
    sort_order = np.argsort(candidates.matrix, axis=0)
    values = np.take_along_axis(candidates.matrix, sort_order, axis=0)
    seen = np.zeros(len(sort_order), bool)
    active_queries = np.arange(len(queries.ids))
    depth = 0
    while active_queries.size and not seen.all():
        weights = queries.matrix[active_queries]
        next_depth = min(depth + 1 + depth // 2, len(sort_order))
        top_rows = sort_order[::-1][depth:next_depth, (weights >= 0).any(axis=0)]
        bottom_rows = sort_order[depth:next_depth, (weights < 0).any(axis=0)]
        scanned_rows = np.append(top_rows, bottom_rows)
        new_rows = np.unique(scanned_rows[~seen[scanned_rows]])
        seen[new_rows] = True
        for start in range(0, len(new_rows), _ROWS_PER_MATMUL):
            rows = new_rows[start : start + _ROWS_PER_MATMUL]
            top_k.offer(
                active_queries,
                candidates.ids[rows],
                _inner_products(weights, candidates.matrix[rows]),
            )
        weights_by_sign = np.hstack([np.maximum(weights, 0), np.minimum(weights, 0)])
        threshold = _inner_products(
            weights_by_sign,
            np.append(values[-next_depth], values[next_depth - 1])[None],
        )[:, 0]
        active_queries = active_queries[threshold >= top_k.scores[active_queries, -1]]
        depth = next_depth
    return top_k


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of rows, using doubles when lossless and Python integers otherwise."""
    left_doubles = left.astype(np.float64)
    right_doubles = right.astype(np.float64)
    if np.abs(left_doubles).sum(axis=1).max() * np.abs(right_doubles).max() < 2.0**52:
        return (left_doubles @ right_doubles.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, -_INT64_MAX, _INT64_MAX
    ).astype(np.int64)
