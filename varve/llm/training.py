"""Shared classifier utilities: fold assignment, bounded sampling of labelled documents, and feature hashing."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, create_map, lit, pmod, xxhash64

from varve.llm.batches import Columns, per_text

MAX_CLASSES = 1024

_SAMPLE_HASH_RANGE = 2**62


def fold(num_folds: int) -> Column:
    """Assign each document to a fold based only on a hash of its id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` documents, sampled by a hash of the id.

    Sampling uses only ``doc_id`` and ``label`` from ``labels_df``, so only the sampled texts are shuffled. Rows where
    either is null are treated as unlabelled. Repeated ids are deduplicated, keeping the maximum label and text. A
    ``balanced`` sample gives every label the same quota.
    """
    labelled_df = labels_df.select("doc_id", "label").dropna()
    label_counts = dict(labelled_df.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    rank_scale = lit(max(sum(label_counts.values()), 1))
    if balanced and label_counts:
        rank_scale = create_map(
            *(lit(x) for entry in label_counts.items() for x in entry)
        )[col("label")]
        rank_scale = rank_scale.cast("bigint") * len(label_counts)
    hash_rank = (
        pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
        * rank_scale
    )
    sample_df = (
        labelled_df.where(hash_rank < max_rows)
        .distinct()
        .orderBy(hash_rank, "doc_id", "label")
        .limit(max_rows)
    )
    texts_df = docs_df.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    return texts_df.groupBy("doc_id").agg(
        F.max("text").alias("text"), F.max("label").alias("label")
    )


def collect_features(
    sample_df: DataFrame, featurize: Callable[[pa.Array], np.ndarray], num_features: int
) -> tuple[np.ndarray, list]:
    """Collect the feature matrix and labels of a ``sample_labelled_docs`` result, ordered by id.

    The texts stay on the executors.
    """

    def encode(texts: pa.Array) -> Columns:
        return {
            "vector": [row.tobytes() for row in featurize(texts).astype(np.float16)]
        }

    encoded_df = sample_df.select(
        "doc_id",
        "label",
        per_text("text", encode, "vector binary")["vector"].alias("vector"),
    )
    rows = sorted(encoded_df.collect(), key=lambda row: row.doc_id)
    matrix = np.empty((len(rows), num_features), np.float32)
    for vector, row in zip(matrix, rows):
        vector[:] = np.frombuffer(row.vector, np.float16)
    return matrix, [row.label for row in rows]


def bucket_counts(
    row_ids: np.ndarray, buckets: np.ndarray, num_rows: int, num_buckets: int
) -> np.ndarray:
    """Return a matrix counting the occurrences of each (row, bucket) pair."""
    return np.bincount(
        row_ids * num_buckets + buckets.astype(np.int64),
        minlength=num_rows * num_buckets,
    ).reshape(num_rows, num_buckets)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows in place. All-zero rows are left unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
