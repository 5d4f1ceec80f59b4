"""Many-to-one lookup joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from varve.execution import get_shuffle_partitions

BROADCAST_SETTING = "spark.varve.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 32 * 1024**2
_BYTES_PER_FIELD = 24
_MAX_HOT_KEYS = 1000
_FILTER_WORDS = 2**18


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join without sending a hot key to a single task.

    ``lookup_df`` is scanned first to estimate its size, so it should be materialized or cached. If it fits within
    ``broadcast_limit`` it is broadcast, and ``df`` is not shuffled. Otherwise the hot keys of ``df`` are salted:
    their rows are spread over all tasks, and the matching lookup row is replicated for each salt value.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)

    num_salts = get_shuffle_partitions(df)
    is_hot = xxhash64(*on).isin(_hot_key_hashes(df, on, share=1 / (4 * num_salts)))
    # Salt by partition id because, unlike a random number, it is stable across task retries.
    salted_df = df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    replicated_df = lookup_df.withColumn("_salt", explode(salt_values)).hint("merge")
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def build_bloom_filter(keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the keys as a DataFrame small enough to broadcast, regardless of key count."""
    word_idx, mask = _bloom_word_and_mask(on)
    return keys_df.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))


def split_by_bloom_filter(
    df: DataFrame, words: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for a ``build_bloom_filter`` result; no shuffle."""
    word_idx, mask = _bloom_word_and_mask(on)
    joined_df = df.join(broadcast(words), word_idx == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.where(may_match).drop("_word", "_bits"), joined_df.where(
        ~may_match
    ).drop("_word", "_bits")


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its estimated size is within ``broadcast_limit``."""
    return df.agg(total_bytes(df)).first()[0] <= broadcast_limit(df.sparkSession)


def with_join_hint(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if the in-memory ``size`` in bytes is within the limit, or a sort-merge hint otherwise.

    Without a hint, Spark assumes all string columns of a Parquet file are the same size, and so broadcasts tables of
    hashed keys that are many times larger than its own threshold.
    """
    return (
        broadcast(df) if size <= broadcast_limit(df.sparkSession) else df.hint("merge")
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold, as measured by ``total_bytes``."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` when broadcast."""
    row_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    return coalesce(
        F.sum(octet_length(row_text) + _BYTES_PER_FIELD * len(df.columns)), lit(0)
    )


def _bloom_word_and_mask(on: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and three-bit mask. Shifts use only the low six bits of the distance."""
    key_hash = xxhash64(*on)
    one = lit(1).cast("bigint")
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, shiftright(key_hash, shift))
        for shift in (40, 46, 52)
    )
    return pmod(key_hash, _FILTER_WORDS), bit1.bitwiseOR(bit2).bitwiseOR(bit3)


def _hot_key_hashes(df: DataFrame, key_cols: Sequence[str], share: float) -> list[int]:
    """Return the hashes of keys with more than ``share`` of the rows, estimated with a fixed-size top-k sketch."""
    sketch = call_function("approx_top_k", xxhash64(*key_cols), lit(_MAX_HOT_KEYS))
    total_rows, top_keys = df.agg(F.count("*"), sketch).first()
    return [key_hash for key_hash, count in top_keys if count > share * total_rows]
