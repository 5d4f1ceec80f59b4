"""Range-partition hot keys into slices so that a window never sends all of a hot key's rows to one task.

A key that appears several times in a small random sample is hot, and its sampled rows become its *cut points*. A
slice is the range between two cut points; it holds a small fraction of all rows regardless of skew in keys or time.
Every other key is a single slice. Sampling affects only how work is distributed, never the result.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from varve.execution import get_shuffle_partitions

# Cut points are embedded in the query plan, so their number is capped.
MAX_CUTS = 16_384
# Only one in this many rows is a sampling candidate, which keeps sampling cheap.
ROWS_PER_CANDIDATE = 256

_SAMPLES_PER_TASK = 16
_HOT_KEY_SAMPLE_THRESHOLD = 3
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for rows grouped by ``keys`` and sorted by ``order``.

    Attributes:
        keys: The key columns; null is treated as a regular value.
        order: The sort columns within a key, nulls first.
        cuts: A constant, sorted array of ``(place, key, row)`` cut points, where ``place`` holds the key columns
            followed by the sort columns.
        cut_count: The length of ``cuts``.
        hot_hashes: The hashes of the keys that have cut points.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Column
    cut_count: int
    hot_hashes: Sequence[int]

    def is_hot(self) -> Column:
        """Return whether the row's key may have multiple slices."""
        return (
            xxhash64(*self.keys).isin(*self.hot_hashes)
            if self.hot_hashes
            else lit(False)
        )

    def opened_by_cuts(self, *order_by: str) -> Column:
        """Return the row's slice index, treating cut points as inclusive lower bounds.

        If given, the ``order_by`` columns determine the position within the key instead of ``order``.
        """
        sort_key = _comparable_struct(*self.keys, *(order_by or self.order))
        return self._count_cuts(lambda cut: cut["place"] <= sort_key)

    def closed_by_cuts(self) -> Column:
        """Return the row's slice index, treating cut points as inclusive upper bounds."""
        return self._count_cuts(
            lambda cut: cut["place"] < _comparable_struct(*self.keys, *self.order)
        )

    def all_of_key(self) -> Column:
        """Return an array of all slice indexes for the row's key."""
        key = _comparable_struct(*self.keys)
        first = self._count_cuts(lambda cut: cut["key"] < key)
        last = self._count_cuts(lambda cut: cut["key"] <= key)
        return sequence(first, last)

    def row_of_cut(self, number: Column) -> Column:
        """Return the sampled row between slices ``number`` and ``number + 1``, or null if it has a different key."""
        cut = get(self.cuts, number)
        return when(cut["key"] == _comparable_struct(*self.keys), cut["row"])

    def _count_cuts(self, predicate: Callable[[Column], Column]) -> Column:
        """Count the leading cut points that satisfy ``predicate``. The binary search runs only for hot keys."""

        def advance(acc: Column, stride: Column) -> Column:
            return when(
                predicate(get(self.cuts, acc + stride - 1)), acc + stride
            ).otherwise(acc)

        if not self.cut_count:
            return lit(0)
        halving_strides = [
            1 << bit for bit in reversed(range(self.cut_count.bit_length()))
        ]
        return when(
            self.is_hot(), aggregate(lit(halving_strides), lit(0), advance)
        ).otherwise(0)


def slice_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    remember: Sequence[str] = (),
    draw_by: Sequence[str] = (),
) -> Slices:
    """Detect hot keys and sample their cut points in one lightweight pass.

    Args:
        df: The rows to slice, or a subset with a similar distribution.
        keys: The key columns.
        order_by: The sort columns within a key.
        remember: The columns stored with each cut point and returned by ``Slices.row_of_cut``.
        draw_by: The columns hashed to select sampling candidates; defaults to ``order_by``. Catalyst pushes this
            filter down to the source of these columns, so later transformations run on few rows.
    """
    cut = struct(
        _comparable_struct(*keys, *order_by).alias("place"),
        _comparable_struct(*keys).alias("key"),
        struct(*remember).alias("row"),
    )
    is_candidate = xxhash64(*(draw_by or order_by)).between(
        0, 2**64 // ROWS_PER_CANDIDATE - 1
    )
    candidates = df.where(is_candidate).select(
        xxhash64(*keys, *order_by, lit("lot")).alias("lot"), cut.alias("cut")
    )

    # Sample one row from each of a fixed number of hash buckets, so task state and result size stay bounded.
    sample_size = min(MAX_CUTS, _SAMPLES_PER_TASK * get_shuffle_partitions(df))
    sample_df = candidates.groupBy(pmod("lot", sample_size)).agg(
        min_by("cut", "lot").alias("cut")
    )
    samples = (
        sample_df.orderBy("cut")
        .select(xxhash64("cut.key"), to_json("cut", _MICROSECOND_TIMESTAMP_OPTIONS))
        .take(sample_size)
    )

    sample_counts = Counter(key_hash for key_hash, _ in samples)
    hot_hashes = {
        key_hash
        for key_hash, count in sample_counts.items()
        if count >= _HOT_KEY_SAMPLE_THRESHOLD
    }
    serialized_cuts = [
        cut_json for key_hash, cut_json in samples if key_hash in hot_hashes
    ]
    cuts = from_json(
        lit(f"[{','.join(serialized_cuts)}]"),
        ArrayType(sample_df.schema["cut"].dataType),
        _MICROSECOND_TIMESTAMP_OPTIONS,
    )
    return Slices(keys, order_by, cuts, len(serialized_cuts), sorted(hot_hashes))


def _comparable_struct(*columns: str) -> Column:
    """Build a flat struct with positional field names, so that structs with the same field types are comparable."""
    return struct(*(col(name).alias(f"_{index}") for index, name in enumerate(columns)))
