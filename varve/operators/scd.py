"""Slowly changing dimensions (SCD) built from any change log.

Type 1 keeps the latest row per key. Type 2 keeps every row as a version valid from ``valid_from`` (inclusive) to
``valid_to`` (exclusive); the latest version ends at ``OPEN_END_DATE`` and is flagged ``is_current``.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    max_by,
    min_by,
    struct,
)

from varve.functions.times import OPEN_END_DATE, instant
from varve.operators.sequences import with_preceding_max, with_next
from varve.operators.slices import slice_hot_keys

INTERVAL_COLUMNS = ("valid_from", "valid_to", "is_current")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls sort lowest), along with the per-key ``aggregates``.

    Partial aggregation reduces each task's input to one row per key, so a hot key shuffles only one row per task.
    """
    return _pick_per_key(df, keys, order_by, aggregates, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order_by``."""
    return _pick_per_key(df, keys, order_by, (), min_by)


def scd1(
    changes: DataFrame,
    keys: Sequence[str],
    version: str,
    tie_breakers: Sequence[str] = (),
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return the latest change per key, with the key's number of changes as ``version_count``."""
    change_log = changes.select(
        *dict.fromkeys([*keys, version, *tie_breakers, *attributes])
    )
    return latest_per_key(
        change_log, keys, [version, *tie_breakers], [count("*").alias("version_count")]
    )


def scd2(
    changes: DataFrame,
    keys: Sequence[str],
    version: str,
    tie_breakers: Sequence[str] = (),
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Build one version per change, dropping changes with a null key or timestamp.

    When timestamps tie, all but the last version get a zero-length validity interval.
    """
    order_by = [version, *tie_breakers]
    change_log = changes.select(*dict.fromkeys([*keys, *order_by, *attributes])).dropna(
        subset=[*keys, version]
    )
    return with_intervals(change_log, keys, order_by)


def with_intervals(
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sample_from: DataFrame | None = None,
    draw_by: Sequence[str] = (),
) -> DataFrame:
    """Add or recompute the validity interval columns.

    ``order_by`` must start with the timestamp column and be unique within a key. Hot keys are sliced; see
    ``slice_hot_keys`` for ``draw_by``. ``sample_from`` is an optional subset of ``changes`` that is cheaper to
    sample for cut points.
    """
    time_column = order_by[0]
    slices = slice_hot_keys(
        changes if sample_from is None else sample_from,
        keys,
        order_by,
        [time_column],
        draw_by,
    )
    return (
        with_next(changes, slices, [time_column])
        .withColumns(validity_columns(col(time_column), col("next")[time_column]))
        .drop("next")
    )


def validity_columns(start: Column, next_start: Column) -> dict[str, Column]:
    """Build a version's validity interval columns. ``next_start`` is null for the current version."""
    return {
        "valid_from": start,
        "valid_to": coalesce(next_start, instant(OPEN_END_DATE)),
        "is_current": next_start.isNull(),
    }


def versions_as_of(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the versions valid at each timestamp, which is added as ``as_of``. Uses one scan and no shuffle."""
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    return (
        history.where(
            (valid_from <= instant(max(timestamps)))
            & (valid_to > instant(min(timestamps)))
        )
        .withColumn("as_of", explode(array(*map(instant, timestamps))))
        .where((valid_from <= col("as_of")) & (valid_to > col("as_of")))
    )


def audit_history(
    history: DataFrame,
    keys: Sequence[str],
    version_id: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key that has duplicate ids, overlaps or gaps, or does not have exactly one current version.

    Each row is compared with the maximum ``valid_to`` of the key's preceding rows: starting before it is an overlap,
    and starting after it is a gap.
    """
    order_by = ["valid_from", *tie_breakers]
    versions = history.select(*keys, version_id, *INTERVAL_COLUMNS, *tie_breakers)
    per_id = (
        with_preceding_max(versions, keys, order_by, "valid_to", "covered_to")
        .groupBy(*keys, version_id)
        .agg(
            count("*").alias("row_count"),
            count_if("is_current").alias("current_rows"),
            (count("*") > 1).cast("int").alias("repeated_ids"),
            count_if(col("valid_from") < col("covered_to")).alias("overlap_count"),
            count_if(col("valid_from") > col("covered_to")).alias("gap_count"),
        )
    )
    count_columns = [
        "row_count",
        "current_rows",
        "repeated_ids",
        "overlap_count",
        "gap_count",
    ]
    per_key = per_id.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return per_key.where(
        "current_rows != 1 or repeated_ids + overlap_count + gap_count > 0"
    )


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    sort_key = struct(*order_by)
    aggregated = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), sort_key).alias("_row"), *aggregates
    )
    return aggregated.select(*keys, "_row.*", *aggregated.columns[len(keys) + 1 :])
