"""Build and maintain the type 1 and type 2 slowly changing dimensions (SCD1 and SCD2).

Both use soft deletes: the row is kept, with ``event_type`` D. ``refresh_*`` fully rebuilds a table,
``extend_*`` loads incrementally from staging using a high-water mark, and ``merge_*`` handles late and
out-of-order changes, for which its table also stores the arrival columns.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from varve.execution import cached
from varve.functions.keys import hash_key
from varve.functions.times import OPEN_END_DATE, instant
from varve.operators.joins import lookup_join
from varve.operators.scd import INTERVAL_COLUMNS, latest_per_key, with_intervals
from varve.plans.entity import DELETE, USERS, Entity
from varve.plans.lake import Lake
from varve.plans.staging import high_water_mark, newer_than
from varve.sources.tables import Table


class Strategy(StrEnum):
    """Write strategy for the versions produced by an incremental run."""

    UPSERT = "upsert"
    APPEND = "append"


def type1_columns(entity: Entity = USERS) -> list[str]:
    """Return the SCD1 dimension's columns, excluding metadata columns."""
    return [entity.scd1_id, *entity.change_columns]


def type2_columns(entity: Entity = USERS) -> list[str]:
    """Return the SCD2 dimension's columns, excluding metadata columns."""
    *value_columns, file_path, updated_at = entity.change_columns
    return [entity.scd2_id, *value_columns, *INTERVAL_COLUMNS, file_path, updated_at]


def type1_rows(
    changes: DataFrame, entity: Entity = USERS, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change per key. Input that is not deduplicated needs ``tie_breakers``, which are retained."""
    changelog_df = changes.select(*entity.change_columns, *tie_breakers)
    latest_df = latest_per_key(
        changelog_df, [entity.key], ["updated_at", *tie_breakers]
    )
    return latest_df.select(
        hash_key(entity.key).alias(entity.scd1_id), *changelog_df.columns
    )


def type2_rows(
    changes: DataFrame,
    entity: Entity = USERS,
    tie_breakers: Sequence[str] = (),
    carry: Sequence[str] = (),
    draw_from: DataFrame | None = None,
) -> DataFrame:
    """Build one SCD2 version per key and change timestamp, in a single shuffle.

    Args:
        changes: Valid change records.
        entity: The entity the changes belong to.
        tie_breakers: Required unless the input is deduplicated. Per key and timestamp, the last in this order is kept.
        carry: Additional columns to pass through, besides the tie-breakers.
        draw_from: See ``with_intervals``.
    """
    changelog_df = changes.select(*entity.change_columns, *tie_breakers, *carry)
    versions_df = with_intervals(
        changelog_df, [entity.key], ["updated_at", *tie_breakers], draw_from
    )
    deduplicated_df = (
        versions_df.where("is_current or valid_from < valid_to")
        if tie_breakers
        else versions_df
    )
    return deduplicated_df.withColumn(entity.scd2_id, version_id(entity)).select(
        *type2_columns(entity), *tie_breakers, *carry
    )


def version_id(entity: Entity) -> Column:
    """Return a version's surrogate key, which does not change when the version is closed."""
    return hash_key(entity.key, "valid_from")


def is_live() -> Column:
    """Return a predicate that is true for dimension rows that are not soft deletes."""
    return col("event_type") != DELETE


def refresh_scd1(
    staged_df: DataFrame,
    lake: Lake,
    loaded_at: datetime,
    tie_breakers: Sequence[str] = (),
    week_count: int | None = None,
) -> None:
    """Rebuild the SCD1 table from staged rows, or from valid changes and their tie-breakers."""
    latest_df = type1_rows(staged_df, lake.entity, tie_breakers).drop(*tie_breakers)
    lake.scd1.replace(_with_loaded_at(latest_df, loaded_at), week_count=week_count)


def refresh_scd2(
    staged_df: DataFrame,
    lake: Lake,
    loaded_at: datetime,
    tie_breakers: Sequence[str] = (),
    week_count: int | None = None,
) -> None:
    """Rebuild the SCD2 table from staged rows, or from valid changes and their tie-breakers."""
    versions_df = type2_rows(staged_df, lake.entity, tie_breakers).drop(*tie_breakers)
    lake.scd2.replace(_with_loaded_at(versions_df, loaded_at), week_count=week_count)


def extend_scd1(lake: Lake, loaded_at: datetime) -> None:
    """Upsert the latest staged row per key among those newer than the SCD1 table's high-water mark."""
    changes, week_count = _staged_after_high_water_mark(lake.scd1, lake)
    lake.scd1.upsert(
        _with_loaded_at(type1_rows(changes, lake.entity), loaded_at),
        week_count=week_count,
    )


def extend_scd2(
    lake: Lake, loaded_at: datetime, strategy: Strategy = Strategy.UPSERT
) -> None:
    """Load the staged rows newer than the SCD2 table's high-water mark, and close the versions they supersede.

    Open versions are read once and rewritten only for changed keys; closed versions are never modified.
    ``Strategy.APPEND`` overwrites nothing, so each superseded row stays marked current alongside its closed copy.
    """
    entity, table = lake.entity, lake.scd2
    changes, week_count = _staged_after_high_water_mark(table, lake)
    if not table.exists():
        refresh_scd2(changes, lake, loaded_at, week_count=week_count)
        return
    open_versions_df = (
        table.read(since=OPEN_END_DATE)
        .where("is_current")
        .select(entity.change_columns)
    )
    superseded_df = open_versions_df.join(
        changes.select(entity.key).distinct(), entity.key, "left_semi"
    )
    versions_df = _with_loaded_at(
        type2_rows(changes.unionByName(superseded_df), entity, draw_from=changes),
        loaded_at,
    )
    if strategy is Strategy.APPEND:
        table.append(versions_df, week_count)
    else:
        table.upsert(versions_df, since=OPEN_END_DATE, week_count=week_count)


def merge_scd1(changes: DataFrame, lake: Lake, loaded_at: datetime) -> None:
    """Merge valid changes into the SCD1 table; an older change never overwrites a newer one."""
    _merge_latest(changes, lake.scd1, lake.entity, loaded_at)


def merge_scd2(
    changes: DataFrame, lake: Lake, loaded_at: datetime, is_cached: bool = False
) -> None:
    """Merge valid changes, including late-arriving ones, into the SCD2 table.

    A late change splits the validity interval containing it. A change with the same key and second as a stored
    version replaces it if it arrived later. Only the changed keys' versions that end after the oldest change are
    read, only new or changed versions are upserted, and ``loaded_at`` is updated only if a visible column changes.

    ``changes`` is cached during the merge, unless ``is_cached`` indicates that the caller has already cached it.
    """
    entity, table = lake.entity, lake.scd2
    if not table.exists():
        table.replace(
            _with_loaded_at(type2_rows(changes, entity, entity.arrival), loaded_at)
        )
        return
    changed_keys_df = changes.groupBy(entity.key).agg(
        F.min("updated_at").alias("oldest")
    )
    with nullcontext() if is_cached else cached(changes), cached(changed_keys_df):
        min_updated_at = changed_keys_df.agg(F.min("oldest")).first()[0]
        if min_updated_at is None:
            return
        since = min(min_updated_at, OPEN_END_DATE)
        week_count = len(
            {
                *table.weeks(since),
                *table.weeks_of(changes.withColumn("valid_to", col("updated_at"))),
            }
        )
        key_history_df = lookup_join(
            table.read(since), changed_keys_df, [entity.key], "inner"
        )
        with cached(
            key_history_df.where("is_current or valid_to > oldest").drop(entity.scd2_id)
        ) as existing_df:
            versions_df = _new_or_changed_versions(
                existing_df, changes, entity, loaded_at
            )
            table.upsert(
                versions_df, since=since, week_count=week_count, known_new="_is_new"
            )


def merge_mirror(changes: DataFrame, lake: Lake, loaded_at: datetime) -> None:
    """Merge valid changes into a mirror of the source table.

    A delete nulls the record's attributes and leaves a tombstone, so a late-arriving older change cannot restore it.
    Tombstones are hidden in the catalog.
    """
    tombstoned_df = changes.withColumns(
        {name: when(is_live(), col(name)) for name in lake.entity.attribute_names}
    )
    _merge_latest(tombstoned_df, _mirror_table(lake), lake.entity, loaded_at)


def read_mirror(lake: Lake) -> DataFrame:
    """Return the current records of the mirrored source table, excluding tombstones."""
    return _mirror_table(lake).read().where(is_live())


def _mirror_table(lake: Lake) -> Table:
    table = lake.table("curated", "mirror", [lake.entity.scd1_id], "updated_at")
    return replace(table, shown=f"event_type <> '{DELETE}'")


def _with_loaded_at(df: DataFrame, loaded_at: datetime) -> DataFrame:
    return df.withColumn("loaded_at", instant(loaded_at))


def _staged_after_high_water_mark(
    dimension: Table, lake: Lake
) -> tuple[DataFrame, int]:
    """Return the staged rows newer than the dimension's high-water mark, and the number of weeks they come from."""
    watermark = high_water_mark(dimension)
    changes = newer_than(lake.staging.read(since=watermark), watermark).select(
        lake.entity.change_columns
    )
    return changes, len(lake.staging.weeks(since=watermark))


def _merge_latest(
    changes: DataFrame, table: Table, entity: Entity, loaded_at: datetime
) -> None:
    latest_df = _with_loaded_at(type1_rows(changes, entity, entity.arrival), loaded_at)
    table.upsert(latest_df, newest_by=["updated_at", *entity.arrival])


def _new_or_changed_versions(
    existing_df: DataFrame, changes: DataFrame, entity: Entity, loaded_at: datetime
) -> DataFrame:
    """Merge the changes with the existing versions, recompute intervals, and return the new or changed versions."""
    version_keys = [entity.key, "updated_at"]
    values = struct(
        *(name for name in entity.change_columns if name not in version_keys)
    ).alias("values")
    arrival = struct(*entity.arrival).alias("arrival")
    candidates_df = existing_df.select(
        *version_keys,
        values,
        arrival,
        struct("valid_to", "is_current", "loaded_at").alias("was"),
    ).unionByName(
        changes.select(*version_keys, values, arrival), allowMissingColumns=True
    )

    def get_existing_value(name: str) -> Column:
        return first(when(isnotnull("was"), col(name)), ignorenulls=True)

    latest_values = max_by("values", "arrival")
    deduplicated_df = candidates_df.groupBy(*version_keys).agg(
        latest_values.alias("values"),
        F.max("arrival").alias("arrival"),
        get_existing_value("was").alias("was"),
        latest_values.eqNullSafe(get_existing_value("values")).alias("same_values"),
        F.max("arrival")
        .eqNullSafe(get_existing_value("arrival"))
        .alias("same_arrival"),
    )
    comparison_columns = ["was", "same_values", "same_arrival"]
    flattened_df = deduplicated_df.select(
        *version_keys, "values.*", "arrival.*", *comparison_columns
    )
    versions_df = type2_rows(
        flattened_df,
        entity,
        carry=[*entity.arrival, *comparison_columns],
        draw_from=candidates_df,
    )
    is_content_unchanged = expr(
        "same_values and valid_to <=> was.valid_to and is_current <=> was.is_current"
    )
    return (
        versions_df.where(~(is_content_unchanged & col("same_arrival")))
        .withColumn(
            "loaded_at",
            when(is_content_unchanged, col("was.loaded_at")).otherwise(
                instant(loaded_at)
            ),
        )
        .withColumn("_is_new", isnull("was"))
        .drop(*comparison_columns)
    )
