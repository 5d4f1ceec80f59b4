"""Corrections to stored tables: repair, rollback, backfill and replay. Each table is committed atomically."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from varve.execution import cached, checkpoint_to_shared_dir
from varve.functions.times import (
    OPEN_END_DATE,
    format_stamp,
    instant,
    normalize_iso_timestamp,
)
from varve.operators.differences import compare_tables
from varve.operators.joins import lookup_join
from varve.operators.scd import latest_per_key
from varve.plans.dimensions import type2_columns, type2_rows
from varve.plans.entity import Attribute, Entity
from varve.plans.lake import Lake
from varve.plans.staging import (
    change_id,
    validate_rows,
    deduplicate_changes,
    staged_changes,
    staging_rows,
    valid_changes,
)


def history_drift(lake: Lake, landing_df: DataFrame) -> DataFrame:
    """Return the versions that differ between the stored SCD2 table and a full rebuild from the landing rows."""
    entity = lake.entity
    key_columns = [entity.scd2_id, entity.key, "valid_from"]
    rebuilt_df = type2_rows(
        valid_changes(landing_df, entity), entity, entity.arrival
    ).drop(*entity.arrival)
    return compare_tables(
        lake.scd2.read(),
        rebuilt_df,
        key_columns,
        [c for c in rebuilt_df.columns if c not in key_columns],
    )


def repair_history(lake: Lake) -> DataFrame:
    """Deduplicate the SCD2 table by version id and recompute its validity intervals, reading no other table.

    Returns:
        The repaired table, with a ``copies_removed`` count for each version.
    """
    entity, history_df = lake.entity, lake.scd2.read()
    deduplicated_df = latest_per_key(
        history_df.drop("valid_to", "is_current"), [entity.scd2_id], ["loaded_at"]
    )
    repaired_df = type2_rows(
        deduplicated_df,
        entity,
        carry=_metadata_columns(history_df, entity),
        draw_from=history_df,
    )
    lake.scd2.replace(repaired_df.select(history_df.columns))
    duplicates_df = (
        history_df.groupBy(entity.scd2_id)
        .agg((count("*") - 1).alias("copies_removed"))
        .where("copies_removed > 0")
    )
    return (
        lake.scd2.read()
        .join(duplicates_df, entity.scd2_id, "left")
        .fillna({"copies_removed": 0})
    )


def roll_back_files(
    lake: Lake, landing_df: DataFrame, files_df: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Remove the versions loaded from the file paths in ``files_df`` from the SCD2 table.

    A removed version is replaced by a row with the same key and second from a remaining file. If there is none, the
    previous version is extended to close the gap. Only landing rows that are replacement candidates are parsed.

    Returns:
        The affected versions, with ``action`` set to ``removed`` (old values) or ``altered`` (new values).
    """
    entity, history_df = lake.entity, lake.scd2.read()
    with cached(files_df), cached(
        lookup_join(history_df, files_df, ["file_path"], "left_semi")
    ) as removed_df:
        since = min(
            removed_df.agg(F.min("valid_from")).first()[0] or OPEN_END_DATE,
            OPEN_END_DATE,
        )

        candidates_df = _match_landing_rows(landing_df, removed_df, entity)
        replacements_df = staged_changes(
            lookup_join(candidates_df, files_df, ["file_path"], "left_anti"), entity
        )

        key_history_df = lookup_join(
            lake.scd2.read(since),
            removed_df.select(entity.key).distinct(),
            [entity.key],
            "left_semi",
        )
        retained_df = lookup_join(key_history_df, files_df, ["file_path"], "left_anti")
        interval_end = struct("valid_to", "is_current")
        combined_df = retained_df.withColumn("was", interval_end).unionByName(
            replacements_df, allowMissingColumns=True
        )
        versions_df = type2_rows(
            combined_df, entity, carry=[*_metadata_columns(history_df, entity), "was"]
        )
        altered_df = versions_df.where(~interval_end.eqNullSafe(col("was"))).withColumn(
            "loaded_at", instant(loaded_at)
        )

        old_df = removed_df.withColumn("stays", lit(False))
        new_df = altered_df.drop("was").withColumn("stays", lit(True))
        affected_df = checkpoint_to_shared_dir(
            latest_per_key(old_df.unionByName(new_df), [entity.scd2_id], ["stays"])
        )
    lake.scd2.upsert(
        affected_df.where("stays").drop("stays"),
        since=since,
        delete=affected_df.where("not stays"),
    )
    return affected_df.select(
        *history_df.columns,
        when(col("stays"), "altered").otherwise("removed").alias("action"),
    )


def backfill_attributes(
    lake: Lake, landing_df: DataFrame, attributes: Sequence[Attribute]
) -> None:
    """Add attribute columns to the stored model tables, backfilling each row from its source landing row.

    Later runs keep populating the columns if their entity includes the same attributes via ``also_tracking``.
    """
    entity = lake.entity.also_tracking(*attributes)
    attribute_names = [attribute.name for attribute in attributes]
    join_keys = [entity.key, "updated_at"]
    backfill_df = staged_changes(landing_df, entity).select(
        *join_keys, *attribute_names
    )
    tables = [table for table in (lake.staging, lake.scd1, lake.scd2) if table.exists()]
    if len(tables) > 1:
        backfill_df = checkpoint_to_shared_dir(backfill_df)
    for table in tables:
        existing_df = table.read().drop(*attribute_names)
        table.replace(
            existing_df.join(backfill_df, join_keys, "left").select(
                *existing_df.columns, *attribute_names
            )
        )


def replay_quarantine(
    lake: Lake, landing_df: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Revalidate quarantined rows, accepting ISO timestamps and treating invalid attributes as null.

    A valid row is staged unless the stored row with the same key and second arrived later. Rows are deleted from
    quarantine only afterwards, so an interruption loses no data. The dimensions load them on their next full refresh.

    Returns:
        Each row's ``outcome``: ``still_invalid``, ``superseded``, ``replaced`` or ``inserted``.
    """
    entity = lake.entity
    join_keys = [entity.key, "updated_at"]
    arrival = struct(*entity.arrival)
    is_valid = isnull("failed_column")
    normalized_timestamp = normalize_iso_timestamp(col("processing_timestamp"))
    normalized_df = (
        lake.quarantine.read()
        .drop("failed_column")
        .withColumn("processing_timestamp", normalized_timestamp)
    )
    revalidated_df = checkpoint_to_shared_dir(
        validate_rows(normalized_df, entity.leniently()).drop(entity.payload)
    )
    valid_df = revalidated_df.where(is_valid)

    latest_df = checkpoint_to_shared_dir(
        deduplicate_changes(valid_df, entity).join(
            _find_staged_conflicts(lake, landing_df, valid_df), join_keys, "left"
        )
    )
    upserts_df = latest_df.where(isnull("stored") | (arrival > col("stored")))
    lake.staging.upsert(
        staging_rows(upserts_df, entity, loaded_at, keep_arrival=True).select(
            lake.staging.read().columns
        )
    )
    lake.quarantine.delete(valid_df)

    outcome = (
        when(~is_valid, "still_invalid")
        .when(arrival < greatest("best", "stored"), "superseded")
        .when(col("is_taken"), "replaced")
        .otherwise("inserted")
    )
    joined_df = lookup_join(
        revalidated_df,
        latest_df.select(*join_keys, arrival.alias("best"), "stored", "is_taken"),
        join_keys,
        "left",
    )
    return joined_df.withColumn(entity.change_id, change_id(entity)).select(
        *entity.arrival,
        outcome.alias("outcome"),
        *(
            when(is_valid, col(name)).alias(name)
            for name in (entity.change_id, *entity.attribute_names)
        ),
    )


def _find_staged_conflicts(
    lake: Lake, landing_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Flag changes whose key and timestamp are already staged (``is_taken``), with that row's arrival (``stored``).

    Staging may not store arrival columns, so the row is matched by value against the non-quarantined landing rows.
    A match in its source file is preferred, falling back to any file in case compaction has renamed it.
    """
    entity = lake.entity.leniently()
    join_keys = [entity.key, "updated_at"]
    arrival = struct(*entity.arrival)
    values = struct("event_type", *entity.attribute_names).alias("values")
    since = changes_df.agg(F.min("updated_at")).first()[0]
    conflicts_df = lookup_join(
        lake.staging.read(since),
        changes_df.select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )

    normalized_df = landing_df.withColumn(
        "processing_timestamp", normalize_iso_timestamp(col("processing_timestamp"))
    )
    accepted_df = _match_landing_rows(normalized_df, changes_df, entity).join(
        changes_df, list(entity.arrival), "left_anti"
    )
    source_groups = valid_changes(accepted_df, entity).groupBy(
        *join_keys, values, col("file_path").alias("source_file")
    )
    matches_df = conflicts_df.select(*join_keys, values, "file_path").join(
        source_groups.agg(F.max(arrival).alias("arrival")),
        [*join_keys, "values"],
        "left",
    )
    same_file_arrival = when(col("source_file") == col("file_path"), col("arrival"))
    stored_arrival = coalesce(F.max(same_file_arrival), F.max("arrival"))
    return matches_df.groupBy(*join_keys).agg(
        stored_arrival.alias("stored"), lit(True).alias("is_taken")
    )


def _match_landing_rows(
    landing_df: DataFrame, changes_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return the landing rows that match a change on key and timestamp, without parsing payloads."""
    keys_df = changes_df.select(
        entity.key, format_stamp(col("updated_at")).alias("processing_timestamp")
    ).distinct()
    return lookup_join(landing_df, keys_df, keys_df.columns, "left_semi")


def _metadata_columns(history_df: DataFrame, entity: Entity) -> list[str]:
    """Return the columns of a stored SCD2 table that are not dimension columns, such as ``loaded_at``."""
    return [name for name in history_df.columns if name not in type2_columns(entity)]
