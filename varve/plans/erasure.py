"""Permanently erase soft-deleted items after their grace period expires."""

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from varve.execution import cached, run_concurrently
from varve.functions.keys import hash_key
from varve.functions.times import instant, utc_now
from varve.operators.joins import (
    fits_broadcast,
    build_bloom_filter,
    lookup_join,
    split_by_bloom_filter,
)
from varve.plans.dimensions import is_live
from varve.plans.entity import Entity
from varve.plans.lake import Lake
from varve.plans.landing import with_file_lineage
from varve.sources.tables import Table
from varve.sources.zones import Zone


def erasure_receipts(lake: Lake) -> Table:
    """Return the audit table: one row per item, identified only by hashed ID. ``erased_at`` is null while pending."""
    return lake.table("curated", "erasures", [lake.entity.scd1_id, "deleted_at"])


def erase_deleted(
    lake: Lake,
    landing: Zone,
    deleted_before: datetime,
    extra_zones: Sequence[Zone] = (),
) -> None:
    """Hard-delete all rows of the items whose latest change is a delete before ``deleted_before``.

    Rows are removed from the landing zone, staging, the quarantine and both dimensions, including the files of
    superseded table versions. Only affected partitions are rewritten. Receipts are written first and track
    pending erasures, so repeating an interrupted call completes the erasure.

    Args:
        lake: The tables to erase from. Requires exclusive access.
        landing: The Parquet zone that the tables were built from.
        deleted_before: The grace period cutoff.
        extra_zones: Other Parquet zones with the entity's key column, such as ``open_all_copies`` of a fact table.
    """
    zones = [
        landing,
        *extra_zones,
        *(table.open_all_copies() for table in lake.model_tables),
    ]
    for zone in zones:
        zone.recover()

    receipts = erasure_receipts(lake)
    _write_erasure_receipts(lake, landing, deleted_before)
    pending_df = receipts.read().where("erased_at is null")
    with cached(
        pending_df.select(col(lake.entity.scd1_id).alias("_id")).distinct()
    ) as ids:
        if ids.isEmpty():
            return
        with (
            nullcontext()
            if fits_broadcast(ids)
            else cached(build_bloom_filter(ids, ["_id"]))
        ) as bloom_filter:
            run_concurrently(
                lake.spark,
                *(
                    partial(_erase_from_zone, zone, ids, bloom_filter, lake.entity)
                    for zone in zones
                )
            )
    for table in lake.model_tables:
        table.publish()
    receipts.upsert(pending_df.withColumn("erased_at", instant(utc_now())))


def _write_erasure_receipts(
    lake: Lake, landing: Zone, deleted_before: datetime
) -> None:
    key = lake.entity.key
    expired_df = lake.scd1.read().where(
        ~is_live() & (col("updated_at") < instant(deleted_before))
    )
    landing_df = (
        landing.read()
        if "file_path" in landing.schema.names
        else with_file_lineage(landing.read())
    )
    with cached(expired_df.select(key)) as keys_df:
        rows_by_key = lookup_join(landing_df, keys_df, [key], "left_semi").groupBy(key)
        counts_df = rows_by_key.agg(
            count("*").alias("landing_rows"),
            count_distinct("file_path").alias("file_count"),
        )
        versions_by_key = lookup_join(
            lake.scd2.read(), keys_df, [key], "left_semi"
        ).groupBy(key)
        receipts_df = (
            expired_df.select(
                key, lake.entity.scd1_id, col("updated_at").alias("deleted_at")
            )
            .join(counts_df, key, "left")
            .join(versions_by_key.agg(count("*").alias("version_count")), key, "left")
        )
        erasure_receipts(lake).insert_new(
            receipts_df.drop(key).fillna(0).withColumn("erased_at", instant(None))
        )


def _erase_from_zone(
    zone: Zone, ids: DataFrame, bloom_filter: DataFrame | None, entity: Entity
) -> None:
    """Delete the rows matching ``ids``. Retained rows are already partitioned and are rewritten without a shuffle.

    If ``ids`` is too large to broadcast, only rows that match the Bloom filter are shuffled for the join.
    """

    def split_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        hashed_df = df.withColumn("_id", hash_key(entity.key))
        return (
            (hashed_df, None)
            if bloom_filter is None
            else split_by_bloom_filter(hashed_df, bloom_filter, ["_id"])
        )

    def remove_matching_rows(df: DataFrame) -> DataFrame:
        candidates_df, unmatched_df = split_candidates(df)
        retained_df = lookup_join(candidates_df, ids, ["_id"], "left_anti")
        return (
            retained_df
            if unmatched_df is None
            else unmatched_df.unionByName(zone.by_partition(retained_df))
        )

    candidates_df, _ = split_candidates(zone.read())
    zone.rewrite(
        zone.folders_of(lookup_join(candidates_df, ids, ["_id"], "left_semi")),
        remove_matching_rows,
        arrange=lambda df: df,
    )
