"""A current-state table bootstrapped from the source's initial bulk load and updated from its change feed."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, isnotnull, lit, struct, when

from varve.execution import cached, run_concurrently
from varve.functions.times import instant
from varve.operators.scd import latest_per_key
from varve.plans.entity import DELETE, RECORD_IDS, Entity
from varve.plans.feed import validate_records
from varve.plans.lake import Lake
from varve.plans.staging import with_attributes
from varve.plans.write_requests import unpack_requests
from varve.sources.tables import Table

# Change feed records always sort after bulk load entries, regardless of timestamp.
_ORIGINS = ("load", "feed")


def load_bulk(requests: DataFrame, lake: Lake) -> None:
    """Initialize the state table from the entity's entries in ``requests``, and quarantine invalid entries."""
    entity = lake.entity
    rejects_table = lake.table(
        "staging", "load_rejects", ["request_id", "table_name", "entry_no"]
    )
    with cached(unpack_requests(requests, entity)) as entries:
        valid_entries = entries.where(
            (col("action") != "invalid") & (col("table_name") == entity.name)
        )
        position = _position("load", col("submitted_at"), ["request_id", "entry_no"])
        states = _latest_states(
            valid_entries, entity, position, col("action") == "delete"
        )
        invalid_entries = entries.where("action = 'invalid'").select(
            *rejects_table.key, "unreadable"
        )
        run_concurrently(
            lake.spark,
            lambda: _state_table(lake).replace(states),
            lambda: rejects_table.replace(invalid_entries),
        )


def catch_up(feed: DataFrame, lake: Lake) -> None:
    """Upsert change records into the state table. The merge is idempotent and handles out-of-order records."""
    rejects_table = lake.table("staging", "feed_rejects", RECORD_IDS)
    rejected_record = when(isnotnull("reason"), struct(*feed.columns, "reason"))
    validated = validate_records(feed, lake.entity).select(
        *RECORD_IDS, *lake.entity.envelope, rejected_record.alias("rejected")
    )
    with cached(validated):
        position = _position("feed", instant(None), RECORD_IDS)
        states = _latest_states(
            validated.where("rejected is null"),
            lake.entity,
            position,
            col("cdc_type") == DELETE,
        )
        invalid_records = (
            validated.where("rejected is not null").select("rejected.*").distinct()
        )
        run_concurrently(
            lake.spark,
            lambda: _state_table(lake).upsert(states, newest_by=["position"]),
            lambda: rejects_table.insert_new(invalid_records),
        )


def current_state(lake: Lake) -> DataFrame:
    """Return the non-deleted items, each with the ``origin`` of its latest entry."""
    origin = get(lit(list(_ORIGINS)), "position.origin").alias("origin")
    return (
        _state_table(lake)
        .read()
        .where("not is_deleted")
        .select(lake.entity.key, origin, *lake.entity.attribute_names)
    )


def _state_table(lake: Lake) -> Table:
    """Return the table holding the latest entry per key.

    Deletes are kept as tombstones, hidden in the catalog, so that an older change cannot restore a deleted item.
    """
    return replace(
        lake.table("curated", "state", [lake.entity.key]), shown="NOT is_deleted"
    )


def _position(
    origin: str, timestamp: Column, sequence_columns: Sequence[str]
) -> Column:
    major, minor = (col(name).cast("bigint") for name in sequence_columns)
    return struct(
        lit(_ORIGINS.index(origin)).alias("origin"),
        timestamp.alias("time"),
        major.alias("major"),
        minor.alias("minor"),
    )


def _latest_states(
    entries: DataFrame, entity: Entity, position: Column, is_delete: Column
) -> DataFrame:
    typed = with_attributes(entries, entity.leniently()).select(
        entity.key,
        position.alias("position"),
        is_delete.alias("is_deleted"),
        *entity.attribute_names
    )
    return latest_per_key(typed, [entity.key], ["position"])
