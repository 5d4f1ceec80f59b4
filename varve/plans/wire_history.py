"""Build history and current-state tables in source order from batches in the stream's wire format.

Versions are ordered only by sequence number, so changes in the same batch or second are all preserved, redeliveries
are deduplicated, and late records are ordered correctly. Merges are idempotent and order-independent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    struct,
    when,
)

from varve.execution import cached, run_concurrently
from varve.functions.keys import AFTER_ALL_SEQUENCES, NO_SEQUENCE, sequence_number
from varve.operators.joins import lookup_join
from varve.operators.scd import latest_per_key
from varve.operators.sequences import with_next
from varve.operators.slices import slice_hot_keys
from varve.plans.entity import WIRE_IDS, Entity
from varve.plans.feed import validate_records
from varve.plans.lake import Lake
from varve.plans.staging import with_attributes
from varve.sources.json_exports import WHOLE_BODY_RECORD_NO, unpack_record_batches
from varve.sources.tables import Table


def history_table(lake: Lake) -> Table:
    """Return the history table: one version per item and ``sequence_key``, valid until ``next_key``."""
    return lake.table("curated", "source_history", [lake.entity.key, "sequence_key"])


def current_table(lake: Lake) -> Table:
    """Return the table of each item's latest version, which may be a delete."""
    return lake.table("curated", "source_current", [lake.entity.key])


def rejects_table(lake: Lake) -> Table:
    """Return the table of unparseable bodies and invalid records, each with a ``reason``."""
    return lake.table(
        "staging",
        "source_rejects",
        ["batch_id", "record_no"],
        "received_at",
        key_fixes_time=True,
    )


def merge_record_batches(batches: DataFrame, lake: Lake) -> None:
    """Decode the batches once and merge them into the history, current and rejects tables."""
    entity = lake.entity
    with cached(_validate_records(unpack_record_batches(batches), entity)) as validated:
        changes = validated.where("rejected is null").drop("rejected")
        with cached(
            changes.groupBy(entity.key).agg(F.min("sequence_key").alias("oldest"))
        ) as changed_keys:
            min_sequence_key = (
                changed_keys.agg(F.min("oldest")).first()[0] or AFTER_ALL_SEQUENCES
            )
            order_by = ["sequence_key", "precedence"]
            run_concurrently(
                lake.spark,
                lambda: _merge_history(changes, changed_keys, min_sequence_key, lake),
                lambda: current_table(lake).upsert(
                    latest_per_key(changes, [entity.key], order_by), newest_by=order_by
                ),
                lambda: rejects_table(lake).insert_new(
                    validated.where("rejected is not null").select("rejected.*")
                ),
            )


def read_history(lake: Lake) -> DataFrame:
    """Read the history table, formatting sequence numbers as plain digit strings."""
    is_current = col("next_key") == AFTER_ALL_SEQUENCES
    versions = history_table(lake).read()
    return versions.select(
        lake.entity.key,
        sequence_number(col("sequence_key")).alias("sequence_number"),
        *("event_type", *lake.entity.attribute_names, "batch_id", "record_no"),
        when(~is_current, sequence_number(col("next_key"))).alias("next_sequence"),
        is_current.alias("is_current"),
    )


def _validate_records(feed: DataFrame, entity: Entity) -> DataFrame:
    """Parse and validate records. The first delivery of a change gets the highest ``precedence``."""
    reason = coalesce(
        when(col("record_no") == WHOLE_BODY_RECORD_NO, "unreadable_body"),
        "reason",
        when(col("sequence_key") == NO_SEQUENCE, "no_sequence_number"),
        concat(lit("invalid_"), "failed_column"),
    )
    return with_attributes(validate_records(feed, entity), entity).select(
        *(
            entity.key,
            *WIRE_IDS,
            col("cdc_type").alias("event_type"),
            *entity.attribute_names,
        ),
        struct(*(bitwise_not(name).alias(name) for name in WIRE_IDS[1:])).alias(
            "precedence"
        ),
        when(reason.isNotNull(), struct(*feed.columns, reason.alias("reason"))).alias(
            "rejected"
        ),
    )


def _merge_history(
    changes: DataFrame, changed_keys: DataFrame, min_sequence_key: str, lake: Lake
) -> None:
    """Recompute ``next_key`` over the changes and stored versions ending after them; upsert new or changed rows."""
    table, key = history_table(lake), lake.entity.key
    candidates = changes.withColumn("next_key", lit(None).cast("string"))
    if table.exists():
        recent = lookup_join(
            table.read().where(col("next_key") > min_sequence_key),
            changed_keys,
            [key],
            "inner",
        )
        candidates = candidates.unionByName(
            recent.where("next_key > oldest").drop("oldest")
        )
    version_state = struct("precedence", "next_key")
    with cached(candidates):
        stored_state = F.max(when(isnotnull("next_key"), version_state)).alias("was")
        deduplicated = latest_per_key(
            candidates, table.key, ["precedence"], [stored_state]
        )
        slices = slice_hot_keys(
            candidates, [key], ["sequence_key"], remember=["sequence_key"]
        )
        next_key = coalesce("next.sequence_key", lit(AFTER_ALL_SEQUENCES))
        versions = with_next(deduplicated, slices, ["sequence_key"]).withColumn(
            "next_key", next_key
        )
        table.upsert(
            versions.where(~version_state.eqNullSafe(col("was"))).drop("next", "was")
        )
