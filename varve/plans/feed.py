"""Ingest raw CDC records into the landing zones.

Each record becomes an envelope of four fields: the item's key, the change type, the processing timestamp,
and all other attributes as plain JSON.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from varve.execution import cached, run_concurrently, with_column_once
from varve.functions.json_values import is_null_or_empty_object, member_texts
from varve.functions.times import DATE_PARTS, date_parts, format_stamp
from varve.functions.typed_items import decode_item, is_decodable, get_string_attribute
from varve.operators.documents import explode_leaves
from varve.plans.entity import DELETE, RECORD_IDS, USERS, Entity
from varve.plans.lake import Lake

log = logging.getLogger(__name__)

# Rejection reasons for malformed records. Any other reason means the record has no data to ingest.
FAILURE_REASONS = ("no_event_name", "undecodable")


@dataclass(frozen=True)
class LandingResult:
    """The record counts of one delivery and a glob pattern per date for its files in the Parquet zone."""

    received: int
    landed: int
    failed: int
    files: Sequence[str]


def change_type(event_name: Column) -> Column:
    """Map an event name to its CDC type: I for INSERT, D for REMOVE, and U for MODIFY or any unknown event."""
    return (
        when(event_name == "INSERT", "I")
        .when(event_name == "REMOVE", DELETE)
        .otherwise("U")
    )


def validate_records(feed_df: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Add a rejection ``reason`` to invalid records and the envelope to valid ones, whose ``reason`` is null.

    The processing timestamp is the time the batch was received rather than the current time, so reprocessing
    a record produces the same row.
    """
    item = col("_item")
    parsed_df = feed_df.withColumn("_image", _image()).withColumn(
        "_item", member_texts(col("_image"))
    )
    keyed_df = parsed_df.withColumn(entity.key, get_string_attribute(item, entity.key))
    reason = (
        when(isnull("event_name"), "no_event_name")
        .when(is_null_or_empty_object(col("_image")), "no_image")
        .when(~is_decodable(item), "undecodable")
        .when(coalesce(entity.key, lit("")) == "", f"no_{entity.key}")
    )
    return with_column_once(keyed_df, "reason", reason).select(
        *feed_df.columns,
        "reason",
        entity.key,
        change_type(col("event_name")).alias("cdc_type"),
        format_stamp(col("received_at")).alias("processing_timestamp"),
        when(isnull("reason"), decode_item(item, without=entity.key)).alias(
            entity.payload
        ),
    )


def accepted_records(feed_df: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Return the valid records with their envelope columns."""
    return validate_records(feed_df, entity).where("reason is null").drop("reason")


def land_feed(feed_df: DataFrame, lake: Lake, delivery: str) -> LandingResult:
    """Write accepted records to both landing zones and rejected records to the error zone.

    Records are decoded once for all three outputs. Retrying with the same ``delivery`` name is idempotent and
    completes any outputs that a failed attempt did not write.
    """
    lake = lake.landed_from_feed(feed_df)
    entity = lake.entity
    rejected_record = when(
        isnotnull("reason"), struct(*lake.record_errors.schema.names)
    )
    validated_df = validate_records(feed_df, entity).select(
        *entity.arrival, *entity.envelope, rejected_record.alias("rejected")
    )
    with cached(validated_df):
        received, failed = validated_df.agg(count("*"), count("rejected")).first()
        accepted_df = validated_df.where("rejected is null").withColumns(
            date_parts(col("processing_timestamp"))
        )
        rejected_df = validated_df.where("rejected is not null").select("rejected.*")
        file_patterns, _, _ = run_concurrently(
            feed_df.sparkSession,
            lambda: lake.parquet_zone(*entity.arrival).deliver(accepted_df, delivery),
            lambda: lake.json_zone.deliver(
                accepted_df.withColumn("line_text", _json_line(entity)), delivery
            ),
            lambda: lake.record_errors.deliver(rejected_df, delivery),
        )
    log.info(
        "delivery %s: received %d, landed %d, failed %d",
        delivery,
        received,
        received - failed,
        failed,
    )
    return LandingResult(received, received - failed, failed, file_patterns)


def write_rejects(feed_df: DataFrame, lake: Lake, delivery: str) -> DataFrame:
    """Write only to the error zone, and return this delivery's rejects with the ``image`` that was validated."""
    file_patterns = lake.record_errors.deliver(
        validate_records(feed_df, lake.entity).where("reason is not null"), delivery
    )
    return lake.record_errors.read(file_patterns).withColumn("image", _image())


def read_json_zone(lake: Lake, id_columns: Sequence[str] = RECORD_IDS) -> DataFrame:
    """Read the JSON zone with the Parquet zone's schema. The nested payload is returned as a string."""
    schema = lake.parquet_zone(*id_columns).schema
    records_df = lake.json_zone.read().select(
        from_json("line_text", schema).alias("record"), *DATE_PARTS
    )
    return records_df.select("record.*", *DATE_PARTS)


def decoded_leaves(feed_df: DataFrame, image_column: str = "new_image") -> DataFrame:
    """Flatten each decodable image in ``image_column`` to one row per leaf, at any depth, with its record IDs."""
    parsed_df = feed_df.select(
        *RECORD_IDS, member_texts(col(image_column)).alias("item")
    )
    item = col("item")
    decoded_df = with_column_once(
        parsed_df, "item", when(is_decodable(item), decode_item(item))
    )
    return explode_leaves(decoded_df, "item")


def batch_metrics(feed_df: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Return record counts per batch: received, by outcome, and redelivered from an earlier batch."""
    accepted_cdc_type = when(isnull("reason"), col("cdc_type"))
    outcomes_df = (
        validate_records(feed_df, entity)
        .groupBy("batch_id")
        .agg(
            F.min("received_at").alias("received_at"),
            count("*").alias("received"),
            count_if(accepted_cdc_type == "I").alias("inserts"),
            count_if(accepted_cdc_type == "U").alias("updates"),
            count_if(accepted_cdc_type == DELETE).alias("deletes"),
            count_if(~col("reason").isin(*FAILURE_REASONS)).alias("skipped"),
            count_if(col("reason").isin(*FAILURE_REASONS)).alias("failed"),
        )
    )
    # Counting first deliveries only needs aggregations; flagging redeliveries would need a record-level join.
    first_deliveries_df = (
        feed_df.groupBy(*RECORD_IDS)
        .count()
        .groupBy("sequence_number")
        .agg(
            F.min("batch_id").alias("batch_id"),
            min_by("count", "batch_id").alias("count"),
        )
        .groupBy("batch_id")
        .agg(F.sum("count").alias("first_seen"))
    )
    redelivered = col("received") - coalesce("first_seen", lit(0))
    return outcomes_df.join(first_deliveries_df, "batch_id", "left").select(
        *outcomes_df.columns, redelivered.alias("redelivered")
    )


def _image() -> Column:
    """Return the after-image, falling back to the item's key if it is null or empty, as for a delete."""
    new_image = col("new_image")
    return when(is_null_or_empty_object(new_image), col("item_keys")).otherwise(
        new_image
    )


def _json_line(entity: Entity) -> Column:
    """Serialize the record as a JSON object. The payload is concatenated so that it is nested rather than quoted."""
    metadata_json = to_json(
        struct(
            *entity.arrival,
            *(name for name in entity.envelope if name != entity.payload),
        )
    )
    return concat(
        left(metadata_json, length(metadata_json) - 1),
        lit(f',"{entity.payload}":'),
        entity.payload,
        lit("}"),
    )
