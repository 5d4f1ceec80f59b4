"""Backfill the Parquet landing zone from the JSON zone after one of the two delivery streams missed records."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from varve.execution import cached
from varve.functions.json_values import to_comparable_json
from varve.functions.times import DATE_PARTS
from varve.plans.delivery import route_lines
from varve.plans.entity import LINE_IDS, Entity
from varve.plans.lake import Lake
from varve.sources.zones import Zone


def unconvertible_lines(lake: Lake) -> Zone:
    """Return the quarantine zone for JSON zone lines that are not JSON objects, stored verbatim with a reason."""
    return Zone(
        lake.root / "error-data" / "json-zone",
        "line_text string, reason string, folder string",
        (),
    )


def backfill_parquet_zone(lake: Lake) -> DataFrame:
    """Backfill records found only in the JSON zone, writing each once to the earliest date partition it appears in.

    Records are matched by envelope, with payloads compared as JSON values; only digests are shuffled from the
    Parquet zone. Missing records are recomputed on every call, so rerunning after a failure adds no duplicates.

    Returns:
        The added rows, read back from the zone, with their JSON zone occurrence count in ``json_copies``.
    """
    entity = lake.entity
    delivery_id = f"backfill-{uuid.uuid4().hex}"
    zone = lake.parquet_zone(*LINE_IDS, "json_copies")
    error_zone = unconvertible_lines(lake)
    routed = route_lines(
        lake.json_zone.read_exact_lines().withColumn("sink", lit("parquet")), entity
    )
    with cached(
        routed.withColumn("line_text", when(isnotnull("reason"), col("line_text")))
    ) as lines:
        invalid_lines = lines.where("reason is not null").select(
            "line_text", "reason", zone.folder().alias("folder")
        )
        error_zone.deliver(invalid_lines.exceptAll(error_zone.read()), delivery_id)

        earliest_record = F.min(struct(*DATE_PARTS, *entity.envelope)).alias("record")
        by_digest = lines.where("reason is null").groupBy(_record_digest(entity))
        records = by_digest.agg(earliest_record, count("*").alias("json_copies"))
        missing = records.join(
            zone.read().select(_record_digest(entity)).distinct(), "digest", "left_anti"
        )
        null_ids = (lit(None).cast("bigint").alias(name) for name in LINE_IDS)
        return zone.read(
            zone.deliver(
                missing.select("record.*", "json_copies", *null_ids), delivery_id
            )
        )


def _record_digest(entity: Entity) -> Column:
    fields = (
        to_comparable_json(col(name)) if name == entity.payload else col(name)
        for name in entity.envelope
    )
    return unhex(sha2(to_json(array(*fields)), 256)).alias("digest")
