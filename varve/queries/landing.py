"""Ingestion queries for the change feed, line delivery and the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varve.execution import repartition_small_scan
from varve.functions.json_values import member_count
from varve.functions.keys import sequence_number
from varve.functions.times import DATE_PARTS
from varve.plans import delivery, feed, notifications, source_log
from varve.plans.backfill import backfill_parquet_zone
from varve.plans.entity import LINE_IDS, RECORD_IDS, USERS, WIRE_IDS
from varve.plans.models import run_from_feed
from varve.queries.common import (
    IncrementalRun,
    feed_records,
    history_result,
    new_lake,
    run_on_schedule,
    with_valid_to_as_string,
)
from varve.sources.inputs import (
    CHANGE_FEED,
    DELIVERY_LINES,
    OBJECT_EVENTS,
    RECORD_BATCHES,
    USER_LANDING,
)
from varve.sources.json_exports import unpack_record_batches


def add_attribute_count(zone_df: DataFrame, *id_columns: str) -> DataFrame:
    """Select a zone's ID, envelope and date columns, and add each payload's attribute count."""
    attribute_count = member_count(col(USERS.payload)).alias("attribute_count")
    return zone_df.select(*id_columns, *USERS.envelope, attribute_count, *DATE_PARTS)


def feed_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the change feed into the JSON and Parquet zones, and return the Parquet zone."""
    lake = new_lake(spark)
    feed.land_feed(feed_records(spark, data_dir), lake, delivery=CHANGE_FEED.name)
    return add_attribute_count(lake.parquet_zone(*RECORD_IDS).read(), *RECORD_IDS)


def record_batches_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest batches in the stream's wire format, and return the Parquet zone with sequence numbers as strings."""
    lake = new_lake(spark)
    batches = repartition_small_scan(RECORD_BATCHES.load(spark, data_dir))
    feed.land_feed(unpack_record_batches(batches), lake, delivery=RECORD_BATCHES.name)
    zone_df = (
        lake.parquet_zone(*WIRE_IDS)
        .read()
        .withColumn("sequence_number", sequence_number(col("sequence_key")))
    )
    return add_attribute_count(zone_df, "batch_id", "record_no", "sequence_number")


def feed_to_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change feed through landing, catalog and staging into both dimensions; return the type 2 table."""
    lake = new_lake(spark)
    run_from_feed(
        feed_records(spark, data_dir),
        lake,
        delivery=CHANGE_FEED.name,
        full_refresh=True,
    )
    return history_result(lake.scd2.read()).drop("file_path")


def feed_to_dimensions_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change feed into both dimensions in three runs, each ingesting new records and reading only new files.

    Returns the type 2 table; ``run_no`` is the last run that wrote a version.
    """
    lake = new_lake(spark)

    def load_increment(run: IncrementalRun) -> None:
        run_from_feed(
            run.new, lake, delivery=f"run-{run.number}", loaded_at=run.loaded_at
        )

    run_no = run_on_schedule(
        feed_records(spark, data_dir), load_increment, arrival_time=CHANGE_FEED.time
    )
    return history_result(lake.scd2.read(), run_no).drop("file_path")


def typed_item_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every new image from the typed format and return its leaf values."""
    return feed.decoded_leaves(feed_records(spark, data_dir))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected change records to the error directory, and return them with their rejection reasons."""
    rejects = feed.write_rejects(
        feed_records(spark, data_dir), new_lake(spark), delivery=CHANGE_FEED.name
    )
    return rejects.select(*RECORD_IDS, "event_name", "reason", "image")


def feed_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts by outcome for each delivered batch."""
    return feed.batch_metrics(feed_records(spark, data_dir))


def feed_image_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes that each change added, removed or modified."""
    return source_log.image_differences(feed_records(spark, data_dir))


def feed_continuity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the feed that indicate a lost change."""
    return source_log.continuity_gaps(feed_records(spark, data_dir))


def scd2_source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user history directly from the feed, ordered by source event time."""
    return with_valid_to_as_string(
        source_log.source_history(feed_records(spark, data_dir))
    )


def delivery_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the Parquet sink's lines to the landing table, and return that table."""
    lake = new_lake(spark)
    delivery.deliver_lines(
        _load_parquet_sink_lines(spark, data_dir), lake, delivery=DELIVERY_LINES.name
    )
    return add_attribute_count(delivery.destinations(lake)["parquet"].read(), *LINE_IDS)


def delivery_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines that fail Parquet conversion to the error directory, and return them."""
    errors = delivery.write_errors(
        _load_parquet_sink_lines(spark, data_dir),
        new_lake(spark),
        delivery=DELIVERY_LINES.name,
    )
    return errors.select("line_id", "arrived_at", "reason", "line_text")


def delivery_sinks_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines whose delivery counts differ between the two sinks."""
    return delivery.reconcile_sinks(DELIVERY_LINES.load(spark, data_dir))


def parquet_zone_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver all lines, backfill the Parquet zone from the JSON zone, and return the backfilled records."""
    lake = new_lake(spark)
    delivery.deliver_lines(
        DELIVERY_LINES.load(spark, data_dir), lake, delivery=DELIVERY_LINES.name
    )
    backfilled = add_attribute_count(backfill_parquet_zone(lake), "json_copies")
    return backfilled.select(*backfilled.columns[1:], "json_copies")


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register landing partitions in the catalog from file notifications, and return their statistics."""
    lake = new_lake(spark)
    notifications.refresh_catalog(OBJECT_EVENTS.load(spark, data_dir), lake)
    return notifications.partition_statistics(lake).read()


def landing_files_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landing file has rows, a file notification, or both."""
    return notifications.reconcile_files(
        USER_LANDING.load(spark, data_dir), OBJECT_EVENTS.load(spark, data_dir)
    )


def _load_parquet_sink_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return DELIVERY_LINES.load(spark, data_dir).where(col("sink") == "parquet")
