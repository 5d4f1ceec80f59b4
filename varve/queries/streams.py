"""Queries that replay an input table through a streaming job, stopping and restarting the job once."""

from collections.abc import Callable
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from varve.execution import run_concurrently, repartition_small_scan
from varve.plans.activity import fact_table
from varve.plans.buffers import Buffers, Limit, flush_log
from varve.plans.delivery import stored_line_counts
from varve.plans.dimensions import type1_columns
from varve.plans.entity import RECORD_IDS
from varve.plans.feed import read_json_zone
from varve.plans.lake import Lake
from varve.plans.notifications import partition_statistics
from varve.plans.source_log import CHANGE_COLUMNS
from varve.plans.wire_history import read_history
from varve.queries.common import (
    STAGING_COLUMNS,
    PlannedStop,
    feed_records,
    history_result,
    lake_with_history,
    landing_rows,
    new_lake,
    stop_before,
)
from varve.queries.landing import add_attribute_count
from varve.sources.inputs import (
    CHANGE_FEED,
    DELIVERY_LINES,
    OBJECT_EVENTS,
    RECORD_BATCHES,
    USER_ACTIVITY,
    USER_LANDING,
    Input,
)
from varve.streaming import landing, models
from varve.streaming.replay import simulate_file_arrivals


def stream_feed_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into the JSON and Parquet landing zones and return the records from both."""
    lake = _replay_stream(CHANGE_FEED, data_dir, new_lake(spark), landing.start_landing)
    json_df = read_json_zone(lake).withColumn("zone", lit("json"))
    parquet_df = (
        lake.parquet_zone(*RECORD_IDS).read().withColumn("zone", lit("parquet"))
    )
    return add_attribute_count(json_df.unionByName(parquet_df), "zone", *RECORD_IDS)


def stream_delivery_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream delivery lines to their sinks and return daily row counts per destination."""
    return stored_line_counts(
        _replay_stream(
            DELIVERY_LINES, data_dir, new_lake(spark), landing.start_delivery
        )
    )


def stream_buffer_flushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer delivery lines with 1 MB and 1 KB JSON flush limits in separate lakes and return both flush logs.

    The Parquet sink's buffers are 64 times as large.
    """

    def run_buffered_delivery(unit_bytes: int) -> DataFrame:
        lake = new_lake(spark)
        limits = {"json": Limit(unit_bytes), "parquet": Limit(64 * unit_bytes)}
        lines_df = DELIVERY_LINES.load(spark, data_dir)
        for stream_df in simulate_file_arrivals(
            DELIVERY_LINES, lines_df, lake.root / "replay", in_order=True
        ):
            landing.start_buffering(stream_df, lake, limits=limits).awaitTermination()
        Buffers(lake, limits).flush_until()
        flush_log_df = flush_log(lake).read().drop("file", "first_row")
        return flush_log_df.select(
            lit(unit_bytes).cast("bigint").alias("unit_bytes"), "*"
        )

    large_buffer_df, small_buffer_df = run_concurrently(
        spark,
        partial(run_buffered_delivery, 1024**2),
        partial(run_buffered_delivery, 1024),
    )
    return large_buffer_df.union(small_buffer_df)


def stream_record_batches_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream wire-format record batches into user history in source order and return the history."""
    return read_history(
        _replay_stream(
            RECORD_BATCHES, data_dir, new_lake(spark), models.start_source_history
        )
    )


def stream_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume storage notifications as a stream and return the partition statistics."""
    return partition_statistics(
        _replay_stream(
            OBJECT_EVENTS, data_dir, new_lake(spark), landing.start_catalog_refresh
        )
    ).read()


def stream_feed_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into a deduplicated change log and return the log."""
    lake = _replay_stream(
        CHANGE_FEED, data_dir, new_lake(spark), landing.start_deduplication
    )
    return landing.get_change_log_table(lake).read().select(*CHANGE_COLUMNS)


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the change feed as a stream and return hourly change metrics."""
    return landing.get_change_rates_table(
        _replay_stream(
            CHANGE_FEED, data_dir, new_lake(spark), landing.start_change_rates
        )
    ).read()


def stream_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage landing rows as their files arrive and return the staging table."""
    lake = _replay_stream(
        USER_LANDING,
        data_dir,
        new_lake(spark),
        partial(models.start_models, models=("staging",)),
    )
    return lake.staging.read().select(STAGING_COLUMNS)


def stream_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD1 dimension from a stream of landing rows and return it."""
    lake = _replay_stream(
        USER_LANDING,
        data_dir,
        new_lake(spark),
        partial(models.start_models, models=("scd1",)),
    )
    return lake.scd1.read().select(type1_columns())


def stream_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD2 dimension from a stream of landing rows and return it."""
    lake = _replay_stream(
        USER_LANDING,
        data_dir,
        new_lake(spark),
        partial(models.start_models, models=("scd2",)),
    )
    return history_result(lake.scd2.read())


def stream_feed_to_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into both dimensions and return the SCD1 table.

    The job is interrupted after its first batch has landed but before any model has processed it.
    """
    lake = new_lake(spark)
    streams = simulate_file_arrivals(
        CHANGE_FEED, feed_records(spark, data_dir), lake.root / "replay"
    )
    try:
        models.start_models_from_feed(
            next(streams), lake, on_step=stop_before("checks")
        ).awaitTermination()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
    models.start_models_from_feed(next(streams), lake).awaitTermination()
    return lake.scd1.read().select(type1_columns()).drop("file_path")


def stream_activity_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the user history, use it to enrich the activity stream, and return the fact table."""
    lake = lake_with_history(landing_rows(spark, data_dir))
    return fact_table(
        _replay_stream(USER_ACTIVITY, data_dir, lake, models.start_facts)
    ).read()


def _replay_stream(
    source: Input,
    data_dir: str,
    lake: Lake,
    start_query: Callable[[DataFrame, Lake], StreamingQuery],
) -> Lake:
    for stream_df in simulate_file_arrivals(
        source,
        repartition_small_scan(source.load(lake.spark, data_dir)),
        lake.root / "replay",
    ):
        start_query(stream_df, lake).awaitTermination()
    return lake
