"""Storage notifications: tracking landing files, their partitions and their deletions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    isnull,
    lit,
    regexp_extract,
    struct,
    substr,
    when,
)

from varve.execution import cached, run_concurrently
from varve.functions.times import DATE_PARTS
from varve.operators.scd import latest_per_key
from varve.plans.lake import Lake
from varve.sources.catalog import create_external_table, register_partitions
from varve.sources.leases import lease
from varve.sources.tables import Table

CREATED = "Object Created"
DELETED = "Object Deleted"

_EVENT_ORDER = ("event_time", "event_id")
_FILE_IN_DATE_FOLDER = r"\Ayear=(\d{4})/month=(\d\d)/day=(\d\d)/[^/]+\z"


@dataclass(frozen=True)
class Watch:
    """Filter for notifications about the Parquet landing zone. All three fields are matched exactly."""

    source: str = "object.store"
    bucket: str = "lake-main"
    prefix: str = "user-parquet/"


LANDING_FILTER = Watch()


def file_created_events(
    events: DataFrame, event_filter: Watch = LANDING_FILTER
) -> DataFrame:
    """Return the creation events for files in the zone's date partitions, adding year, month and day columns."""
    relative_key = substr("object_key", lit(len(event_filter.prefix) + 1))
    is_trigger = (
        (col("event_source") == event_filter.source)
        & (col("detail_type") == CREATED)
        & (col("bucket_name") == event_filter.bucket)
        & col("object_key").startswith(event_filter.prefix)
    )
    parts = {
        part: regexp_extract(relative_key, _FILE_IN_DATE_FOLDER, n)
        for n, part in enumerate(DATE_PARTS, 1)
    }
    return events.where(
        is_trigger & relative_key.rlike(_FILE_IN_DATE_FOLDER)
    ).withColumns(parts)


def partition_statistics(lake: Lake) -> Table:
    """Return the table of landing partition statistics: file count, total bytes, and first and last event times."""
    return lake.table("landing", "partitions", DATE_PARTS)


def refresh_catalog(
    events: DataFrame, lake: Lake, event_filter: Watch = LANDING_FILTER
) -> bool:
    """Register every partition found in the notifications, and store its statistics.

    Returns:
        False if a refresh is already running. This is not an error; the new refresh is skipped.
    """
    with lease(lake.root / "_catalog_refresh") as acquired:
        if acquired:
            partition_statistics(lake).replace(
                _aggregate_by_partition(
                    _aggregate_by_file(_file_observations(events, event_filter))
                )
            )
            _register_landing_partitions(partition_statistics(lake).read(), lake)
        return acquired


def merge_notifications(
    events: DataFrame, lake: Lake, event_filter: Watch = LANDING_FILTER
) -> None:
    """Merge notifications into the file and partition metadata. The merge is idempotent and order-independent.

    One row per file stores its latest size, so repeated notifications are not double-counted. Statistics are
    recomputed only for the affected weeks.
    """
    files = lake.table(
        "landing", "files", ["object_key"], "folder_date", key_fixes_time=True
    )
    with cached(
        _aggregate_by_file(_file_observations(events, event_filter))
    ) as incoming:
        weeks = files.weeks_of(incoming)
        existing = (
            files.read_weeks(weeks).join(incoming, "object_key", "left_semi")
            if files.exists()
            else incoming
        )
        run_concurrently(
            lake.spark,
            lambda: files.upsert(_aggregate_by_file(incoming.unionByName(existing))),
            lambda: _register_landing_partitions(incoming, lake),
        )
    partition_statistics(lake).upsert(_aggregate_by_partition(files.read_weeks(weeks)))


def deleted_files(events: DataFrame, source: str = LANDING_FILTER.source) -> DataFrame:
    """Return the ``file_path`` of every object whose latest notification is a deletion."""
    lifecycle_events = (
        events.where(
            (col("event_source") == source) & col("detail_type").isin(CREATED, DELETED)
        )
        .dropna(subset=["bucket_name", "object_key"])
        .select(
            concat_ws("/", "bucket_name", "object_key").alias("file_path"),
            "detail_type",
            *_EVENT_ORDER,
        )
    )
    latest = latest_per_key(lifecycle_events, ["file_path"], _EVENT_ORDER)
    return latest.where(col("detail_type") == DELETED).select("file_path")


def reconcile_files(
    landing: DataFrame, events: DataFrame, event_filter: Watch = LANDING_FILTER
) -> DataFrame:
    """Reconcile the files that have landing rows against the file creation events."""
    row_counts = landing.groupBy("file_path").agg(count("*").alias("row_count"))
    event_stats = (
        file_created_events(events, event_filter)
        .groupBy(concat_ws("/", "bucket_name", "object_key").alias("file_path"))
        .agg(
            count_distinct("event_id").alias("announcement_count"),
            F.min("event_time").alias("first_announced"),
        )
    )
    status = when(isnull("row_count"), "no_rows").when(
        isnull("first_announced"), "unannounced"
    )
    return (
        row_counts.join(event_stats, "file_path", "full")
        .select(
            "file_path",
            status.otherwise("matched").alias("status"),
            "row_count",
            *event_stats.columns[1:],
        )
        .fillna(0, ["row_count", "announcement_count"])
    )


def _file_observations(events: DataFrame, event_filter: Watch) -> DataFrame:
    return file_created_events(events, event_filter).select(
        "object_key",
        *DATE_PARTS,
        concat_ws("-", *DATE_PARTS).try_cast("date").alias("folder_date"),
        col("event_time").alias("first_seen"),
        struct(*_EVENT_ORDER, "size_bytes").alias("latest"),
    )


def _aggregate_by_file(observations: DataFrame) -> DataFrame:
    return observations.groupBy("object_key", *DATE_PARTS, "folder_date").agg(
        F.min("first_seen").alias("first_seen"), F.max("latest").alias("latest")
    )


def _aggregate_by_partition(files: DataFrame) -> DataFrame:
    return files.groupBy(*DATE_PARTS).agg(
        count("*").alias("file_count"),
        coalesce(F.sum("latest.size_bytes"), lit(0)).alias("total_bytes"),
        F.min("first_seen").alias("first_seen"),
        F.max("latest.event_time").alias("last_seen"),
    )


def _register_landing_partitions(df: DataFrame, lake: Lake) -> None:
    zone = lake.parquet_zone()
    create_external_table(
        lake.landing_table, zone.location, zone.schema, zone.partition_keys
    )
    register_partitions(lake.spark, lake.landing_table, zone.folders_of(df))
