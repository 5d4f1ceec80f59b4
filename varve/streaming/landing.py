"""Streams that write to and monitor the landing zones. Each takes a streaming DataFrame and returns the started query."""

import logging
import time
from collections.abc import Mapping
from threading import Thread

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from varve.plans.buffers import FLUSH_LIMITS, Buffers, Limit
from varve.plans.feed import land_feed
from varve.plans.lake import Lake
from varve.plans.monitoring import hourly_change_rates
from varve.plans.notifications import LANDING_FILTER, Watch, merge_notifications
from varve.plans.source_log import distinct_changes
from varve.sources.tables import Table
from varve.streaming.runner import start_stream

log = logging.getLogger(__name__)

_POLL_SECONDS = 1


def start_landing(
    feed: DataFrame, lake: Lake, continuous: bool = False
) -> StreamingQuery:
    """Write change records to both landing zones. A retry completes a partially written batch without duplicates."""
    return start_stream(
        feed,
        lambda batch_df, batch_name: land_feed(batch_df, lake, batch_name),
        lake.progress("landing"),
        continuous,
    )


def start_delivery(
    lines: DataFrame,
    lake: Lake,
    continuous: bool = False,
    limits: Mapping[str, Limit] = FLUSH_LIMITS,
) -> StreamingQuery:
    """Write envelope lines to JSON files, Parquet files or the error folder.

    A continuous stream buffers lines up to ``limits``. An ``availableNow`` run writes them without buffering.
    """
    if continuous:
        return start_buffering(lines, lake, continuous, limits)
    return start_stream(
        lines, Buffers(lake, limits).pass_through, lake.progress("delivery")
    )


def start_buffering(
    lines: DataFrame,
    lake: Lake,
    continuous: bool = False,
    limits: Mapping[str, Limit] = FLUSH_LIMITS,
) -> StreamingQuery:
    """Flush each sink's buffer as soon as it reaches its size or age limit, and log the flushes.

    Lines still buffered when the stream stops are kept for the next run or for ``Buffers.flush_until``. Spark does
    not trigger a batch without new data, so a continuous stream uses a background thread to flush overdue buffers.
    """
    buffers = Buffers(lake, limits)
    query = start_stream(
        lines,
        buffers.take,
        lake.progress("delivery"),
        continuous,
        interval=f"{_POLL_SECONDS} second",
    )

    def run_flush_loop() -> None:
        while query.isActive:
            try:
                buffers.flush_overdue()
            except Exception:
                log.exception("could not flush the overdue buffers; trying again")
            time.sleep(_POLL_SECONDS)

    if continuous:
        Thread(target=run_flush_loop, daemon=True).start()
    return query


def start_catalog_refresh(
    events: DataFrame,
    lake: Lake,
    continuous: bool = False,
    watch: Watch = LANDING_FILTER,
) -> StreamingQuery:
    """Register landing partitions as their notifications arrive, and keep their statistics current."""
    checkpoint = lake.progress("catalog")
    return start_stream(
        events,
        lambda batch_df, _: merge_notifications(batch_df, lake, watch),
        checkpoint,
        continuous,
    )


def get_change_log_table(lake: Lake) -> Table:
    """Return the table of deduplicated change records from the feed."""
    return lake.table(
        "landing", "changes", ["digest"], "created_at", key_fixes_time=True
    )


def start_deduplication(
    feed: DataFrame, lake: Lake, continuous: bool = False
) -> StreamingQuery:
    """Append changes to the change log, dropping duplicates no matter how late they arrive.

    Stateful deduplication would need unbounded state, so batches are deduplicated against the log itself. A
    redelivered record keeps its original timestamp, so each batch is compared only with the weeks its changes fall in.
    """

    def append_new_changes(batch_df: DataFrame, _: str) -> None:
        get_change_log_table(lake).insert_new(distinct_changes(batch_df))

    return start_stream(
        feed, append_new_changes, lake.progress("deduplication"), continuous
    )


def get_change_rates_table(lake: Lake) -> Table:
    """Return the table of record counts and delivery latency by hour and change type."""
    return lake.table("landing", "change_rates", ["hour_start", "cdc_type"])


def start_change_rates(
    feed: DataFrame, lake: Lake, continuous: bool = False
) -> StreamingQuery:
    """Upsert hourly aggregates into the change rates table.

    No watermark is set, so late records still count toward their own hour; state grows by three rows per hour.
    Spark keeps one state store per shuffle partition, so start this stream in a session with few shuffle partitions.
    """
    hourly_rates_df = hourly_change_rates(feed)
    checkpoint = lake.progress("change_rates")
    return start_stream(
        hourly_rates_df,
        lambda batch_df, _: get_change_rates_table(lake).upsert(batch_df),
        checkpoint,
        continuous,
        "update",
    )
