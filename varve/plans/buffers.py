"""Delivery buffers: each sink's lines are buffered until a size limit is hit or the oldest reaches an age limit.

Buffered lines are persisted in a table. Each flush cycle first writes the due lines to hidden staging files. A
single commit then stores the remaining lines and the names of the staged writes, which are published only after
that commit. A cycle that fails before its commit has no effect; one that fails after it is completed by the next.
"""

import json
import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce
from threading import RLock

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    make_dt_interval,
    map_from_arrays,
    pmod,
    unix_date,
    when,
    xxhash64,
)

from varve.execution import cached, get_shuffle_partitions, run_concurrently
from varve.functions.times import DATE_PARTS, date_parts, epoch_micros, instant
from varve.operators.buffering import assign_buffers
from varve.operators.joins import lookup_join
from varve.plans.delivery import FILE_BYTES, destinations, measure_lines, write_lines
from varve.plans.lake import Lake
from varve.sources.tables import Table
from varve.sources.zones import StagedWrite, Zone


@dataclass(frozen=True)
class Limit:
    """The size and age thresholds that trigger a buffer flush."""

    max_bytes: int
    max_age: timedelta = timedelta(seconds=60)

    def __post_init__(self) -> None:
        if self.max_bytes <= 0 or self.max_age <= timedelta(0):
            raise ValueError("a buffer's limits must be positive")


FLUSH_LIMITS = {sink: Limit(FILE_BYTES[sink]) for sink in ("json", "parquet")}

_FLUSH_LOG_SCHEMA = (
    "first_line_id bigint, sink string, opened_at timestamp_ntz, flushed_at timestamp_ntz, cause string, "
    "line_count bigint, byte_count bigint, file string, first_row bigint"
)


def flush_log(lake: Lake) -> Zone:
    """Return the flush log, which has one row per flush.

    A flush's lines are stored in order in the zone file matching ``file``, starting at offset ``first_row``.
    """
    return Zone(
        lake.root / "landing" / f"{lake.entity.name}_flushes", _FLUSH_LOG_SCHEMA, ()
    )


class Buffers:
    """A lake's delivery buffers, with one open at a time per sink and arrival date. Thread-safe, single-process only.

    The clock is driven by ``arrived_at``, so a backlog is split into the same buffers as live input. Lines should
    be added in ``arrived_at`` order, but out-of-order lines are still stored.
    """

    def __init__(self, lake: Lake, limits: Mapping[str, Limit] = FLUSH_LIMITS) -> None:
        self._lake = lake
        self._limits = limits
        self._turn = RLock()
        self._zones = {**destinations(lake), "log": flush_log(lake)}
        self._waiting = Table(lake.progress("buffers"), ["line_id"])
        self._last_turn = time.monotonic()

    def take(self, lines: DataFrame, batch_id: str) -> None:
        """Add lines and flush any full or expired buffers. Replaying the last batch adds no duplicates."""
        with self._turn:
            if self._begin(batch_id):
                self._flush(
                    self._with_waiting(lines),
                    self._noted_time("clock") or datetime.min,
                    batch_id,
                )

    def pass_through(self, lines: DataFrame, batch_id: str) -> None:
        """Backfill variant of ``take``: write new and already buffered lines immediately, skipping the flush log."""
        with self._turn:
            if self._begin(batch_id):
                pending = self._with_waiting(lines)
                self._commit(
                    pending.where("false"),
                    write_lines(pending, self._lake, Zone.draft),
                    {"batch": batch_id},
                )

    def flush_overdue(self) -> None:
        """Advance the clock to account for idle time, and flush the buffers that expire as a result."""
        with self._turn:
            if deadline := self._noted_time("deadline"):
                idle_time = timedelta(seconds=time.monotonic() - self._last_turn)
                if idle_time >= deadline - self._noted_time("clock"):
                    self.flush_until(deadline)

    def flush_until(self, clock: datetime = datetime.max) -> None:
        """Flush the buffers that have expired by ``clock``. The default flushes all of them, e.g. at end of input."""
        with self._turn:
            self._release()
            if self._noted_time("deadline"):
                self._flush(self._waiting.read(), clock, self._waiting.note("batch"))

    def _begin(self, batch_id: str) -> bool:
        self._release()
        return self._waiting.note("batch") != batch_id

    def _with_waiting(self, lines: DataFrame) -> DataFrame:
        incoming = measure_lines(lines, self._lake.entity)
        return (
            incoming.unionByName(self._waiting.read())
            if self._waiting.exists()
            else incoming
        )

    def _flush(self, pending: DataFrame, clock: datetime, batch_id: str) -> None:
        with cached(pending), cached(self._in_buffers(pending)) as lines, cached(
            self._summaries(lines)
        ) as buffers:
            clock = max(clock, buffers.agg(F.max("last_arrival")).first()[0] or clock)
            is_due = (col("cause") == "size") | (col("flushed_at") <= instant(clock))
            grouped = buffers.groupBy(
                "sink", _epoch_day("opened_at"), is_due.alias("is_due")
            )
            totals = grouped.agg(F.sum("byte_count"), F.min("flushed_at")).collect()
            due_bytes = {(sink, day): size for sink, day, due, size, _ in totals if due}
            deadline = min(
                (flushed_at for *_, due, _, flushed_at in totals if not due), default=""
            )

            unflushed = buffers.where(~is_due).select(
                "first_line_id", lit(True).alias("waits")
            )
            flagged = lookup_join(lines, unflushed, ["first_line_id"], "left")
            staged_writes = self._draft(
                pending,
                flagged.where("waits is null"),
                buffers.where(is_due),
                due_bytes,
            )
            metadata = {
                "batch": batch_id,
                "clock": str(clock),
                "deadline": str(deadline),
            }
            self._commit(
                flagged.where("waits").select(pending.columns), staged_writes, metadata
            )

    def _in_buffers(self, pending: DataFrame) -> DataFrame:
        """Assign each non-error line to a buffer, identified by ``first_line_id``."""
        lines = pending.where(col("destination") != "error")
        timeline = lines.select(
            (2 * _epoch_day("arrived_at") + (col("sink") == "json").cast("int")).alias(
                "lane"
            ),
            epoch_micros(col("arrived_at")).alias("time"),
            col("line_id").alias("id"),
            col("line_bytes").alias("size"),
            self._of_sink(lambda limit: limit.max_bytes).alias("max_size"),
            self._of_sink(lambda limit: limit.max_age // timedelta.resolution).alias(
                "max_age"
            ),
        )
        return lines.join(
            assign_buffers(timeline).toDF("line_id", "first_line_id"), "line_id"
        )

    def _summaries(self, lines: DataFrame) -> DataFrame:
        opened_at = F.min("arrived_at")
        last_arrival = F.max("arrived_at")
        is_full = F.sum("line_bytes") >= self._of_sink(lambda limit: limit.max_bytes)
        max_age = make_dt_interval(
            secs=self._of_sink(lambda limit: limit.max_age.total_seconds())
        )
        return lines.groupBy("first_line_id", "sink").agg(
            opened_at.alias("opened_at"),
            last_arrival.alias("last_arrival"),
            when(is_full, last_arrival)
            .otherwise(opened_at + max_age)
            .alias("flushed_at"),
            when(is_full, "size").otherwise("time").alias("cause"),
            count("*").alias("line_count"),
            F.sum("line_bytes").alias("byte_count"),
        )

    def _draft(
        self,
        pending: DataFrame,
        due_lines: DataFrame,
        flushes: DataFrame,
        due_bytes: Mapping[tuple[str, int], int],
    ) -> dict[str, StagedWrite]:
        """Stage the writes for due lines, error lines and the flush log.

        Small flushes in the same cycle share a file, but a flush is never split, so the log can record its location.
        A task writes one file per day in its partition, so each day is spread over only as many partitions as it
        can fill.
        """
        max_partitions = get_shuffle_partitions(pending)
        file_counts = defaultdict(dict)
        for (sink, day), size in due_bytes.items():
            file_counts[sink][day] = -(-size // FILE_BYTES[sink])
        partition_counts = {
            sink: min(sum(files_by_day.values()), max_partitions)
            for sink, files_by_day in file_counts.items()
        }

        def get_partition_id(sink: str, time_column: str) -> Column:
            day = _epoch_day(time_column)
            files_by_day = map_from_arrays(
                _array_literal(file_counts[sink]),
                _array_literal(file_counts[sink].values()),
            )
            return pmod(
                F.hash(day) + pmod(xxhash64("first_line_id"), files_by_day[day]),
                partition_counts[sink],
            ).cast("int")

        def stage_lines(sink: str) -> StagedWrite:
            repartitioned = due_lines.where(col("sink") == sink).repartitionById(
                partition_counts[sink], get_partition_id(sink, "arrived_at")
            )
            with_date_parts = repartitioned.withColumns(date_parts(col("arrived_at")))
            sorted_lines = with_date_parts.sortWithinPartitions(
                *DATE_PARTS, "first_line_id", "arrived_at", "line_id"
            )
            return self._zones[sink].draft(sorted_lines, as_arranged=True)

        def build_log_entries(sink: str) -> DataFrame:
            file = self._zones[sink].file_of_task(
                staged_writes[sink], get_partition_id(sink, "opened_at")
            )
            file_window = Window.partitionBy("file").orderBy("first_line_id")
            with_date_parts = flushes.where(col("sink") == sink).withColumns(
                date_parts(col("opened_at"))
            )
            with_file = with_date_parts.withColumn("file", file)
            return with_file.withColumn(
                "first_row", F.sum("line_count").over(file_window) - col("line_count")
            )

        writers = {sink: partial(stage_lines, sink) for sink in partition_counts}
        writers["error"] = partial(
            self._zones["error"].draft, pending.where(col("destination") == "error")
        )
        staged_writes = dict(
            zip(
                writers,
                run_concurrently(self._lake.spark, *writers.values()),
                strict=True,
            )
        )
        if partition_counts:
            staged_writes["log"] = self._zones["log"].draft(
                reduce(DataFrame.union, map(build_log_entries, partition_counts))
            )
        return staged_writes

    def _commit(
        self,
        buffered_lines: DataFrame,
        staged_writes: Mapping[str, StagedWrite],
        metadata: Mapping[str, str],
    ) -> None:
        self._waiting.replace(
            buffered_lines, {**metadata, "drafts": json.dumps(staged_writes)}
        )
        self._last_turn = time.monotonic()
        self._release()

    def _release(self) -> None:
        for zone, staged_write in json.loads(
            self._waiting.note("drafts") or "{}"
        ).items():
            self._zones[zone].release(StagedWrite(*staged_write))

    def _noted_time(self, name: str) -> datetime | None:
        value = self._waiting.note(name)
        return datetime.fromisoformat(value) if value else None

    def _of_sink(self, get_value: Callable[[Limit], float]) -> Column:
        json_value, parquet_value = (
            get_value(self._limits[sink]) for sink in ("json", "parquet")
        )
        return when(col("sink") == "json", json_value).otherwise(parquet_value)


def _epoch_day(time_column: str) -> Column:
    return unix_date(col(time_column).cast("date"))


def _array_literal(values: Iterable[int]) -> Column:
    """Build an array that is a single literal in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<int>")
