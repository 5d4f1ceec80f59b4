"""Assign time-ordered rows to buffers that close on reaching a size or age limit."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, struct

from varve.execution import add_package_to_worker_path
from varve.operators.joins import lookup_join
from varve.operators.slices import slice_hot_keys
from varve.sources.locations import Location, get_shared_folder

# If no lane exceeds this row count, slicing costs more than it saves.
SHORT_LANE_ROWS = 10_000
# A lane with more than this fraction of the rows counts as skewed, regardless of the number of cores.
_MAX_LANE_FRACTION = 0.25

# A boundary crossing is a buffer that contains the last row of the slice it starts in. It is full once the lane's
# cumulative size reaches ``full_at``, and the next buffer starts in ``next_slice``.
_BOUNDARY_CROSSING_SCHEMA = "lane bigint, first_id bigint, deadline bigint, full_at bigint, slice bigint, next_slice bigint"
_END_OF_LANE = 2**31


@dataclass
class _Buffer:
    first_id: int
    deadline: int
    room: int


class _LaneSummary(NamedTuple):
    """Ordered per-slice statistics: slice id, preceding cumulative size, and the last row's time and preceding size."""

    slices: np.ndarray
    size_before: np.ndarray
    last_time: np.ndarray
    size_before_last: np.ndarray


def assign_buffers(df: DataFrame) -> DataFrame:
    """Return each row's ``id`` with the ``first_id`` of the buffer it is assigned to.

    ``df`` has the integer columns ``lane`` (the grouping key), ``time``, a unique ``id``, a positive ``size``, and the
    lane's ``max_size`` and ``max_age``. Each lane is processed in time and id order. A buffer accepts rows less than
    ``max_age`` after its first row, up to and including the row that brings it to ``max_size``.

    Each buffer starts where the previous one ended, which a window function cannot express. Skewed lanes are therefore
    split into slices, each initialized with the buffer open at its start, and a task streams through each slice with
    one binary search per buffer. ``df`` is scanned several times, so it should be materialized or cached.
    """
    add_package_to_worker_path(df.sparkSession)
    columns = ("lane", "time", "id", "size", "max_size", "max_age")
    typed_df = df.select(*(F.col(name).cast("bigint") for name in columns))
    if (
        _has_skewed_lane(typed_df)
        and (slices := slice_hot_keys(typed_df, ["lane"], ["time", "id"])).cut_count
    ):
        sliced_df = typed_df.withColumn("slice", slices.opened_by_cuts().cast("bigint"))
        carryover_buffers = _find_carryover_buffers(sliced_df.where(slices.is_hot()))
    else:
        sliced_df = typed_df.withColumn("slice", lit(0))
        carryover_buffers = {}
    sorted_df = sliced_df.repartition("lane", "slice").sortWithinPartitions(
        "lane", "time", "id"
    )
    return sorted_df.mapInArrow(
        partial(_assign_buffer_ids, carryover_buffers), "id bigint, first_id bigint"
    )


def _has_skewed_lane(df: DataFrame) -> bool:
    """Check whether a large lane exceeds one core's share of the rows. If not, unsliced lanes keep all cores busy."""
    max_lane_rows, total_rows = (
        df.groupBy("lane").count().agg(F.max("count"), F.sum("count")).first()
    )
    max_fraction = min(
        1 / df.sparkSession.sparkContext.defaultParallelism, _MAX_LANE_FRACTION
    )
    return max_lane_rows is not None and max_lane_rows > max(
        SHORT_LANE_ROWS, max_fraction * total_rows
    )


def _find_carryover_buffers(sliced_df: DataFrame) -> dict[tuple[int, int], _Buffer]:
    """Map each ``(lane, slice)`` to the buffer containing the preceding row; at most one per slice boundary."""
    summaries = _summarize_lanes(sliced_df)
    carryover_buffers = {}
    max_chain_length = max(len(summary.slices) for summary in summaries.values()) - 1
    for (
        lane,
        first_id,
        deadline,
        full_at,
        start_slice,
        next_slice,
    ) in _find_reachable_crossings(
        _link_crossings(sliced_df, summaries), max_chain_length
    ):
        summary = summaries[lane]
        for idx in range(
            *np.searchsorted(summary.slices, [start_slice, next_slice], side="right")
        ):
            carryover_buffers[lane, summary.slices[idx]] = _Buffer(
                first_id, deadline, full_at - summary.size_before[idx]
            )
    return carryover_buffers


def _summarize_lanes(sliced_df: DataFrame) -> dict[int, _LaneSummary]:
    totals_df = sliced_df.groupBy("lane", "slice").agg(
        F.sum("size"), F.max(struct("time", "id", "size"))
    )
    stats_by_lane = defaultdict(list)
    size_before = defaultdict(int)
    for lane, slice_id, size, (last_time, _, last_size) in sorted(totals_df.collect()):
        stats_by_lane[lane].append(
            (
                slice_id,
                size_before[lane],
                last_time,
                size_before[lane] + size - last_size,
            )
        )
        size_before[lane] += size
    return {
        lane: _LaneSummary(*map(np.array, zip(*stats)))
        for lane, stats in stats_by_lane.items()
    }


def _link_crossings(
    sliced_df: DataFrame, summaries: Mapping[int, _LaneSummary]
) -> DataFrame:
    """Return each candidate crossing's successor. ``after`` identifies the predecessor, null for a lane's first."""

    def find_candidates(table: pa.Table) -> pa.Table:
        lane_slice = _Slice(table, summaries)
        return lane_slice.crossings(np.unique(lane_slice.last_openers()))

    def find_successors(table: pa.Table, incoming: pa.Table) -> pa.Table:
        lane_slice = _Slice(table, summaries)
        if lane_slice.number == lane_slice.outline.slices[0]:
            start_indices = [0]
            predecessor_ids = pa.nulls(1, pa.int64())
        else:
            start_indices = lane_slice.first_refused(
                incoming["deadline"].to_numpy(), incoming["full_at"].to_numpy()
            )
            predecessor_ids = incoming["first_id"]
        return lane_slice.crossings(
            lane_slice.last_openers()[start_indices]
        ).append_column("after", predecessor_ids)

    by_slice = sliced_df.groupBy("lane", "slice")
    crossings_df = by_slice.applyInArrow(
        find_candidates, _BOUNDARY_CROSSING_SCHEMA
    ).where(F.col("next_slice") != _END_OF_LANE)
    cogrouped = by_slice.cogroup(crossings_df.groupBy("lane", "next_slice"))
    return cogrouped.applyInArrow(
        find_successors, f"{_BOUNDARY_CROSSING_SCHEMA}, after bigint"
    )


def _find_reachable_crossings(
    links_df: DataFrame, max_chain_length: int
) -> list[tuple]:
    """Collect the crossings reachable from each lane's first crossing, using pointer doubling."""
    is_reached = isnull("after")
    with get_shared_folder(links_df.sparkSession).scratch_folder() as scratch:
        for step in range(max(max_chain_length - 1, 0).bit_length()):
            links_df = _stored(links_df, scratch / str(step))
            predecessors_df = links_df.select(
                "lane", F.col("after").alias("start"), F.col("first_id").alias("after")
            )
            two_hop_df = lookup_join(
                predecessors_df, links_df, ["lane", "after"], "inner"
            ).withColumn("after", F.col("start"))
            links_df = links_df.where(is_reached).unionByName(two_hop_df.drop("start"))
        return links_df.where(is_reached).drop("after").collect()


def _stored(df: DataFrame, folder: Location) -> DataFrame:
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


class _Slice:
    """The sorted rows of a slice, each treated as a candidate buffer start."""

    def __init__(self, table: pa.Table, summaries: Mapping[int, _LaneSummary]) -> None:
        sorted_table = table.sort_by([("time", "ascending"), ("id", "ascending")])
        lanes, self.times, self.ids, sizes, max_sizes, max_ages, slices = (
            col.to_numpy() for col in sorted_table.columns
        )
        self.lane = lanes[0]
        self.number = slices[0]
        self.outline = summaries[lanes[0]]
        offset = self.outline.size_before[
            np.searchsorted(self.outline.slices, self.number)
        ]
        self.size_before = offset + np.cumsum(sizes) - sizes
        self.deadlines, self.full_at = (
            self.times + max_ages,
            self.size_before + max_sizes,
        )

    def first_refused(self, deadlines: np.ndarray, full_at: np.ndarray) -> np.ndarray:
        """Return, for each buffer, the index of the first row past its age or size limit."""
        return np.minimum(
            np.searchsorted(self.times, deadlines),
            np.searchsorted(self.size_before, full_at),
        )

    def last_openers(self) -> np.ndarray:
        """Return, for each row, the start index of the slice's last buffer, assuming a buffer starts at that row."""
        next_starts = self.first_refused(self.deadlines, self.full_at)
        last_starts = np.where(
            next_starts < len(self.ids), next_starts, np.arange(len(self.ids))
        )
        while not np.array_equal(
            advanced_starts := last_starts[last_starts], last_starts
        ):
            last_starts = advanced_starts
        return last_starts

    def crossings(self, start_indices: np.ndarray) -> pa.Table:
        """Build the boundary crossings for buffers starting at the given row indices."""
        summary = self.outline
        deadlines = self.deadlines[start_indices]
        full_at = self.full_at[start_indices]
        ends = np.minimum(
            summary.last_time.searchsorted(deadlines),
            summary.size_before_last.searchsorted(full_at),
        )
        return pa.table(
            {
                "lane": np.full(len(start_indices), self.lane),
                "first_id": self.ids[start_indices],
                "deadline": deadlines,
                "full_at": full_at,
                "slice": np.full(len(start_indices), self.number),
                "next_slice": np.append(summary.slices, _END_OF_LANE)[ends],
            }
        )


def _assign_buffer_ids(
    carryover_buffers: Mapping[tuple[int, int], _Buffer],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_key = buffer = None
    for batch in batches:
        lanes, times, ids, sizes, max_sizes, max_ages, slices = (
            col.to_numpy() for col in batch.columns
        )
        size_before = np.append(0, np.cumsum(sizes))
        first_ids = np.empty_like(ids)
        slice_starts = np.flatnonzero(
            np.diff(lanes, prepend=0) | np.diff(slices, prepend=-1)
        )
        for pos, slice_end in pairwise([*slice_starts, len(ids)]):
            if current_key != (lanes[pos], slices[pos]):
                current_key = lanes[pos], slices[pos]
                buffer = (
                    replace(carryover_buffers[current_key])
                    if current_key in carryover_buffers
                    else None
                )
            while pos < slice_end:
                if buffer is None or buffer.deadline <= times[pos] or buffer.room <= 0:
                    buffer = _Buffer(
                        ids[pos], times[pos] + max_ages[pos], max_sizes[pos]
                    )
                deadline_pos = pos + np.searchsorted(
                    times[pos:slice_end], buffer.deadline
                )
                end = min(
                    deadline_pos,
                    np.searchsorted(size_before, size_before[pos] + buffer.room),
                )
                first_ids[pos:end] = buffer.first_id
                buffer.room -= size_before[end] - size_before[pos]
                pos = end
        yield pa.record_batch({"id": ids, "first_id": first_ids})
