"""Tests that parallel buffer assignment for a hot lane matches sequential, row-by-row assignment."""

import random
from collections import Counter
from collections.abc import Iterator

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import make_df, setting, to_tuples
from varve.operators import buffering
from varve.operators.buffering import assign_buffers

NUM_ROWS = 20_000
TIMELINE_SCHEMA = (
    "lane bigint, time bigint, id bigint, size bigint, max_size bigint, max_age bigint"
)


def assign_buffers_sequentially(rows: list[tuple]) -> Iterator[tuple[int, int]]:
    current_lane = first_id = deadline = remaining_capacity = None
    for lane, time, row_id, size, max_size, max_age in sorted(rows):
        if lane != current_lane or time >= deadline or remaining_capacity <= 0:
            current_lane = lane
            first_id = row_id
            deadline = time + max_age
            remaining_capacity = max_size
        remaining_capacity -= size
        yield row_id, first_id


@pytest.mark.parametrize(
    ("max_size", "max_age"),
    [(100, 5), (1, 5), (9000, 450), (10**9, 10**9)],
    ids=["small_buffers", "single_rows", "buffers_over_many_slices", "one_buffer"],
)
def test_hot_lane_without_time_gaps_is_split_across_tasks(spark, max_size, max_age):
    rng = random.Random(7)
    lanes = rng.choices([0, 1, 2], [80, 19.9, 0.1], k=NUM_ROWS)
    rows = [
        (lane, rng.randrange(4000), row_id, rng.randint(1, 9), max_size, max_age)
        for row_id, lane in enumerate(lanes)
    ]
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 150),
    ):
        assigned = assign_buffers(
            make_df(spark, TIMELINE_SCHEMA, rows).coalesce(4).checkpoint()
        )
        actual = to_tuples(assigned.withColumn("task", spark_partition_id()))
    assert sorted(row[:2] for row in actual) == sorted(
        assign_buffers_sequentially(rows)
    )
    assert max(Counter(task for *_, task in actual).values()) < NUM_ROWS / 3


def test_long_lanes_are_not_sliced_when_parallelism_is_sufficient(spark, monkeypatch):
    monkeypatch.setattr(buffering, "SHORT_LANE_ROWS", 10)
    monkeypatch.setattr(
        buffering, "slice_hot_keys", lambda *_: pytest.fail("even lanes were sliced")
    )
    num_lanes = 5 * spark.sparkContext.defaultParallelism
    rows = [
        (row_id % num_lanes, row_id // num_lanes, row_id, 1 + row_id % 7, 20, 5)
        for row_id in range(50 * num_lanes)
    ]
    assert sorted(
        to_tuples(assign_buffers(make_df(spark, TIMELINE_SCHEMA, rows)))
    ) == sorted(assign_buffers_sequentially(rows))
