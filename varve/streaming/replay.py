"""Replay a stored table as a stream, for example to run a backfill or test a restart."""

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx, when

from varve.functions.times import epoch_seconds
from varve.sources.inputs import Input
from varve.sources.locations import Location

# Number of partitions delivered before and after the stream restarts.
_PARTS_PER_ARRIVAL = (2, 1)


def simulate_file_arrivals(
    source: Input, df: DataFrame, base_dir: Location, in_order: bool = False
) -> Iterator[DataFrame]:
    """Split the rows by time into partitions of roughly equal size, and move them to an inbox directory in stages.

    Yields a stream over the inbox after each arrival, sized to read about one partition per batch. Spark orders
    files by modification time, so ``in_order`` delivers one partition at a time to guarantee their order.
    """
    num_partitions = sum(_PARTS_PER_ARRIVAL)
    event_seconds = epoch_seconds(col(source.time))
    boundaries = df.agg(
        percentile_approx(
            event_seconds, [n / num_partitions for n in range(1, num_partitions)], 100
        )
    ).first()[0]
    pending_dir = base_dir / "waiting"
    inbox_dir = base_dir / "inbox"
    if boundaries is None:
        df.write.parquet((pending_dir / "part=0").path)
    else:
        partition_id = sum(
            when(event_seconds > boundary, 1).otherwise(0) for boundary in boundaries
        )
        df.withColumn("part", partition_id).write.partitionBy("part").parquet(
            pending_dir.path
        )

    partition_names = iter(f"part={index}" for index in range(num_partitions))
    for arrival_size in [1] * num_partitions if in_order else _PARTS_PER_ARRIVAL:
        partition_dirs = [
            pending_dir / next(partition_names) for _ in range(arrival_size)
        ]
        file_count = sum(
            1 for partition_dir in partition_dirs for _ in partition_dir.files()
        )
        for partition_dir in filter(Location.exists, partition_dirs):
            partition_dir.move_to(inbox_dir / partition_dir.name)
        yield source.stream(
            base_dir.spark,
            inbox_dir.path,
            files_per_batch=max(1, ceil(file_count / arrival_size)),
        )
