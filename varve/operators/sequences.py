"""Window operations over each key's ordered rows. Windows are partitioned by key and slice to limit skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from varve.operators.slices import Slices, slice_hot_keys


def with_next(rows: DataFrame, slices: Slices, columns: Sequence[str]) -> DataFrame:
    """Add a ``next`` struct with ``columns`` from the key's next row, or null for its last row.

    Uses a single shuffle. The cut points must be sampled from ``rows`` with these columns in ``remember``. The last
    row of a slice then reads its successor from the cut point that starts the next slice, so slices are independent.
    """
    next_row = coalesce(
        lead(struct(*columns)).over(_slice_window(slices)),
        slices.row_of_cut(col("_slice")),
    )
    return rows.withColumn("_slice", slices.opened_by_cuts()).select(
        *rows.columns, next_row.alias("next")
    )


def with_previous(rows: DataFrame, slices: Slices, columns: Sequence[str]) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's previous row. See ``with_next``."""
    previous_row = coalesce(
        lag(struct(*columns)).over(_slice_window(slices)),
        slices.row_of_cut(col("_slice") - 1),
    )
    return rows.withColumn("_slice", slices.closed_by_cuts()).select(
        *rows.columns, previous_row.alias("previous")
    )


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``: the maximum ``value_column`` over the key's preceding rows, or null if there is none.

    Rows of hot keys are scanned a second time to compute the maximum carried over from earlier slices. That result
    has at most two rows per cut point, so it is small enough to broadcast.
    """
    slices = slice_hot_keys(rows, keys, order_by)
    sliced = rows.withColumns(
        {"_key": struct(*keys), "_slice": slices.opened_by_cuts()}
    )
    max_per_slice = (
        sliced.where(slices.is_hot())
        .groupBy("_key", "_slice")
        .agg(F.max(value_column).alias("_peak"))
    )
    prior_slices_max = max_per_slice.withColumn(
        "_peak",
        F.max("_peak").over(
            _preceding_rows(Window.partitionBy("_key").orderBy("_slice"))
        ),
    )
    preceding_max = greatest(
        "_peak", F.max(value_column).over(_preceding_rows(_slice_window(slices)))
    )
    return sliced.join(broadcast(prior_slices_max), ["_key", "_slice"], "left").select(
        *rows.columns, preceding_max.alias(output_column)
    )


def collapse_runs(
    rows: DataFrame, keys: Sequence[str], time_column: str, state: Column
) -> DataFrame:
    """Collapse a key's consecutive rows with the same ``state`` struct into one row per run (gaps and islands).

    ``time_column`` must be unique within a key. The result has the keys, ``state``, ``started_at``,
    ``last_seen_at``, ``row_count``, and a ``next`` struct with the next run's ``started_at`` and ``state``.

    Runs are first computed within each slice. If any key has multiple slices, a second pass groups the first and
    last runs of its slices and merges those that span a slice boundary.
    """
    slices = slice_hot_keys(rows, keys, [time_column])
    single_row_runs = rows.select(
        *keys,
        slices.opened_by_cuts().alias("_slice"),
        state.alias("state"),
        col(time_column).alias("started_at"),
        col(time_column).alias("last_seen_at"),
        lit(1).alias("row_count"),
        lit(None).alias("next"),
    )
    runs = _merge_adjacent_runs(single_row_runs, keys)
    if slices.cut_count:
        is_interior_run = (col("_run") > 0) & col("next").isNotNull()
        runs = _merge_adjacent_runs(
            runs.withColumn("_slice", when(is_interior_run, col("_slice"))), keys
        )
    return runs.drop("_slice", "_run")


def _merge_adjacent_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent runs with equal state within each key and slice."""
    window = Window.partitionBy(*keys, "_slice").orderBy("started_at")
    next_run = coalesce("next", lead(struct("started_at", "state")).over(window))
    is_run_end = ~col("state").eqNullSafe(col("next.state"))
    numbered = runs.withColumn("next", next_run).withColumn(
        "_run", count_if(is_run_end).over(_preceding_rows(window))
    )
    return numbered.groupBy(*keys, "_slice", "_run", "state").agg(
        F.min("started_at").alias("started_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("row_count").alias("row_count"),
        max_by("next", "started_at").alias("next"),
    )


def _slice_window(slices: Slices) -> WindowSpec:
    return Window.partitionBy(*slices.keys, "_slice").orderBy(*slices.order)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
