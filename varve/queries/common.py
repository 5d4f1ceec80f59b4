"""Shared query helpers for lake setup, incremental run scheduling and result formatting."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col

from varve.execution import repartition_small_scan
from varve.functions.times import format_stamp, instant, utc_now
from varve.plans.dimensions import (
    Strategy,
    extend_scd2,
    refresh_scd2,
    type1_rows,
    type2_columns,
    type2_rows,
)
from varve.plans.entity import USERS
from varve.plans.lake import Lake
from varve.plans.models import StepListener
from varve.plans.staging import extend_staging, valid_changes
from varve.sources.inputs import CHANGE_FEED, USER_LANDING
from varve.sources.locations import allocate_workspace

# Incremental queries run on these two Mondays, and a third time after all data has landed.
RUN_CUTOFFS = (datetime(2025, 1, 20), datetime(2025, 1, 27))

STAGING_COLUMNS = [USERS.change_id, *USERS.change_columns]


class PlannedStop(Exception):
    """Raised to interrupt a job between steps in queries that then resume it."""


@dataclass(frozen=True)
class IncrementalRun:
    """Inputs to an incremental run: all visible rows, the rows new since the previous run, and the load time."""

    number: int
    visible: DataFrame
    new: DataFrame
    loaded_at: datetime


def landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full landing zone, repartitioned as needed for payload parsing."""
    return repartition_small_scan(USER_LANDING.load(spark, data_dir))


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full change feed, repartitioned as needed for image decoding."""
    return repartition_small_scan(CHANGE_FEED.load(spark, data_dir))


def new_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared directory, with its own catalog namespaces."""
    root = allocate_workspace(spark)
    return Lake(root, prefix=f"{root.name}_")


def stop_before(stop_step: str) -> StepListener:
    """Return a listener that raises ``PlannedStop`` before a job runs ``stop_step``."""

    def on_step(step: str) -> None:
        if step == stop_step:
            raise PlannedStop(step)

    return on_step


def run_on_schedule(
    df: DataFrame,
    job: Callable[[IncrementalRun], object],
    arrival_time: str = "landed_at",
) -> Column:
    """Call ``job`` for each scheduled run and return an expression that maps ``loaded_at`` to ``run_no``."""
    arrived_at, load_times = col(arrival_time), []
    for run_no, (start, end) in enumerate(pairwise([None, *RUN_CUTOFFS, None]), 1):
        visible_df = df if end is None else df.where(arrived_at < instant(end))
        new_df = (
            visible_df
            if start is None
            else visible_df.where(arrived_at >= instant(start))
        )
        load_times.append(utc_now())
        job(IncrementalRun(run_no, visible_df, new_df, load_times[-1]))
    return (
        array_position(array(*map(instant, load_times)), col("loaded_at"))
        .cast("int")
        .alias("run_no")
    )


def extend_history_on_schedule(
    landing: DataFrame, lake: Lake, strategy: Strategy
) -> Column:
    """Incrementally load staging and the type 2 table in each scheduled run; return the ``run_no`` expression."""

    def load_increment(run: IncrementalRun) -> None:
        extend_staging(run.new, lake, run.loaded_at)
        extend_scd2(lake, run.loaded_at, strategy)

    return run_on_schedule(landing, load_increment)


def lake_with_history(landing: DataFrame) -> Lake:
    """Create a lake with a type 2 table built from all landing rows."""
    lake = new_lake(landing.sparkSession)
    refresh_scd2(valid_changes(landing), lake, utc_now(), tie_breakers=USERS.arrival)
    return lake


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type 2 user dimension over all landing rows without materializing it."""
    return type2_rows(
        valid_changes(landing_rows(spark, data_dir)), tie_breakers=USERS.arrival
    )


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type 1 user dimension over all landing rows without materializing it."""
    return type1_rows(
        valid_changes(landing_rows(spark, data_dir)), tie_breakers=USERS.arrival
    )


def with_valid_to_as_string(versions: DataFrame) -> DataFrame:
    """Format ``valid_to`` as a string, because pandas cannot represent the year 9999."""
    return versions.withColumn("valid_to", format_stamp(col("valid_to")))


def history_result(versions: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select the type 2 columns followed by ``extra_columns``, with ``valid_to`` as a string."""
    return with_valid_to_as_string(versions.select(*type2_columns(), *extra_columns))
