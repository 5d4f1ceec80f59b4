"""Queries that build and incrementally update the dimensions."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from varve.execution import repartition_small_scan
from varve.functions.times import utc_now
from varve.operators.scd import INTERVAL_COLUMNS, scd1, scd2
from varve.plans import bootstrap, dimensions
from varve.plans.dimensions import Strategy, type1_columns
from varve.plans.entity import USERS
from varve.plans.history_reports import compact_history
from varve.plans.models import model_rows, model_summary, run_models
from varve.plans.staging import extend_staging, staged_changes, valid_changes
from varve.queries.common import (
    PlannedStop,
    IncrementalRun,
    feed_records,
    history_result,
    extend_history_on_schedule,
    landing_rows,
    new_lake,
    run_on_schedule,
    stop_before,
    with_valid_to_as_string,
)
from varve.sources.inputs import EVENTS, ORDERS, PUT_REQUESTS


def scd1_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the type 1 user dimension: each user's latest state."""
    lake = new_lake(spark)
    dimensions.refresh_scd1(
        valid_changes(landing_rows(spark, data_dir)), lake, utc_now(), USERS.arrival
    )
    return lake.scd1.read().select(type1_columns())


def scd1_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the type 1 dimension in three incremental runs; ``run_no`` is the last run that upserted a row."""
    lake = new_lake(spark)

    def load_increment(run: IncrementalRun) -> None:
        extend_staging(run.new, lake, run.loaded_at)
        dimensions.extend_scd1(lake, run.loaded_at)

    run_no = run_on_schedule(landing_rows(spark, data_dir), load_increment)
    return lake.scd1.read().select(*type1_columns(), run_no)


def scd1_live_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the source table over three runs; deleted users are excluded and late rows cannot restore them."""
    lake = new_lake(spark)
    landing = landing_rows(spark, data_dir)
    run_on_schedule(
        landing,
        lambda run: dimensions.merge_mirror(
            valid_changes(run.new), lake, run.loaded_at
        ),
    )
    return dimensions.read_mirror(lake).select(type1_columns())


def scd1_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event per user and event type."""
    keys = ["user_id", "event_type"]
    latest = scd1(
        EVENTS.load(spark, data_dir),
        keys,
        version="ts",
        tie_breakers=["event_id", "value", "props"],
    )
    return latest.select(*keys, "event_id", "ts", "value", "props", "version_count")


def scd2_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the type 2 user dimension: every version of every user, with its validity interval."""
    lake = new_lake(spark)
    dimensions.refresh_scd2(
        valid_changes(landing_rows(spark, data_dir)), lake, utc_now(), USERS.arrival
    )
    return history_result(lake.scd2.read())


def scd2_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the type 2 dimension in three incremental runs; ``run_no`` is the last run that wrote a version."""
    lake = new_lake(spark)
    run_no = extend_history_on_schedule(
        landing_rows(spark, data_dir), lake, Strategy.UPSERT
    )
    return history_result(lake.scd2.read(), run_no)


def scd2_append_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the type 2 dimension in three incremental runs, appending versions instead of upserting them."""
    lake = new_lake(spark)
    run_no = extend_history_on_schedule(
        landing_rows(spark, data_dir), lake, Strategy.APPEND
    )
    return history_result(lake.scd2.read(), run_no)


def scd2_late_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the type 2 dimension in three runs, merging late-arriving changes into the existing intervals."""
    lake = new_lake(spark)
    landing = landing_rows(spark, data_dir)
    run_no = run_on_schedule(
        landing,
        lambda run: dimensions.merge_scd2(valid_changes(run.new), lake, run.loaded_at),
    )
    return history_result(lake.scd2.read(), run_no)


def scd2_changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user history with no-op changes removed."""
    return with_valid_to_as_string(
        compact_history(staged_changes(landing_rows(spark, data_dir)))
    )


def scd2_tied_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders as type 2 history, preserving all orders that share a date."""
    attributes = ["o_orderstatus", "o_totalprice"]
    history = scd2(
        ORDERS.load(spark, data_dir),
        ["o_custkey"],
        "o_orderdate",
        ["o_orderkey"],
        attributes,
    )
    return with_valid_to_as_string(
        history.select("o_orderkey", "o_custkey", *attributes, *INTERVAL_COLUMNS)
    )


def bootstrap_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial bulk load, apply the full change feed, and return the current users."""
    lake = new_lake(spark)
    bootstrap.load_bulk(
        repartition_small_scan(PUT_REQUESTS.load(spark, data_dir)), lake
    )
    bootstrap.catch_up(feed_records(spark, data_dir), lake)
    return bootstrap.current_state(lake)


def models_run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all models incrementally three times, then as a full refresh; return table statistics for each run.

    The second run is interrupted between the two dimensions and restarted from the beginning.
    """
    lake = new_lake(spark)
    landing = landing_rows(spark, data_dir)
    snapshots = []

    def load_increment(run: IncrementalRun) -> None:
        if run.number == 2:
            with suppress(PlannedStop):
                run_models(run.new, lake, on_step=stop_before("scd2"))
        run_models(run.new, lake)
        snapshots.append(model_rows(lake))

    run_on_schedule(landing, load_increment)
    run_models(landing, lake, full_refresh=True)
    snapshots.append(model_rows(lake))
    numbered_snapshots = (
        df.withColumn("run_no", lit(run_no)) for run_no, df in enumerate(snapshots, 1)
    )
    return model_summary(
        reduce(DataFrame.union, numbered_snapshots), by=["run_no", "model"]
    )
