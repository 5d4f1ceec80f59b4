"""Queries that audit and correct stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varve.execution import run_concurrently
from varve.functions.times import date_parts, utc_now
from varve.operators.scd import audit_history
from varve.plans import corrections, erasure
from varve.plans.dimensions import Strategy
from varve.plans.entity import USERS, Attribute
from varve.plans.models import run_models
from varve.plans.notifications import deleted_files
from varve.queries.common import (
    history_result,
    extend_history_on_schedule,
    lake_with_history,
    landing_rows,
    new_lake,
)
from varve.sources.inputs import OBJECT_EVENTS, USER_LANDING
from varve.sources.zones import Zone

GRACE_PERIOD_END = datetime(2025, 1, 27)


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose SCD2 history is invalid under the append strategy, with violation counts."""
    lake = new_lake(spark)
    extend_history_on_schedule(landing_rows(spark, data_dir), lake, Strategy.APPEND)
    return audit_history(
        lake.scd2.read(), [USERS.key], USERS.scd2_id, tie_breakers=["loaded_at"]
    )


def scd2_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the SCD2 table produced by the append strategy and return it."""
    lake = new_lake(spark)
    extend_history_on_schedule(landing_rows(spark, data_dir), lake, Strategy.APPEND)
    return history_result(corrections.repair_history(lake), "copies_removed")


def scd2_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 versions that differ between three incremental runs and a full rebuild."""
    lake = new_lake(spark)
    landing_df = landing_rows(spark, data_dir)
    extend_history_on_schedule(landing_df, lake, Strategy.UPSERT)
    return corrections.history_drift(lake, landing_df)


def scd2_file_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back history loaded from landing files since deleted from storage and return the affected versions."""
    landing_df = landing_rows(spark, data_dir)
    deleted_files_df = deleted_files(OBJECT_EVENTS.load(spark, data_dir))
    affected_df = corrections.roll_back_files(
        lake_with_history(landing_df), landing_df, deleted_files_df, utc_now()
    )
    return history_result(affected_df, "action")


def scd2_add_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the plan tier and profile locale across all stored history and return the widened table."""
    landing_df = landing_rows(spark, data_dir)
    lake = lake_with_history(landing_df)
    new_attributes = [
        Attribute("plan_tier", "string"),
        Attribute("locale", "string", path=("profile", "locale")),
    ]
    corrections.backfill_attributes(lake, landing_df, new_attributes)
    return history_result(
        lake.scd2.read(), *(attribute.name for attribute in new_attributes)
    )


def deleted_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users deleted before ``GRACE_PERIOD_END`` from the entire lake and return the erasure receipts."""
    lake = new_lake(spark)
    landing_df = landing_rows(spark, data_dir)
    zone = Zone(lake.root / "landing-copy", USER_LANDING.schema)
    run_concurrently(
        spark,
        lambda: zone.deliver(
            landing_df.withColumns(date_parts(col("landed_at"))), USER_LANDING.name
        ),
        lambda: run_models(landing_df, lake, full_refresh=True),
    )
    erasure.erase_deleted(lake, zone, GRACE_PERIOD_END)
    return erasure.erasure_receipts(lake).read().drop("erased_at")
