"""Queries that build, test and audit the staging change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varve.functions.times import utc_now
from varve.operators.differences import find_key_collisions
from varve.operators.quality import run_column_tests
from varve.plans import staging, staging_audits
from varve.plans.corrections import replay_quarantine
from varve.plans.entity import USERS
from varve.queries.common import (
    RUN_CUTOFFS,
    STAGING_COLUMNS,
    landing_rows,
    new_lake,
    run_on_schedule,
)
from varve.sources.inputs import USER_ACTIVITY, USER_LANDING


def staging_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table from all landing rows and validate it."""
    lake = new_lake(spark)
    staging.refresh_staging(landing_rows(spark, data_dir), lake, utc_now())
    staging.validate_staging(lake)
    return lake.staging.read().select(STAGING_COLUMNS)


def staging_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table in three watermark-based runs; ``run_no`` identifies the run that loaded each row."""
    lake = new_lake(spark)
    landing_df = landing_rows(spark, data_dir)
    run_no = run_on_schedule(
        landing_df, lambda run: staging.extend_staging(run.new, lake, run.loaded_at)
    )
    return lake.staging.read().select(*STAGING_COLUMNS, run_no)


def staging_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table in three runs, each overwriting the daily partitions that have new rows."""
    lake = new_lake(spark)
    landing_df = landing_rows(spark, data_dir)
    run_no = run_on_schedule(
        landing_df,
        lambda run: staging.overwrite_touched_days(
            run.visible, run.new, lake, run.loaded_at
        ),
    )
    return (
        staging.daily_staging(lake)
        .read()
        .select(*STAGING_COLUMNS, col("change_date").cast("date"), run_no)
    )


def staging_column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging contract's column tests on all landing rows, without rejecting or deduplicating any."""
    unvalidated_df = staging.unvalidated_rows(
        USER_LANDING.load(spark, data_dir), USERS, utc_now()
    )
    return run_column_tests(unvalidated_df, USERS.staging_contract)


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landing rows that fail type validation and return them with the failing column."""
    lake = new_lake(spark)
    staging.quarantine_rejects(landing_rows(spark, data_dir), lake)
    return lake.quarantine.read().drop("landed_at")


def staging_rejects_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh staging, replay quarantined rows with lenient parsing, and return each row's outcome."""
    lake = new_lake(spark)
    landing_df = landing_rows(spark, data_dir)
    staging.refresh_staging(landing_df, lake, utc_now())
    return replay_quarantine(lake, landing_df, utc_now())


def staging_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging IDs shared by multiple landing rows."""
    return staging_audits.duplicate_ids(landing_rows(spark, data_dir))


def landing_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts at each pipeline stage for every landing file."""
    return staging_audits.file_lineage(landing_rows(spark, data_dir))


def late_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving landing rows that the scheduled watermark-based runs silently drop."""
    return staging_audits.dropped_as_late(landing_rows(spark, data_dir), RUN_CUTOFFS)


def incremental_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high watermarks and counts for each scheduled incremental run."""
    return staging_audits.run_log(landing_rows(spark, data_dir), RUN_CUTOFFS)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each activity's values into a surrogate key and count the activities that share it."""
    hash_columns = ["user_id", "occurred_at", "activity_type", "amount_cents"]
    return find_key_collisions(
        USER_ACTIVITY.load(spark, data_dir), "activity_id", hash_columns
    )
