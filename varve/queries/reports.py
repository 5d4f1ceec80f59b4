"""Reporting queries on the user dimensions: snapshots, change history, facts and deletion risk."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varve.functions.times import instant, utc_now
from varve.plans import activity, deletion_risk, history_reports
from varve.plans.dimensions import merge_scd2
from varve.plans.entity import USERS
from varve.plans.merged_accounts import resolve_merge_roots
from varve.plans.staging import staged_changes, valid_changes
from varve.queries.common import (
    RUN_CUTOFFS,
    lake_with_history,
    landing_rows,
    new_lake,
    user_history,
)
from varve.sources.inputs import USER_ACTIVITY
from varve.sources.locations import allocate_workspace


def users_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of the users that existed on three past dates."""
    as_of_times = [
        datetime(*day, 23, 59, 59)
        for day in ((2024, 12, 31), (2025, 1, 19), (2025, 1, 31))
    ]
    return history_reports.live_at(user_history(spark, data_dir), as_of_times)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes to the user base during January 2025."""
    return history_reports.net_changes(
        user_history(spark, data_dir), datetime(2025, 1, 1), datetime(2025, 2, 1)
    )


def snapshot_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose end-of-day state on 19 January 2025 was restated by late-arriving data."""
    return history_reports.find_restatements(
        landing_rows(spark, data_dir), closing=datetime(2025, 1, 20)
    )


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a tracked attribute, with its old and new values."""
    return history_reports.attribute_changes(
        staged_changes(landing_rows(spark, data_dir))
    )


def program_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's continuous program membership periods."""
    return history_reports.attribute_periods(
        staged_changes(landing_rows(spark, data_dir)), "program_id"
    )


def daily_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily member, joiner and leaver counts by partner and program over eight weeks."""
    history_df = user_history(spark, data_dir)
    group_columns = ["partner_id", "program_id"]
    return history_reports.membership_by_day(
        history_df, group_columns, first=date(2024, 12, 9), last=date(2025, 2, 2)
    )


def activity_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, joining each activity to the user version valid at its event time."""
    lake = lake_with_history(landing_rows(spark, data_dir))
    fact_table = activity.fact_table(lake)
    fact_table.replace(
        activity.build_activity_facts(
            USER_ACTIVITY.load(spark, data_dir), lake.scd2.read()
        )
    )
    return fact_table.read()


def activity_fact_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts against week-old history, update the history, then rekey and return the corrected facts."""
    lake = new_lake(spark)
    landing_df = landing_rows(spark, data_dir)
    landed_before_cutoff = col("landed_at") < instant(RUN_CUTOFFS[-1])
    merge_scd2(valid_changes(landing_df.where(landed_before_cutoff)), lake, utc_now())
    activity.fact_table(lake).replace(
        activity.build_activity_facts(
            USER_ACTIVITY.load(spark, data_dir), lake.scd2.read()
        )
    )

    caught_up_at = utc_now()
    merge_scd2(
        valid_changes(landing_df.where(~landed_before_cutoff)), lake, caught_up_at
    )
    return activity.rekey_facts(lake, caught_up_at).select(
        *("activity_id", "user_id", "occurred_at", "amount_cents"),
        col("old.match_status").alias("old_match_status"),
        col("old.user_scd2_id").alias("old_scd2_id"),
        *("match_status", "user_scd2_id", *USERS.attribute_names),
    )


def activity_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly activity by the user's partner at event time (as-was) and current partner (as-is)."""
    history_df = lake_with_history(landing_rows(spark, data_dir)).scd2.read()
    facts_df = activity.build_activity_facts(
        USER_ACTIVITY.load(spark, data_dir), history_df
    )
    return activity.weekly_by_partner(facts_df, history_df.where("is_current"))


def merged_account_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merged user to its surviving root account."""
    return resolve_merge_roots(landing_rows(spark, data_dir))


def deletion_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a deletion risk model as of 6 January 2025 and score the users that exist two weeks later.

    The model is saved with a report comparing its ROC AUC to the baseline's.
    """
    model_dir = allocate_workspace(spark) / "deletion-risk"
    result = deletion_risk.backtest(
        user_history(spark, data_dir),
        datetime(2025, 1, 6),
        datetime(2025, 1, 20),
        model_dir,
    )
    return result.scores.select("user_id", "risk", "was_deleted")
