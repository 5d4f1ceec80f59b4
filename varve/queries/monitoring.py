"""Monitoring queries for the landing zone."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from varve.plans import monitoring
from varve.queries.common import landing_rows
from varve.sources.inputs import USER_LANDING


def approx_changed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of changed users: daily, trailing week and cumulative."""
    return monitoring.changed_keys_by_day(USER_LANDING.load(spark, data_dir))


def approx_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily percentiles of the lag between processing and landing."""
    return monitoring.landing_lag_by_day(USER_LANDING.load(spark, data_dir))


def approx_hot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users that account for at least 1% of a week's changes."""
    return monitoring.hot_keys_by_week(USER_LANDING.load(spark, data_dir), share=0.01)


def approx_attribute_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate cardinality of each string attribute in the payload."""
    return monitoring.attribute_cardinality(landing_rows(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload attributes and types observed each week."""
    return monitoring.payload_drift(landing_rows(spark, data_dir))


def landing_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score two weeks of hourly landing volume against a baseline of the preceding six weeks."""
    return monitoring.volume_anomalies(
        USER_LANDING.load(spark, data_dir),
        learn_from=datetime(2024, 12, 9),
        score_from=datetime(2025, 1, 20),
        score_until=datetime(2025, 2, 3),
    )
