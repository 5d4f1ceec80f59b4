"""Queries on the formats of the two source systems: batch write requests and settings documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varve.execution import repartition_small_scan
from varve.functions.json_values import member_count
from varve.operators.documents import profile_paths
from varve.plans import settings, write_requests
from varve.plans.entity import USERS
from varve.plans.sample_data import USER_IDS, sample_requests, sample_users
from varve.queries.common import current_users
from varve.sources.inputs import PUT_REQUESTS, SETTING_DOCS
from varve.sources.locations import allocate_workspace


def put_requests_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all batch write requests into one row per entry."""
    entries = write_requests.unpack_requests(
        repartition_small_scan(PUT_REQUESTS.load(spark, data_dir)).drop("submitted_at")
    )
    return entries.drop("unreadable").withColumn(
        "attribute_count", member_count(col(USERS.payload))
    )


def sample_put_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one full request of random users per request in the initial load, and return the users."""
    user_count = (
        write_requests.ITEMS_PER_REQUEST * PUT_REQUESTS.load(spark, data_dir).count()
    )
    users = sample_users(
        spark, user_count, user_ids=(USER_IDS[0], USER_IDS[0] + 4 * user_count - 1)
    )
    write_requests.write_bodies(sample_requests(users), allocate_workspace(spark))
    return users


def dimension_to_put_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export non-deleted users as batch write requests, and read their attributes back."""
    items = write_requests.live_items(current_users(spark, data_dir))
    requests = write_requests.pack_items(items, table=USERS.name, key=USERS.key)
    return write_requests.read_string_attributes(
        write_requests.write_bodies(requests, allocate_workspace(spark))
    )


def settings_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole document collection to gzip CSV, and read it back."""
    return settings.export_documents(
        SETTING_DOCS.load(spark, data_dir), allocate_workspace(spark)
    )


def settings_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents' main fields as typed gzip CSV columns, and read them back."""
    return settings.export_fields(
        SETTING_DOCS.load(spark, data_dir), allocate_workspace(spark)
    )


def settings_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types in the settings documents."""
    return profile_paths(
        repartition_small_scan(SETTING_DOCS.load(spark, data_dir)), "doc"
    )


def settings_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's current state with their latest settings."""
    return settings.users_with_settings(
        current_users(spark, data_dir), SETTING_DOCS.load(spark, data_dir)
    )
