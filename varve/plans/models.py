"""Run the models in dependency order: staging, its data quality tests, then both dimensions."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, lit

from varve.execution import run_concurrently
from varve.functions.times import utc_now
from varve.plans.dimensions import (
    Strategy,
    extend_scd1,
    extend_scd2,
    is_live,
    refresh_scd1,
    refresh_scd2,
)
from varve.plans.entity import USERS, Entity
from varve.plans.feed import LandingResult, land_feed
from varve.plans.lake import Lake
from varve.plans.landing import Landing
from varve.plans.staging import validate_staging, extend_staging, refresh_staging
from varve.sources.catalog import (
    create_external_table,
    register_partitions,
    quote_table_identifier,
)
from varve.sources.inputs import create_file_stream_reader
from varve.sources.tables import Table
from varve.streaming.runner import process_available_batches

log = logging.getLogger(__name__)

MODELS = ("staging", "scd1", "scd2")

StepListener = Callable[[str], None]


def log_step(step: str) -> None:
    """Log the start of a job step. This is the default ``StepListener``."""
    log.info("starting %s", step)


def run_models(
    landing: DataFrame | Landing,
    lake: Lake,
    *,
    models: Collection[str] = MODELS,
    full_refresh: bool = False,
    strict: bool = False,
    strategy: Strategy = Strategy.UPSERT,
    loaded_at: datetime | None = None,
    on_step: StepListener = log_step,
) -> None:
    """Update staging and both dimensions from the landing rows.

    Each table commits independently and tracks its own high-water mark, so an interrupted run is safe to retry.
    The dimensions are not updated if staging violates its contract or fails a column test.

    Args:
        landing: A landing directory or a DataFrame. For a directory, an incremental run reads exactly the files
            not yet fully processed. A DataFrame must include all new rows, or every row for a full refresh.
        lake: The target lake. Missing tables are created.
        models: The tables to build; the others are used as is.
        full_refresh: Rebuild the tables, which also picks up late-arriving rows.
        strict: Fail on an invalid landing row instead of quarantining it.
        strategy: How an incremental run writes SCD Type 2 versions.
        loaded_at: The load timestamp for every row written. Defaults to the current time.
        on_step: Called before ``staging``, ``tests``, ``scd1`` and ``scd2``. The last two run concurrently.
    """
    loaded_at = loaded_at or utc_now()
    lake = (
        replace(lake, entity=landing.entity) if isinstance(landing, Landing) else lake
    )

    def build_staging(df: DataFrame) -> None:
        if full_refresh:
            refresh_staging(
                landing.read() if isinstance(landing, Landing) else df,
                lake,
                loaded_at,
                strict,
            )
        else:
            extend_staging(df, lake, loaded_at, strict)

    def build_scd1() -> None:
        on_step("scd1")
        if full_refresh:
            refresh_scd1(
                lake.staging.read(),
                lake,
                loaded_at,
                week_count=len(lake.staging.weeks()),
            )
        else:
            extend_scd1(lake, loaded_at)

    def build_scd2() -> None:
        on_step("scd2")
        if full_refresh:
            refresh_scd2(
                lake.staging.read(),
                lake,
                loaded_at,
                week_count=len(lake.staging.weeks()),
            )
        else:
            extend_scd2(lake, loaded_at, strategy)

    if "staging" in models:
        on_step("staging")
        if isinstance(landing, Landing):
            _stage_new_files(landing, lake, build_staging, full_refresh)
        else:
            build_staging(landing)
    on_step("tests")
    validate_staging(lake)
    builders = {"scd1": build_scd1, "scd2": build_scd2}
    run_concurrently(
        lake.spark, *(builders[model] for model in set(models) - {"staging"})
    )


def run_from_feed(
    feed_df: DataFrame,
    lake: Lake,
    delivery: str,
    *,
    full_refresh: bool = False,
    loaded_at: datetime | None = None,
) -> LandingResult:
    """Run the full pipeline: land the records, register their partitions, and run the models on the Parquet zone.

    An incremental run also picks up files from any earlier delivery that was interrupted before staging.
    """
    lake = lake.landed_from_feed(feed_df)
    result = land_feed(feed_df, lake, delivery)
    zone = lake.parquet_zone(*lake.entity.arrival)
    catalog = lake.spark.catalog
    table = quote_table_identifier(lake.landing_table)
    if catalog.tableExists(table) and not full_refresh:
        register_partitions(
            lake.spark,
            lake.landing_table,
            (pattern.rpartition("/")[0] for pattern in result.files),
        )
        catalog.refreshTable(table)
    else:
        create_external_table(
            lake.landing_table, zone.location, zone.schema, zone.partition_keys
        )
        catalog.recoverPartitions(table)
    landing = Landing(zone.location, lake.entity, table=lake.landing_table)
    run_models(landing, lake, full_refresh=full_refresh, loaded_at=loaded_at)
    return result


def model_rows(lake: Lake) -> DataFrame:
    """Union the three tables, labelled by ``model``. Each gets a null row so that empty tables still appear."""

    def read_with_model_name(table: Table) -> DataFrame:
        df = table.read().select(lake.entity.change_columns)
        placeholder_df = lake.spark.range(1, numPartitions=1).drop("id")
        return df.unionByName(placeholder_df, allowMissingColumns=True).withColumn(
            "model", lit(table.location.name)
        )

    return reduce(
        DataFrame.union, map(read_with_model_name, (lake.staging, lake.scd1, lake.scd2))
    )


def model_summary(
    df: DataFrame, entity: Entity = USERS, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Return the row, distinct key and delete counts and the high-water mark for each group of ``model_rows``."""
    return df.groupBy(*by).agg(
        count(entity.key).alias("row_count"),
        count_distinct(entity.key).alias(f"{entity.name}_count"),
        count_if(~is_live()).alias("delete_count"),
        F.max("updated_at").alias("max_updated_at"),
    )


def _stage_new_files(
    landing: Landing, lake: Lake, stage_batch: Callable[[DataFrame], None], force: bool
) -> None:
    """Stage the files not yet committed in Spark's checkpoint. They are committed only after ``stage_batch`` returns."""
    if not landing.location.is_folder():
        stage_batch(landing.read())
        return
    batches = process_available_batches(
        landing.read(create_file_stream_reader(lake.spark)),
        lambda df, _: stage_batch(df),
        lake.progress("staged_files"),
    )
    if not batches and (force or not lake.staging.exists()):
        stage_batch(landing.read())
