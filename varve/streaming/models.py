"""Streams that keep staging, the dimensions and the fact table current.

They track files rather than a high-water mark, so late-arriving rows are never dropped. Every merge keeps the
latest row, so the results do not depend on batch boundaries, batch order or replays.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from varve.execution import run_concurrently
from varve.functions.times import utc_now
from varve.plans.activity import append_facts
from varve.plans.dimensions import merge_scd1, merge_scd2
from varve.plans.feed import land_feed
from varve.plans.lake import Lake
from varve.plans.landing import with_file_lineage
from varve.plans.models import MODELS, StepListener, log_step
from varve.plans.staging import checked_landing, merge_staging
from varve.plans.wire_history import merge_record_batches
from varve.streaming.runner import start_stream

MERGE_FUNCTIONS: Mapping[str, Callable[[DataFrame, Lake, datetime], None]] = {
    "staging": merge_staging,
    "scd1": merge_scd1,
    "scd2": partial(merge_scd2, is_cached=True),
}


def merge_landing(
    landing: DataFrame,
    lake: Lake,
    models: Sequence[str] = MODELS,
    on_step: StepListener = log_step,
) -> None:
    """Cast a batch of landing rows once, quarantine the invalid rows and merge the valid rows into the models.

    ``on_step`` is called before the ``checks`` step and before each model.
    """
    loaded_at = utc_now()

    def merge_model(model: str, changes_df: DataFrame) -> None:
        on_step(model)
        MERGE_FUNCTIONS[model](changes_df, lake, loaded_at)

    on_step("checks")
    with checked_landing(landing, lake.entity) as validated:
        merge_tasks = (
            partial(merge_model, model, validated.changes) for model in models
        )
        run_concurrently(
            landing.sparkSession,
            partial(lake.quarantine.insert_new, validated.rejects),
            *merge_tasks
        )


def start_models(
    landing: DataFrame,
    lake: Lake,
    continuous: bool = False,
    models: Sequence[str] = MODELS,
) -> StreamingQuery:
    """Keep some or all of ``staging``, ``scd1`` and ``scd2`` current from a stream of landing rows."""
    checkpoint = lake.progress("-".join(models))
    return start_stream(
        landing,
        lambda batch_df, _: merge_landing(batch_df, lake, models),
        checkpoint,
        continuous,
    )


def start_models_from_feed(
    feed: DataFrame,
    lake: Lake,
    continuous: bool = False,
    on_step: StepListener = log_step,
) -> StreamingQuery:
    """Land each batch of change records, then merge the resulting files into staging and both dimensions."""
    lake = lake.landed_from_feed(feed)

    def land_and_merge(batch_df: DataFrame, batch_name: str) -> None:
        on_step("landing")
        landed = land_feed(batch_df, lake, batch_name)
        landing_df = lake.parquet_zone(*lake.entity.arrival).read(landed.files)
        merge_landing(with_file_lineage(landing_df), lake, on_step=on_step)

    return start_stream(
        feed, land_and_merge, lake.progress("models_from_feed"), continuous
    )


def start_source_history(
    record_batches_df: DataFrame, lake: Lake, continuous: bool = False
) -> StreamingQuery:
    """Maintain history and current state in source order, from record batches in the source's wire format."""
    checkpoint = lake.progress("source_history")
    return start_stream(
        record_batches_df,
        lambda batch_df, _: merge_record_batches(batch_df, lake),
        checkpoint,
        continuous,
    )


def start_facts(
    activity: DataFrame, lake: Lake, continuous: bool = False
) -> StreamingQuery:
    """Append each activity to the fact table once, with the stored dimension version valid at its event time."""
    return start_stream(
        activity,
        lambda batch_df, _: append_facts(batch_df, lake),
        lake.progress("facts"),
        continuous,
    )
