"""Staging audits: duplicate ids, file lineage, dropped late rows and per-run load statistics."""

from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from varve.execution import checkpoint_to_shared_dir
from varve.functions.times import epoch_seconds, instant
from varve.operators.joins import lookup_join
from varve.operators.scd import latest_per_key
from varve.plans.entity import USERS, Entity
from varve.plans.staging import change_id, validate_rows, valid_changes
from varve.sources.literals import create_literal_df


def duplicate_ids(landing: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Return the staging ids shared by multiple valid rows. A ``variant_count`` of 1 means exact duplicates."""
    variant = struct("event_type", *entity.attribute_names)
    return (
        valid_changes(landing, entity)
        .groupBy(entity.key, "updated_at")
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_path").alias("file_count"),
            count_distinct(variant).alias("variant_count"),
            F.max(entity.arrival[0]).alias("kept_seq"),
        )
        .where("row_count > 1")
        .select(change_id(entity), "*")
    )


def file_lineage(landing: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Count the rejected, superseded, staged and current rows for each landing file."""
    changes = checkpoint_to_shared_dir(
        valid_changes(landing, entity).drop("event_type", *entity.attribute_names)
    )
    stages = {
        "landed": landing.select("file_path"),
        "valid": changes.select("file_path"),
        "staged": latest_per_key(
            changes, [entity.key, "updated_at"], entity.arrival
        ).select("file_path", "updated_at"),
        "current": latest_per_key(
            changes, [entity.key], ["updated_at", *entity.arrival]
        ).select("file_path"),
    }
    tagged, *others = (
        df.withColumn("stage", lit(stage)) for stage, df in stages.items()
    )
    for df in others:
        tagged = tagged.unionByName(df, allowMissingColumns=True)
    landed, valid, staged, current = (
        count_if(col("stage") == stage) for stage in stages
    )
    return tagged.groupBy("file_path").agg(
        landed.alias("landed_rows"),
        (landed - valid).alias("rejected_rows"),
        (valid - staged).alias("superseded_rows"),
        staged.alias("staged_rows"),
        current.alias("current_rows"),
        F.min("updated_at").alias("min_updated_at"),
        F.max("updated_at").alias("max_updated_at"),
    )


def dropped_as_late(
    landing: DataFrame, cutoffs: Sequence[datetime], entity: Entity = USERS
) -> DataFrame:
    """Return the valid rows that incremental runs drop because their timestamp is at or before the high-water mark.

    Each run reads the rows that landed before its cutoff, and a final run reads all rows. A row ``is_lost`` unless
    an earlier run loaded another row with the same id.
    """
    change_key = [entity.key, "updated_at"]
    classified, _ = _rows_by_run(landing, cutoffs, entity)
    is_late = col("fate") == "late"
    late_ids = (
        classified.where("fate != 'invalid'")
        .groupBy(*change_key)
        .agg(bool_or(is_late).alias("any_late"), bool_and(is_late).alias("is_lost"))
        .where("any_late")
    )
    seconds_behind = epoch_seconds(col("mark")) - epoch_seconds(col("updated_at"))
    return lookup_join(
        classified.where(is_late),
        checkpoint_to_shared_dir(late_ids),
        change_key,
        "inner",
    ).select(
        *entity.arrival,
        *change_key,
        "run_no",
        "mark",
        seconds_behind.alias("seconds_behind"),
        "is_lost",
    )


def run_log(
    landing: DataFrame, cutoffs: Sequence[datetime], entity: Entity = USERS
) -> DataFrame:
    """Summarize each incremental run: its high-water marks, new row counts by outcome, and changed key counts."""
    classified, watermarks = _rows_by_run(landing, cutoffs, entity)
    runs = create_literal_df(
        landing.sparkSession,
        [
            (run_no, watermarks[run_no - 1], watermarks[run_no])
            for run_no in range(1, len(watermarks))
        ],
        "run_no int, mark_before timestamp_ntz, mark_after timestamp_ntz",
    )
    outcome_counts = classified.groupBy("run_no").agg(
        count("*").alias("new_rows"),
        *(
            count_if(col("fate") == outcome).alias(f"{outcome}_rows")
            for outcome in ("invalid", "late", "taken")
        ),
    )
    # The collected list is bounded: each key has at most one entry per run.
    runs_per_key = (
        classified.where("fate = 'taken'")
        .groupBy(entity.key, "run_no")
        .agg(count_distinct("updated_at").alias("loaded_rows"))
        .groupBy(entity.key)
        .agg(
            F.min("run_no").alias("first_run"),
            collect_list(struct("run_no", "loaded_rows")).alias("runs"),
        )
    )
    changed_col = f"changed_{entity.name}s"
    new_col = f"new_{entity.name}s"
    load_counts = (
        runs_per_key.select("first_run", inline("runs"))
        .groupBy("run_no")
        .agg(
            F.sum("loaded_rows").alias("loaded_rows"),
            count("*").alias(changed_col),
            count_if(col("run_no") == col("first_run")).alias(new_col),
        )
    )
    superseded = (col("taken_rows") - col("loaded_rows")).alias("superseded_rows")
    return (
        runs.join(outcome_counts, "run_no", "left")
        .join(load_counts, "run_no", "left")
        .fillna(0)
        .select(
            *runs.columns,
            "new_rows",
            "invalid_rows",
            "late_rows",
            superseded,
            "loaded_rows",
            changed_col,
            new_col,
        )
    )


def _rows_by_run(
    landing: DataFrame, cutoffs: Sequence[datetime], entity: Entity
) -> tuple[DataFrame, list[datetime | None]]:
    """Label each row with the first ``run_no`` to read it, that run's high-water ``mark`` and its outcome (``fate``).

    Also returns the high-water mark before the first run and after each run. A run's latest valid row is either
    loaded or late, so the high-water mark is the running maximum of the valid timestamps.
    """
    run_no = sum(
        ((col("landed_at") >= instant(cutoff)).cast("int") for cutoff in cutoffs),
        lit(1),
    )
    updated_at = when(isnull("failed_column"), col("updated_at"))
    columns = [
        *entity.arrival,
        entity.key,
        updated_at.alias("updated_at"),
        run_no.alias("run_no"),
    ]
    df = checkpoint_to_shared_dir(validate_rows(landing, entity).select(columns))
    max_time_by_run = dict(df.groupBy("run_no").agg(F.max("updated_at")).collect())
    max_times = (max_time_by_run.get(run) for run in range(len(cutoffs) + 2))
    watermarks = list(
        accumulate(max_times, lambda *times: max(filter(None, times), default=None))
    )

    outcome = when(isnull("updated_at"), "invalid").when(
        col("updated_at") <= col("mark"), "late"
    )
    with_watermark = df.withColumn(
        "mark", element_at(array(*map(instant, watermarks)), col("run_no"))
    )
    return with_watermark.withColumn("fate", outcome.otherwise("taken")), watermarks
