"""History reports: point-in-time snapshots, attribute changes and membership durations.

``history_df`` is the SCD Type 2 dimension. Functions that take ``changes_df`` also accept staging rows.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    sequence,
    size,
    struct,
    when,
)

from varve.functions.compare import differing_fields
from varve.functions.times import epoch_seconds, instant
from varve.operators.scd import INTERVAL_COLUMNS, validity_columns, versions_as_of
from varve.operators.sequences import collapse_runs, with_previous
from varve.operators.slices import slice_hot_keys
from varve.plans.dimensions import is_live, version_id
from varve.plans.entity import DELETE, USERS, Entity
from varve.plans.staging import validate_rows


def live_at(
    history_df: DataFrame, timestamps: Sequence[datetime], entity: Entity = USERS
) -> DataFrame:
    """Return the live items and their attributes as of each timestamp."""
    live_df = versions_as_of(history_df, timestamps).where(is_live())
    return live_df.select(
        "as_of", entity.key, entity.scd2_id, *entity.attribute_names, "valid_from"
    )


def net_changes(
    history_df: DataFrame,
    start_time: datetime,
    end_time: datetime,
    entity: Entity = USERS,
) -> DataFrame:
    """Return the items added, removed or changed between two timestamps, ignoring changes reverted in between."""

    def get_state_as_of(timestamp: datetime) -> Column:
        return F.max(
            when(col("as_of") == instant(timestamp), struct(*entity.attribute_names))
        )

    states_by_key = live_at(history_df, [start_time, end_time], entity).groupBy(
        entity.key
    )
    before, after = col("before"), col("after")
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = when(
        change_kind == "changed",
        differing_fields(before, after, entity.attribute_names),
    )
    return (
        states_by_key.agg(
            get_state_as_of(start_time).alias("before"),
            get_state_as_of(end_time).alias("after"),
        )
        .where(~before.eqNullSafe(after))
        .select(
            entity.key,
            change_kind.alias("change_kind"),
            changed_columns.otherwise(array()).alias("changed_columns"),
            *(
                coalesce(after, before)[name].alias(name)
                for name in entity.attribute_names
            ),
        )
    )


def find_restatements(
    landing_df: DataFrame, closing: datetime, entity: Entity = USERS
) -> DataFrame:
    """Return the items whose state just before ``closing`` has since been restated by late-arriving rows."""
    state_columns = ["event_type", *entity.attribute_names]
    sort_key = struct("updated_at", *entity.arrival)
    row = struct("updated_at", *state_columns)
    on_time_sort_key = when(col("landed_at") < instant(closing), sort_key)
    closed_period_df = landing_df.where(
        col("processing_timestamp") < closing.isoformat(" ")
    )
    return (
        validate_rows(closed_period_df, entity)
        .where("failed_column is null")
        .groupBy(entity.key)
        .agg(
            max_by(row, on_time_sort_key).alias("then"),
            max_by(row, sort_key).alias("now"),
        )
        .where(size(differing_fields(col("then"), col("now"), state_columns)) > 0)
        .select(
            entity.key,
            *(
                col(side)[name].alias(f"{side}_{name}")
                for side in ("then", "now")
                for name in ("updated_at", *state_columns)
            ),
        )
    )


def compact_history(changes_df: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Compact the history so that a new version starts only when an attribute or the deleted flag changes."""
    state = struct((~is_live()).alias("is_deleted"), *entity.attribute_names)
    runs_df = collapse_runs(changes_df, [entity.key], "updated_at", state)
    return runs_df.withColumns(
        validity_columns(col("started_at"), col("next.started_at"))
    ).select(
        version_id(entity).alias(entity.scd2_id),
        entity.key,
        "state.*",
        *INTERVAL_COLUMNS,
        "last_seen_at",
        "row_count",
    )


def attribute_changes(changes_df: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Return one row per attribute changed between consecutive live versions, with old and new values as strings."""
    lag_columns = ["event_type", *entity.attribute_names]
    lagged_df = with_previous(
        changes_df,
        slice_hot_keys(changes_df, [entity.key], ["updated_at"], lag_columns),
        lag_columns,
    )
    comparisons = [
        struct(
            lit(name).alias("attribute"),
            col("previous")[name].cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in entity.attribute_names
    ]
    return (
        lagged_df.where(is_live() & (col("previous.event_type") != DELETE))
        .select(
            entity.key,
            col("updated_at").alias("changed_at"),
            inline(array(*comparisons)),
        )
        .where("not old_value <=> new_value")
    )


def attribute_periods(
    changes_df: DataFrame, attribute: str, entity: Entity = USERS
) -> DataFrame:
    """Return each contiguous period a live item held one ``attribute`` value, with its duration and end reason."""
    state = struct(is_live().alias("is_live"), col(attribute).alias("value"))
    runs_df = collapse_runs(changes_df, [entity.key], "updated_at", state)
    ended_at = col("next.started_at")
    next_state = col("next.state")
    end_reason = (
        when(ended_at.isNull(), "open")
        .when(~next_state["is_live"], "deleted")
        .when(next_state["value"].isNull(), "cleared")
        .otherwise("moved")
    )
    return runs_df.where("state.is_live and state.value is not null").select(
        entity.key,
        "started_at",
        col("state.value").alias(attribute),
        ended_at.alias("ended_at"),
        (epoch_seconds(ended_at) - epoch_seconds(col("started_at"))).alias(
            "duration_seconds"
        ),
        col("row_count").alias("version_count"),
        end_reason.alias("end_reason"),
        when(next_state["is_live"], next_state["value"]).alias(f"next_{attribute}"),
    )


def membership_by_day(
    history_df: DataFrame,
    group_columns: Sequence[str],
    first: date,
    last: date,
    entity: Entity = USERS,
) -> DataFrame:
    """Return end-of-day member counts and the number of joiners and leavers, by day and ``group_columns``.

    Each version adds 1 to its group on its start date and subtracts 1 on its end date. Summing these deltas per
    item and day cancels changes reverted on the same day, and a running sum gives the member count. This avoids
    exploding each version into one row per day.
    """
    day = col("day")
    opening_date = first - timedelta(days=1)
    deltas = [
        struct(col(boundary).cast("date").alias("day"), lit(delta).alias("step"))
        for boundary, delta in (("valid_from", 1), ("valid_to", -1))
    ]
    # Roll up all earlier deltas into an opening balance on the day before the first date.
    net_deltas_df = (
        history_df.where(is_live())
        .select(entity.key, *group_columns, inline(array(*deltas)))
        .where(day <= last)
        .groupBy(
            entity.key, *group_columns, greatest(day, lit(opening_date)).alias("day")
        )
        .agg(F.sum("step").alias("net"))
    )
    turnover_df = (
        net_deltas_df.where("net != 0")
        .groupBy(*group_columns, day)
        .agg(
            count_if(col("net") > 0).alias("joined"),
            count_if(col("net") < 0).alias("left"),
        )
    )
    group_window = Window.partitionBy(*group_columns).orderBy(day)
    period_end = coalesce(date_sub(lead(day).over(group_window), 1), lit(last))
    member_count = F.sum(col("joined") - col("left")).over(group_window)
    running_totals_df = turnover_df.withColumns(
        {"member_count": member_count, "until": period_end}
    )
    is_change_date = (col("snapshot_date") == day).cast("int")
    return (
        running_totals_df.withColumn(
            "snapshot_date", explode(sequence(day, col("until")))
        )
        .select(
            "snapshot_date",
            *group_columns,
            "member_count",
            (col("joined") * is_change_date).alias("joined_count"),
            (col("left") * is_change_date).alias("left_count"),
        )
        .where(
            (col("snapshot_date") >= first)
            & (col("member_count") + col("left_count") > 0)
        )
    )
