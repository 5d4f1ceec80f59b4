"""The activity fact table. Each row references the user version that was valid at event time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    when,
)

from varve.execution import cached
from varve.functions.times import OPEN_END_DATE, instant, week_start
from varve.operators.as_of import as_of_join
from varve.operators.joins import lookup_join
from varve.operators.slices import slice_hot_keys
from varve.plans.entity import DELETE, USERS, Entity
from varve.plans.lake import Lake
from varve.sources.tables import Table


def fact_table(lake: Lake) -> Table:
    """Return the fact table, which has one row per activity."""
    return lake.table(
        "curated", "activity", ["activity_id"], "occurred_at", key_fixes_time=True
    )


def build_activity_facts(
    activity: DataFrame, history: DataFrame, entity: Entity = USERS
) -> DataFrame:
    """Deduplicate activities and add the id and attributes of the dimension version valid at event time.

    ``match_status`` gives the reason when an activity has no matching version.
    """
    deduplicated = activity.select(
        "activity_id", entity.key, "occurred_at", "amount_cents"
    ).distinct()
    dimension_columns = [entity.scd2_id, *entity.attribute_names]
    order_by = ["occurred_at", "activity_id"]
    timeline = activity.select(entity.key, *order_by).union(
        history.select(entity.key, "valid_from", lit(None))
    )
    joined = as_of_join(
        deduplicated,
        history,
        slice_hot_keys(timeline, [entity.key], order_by),
        ["event_type", *dimension_columns],
    )
    status = (
        when(isnull(entity.key) | isnull("occurred_at"), "incomplete")
        .when(~col("has_history"), f"unknown_{entity.name}")
        .when(isnull("version"), "outside_history")
        .when(col("version.event_type") == DELETE, "deleted")
        .otherwise("matched")
    )
    return joined.select(
        *deduplicated.columns,
        status.alias("match_status"),
        *(f"version.{name}" for name in dimension_columns),
    )


def append_facts(activity: DataFrame, lake: Lake) -> None:
    """Insert activities not yet in the fact table, reading only the dimension versions that could match them."""
    key = lake.entity.key
    with cached(
        activity.groupBy(key).agg(F.min("occurred_at").alias("oldest"))
    ) as activity_keys:
        since = min(
            activity_keys.agg(F.min("oldest")).first()[0] or OPEN_END_DATE,
            OPEN_END_DATE,
        )
        candidate_versions = lookup_join(
            lake.scd2.read(since).drop("file_path"), activity_keys, [key], "inner"
        )
        with cached(
            candidate_versions.where("is_current or valid_to > oldest")
        ) as history:
            fact_table(lake).insert_new(
                build_activity_facts(activity, history, lake.entity)
            )


def rekey_facts(lake: Lake, loaded_since: datetime = datetime.min) -> DataFrame:
    """Update the dimension references of stored facts after late-arriving changes to the SCD2 table.

    A version loaded since ``loaded_since`` can only affect its user's facts that occurred at or after its
    ``valid_from`` or were marked as having an unknown user. Only these are rejoined, and only changed rows are
    upserted.

    Returns:
        The corrected facts, each with its previous values in the ``old`` struct.
    """
    entity, table = lake.entity, fact_table(lake)
    match_struct = struct("match_status", entity.scd2_id, *entity.attribute_names)
    original_facts = table.read().withColumn("old", match_struct)

    def get_changed_facts(new_facts: DataFrame, old_facts: DataFrame) -> DataFrame:
        return new_facts.join(
            old_facts.select("activity_id", "old"), "activity_id"
        ).where(~match_struct.eqNullSafe(col("old")))

    reloaded = lake.scd2.read().where(col("loaded_at") >= instant(loaded_since))
    with cached(
        reloaded.groupBy(entity.key).agg(F.min("valid_from").alias("oldest"))
    ) as changed_keys:
        history = lookup_join(
            lake.scd2.read().drop("file_path"), changed_keys, [entity.key], "inner"
        )
        is_affected = (col("occurred_at") >= col("oldest")) | (
            col("match_status") == f"unknown_{entity.name}"
        )
        with (
            cached(
                lookup_join(original_facts, changed_keys, [entity.key], "inner").where(
                    is_affected
                )
            ) as affected_facts,
            cached(history.where("is_current or valid_to > oldest")) as recent_history,
        ):
            table.upsert(
                get_changed_facts(
                    build_activity_facts(affected_facts, recent_history, entity),
                    affected_facts,
                ).drop("old")
            )
    return get_changed_facts(table.read(), original_facts)


def weekly_by_partner(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate weekly activity by both the partner at event time (``as_was``) and the SCD1 partner (``as_is``).

    Facts are pre-aggregated by user and week so that highly active users do not skew the dimension join.
    """
    per_user = (
        facts.where("occurred_at is not null")
        .groupBy(
            week_start(col("occurred_at")).alias("week_start"),
            "user_id",
            col("partner_id").alias("as_was"),
        )
        .agg(
            count("*").alias("activity_count"),
            coalesce(F.sum("amount_cents"), lit(0)).alias("amount_cents"),
        )
    )
    joined = per_user.join(
        users.select("user_id", col("partner_id").alias("as_is")), "user_id", "left"
    )
    id_columns = ["week_start", "user_id", "activity_count", "amount_cents"]
    return (
        joined.unpivot(id_columns, ["as_was", "as_is"], "basis", "partner_id")
        .groupBy("basis", "week_start", "partner_id")
        .agg(
            F.sum("activity_count").alias("activity_count"),
            count_distinct("user_id").alias("user_count"),
            F.sum("amount_cents").alias("amount_cents"),
        )
    )
