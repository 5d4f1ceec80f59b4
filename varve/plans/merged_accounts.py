"""Resolve account merge chains so that merged accounts can share the surviving account's key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from varve.execution import checkpoint_to_shared_dir
from varve.operators.joins import lookup_join
from varve.operators.pointers import resolve_pointer_chains
from varve.operators.scd import latest_per_key
from varve.plans.entity import USERS, Attribute, Entity
from varve.plans.staging import valid_changes


def resolve_merge_roots(
    landing_df: DataFrame, pointer_column: str = "merged_into", entity: Entity = USERS
) -> DataFrame:
    """Resolve the root ID of each item whose latest change references another ID in ``pointer_column``.

    The ``outcome`` is ``resolved`` if the chain ends at a known item, ``dangling`` if it ends at an unknown ID, and
    ``cycle`` if it never terminates.
    """
    order_columns = ["updated_at", *entity.arrival]
    changes_df = valid_changes(
        landing_df, entity.also_tracking(Attribute(pointer_column, "string"))
    )
    latest_df = latest_per_key(
        changes_df.select(entity.key, pointer_column, *order_columns),
        [entity.key],
        order_columns,
    )
    accounts_df = checkpoint_to_shared_dir(
        latest_df.select(
            col(entity.key).alias("node"), col(pointer_column).alias("target")
        )
    )

    chains_df = resolve_pointer_chains(accounts_df.where("target is not null"))
    roots_df = accounts_df.where("target is null").select(
        col("node").alias("end"), lit(True).alias("is_known")
    )
    outcome = (
        when(isnull("end"), "cycle")
        .when(col("is_known"), "resolved")
        .otherwise("dangling")
    )
    return lookup_join(chains_df, roots_df, ["end"], "left").select(
        col("node").alias(entity.key),
        outcome.alias("outcome"),
        col("end").alias("root_id"),
        "hops",
    )
