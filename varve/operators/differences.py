"""Table comparison and hash key collision detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, when

from varve.execution import checkpoint_to_shared_dir
from varve.functions.compare import differing_fields
from varve.functions.keys import hash_key
from varve.operators.joins import lookup_join


def compare_tables(
    actual_df: DataFrame,
    expected_df: DataFrame,
    key_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return one row per key on which the tables differ. ``key_cols`` must form a unique key.

    ``status`` is ``missing`` if the key is only in ``expected_df``, ``extra`` if it is only in ``actual_df``, and
    otherwise ``different``, in which case ``differing_columns`` lists the mismatched ``columns``.
    """
    joined_df = actual_df.select(*key_cols, struct(*columns).alias("actual")).join(
        expected_df.select(*key_cols, struct(*columns).alias("expected")),
        list(key_cols),
        "full",
    )
    left, right = col("actual"), col("expected")
    status = (
        when(left.isNull(), "missing")
        .when(right.isNull(), "extra")
        .otherwise("different")
    )
    differing_cols = when(
        status == "different", differing_fields(left, right, columns)
    ).otherwise(array())
    return joined_df.where(~left.eqNullSafe(right)).select(
        *key_cols, status.alias("status"), differing_cols.alias("differing_columns")
    )


def find_key_collisions(
    df: DataFrame, id_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return each id with its ``hash_key`` over ``columns`` and the number of ids that share that key.

    Rows with the same ``id_col`` value are assumed to be duplicates and are counted once.
    """
    hashed_df = checkpoint_to_shared_dir(
        df.select(id_col, hash_key(*columns).alias("hash_key")).distinct()
    )
    collisions_df = checkpoint_to_shared_dir(
        hashed_df.groupBy("hash_key").count().where("count > 1")
    )
    return lookup_join(hashed_df, collisions_df, ["hash_key"], "left").select(
        id_col, "hash_key", coalesce("count", lit(1)).alias("shared_by")
    )
