"""As-of (point-in-time) join of facts to SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    last,
    sequence,
    struct,
    when,
)

from varve.operators.slices import Slices


def as_of_join(
    facts_df: DataFrame, history_df: DataFrame, slices: Slices, columns: Sequence[str]
) -> DataFrame:
    """Join each fact to the version of its key that was valid at the fact's timestamp.

    Joining on the key and filtering on the interval would pair each fact with every version of its key.
    Instead, facts and versions are unioned into one timeline per key, and the latest version is forward-filled.
    This takes one shuffle and one sort, regardless of the number of rows per key. A version is replicated to every
    slice its interval spans; since versions do not overlap, this adds at most one copy per slice boundary.

    Args:
        facts_df: The rows to look up versions for.
        history_df: Non-overlapping versions, with one current version per key.
        slices: Slices keyed by the join keys and ordered by the facts' time and id columns.
            Fact ids must be non-null; a version sorts at its ``valid_from`` with a null id.
        columns: The version columns to attach.

    Returns:
        The facts with ``version``, a struct of those columns or null, and ``has_history``, which indicates whether
        the fact's key has any version at all.
    """
    time_col, fact_id_col = slices.order
    version = struct("valid_to", "is_current", *columns)
    versions_df = history_df.select(
        *slices.keys, col("valid_from").alias(time_col), version.alias("_version")
    )
    timeline_df = facts_df.unionByName(versions_df, allowMissingColumns=True)

    # Replicate the current version to all slices of its key so that has_history is correct in each of them.
    start_slice = slices.opened_by_cuts()
    end_slice = slices.opened_by_cuts("_version.valid_to", fact_id_col)
    target_slices = (
        when(isnull("_version"), array(start_slice))
        .when(col("_version.is_current"), slices.all_of_key())
        .otherwise(sequence(start_slice, end_slice))
    )
    slice_window = Window.partitionBy(*slices.keys, "_slice").orderBy(
        time_col, fact_id_col
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_df = timeline_df.withColumn("_slice", explode(target_slices)).withColumns(
        {
            "_latest": last("_version", ignorenulls=True).over(running_window),
            "has_history": count("_version").over(full_window) > 0,
        }
    )
    valid_version = when(col(time_col) < col("_latest.valid_to"), col("_latest"))
    return filled_df.where("_version is null").select(
        *facts_df.columns, valid_version.alias("version"), "has_history"
    )
