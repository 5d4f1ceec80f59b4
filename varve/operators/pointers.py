"""Resolve pointer chains to their terminal targets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from varve.execution import checkpoint_to_shared_dir
from varve.operators.joins import lookup_join


def resolve_pointer_chains(pointers_df: DataFrame) -> DataFrame:
    """Resolve each ``(node, target)`` row to the end of its chain: the first target that is not itself a node.

    Uses pointer doubling: each iteration replaces a node's target with its target's target, so a chain of length n
    takes about log2(n) iterations. The unresolved node closest to an end always resolves in the next iteration, so
    if an iteration resolves none, all remaining nodes lead into cycles.

    Returns:
        ``node``, ``end`` and ``hops``; the last two are null if the chain leads into a cycle.
    """
    initial_df = pointers_df.select(
        "node", "target", lit(1).cast("bigint").alias("hops"), lit(False).alias("ended")
    )
    unresolved_df = checkpoint_to_shared_dir(initial_df)
    resolved_df = unresolved_df.where("false")
    while True:
        next_hop_df = unresolved_df.unionByName(resolved_df).select(
            col("node").alias("target"),
            struct("target", "hops", "ended").alias("ahead"),
        )
        updated_df = checkpoint_to_shared_dir(
            lookup_join(unresolved_df, next_hop_df, ["target"], "left").select(
                "node",
                coalesce("ahead.target", "target").alias("target"),
                (col("hops") + coalesce("ahead.hops", lit(0))).alias("hops"),
                coalesce("ahead.ended", lit(True)).alias("ended"),
            )
        )
        resolved_df = resolved_df.unionByName(updated_df.where("ended"))
        unresolved_df = updated_df.where("not ended")
        resolved_count, total_count = updated_df.agg(
            count_if("ended"), count("*")
        ).first()
        if resolved_count in (0, total_count):
            break
    is_resolved = col("ended")
    return resolved_df.unionByName(unresolved_df).select(
        "node",
        when(is_resolved, col("target")).alias("end"),
        when(is_resolved, col("hops")).alias("hops"),
    )
