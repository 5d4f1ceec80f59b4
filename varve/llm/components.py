"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from varve.llm.batches import materialize_to_parquet
from varve.operators.joins import lookup_join
from varve.sources.locations import Location


def connected_components(edges_df: DataFrame, scratch_dir: Location) -> DataFrame:
    """Return ``(node, component)`` for edges ``(high, low)`` with ``high > low``. A component's ID is its minimum node.

    That node and isolated nodes are omitted. Each step uses an aggregation with a map-side combine
    and a join that salts hot keys, so no task receives all neighbours of a hot node. Steps are checkpointed in
    ``scratch_dir`` and never increase the edge count.
    """
    high = col("high")
    low = col("low")
    min_neighbour = col("least")
    for join_key in cycle(["low", "high"]):
        edges_df = materialize_to_parquet(
            edges_df.select("high", "low").distinct(), scratch_dir
        )
        endpoints_df = edges_df.select(high.alias("node"), low).union(
            edges_df.select(low, lit(None))
        )
        nodes_df = materialize_to_parquet(
            endpoints_df.groupBy("node")
            .agg(F.min(low).alias("least"), count("*").alias("degree"))
            .where(min_neighbour.isNotNull()),
            scratch_dir,
        )
        # Converged once every node with a smaller neighbour has degree 1: each component is a star around its minimum.
        if nodes_df.where(col("degree") > 1).isEmpty():
            return nodes_df.select("node", min_neighbour.alias("component"))
        joined_df = lookup_join(
            edges_df,
            nodes_df.select(col("node").alias(join_key), min_neighbour),
            [join_key],
            "left",
        )
        if join_key == "low":
            edges_df = joined_df.select(high, coalesce(min_neighbour, low).alias("low"))
        else:
            edges_df = joined_df.select(
                when(low == min_neighbour, high).otherwise(low).alias("high"),
                min_neighbour.alias("low"),
            )
