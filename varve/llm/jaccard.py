"""Near-duplicate detection using an exact n-gram Jaccard self-join and connected components.

A link is a pair of shingle sets that meets the similarity threshold. Links are found with the R-trees in
``count_tree``. A single tree over the corpus would not fit in one task, and in high dimensions its upper bounding
boxes overlap too much to prune. Spark therefore first distributes the sets into cells without losing any link:

1. Documents with identical sets form an equivalence class, represented by its minimum id.
2. A set with too many shingles unique to its class cannot have links and is filtered out.
3. Prefix filtering: linked sets share a shingle in their prefixes, which hold their rarest shingles. A shingle's
   anchor is the minimum id among the sets with it in their prefix. Each set is assigned to the cells of its anchors,
   except those where it would add no new candidate pairs.
4. Each cell is split into tiles of bounded size, and a task joins the trees of two tiles. It returns a spanning
   forest and counts, never the pairs themselves.

Every step is materialized in the shared folder, so losing an executor only reruns its in-flight tasks.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from varve.execution import get_shuffle_partitions
from varve.llm.batches import Columns, apply_per_group, materialize_to_parquet
from varve.llm.components import connected_components
from varve.llm.count_tree import (
    Pairs,
    candidate_pairs,
    intersection_sizes,
    meets_jaccard_threshold,
)
from varve.llm.ragged import RaggedArray
from varve.llm.shingles import shingle_summary, shingles
from varve.operators.joins import lookup_join
from varve.sources.locations import Location, get_shared_folder

# Shingles above this document frequency are ordered by frequency; rarer ones are ordered by hash.
_COMMON_SHINGLE_DOC_FREQ = 16
# Step 2 samples this multiple of the fraction of shingles a linked set may lack. The rate does not affect the links.
_SAMPLING_MARGIN = 1.5
_MIN_TILE_SIZE = 96


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard self-join.

    Documents are linked if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` / 100.
    ``tile_sets`` and ``tile_shingles`` bound the mean tile size and do not affect the results.
    """

    width: int = 5
    percent: int = 80
    tile_sets: int = 1024
    tile_shingles: int = 2**20

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def may_lack(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a linked set."""
        return floor(size.cast("bigint") * (100 - self.percent) / 100)


def near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its component.

    Texts that are null or have no words have no links. Rows with the same id are deduplicated by keeping the
    lexicographically greatest text, and rows with a null id are ignored.

    With ``count_links``, ``n_links`` is the number of other documents each is linked to, including exact duplicates.
    This verifies every link, so the cost is quadratic in the size of a group of distinct near duplicates, spread
    across tasks. Otherwise, sets already known to be connected are not compared, and the cost is roughly linear.
    """
    with get_shared_folder(docs.sparkSession).scratch_folder() as scratch:
        texts = _deduplicate_by_id(
            docs.select(col("doc_id").cast("bigint"), "text").dropna(subset="doc_id"),
            scratch,
        )
        summary = shingle_summary("text", config.width).alias("set")
        summaries = materialize_to_parquet(
            texts.select("doc_id", summary).select("doc_id", "set.*"), scratch
        )
        by_digest = summaries.where(col("size") > 0).groupBy("digest", "size")
        classes = materialize_to_parquet(
            by_digest.agg(F.min("doc_id").alias("node"), count("*").alias("copies")),
            scratch,
        )

        candidates = materialize_to_parquet(
            _find_candidate_classes(texts, classes, config), scratch
        )
        candidate_texts = lookup_join(
            texts.withColumnRenamed("doc_id", "node"), candidates, ["node"], "inner"
        )
        sets = materialize_to_parquet(
            candidate_texts.select(
                "node", "copies", shingles("text", config.width).alias("shingles")
            ),
            scratch,
        )
        members = _prune_redundant_members(
            _assign_anchor_cells(sets, config, scratch), config, scratch
        )
        find_links = _find_all_links if count_links else _find_spanning_links
        links = find_links(
            members, sets, _resize_tiles_for_parallelism(config, members), scratch
        )

        result = lookup_join(
            summaries, classes.where(col("copies") > 1).drop("size"), ["digest"], "left"
        )
        result = result.withColumn("node", coalesce("node", "doc_id"))
        result = lookup_join(
            result, _components_from_links(links, scratch), ["node"], "left"
        )
        columns = [
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component", "node").alias("component_id"),
        ]
        if count_links:
            neighbor_counts = materialize_to_parquet(
                links.groupBy("node").agg(F.sum("partners").alias("partners")), scratch
            )
            result = lookup_join(result, neighbor_counts, ["node"], "left")
            columns.append(
                (coalesce("copies", lit(1)) - 1 + coalesce("partners", lit(0))).alias(
                    "n_links"
                )
            )
        return materialize_to_parquet(result.select(*columns))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the minimum-id row of each near-duplicate group and all rows with a null id. Columns are unchanged."""
    docs = _deduplicate_by_id(docs, get_shared_folder(docs.sparkSession))
    duplicates = near_duplicates(docs, config).where(
        col("doc_id") != col("component_id")
    )
    rows = docs.select("doc_id", struct("*").alias("doc"))
    return lookup_join(
        rows, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    ).select("doc.*")


def _deduplicate_by_id(docs: DataFrame, folder: Location) -> DataFrame:
    """Keep the row with the greatest text for each non-null id, shuffling only the rows with duplicate ids."""
    duplicate_ids = (
        docs.dropna(subset="doc_id")
        .groupBy("doc_id")
        .count()
        .where(col("count") > 1)
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    rows = docs.select("doc_id", struct("*").alias("doc"))
    duplicate_ids = materialize_to_parquet(duplicate_ids, folder)
    max_text_doc = max_by("doc", coalesce("doc.text", lit(""))).alias("doc")
    deduplicated = (
        lookup_join(rows, duplicate_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(max_text_doc)
    )
    return (
        lookup_join(rows, duplicate_ids, ["doc_id"], "left_anti")
        .union(deduplicated)
        .select("doc.*")
    )


def _find_candidate_classes(
    texts: DataFrame, classes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``copies`` for the equivalence classes that may have links.

    A shingle is unique to a class if its minimum document id is the class representative and its document frequency
    equals the class size. Counting a sample of the shingles across all documents finds enough unique ones to rule out
    most classes.
    """
    sample_fraction = min(_SAMPLING_MARGIN * (100 - config.percent) / 100, 1)
    sampled = texts.select(
        "doc_id", shingles("text", config.width, sample_fraction).alias("shingles")
    )
    shingle_stats = (
        sampled.select("doc_id", explode_outer("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("node"), count("shingle").alias("copies"))
    )
    unique_counts = shingle_stats.groupBy("node", "copies").agg(count("*").alias("own"))
    class_stats = classes.join(unique_counts, ["node", "copies"], "left")
    return class_stats.where(
        coalesce("own", lit(0)) <= config.may_lack(col("size"))
    ).select("node", "copies")


def _assign_anchor_cells(
    sets: DataFrame, config: SimilarityConfig, scratch: Location
) -> DataFrame:
    """Return one row per ``node`` and ``cell``, with the set's ``size`` and its ``cells`` up to and including it."""
    postings = sets.select("node", explode("shingles").alias("shingle"))
    common_shingles = materialize_to_parquet(
        postings.groupBy("shingle")
        .count()
        .where(col("count") > _COMMON_SHINGLE_DOC_FREQ),
        scratch,
    )
    by_frequency = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    common_by_node = (
        lookup_join(postings, common_shingles, ["shingle"], "inner")
        .groupBy("node")
        .agg(by_frequency.alias("common"))
    )

    suffix = coalesce("common", array())
    size = F.size("shingles")
    prefix = F.slice(
        concat(array_except("shingles", suffix), suffix),
        1,
        (config.may_lack(size) + 1).cast("int"),
    )
    with_prefix = sets.join(common_by_node, "node", "left").select(
        "node", size.alias("size"), prefix.alias("prefix")
    )
    prefixes = materialize_to_parquet(with_prefix, scratch).select(
        "node", "size", explode("prefix").alias("shingle")
    )

    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("node").alias("cell"), count("*").alias("holders")
    )
    anchors = materialize_to_parquet(
        shingle_stats.where(col("holders") > 1).drop("holders"), scratch
    )
    anchors_by_node = lookup_join(prefixes, anchors, ["shingle"], "inner").groupBy(
        "node", "size"
    )
    cells = materialize_to_parquet(
        anchors_by_node.agg(sort_array(collect_set("cell")).alias("cells")), scratch
    )
    members = cells.select("*", posexplode("cells").alias("place", "cell"))
    return members.select(
        "node", "size", "cell", F.slice("cells", 1, col("place") + 1).alias("cells")
    )


def _prune_redundant_members(
    members: DataFrame, config: SimilarityConfig, scratch: Location
) -> DataFrame:
    """Remove a set from a later cell if all similarly sized members of that cell share its first cell.

    Those pairs are already compared in the first cell. Sizes are bucketed into bands wide enough that linked sets are
    at most one band apart.
    """
    first_cell = col("cells")[0]
    band = floor(log(101 / config.percent, "size"))
    adjacent_bands = members.select(
        "cell",
        first_cell.alias("first"),
        explode(sequence(band - 1, band + 1)).alias("band"),
    )
    mixed_bands = (
        adjacent_bands.groupBy("cell", "band")
        .agg((F.min("first") < F.max("first")).alias("mixed"))
        .where("mixed")
    )
    flagged = lookup_join(
        members.withColumn("band", band),
        materialize_to_parquet(mixed_bands, scratch),
        ["cell", "band"],
        "left",
    )
    return materialize_to_parquet(
        flagged.where((first_cell == col("cell")) | col("mixed")).select(
            members.columns
        ),
        scratch,
    )


def _resize_tiles_for_parallelism(
    config: SimilarityConfig, members: DataFrame
) -> SimilarityConfig:
    """Return a config with smaller tiles if the candidate pairs would otherwise occupy only a few tasks."""
    num_pairs = (
        members.groupBy("cell").count().agg(F.sum(F.pow("count", 2) / 2)).first()[0]
        or 0
    )
    target_tile_size = round(
        math.sqrt(num_pairs / (2 * get_shuffle_partitions(members)))
    )
    return replace(
        config, tile_sets=min(config.tile_sets, max(target_tile_size, _MIN_TILE_SIZE))
    )


def _find_all_links(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig, scratch: Location
) -> DataFrame:
    tiled = _assign_tiles(members, config, scratch).withColumn("leading", col("tiles"))
    return materialize_to_parquet(
        _join_tiles(tiled, sets, config, each_pair_once=True), scratch
    )


def _find_spanning_links(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig, scratch: Location
) -> DataFrame:
    """Return a subset of the links that preserves the connected components.

    The first pass joins every tile with its cell's first tile, which connects most of a large group. The second joins
    the members outside the cell's largest component with all members, so only pairs within that component are skipped.
    """
    tiled = _assign_tiles(members, config, scratch)
    links = materialize_to_parquet(
        _join_tiles(
            tiled.withColumn("leading", lit(1)), sets, config, each_pair_once=False
        ),
        scratch,
    )
    multi_tile_members = tiled.where(col("tiles") > 1).drop("tile", "tiles")
    if multi_tile_members.isEmpty():
        return links

    initial_components = _components_from_links(links, scratch)
    with_component = lookup_join(
        multi_tile_members, initial_components, ["node"], "left"
    )
    with_component = materialize_to_parquet(
        with_component.withColumn("component", coalesce("component", "node")), scratch
    )
    component_loads = with_component.groupBy("cell", "component").agg(
        _estimate_tile_count(config).alias("load")
    )
    layouts = component_loads.groupBy("cell").agg(
        max_by("component", "load").alias("largest"),
        ceil(F.sum("load") - F.max("load")).alias("leading"),
        ceil(F.max("load")).alias("trailing"),
    )
    leading = col("leading")
    trailing = col("trailing")
    tile = when(
        col("component") == col("largest"), leading + _tile_id(trailing)
    ).otherwise(_tile_id(leading))
    unresolved_members = lookup_join(
        with_component,
        materialize_to_parquet(layouts.where(leading > 0), scratch),
        ["cell"],
        "inner",
    )
    retiled = unresolved_members.withColumns(
        {"tile": tile, "tiles": leading + trailing}
    )
    additional_links = materialize_to_parquet(
        _join_tiles(retiled, sets, config, each_pair_once=False), scratch
    )
    return additional_links.select("node", "least").union(initial_components)


def _estimate_tile_count(config: SimilarityConfig) -> Column:
    """Return an aggregate expression for the number of tiles a group of members fills."""
    tile_fraction = greatest(
        col("size") / config.tile_shingles, lit(1 / config.tile_sets)
    )
    return F.sum(least(tile_fraction, lit(1)))


def _tile_id(num_tiles: Column) -> Column:
    return pmod(xxhash64("node"), num_tiles)


def _assign_tiles(
    members: DataFrame, config: SimilarityConfig, scratch: Location
) -> DataFrame:
    """Add each member's ``tile`` and the number of ``tiles`` in its cell."""
    multi_tile_cells = (
        members.groupBy("cell")
        .agg(ceil(_estimate_tile_count(config)).alias("tiles"))
        .where(col("tiles") > 1)
    )
    num_tiles = coalesce("tiles", lit(1))
    with_tile_count = lookup_join(
        members, materialize_to_parquet(multi_tile_cells, scratch), ["cell"], "left"
    )
    return with_tile_count.withColumns(
        {"tiles": num_tiles, "tile": _tile_id(num_tiles)}
    )


def _join_tiles(
    tiled: DataFrame, sets: DataFrame, config: SimilarityConfig, each_pair_once: bool
) -> DataFrame:
    """Join each of a cell's ``leading`` tiles with itself and with all later tiles.

    Returns one row per tile pair and linked ``node``. Within that tile pair, ``least`` is the minimum node in its
    component and ``partners`` is the number of documents its neighbors represent. With ``each_pair_once``, a pair of
    sets is counted only in the first cell they share.
    """

    def join_tile_pair(tile_pair: pa.Table) -> Columns:
        tile_pair = tile_pair.sort_by("node")
        nodes, copies, tile_ids = (
            tile_pair[name].to_numpy() for name in ("node", "copies", "tile")
        )
        first, second = _find_similar_pairs(
            tile_pair, tile_ids, config.percent, each_pair_once
        )
        neighbor_counts = np.bincount(
            np.append(first, second), copies[np.append(second, first)], len(nodes)
        ).astype(np.int64)
        is_linked = neighbor_counts > 0
        component_ids = nodes[_local_component_ids(len(nodes), first, second)]
        return {
            "node": nodes[is_linked],
            "least": component_ids[is_linked],
            "partners": neighbor_counts[is_linked],
        }

    tile, leading = col("tile"), col("leading")
    other_tiles = sequence(
        lit(0), when(tile < leading, col("tiles")).otherwise(leading) - 1
    )
    tile_pairs = tiled.join(sets, "node").withColumn("other", explode(other_tiles))
    tile_pairs = tile_pairs.select(
        "cell",
        least("tile", "other").alias("first_tile"),
        greatest("tile", "other").alias("second_tile"),
        *("tile", "node", "copies", "cells", "shingles"),
    )
    schema = "node bigint, least bigint, partners bigint"
    return apply_per_group(
        tile_pairs, ["cell", "first_tile", "second_tile"], join_tile_pair, schema
    )


def _find_similar_pairs(
    tile_pair: pa.Table, tile_ids: np.ndarray, percent: int, each_pair_once: bool
) -> Pairs:
    sets = RaggedArray.of(tile_pair["shingles"])
    left, right = (
        np.flatnonzero(tile_ids == tile_pair[side][0].as_py())
        for side in ("first_tile", "second_tile")
    )
    if not (left.size and right.size):
        return left[:0], right[:0]
    if np.array_equal(left, right):
        first, second = candidate_pairs(sets, None, percent)
    else:
        first, second = candidate_pairs(sets.take(left), sets.take(right), percent)
        first, second = left[first], right[second]
    if each_pair_once:
        is_first_shared_cell = (
            intersection_sizes(RaggedArray.of(tile_pair["cells"]), first, second) == 1
        )
        first = first[is_first_shared_cell]
        second = second[is_first_shared_cell]
    is_linked = meets_jaccard_threshold(
        intersection_sizes(sets, first, second),
        sets.sizes[first] + sets.sizes[second],
        percent,
    )
    return first[is_linked], second[is_linked]


def _local_component_ids(
    num_rows: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Label each row with the minimum row index in its connected component, given the edges ``(first, second)``."""
    labels = np.arange(num_rows)
    while (unmerged := labels[first] != labels[second]).any():
        first = labels[first[unmerged]]
        second = labels[second[unmerged]]
        np.minimum.at(labels, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def _components_from_links(links: DataFrame, scratch: Location) -> DataFrame:
    edges = (
        links.where(col("node") != col("least"))
        .select("node", "least")
        .toDF("high", "low")
    )
    return connected_components(edges, scratch)
