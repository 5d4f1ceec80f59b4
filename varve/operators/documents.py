"""Parse, flatten and profile schemaless JSON documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    map_keys,
    sort_array,
    struct,
    transform,
    when,
)

from varve.execution import with_column_once
from varve.functions.json_values import (
    depth_upper_bound,
    elements,
    exact_type,
    json_type,
    object_to_map,
    parse_object,
    json_pointer,
    flatten_subtree,
)


def parse_json_objects(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` into a ``document`` column, dropping rows where it is not a JSON object."""
    return with_column_once(df, "document", parse_object(col(json_col))).where(
        "document is not null"
    )


def explode_leaves(df: DataFrame, json_col: str) -> DataFrame:
    """Explode each JSON object into one row per leaf, dropping ``json_col``.

    Adds the leaf's JSON Pointer as ``path``, its ``kind``, and its value: strings and integers as
    ``text_value``, other numbers as ``float_value``. Empty objects and arrays also count as leaves.
    """
    other_cols = [name for name in df.columns if name != json_col]
    value, kind = col("value"), col("kind")
    child_count = coalesce(
        array_size(map_keys(object_to_map(value))), array_size(elements(value)), lit(0)
    )
    leaves_df = (
        _explode_top_level_members(df, json_col)
        .select(*other_cols, inline(_branch_nodes(number_positions=True)))
        .where(child_count == 0)
    )
    return leaves_df.withColumn("kind", exact_type(value)).select(
        *other_cols,
        "path",
        when(kind.isin("object", "array"), concat(lit("empty_"), kind))
        .otherwise(kind)
        .alias("kind"),
        when(kind.isin("string", "integer", "boolean"), value.try_cast("string")).alias(
            "text_value"
        ),
        when(kind == "float", value.try_cast("double")).alias("float_value"),
    )


def profile_paths(
    df: DataFrame, json_col: str, type_fn: Callable[[Column], Column] = json_type
) -> DataFrame:
    """Count values and the documents containing them for every path and type, at any depth.

    Array indices are written as ``*``. Repeated paths in a document are detected within a single row, so the only
    shuffle carries one pre-aggregated row per path and type from each task.
    """
    typed_nodes = transform(
        _branch_nodes(number_positions=False),
        lambda node: struct(
            node["path"].alias("path"), type_fn(node["value"]).alias("json_type")
        ),
    )
    nodes = col("nodes")
    flagged_nodes = transform(
        nodes,
        lambda node, i: node.withField("first", ~node.eqNullSafe(get(nodes, i - 1))),
    )
    return (
        _explode_top_level_members(df.select(json_col), json_col)
        .select(sort_array(typed_nodes).alias("nodes"))
        .select(inline(flagged_nodes))
        .groupBy("path", "json_type")
        .agg(count("*").alias("value_count"), count_if("first").alias("doc_count"))
    )


def _explode_top_level_members(df: DataFrame, json_col: str) -> DataFrame:
    """Explode each JSON object into one row per top-level member."""
    documents_df = parse_json_objects(df, json_col).withColumn(
        "_depth", depth_upper_bound(col(json_col))
    )
    return documents_df.select(
        "*", explode(object_to_map(col("document"))).alias("_name", "_branch")
    )


def _branch_nodes(*, number_positions: bool) -> Column:
    path = json_pointer(lit(""), col("_name"))
    return flatten_subtree(
        path, col("_branch"), col("_depth"), number_positions=number_positions
    )
