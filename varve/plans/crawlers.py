"""Crawlers that infer a folder's schema and partitions from its files and maintain a catalog table over it."""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_distinct,
    length,
    lit,
    regexp_count,
    regexp_replace,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from varve.execution import checkpoint_to_shared_dir
from varve.functions.json_values import exact_type, is_integer, parse_strict_sql
from varve.operators.documents import profile_paths
from varve.operators.joins import lookup_join
from varve.operators.quality import require_schema
from varve.sources.catalog import (
    create_external_table,
    create_or_replace_view,
    identifier,
    register_partitions,
    quote_table_identifier,
)
from varve.sources.inputs import create_file_stream_reader
from varve.sources.literals import create_literal_df
from varve.sources.locations import Location
from varve.sources.tables import Table
from varve.sources.zones import FILE_LISTING_SCHEMA
from varve.streaming.runner import process_available_batches

# While a schema exceeds this many paths, its widest objects are collapsed into maps keyed by field name.
MAX_SCHEMA_PATHS = 10_000

_FILES_PER_BATCH = 10_000
_CRAWL_PROPERTY = "varve.crawl"
# Path segment matching any map value. It cannot collide with an escaped field name in a JSON Pointer.
_WILDCARD_MEMBER = "~*"

# The value kinds that each column type can represent, narrowest type first.
_SCALAR_TYPES = (
    ({"string"}, StringType()),
    ({"boolean"}, BooleanType()),
    ({"integer"}, LongType()),
    ({"integer", "long_integer"}, DecimalType(38, 0)),
    ({"integer", "float"}, DoubleType()),
)


def crawl_parquet(folder: Location, table: str, state: Location) -> None:
    """Create or update an external table from the Parquet files in ``key=value`` partition folders.

    Partition keys are strings. Columns found only in newer files are added and read as null from older ones;
    no file is rewritten. Only the footers of new files are read. Processed files are tracked in a checkpoint under
    ``state`` whose id is stored as a table property, so a dropped table is crawled again from scratch.

    Raises:
        SchemaMismatch: If a column's type in the files differs from its type in the table.
    """
    spark = folder.spark
    quoted_table = quote_table_identifier(table)
    first_file = next(folder.files(), None)
    if first_file is None:
        return
    partition_keys = [
        segment.partition("=")[0] for segment in first_file.split("/")[:-1]
    ]
    properties = (
        dict(spark.sql(f"SHOW TBLPROPERTIES {quoted_table}").collect())
        if spark.catalog.tableExists(quoted_table)
        else {}
    )
    crawl_id = properties.get(_CRAWL_PROPERTY, uuid.uuid4().hex)

    def update_catalog(files_df: DataFrame, _: str) -> None:
        paths = [row.path for row in files_df.collect()]
        inferred_schema = (
            spark.read.options(mergeSchema=True, recursiveFileLookup=True)
            .parquet(*paths)
            .schema
        )
        create_external_table(table, folder, inferred_schema, partition_keys)
        _add_columns(spark, table, inferred_schema)
        spark.sql(
            f"ALTER TABLE {quoted_table} SET TBLPROPERTIES ('{_CRAWL_PROPERTY}' = '{crawl_id}')"
        )
        if partition_keys:
            register_partitions(
                spark,
                table,
                (
                    "/".join(path.split("/")[-1 - len(partition_keys) : -1])
                    for path in paths
                ),
            )

    reader = (
        create_file_stream_reader(spark)
        .format("binaryFile")
        .schema(FILE_LISTING_SCHEMA)
        .option("maxFilesPerTrigger", _FILES_PER_BATCH)
    )
    process_available_batches(
        reader.load(folder.path).select("path"), update_catalog, state / crawl_id
    )
    spark.catalog.refreshTable(quoted_table)


def crawl_json(folder: Location, table: str, state: Location) -> StructType:
    """Create or update a catalog view with a nested schema inferred from the JSON lines under ``folder``.

    Each crawl reads only new files and merges their paths and types into the profile stored under ``state``.
    The schema therefore only widens: integers to doubles, and conflicting types to variant. Lines that are not
    JSON objects are skipped. If the top-level object is collapsed too, the view has one map column, ``members``.

    Returns:
        The view's schema. Until a non-empty object is seen, the schema is empty and no view is created.
    """
    spark = folder.spark
    profile_table = Table(state / "paths", ["path", "json_type"])

    def update_profile(lines_df: DataFrame, _: str) -> None:
        profile_table.insert_new(
            profile_paths(lines_df, "value", _infer_value_kind).select(
                *profile_table.key
            )
        )

    create_external_table(
        f"{table}_lines",
        folder,
        StructType().add("value", "string"),
        file_format="text",
    )
    process_available_batches(
        create_file_stream_reader(spark).text(folder.path),
        update_profile,
        state / "progress",
    )
    spark.catalog.refreshTable(quote_table_identifier(f"{table}_lines"))

    inferred_schema = (
        infer_nested_schema(_collapse_wide_objects(profile_table.read()).collect())
        if profile_table.exists()
        else StructType()
    )
    record_sql = f"try_cast({parse_strict_sql('value')} AS {_to_ddl(inferred_schema)})"
    if isinstance(inferred_schema, MapType):
        inferred_schema = StructType().add("members", inferred_schema)
        record_sql = f"nvl2({record_sql}, struct({record_sql}), NULL)"
    if inferred_schema.fields:
        create_or_replace_view(
            spark,
            table,
            _typed_lines_sql(f"{table}_lines", record_sql, inferred_schema),
        )
    return _resolve_case_collisions(inferred_schema)


def infer_nested_schema(profile: Iterable[tuple[str, str]]) -> StructType | MapType:
    """Infer a nested schema that covers every ``(path, kind)`` pair in a profile."""
    kinds_by_path = defaultdict(set, {"": {"object"}})
    child_segments = defaultdict(set)
    for path, kind in profile:
        parent, _, segment = path.rpartition("/")
        kinds_by_path[path].add(kind)
        child_segments[parent].add(segment)

    def infer_type(path: str) -> DataType:
        kinds = kinds_by_path[path] - {"null"}
        if kinds == {"array"}:
            return ArrayType(infer_type(f"{path}/*"))
        if kinds == {"object"} and _WILDCARD_MEMBER in child_segments[path]:
            return MapType(StringType(), infer_type(f"{path}/{_WILDCARD_MEMBER}"))
        if kinds == {"object"} and (child_segments[path] or not path):
            segment_by_name = {
                segment.replace("~1", "/").replace("~0", "~"): segment
                for segment in child_segments[path]
            }
            sorted_names = sorted(
                segment_by_name, key=lambda name: (name.lower(), name.swapcase())
            )
            return StructType(
                [
                    StructField(name, infer_type(f"{path}/{segment_by_name[name]}"))
                    for name in sorted_names
                ]
            )
        return next(
            (
                column_type
                for supported_kinds, column_type in _SCALAR_TYPES
                if kinds <= supported_kinds
            ),
            VariantType(),
        )

    return infer_type("")


def schema_changes(
    spark: SparkSession, old_schema: StructType, new_schema: StructType
) -> DataFrame:
    """Classify each leaf column of the new schema as ``added``, ``widened`` or ``unchanged``."""
    old_types = dict(leaf_columns(old_schema))
    rows = [
        (
            path,
            sql_type,
            old_types.get(path),
            {None: "added", sql_type: "unchanged"}.get(old_types.get(path), "widened"),
        )
        for path, sql_type in leaf_columns(new_schema)
    ]
    return create_literal_df(
        spark, rows, "path string, data_type string, earlier_type string, change string"
    )


def leaf_columns(data_type: DataType, path: str = "") -> Iterator[tuple[str, str]]:
    """Yield the path and SQL type of every leaf in a nested schema, such as ``("/tags/*", "string")``."""
    if isinstance(data_type, StructType):
        for field in data_type:
            segment = field.name.replace("~", "~0").replace("/", "~1")
            yield from leaf_columns(field.dataType, f"{path}/{segment}")
    elif isinstance(data_type, ArrayType):
        yield from leaf_columns(data_type.elementType, f"{path}/*")
    elif isinstance(data_type, MapType):
        yield from leaf_columns(data_type.valueType, f"{path}/{_WILDCARD_MEMBER}")
    else:
        yield path, data_type.simpleString()


def _infer_value_kind(value: Column) -> Column:
    return when(
        is_integer(value) & value.try_cast("bigint").isNull(), "long_integer"
    ).otherwise(exact_type(value))


def _add_columns(spark: SparkSession, table: str, inferred_schema: StructType) -> None:
    table_schema = spark.table(quote_table_identifier(table)).schema
    common_columns = [
        name for name in inferred_schema.names if name in table_schema.names
    ]
    require_schema(
        StructType([inferred_schema[c] for c in common_columns]),
        StructType([table_schema[c] for c in common_columns]),
        table,
    )
    new_columns = StructType(
        [field for field in inferred_schema if field.name not in common_columns]
    )
    if new_columns.fields:
        spark.sql(
            f"ALTER TABLE {quote_table_identifier(table)} ADD COLUMNS ({new_columns.toDDL()})"
        )


def _collapse_wide_objects(profile: DataFrame) -> DataFrame:
    """Collapse the widest objects into maps, outermost first, until the profile is small enough to collect."""
    path = col("path")
    parent = regexp_replace("path", r"/[^/]*\z", "").alias("parent")
    is_map = bool_or(path.endswith(f"/{_WILDCARD_MEMBER}")).alias("is_map")
    if profile.count() <= MAX_SCHEMA_PATHS:
        return profile
    while True:
        objects_df = (
            profile.groupBy(parent)
            .agg(count_distinct(path).alias("width"), is_map)
            .where("width > 1")
        )
        # Collapsing can leave named fields alongside a map wildcard; merge those into the map too.
        should_collapse = col("is_map")
        if profile.count() > MAX_SCHEMA_PATHS:
            should_collapse |= (
                2 * col("width") > objects_df.agg(F.max("width")).first()[0]
            )
        candidates_df = objects_df.where(should_collapse).select(
            "parent", regexp_count("parent", lit("/")).alias("level")
        )
        min_level = candidates_df.agg(F.min("level")).first()[0]
        if min_level is None:
            return profile
        ancestor_path, field_path = (
            substring_index(path, "/", depth)
            for depth in (min_level + 1, min_level + 2)
        )
        joined_df = lookup_join(
            profile.withColumn("parent", ancestor_path),
            candidates_df,
            ["parent"],
            "left",
        )
        wildcard_path = concat(
            "parent", lit(f"/{_WILDCARD_MEMBER}"), substr(path, length(field_path) + 1)
        )
        new_path = when(
            (col("level") == min_level) & (path != col("parent")), wildcard_path
        ).otherwise(path)
        profile = checkpoint_to_shared_dir(
            joined_df.select(new_path.alias("path"), "json_type").distinct()
        )


def _typed_lines_sql(lines_table: str, record_sql: str, schema: StructType) -> str:
    """Build SQL that extracts fields by exact name with ``record_sql``, then renames them with a positional cast."""
    return (
        f"SELECT record.* FROM (SELECT CAST({record_sql} AS {_to_ddl(_resolve_case_collisions(schema))}) AS record "
        f"FROM {quote_table_identifier(lines_table)}) WHERE record IS NOT NULL"
    )


def _resolve_case_collisions(data_type: DataType) -> DataType:
    """Add a numeric suffix to each field name that is empty or collides case-insensitively with an earlier one."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_resolve_case_collisions(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, _resolve_case_collisions(data_type.valueType))
    if not isinstance(data_type, StructType):
        return data_type
    resolved_schema, used_names = StructType(), {""}
    for field in data_type:
        candidates = chain(
            [field.name], (f"{field.name}_{suffix}" for suffix in count(2))
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        resolved_schema.add(name, _resolve_case_collisions(field.dataType))
    return resolved_schema


def _to_ddl(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return (
            "struct<"
            + ", ".join(
                f"{identifier(c.name)}: {_to_ddl(c.dataType)}" for c in data_type
            )
            + ">"
        )
    if isinstance(data_type, ArrayType):
        return f"array<{_to_ddl(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<string, {_to_ddl(data_type.valueType)}>"
    return data_type.simpleString()
