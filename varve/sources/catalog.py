"""Spark catalog helpers for namespaces, external tables, partitions and views."""

from collections.abc import Iterable, Sequence
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from varve.sources.locations import Location

PARTITIONS_PER_STATEMENT = 500


def identifier(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_table_identifier(table: str) -> str:
    """Quote each part of ``namespace.table`` as a SQL identifier."""
    return ".".join(identifier(part) for part in table.split("."))


def text_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_in_predicate(expression: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate over string values, or ``false`` if there are none."""
    literals = ", ".join(map(text_literal, sorted(values)))
    return f"({expression} IN ({literals}))" if literals else "false"


def create_external_table(
    table: str,
    folder: Location,
    schema: StructType,
    partition_keys: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Create an external table at ``folder`` and its namespace if they do not exist. Partition keys are strings."""
    spark = folder.spark
    table_location = folder.absolute()
    namespace = table.rpartition(".")[0]
    if spark.catalog.tableExists(quote_table_identifier(table)):
        return
    if namespace:
        namespace_location = text_literal(table_location.parent.path)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_table_identifier(namespace)} LOCATION {namespace_location}"
        )
    folder.make_folder()
    partition_ddl = ", ".join(f"{identifier(key)} string" for key in partition_keys)
    partitioning = (
        f"PARTITIONED BY ({partition_ddl})"
        if partition_ddl
        else "OPTIONS (recursiveFileLookup true)"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table_identifier(table)} ({schema.toNullable().toDDL()}) USING {file_format} "
        f"{partitioning} LOCATION {text_literal(table_location.path)}"
    )


def create_or_replace_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or replace a view defined by ``query``."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_table_identifier(view)} AS {query}")


def register_partitions(
    spark: SparkSession, table: str, partition_paths: Iterable[str]
) -> None:
    """Add a partition for each relative path, such as ``year=2025/month=01``. Existing partitions are skipped."""
    quoted_table = quote_table_identifier(table)
    existing_partitions = {
        row.partition for row in spark.sql(f"SHOW PARTITIONS {quoted_table}").collect()
    }
    for batch in batched(
        sorted(set(partition_paths) - existing_partitions), PARTITIONS_PER_STATEMENT
    ):
        spark.sql(
            f"ALTER TABLE {quoted_table} ADD IF NOT EXISTS {' '.join(map(_build_partition_spec, batch))}"
        )


def _build_partition_spec(folder: str) -> str:
    key_value_pairs = (segment.split("=", 1) for segment in folder.split("/"))
    assignments = ", ".join(
        f"{identifier(key)} = {text_literal(unquote(value))}"
        for key, value in key_value_pairs
    )
    return f"PARTITION ({assignments})"
