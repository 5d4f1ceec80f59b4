"""Small DataFrames built from driver-side values, such as a job's run results."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples. Unlike ``createDataFrame``, this starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .where("false")
    )
