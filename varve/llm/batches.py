"""Pass rows from Spark to Python workers in size-bounded blocks and return the results through Arrow."""

import ctypes
import sys
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varve.execution import add_package_to_worker_path
from varve.sources.locations import Location, get_shared_folder

BLOCK_BYTES = 3 * 1024**2

Columns = Mapping[str, Any]

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# The JVM makes several off-heap allocations per batch, rounded up to a power of two, and retains much of that memory.
_ARROW_BATCH_BYTES = 3 * 2**19
_MEMORY_RELEASE_INTERVAL_SECONDS = 2
# Overhead added to each text's size, so that the row count of a block is also bounded.
_BYTES_PER_ROW = 2048


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on Python workers and set a small Arrow batch size unless one is configured."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    add_package_to_worker_path(spark)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def block_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of consecutive texts that start in the same ``BLOCK_BYTES`` range. A text is never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    block_ids = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
    block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return map(slice, block_starts, [*block_starts[1:], len(texts)])


def per_text(
    text: Column | str,
    func: Callable[..., Columns],
    schema_ddl: str,
    *extra_columns: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF, returning a struct matching ``schema_ddl`` for each text.

    ``func`` receives a block of texts and the matching rows of ``extra_columns``, and returns one column per field.
    """
    schema = arrow_schema(schema_ddl)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[block] for column in columns))
            for block in block_slices(columns[0])
        )
        structs = [
            to_record_batch(result, schema).to_struct_array() for result in results
        ]
        _release_unused_memory()
        return pa.chunked_array(structs, pa.struct(schema)).combine_chunks()

    prepare_workers(SparkSession.active())
    return arrow_udf(process_batch, StructType.fromDDL(schema_ddl))(
        sanitize_text(text), *extra_columns
    )


def map_partition_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition's batches through ``func``, which yields any number of field-to-column mappings."""
    schema = arrow_schema(schema_ddl)
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (to_record_batch(columns, schema) for columns in func(batches)),
        schema_ddl,
    )


def apply_per_group(
    df: DataFrame,
    keys: Iterable[str],
    func: Callable[[pa.Table], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must ensure that group sizes are bounded."""
    schema = arrow_schema(schema_ddl)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(to_record_batch(func(group), schema))

    prepare_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(process_group, schema_ddl)


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into blocks based on the size of its ``text`` column."""
    for batch in batches:
        yield from (batch[block] for block in block_slices(batch["text"]))
        _release_unused_memory()


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """The Arrow form of a Spark schema such as ``id bigint, name string``."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from named lists, NumPy arrays or Arrow arrays."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def materialize_to_parquet(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Materialize ``df`` as a new Parquet table under ``folder`` or the shared folder, so it survives executor loss."""
    spark = df.sparkSession
    location = (folder or get_shared_folder(spark)) / f"varve_{uuid.uuid4().hex[:16]}"
    df.write.parquet(location.path)
    return spark.read.schema(df.schema).parquet(location.path)


def _release_unused_memory() -> None:
    """Release unused memory: workers are reused, and the Arrow and glibc allocators would each retain their peak usage.

    Reallocating the memory causes page faults, so releases are throttled.
    """
    _release_memory_once_per_period(
        time.monotonic() // _MEMORY_RELEASE_INTERVAL_SECONDS
    )


@lru_cache(maxsize=1)
def _release_memory_once_per_period(period: float) -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
