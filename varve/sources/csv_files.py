"""Read and write gzip-compressed CSV (RFC 4180) with lossless round trips.

Null is written as an empty field and the empty string as ``""``. Spark's defaults would trim whitespace, escape with
backslashes, convert CRLF to LF and read the empty string as null; the options here override each of those. Every
file starts with a header line so that readers cannot mistake the first value's first character for a byte order mark.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from varve.sources.locations import Location

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, export_dir: Location) -> None:
    """Write ``df`` as gzip-compressed CSV, overwriting the export directory."""
    df.write.mode("overwrite").options(compression="gzip", **_CSV_OPTIONS).csv(
        export_dir.path
    )


def read_csv(export_dir: Location, schema: StructType) -> DataFrame:
    """Read the CSV files in an export directory."""
    # The reader substitutes this marker for empty fields and parses it as null, so it must not match any real value.
    null_marker = uuid.uuid4().hex
    reader = export_dir.spark.read.schema(schema).options(
        multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.csv(export_dir.path, nullValue=null_marker)
