"""Read a Parquet landing zone from any producer as input to the models."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros, xxhash64
from pyspark.sql.streaming import DataStreamReader

from varve.functions.times import to_utc_ntz
from varve.plans.entity import LINE_IDS, RECORD_IDS, WIRE_IDS, Entity
from varve.sources.catalog import quote_table_identifier
from varve.sources.locations import Location

_FILE_ORDER_COLUMNS = ("file_time", "file_hash", "file_row")


@dataclass(frozen=True)
class Landing:
    """A source of envelopes, backed by a Parquet file or by all files under a directory.

    Attributes:
        location: The file or directory.
        entity: The entity stored at this location. Its ``arrival`` columns define the row order.
        has_lineage: Whether the rows include ``file_path`` and ``landed_at``. If not, both come from file metadata.
        table: The catalog table for the directory, if any. Batch reads use it when set.
    """

    location: Location
    entity: Entity
    has_lineage: bool = False
    table: str | None = None

    def read(self, stream_reader: DataStreamReader | None = None) -> DataFrame:
        """Read the current rows as a batch, or stream the directory if ``stream_reader`` is given."""
        if self.table and stream_reader is None:
            return with_file_lineage(
                self.location.spark.table(quote_table_identifier(self.table))
            )
        reader = (stream_reader or self.location.spark.read).option(
            "recursiveFileLookup", True
        )
        if self.has_lineage:
            return reader.schema(self.entity.landing_ddl).parquet(self.location.path)
        id_columns = (
            () if self.entity.arrival == _FILE_ORDER_COLUMNS else self.entity.arrival
        )
        df = with_file_lineage(
            reader.schema(self.entity.envelope_ddl(id_columns)).parquet(
                self.location.path
            )
        )
        metadata = col("_metadata")
        file_order = (
            unix_micros(metadata["file_modification_time"]),
            xxhash64(metadata["file_path"]),
            metadata["row_index"],
        )
        return (
            df
            if id_columns
            else df.withColumns(dict(zip(_FILE_ORDER_COLUMNS, file_order, strict=True)))
        )


def with_file_lineage(zone_df: DataFrame) -> DataFrame:
    """Add ``file_path`` and ``landed_at`` to rows read directly from a zone or its catalog table."""
    landed_at = to_utc_ntz(col("_metadata.file_modification_time"))
    return zone_df.select("*", col("_metadata.file_path"), landed_at.alias("landed_at"))


def open_landing(location: Location, entity: Entity) -> Landing:
    """Open a landing zone, inferring its schema from one of its files.

    Only the four envelope fields are required. If there are no ID columns, arrival order is derived from the
    file order and each row's position in its file.
    """
    stored_columns = set(
        location.spark.read.parquet(location.path, recursiveFileLookup=True).columns
    )
    id_columns = next(
        (
            ids
            for ids in (entity.arrival, RECORD_IDS, WIRE_IDS, LINE_IDS)
            if stored_columns.issuperset(ids)
        ),
        (),
    )
    has_lineage = bool(id_columns) and stored_columns.issuperset(
        ["file_path", "landed_at"]
    )
    return Landing(
        location,
        replace(entity, arrival=id_columns or _FILE_ORDER_COLUMNS),
        has_lineage,
    )
