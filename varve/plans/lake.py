"""Storage paths and catalog names for one entity's zones and tables under a root directory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from varve.plans.entity import USERS, WIRE_IDS, Entity, record_ids
from varve.sources.inputs import CHANGE_FEED, DELIVERY_LINES, RAW_CHANGE_FEED
from varve.sources.locations import Location
from varve.sources.tables import Table
from varve.sources.zones import Zone


@dataclass(frozen=True)
class Lake:
    """The layout of a data lake. Nothing is created until a job writes to it.

    Attributes:
        root: The root directory of the lake.
        entity: The tracked entity.
        prefix: The prefix for the catalog namespaces ``landing``, ``staging`` and ``curated``, so that several
            lakes can share a catalog.
    """

    root: Location
    entity: Entity = USERS
    prefix: str = ""

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to access the lake."""
        return self.root.spark

    @property
    def landing_table(self) -> str:
        """The catalog table name of the Parquet zone."""
        return f"{self.prefix}landing.{self.entity.name}_parquet"

    @property
    def json_zone(self) -> Zone:
        """The date-partitioned zone that stores envelopes as JSON Lines."""
        return Zone(
            self.root / f"{self.entity.name}-json",
            "line_text string",
            file_format="text",
        )

    def parquet_zone(self, *id_columns: str) -> Zone:
        """Return the date-partitioned zone that stores envelopes and their source ID columns as Parquet."""
        return Zone(
            self.root / f"{self.entity.name}-parquet",
            self.entity.envelope_ddl(id_columns),
        )

    @property
    def record_errors(self) -> Zone:
        """The error zone for rejected change records, stored in full with a rejection reason."""
        feed = RAW_CHANGE_FEED if self.entity.arrival == WIRE_IDS else CHANGE_FEED
        return Zone(
            self.root / "error-data" / "records", f"{feed.schema}, reason string", ()
        )

    @property
    def line_errors(self) -> Zone:
        """The error zone for undeliverable envelope lines, stored unchanged with a rejection reason."""
        return Zone(
            self.root / "error-data" / "lines",
            f"{DELIVERY_LINES.schema}, reason string",
            (),
        )

    @property
    def staging(self) -> Table:
        """The typed change log, with one row per key and second."""
        return self.table(
            "staging", "cdc", [self.entity.change_id], "updated_at", key_fixes_time=True
        )

    @property
    def quarantine(self) -> Table:
        """The table of landing rows that failed type conversion in staging."""
        key_columns = ["file_path", *self.entity.arrival]
        return self.table(
            "staging", "cdc_rejects", key_columns, "landed_at", key_fixes_time=True
        )

    @property
    def scd1(self) -> Table:
        """The SCD Type 1 dimension."""
        return self.table("curated", "scd1", [self.entity.scd1_id], "updated_at")

    @property
    def scd2(self) -> Table:
        """The SCD Type 2 dimension, partitioned on ``valid_to`` to separate open versions from closed ones."""
        return self.table("curated", "scd2", [self.entity.scd2_id], "valid_to")

    @property
    def model_tables(self) -> list[Table]:
        """The staging, quarantine and dimension tables that currently exist."""
        return [
            table
            for table in (self.staging, self.quarantine, self.scd1, self.scd2)
            if table.exists()
        ]

    def progress(self, stream_name: str) -> Location:
        """Return the checkpoint location for a streaming job."""
        return self.root / "streams" / f"{self.entity.name}-{stream_name}"

    def landed_from_feed(self, feed_df: DataFrame) -> Lake:
        """Return a copy that orders rows by source log position, for jobs that ingest this change feed directly."""
        return replace(self, entity=replace(self.entity, arrival=record_ids(feed_df)))

    def table(
        self,
        namespace: str,
        suffix: str,
        key_columns: Sequence[str],
        time_column: str | None = None,
        key_fixes_time: bool = False,
    ) -> Table:
        """Return the table ``<entity>_<suffix>`` in the given namespace."""
        name = f"{self.entity.name}_{suffix}"
        return Table(
            self.root / namespace / name,
            key_columns,
            time_column,
            key_fixes_time,
            f"{self.prefix}{namespace}.{name}",
        )
