"""Zones: plain files in Hive-style ``key=value`` partitions, which any engine can read without this library."""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import (
    concat,
    concat_ws,
    explode,
    format_string,
    left,
    length,
    lit,
    split,
)
from pyspark.sql.types import StringType, StructField, StructType

from varve.functions.times import DATE_PARTS
from varve.sources.locations import Location

# Schema of Spark's ``binaryFile`` source, which opens a file only if ``content`` is selected.
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_SAFETY_COPIES = "_rewrites"
_DRAFTS = "_drafts"
_RECEIPTS = "_deliveries"
# Spark part file names contain the task's partition ID and a UUID shared by all files of the same write.
_PART_FILE_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")
_PUBLISH_LOCK = Lock()


class StagedWrite(NamedTuple):
    """The staging folder name, write ID and partition folders of a write not yet published to a zone."""

    name: str
    write_id: str
    folders: Sequence[str]


@dataclass(frozen=True)
class Zone:
    """A folder of data files.

    Attributes:
        location: The zone's root folder.
        columns: The declared file schema, as DDL.
        partition_keys: The partition column names. Values are always read as strings, preserving leading zeros.
        file_format: ``parquet``, or ``text`` for a single column of JSON lines stored verbatim.
    """

    location: Location
    columns: str
    partition_keys: Sequence[str] = DATE_PARTS
    file_format: str = "parquet"

    @property
    def schema(self) -> StructType:
        """The declared schema, excluding partition columns."""
        return StructType.fromDDL(self.columns)

    def read(self, paths: Iterable[str] | None = None) -> DataFrame:
        """Read the whole zone, or only the given relative paths or glob patterns."""
        return self._read(self.schema, paths)

    def read_exact_lines(self) -> DataFrame:
        """Read small text files whole and split them into lines, since Spark's line reader drops a leading BOM."""
        (line_column,) = self.schema.names
        lines = split(left(line_column, length(line_column) - 1), "\n")
        return self._read(self.schema, None, wholetext=True).withColumn(
            line_column, explode(lines)
        )

    def file_sizes(self) -> DataFrame:
        """Return each file's ``path``, ``length`` in bytes and partition values, without opening any file."""
        return (
            replace(self, columns=FILE_LISTING_SCHEMA, file_format="binaryFile")
            .read()
            .drop("modificationTime", "content")
        )

    def folder(self) -> Column:
        """Return an expression for a row's relative partition path."""
        return concat_ws(
            "/", *(concat(lit(f"{key}="), key) for key in self.partition_keys)
        )

    def folders_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition paths of the rows in ``df``."""
        return sorted(row[0] for row in df.select(self.folder()).distinct().collect())

    def deliver(
        self, df: DataFrame, idempotency_key: str, rows_per_file: int = 0
    ) -> list[str]:
        """Append ``df`` exactly once per ``idempotency_key``.

        The rows are staged, recorded in a manifest, then published. If the manifest already exists, the call only
        publishes any staged files left by an interrupted attempt.

        Returns:
            One relative glob pattern per partition, matching the files of this write.
        """
        manifest = self.location / _RECEIPTS / f"{idempotency_key}.json"
        if not manifest.exists():
            manifest.publish_text(json.dumps(self.draft(df, rows_per_file)))
        return self.release(StagedWrite(*json.loads(manifest.read_text())))

    def draft(
        self, df: DataFrame, rows_per_file: int = 0, as_arranged: bool = False
    ) -> StagedWrite:
        """Write ``df`` to a hidden staging folder, rebalancing by partition key unless ``as_arranged`` is set."""
        staging_folder = self.location / _DRAFTS / uuid.uuid4().hex
        output_df = df.select(*self.schema.names, *self.partition_keys)
        writer = self._writer(
            output_df if as_arranged else self.by_partition(output_df)
        )
        writer.option("maxRecordsPerFile", rows_per_file).save(staging_folder.path)
        part_file_match = _PART_FILE_PATTERN.search(next(staging_folder.files(), ""))
        if part_file_match is None:
            return StagedWrite(staging_folder.name, "", [])
        partition_glob = "/".join(f"{key}=*" for key in self.partition_keys)
        return StagedWrite(
            staging_folder.name,
            part_file_match[1],
            staging_folder.glob(partition_glob) if partition_glob else ["."],
        )

    def release(self, staged: StagedWrite) -> list[str]:
        """Move any remaining staged files into the zone and return the same glob patterns as ``deliver``.

        New partitions are moved as whole folders, so a backfill takes one rename per partition.
        """
        file_glob = f"part-*-{staged.write_id}*"
        for folder in staged.folders:
            source = self.location / _DRAFTS / staged.name / folder
            target = self.location / folder
            with _PUBLISH_LOCK:
                if not target.exists() and source.exists():
                    source.move_to(target)
                else:
                    source.move_files(file_glob, target)
            # If another process creates the partition concurrently, the rename nests the staged folder inside it.
            if self.partition_keys and (nested_folder := target / target.name).exists():
                nested_folder.move_files(file_glob, target)
        return [f"{folder}/{file_glob}" for folder in staged.folders]

    def file_of_task(self, staged: StagedWrite, task_id: Column) -> Column:
        """Return a relative glob pattern for the file that a staged write's task produced in the row's partition."""
        return format_string(f"%s/part-%05d-{staged.write_id}*", self.folder(), task_id)

    def by_partition(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by partition key for writing; Spark splits large partitions and coalesces small ones."""
        return df.hint("rebalance", *self.partition_keys)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``, leaving all others untouched."""
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.save(self.location.path)

    def rewrite(
        self,
        folders: Sequence[str],
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Rewrite partitions in place. They must have no concurrent writers.

        Spark replaces each partition in two steps, and a failure between them would lose data. The rows are
        therefore written to a backup first, from which ``recover`` can restore them.

        Args:
            folders: The relative partition paths.
            row_filter: Selects the rows to retain. Defaults to all rows.
            arrange: Repartitions the rows to control the output file layout. Defaults to ``by_partition``.
        """
        if not folders:
            return
        df = self._read_undeclared(folders)
        df = row_filter(df).select(df.columns) if row_filter else df
        with (self.location / _SAFETY_COPIES).scratch_folder() as backup:
            df.write.parquet((backup / "rows").path)
            backup_df = self.location.spark.read.schema(df.schema).parquet(
                (backup / "rows").path
            )
            (backup / "swapping").publish_text(json.dumps(list(folders)))
            self.overwrite_partitions((arrange or self.by_partition)(backup_df))
            # Dynamic overwrite skips partitions with no remaining rows, so clear those explicitly.
            folders_to_clear = (
                set(folders).difference(self.folders_of(backup_df))
                if row_filter
                else ()
            )
            empty_df = backup_df.drop(*self.partition_keys).where("false")
            for folder in folders_to_clear:
                empty_df.write.format(self.file_format).mode("overwrite").save(
                    (self.location / folder).path
                )
            (backup / "settled").publish_text("")

    def recover(self) -> None:
        """Restore from backup any rows lost by an interrupted ``rewrite``."""
        for backup in self._safety_copies("swapping") - self._safety_copies("settled"):
            backup_df = self.location.spark.read.parquet((backup / "rows").path)
            affected_folders = json.loads((backup / "swapping").read_text())
            folders = [
                folder
                for folder in affected_folders
                if (self.location / folder).exists()
            ]
            existing_df = self._read(
                backup_df.drop(*self.partition_keys).schema, folders
            ).select(backup_df.columns)
            self._writer(self.by_partition(backup_df.exceptAll(existing_df))).mode(
                "append"
            ).save(self.location.path)
            (backup / "settled").publish_text("")

    def superseded(self) -> list[str]:
        """List backups from interrupted rewrites that ``recover`` does not need, for the retention policy to expire."""
        pending_recovery = self._safety_copies("swapping") - self._safety_copies(
            "settled"
        )
        return sorted(
            backup.path for backup in self._safety_copies("rows") - pending_recovery
        )

    def _safety_copies(self, entry_name: str) -> set[Location]:
        return {
            (self.location / path).parent
            for path in self.location.glob(f"{_SAFETY_COPIES}/*/{entry_name}")
        }

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).partitionBy(*self.partition_keys)

    def _read_undeclared(self, paths: Sequence[str]) -> DataFrame:
        """Read the given paths with Parquet schema merging, so that undeclared columns are included."""
        if self.file_format != "parquet":
            return self.read(paths)
        reader = self.location.spark.read.options(
            mergeSchema=True, recursiveFileLookup=True
        )
        return self._read(
            reader.parquet(*((self.location / path).path for path in paths)).schema,
            paths,
        )

    def _read(
        self, data_schema: StructType, paths: Iterable[str] | None, **options: bool
    ) -> DataFrame:
        reader = self.location.spark.read.format(self.file_format).options(**options)
        input_paths = (
            [self.location.path]
            if paths is None
            else [(self.location / path).path for path in paths]
        )
        if not input_paths or next(self.location.files(), None) is None:
            null_partition_columns = dict.fromkeys(
                self.partition_keys, lit(None).cast("string")
            )
            return reader.load([], schema=data_schema).withColumns(
                null_partition_columns
            )
        schema = StructType(
            [
                *data_schema,
                *(StructField(key, StringType()) for key in self.partition_keys),
            ]
        )
        return reader.load(input_paths, schema=schema, basePath=self.location.path)
