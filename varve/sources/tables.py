"""Versioned Parquet tables with atomic commits.

Spark cannot merge into plain Parquet, and overwriting a folder deletes it before the new rows are durable. Each
change is therefore an ordinary Spark write to a new folder, committed by a small version file that lists the
table's folders. A run that fails before committing leaves the previous version in place::

    <table>/write_id=<id>/stored_week=<monday>/part-*.parquet
    <table>/_versions/<number>.json

Upserts are merge-on-read: only the incoming rows are written, and their folders also serve as tombstones (``masks``).
On read, a tombstone filters out rows with the same key from earlier versions. Known inserts do not count as tombstones.
Once the tombstones exceed a fraction of the data they cover, compaction removes the tombstoned rows, keeping the bytes
written proportional to the changes. A table supports one writer at a time and any number of readers.
"""

import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from math import ceil
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from varve.execution import cached, get_shuffle_partitions
from varve.functions.times import OPEN_END_DATE, instant, week_start
from varve.operators.joins import (
    broadcast_limit,
    with_join_hint,
    lookup_join,
    total_bytes,
)
from varve.operators.quality import require_schema
from varve.sources.catalog import (
    create_external_table,
    create_or_replace_view,
    identifier,
    build_in_predicate,
    register_partitions,
    quote_table_identifier,
)
from varve.sources.literals import no_rows
from varve.sources.locations import Location
from varve.sources.versions import TableVersion, VersionLog
from varve.sources.zones import Zone

# When small writes push a week partition or the tombstones past these folder counts, the smaller half is compacted.
MAX_FOLDERS_PER_WEEK = 24
MAX_MASK_FOLDERS = 64
# Tombstones too large to broadcast trigger compaction once they exceed this fraction of the bytes they cover.
COMPACTION_THRESHOLD_RATIO = 0.25
# Each task writes one file per week partition. Above this many weeks, the files would be too small.
MAX_WEEKS_PER_TASK = 26

# Approximate ratio of in-memory size to Parquet size.
_MEMORY_EXPANSION_FACTOR = 4
# Target rows per write task, since Spark does not coalesce the small partitions of a cached DataFrame.
_ROWS_PER_TASK = 100_000
_WRITE, _WEEK = "write_id", "stored_week"
# Spark can skip row groups on a date but not on a TIMESTAMP_NTZ, so the files also store each row's date.
_DAY_COLUMN = "stored_day"
_VERSION_COLUMN = "stored_version"
# True if the row was known to be an insert at write time.
_IS_NEW_COLUMN = "stored_as_new"
# Filtering on this expression prunes partitions before any file is opened.
_PARTITION_PATH_EXPR = f"concat('{_WRITE}=', {_WRITE}, '/{_WEEK}=', {_WEEK})"


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table partitioned by week.

    Writes shuffle rows by week first. For input that was just shuffled, callers can pass ``week_count``, the
    approximate number of week partitions written; if it is small, the extra shuffle is skipped.

    Attributes:
        location: The table's root folder.
        key: The non-null columns that form the merge key.
        time: The date or timestamp column that determines the week partition, if any.
        key_fixes_time: Whether rows with the same key always have the same time. If so, a merge scans only the
            week partitions of the incoming rows.
        name: The ``namespace.table`` to register in the catalog, if any.
        shown: A SQL predicate that filters the catalog view.
    """

    location: Location
    key: Sequence[str]
    time: str | None = None
    key_fixes_time: bool = False
    name: str | None = None
    shown: str = "true"

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self._log.exists()

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read a snapshot of all rows, or those with a time at or after ``since``. Later writes do not affect it."""
        version = self._stored()
        df = self._live(
            version,
            [
                folder
                for folder in version.folders
                if _parse_partition_week(folder) >= _get_week_start(since)
            ],
        )
        if since is not None:
            df = df.where(
                (col(_DAY_COLUMN) >= instant(since).cast("date"))
                & (col(self.time) >= instant(since))
            )
        return df.drop(_DAY_COLUMN, _VERSION_COLUMN, _IS_NEW_COLUMN)

    def read_weeks(self, weeks: Collection[str]) -> DataFrame:
        """Read the given week partitions, each identified by the date of its Monday."""
        version = self._stored()
        return self._live(
            version, _filter_folders_by_week(version.folders, weeks)
        ).drop(_DAY_COLUMN, _VERSION_COLUMN, _IS_NEW_COLUMN)

    def weeks(self, since: datetime | None = None) -> list[str]:
        """Return the sorted week partitions, optionally starting from the week containing ``since``."""
        stored_weeks = (
            _parse_partition_weeks(self._stored().folders) if self.exists() else ()
        )
        return sorted(week for week in stored_weeks if week >= _get_week_start(since))

    def weeks_of(self, df: DataFrame) -> list[str]:
        """Return the week partitions that ``df`` would be written to."""
        return df.agg(collect_set(self._week())).first()[0]

    def note(self, name: str) -> str | None:
        """Return a metadata value committed by ``replace``, or None if it is not set."""
        return self._stored().notes.get(name) if self.exists() else None

    def require_columns(self, df: DataFrame) -> None:
        """Raise ``SchemaMismatch`` unless ``df`` has exactly the table's columns. Every merge runs this check."""
        self._base_for(df)

    def replace(
        self,
        df: DataFrame,
        notes: Mapping[str, str] | None = None,
        week_count: int | None = None,
    ) -> None:
        """Overwrite the table with ``df``. This is the only write that may change the schema."""
        base = self._log.latest() or TableVersion(0, df.schema)
        empty_version = TableVersion(base.number, df.schema, notes=notes or {})
        self._commit(
            base, empty_version.adding(self._write_new(df, empty_version, week_count))
        )

    def append(self, df: DataFrame, week_count: int | None = None) -> None:
        """Append rows without checking for existing keys."""
        base = self._base_for(df)
        self._commit(base, base.adding(self._write_new(df, base, week_count)))

    def insert_new(self, df: DataFrame) -> None:
        """Insert only the rows whose key is not already in the table."""
        base = self._base_for(df)
        self._commit(base, base.adding(self._write_winners(df, base, newest_by=())))

    def upsert(
        self,
        df: DataFrame,
        *,
        newest_by: Sequence[str] = (),
        since: datetime | None = None,
        delete: DataFrame | None = None,
        week_count: int | None = None,
        known_new: str | None = None,
    ) -> None:
        """Merge ``df`` into the table, updating rows with matching keys and inserting the rest.

        Args:
            df: The incoming rows, at most one per key.
            newest_by: Ordering columns. If given, an existing row is replaced only by one with greater values,
                making upserts idempotent and order-independent. Otherwise, existing rows are not read.
            since: A caller-guaranteed, inclusive lower bound on the time of every row to be replaced or deleted.
            delete: The keys of existing rows to delete in the same commit.
            week_count: The approximate number of week partitions in ``df``. Ignored with ``newest_by``.
            known_new: An extra flag column that is true only for rows whose key is not already in the table.
        """
        df = df.withColumnRenamed(known_new, _IS_NEW_COLUMN) if known_new else df
        base = self._base_for(df.drop(_IS_NEW_COLUMN))
        new_folders = (
            self._write_winners(df, base, newest_by)
            if newest_by
            else self._write_new(df, base, week_count)
        )
        tombstones = new_folders if base.folders else {}
        if tombstones and (known_new or newest_by):
            tombstones = self._replacing_bytes(base, new_folders)
        first_week = max(
            _get_week_start(since),
            (
                min(_parse_partition_weeks(tombstones), default="")
                if self.key_fixes_time
                else ""
            ),
        )
        pending = base.masking(tombstones, first_week)
        if delete is not None and not delete.isEmpty():
            pending = pending.masking(
                self._write_keys(
                    delete.withColumn(_VERSION_COLUMN, _build_next_version_column(base))
                ),
                _get_week_start(since),
            )
        self._commit(base, pending.adding(new_folders))

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows with the given keys."""
        self.upsert(no_rows(self.location.spark, self._stored().schema), delete=keys_df)

    def fold(self) -> None:
        """Compact the table by rewriting folders without their tombstoned rows, so reads need no anti join."""
        base = self._stored()
        self._commit(base, self._folded(base))

    def open_all_copies(self) -> Zone:
        """Return the files of all versions, including superseded ones, as a zone that can be rewritten in place.

        The table is compacted first, because removing a tombstone would resurrect older rows.
        """
        self.fold()
        return self._as_zone(self._stored())

    def superseded(self) -> list[str]:
        """List the data folders not referenced by the latest version, for the storage retention policy to expire."""
        version = self._stored()
        completed, incomplete = (
            set(self.location.glob(f"{_WRITE}=*/{name}"))
            for name in (f"{_WEEK}=*", "_temporary")
        )
        unreferenced = completed.difference(version.folders, version.masks) | incomplete
        return [
            (self.location / path).path for path in sorted(unreferenced)
        ] + self._as_zone(version).superseded()

    def publish(self) -> None:
        """Publish the latest version to the catalog. Called on every write to a named table.

        The table name is a view that selects the version's folders from an external table over all folders, so
        commits are also atomic for catalog readers. Each distinct schema has its own external table.
        """
        spark = self.location.spark
        version = self._stored()
        external_table = f"{self.name}_files_{crc32(_build_file_schema(version).simpleString().encode()):08x}"
        create_external_table(
            external_table, self.location, _build_file_schema(version), (_WRITE, _WEEK)
        )
        register_partitions(spark, external_table, [*version.folders, *version.masks])
        spark.catalog.refreshTable(quote_table_identifier(external_table))

        def build_scan_sql(folders: Iterable[str]) -> str:
            return f"(SELECT * FROM {quote_table_identifier(external_table)} WHERE {build_in_predicate(_PARTITION_PATH_EXPR, folders)})"

        tombstoned_folders = _get_tombstoned_folders(version, version.folders)
        subquery = build_scan_sql(version.folders.keys() - tombstoned_folders)
        if tombstoned_folders:
            anti_join_sql = f"{build_scan_sql(tombstoned_folders)} AS stored ANTI JOIN {build_scan_sql(version.masks)} AS mask ON {self._is_hidden}"
            # The catalog has no size statistics, so Spark needs an explicit hint to broadcast the tombstones.
            hint = (
                "/*+ BROADCAST(mask) */"
                if _estimate_tombstone_memory(version) <= broadcast_limit(spark)
                else ""
            )
            subquery = f"({subquery} UNION ALL SELECT {hint} * FROM {anti_join_sql})"
        columns = ", ".join(map(identifier, version.schema.names))
        create_or_replace_view(
            spark, self.name, f"SELECT {columns} FROM {subquery} WHERE {self.shown}"
        )

    @property
    def _log(self) -> VersionLog:
        return VersionLog(self.location / "_versions")

    @property
    def _is_hidden(self) -> str:
        key_conditions = (
            f"stored.{name} = mask.{name}" for name in map(identifier, self.key)
        )
        return " AND ".join(
            [
                *key_conditions,
                f"stored.{_VERSION_COLUMN} < mask.{_VERSION_COLUMN}",
                f"mask.{_IS_NEW_COLUMN} IS NOT TRUE",
            ]
        )

    def _stored(self) -> TableVersion:
        version = self._log.latest()
        if version is None:
            raise FileNotFoundError(f"no table has been stored at {self.location.path}")
        return version

    def _as_zone(self, version: TableVersion) -> Zone:
        return Zone(self.location, version.schema.toDDL(), (_WRITE, _WEEK))

    def _base_for(self, df: DataFrame) -> TableVersion:
        """Return the base version for a write, after validating that ``df`` has exactly its columns."""
        base = self._log.latest() or TableVersion(0, df.schema)
        require_schema(df.schema, base.schema, self.name or self.location.path)
        return base

    def _day(self) -> Column:
        return (col(self.time) if self.time else lit(None)).cast("date")

    def _week(self) -> Column:
        return coalesce(
            week_start(self._day()).cast("string"), lit(date.min.isoformat())
        )

    def _scan(self, version: TableVersion, folders: Iterable[str]) -> DataFrame:
        """Read all rows in the given folders without applying tombstones."""
        spark = self.location.spark
        paths = [(self.location / folder).path for folder in sorted(folders)]
        if not paths:
            return no_rows(spark, _build_file_schema(version))
        return spark.read.load(
            paths, "parquet", _build_file_schema(version), recursiveFileLookup=True
        )

    def _against_masks(
        self, df: DataFrame, version: TableVersion, how: str
    ) -> DataFrame:
        tombstones_df = self._scan(version, version.masks).alias("mask")
        return df.alias("stored").join(
            with_join_hint(tombstones_df, _estimate_tombstone_memory(version)),
            expr(self._is_hidden),
            how,
        )

    def _live(self, version: TableVersion, folders: Collection[str]) -> DataFrame:
        """Read the given folders, excluding tombstoned rows. Weeks unaffected by tombstones skip the anti join."""
        tombstoned_folders = _get_tombstoned_folders(version, folders)
        if not tombstoned_folders:
            return self._scan(version, folders)
        live_df = self._against_masks(
            self._scan(version, tombstoned_folders), version, "left_anti"
        )
        unaffected_folders = set(folders) - tombstoned_folders
        return (
            live_df.union(self._scan(version, unaffected_folders))
            if unaffected_folders
            else live_df
        )

    def _write_new(
        self, df: DataFrame, base: TableVersion, week_count: int | None = None
    ) -> dict[str, int]:
        is_new = (
            col(_IS_NEW_COLUMN)
            if _IS_NEW_COLUMN in df.columns
            else lit(False).alias(_IS_NEW_COLUMN)
        )
        output_df = df.select(
            *base.schema.names,
            self._day().alias(_DAY_COLUMN),
            _build_next_version_column(base),
            is_new,
        )
        return self._write_rows(output_df, week_count)

    def _replacing_bytes(
        self, base: TableVersion, new_folders: Mapping[str, int]
    ) -> dict[str, int]:
        """Estimate the bytes per folder of rows not flagged as inserts, omitting insert-only folders."""
        by_week = self._scan(base, new_folders).groupBy(self._week())
        update_ratios = dict(
            by_week.agg(avg(expr(f"int({_IS_NEW_COLUMN} IS NOT TRUE)"))).collect()
        )
        return {
            folder: ceil(size * ratio)
            for folder, size in new_folders.items()
            if (ratio := update_ratios[_parse_partition_week(folder)])
        }

    def _write_winners(
        self, df: DataFrame, base: TableVersion, newest_by: Sequence[str]
    ) -> dict[str, int]:
        """Write the rows that have a new key or greater ``newest_by`` values than the existing row.

        Only the key and ordering columns of existing rows are read. Existing rows are not shuffled if the incoming
        keys are small enough to broadcast; likewise, incoming rows are not shuffled if their matches are.
        """
        if not base.folders:
            return self._write_new(df, base)
        key_columns = list(self.key)
        ordering = struct(*newest_by) if newest_by else lit(0)
        with cached(df):
            keys_df = df.select(key_columns)
            weeks, row_count, key_bytes = df.agg(
                collect_set(self._week()), count("*"), total_bytes(keys_df)
            ).first()
            if not weeks:
                return {}
            existing_df = self._live(
                base,
                (
                    _filter_folders_by_week(base.folders, weeks)
                    if self.key_fixes_time
                    else base.folders
                ),
            )
            matched_df = existing_df.join(
                with_join_hint(keys_df, key_bytes), key_columns, "left_semi"
            )
            with cached(
                matched_df.groupBy(key_columns).agg(F.max(ordering).alias("_rival"))
            ) as latest_df:
                joined_df = lookup_join(df, latest_df, key_columns, "left").withColumn(
                    _IS_NEW_COLUMN, isnull("_rival")
                )
                upserts_df = joined_df.where(
                    col(_IS_NEW_COLUMN) | (ordering > col("_rival"))
                )
                return self._write_new(
                    upserts_df.coalesce(ceil(row_count / _ROWS_PER_TASK)),
                    base,
                    len(weeks),
                )

    def _write_rows(
        self, df: DataFrame, week_count: int | None = None
    ) -> dict[str, int]:
        """Write rows, rebalanced by week unless ``week_count`` is small. Null or open-ended times are salted by key."""
        if week_count is not None and week_count <= MAX_WEEKS_PER_TASK:
            return self._write(df.withColumn(_WEEK, self._week()))
        is_dated = col(_DAY_COLUMN) < instant(OPEN_END_DATE).cast("date")
        salt = when(is_dated, 0).otherwise(
            pmod(xxhash64(*self.key), get_shuffle_partitions(df))
        )
        salted_df = df.withColumns({_WEEK: self._week(), "_lane": salt})
        return self._write(salted_df.hint("rebalance", _WEEK, "_lane").drop("_lane"))

    def _write_keys(self, keys_df: DataFrame) -> dict[str, int]:
        latest_df = keys_df.groupBy(*self.key).agg(
            F.max(_VERSION_COLUMN).alias(_VERSION_COLUMN)
        )
        return self._write(latest_df.withColumn(_WEEK, lit(date.min.isoformat())))

    def _write(self, df: DataFrame) -> dict[str, int]:
        """Write to new, uncommitted folders and return their relative paths and sizes in bytes."""
        write_folder = f"{_WRITE}=w{uuid.uuid4().hex[:16]}"
        df.write.partitionBy(_WEEK).parquet((self.location / write_folder).path)
        return {
            folder: (self.location / folder).size()
            for folder in self.location.glob(f"{write_folder}/{_WEEK}=*")
        }

    def _gathered(
        self, version: TableVersion, folders: Collection[str]
    ) -> TableVersion:
        """Compact the live rows of the given folders into one folder per week."""
        new_folders = self._write_rows(self._live(version, folders)) if folders else {}
        return version.adding(new_folders, instead_of=folders)

    def _folded(self, version: TableVersion) -> TableVersion:
        if tombstoned_folders := _get_tombstoned_folders(version, version.folders):
            folder = substring_index(
                substring_index("_metadata.file_path", "/", -3), "/", 2
            ).alias("_folder")
            tombstoned_df = self._against_masks(
                self._scan(version, tombstoned_folders).select("*", folder),
                version,
                "left_semi",
            )
            version = self._gathered(
                version,
                [
                    row[0]
                    for row in tombstoned_df.select("_folder").distinct().collect()
                ],
            )
        return replace(version, masks={})

    def _tidied(self, version: TableVersion) -> TableVersion:
        tombstone_sizes = {
            folder: tombstones.size for folder, tombstones in version.masks.items()
        }
        covered_bytes = sum(
            version.folders[folder]
            for folder in _get_tombstoned_folders(version, version.folders)
        )
        if sum(tombstone_sizes.values()) > max(
            COMPACTION_THRESHOLD_RATIO * covered_bytes,
            broadcast_limit(self.location.spark),
        ):
            version = self._folded(version)
        elif small_folders := _select_compaction_candidates(
            tombstone_sizes, MAX_MASK_FOLDERS
        ):
            first_week = min(
                version.masks[folder].first_week for folder in small_folders
            )
            version = version.masking(
                self._write_keys(self._scan(version, small_folders)),
                first_week,
                instead_of=small_folders,
            )
        folders_to_compact = []
        for week in _parse_partition_weeks(version.folders):
            folder_sizes = {
                folder: version.folders[folder]
                for folder in _filter_folders_by_week(version.folders, [week])
            }
            folders_to_compact += _select_compaction_candidates(
                folder_sizes, MAX_FOLDERS_PER_WEEK
            )
        return self._gathered(version, folders_to_compact)

    def _commit(self, base: TableVersion, pending: TableVersion) -> None:
        """Commit ``pending`` as the version after ``base`` if the table is new or has changed."""
        if base.number == 0 or pending != base:
            self._log.add(replace(self._tidied(pending), number=base.number + 1))
        if self.name:
            self.publish()


def _build_file_schema(version: TableVersion) -> StructType:
    return (
        StructType([*version.schema])
        .add(_DAY_COLUMN, "date")
        .add(_VERSION_COLUMN, "long")
        .add(_IS_NEW_COLUMN, "boolean")
    )


def _build_next_version_column(base: TableVersion) -> Column:
    return lit(base.number + 1).cast("bigint").alias(_VERSION_COLUMN)


def _estimate_tombstone_memory(version: TableVersion) -> int:
    return _MEMORY_EXPANSION_FACTOR * sum(
        tombstones.size for tombstones in version.masks.values()
    )


def _get_tombstoned_folders(version: TableVersion, folders: Iterable[str]) -> set[str]:
    """Return the folders that may contain tombstoned rows."""
    first_week = min(
        (tombstones.first_week for tombstones in version.masks.values()), default=None
    )
    return (
        set()
        if first_week is None
        else {
            folder for folder in folders if _parse_partition_week(folder) >= first_week
        }
    )


def _select_compaction_candidates(sizes: Mapping[str, int], most: int) -> list[str]:
    return (
        sorted(sizes, key=sizes.__getitem__)[: len(sizes) // 2 + 1]
        if len(sizes) > most
        else []
    )


def _parse_partition_week(folder: str) -> str:
    return folder.split("/")[1].removeprefix(f"{_WEEK}=")


def _parse_partition_weeks(folders: Iterable[str]) -> set[str]:
    return set(map(_parse_partition_week, folders))


def _filter_folders_by_week(
    folders: Iterable[str], weeks: Collection[str]
) -> list[str]:
    return [folder for folder in folders if _parse_partition_week(folder) in weeks]


def _get_week_start(time: datetime | None) -> str:
    return (
        ""
        if time is None
        else (time.date() - timedelta(days=time.weekday())).isoformat()
    )
