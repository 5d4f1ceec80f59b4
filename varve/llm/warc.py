"""WARC archives with a Parquet index for random access.

The writer stores each record's file, offset, length, URL and digest in a Parquet index; existing crawler output can be
indexed in a single pass. Readers apply any Spark filter to the index and fetch only the matching byte ranges,
coalescing nearby ranges into a single read.
Executors access the files through Arrow file systems, so the folder must be on shared storage.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    substring_index,
    when,
)

from varve.llm import warc_records
from varve.llm.batches import Columns, map_partition_batches, materialize_to_parquet
from varve.llm.warc_records import WarcRecord
from varve.operators.joins import lookup_join
from varve.sources.locations import Location, get_shared_folder

_PAGE_SCHEMA = "page_id bigint, url string, record_type string, payload_digest string, refers_to bigint"
_INDEX_SCHEMA = f"{_PAGE_SCHEMA}, file string, offset bigint, length bigint"
_RECORDS_PER_FILE = 100_000
_BYTES_PER_READER = 32 * 1024**2

ByteRange = tuple[int, int]


@dataclass(frozen=True)
class WarcArchive:
    """A folder with ``records/*.warc.gz`` and their ``index/``."""

    folder: Location

    def write(
        self,
        pages_df: DataFrame,
        min_revisit_bytes: int = 0,
        file_bytes: int = 1024**3,
        date: datetime | None = None,
    ) -> None:
        """Create the archive from a DataFrame with ``page_id``, ``url`` and ``html`` columns.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes the
        response record and the others become revisit records. A null ``html`` is written as an empty payload. Every
        row produces a record, including duplicate rows, and a row with a null id is always a response.

        Each file is renamed to its content hash only once it is complete, and Spark commits the index.
        Even with failed or retried tasks, the index therefore lists only complete records, each exactly once.
        """
        records_dir = (self.folder / "records").absolute()
        records_dir.make_folder()
        uri = records_dir.path
        timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        payload = coalesce("html", lit("")).cast("binary")
        hashed_df = pages_df.select(
            col("page_id").cast("bigint"),
            "url",
            payload.alias("payload"),
            F.sha1(payload).alias("sha1"),
        )
        by_digest = hashed_df.where(length("payload") >= min_revisit_bytes).groupBy(
            "sha1"
        )
        duplicates_df = by_digest.agg(
            F.min("page_id").alias("first_id"), count("*").alias("copies")
        ).where("copies > 1")
        with get_shared_folder(pages_df.sparkSession).scratch_folder() as scratch:
            joined_df = lookup_join(
                hashed_df,
                materialize_to_parquet(duplicates_df.drop("copies"), scratch),
                ["sha1"],
                "left",
            )
            is_revisit = col("first_id") < col("page_id")
            records_df = joined_df.select(
                "page_id",
                "url",
                "sha1",
                when(is_revisit, col("first_id")).alias("refers_to"),
                when(is_revisit, None).otherwise(col("payload")).alias("payload"),
            )
            index_df = map_partition_batches(
                records_df,
                lambda batches: _write_files(batches, uri, timestamp, file_bytes),
                _INDEX_SCHEMA,
            )
            index_df.write.parquet((self.folder / "index").path)

    def build_index(self) -> None:
        """Index externally written files in ``records/``, which must have one gzip member per record.

        Tasks stream the files one record at a time. Responses and revisits are indexed; ``page_id`` and ``refers_to``
        are null unless this library wrote the record. A corrupt file fails the job with an error naming the file.
        """
        uri = (self.folder / "records").absolute().path
        files_df = self.folder.spark.read.load(
            uri, "binaryFile", pathGlobFilter="*.warc.gz"
        )
        file_names_df = files_df.select(substring_index("path", "/", -1).alias("file"))
        index_df = map_partition_batches(
            file_names_df, lambda batches: _index_files(batches, uri), _INDEX_SCHEMA
        )
        index_df.write.parquet((self.folder / "index").path)

    def index(self) -> DataFrame:
        """Load each record's ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``refers_to`` and location."""
        return self.folder.spark.read.schema(_INDEX_SCHEMA).parquet(
            (self.folder / "index").path
        )

    def read(
        self,
        index_df: DataFrame,
        gap_bytes: int = 64 * 1024,
        read_bytes: int = 2 * 1024**2,
    ) -> DataFrame:
        """Read and parse the records listed in ``index_df``, a subset of the index, and verify their digests.

        Records at most ``gap_bytes`` apart are fetched in one read of up to ``read_bytes``. A revisit's ``payload`` is
        null; the content is stored with the page identified by ``refers_to``.
        """
        uri = (self.folder / "records").absolute().path
        ranges_df = index_df.select("file", "offset", "length")
        # Index rows are tiny compared to the data they reference, so Spark cannot size this shuffle automatically.
        num_partitions = (
            1 + (ranges_df.agg(F.sum("length")).first()[0] or 0) // _BYTES_PER_READER
        )
        num_partitions = max(
            num_partitions, self.folder.spark.sparkContext.defaultParallelism
        )
        sorted_df = ranges_df.repartitionByRange(
            num_partitions, "file", "offset"
        ).sortWithinPartitions("file", "offset")
        return map_partition_batches(
            sorted_df,
            lambda batches: _read_files(batches, uri, gap_bytes, read_bytes),
            f"{_PAGE_SCHEMA}, payload binary",
        )


def coalesce_ranges(
    ranges: Iterable[ByteRange], gap_bytes: int, read_bytes: int
) -> Iterator[list[ByteRange]]:
    """Group sorted ``(start, end)`` ranges into reads. A range longer than ``read_bytes`` is read separately."""
    group: list[ByteRange] = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > gap_bytes or end - group[0][0] > read_bytes
        ):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, file_bytes: int
) -> Iterator[Columns]:
    fs, folder = _resolve_file_system(uri)
    records = (_build_record(**row) for batch in batches for row in batch.to_pylist())
    for first in records:
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        entries = []
        content_hash = hashlib.sha1()
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1024**2
        ) as stream:
            offset = stream.write(
                warc_records.encode_info(
                    f"{first.page_id} {first.payload_digest}", date
                )
            )
            for record in chain([first], records):
                member = warc_records.encode(record, date)
                entries.append((*record._replace(payload=None), offset, len(member)))
                offset += stream.write(member)
                content_hash.update(member)
                if offset >= file_bytes or len(entries) == _RECORDS_PER_FILE:
                    break
        file_name = f"{content_hash.hexdigest()}.warc.gz"
        fs.move(temp_path, f"{folder}/{file_name}")
        yield _index_columns(file_name, entries)


def _index_files(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[Columns]:
    fs, folder = _resolve_file_system(uri)
    for file_name in (name for batch in batches for name in batch["file"].to_pylist()):
        with fs.open_input_stream(
            f"{folder}/{file_name}", compression=None, buffer_size=1024**2
        ) as file:
            entries = (
                (*record._replace(payload=None), *location)
                for record, *location in warc_records.scan_records(file)
            )
            try:
                yield from (
                    _index_columns(file_name, chunk)
                    for chunk in batched(entries, _RECORDS_PER_FILE)
                )
            except ValueError as error:
                raise ValueError(f"{file_name}: {error}") from error


def _index_columns(file_name: str, entries: Sequence[tuple]) -> Columns:
    return dict(
        zip([*WarcRecord._fields, "offset", "length"], zip(*entries)),
        file=[file_name] * len(entries),
    )


def _build_record(
    page_id: int | None,
    url: str | None,
    sha1: str,
    refers_to: int | None,
    payload: bytes | None,
) -> WarcRecord:
    record_type = "response" if refers_to is None else "revisit"
    digest = warc_records.encode_base32(bytes.fromhex(sha1))
    return WarcRecord(
        page_id, warc_records.target_uri(url), record_type, digest, refers_to, payload
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str, gap_bytes: int, read_bytes: int
) -> Iterator[Columns]:
    fs, folder = _resolve_file_system(uri)
    for file_name, entries in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
    ):
        ranges = (
            (entry["offset"], entry["offset"] + entry["length"]) for entry in entries
        )
        with fs.open_input_file(f"{folder}/{file_name}") as file:
            for group in coalesce_ranges(ranges, gap_bytes, read_bytes):
                base_offset = group[0][0]
                data = memoryview(file.read_at(group[-1][1] - base_offset, base_offset))
                records = [
                    warc_records.decode(data[start - base_offset : end - base_offset])
                    for start, end in group
                ]
                yield dict(zip(WarcRecord._fields, zip(*records)))


def _resolve_file_system(hadoop_uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = hadoop_uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
