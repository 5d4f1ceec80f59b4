"""Web archives. The pages are made up for the tests."""

import gzip
import random
import re
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameWriter

from tests.helpers import assert_same_rows, make_df, setting
from tests.llm import brute_force
from tests.llm.samples import with_conflicting_columns
from varve.llm import warc_records
from varve.llm.warc import WarcArchive, coalesce_ranges
from varve.operators.joins import BROADCAST_SETTING

HTML = {
    **{page_id: f"<p>page {page_id % 7} é</p>" for page_id in range(20)},
    **{
        30: None,
        31: "",
        32: "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        33: "<b>long</b>" * 400_000,
    },
}
PAYLOADS = {page_id: (html or "").encode() for page_id, html in HTML.items()}


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


@pytest.fixture
def archive(folder):
    return WarcArchive(folder / "an archive")


@pytest.mark.parametrize(("revisit_bytes", "broadcast_bytes"), [(0, 10**6), (1, -1)])
def test_pages_round_trip_across_multiple_files(
    spark, archive, revisit_bytes, broadcast_bytes
):
    pages = make_pages_df(
        spark,
        [
            (page_id, f"https://example.org/{page_id}", html)
            for page_id, html in HTML.items()
        ],
    )
    with setting(spark, BROADCAST_SETTING, broadcast_bytes):
        archive.write(pages, revisit_bytes, file_bytes=1500)
    assert archive.index().select("file").distinct().count() > 3
    expected = [
        (
            page_id,
            f"https://example.org/{page_id}",
            record_type,
            digest,
            original,
            None if record_type == "revisit" else PAYLOADS[page_id],
        )
        for page_id, _, digest, record_type, original in brute_force.expected_archive_records(
            HTML, revisit_bytes
        )
    ]
    assert_same_rows(archive.read(archive.index()), expected)
    filtered_index = archive.index().where("page_id % 3 = 0")
    assert_same_rows(
        archive.read(filtered_index, gap_bytes=0),
        [row for row in expected if row[0] % 3 == 0],
    )


def test_writes_standard_warc_with_revisits_referencing_original_response(
    spark, archive
):
    rows = [
        (1, "a b\r\nX: é", "same"),
        (1, None, "same"),
        (2, "", "same"),
        (None, "u", "same"),
    ]
    archive.write(make_pages_df(spark, rows).coalesce(1))
    (file,) = Path(archive.folder.path).glob("records/*.warc.gz")
    remaining = gzip.decompress(file.read_bytes())
    records = []
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        records.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
        remaining = remaining[int(records[-1]["Content-Length"]) :].removeprefix(
            b"\r\n\r\n"
        )
    assert [record["WARC-Type"] for record in records] == [
        "warcinfo",
        "response",
        "response",
        "revisit",
        "response",
    ]
    assert [record["WARC-Target-URI"] for record in records[1:3]] == [
        "a%20b%0D%0AX:%20%C3%A9",
        "about:blank",
    ]
    assert records[3]["WARC-Refers-To"] == records[1]["WARC-Record-ID"]


def test_task_retries_do_not_duplicate_records(spark, archive, monkeypatch):
    original_write = DataFrameWriter.parquet

    def write_twice(writer, path):
        original_write(writer, f"{path}-lost")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_twice)
    archive.write(make_pages_df(spark, [(1, "u", "a"), (2, "v", "b")]).coalesce(1))
    assert len(list((archive.folder / "records").files())) == 1
    assert_same_rows(
        archive.read(archive.index()).select("page_id", "payload"),
        [(1, b"a"), (2, b"b")],
    )


def test_rebuilt_index_matches_original(spark, folder, archive):
    archive.write(
        make_pages_df(
            spark, [(page_id, f"u{page_id}", html) for page_id, html in HTML.items()]
        ),
        file_bytes=1500,
    )
    archive_copy = WarcArchive(folder / "a copy")
    shutil.copytree(
        (archive.folder / "records").path, (archive_copy.folder / "records").path
    )
    archive_copy.build_index()
    assert_same_rows(archive_copy.index(), archive.index())


def write_external_warc(archive, records, cut=None):
    """Write a file that mimics third-party output: WARC 1.0 with lowercase headers and no digests."""
    template = b"WARC/1.0\r\nwarc-type: %s\r\nwarc-target-uri:%s\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
    members = (
        gzip.compress(template % (record_type, url, len(block), block))
        for record_type, url, block in records
    )
    (archive.folder / "records").make_folder()
    Path(archive.folder.path, "records", "crawl 1.warc.gz").write_bytes(
        b"".join(members)[:cut]
    )


def test_indexes_and_reads_external_warc(archive):
    large_payload = random.Random(1).randbytes(200_000)
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    records = [
        (b"warcinfo", b"", b""),
        (b"response", b"a", http_header + large_payload),
        (b"request", b"b", b"GET /"),
    ]
    write_external_warc(
        archive,
        [*records, (b"response", b"b", http_header), (b"revisit", b"c", http_header)],
    )
    archive.build_index()
    actual = archive.read(archive.index()).select(
        "page_id", "url", "record_type", "payload"
    )
    expected = [
        ("a", "response", large_payload),
        ("b", "response", b""),
        ("c", "revisit", None),
    ]
    assert_same_rows(actual, [(None, *page) for page in expected])


def test_indexing_truncated_file_raises_error_with_file_name(archive):
    # The file is deliberately truncated.
    write_external_warc(archive, [(b"response", b"a", b"x")], cut=-5)
    with pytest.raises(PythonException, match="crawl 1.warc.gz: damaged"):
        archive.build_index()


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 200), (200, 210)]
    reads = coalesce_ranges(ranges, gap_bytes=5, read_bytes=100)
    assert list(reads) == [ranges[:3], ranges[3:4], ranges[4:5], ranges[5:]]


def test_rejects_corrupt_records():
    # The digest deliberately does not match the payload.
    member = warc_records.encode(
        warc_records.WarcRecord(1, "u", "response", "A" * 32, None, b"x"),
        "2025-01-01T00:00:00Z",
    )
    for corrupt_member in (member, member[:-3]):
        with pytest.raises(ValueError, match="damaged"):
            warc_records.decode(corrupt_member)
