"""Tests for CSV exports, write requests and sample user generation."""

import csv
import gzip
import json
from collections import Counter
from itertools import product
from pathlib import Path

import pytest

from tests.helpers import assert_same_rows, make_df, to_tuples
from varve.plans import sample_data, settings
from varve.plans.write_requests import unpack_requests
from varve.sources.inputs import SETTING_DOCS


def read_csv_records(export_dir: Path, expected_header: list[str]) -> list[list[str]]:
    """Read exported data rows with an independent CSV parser, asserting that each file has the expected header."""
    records = []
    for path in export_dir.glob("*.csv.gz"):
        with gzip.open(path, "rt", encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == expected_header
        records += rows
    return records


def test_export_round_trips_special_character_combinations(spark, folder, tmp_path):
    characters = [
        "",
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\r",
        "\n",
        "\t",
        "#",
        "\x00",
        "\ufeff",
        "\U0001f600",
    ]
    texts = sorted(
        {"".join(combination) for combination in product(characters, repeat=3)}
    )
    documents = [(text, text) for text in texts] + [("no text", None)]
    assert_same_rows(
        settings.export_documents(
            make_df(spark, SETTING_DOCS.schema, documents), folder
        ),
        documents,
    )
    csv_records = read_csv_records(tmp_path / "documents-csv", ["doc_id", "doc"])
    assert_same_rows(csv_records, [(doc_id, doc or "") for doc_id, doc in documents])


def test_export_overwrites_previous_output(spark, folder):
    settings.export_documents(
        make_df(spark, SETTING_DOCS.schema, [("1", "old")]), folder
    )
    large_docs = [("2", "x" * 2_000_000)]
    assert_same_rows(
        settings.export_documents(
            make_df(spark, SETTING_DOCS.schema, large_docs), folder
        ),
        large_docs,
    )


def test_flat_export_writes_header_and_quarantines_invalid_documents(
    spark, folder, tmp_path
):
    # The second document is intentionally truncated.
    docs_df = make_df(
        spark, SETTING_DOCS.schema, [("1", '{"page_size": 25.0}'), ("2", '{"page_')]
    ).coalesce(1)
    for _ in range(2):
        exported_df = settings.export_fields(docs_df, folder)
    assert read_csv_records(tmp_path / "fields-csv", exported_df.columns) == [
        ["1", "", "", "", "", "25", ""]
    ]
    assert read_csv_records(
        tmp_path / "error-data" / "documents-csv", docs_df.columns
    ) == [["2", '{"page_']]


def test_sample_can_exhaust_but_not_exceed_id_range(spark):
    ids = to_tuples(sample_data.sample_users(spark, 100, (101, 200)).select("user_id"))
    assert sorted(ids) == [(str(user_id),) for user_id in range(101, 201)] != ids
    with pytest.raises(ValueError, match="cannot draw 101"):
        sample_data.sample_users(spark, 101, (101, 200))


def test_sample_depends_on_seed_but_not_partitioning(spark):
    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.leafNodeDefaultParallelism", 1)
    baseline_rows, same_seed_rows, other_seed_rows = (
        to_tuples(sample_data.sample_users(session, 50, (101, 200), seed))
        for session, seed in ((spark, 1), (single_partition_session, 1), (spark, 2))
    )
    assert baseline_rows == same_seed_rows != other_seed_rows


def test_sample_values_are_uniformly_distributed_over_full_ranges(spark):
    users = sample_data.sample_users(spark, 42_000, (0, 99_999)).toArrow().to_pydict()
    users["id_range"] = [int(user_id) // 10_000 for user_id in users["user_id"]]
    expected = {
        "id_range": range(10),
        "partner_id": map(str, range(2000, 2006)),
        "program_id": map(str, range(90, 111)),
        "client_name": sample_data.CLIENT_NAMES,
        "test_status": [True, False],
    }
    for column, values in expected.items():
        counts = Counter(users[column])
        assert counts == pytest.approx(
            dict.fromkeys(values, 42_000 / len(counts)), rel=0.1
        )
    assert (min(users["program_start_date"]), max(users["program_start_date"])) == (
        "2020-01-01",
        "2025-10-01",
    )


def test_sample_requests_have_type_tags_and_round_trip(spark):
    users_df = sample_data.sample_users(spark, 30, (101, 200))
    requests_df = sample_data.sample_requests(users_df)
    entries = {
        request_no: json.loads(body)["user"]
        for request_no, body in to_tuples(requests_df)
    }
    assert {request_no: len(entries[request_no]) for request_no in entries} == {
        0: 25,
        1: 5,
    }
    type_tags = {
        name: list(typed_value)
        for name, typed_value in entries[0][0]["PutRequest"]["Item"].items()
    }
    assert type_tags == {
        name: ["BOOL" if name == "test_status" else "S"]
        for name in users_df.columns[2:]
    }
    unpacked_df = unpack_requests(requests_df).selectExpr(
        "25 * request_no + entry_no", "user_id"
    )
    assert_same_rows(unpacked_df, users_df.select("item_no", "user_id"))
