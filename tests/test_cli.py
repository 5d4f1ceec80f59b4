"""End-to-end CLI tests, from input files to output files."""

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    make_change_record,
    list_data_files,
    day,
    landed,
    make_batch_body,
)
from varve.cli import main
from varve.plans.entity import Entity
from varve.sources.csv_files import read_csv
from varve.sources.inputs import (
    CHANGE_FEED,
    DELIVERY_LINES,
    OBJECT_EVENTS,
    SETTING_DOCS,
    USER_LANDING,
)

DEVICE_CONFIG = {
    "name": "device",
    "key": "serial",
    "attributes": [{"name": "town", "type": "string", "path": ["site", "town"]}],
}


@pytest.fixture
def varve(lake, monkeypatch):
    """Provide a CLI runner that uses the test lake and Spark session and returns the exit code."""
    monkeypatch.setattr("varve.cli.build_session", lambda master: lake.spark)
    return lambda *args: main(
        [*map(str, args), "--target", lake.root.path, "--namespace-prefix", lake.prefix]
    )


@pytest.fixture
def source(tmp_path):
    (tmp_path / "source").mkdir()
    return tmp_path / "source"


def test_models_run_on_envelope_only_files(varve, lake, source):
    def write_envelopes(filename, *rows):
        pq.write_table(
            make_arrow_table(USER_LANDING.schema, rows).select(lake.entity.envelope),
            source / filename,
        )

    write_envelopes(
        "first.parquet", landed(1, "a", 2, partner=1), landed(2, "a", 2, partner=2)
    )
    assert varve("models", "--source", source) == 0
    write_envelopes("second.parquet", landed(3, "late", 1), landed(4, "b", 3))
    assert varve("models", "--source", source) == 0
    users_df = lake.scd1.read().selectExpr(
        "user_id", "partner_id", "substring_index(file_path, '/', -1)"
    )
    assert_same_rows(users_df, [("a", 2, "first.parquet"), ("b", 1, "second.parquet")])
    assert varve("models", "--source", source, "--full-refresh") == 0
    assert lake.scd1.read().count() == 3


def test_streaming_models_keep_late_rows_from_envelope_only_files(varve, lake, source):
    for filename, row in (("first", landed(1, "a", 2)), ("late", landed(2, "a", 1))):
        pq.write_table(
            make_arrow_table(USER_LANDING.schema, [row]).select(lake.entity.envelope),
            source / filename,
        )
        assert varve("stream", "models", "--source", source) == 0
    versions_df = lake.scd2.read().selectExpr(
        "valid_from", "is_current", "substring_index(file_path, '/', -1)"
    )
    assert_same_rows(versions_df, [(day(1), False, "late"), (day(2), True, "first")])


def test_failed_checks_return_exit_code_1(varve, lake, source, capsys):
    rows = [landed(1, "a", 1), landed(2, "b", 1, partner="n/a")]
    pq.write_table(make_arrow_table(USER_LANDING.schema, rows), source / "rows.parquet")
    assert varve("models", "--source", source, "--strict") == 1
    assert (
        varve("models", "--source", source)
        == varve("models", "--source", source / "rows.parquet")
        == 0
    )
    assert_same_rows(lake.staging.read().select("file_path"), [("file-1",)])
    assert varve("replay", "--source", source) == 0
    assert lake.staging.read().count() == 2
    assert varve("check") == 0
    lake.staging.replace(lake.staging.read().union(lake.staging.read()))
    assert varve("check") == 1
    assert varve("superseded") == 0
    assert capsys.readouterr().out.startswith(lake.staging.location.path)


@pytest.mark.parametrize(
    "command",
    [["run", "--delivery", "first"], ["stream", "run"]],
    ids=["batch", "stream"],
)
def test_custom_entity_loads_from_wire_format_into_scd2(
    varve, spark, lake, source, tmp_path, command
):
    config_path = tmp_path / "devices.json"
    config_path.write_text(json.dumps(DEVICE_CONFIG))
    images = [
        {"serial": {"S": "d1"}, "site": {"M": {"town": {"S": town}}}} for town in "AB"
    ]
    records = [
        {"eventName": "MODIFY", "dynamodb": {"NewImage": image}}
        for image in [*images, {"id": {"S": "d2"}}]
    ]
    (source / "batch.json").write_text(json.dumps({"Records": records}))

    assert varve(*command, "--source", source, "--json", "--entity", config_path) == 0
    history_df = spark.table(f"{lake.prefix}curated.device_scd2")
    assert_same_rows(
        history_df.select("serial", "town", "is_current"), [("d1", "B", True)]
    )
    errors = replace(
        lake, entity=Entity.from_json(json.dumps(DEVICE_CONFIG))
    ).record_errors
    assert_same_rows(errors.read().select("reason"), [("no_serial",)])


@pytest.mark.parametrize(
    "command",
    [["run", "--delivery", "first"], ["stream", "run"]],
    ids=["batch", "stream"],
)
def test_json_input_keeps_latest_record_by_long_sequence_number(
    varve, lake, source, command
):
    older = make_batch_body((1, "b", 1), (9 * 10**21, "a", 1))
    newer = make_batch_body((10**39, "a", 2), (0, "b", 9))
    # The last batch body is intentionally truncated.
    (source / "batches.json").write_text("\n".join([older, newer, older[:-5]]))
    assert varve(*command, "--source", source, "--json") == 0
    assert_same_rows(
        lake.scd1.read().select("user_id", "partner_id"), [("a", 2), ("b", 1)]
    )
    assert lake.parquet_zone().read().count() == 4
    assert_same_rows(lake.record_errors.read().select("new_image"), [(older[:-5],)])


def test_land_compact_model_and_erase_end_to_end(varve, lake, source):
    zone = lake.parquet_zone()
    for name, records in (
        ("first", [make_change_record(1, "a", 1)]),
        ("second", [make_change_record(2, "b", 1, event="REMOVE")]),
    ):
        pq.write_table(make_arrow_table(CHANGE_FEED.schema, records), source / name)
        assert varve("land", "--source", source / name, "--delivery", name) == 0
    assert varve("compact") == 0
    assert len(list_data_files(zone.location)) == 1
    assert varve("models", "--source", zone.location.path) == 0
    assert varve("fold") == varve("backfill") == 0
    assert varve("erase", "--deleted-before", "2025-01-02") == 0
    for dataset in (zone, lake.staging, lake.scd1, lake.scd2):
        assert_same_rows(dataset.read().select("user_id"), [("a",)])


def test_delivered_lines_are_cataloged_by_notification_and_crawler(
    varve, spark, lake, source
):
    event = (
        1,
        day(1),
        "object.store",
        "Object Created",
        "mine",
        "user-parquet/year=2025/month=01/day=01/x",
        1,
    )
    pq.write_table(
        make_arrow_table(
            DELIVERY_LINES.schema, [(1, "parquet", day(1), '{"user_id": "a"}')]
        ),
        source / "lines",
    )
    pq.write_table(make_arrow_table(OBJECT_EVENTS.schema, [event]), source / "events")
    crawled_table = f"{lake.prefix}landing.crawled"
    assert varve("deliver", "--source", source / "lines", "--delivery", "first") == 0
    assert varve("catalog", "--source", source / "events", "--bucket", "mine") == 0
    assert (
        varve(
            "crawl",
            "--source",
            lake.parquet_zone().location.path,
            "--table",
            crawled_table,
        )
        == 0
    )
    for table in (lake.landing_table, crawled_table):
        assert_same_rows(spark.table(table).select("user_id", "day"), [("a", "01")])


def test_collection_dump_is_exported_to_csv(varve, lake, source):
    documents = ['{"_id": {"$oid": "00ff"}, "theme": "dark"}', '{"_id": "plain"}']
    (source / "dump.json").write_text("\n".join(documents))
    assert varve("export", "--source", source, "--json") == 0
    exported_df = read_csv(lake.root / "documents-csv", SETTING_DOCS.schema)
    assert_same_rows(exported_df, zip(["00ff", "plain"], documents, strict=True))


def test_default_sample_is_one_full_request(varve, spark, lake):
    assert varve("sample") == 0
    (request_row,) = spark.read.text((lake.root / "write-requests").path).collect()
    assert len(json.loads(request_row.value)["user"]) == 25
