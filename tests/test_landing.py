"""Landing change records and envelope lines. The damaged inputs are made up for the tests."""

import json
from pathlib import Path

from tests.helpers import (
    assert_same_rows,
    make_change_record,
    list_data_files,
    day,
    failure_in,
    feed,
    make_df,
    to_tuples,
    make_batch_body,
)
from varve.plans import delivery
from varve.plans.backfill import backfill_parquet_zone, unconvertible_lines
from varve.plans.entity import RECORD_IDS
from varve.plans.feed import land_feed, read_json_zone
from varve.plans.source_log import source_history
from varve.sources.inputs import DELIVERY_LINES, RECORD_BATCHES, RAW_CHANGE_FEED
from varve.sources.json_exports import unpack_record_batches
from varve.sources.locations import Location
from varve.sources.zones import Zone

RECORDS = [
    make_change_record(1, "a", 1, event="INSERT"),
    make_change_record(2, "a", 2, event="REMOVE"),
    make_change_record(3, "b", 2, event=None),
]


def test_records_land_in_date_partitions_with_nested_payload(spark, lake):
    result = land_feed(feed(spark, *RECORDS), lake, "first")
    assert (result.received, result.landed, result.failed) == (3, 2, 1)
    assert [Path(file).parent.as_posix() for file in result.files] == [
        f"year=2025/month=01/day=0{n}" for n in (1, 2)
    ]
    (file,) = Path(lake.json_zone.location.path).glob(
        "year=2025/month=01/day=01/part-*"
    )
    assert json.loads(file.read_text()) == {
        "sequence_number": 1,
        "batch_id": 1,
        "user_id": "a",
        "cdc_type": "I",
        "processing_timestamp": "2025-01-01 00:00:00",
        "user_attributes": {"partner_id": "1"},
    }
    assert_same_rows(lake.record_errors.read(), [(*RECORDS[2], "no_event_name")])


def test_retry_completes_partial_write_without_duplicates(spark, lake):
    with failure_in(Zone, "deliver", lambda zone, *_: zone == lake.json_zone):
        land_feed(feed(spark, *RECORDS), lake, "first")
    assert lake.json_zone.read().isEmpty()
    land_feed(feed(spark, *RECORDS), lake, "first")
    assert_same_rows(read_json_zone(lake), lake.parquet_zone(*RECORD_IDS).read())
    assert (lake.json_zone.read().count(), lake.record_errors.read().count()) == (2, 1)


def test_delivery_preserves_raw_lines_and_is_idempotent(spark, lake):
    lines = [
        ("json", " not JSON "),
        ("json", ""),
        ("json", "a\rb"),
        ("parquet", "[]"),
        ("parquet", "{}"),
        ("x", "{}"),
    ]
    df = make_df(
        spark,
        DELIVERY_LINES.schema,
        [(i, sink, day(3), text) for i, (sink, text) in enumerate(lines)],
    )
    for _ in range(2):
        delivery.deliver_lines(df, lake, "first")
    assert_same_rows(
        lake.json_zone.read().select("line_text", "day"),
        [(" not JSON ", "03"), ("", "03")],
    )
    assert delivery.destinations(lake)["parquet"].read().count() == 1
    errors_df = lake.line_errors.read().select("line_text", "reason")
    assert_same_rows(
        errors_df,
        [("a\rb", "line_break"), ("[]", "not_object"), ("{}", "unknown_sink")],
    )


def test_json_files_roll_over_near_size_limit(spark, lake):
    df = make_df(
        spark,
        DELIVERY_LINES.schema,
        [(i, "json", day(1), "x" * 1023) for i in range(2500)],
    )
    delivery.deliver_lines(df, lake, "first")
    sizes = sorted(file.length for file in lake.json_zone.file_sizes().collect())
    assert sizes[1:] == [delivery.FILE_BYTES["json"]] * 2


def test_wire_format_unpacks_to_change_feed_and_preserves_malformed_input(spark):
    keys = {"user_id": {"S": "a"}}
    change = {
        "SequenceNumber": "70",
        "ApproximateCreationDateTime": 1_735_689_600.0,
        "Keys": keys,
        "OldImage": keys,
    }
    records = [
        {"eventName": "REMOVE", "dynamodb": change},
        {
            "eventName": "INSERT",
            "dynamodb": {"SequenceNumber": "9" * 30, "NewImage": keys},
        },
        {"eventName": "INSERT"},
    ]
    bodies = [json.dumps({"Records": records}), '{"Records": [{', '{"Records": []}']
    batches = [(batch_id, day(2), body) for batch_id, body in enumerate(bodies)]
    unpacked_df = unpack_record_batches(make_df(spark, RECORD_BATCHES.schema, batches))
    keys_json = '{"user_id":{"S":"a"}}'
    assert (
        unpacked_df.dtypes == spark.createDataFrame([], RAW_CHANGE_FEED.schema).dtypes
    )
    assert to_tuples(unpacked_df) == [
        ("000000000270", 0, 0, day(2), day(1), "REMOVE", keys_json, None, keys_json),
        (
            "0000000030" + "9" * 30,
            0,
            1,
            day(2),
            day(2),
            "INSERT",
            None,
            keys_json,
            None,
        ),
        ("", 0, 2, day(2), day(2), None, None, '{"eventName":"INSERT"}', None),
        ("", 1, -1, day(2), day(2), None, None, bodies[1], None),
    ]


def test_deduplicates_redelivered_records_by_long_sequence_number(spark):
    first_batch = [(10**21, "a", 1), (10**21 + 1, "a", 2)]
    second_batch = [(9 * 10**21, "a", 3), (10**39, "a", 4)]
    bodies = [
        make_batch_body(*first_batch),
        make_batch_body(*second_batch, (f"00{10**21}", "a", 9)),
    ]
    batches_df = make_df(
        spark,
        RECORD_BATCHES.schema,
        [(i, day(1), body) for i, body in enumerate(bodies)],
    )
    history_df = source_history(unpack_record_batches(batches_df))
    assert_same_rows(
        history_df.select("partner_id", "is_current"),
        [(1, False), (2, False), (3, False), (4, True)],
    )


def test_backfill_resumes_after_failure_and_adds_each_missing_record_once(spark, lake):
    def make_line(user_id, payload):
        return f'{{"user_id": "{user_id}", "user_attributes": {payload}}}'

    existing = [
        make_line("a", '{"n": 1E2, "m": [1.50, -0.0, 25e-6], "s": "1E2"}'),
        make_line("long", 10**45 + 1),
    ]
    equivalent_line = make_line("a", '{"s":"1\\u00452","m":[15e-1,0,0.000025],"n":100}')
    missing = [
        (3, make_line("b", "{}")),
        (2, make_line("b", "{ }")),
        (4, make_line("long", 10**45 + 2)),
        *[(5, "\ufeff{}")] * 2,
    ]
    rows = [("parquet", day(1), text) for text in existing]
    rows += [
        ("json", day(day_num), text)
        for day_num, text in [(1, equivalent_line), *missing]
    ]
    delivery.deliver_lines(
        make_df(
            spark, DELIVERY_LINES.schema, [(i, *row) for i, row in enumerate(rows)]
        ),
        lake,
        "all",
    )
    zone = lake.parquet_zone("line_id")
    files_before = list_data_files(zone.location)

    with failure_in(Location, "move_to", lambda source, _: source.name == "day=04"):
        backfill_parquet_zone(lake)
    assert_same_rows(
        backfill_parquet_zone(lake).select("user_id", "json_copies"), [("long", 1)]
    )
    assert backfill_parquet_zone(lake).isEmpty()
    assert_same_rows(
        zone.read().where("line_id is null").select("user_id", "day"),
        [("b", "02"), ("long", "04")],
    )
    assert files_before < list_data_files(zone.location)
    assert_same_rows(
        unconvertible_lines(lake).read().select("line_text", "reason"),
        [("\ufeff{}", "malformed")] * 2,
    )
