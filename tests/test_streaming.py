"""Streaming results match batch results regardless of micro-batch boundaries, ordering or failure point."""

import time
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    make_change_record,
    day,
    failure_in,
    make_df,
    landed,
    landing,
    make_batch_body,
)
from tests.odd_tables import EdgeCaseRowGenerator
from varve.functions.times import OPEN_END_DATE
from varve.plans import wire_history
from varve.plans.activity import build_activity_facts, fact_table, rekey_facts
from varve.plans.buffers import FLUSH_LIMITS, Buffers, Limit, flush_log
from varve.plans.dimensions import merge_scd2, refresh_scd2, type1_rows, type2_rows
from varve.plans.notifications import partition_statistics
from varve.plans.staging import validate_rows, staged_changes, valid_changes
from varve.sources.inputs import (
    CHANGE_FEED,
    DELIVERY_LINES,
    OBJECT_EVENTS,
    RECORD_BATCHES,
    USER_ACTIVITY,
    USER_LANDING,
)
from varve.sources.locations import Location
from varve.sources.zones import Zone
from varve.streaming import landing as landing_streams
from varve.streaming import models as model_streams


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes each list of rows to a file and returns a stream reading one file per batch."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_stream(source, *batches):
        for rows in batches:
            pq.write_table(
                make_arrow_table(source.schema, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        return source.stream(spark, str(input_dir), files_per_batch=1)

    return write_and_stream


def test_out_of_order_stream_matches_full_refresh(spark, lake, arrive):
    generator = EdgeCaseRowGenerator(seed=11)
    rows = [row for i in range(1500) for row in generator.landing(i)]
    generator.shuffle(rows)
    batches = [rows[:500], rows[500:1000], rows[400:600] + rows[1000:]]
    model_streams.start_models(arrive(USER_LANDING, *batches), lake).awaitTermination()

    staged_df = staged_changes(landing(spark, *rows))
    rejected_df = (
        validate_rows(landing(spark, *rows))
        .where("failed_column is not null")
        .select("landing_seq")
    )
    expected_dfs = [
        staged_df,
        rejected_df,
        type1_rows(staged_df),
        type2_rows(staged_df),
    ]
    for table, expected_df in zip(lake.model_tables, expected_dfs, strict=True):
        assert_same_rows(table.read().select(expected_df.columns), expected_df)


def test_partially_committed_batch_is_retried_without_duplicates(lake, arrive):
    records = [
        make_change_record(2, "a", 2),
        make_change_record(3, "b", 2, partner="n/a"),
        make_change_record(4, "c", 2, event=None),
    ]
    with failure_in(
        Location,
        "publish_text",
        lambda file, _: file.parent.parent == lake.scd2.location,
    ):
        model_streams.start_models_from_feed(
            arrive(CHANGE_FEED, records), lake
        ).awaitTermination()
    assert lake.scd1.exists()
    assert not lake.scd2.exists()

    model_streams.start_models_from_feed(
        arrive(CHANGE_FEED, [make_change_record(1, "a", 1)]), lake
    ).awaitTermination()
    stores = [
        lake.json_zone,
        lake.parquet_zone(),
        lake.record_errors,
        *lake.model_tables,
    ]
    assert [store.read().count() for store in stores] == [3, 3, 1, 2, 1, 1, 2]
    assert_same_rows(
        lake.scd2.read().select("valid_from", "valid_to"),
        [(day(1), day(2)), (day(2), OPEN_END_DATE)],
    )


def test_restart_reads_only_new_files_and_logs_each_batch(lake, arrive, caplog):
    caplog.set_level("INFO", "varve")
    for records in (
        [make_change_record(1, "a", 1), make_change_record(2, "a", 1, event=None)],
        [make_change_record(3, "a", 1)],
    ):
        landing_streams.start_landing(
            arrive(CHANGE_FEED, records), lake
        ).awaitTermination()
    batch_logs = [
        message.partition(": ")[2]
        for message in caplog.messages
        if message.startswith("delivery")
    ]
    assert batch_logs == [
        "received 2, landed 1, failed 1",
        "received 1, landed 1, failed 0",
    ]


def test_continuous_stream_stays_active_after_flush(lake, arrive):
    query = landing_streams.start_landing(
        arrive(CHANGE_FEED, [make_change_record(1, "a", 1)]), lake, continuous=True
    )
    try:
        while query.lastProgress is None:
            assert not query.awaitTermination(0.2)
        assert not query.awaitTermination(1)
        assert lake.parquet_zone().read().count() == 1
    finally:
        query.stop()


def test_deduplicates_redelivered_records_across_restarts(lake, arrive):
    original = make_change_record(1, "a", 1)
    other = make_change_record(1, "a", 1, event=None)
    redelivered = (original[0], 99, day(300), *original[3:])
    for records in ([original, original], [redelivered, other]):
        landing_streams.start_deduplication(
            arrive(CHANGE_FEED, records), lake
        ).awaitTermination()
    assert_same_rows(
        landing_streams.get_change_log_table(lake).read().select("event_name"),
        [("MODIFY",), (None,)],
    )


def test_late_record_is_counted_in_its_event_time_window(lake, arrive):
    late_record = (2, 2, day(30), *make_change_record(2, "a", 1)[3:])
    for records in (
        [make_change_record(1, "a", 1), make_change_record(3, "a", 29)],
        [late_record],
    ):
        landing_streams.start_change_rates(
            arrive(CHANGE_FEED, records), lake
        ).awaitTermination()
    expected = [(day(1), "U", 2, 1, 29 * 86_400), (day(29), "U", 1, 0, 0)]
    assert_same_rows(landing_streams.get_change_rates_table(lake).read(), expected)


def test_file_size_comes_from_latest_notification(spark, lake, arrive):
    event_fields = (
        "object.store",
        "Object Created",
        "lake-main",
        "user-parquet/year=2025/month=01/day=01/file",
    )
    for event in ((2, day(2), *event_fields, 20), (1, day(1), *event_fields, 10)):
        landing_streams.start_catalog_refresh(
            arrive(OBJECT_EVENTS, [event]), lake
        ).awaitTermination()
    assert_same_rows(
        partition_statistics(lake).read(), [("2025", "01", "01", 1, 20, day(1), day(2))]
    )
    assert spark.sql(f"SHOW PARTITIONS {lake.landing_table}").count() == 1


def test_activity_is_deduplicated_and_joined_to_point_in_time_version(
    spark, lake, arrive
):
    refresh_scd2(
        staged_changes(
            landing(spark, landed(1, "a", 2), landed(2, "a", 16, partner=2))
        ),
        lake,
        day(20),
    )
    recent = (1, "a", day(16), "visit", None)
    undated = (2, "a", None, "visit", None)
    older = [(3, "a", day(15), "visit", None), (4, "a", day(1), "visit", None)]
    stream_df = arrive(USER_ACTIVITY, [recent, undated], [recent, undated, *older])
    model_streams.start_facts(stream_df, lake).awaitTermination()
    expected = [
        (1, "matched", 2),
        (2, "incomplete", None),
        (3, "matched", 1),
        (4, "outside_history", None),
    ]
    assert_same_rows(
        fact_table(lake).read().select("activity_id", "match_status", "partner_id"),
        expected,
    )


def test_rekey_facts_is_atomic_and_idempotent(spark, lake):
    merge_scd2(
        valid_changes(landing(spark, landed(1, "a", 1), landed(2, "c", 1))),
        lake,
        day(20),
    )
    activities = [
        (i, user, day(day_num), "visit", None)
        for i, (user, day_num) in enumerate(zip("aabc", (2, 5, 1, 5)))
    ]
    facts = fact_table(lake)
    facts.replace(
        build_activity_facts(
            make_df(spark, USER_ACTIVITY.schema, activities), lake.scd2.read()
        )
    )
    before_df = facts.read()
    late_rows = [landed(3, "a", 5), landed(4, "b", 9), landed(5, "c", 1, partner=2)]
    merge_scd2(valid_changes(landing(spark, *late_rows)), lake, day(21))
    with failure_in(Location, "publish_text"):
        rekey_facts(lake, day(21))
    assert_same_rows(facts.read(), before_df)

    corrected_df = rekey_facts(lake, day(21)).select(
        "activity_id", "old.match_status", "match_status", "partner_id"
    )
    expected = [
        (1, "matched", "matched", 1),
        (2, "unknown_user", "outside_history", None),
        (3, "matched", "matched", 2),
    ]
    assert_same_rows(corrected_df.toDF("id", "old", "new", "partner"), expected)
    assert rekey_facts(lake).isEmpty()
    assert facts.read().count() == 4


def test_wire_history_handles_out_of_order_batches_and_recovers_from_failure(
    lake, arrive
):
    # The second body is deliberately truncated.
    first_batch = [
        (1, day(1), make_batch_body((10**30, "a", 1), ("x", "a", 5), (7, "b", "n/a"))),
        (2, day(1), '{"Records": ['),
    ]
    later_batch = [
        (3, day(2), make_batch_body((f"0{10**30}", "a", 9), (99, "a", 2), (0, "a", 3)))
    ]
    model_streams.start_source_history(
        arrive(RECORD_BATCHES, later_batch), lake
    ).awaitTermination()
    current_table = wire_history.current_table(lake)
    with failure_in(
        Location,
        "publish_text",
        lambda file, _: file.parent.parent == current_table.location,
    ):
        model_streams.start_source_history(
            arrive(RECORD_BATCHES, first_batch), lake
        ).awaitTermination()
    model_streams.start_source_history(
        arrive(RECORD_BATCHES, later_batch), lake
    ).awaitTermination()

    history_df = wire_history.read_history(lake).select(
        "sequence_number", "partner_id", "next_sequence"
    )
    assert_same_rows(
        history_df, [("0", 3, "99"), ("99", 2, str(10**30)), (str(10**30), 1, None)]
    )
    assert_same_rows(current_table.read().select("user_id", "partner_id"), [("a", 1)])
    reasons_df = wire_history.rejects_table(lake).read().select("reason")
    assert_same_rows(
        reasons_df,
        [("no_sequence_number",), ("invalid_partner_id",), ("unreadable_body",)],
    )


def wait_for_flushes(timeout_seconds, query, lake):
    """Wait for the first flush, stop the query, and return the flush log and the elapsed seconds."""
    start_time = time.monotonic()
    try:
        while flush_log(lake).read().isEmpty():
            assert (
                not query.awaitTermination(0.3)
                and time.monotonic() - start_time < timeout_seconds
            )
    finally:
        query.stop()
    return (
        flush_log(lake).read().select("cause", "line_count"),
        time.monotonic() - start_time,
    )


def test_buffer_flushes_at_size_limit_before_max_age(lake, arrive):
    lines_df = arrive(
        DELIVERY_LINES, [(i, "json", day(1), "x" * 1023) for i in range(1100)]
    )
    flushes_df, _ = wait_for_flushes(
        45, landing_streams.start_delivery(lines_df, lake, continuous=True), lake
    )
    assert_same_rows(flushes_df, [("size", 1024)])
    assert lake.json_zone.read().count() == 1024


def test_buffer_flushes_at_max_age_without_new_input(lake, arrive):
    assert {limit.max_age for limit in FLUSH_LIMITS.values()} == {timedelta(seconds=60)}
    lines_df = arrive(DELIVERY_LINES, [(1, "parquet", day(1), "{}")])
    limits = dict.fromkeys(FLUSH_LIMITS, Limit(99, timedelta(seconds=8)))
    flushes_df, elapsed_seconds = wait_for_flushes(
        55, landing_streams.start_delivery(lines_df, lake, True, limits), lake
    )
    assert_same_rows(flushes_df, [("time", 1)])
    assert elapsed_seconds >= 8 and lake.parquet_zone().read().count() == 1


@pytest.mark.parametrize(
    "failing", [(Location, "publish_text"), (Zone, "release")], ids=["before", "after"]
)
def test_lines_survive_failure_before_or_after_commit_and_match_flush_log(
    spark, lake, failing
):
    limits = dict.fromkeys(FLUSH_LIMITS, Limit(4))
    payloads = "abcdefg"
    rows = [(i, "json", day(1), payload) for i, payload in enumerate(payloads)]
    first_df = make_df(spark, DELIVERY_LINES.schema, rows[:5])
    second_df = make_df(spark, DELIVERY_LINES.schema, rows[5:])
    with failure_in(*failing):
        Buffers(lake, limits).take(first_df, "first")
    buffers = Buffers(lake, limits)
    buffers.take(first_df, "first")
    buffers.take(
        second_df.union(
            make_df(spark, DELIVERY_LINES.schema, [(9, "other", day(1), "z")])
        ),
        "second",
    )
    assert (lake.json_zone.read().count(), lake.line_errors.read().count()) == (6, 1)
    buffers.flush_until()

    flushed_payloads = []
    for flush in flush_log(lake).read().orderBy("first_line_id").collect():
        (file,) = Path(lake.json_zone.location.path).glob(flush.file)
        flushed_payloads.append(
            "".join(file.read_text().split()[flush.first_row :][: flush.line_count])
        )
    assert flushed_payloads == ["ab", "cd", "ef", "g"]
    assert lake.json_zone.read().count() == len(payloads)


def test_backlog_writes_minimal_files_per_day_partition(spark, lake):
    days = [1] * 2500 + list(range(2, 8)) * 50
    rows = [(i, "json", day(day_num), f"{i:01023d}") for i, day_num in enumerate(days)]
    Buffers(lake, dict.fromkeys(FLUSH_LIMITS, Limit(1024))).take(
        make_df(spark, DELIVERY_LINES.schema, rows), "backlog"
    )
    zone_dir = Path(lake.json_zone.location.path)
    lines_by_file = {
        zone_dir / file: (zone_dir / file).read_text().split()
        for file in lake.json_zone.location.files()
    }
    assert sorted(Counter(file.parent for file in lines_by_file).values()) == [
        1
    ] * 6 + [3]

    flushes = flush_log(lake).read().collect()
    assert len(flushes) == len(rows)
    for flush in flushes:
        (file,) = zone_dir.glob(flush.file)
        assert int(lines_by_file[file][flush.first_row]) == flush.first_line_id
