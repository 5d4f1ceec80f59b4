"""Test report and audit queries on a small dataset against hand-computed results."""

import json
from datetime import date, datetime, timedelta
from hashlib import md5

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    make_change_record,
    day,
    run_queries,
)
from varve.queries import exports, landing, monitoring, reports, staging
from varve.sources import inputs

DEC_30 = day(-1)
NEW_YEARS_EVE = datetime(2024, 12, 31, 23, 59, 59)
FEB_1 = day(32)
JAN_19_END = day(20) - timedelta(seconds=1)
JAN_31_END = FEB_1 - timedelta(seconds=1)
FOLDER = "user-parquet/year=2025/month=01/day=01"
ONE, TWO, THREE, EMPTY = (
    f"lake-main/{FOLDER}/{name}" for name in ("one", "two", "three", "empty")
)


def row(seq, user_id, timestamp, file_path, partner_id=None, program_id=None, kind="U"):
    """Build a landing row. Files ONE, TWO and THREE arrive before scheduled runs 1, 2 and 3, respectively."""
    payload = {
        name: value
        for name, value in (("partner_id", partner_id), ("program_id", program_id))
        if value is not None
    }
    return (
        seq,
        user_id,
        kind,
        str(timestamp),
        json.dumps(payload),
        file_path,
        {ONE: day(15), TWO: day(20), THREE: FEB_1}[file_path],
    )


def make_redelivered_record(record, batch_id):
    return record[0], batch_id, day(batch_id), *record[3:]


TABLES = {
    inputs.USER_LANDING: [
        row(1, "ann", DEC_30, ONE, 1, 10),
        row(2, "ann", NEW_YEARS_EVE, ONE, 2, 10),
        # A program change that is reverted on the same day.
        row(3, "ann", day(10.25), ONE, 2, 11),
        row(4, "ann", day(10.5), ONE, 2, 10),
        row(5, "bob", DEC_30, ONE),
        row(6, "bob", DEC_30, ONE),
        row(7, "bad", day(12), ONE, "n/a"),
        # Two late-arriving rows: one exactly at the watermark, and one with the same timestamp as a staged row.
        row(8, "cy", day(10.5), TWO, 3),
        row(9, "ann", DEC_30, TWO, 4, 10),
        row(10, "bob", day(20), TWO, kind="D"),
        row(11, "ann", FEB_1, THREE, 2),
    ],
    inputs.USER_ACTIVITY: [
        *[(1, "ann", DEC_30, "payment", 100)] * 2,
        (2, "ann", NEW_YEARS_EVE, "refund", -30),
        (3, None, day(1), "visit", None),
        (4, "ann", None, "payment", 5),
    ],
    inputs.SETTING_DOCS: [
        ("01", '{"user_id": "ann", "theme": "dark", "locale": "de"}'),
        ("02", '{"user_id": "ann", "theme": "light", "alerts": {"email": true}}'),
        ("03", '{"user_id": "Ann"}'),
    ],
    inputs.DELIVERY_LINES: [
        (seq, sink, day(1), text)
        for seq, (sink, text) in enumerate(
            [
                ("json", "a"),
                ("parquet", "a"),
                ("json", "b"),
                ("parquet", "b "),
                *[("json", "")] * 2,
                ("parquet", ""),
            ]
        )
    ],
    inputs.OBJECT_EVENTS: [
        (
            event_id,
            day(event_day),
            "object.store",
            "Object Created",
            "lake-main",
            f"{FOLDER}/{name}",
            1,
        )
        for event_id, event_day, name in [
            (1, 2, "one"),
            (1, 2, "one"),
            (2, 1, "one"),
            (3, 3, "two"),
            (4, 4, "empty"),
        ]
    ],
    inputs.CHANGE_FEED: [
        make_change_record(1, "ann", 1, partner=1, event="INSERT"),
        make_redelivered_record(make_change_record(2, "ann", 1, partner=2), 1),
        make_redelivered_record(make_change_record(2, "ann", 1, partner=2), 5),
        make_redelivered_record(make_change_record(3, "ann", 4, event="REMOVE"), 5),
        make_redelivered_record(make_change_record(4, "", 4), 5),
        make_change_record(5, "bob", 5, event=None),
    ],
}

# Maps each query to the columns to compare (None for all) and the expected rows.
EXPECTED = {
    reports.users_as_of: (
        ["as_of", "user_id", "partner_id", "valid_from"],
        [
            (NEW_YEARS_EVE, "ann", 2, NEW_YEARS_EVE),
            (NEW_YEARS_EVE, "bob", None, DEC_30),
            (JAN_19_END, "ann", 2, day(10.5)),
            (JAN_19_END, "bob", None, DEC_30),
            (JAN_19_END, "cy", 3, day(10.5)),
            (JAN_31_END, "ann", 2, day(10.5)),
            (JAN_31_END, "cy", 3, day(10.5)),
        ],
    ),
    reports.snapshot_diff: (
        ["user_id", "change_kind", "changed_columns", "partner_id"],
        [
            ("ann", "changed", ["program_id"], 2),
            ("bob", "removed", [], None),
            ("cy", "added", [], 3),
        ],
    ),
    reports.snapshot_restatements: (
        ["user_id", "then_updated_at", "now_updated_at", "now_partner_id"],
        [("cy", None, day(10.5), 3)],
    ),
    reports.attribute_change_log: (
        None,
        [
            ("ann", NEW_YEARS_EVE, "partner_id", "4", "2"),
            ("ann", day(10.25), "program_id", "10", "11"),
            ("ann", day(10.5), "program_id", "11", "10"),
            ("ann", FEB_1, "program_id", "10", None),
        ],
    ),
    reports.program_spells: (
        None,
        [
            ("ann", DEC_30, 10, day(10.25), 972_000, 2, "moved", 11),
            ("ann", day(10.25), 11, day(10.5), 21_600, 1, "moved", 10),
            ("ann", day(10.5), 10, FEB_1, 1_857_600, 1, "cleared", None),
        ],
    ),
    reports.daily_membership: (
        None,
        [
            (date(2024, 12, 30), 4, 10, 1, 1, 0),
            (date(2024, 12, 31), 4, 10, 0, 0, 1),
            (date(2024, 12, 31), 2, 10, 1, 1, 0),
            *((day(day_number).date(), 2, 10, 1, 0, 0) for day_number in range(1, 32)),
            (date(2025, 2, 1), 2, 10, 0, 0, 1),
            (date(2025, 2, 1), 2, None, 1, 1, 0),
            (date(2025, 2, 2), 2, None, 1, 0, 0),
            (date(2024, 12, 30), None, None, 1, 1, 0),
            *(
                (day(day_number).date(), None, None, 1, 0, 0)
                for day_number in range(20)
            ),
            (date(2025, 1, 20), None, None, 0, 0, 1),
            (date(2025, 1, 10), 3, None, 1, 1, 0),
            *(
                (day(day_number).date(), 3, None, 1, 0, 0)
                for day_number in range(11, 34)
            ),
        ],
    ),
    reports.activity_by_partner: (
        None,
        [
            ("as_was", date(2024, 12, 30), 4, 1, 1, 100),
            ("as_was", date(2024, 12, 30), 2, 1, 1, -30),
            ("as_was", date(2024, 12, 30), None, 1, 0, 0),
            ("as_is", date(2024, 12, 30), 2, 2, 1, 70),
            ("as_is", date(2024, 12, 30), None, 1, 0, 0),
        ],
    ),
    exports.settings_with_users: (
        None,
        [
            ("ann", "live", 2, None, 2, "02", "light", None, True),
            ("Ann", "unknown", None, None, 1, "03", None, None, None),
            ("bob", "deleted", None, None, 0, None, None, None, None),
            ("cy", "live", 3, None, 0, None, None, None, None),
        ],
    ),
    staging.incremental_run_log: (
        None,
        [
            (1, None, day(10.5), 7, 1, 0, 1, 5, 2, 2),
            (2, day(10.5), day(20), 3, 0, 2, 0, 1, 1, 0),
            (3, day(20), FEB_1, 1, 0, 0, 0, 1, 1, 0),
        ],
    ),
    staging.late_rows_dropped: (
        None,
        [
            (8, "cy", day(10.5), 2, day(10.5), 0, True),
            (9, "ann", DEC_30, 2, day(10.5), 993_600, False),
        ],
    ),
    staging.landing_file_lineage: (
        None,
        [
            (ONE, 7, 1, 2, 4, 0, DEC_30, day(10.5)),
            (TWO, 3, 0, 0, 3, 2, DEC_30, day(20)),
            (THREE, 1, 0, 0, 1, 1, FEB_1, FEB_1),
        ],
    ),
    staging.staging_duplicate_ids: (
        None,
        [
            (
                md5(b"ann|2024-12-30 00:00:00").hexdigest().upper(),
                "ann",
                DEC_30,
                2,
                2,
                2,
                9,
            ),
            (
                md5(b"bob|2024-12-30 00:00:00").hexdigest().upper(),
                "bob",
                DEC_30,
                2,
                1,
                1,
                6,
            ),
        ],
    ),
    landing.delivery_sinks_reconcile: (
        None,
        [
            (2, "b", 1, 0, "json_only"),
            (3, "b ", 0, 1, "parquet_only"),
            (4, "", 2, 1, "unequal"),
        ],
    ),
    landing.landing_files_reconcile: (
        None,
        [
            (ONE, "matched", 7, 2, day(1)),
            (TWO, "matched", 3, 1, day(3)),
            (THREE, "unannounced", 1, 0, None),
            (EMPTY, "no_rows", 0, 1, day(4)),
        ],
    ),
    monitoring.payload_schema_drift: (
        None,
        [
            (date(2025, 1, 13), "partner_id", "number", 4, 4 / 7, True),
            (date(2025, 1, 13), "partner_id", "string", 1, 1 / 7, True),
            (date(2025, 1, 13), "program_id", "number", 4, 4 / 7, True),
            (date(2025, 1, 20), "partner_id", "number", 2, 2 / 3, False),
            (date(2025, 1, 20), "program_id", "number", 1, 1 / 3, False),
            (date(2025, 1, 27), "partner_id", "number", 1, 1.0, False),
        ],
    ),
    landing.feed_batch_metrics: (
        None,
        [(1, day(1), 2, 1, 1, 0, 0, 0, 0), (5, day(5), 4, 0, 1, 1, 1, 1, 1)],
    ),
    landing.scd2_source_order: (
        [
            "sequence_number",
            "event_type",
            "partner_id",
            "valid_from",
            "valid_to",
            "is_current",
        ],
        [
            (1, "I", 1, day(1), "2025-01-01 00:00:00", False),
            (2, "U", 2, day(1), "2025-01-04 00:00:00", False),
            (3, "D", None, day(4), "9999-12-31 00:00:00", True),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("by-hand")
    for source, rows in TABLES.items():
        pq.write_table(
            make_arrow_table(source.schema, rows), input_dir / f"{source.name}.parquet"
        )
    return run_queries(spark, str(input_dir), EXPECTED)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_results(query, results):
    (columns, expected), actual = EXPECTED[query], results[query].result()
    assert_same_rows(actual.select(columns) if columns else actual, expected)


def test_flags_hourly_volume_beyond_three_stddevs_from_baseline(spark, tmp_path):
    # The baseline covers 30 weekday midnight hours. One has 30 rows, giving a mean of 1 and a variance of 30.
    counts_by_hour = {day(15): 30, day(20): 18, day(21): 17, day(25): 3, day(26): 4}
    rows = [
        (0, None, None, None, None, "file", landed_at)
        for landed_at, count in counts_by_hour.items()
        for _ in range(count)
    ]
    pq.write_table(
        make_arrow_table(inputs.USER_LANDING.schema, rows),
        tmp_path / "user_landing.parquet",
    )
    hourly_stats = monitoring.landing_volume_anomalies(spark, str(tmp_path)).collect()
    assert len(hourly_stats) == 336
    assert_same_rows(
        [
            stats
            for stats in hourly_stats
            if stats.row_count or stats.hour_start == day(22)
        ],
        [
            (day(20), 18, 1.0, 17 / 30**0.5, True),
            (day(21), 17, 1.0, 16 / 30**0.5, False),
            (day(22), 0, 1.0, -1 / 30**0.5, False),
            (day(25), 3, 0.0, 3.0, False),
            (day(26), 4, 0.0, 4.0, True),
        ],
    )
