"""Tests for corrections and erasure: stored results, failure recovery and idempotency."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, dayofmonth

from tests.helpers import (
    assert_same_rows,
    day,
    failure_in,
    landed,
    landing,
    setting,
    shuffles_of_writes,
    to_tuples,
)
from varve.functions.times import date_parts
from varve.operators import joins
from varve.operators.scd import audit_history
from varve.plans import corrections, erasure
from varve.plans.dimensions import Strategy, refresh_scd2
from varve.plans.entity import Attribute
from varve.plans.models import run_models
from varve.plans.staging import refresh_staging, staged_changes
from varve.sources.inputs import USER_LANDING
from varve.sources.locations import Location
from varve.sources.tables import Table
from varve.sources.zones import Zone


def read_users_on_disk(root: Location) -> set[str]:
    """Return the user IDs in all Parquet files under ``root``, including hidden and superseded files."""
    tables = (
        pq.ParquetFile(file).read() for file in Path(root.path).rglob("*.parquet")
    )
    return {
        user
        for table in tables
        if "user_id" in table.column_names
        for user in table["user_id"].to_pylist()
    }


def test_repair_fixes_history_built_with_append_strategy(spark, lake):
    rows = [landed(1, "a", 1), landed(2, "b", 1), landed(3, "a", 2)]
    for count in (2, 3):
        run_models(landing(spark, *rows[:count]), lake, strategy=Strategy.APPEND)
    with failure_in(Location, "publish_text"):
        corrections.repair_history(lake)
    assert to_tuples(
        audit_history(lake.scd2.read(), ["user_id"], "user_scd2_id").select("user_id")
    ) == [("a",)]

    corrections.repair_history(lake)
    assert corrections.history_drift(lake, landing(spark, *rows)).isEmpty()
    repaired_df = lake.scd2.read()
    assert corrections.repair_history(lake).where("copies_removed > 0").isEmpty()
    assert_same_rows(lake.scd2.read(), repaired_df)


def test_rollback_rebuilds_history_from_remaining_files(spark, lake):
    retained_rows = [landed(1, "a", 1), landed(2, "a", 9, partner=2), landed(3, "c", 1)]
    rollback_rows = [
        landed(4, "a", 5),
        landed(5, "a", 9, partner=3),
        landed(6, "a", 16),
        landed(7, "b", 1),
    ]
    landing_df = landing(spark, *retained_rows, *rollback_rows)
    rollback_files_df = landing(spark, *rollback_rows).select("file_path")
    refresh_scd2(staged_changes(landing_df), lake, day(20))

    affected_df = corrections.roll_back_files(
        lake, landing_df, rollback_files_df, day(21)
    )
    assert_same_rows(
        affected_df.groupBy("action").count(), [("removed", 3), ("altered", 2)]
    )
    assert corrections.history_drift(lake, landing(spark, *retained_rows)).isEmpty()
    before_df = lake.scd2.read()
    assert corrections.roll_back_files(
        lake, landing_df, rollback_files_df, day(22)
    ).isEmpty()
    assert_same_rows(lake.scd2.read(), before_df)


def test_backfilled_attribute_is_preserved_by_later_runs(spark, lake):
    def with_town(row, town):
        return (*row[:4], json.dumps({"site": {"town": town}}), *row[5:])

    rows = [
        with_town(landed(1, "a", 1), "A"),
        with_town(landed(2, "a", 2), 7),
        with_town(landed(3, "a", 3), "C"),
    ]
    town = Attribute("town", "string", path=("site", "town"))
    run_models(landing(spark, *rows[:2]), lake)
    with failure_in(Location, "publish_text"):
        corrections.backfill_attributes(lake, landing(spark, *rows[:2]), [town])
    assert lake.scd2.read().count() == 2

    corrections.backfill_attributes(lake, landing(spark, *rows[:2]), [town])
    run_models(
        landing(spark, *rows), replace(lake, entity=lake.entity.also_tracking(town))
    )
    assert_same_rows(
        lake.scd2.read().select("valid_from", "town"),
        [(day(1), "A"), (day(2), None), (day(3), "C")],
    )
    assert_same_rows(lake.scd1.read().select("town"), [("C",)])


def test_replay_moves_quarantined_rows_to_staging_exactly_once(spark, lake):
    iso_timestamp_row = (
        3,
        "b",
        "U",
        "2025-01-02T00:00:00Z",
        '{"partner_id": 5}',
        "file-3",
        day(2),
    )
    landing_df = landing(
        spark,
        landed(1, "a", 1),
        landed(2, "a", 1, partner="n/a"),
        iso_timestamp_row,
        landed(4, None, 1),
    )
    refresh_staging(landing_df, lake, day(20))
    with failure_in(Table, "delete"):
        corrections.replay_quarantine(lake, landing_df, day(21))
    assert lake.quarantine.read().count() == 3
    for day_num in (21, 22):
        corrections.replay_quarantine(lake, landing_df, day(day_num))
        staged_df = lake.staging.read().select("user_id", "partner_id", "loaded_at")
        assert_same_rows(staged_df, [("a", None, day(21)), ("b", 5, day(21))])
        assert_same_rows(lake.quarantine.read().select("landing_seq"), [(4,)])

    run_models(landing_df, lake, models=["scd1"], full_refresh=True)
    assert_same_rows(
        lake.scd1.read().select("user_id", "partner_id"), [("a", None), ("b", 5)]
    )
    assert not lake.scd2.exists()


def test_replayed_row_is_not_superseded_by_unstaged_late_row(spark, lake):
    invalid_rows = [
        landed(2, "a", 1, partner="n/a"),
        landed(3, "b", 1, partner="n/a"),
        landed(4, "c", 1, partner="n/a"),
    ]
    early_rows = [
        landed(1, "b", 1),
        *invalid_rows,
        landed(5, "c", 1),
        landed(6, "d", 9),
    ]
    late_rows = [landed(7, "a", 1), landed(8, "b", 1)]
    for rows in (early_rows, late_rows):
        run_models(landing(spark, *rows), lake, models=["staging"])
    outcomes_df = corrections.replay_quarantine(
        lake, landing(spark, *early_rows, *late_rows), day(21)
    )
    assert_same_rows(
        outcomes_df.select("landing_seq", "outcome"),
        [(2, "inserted"), (3, "replaced"), (4, "superseded")],
    )
    assert_same_rows(
        lake.staging.read().select("file_path"),
        [(f"file-{seq}",) for seq in (2, 3, 5, 6)],
    )


def test_interrupted_erasure_removes_all_copies_on_retry(spark, lake):
    expired_rows = [
        landed(1, "due", 1),
        landed(2, "due", 2, partner="n/a"),
        landed(3, "due", 3, kind="D"),
    ]
    retained_rows = [
        landed(4, "back", 1, kind="D"),
        landed(5, "back", 3),
        landed(6, "recent", 9, kind="D"),
    ]
    landing_df = landing(spark, *expired_rows, *retained_rows)
    zone = Zone(lake.root / "copy", USER_LANDING.schema)
    zone.deliver(landing_df.withColumns(date_parts(col("landed_at"))), "all")
    run_models(landing_df.where(dayofmonth("landed_at") < 3), lake)
    run_models(landing_df, lake)
    expected = [
        to_tuples(spark.table(table.name).where("user_id != 'due'"))
        for table in lake.model_tables
    ]

    with failure_in(Zone, "overwrite_partitions", lambda target, _: target == zone):
        erasure.erase_deleted(lake, zone, deleted_before=day(9))
    assert "due" in read_users_on_disk(lake.root)
    erasure.erase_deleted(lake, zone, deleted_before=day(9))

    assert read_users_on_disk(lake.root) == {"back", "recent"}
    assert_same_rows(zone.read().select(zone.schema.names), retained_rows)
    for table, expected_rows in zip(lake.model_tables, expected, strict=True):
        assert_same_rows(table.read(), expected_rows)
        assert_same_rows(spark.table(table.name), expected_rows)
    receipts_df = erasure.erasure_receipts(lake).read().where("erased_at is not null")
    assert_same_rows(
        receipts_df.select("deleted_at", "landing_rows", "file_count", "version_count"),
        [(day(3), 3, 3, 2)],
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0], ids=["few_ids", "many_ids"])
def test_erasure_rewrites_retained_rows_without_shuffle(
    spark, lake, monkeypatch, broadcast_bytes
):
    # A filter this small yields false positives for users who are not due for erasure.
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1, raising=False)
    expired_rows = [landed(i, f"due-{i}", 1, kind="D") for i in range(30)]
    retained_rows = [
        landed(30, None, 1),
        *(landed(i, f"user-{i}", 1 + i % 2) for i in range(31, 200)),
    ]
    landing_df = landing(spark, *expired_rows, *retained_rows)
    zone = Zone(lake.root / "copy", USER_LANDING.schema)
    zone.deliver(landing_df.withColumns(date_parts(col("landed_at"))), "all")
    run_models(landing_df, lake)
    with setting(spark, joins.BROADCAST_SETTING, broadcast_bytes), shuffles_of_writes(
        lake.root, "save"
    ) as shuffles:
        erasure.erase_deleted(lake, zone, deleted_before=day(9))
    assert shuffles == [0] * 4
    assert_same_rows(zone.read().select(zone.schema.names), retained_rows)
    assert read_users_on_disk(lake.root) == {row[1] for row in retained_rows}
