"""Tests for table storage: merge semantics, write amplification and failure recovery."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.helpers import (
    assert_same_rows,
    day,
    failure_in,
    make_df,
    get_physical_plan,
    count_rows_on_disk,
    setting,
)
from varve.operators.joins import BROADCAST_SETTING
from varve.operators.quality import SchemaMismatch
from varve.sources import tables
from varve.sources.locations import Location

# Three rows in three different weeks.
A = ("a", day(1), 1)
B = ("b", day(8), 1)
C = ("c", day(15), 1)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(
        spark, "id string, time timestamp_ntz, rank bigint", values
    )


@pytest.fixture
def table(lake, rows):
    seeded_table = lake.table("curated", "things", ["id"], "time")
    seeded_table.replace(rows(A, B, C))
    return seeded_table


def test_missing_table_is_distinct_from_empty_table(spark, lake, rows):
    table = lake.table("curated", "things", ["id"], "time")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(rows())
    assert table.exists()
    assert table.read().dtypes == spark.table(table.name).dtypes == rows().dtypes
    assert spark.table(table.name).isEmpty()


def test_upsert_writes_only_the_incoming_rows(spark, table, rows):
    before_df = table.read()
    moved_row = ("a", day(22), 0)
    undated_row = ("d", None, 0)
    table.upsert(rows(moved_row, undated_row))
    assert_same_rows(table.read(), [moved_row, B, C, undated_row])
    assert_same_rows(spark.table(table.name), table.read())
    assert "hashpartitioning" not in get_physical_plan(
        spark.table(table.name)
    ) + get_physical_plan(table.read())
    assert count_rows_on_disk(table.location) == 5
    assert_same_rows(before_df, [A, B, C])


def test_fold_rewrites_only_directories_with_masked_rows(spark, table, rows):
    table.append(rows(("d", day(8), 1), ("e", day(8), 1)))
    table.upsert(rows(("d", day(1), 2)))
    count_before = count_rows_on_disk(table.location)
    table.fold()
    assert count_rows_on_disk(table.location) == count_before + 1
    for stored_df in (table.read(), spark.table(table.name)):
        assert_same_rows(stored_df, [A, B, C, ("d", day(1), 2), ("e", day(8), 1)])
        assert "Join" not in get_physical_plan(stored_df)


def test_delete_masks_are_compacted_when_large_relative_to_data(spark, table):
    def generate_df(count, rank):
        return spark.range(count).selectExpr(
            "md5(string(id)) AS id", "null::timestamp_ntz AS time", f"{rank}L AS rank"
        )

    table.replace(generate_df(20_000, 1))
    with setting(spark, BROADCAST_SETTING, 0):
        for count, is_compacted in ((100, False), (10_000, True)):
            table.upsert(generate_df(count, 2))
            assert ("Join" not in get_physical_plan(table.read())) == is_compacted
            assert_same_rows(
                table.read().groupBy("rank").count(), [(1, 20_000 - count), (2, count)]
            )


def test_delete_masks_over_threshold_are_not_broadcast_regardless_of_spark_estimate(
    spark, table, rows
):
    table.upsert(rows(("a", day(1), 2)))
    with setting(spark, BROADCAST_SETTING, 100):
        assert "Broadcast" not in get_physical_plan(table.read())
        assert_same_rows(table.read(), [("a", day(1), 2), B, C])


def test_upsert_since_does_not_mask_earlier_weeks(table, rows):
    table.upsert(rows(("c", day(1), 2)), since=day(15))
    assert "Join" not in get_physical_plan(table.read_weeks(table.weeks()[:2]))
    assert_same_rows(table.read(), [A, B, ("c", day(1), 2)])
    assert table.read(since=day(15)).isEmpty()


def test_rewriting_all_copies_does_not_restore_deleted_rows(table, rows):
    table.delete(rows(A))
    copies = table.open_all_copies()
    copies.rewrite(copies.folders_of(copies.read()))
    assert_same_rows(table.read(), [B, C])


def test_upsert_keeps_latest_row_regardless_of_arrival_order(table, rows):
    older = ("a", day(2), 0)
    equal = ("b", day(2), 1)
    newer = ("c", day(2), 2)
    table.upsert(rows(older, equal, newer), newest_by=["rank"])
    assert_same_rows(table.read(), [A, B, newer])


def test_upsert_of_mostly_new_keys_does_not_rewrite_existing_rows(spark, table, rows):
    def generate_rows(ids, rank):
        return [(f"key-{i}", day(1), rank) for i in ids]

    table.replace(rows(*generate_rows(range(1000), 1)))
    with setting(spark, BROADCAST_SETTING, 0):
        for _ in range(2):
            table.upsert(
                rows(*generate_rows(range(5), 0), *generate_rows(range(990, 2000), 2)),
                newest_by=["rank"],
            )
            assert count_rows_on_disk(table.location) == 3 + 1000 + 1010
        for stored_df in (table.read(), spark.table(table.name)):
            assert_same_rows(
                stored_df,
                [*generate_rows(range(990), 1), *generate_rows(range(990, 2000), 2)],
            )


def test_insert_new_skips_existing_keys(table, rows):
    table = replace(table, key_fixes_time=True)
    table.insert_new(rows(("a", day(1), 9), ("a", day(1), 9), ("d", day(1), 9)))
    assert_same_rows(table.read(), [A, B, C, ("d", day(1), 9)])


def test_deletes_rows_standalone_or_within_upsert(table, rows):
    table.upsert(rows(("a", day(1), 2)), delete=rows(B))
    assert_same_rows(table.read(), [("a", day(1), 2), C])
    table.delete(rows(C))
    assert_same_rows(table.read(), [("a", day(1), 2)])
    table.insert_new(rows(C))
    assert_same_rows(table.read(), [("a", day(1), 2), C])


def test_read_since_prunes_earlier_weeks_and_pushes_down_day_filter(table):
    recent_df = table.read(since=day(9))
    assert "GreaterThanOrEqual(stored_day,2025-01-09)" in get_physical_plan(recent_df)
    assert_same_rows(recent_df, [C])
    assert len(recent_df.inputFiles()) == 2


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(table, rows):
    with failure_in(Location, "publish_text"):
        table.upsert(rows(("a", day(1), 2)))
    assert_same_rows(table.read(), [A, B, C])
    table.upsert(rows(("a", day(1), 2)))
    assert_same_rows(table.read(), [("a", day(1), 2), B, C])


def test_second_writer_of_a_version_fails(folder):
    (folder / "version").publish_text("first")
    with pytest.raises(FileExistsError):
        (folder / "version").publish_text("second")
    assert (folder / "version").read_text() == "first"


def test_schema_mismatch_is_rejected_before_writing(table, rows):
    paths_before = set(Path(table.location.path).rglob("*"))
    for write in (table.append, table.upsert, table.insert_new):
        with pytest.raises(SchemaMismatch, match="rank"):
            write(rows(A).drop("rank"))
    assert set(Path(table.location.path).rglob("*")) == paths_before


def test_frequent_small_appends_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_WEEK", 2)
    new_rows = [(f"new-{i}", day(1), i) for i in range(6)]
    for row in new_rows:
        table.append(rows(row))
    assert_same_rows(table.read(), [A, B, C, *new_rows])
    assert len(table.read().inputFiles()) == 4


def test_frequent_upserts_are_compacted_and_keep_latest_row(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_WEEK", 2)
    monkeypatch.setattr(tables, "MAX_MASK_FOLDERS", 2)
    for rank, key in enumerate("abab"):
        table.upsert(rows((key, day(22), rank)))
    for stored_df in (table.read(), spark.table(table.name)):
        assert_same_rows(stored_df, [("a", day(22), 2), ("b", day(22), 3), C])


def test_superseded_lists_only_unreferenced_directories(table, rows):
    original_files = table.read().inputFiles()
    table.upsert(rows(("a", day(1), 2)))
    assert not table.superseded()
    table.fold()
    (superseded_dir,) = table.superseded()
    assert any(superseded_dir in file for file in original_files)
    assert not any(superseded_dir in file for file in table.read().inputFiles())


def test_catalog_tracks_schema_changes_and_resyncs_after_failure(spark, table, rows):
    table.replace(rows(A).withColumn("rank", lit("first")))
    with failure_in(tables, "register_partitions"):
        table.append(rows(B).withColumn("rank", lit("second")))
    assert_same_rows(spark.table(table.name).select("rank"), [("first",)])
    table.append(rows(C).withColumn("rank", lit("third")))
    assert_same_rows(
        spark.table(table.name).select("rank"), [("first",), ("second",), ("third",)]
    )
