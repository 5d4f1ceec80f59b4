"""Tests for zones: idempotent deliveries and crash-safe compaction."""

import pytest
from pyspark.sql.functions import col, lit, sha2

from tests.helpers import (
    assert_same_rows,
    list_data_files,
    failure_in,
    make_df,
    to_tuples,
)
from varve.plans.compaction import CompactionIncomplete, compact_zone
from varve.sources.locations import Location
from varve.sources.zones import Zone

ROWS = [("a", "01"), ("a", "01"), (None, "02")]


@pytest.fixture
def zone(folder):
    return Zone(folder / "zone", "text string", ["day"])


@pytest.fixture
def rows(spark):
    return make_df(spark, "text string, day string", ROWS)


def test_empty_zone_has_declared_schema(zone):
    assert zone.read().dtypes == [("text", "string"), ("day", "string")]
    assert zone.read().isEmpty()


def test_delivery_is_idempotent_per_name(zone, rows):
    assert zone.deliver(rows, "first") == zone.deliver(rows, "first")
    assert_same_rows(zone.read(), ROWS)
    zone.deliver(rows, "second")
    assert_same_rows(zone.read(), ROWS * 2)


def test_uncommitted_delivery_is_not_visible(zone, rows):
    with failure_in(Location, "publish_text"):
        zone.deliver(rows, "first")
    assert zone.read().isEmpty()
    zone.deliver(rows, "first")
    assert_same_rows(zone.read(), ROWS)


def test_partial_delivery_is_recovered_after_another_delivery(zone, rows):
    with failure_in(Location, "move_to", lambda source, _: source.name == "day=02"):
        zone.deliver(rows, "first")
    assert zone.read().count() == 2
    second_files = zone.deliver(rows, "second")
    first_files = zone.deliver(rows, "first")
    assert_same_rows(zone.read(), ROWS * 2)
    for files in (first_files, second_files):
        assert_same_rows(zone.read(files), ROWS)


def test_backfill_moves_directories_rather_than_files(spark, zone, monkeypatch):
    monkeypatch.delattr(Location, "move_files")
    patterns = zone.deliver(
        spark.range(40).selectExpr("string(id) AS text", "string(id % 2) AS day"),
        "all",
        1,
    )
    assert (len(patterns), len(list_data_files(zone.location))) == (2, 40)


def test_compaction_raises_when_size_limits_cannot_be_met(zone, rows):
    zone.deliver(rows.where("day = '02'"), "first")
    with pytest.raises(CompactionIncomplete, match="day=02"):
        compact_zone(zone, target_bytes=100)
    assert zone.read().count() == 1


def test_compaction_preserves_duplicates_and_skips_other_partitions(spark, zone, rows):
    zone.deliver(
        rows.union(make_df(spark, "text string, day string", [("tidy", "00")])), "first"
    )
    zone.deliver(rows, "second")
    files_before = list_data_files(zone.location)
    compact_zone(zone, before="day=02")
    assert_same_rows(zone.read(), [*ROWS, *ROWS, ("tidy", "00")])
    assert [file[:6] for file in files_before - list_data_files(zone.location)] == [
        "day=01",
        "day=01",
    ]
    assert [file[:6] for file in list_data_files(zone.location) - files_before] == [
        "day=01"
    ]


def test_compaction_preserves_undeclared_columns(spark, zone, rows):
    zone.deliver(rows, "first")
    evolved_zone = Zone(zone.location, "text string, id int", ["day"])
    evolved_zone.deliver(rows.withColumn("id", lit(7)), "second")
    expected = to_tuples(evolved_zone.read())
    compact_zone(zone)
    assert_same_rows(evolved_zone.read(), expected)


def test_compaction_splits_large_files_and_merges_small_files(spark, zone):
    target_bytes = 100_000
    text_df = spark.range(8000).select(
        sha2(col("id").cast("string"), 256).alias("text")
    )
    zone.deliver(text_df.withColumn("day", lit("01")), "large")
    zone.deliver(text_df.withColumn("day", lit("02")), "small", rows_per_file=300)
    expected = to_tuples(zone.read())
    compact_zone(zone, target_bytes)
    assert_same_rows(zone.read(), expected)
    assert all(
        target_bytes / 4 <= file.length <= 2 * target_bytes
        for file in zone.file_sizes().collect()
    )


@pytest.mark.parametrize("rows_left", ["all", "none"])
def test_compaction_interrupted_mid_swap_recovers_without_loss_or_duplicates(
    zone, rows, rows_left
):
    zone.deliver(rows, "first")
    zone.deliver(rows, "second")
    with failure_in(Zone, "overwrite_partitions"):
        compact_zone(zone)
    assert not zone.superseded()
    if rows_left == "none":
        rows.select("text").limit(0).write.mode("overwrite").parquet(
            (zone.location / "day=01").path
        )
    compact_zone(zone)
    assert_same_rows(zone.read(), ROWS * 2)
    assert len(list_data_files(zone.location)) == 2
    assert len(zone.superseded()) == 1
