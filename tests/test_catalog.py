"""Tests for catalog updates from event notifications and crawlers."""

import json
import os
import time
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.helpers import (
    assert_same_rows,
    make_change_record,
    list_data_files,
    day,
    failure_in,
    feed,
    make_df,
)
from varve.operators.quality import SchemaMismatch
from varve.plans import crawlers, notifications
from varve.plans.feed import land_feed
from varve.sources.inputs import OBJECT_EVENTS
from varve.sources.leases import lease
from varve.sources.zones import Zone


def make_object_events(spark, *days):
    keys = [
        f"user-parquet/year=2025/month=01/day={day_num:02d}/file" for day_num in days
    ]
    events = [
        (i, day(1), "object.store", "Object Created", "lake-main", key, 10)
        for i, key in enumerate(keys)
    ]
    return make_df(spark, OBJECT_EVENTS.schema, events)


def list_partitions(spark, table):
    return sorted(
        row.partition for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    )


def test_refresh_registers_only_partitions_with_events(spark, lake):
    land_feed(
        feed(spark, make_change_record(1, "a", 1), make_change_record(2, "b", 2)),
        lake,
        "first",
    )
    assert notifications.refresh_catalog(make_object_events(spark, 1), lake)
    assert_same_rows(
        spark.table(lake.landing_table).select("user_id", "day"), [("a", "01")]
    )
    assert notifications.refresh_catalog(make_object_events(spark, 1, 2, 2), lake)
    assert list_partitions(spark, lake.landing_table) == [
        f"year=2025/month=01/day=0{day_num}" for day_num in (1, 2)
    ]
    assert_same_rows(
        spark.table(lake.landing_table).select("user_id", "day"),
        [("a", "01"), ("b", "02")],
    )
    assert [dtype for _, dtype in spark.table(lake.landing_table).dtypes] == [
        "string"
    ] * 7


def test_concurrent_refresh_is_skipped(spark, lake, monkeypatch):
    refresh_results = []

    def trigger_nested_refresh(*_):
        refresh_results.append(
            notifications.refresh_catalog(make_object_events(spark, 2), lake)
        )

    monkeypatch.setattr(notifications, "register_partitions", trigger_nested_refresh)
    assert notifications.refresh_catalog(make_object_events(spark, 1), lake)
    assert refresh_results == [False]


def test_failed_refresh_raises_and_releases_lease(spark, lake):
    with failure_in(notifications, "register_partitions"):
        notifications.refresh_catalog(make_object_events(spark, 1), lake)
    assert notifications.refresh_catalog(make_object_events(spark, 1), lake)


def test_stale_lease_expires(folder, tmp_path):
    with lease(folder) as first:
        (lease_file,) = tmp_path.glob("*.lease")
        os.utime(lease_file, (0, 0))
        with lease(folder, timedelta(hours=1)) as second, lease(
            folder, timedelta(hours=1)
        ) as third:
            assert (first, second, third) == (True, True, False)


def test_active_lease_is_renewed_past_ttl(folder):
    ttl = timedelta(seconds=2)
    with lease(folder, ttl) as first:
        time.sleep(1.5 * ttl.total_seconds())
        with lease(folder, ttl) as second:
            assert (first, second) == (True, False)


def test_crawl_is_incremental_and_rebuilds_dropped_table(spark, lake):
    zone = Zone(lake.root / "files", "a string", ["day"])
    table = f"{lake.prefix}landing.files"
    zone.deliver(make_df(spark, "a string, day string", [("x", "0 1:")]), "first")
    crawlers.crawl_parquet(zone.location, table, lake.root / "state")
    (crawled_file,) = Path(zone.location.path).glob("day=*/*.parquet")
    original_bytes = crawled_file.read_bytes()
    # Corrupt the file on purpose so the next crawl fails if it reopens it.
    crawled_file.write_text("no Parquet")
    zone.deliver(make_df(spark, "a string, day string", [("y", "02")]), "second")
    crawlers.crawl_parquet(zone.location, table, lake.root / "state")
    crawled_file.write_bytes(original_bytes)
    assert_same_rows(spark.table(table), [("x", "0 1:"), ("y", "02")])
    spark.sql(f"DROP TABLE {table}")
    crawlers.crawl_parquet(zone.location, table, lake.root / "state")
    assert spark.table(table).count() == 2


def test_crawl_adds_partitions_and_columns_without_rewriting(spark, lake):
    zone = Zone(lake.root / "files", "a string", ["day"])
    table = f"{lake.prefix}landing.files"
    zone.deliver(make_df(spark, "a string, day string", [("x", "01")]), "first")
    crawlers.crawl_parquet(zone.location, table, lake.root / "state")
    assert_same_rows(spark.table(table), [("x", "01")])

    evolved_zone = replace(zone, columns="a string, b bigint")
    evolved_zone.deliver(
        make_df(spark, "a string, b bigint, day string", [("y", 5, "02")]), "second"
    )
    files_before = list_data_files(zone.location)
    for _ in range(2):
        crawlers.crawl_parquet(zone.location, table, lake.root / "state")
    assert_same_rows(spark.table(table), [("x", None, "01"), ("y", 5, "02")])
    assert spark.catalog.getTable(table).tableType == "EXTERNAL"
    assert list_data_files(zone.location) == files_before


def test_crawl_rejects_column_type_change(spark, lake):
    folder = lake.root / "files"
    table = f"{lake.prefix}landing.files"
    make_df(spark, "a string", [("x",)]).write.parquet(folder.path)
    crawlers.crawl_parquet(folder, table, lake.root / "state")
    make_df(spark, "a bigint", [(1,)]).write.mode("overwrite").parquet(folder.path)
    with pytest.raises(SchemaMismatch):
        crawlers.crawl_parquet(folder, table, lake.root / "state")


def test_json_schema_is_inferred_and_widens_with_new_files(spark, lake):
    folder = lake.root / "files"
    table = f"{lake.prefix}landing.files"
    # The second and third lines are intentionally malformed.
    (folder / "1.json").publish_text(
        '{"id": 1, "tags": ["x"], "site": {"town": "A"}, "mixed": 1}\n{"id": \n{} x'
    )
    initial_schema = crawlers.crawl_json(folder, table, lake.root / "state")
    assert_same_rows(
        spark.table(table).select("id", "tags", "site.town"), [(1, ["x"], "A")]
    )

    (folder / "2.json").publish_text(
        '{"id": 2.5, "ID": true, "site": {"zip": "07"}, "mixed": [1]}'
    )
    evolved_schema = crawlers.crawl_json(folder, table, lake.root / "state")
    assert_same_rows(
        crawlers.schema_changes(spark, initial_schema, evolved_schema).drop(
            "earlier_type"
        ),
        [
            ("/id", "double", "widened"),
            ("/ID_2", "boolean", "added"),
            ("/mixed", "variant", "widened"),
            ("/site/town", "string", "unchanged"),
            ("/site/zip", "string", "added"),
            ("/tags/*", "string", "unchanged"),
        ],
    )
    actual_df = spark.table(table).selectExpr(
        "id", "ID_2", "site.zip", "to_json(mixed)"
    )
    assert_same_rows(actual_df, [(1.0, None, None, "1"), (2.5, True, "07", "[1]")])


def test_infers_leaf_type_of_deeply_nested_json(spark, lake):
    folder = lake.root / "files"
    table = f"{lake.prefix}landing.files"
    (folder / "1.json").publish_text('{"a": ' * 64 + "7" + "}" * 64)
    schema = crawlers.crawl_json(folder, table, lake.root / "state")
    assert list(crawlers.leaf_columns(schema)) == [("/a" * 64, "bigint")]
    assert_same_rows(spark.table(table).select(".".join("a" * 64)), [(7,)])


def test_infers_map_for_dynamic_keys_and_preserves_sibling_types(spark, lake):
    folder = lake.root / "files"
    table = f"{lake.prefix}landing.files"
    by_user = {f"user-{i}": {"visits": i} for i in range(crawlers.MAX_SCHEMA_PATHS + 1)}
    document = {
        "id": 10**20,
        "by_user": by_user,
        "alerts": {"email": True, "sms": False},
    }
    (folder / "1.json").publish_text(json.dumps(document))
    assert dict(
        crawlers.leaf_columns(crawlers.crawl_json(folder, table, lake.root / "state"))
    ) == {
        "/alerts/email": "boolean",
        "/alerts/sms": "boolean",
        "/by_user/~*/visits": "bigint",
        "/id": "decimal(38,0)",
    }
    assert_same_rows(
        spark.table(table).selectExpr("id", "by_user['user-7'].visits"),
        [(Decimal(10**20), 7)],
    )


def test_infers_single_map_for_top_level_dynamic_keys(spark, lake, monkeypatch):
    monkeypatch.setattr(crawlers, "MAX_SCHEMA_PATHS", 2)
    folder = lake.root / "files"
    table = f"{lake.prefix}landing.files"
    (folder / "1.json").publish_text('{"a": 1, "b": 2}\n{"c": 3}\n[]')
    crawlers.crawl_json(folder, table, lake.root / "state")
    assert_same_rows(
        spark.table(table).selectExpr("to_json(members)"),
        [('{"a":1,"b":2}',), ('{"c":3}',)],
    )
