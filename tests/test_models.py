"""Multi-run tests for staging and dimensions: watermarks, idempotency, failure recovery and late-arriving data."""

import json
import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, udf, when

from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    make_change_record,
    list_data_files,
    day,
    failure_in,
    feed,
    make_df,
    landed,
    landing,
    get_physical_plan,
    count_rows_on_disk,
    setting,
    shuffles_of_writes,
    to_tuples,
)
from varve.functions.times import OPEN_END_DATE
from varve.operators.joins import BROADCAST_SETTING
from varve.operators.quality import FailedTests, SchemaMismatch
from varve.plans import bootstrap, dimensions, models, staging
from varve.plans.entity import USERS
from varve.plans.landing import open_landing
from varve.plans.models import run_from_feed, run_models
from varve.sources.inputs import PUT_REQUESTS, USER_LANDING
from varve.sources.locations import Location

FIRST_BATCH = [
    landed(1, "a", 1, kind="I"),
    landed(2, "b", 1, kind="I"),
    landed(3, "a", 2),
    landed(4, "x", 2, partner="n/a"),
]
SECOND_BATCH = [
    landed(5, "a", 9, partner=2),
    landed(6, "a", 10, kind="D"),
    landed(7, "c", 9),
]
LATE_RECORD = landed(8, "b", 2, partner=3, delay=9)

# SCD2 history after loading FIRST_BATCH on day 20 and SECOND_BATCH on day 21.
EXPECTED_HISTORY = [
    ("a", day(1), day(2), False, day(20)),
    ("a", day(2), day(9), False, day(21)),
    ("a", day(9), day(10), False, day(21)),
    ("a", day(10), OPEN_END_DATE, True, day(21)),
    ("b", day(1), OPEN_END_DATE, True, day(20)),
    ("c", day(9), OPEN_END_DATE, True, day(21)),
]


def read_history(lake):
    return lake.scd2.read().select(
        "user_id", "valid_from", "valid_to", "is_current", "loaded_at"
    )


def list_active_files(lake):
    return [set(table.read().inputFiles()) for table in lake.model_tables]


@pytest.fixture
def loaded(spark, lake):
    run_models(landing(spark, *FIRST_BATCH), lake, loaded_at=day(20))
    return lake


def test_incremental_run_updates_only_changed_rows_and_full_refresh_loads_late_rows(
    spark, loaded
):
    landing_df = landing(
        spark, *FIRST_BATCH, *SECOND_BATCH, LATE_RECORD, landed(9, None, 1, delay=10)
    )
    closed_files = set(loaded.scd2.read().inputFiles()) - set(
        loaded.scd2.read(OPEN_END_DATE).inputFiles()
    )
    run_models(landing_df, loaded, loaded_at=day(21))
    assert_same_rows(read_history(loaded), EXPECTED_HISTORY)
    assert closed_files < set(loaded.scd2.read().inputFiles())
    users_df = spark.table(f"{loaded.prefix}curated.user_scd1").select(
        "user_id", "event_type", "loaded_at"
    )
    assert_same_rows(
        users_df, [("a", "D", day(21)), ("b", "I", day(20)), ("c", "U", day(21))]
    )
    quarantine_df = loaded.quarantine.read().select("landing_seq", "failed_column")
    assert_same_rows(quarantine_df, [(4, "partner_id"), (9, "user_id")])

    files_before = list_active_files(loaded)
    run_models(landing_df, loaded, loaded_at=day(22))
    run_models(
        landing_df, loaded, loaded_at=day(22), strategy=dimensions.Strategy.APPEND
    )
    assert list_active_files(loaded) == files_before

    run_models(landing_df, loaded, full_refresh=True, loaded_at=day(23))
    expected = [
        ("b", day(1), day(2), False, day(23)),
        ("b", day(2), OPEN_END_DATE, True, day(23)),
    ]
    assert_same_rows(read_history(loaded).where("user_id = 'b'"), expected)


def test_run_recovers_from_failure_before_each_commit(spark, loaded):
    landing_df = landing(spark, *FIRST_BATCH, *SECOND_BATCH, landed(9, None, 9))
    for table in (loaded.staging, loaded.scd2):
        rows_before = to_tuples(table.read())
        with failure_in(
            Location,
            "publish_text",
            lambda file, _, root=table.location: file.parent.parent == root,
        ):
            run_models(landing_df, loaded, loaded_at=day(21))
        assert_same_rows(table.read(), rows_before)
    run_models(landing_df, loaded, loaded_at=day(21))
    assert_same_rows(read_history(loaded), EXPECTED_HISTORY)
    assert [table.read().count() for table in loaded.model_tables] == [6, 2, 3, 6]


def test_skips_dimensions_if_staging_fails_schema_or_quality_checks(spark, lake):
    staging.refresh_staging(landing(spark, *FIRST_BATCH), lake, day(20))
    staged_df = lake.staging.read()
    landing_df = landing(spark, *FIRST_BATCH, *SECOND_BATCH)
    lake.staging.replace(
        staged_df.withColumn("partner_id", col("partner_id").cast("bigint"))
    )
    with pytest.raises(SchemaMismatch, match="partner_id"):
        run_models(landing_df, lake)
    lake.staging.replace(staged_df.union(staged_df))
    for _ in range(2):
        with pytest.raises(FailedTests, match="unique"):
            run_models(landing_df, lake)
    assert not lake.scd1.exists()
    assert not lake.scd2.exists()


def test_payloads_are_parsed_once(spark, tmp_path):
    pq.write_table(
        make_arrow_table(USER_LANDING.schema, FIRST_BATCH), tmp_path / "rows.parquet"
    )
    plan = get_physical_plan(
        staging.valid_changes(USER_LANDING.read(spark, str(tmp_path)))
    )
    assert sum("from_json(" in line for line in plan.splitlines()) == 1


def test_ingests_new_files_regardless_of_mtime_and_skips_processed_files(
    lake, folder, tmp_path
):
    def write_landing_file(name, mtime, *rows):
        (tmp_path / "zone").mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(USER_LANDING.schema, rows).select(USERS.envelope),
            tmp_path / "zone" / name,
        )
        os.utime(tmp_path / "zone" / name, (mtime, mtime))

    write_landing_file("first", 2e9, *FIRST_BATCH)
    landing_zone = open_landing(folder / "zone", USERS)
    run_models(landing_zone, lake)
    # Corrupt the processed file so that any attempt to reread it fails.
    (tmp_path / "zone" / "first").write_text("no Parquet")
    write_landing_file("ancient", 1, landed(5, "c", 9))
    write_landing_file("simultaneous", 2e9, landed(6, "y", 1, partner="n/a"))
    with failure_in(
        Location,
        "publish_text",
        lambda file, _: file.parent.parent == lake.quarantine.location,
    ):
        run_models(landing_zone, lake)
    for _ in range(2):
        run_models(landing_zone, lake)
    assert_same_rows(lake.scd1.read().select("user_id"), [("a",), ("b",), ("c",)])
    assert_same_rows(lake.quarantine.read().select("user_id"), [("x",), ("y",)])


def test_late_batch_is_validated_even_if_its_original_run_failed(spark, lake):
    run_from_feed(feed(spark, make_change_record(1, "a", 20)), lake, "first")
    with failure_in(models, "extend_staging"):
        run_from_feed(
            feed(spark, make_change_record(2, "late", 1, partner="n/a")), lake, "late"
        )
    run_from_feed(feed(spark, make_change_record(3, "b", 21)), lake, "third")
    assert_same_rows(
        lake.quarantine.read().select("user_id", "failed_column"),
        [("late", "partner_id")],
    )
    assert [lake.scd1.read().count(), spark.table(lake.landing_table).count()] == [2, 3]


@pytest.mark.parametrize("column", ["updated_at", "event_type"])
def test_null_below_watermark_fails_incremental_run(spark, loaded, column):
    oldest_df = loaded.staging.read().orderBy("updated_at", "user_id").limit(1)
    staging.load_increment(
        oldest_df.withColumn(column, when(lit(False), col(column))), loaded
    )
    with pytest.raises(FailedTests, match=rf"not_null\({column}"):
        run_models(landing(spark, *SECOND_BATCH), loaded)


@pytest.mark.parametrize("way", ["extend", "merge"])
def test_small_update_does_not_rewrite_unchanged_rows(spark, lake, way):
    def load_users(users, start_day):
        df = landing(
            spark,
            *(
                landed(start_day * 10**5 + user, f"user-{user}", start_day + user % 20)
                for user in users
            ),
        )
        if way == "extend":
            run_models(df, lake)
        else:
            dimensions.merge_scd1(staging.valid_changes(df), lake, day(start_day))
            dimensions.merge_scd2(staging.valid_changes(df), lake, day(start_day))
        return [count_rows_on_disk(table.location) for table in (lake.scd1, lake.scd2)]

    assert load_users(range(10_000), start_day=1) == [10_000, 10_000]
    assert load_users(range(0, 9700, 97), start_day=30) == [10_100, 10_200]
    assert [lake.scd1.read().count(), lake.scd2.read().count()] == [10_000, 10_100]


@pytest.mark.parametrize("build", [dimensions.type1_rows, dimensions.type2_rows])
def test_full_refresh_breaks_ties_in_single_shuffle(spark, build):
    dimension_df = build(
        staging.valid_changes(landing(spark, *FIRST_BATCH)), tie_breakers=USERS.arrival
    )
    assert get_physical_plan(dimension_df).count(") Exchange") == 1


@pytest.mark.parametrize(
    ("weeks", "full_refresh", "shuffles"), [(3, False, 1), (3, True, 1), (40, True, 2)]
)
def test_models_are_repartitioned_by_week_only_when_spanning_many_weeks(
    spark, lake, weeks, full_refresh, shuffles
):
    landing_df = landing(spark, *(landed(week, "a", 7 * week) for week in range(weeks)))
    with shuffles_of_writes(
        lake.staging.location
    ) as staging_shuffles, shuffles_of_writes(
        lake.root / "curated"
    ) as curated_shuffles:
        run_models(landing_df, lake, full_refresh=full_refresh)
    assert staging_shuffles + curated_shuffles == [shuffles] * 3
    assert [table.read().count() for table in lake.model_tables] == [weeks, 0, 1, weeks]


def test_strict_load_fails_before_writing(spark, lake):
    with pytest.raises(staging.InvalidRows, match="1 of 4"):
        run_models(landing(spark, *FIRST_BATCH), lake, strict=True)
    with pytest.raises(staging.InvalidRows):
        staging.quarantine_rejects(landing(spark, *FIRST_BATCH), lake, strict=True)
    assert not lake.model_tables


def test_empty_first_run_does_not_block_later_runs(spark, lake):
    run_models(landing(spark), lake)
    run_models(landing(spark, *FIRST_BATCH), lake)
    assert [table.read().count() for table in lake.model_tables] == [3, 1, 2, 3]


def test_preserves_min_and_max_timestamps(spark, lake):
    timestamps = [datetime.min, day(1), datetime.max.replace(microsecond=0)]
    rows = [
        (seq, "a", "U", str(timestamp), "{}", "file", day(seq))
        for seq, timestamp in enumerate(timestamps)
    ]
    for count in (1, 3):
        run_models(landing(spark, *rows[:count]), lake)
    assert_same_rows(
        read_history(lake).select("valid_from", "valid_to"),
        zip(timestamps, [*timestamps[1:], OPEN_END_DATE], strict=True),
    )


def test_overwrites_only_affected_date_partitions(spark, lake):
    table = staging.daily_staging(lake)
    staging.overwrite_touched_days(
        landing(spark, *FIRST_BATCH), landing(spark, *FIRST_BATCH), lake, day(20)
    )
    files_before = list_data_files(table.location)
    new_rows = [LATE_RECORD, landed(9, "z", 1, partner="n/a")]
    for _ in range(2):
        staging.overwrite_touched_days(
            landing(spark, *FIRST_BATCH, *new_rows),
            landing(spark, *new_rows),
            lake,
            day(21),
        )
    assert [
        file.split("/")[0] for file in files_before & list_data_files(table.location)
    ] == ["change_date=2025-01-01"]
    counts_df = table.read().groupBy("change_date", "loaded_at").count()
    assert_same_rows(
        counts_df, [("2025-01-01", day(20), 2), ("2025-01-02", day(21), 2)]
    )


def test_scd2_merge_applies_late_arriving_changes(spark, lake):
    def merge(load_day, *rows):
        dimensions.merge_scd2(
            staging.valid_changes(landing(spark, *rows)), lake, day(load_day)
        )

    merge(
        20, landed(5, "a", 2), landed(6, "a", 9), landed(7, "a", 16), landed(8, "b", 2)
    )
    late_rows = [
        landed(9, "a", 1),
        landed(10, "a", 5),
        landed(11, "a", 16, partner=2),
        landed(1, "a", 9, partner=3),
    ]
    merge(21, *late_rows)
    files_before = list_active_files(lake)
    merge(22, *late_rows)
    assert list_active_files(lake) == files_before
    assert_same_rows(
        lake.scd2.read().select(
            "user_id", "partner_id", "valid_from", "valid_to", "loaded_at"
        ),
        [
            ("a", 1, day(1), day(2), day(21)),
            ("a", 1, day(2), day(5), day(21)),
            ("a", 1, day(5), day(9), day(21)),
            ("a", 1, day(9), day(16), day(20)),
            ("a", 2, day(16), OPEN_END_DATE, day(21)),
            ("b", 1, day(2), OPEN_END_DATE, day(20)),
        ],
    )


def test_large_scd2_merge_does_not_rewrite_history(spark, lake):
    def merge(users, change_day):
        landing_df = landing(
            spark,
            *(
                landed(change_day * 10**5 + user, f"user-{user}", change_day)
                for user in users
            ),
        )
        dimensions.merge_scd2(staging.valid_changes(landing_df), lake, day(20))

    with setting(spark, BROADCAST_SETTING, 0):
        merge(range(1000), change_day=1)
        merge(range(990, 1990), change_day=2)
        assert count_rows_on_disk(lake.scd2.location) == 2010
        for history_df in (lake.scd2.read(), spark.table(lake.scd2.name)):
            assert_same_rows(
                history_df.groupBy("valid_to").count(),
                [(day(2), 10), (OPEN_END_DATE, 1990)],
            )


def test_scd2_merge_evaluates_each_change_once(spark, lake):
    call_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_calls(user_id):
        call_count.add(1)
        return user_id

    dimensions.merge_scd2(
        staging.valid_changes(landing(spark, *FIRST_BATCH)), lake, day(20)
    )
    changes_df = staging.valid_changes(landing(spark, *SECOND_BATCH)).withColumn(
        "user_id", count_calls("user_id")
    )
    dimensions.merge_scd2(changes_df, lake, day(21))
    assert call_count.value == len(SECOND_BATCH)
    assert_same_rows(read_history(lake), EXPECTED_HISTORY)


def test_merge_recovers_from_lost_cached_blocks_and_shuffle_output(
    spark, lake, monkeypatch
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = DataFrameWriter.parquet
    evicted_rdd_ids = []

    def write_after_executor_loss(*args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        original_write(*args)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    for rows in ([landed(1, "a", 1), landed(2, "a", 3)], [landed(3, "a", 2)]):
        dimensions.merge_scd2(
            staging.valid_changes(landing(spark, *rows)), lake, day(20)
        )
    assert evicted_rdd_ids
    expected = [(day(1), day(2)), (day(2), day(3)), (day(3), OPEN_END_DATE)]
    assert_same_rows(read_history(lake).select("valid_from", "valid_to"), expected)


def test_mirror_retains_tombstones(spark, lake):
    deletes = [landed(1, "gone", 5, kind="D"), landed(2, "back", 5, kind="D")]
    for rows in (deletes, [landed(3, "gone", 4), landed(4, "back", 6)], deletes):
        dimensions.merge_mirror(
            staging.valid_changes(landing(spark, *rows)), lake, day(20)
        )
    assert_same_rows(
        dimensions.read_mirror(lake).select("user_id", "updated_at"), [("back", day(6))]
    )
    assert_same_rows(
        spark.table(f"{lake.prefix}curated.user_mirror").select("user_id"), [("back",)]
    )


def test_cdc_catch_up_after_bulk_load_is_idempotent(spark, lake):
    put_requests = [
        {"PutRequest": {"Item": {"user_id": {"S": user}}}}
        for user in ("kept", "changed", "gone", "")
    ]
    requests_df = make_df(
        spark,
        PUT_REQUESTS.schema,
        [(1, day(9), json.dumps({"user": put_requests})), (2, day(9), None)],
    )
    records = [
        make_change_record(1, "gone", 1),
        make_change_record(2, "gone", 1, event="REMOVE"),
        make_change_record(3, "changed", 1, partner=5),
    ]
    bootstrap.load_bulk(requests_df, lake)
    for batch in (records, records[:1]):
        bootstrap.catch_up(
            feed(spark, *batch, make_change_record(4, "x", 1, event=None)), lake
        )
        state_df = bootstrap.current_state(lake).select(
            "user_id", "origin", "partner_id"
        )
        assert_same_rows(state_df, [("kept", "load", None), ("changed", "feed", 5)])
    assert_same_rows(
        spark.table(f"{lake.prefix}curated.user_state").select("user_id"),
        [("kept",), ("changed",)],
    )
    reject_counts = [
        spark.table(f"{lake.prefix}staging.user_{origin}_rejects").count()
        for origin in ("load", "feed")
    ]
    assert reject_counts == [2, 1]


def test_feed_rows_reference_their_source_landing_file(spark, lake):
    records = [
        make_change_record(1, "a", 1),
        make_change_record(2, "a", 2, partner=2),
        *[make_change_record(3, "b", 2, partner="n/a")] * 2,
    ]
    run_from_feed(feed(spark, *records), lake, "first")
    for table in (lake.staging, lake.scd1, lake.scd2):
        for row in table.read().collect():
            source_rows = to_tuples(
                spark.read.parquet(row.file_path).select(
                    "user_id", "processing_timestamp"
                )
            )
            assert (row.user_id, str(row.updated_at)) in source_rows
    assert_same_rows(lake.scd1.read().select("user_id", "partner_id"), [("a", 2)])
    assert lake.quarantine.read().count() == 2
