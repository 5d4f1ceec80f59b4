"""Test that operators match their plain Spark equivalents on skewed data, where one key has a third of the rows."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    lag,
    lead,
    length,
    lit,
    nullif,
    spark_partition_id,
    struct,
    year,
)
from pyspark.sql.types import StructType

from tests.helpers import (
    assert_same_rows,
    day,
    make_df,
    get_physical_plan,
    setting,
    to_tuples,
)
from varve.functions.times import OPEN_END_DATE
from varve.operators import quality, scd, sequences
from varve.operators.as_of import as_of_join
from varve.operators.differences import compare_tables
from varve.operators.documents import profile_paths
from varve.operators.joins import BROADCAST_SETTING, lookup_join
from varve.operators.pointers import resolve_pointer_chains
from varve.operators.slices import slice_hot_keys

NUM_ROWS = 30_000
ORDER_COLUMNS = ["time", "id"]


def per_key_window():
    return Window.partitionBy("key").orderBy(*ORDER_COLUMNS)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: a third of the rows share the key "hot" and three timestamps, and a third have a null key."""
    rng = random.Random(5)

    def make_row(row_id):
        key = ["hot", None, f"key-{rng.randrange(2000)}"][row_id % 3]
        micros = rng.randrange(3 if key == "hot" else 10**9)
        return (
            key,
            day(1) + timedelta(microseconds=micros),
            row_id,
            rng.choice([None, 1, 2, row_id]),
        )

    return make_df(
        spark,
        "key string, time timestamp_ntz, id bigint, value bigint",
        map(make_row, range(NUM_ROWS)),
    ).checkpoint()


def test_hot_key_is_split_into_small_slices(skewed):
    slices = slice_hot_keys(skewed, ["key"], ORDER_COLUMNS)
    max_slice_size = (
        skewed.groupBy("key", slices.opened_by_cuts())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < NUM_ROWS / 10


@pytest.mark.parametrize(
    ("operator", "plain"), [(sequences.with_next, lead), (sequences.with_previous, lag)]
)
def test_adjacent_rows_match_lead_and_lag_across_slices(skewed, operator, plain):
    columns = ["time", "id", "value"]
    actual_df = operator(
        skewed, slice_hot_keys(skewed, ["key"], ORDER_COLUMNS, columns), columns
    )
    assert get_physical_plan(actual_df).count(") Exchange") == 1
    assert_same_rows(
        actual_df,
        skewed.withColumn("neighbour", plain(struct(*columns)).over(per_key_window())),
    )


def test_preceding_max_propagates_across_slices(skewed):
    expected_df = skewed.withColumn(
        "peak",
        F.max("value").over(
            per_key_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    assert_same_rows(
        sequences.with_preceding_max(skewed, ["key"], ORDER_COLUMNS, "value", "peak"),
        expected_df,
    )


@pytest.mark.parametrize("run_length", [5, 7000])
def test_collapse_runs_merges_runs_across_slices(skewed, run_length):
    df = skewed.select(
        "key", "id", nullif(floor(col("id") / run_length) % 2, lit(0)).alias("phase")
    )
    sorted_rows = sorted(to_tuples(df), key=lambda row: (str(row[0]), row[1]))
    runs = [
        (key, phase, [row[1] for row in run])
        for (key, phase), run in groupby(sorted_rows, lambda row: row[::2])
    ]
    expected = [
        (
            key,
            (phase,),
            ids[0],
            ids[-1],
            len(ids),
            (
                (next_run[2][0], (next_run[1],))
                if next_run and next_run[0] == key
                else None
            ),
        )
        for (key, phase, ids), next_run in zip(runs, [*runs[1:], None], strict=True)
    ]
    assert_same_rows(
        sequences.collapse_runs(df, ["key"], "id", struct("phase")).collect(), expected
    )


def test_scd2_with_tied_timestamps_passes_audit(skewed):
    history_df = scd.scd2(skewed, ["key"], "time", ["id"], ["value"])
    latest_df = scd.scd1(skewed.dropna(subset="key"), ["key"], "time", ["id"])
    assert history_df.count() == 2 * NUM_ROWS / 3
    assert_same_rows(
        history_df.where("is_current").select("key", "id"),
        latest_df.select("key", "id"),
    )
    assert scd.audit_history(history_df, ["key"], "id", ["id"]).isEmpty()


def test_audit_detects_each_violation_type(spark):
    versions = [
        *[("sound", 1, day(1), day(2)), ("sound", 2, day(2), OPEN_END_DATE)],
        *[("gap", 3, day(1), day(2)), ("gap", 4, day(3), OPEN_END_DATE)],
        *[
            ("overlap", 5, day(1), day(9)),
            ("overlap", 6, day(2), day(3)),
            ("overlap", 7, day(3), OPEN_END_DATE),
        ],
        *[("twice", 8, day(1), OPEN_END_DATE), ("twice", 8, day(1), OPEN_END_DATE)],
        ("closed", 9, day(1), day(2)),
    ]
    history_df = make_df(
        spark,
        "key string, id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
        versions,
    )
    violations_df = scd.audit_history(
        history_df.withColumn("is_current", year("valid_to") == 9999), ["key"], "id"
    )
    expected = [
        ("gap", 2, 1, 0, 0, 1),
        ("overlap", 3, 1, 0, 2, 0),
        ("twice", 2, 2, 1, 1, 0),
        ("closed", 1, 0, 0, 0, 0),
    ]
    assert_same_rows(violations_df, expected)


def test_as_of_join_matches_range_join(spark):
    rng = random.Random(3)
    keys = ["hot"] * 5 + ["a", "b", "c", "unknown", None]
    timestamps = [day(hours / 24) for hours in range(600)] + [None]
    rows = [
        (rng.choice(keys), rng.choice(timestamps), row_id) for row_id in range(9000)
    ]
    facts_df = make_df(spark, "key string, time timestamp_ntz, id bigint", rows)
    history_df = scd.scd2(
        facts_df.where("id < 400 and key != 'unknown'"), ["key"], "time", ["id"]
    )
    history_df = history_df.select(
        "key", col("id").alias("version_id"), *scd.INTERVAL_COLUMNS
    ).checkpoint()
    slices = slice_hot_keys(facts_df, ["key"], ORDER_COLUMNS)
    assert slices.cut_count > 10

    joined_df = as_of_join(facts_df, history_df, slices, ["version_id"]).select(
        "id", "version.version_id", "has_history"
    )
    join_condition = expr(
        "fact.key = history.key and valid_from <= time and time < valid_to"
    )
    range_join_df = facts_df.alias("fact").join(
        history_df.alias("history"), join_condition, "left"
    )
    assert_same_rows(
        joined_df,
        range_join_df.selectExpr(
            "id", "version_id", "coalesce(fact.key != 'unknown', false)"
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**9, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_within_threshold(
    spark, skewed, how, limit, strategy
):
    lookup_df = skewed.where("id < 3000").groupBy("key").count()
    with setting(spark, BROADCAST_SETTING, limit):
        joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert strategy in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_large_lookup_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set(BROADCAST_SETTING, 0)
    df = session.range(0, 8000, numPartitions=8).select(
        greatest("id", lit(7000)).alias("id")
    )
    joined_df = lookup_join(df, session.range(8000), ["id"], "inner")
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 4000
    )


def test_resolves_long_pointer_chains_and_detects_cycles(spark):
    chain = [(node, node + 1) for node in range(300)]
    cycles = [(1000, 1000), (1001, 1002), (1002, 1003), (1003, 1001), (1004, 1001)]
    resolved_df = resolve_pointer_chains(
        make_df(spark, "node bigint, target bigint", chain + cycles)
    )
    expected = [(node, 300, 300 - node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycles
    ]
    assert_same_rows(resolved_df, expected)


def test_profile_paths_handles_deeply_nested_json(spark):
    document = '{"a":[' * 100 + "1" + "]}" * 100
    profile_df = profile_paths(make_df(spark, "doc string", [(document,)]), "doc")
    assert to_tuples(profile_df.where("json_type = 'number'")) == [
        ("/a/*" * 100, "number", 1, 1)
    ]


def test_compare_tables_uses_null_safe_equality(spark):
    schema = "id bigint, a string, b string"
    actual_df = make_df(
        spark, schema, [(1, None, "x"), (2, None, "x"), (3, None, None)]
    )
    expected_df = make_df(
        spark, schema, [(1, None, "x"), (2, "", "X"), (4, None, None)]
    )
    diff_df = compare_tables(actual_df, expected_df, ["id"], ["b", "a"])
    assert_same_rows(
        diff_df, [(2, "different", ["a", "b"]), (3, "extra", []), (4, "missing", [])]
    )


def test_all_column_tests_run_even_if_one_fails(spark):
    contract = [
        quality.ColumnSpec("id", "bigint", True, True),
        quality.ColumnSpec("name", "string", not_null=True),
    ]
    df = make_df(
        spark,
        "id bigint, name string",
        [(1, ""), (1, "a"), (1, "b"), (None, "c"), (None, "d")],
    )
    expected = [
        ("not_null", "id", 2, 2, False),
        ("not_null", "name", 0, 0, True),
        ("unique", "id", 1, 3, False),
    ]
    assert_same_rows(quality.run_column_tests(df, contract), expected)
    with pytest.raises(
        quality.FailedTests, match=r"not_null\(id\): 2; unique\(id\): 1"
    ):
        quality.require_tests_pass(df, contract)


def test_schema_check_reports_all_mismatches_and_ignores_column_order():
    expected_schema = StructType.fromDDL("a int, b string, c date")
    quality.require_schema(
        StructType.fromDDL("c date, a int not null, b string"), expected_schema, "table"
    )
    with pytest.raises(quality.SchemaMismatch) as exc_info:
        quality.require_schema(
            StructType.fromDDL("a bigint, B string, c date, d int"),
            expected_schema,
            "table",
        )
    assert exc_info.value.columns == ["B", "a", "b", "d"]


def test_hash_collisions_do_not_fail_uniqueness_check(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", length)
    contract = [quality.ColumnSpec("id", "string", unique=True)]
    quality.require_tests_pass(
        make_df(spark, "id string", [("a",), ("b",), (None,), (None,)]), contract
    )
