"""Test queries with no SQL equivalent against brute-force results on typical, edge-case and empty tables."""

import json
import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import datetime, timedelta

import pytest

from tests import brute_force
from tests.helpers import assert_same_rows, read_records, run_queries, run_sql
from varve.plans.entity import USERS
from varve.queries import dimensions_sql, exports, landing, monitoring, reports, streams

EXACT_MATCH_QUERIES = {
    streams.stream_buffer_flushes: ("delivery_lines", brute_force.buffer_flushes),
    streams.stream_record_batches_to_history: (
        "record_batches",
        brute_force.wire_history,
    ),
    landing.record_batches_to_landing: (
        "record_batches",
        brute_force.landed_wire_records,
    ),
    landing.parquet_zone_backfill: ("delivery_lines", brute_force.missing_records),
    landing.typed_item_decode: ("change_feed", brute_force.decoded_leaves),
    landing.feed_to_landing: ("change_feed", brute_force.landed_envelopes),
    landing.feed_image_diff: ("change_feed", brute_force.image_differences),
    landing.feed_continuity_gaps: ("change_feed", brute_force.continuity_gaps),
    landing.delivery_to_parquet: ("delivery_lines", brute_force.converted_lines),
    exports.put_requests_unpack: ("put_requests", brute_force.request_entries),
    exports.settings_schema_profile: ("setting_docs", brute_force.path_profile),
}
OTHER_QUERIES = [
    streams.stream_feed_to_landing,
    reports.deletion_risk_model,
    exports.dimension_to_put_requests,
    exports.sample_put_requests,
    monitoring.approx_changed_users,
    monitoring.approx_landing_lag,
    monitoring.approx_hot_users,
    monitoring.approx_attribute_cardinality,
]


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    results = run_queries(spark, data_dir, [*OTHER_QUERIES, *EXACT_MATCH_QUERIES])
    return lambda query: results[query].result().to_pylist()


def exactly(row: dict) -> tuple:
    """Normalize a row to a tuple for exact comparison, with canonical JSON and a hex-encoded double."""
    normalizers = {
        "user_attributes": lambda text: brute_force.canonical_json(json.loads(text)),
        "float_value": float.hex,
    }
    normalized = {
        name: normalize(row[name])
        for name, normalize in normalizers.items()
        if row.get(name) is not None
    }
    return tuple((row | normalized).values())


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def group_users_by_period(data_dir: str, to_period) -> dict[object, list[str]]:
    users_by_period = defaultdict(list)
    for row in read_records(data_dir, "user_landing"):
        if row["user_id"] is not None:
            users_by_period[to_period(row["landed_at"].date())].append(row["user_id"])
    return users_by_period


@pytest.mark.parametrize("query", EXACT_MATCH_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_brute_force(query, result_of, data_dir):
    table, compute_expected = EXACT_MATCH_QUERIES[query]
    assert_same_rows(
        map(exactly, result_of(query)), compute_expected(read_records(data_dir, table))
    )


def test_streamed_feed_is_written_to_json_and_parquet_zones(result_of, data_dir):
    envelopes = brute_force.landed_envelopes(read_records(data_dir, "change_feed"))
    expected = [
        (zone, *envelope) for envelope in envelopes for zone in ("json", "parquet")
    ]
    assert_same_rows(map(exactly, result_of(streams.stream_feed_to_landing)), expected)


def test_live_users_round_trip_through_batched_put_requests(spark, result_of, data_dir):
    rows = result_of(exports.dimension_to_put_requests)
    users = [
        user
        for user in run_sql(dimensions_sql.LIVE_USERS, data_dir).to_pylist()
        if user["user_id"]
    ]
    column_names = [USERS.key, *USERS.attribute_names]
    expected = [
        (user["user_id"], name, str(user[name]))
        for user in users
        for name in column_names
        if user[name] is not None
    ]
    assert_same_rows(
        [(row["user_id"], row["attribute"], row["text_value"]) for row in rows],
        expected,
    )

    batch_sizes = sorted(
        Counter(
            row["request_no"] for row in rows if row["attribute"] == USERS.key
        ).values()
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(batch_sizes, default=0) <= 25 and set(batch_sizes[num_partitions:]) <= {
        25
    }


def test_sample_generates_one_full_batch_per_input_request(result_of, data_dir):
    users = result_of(exports.sample_put_requests)
    expected_count = 25 * len(read_records(data_dir, "put_requests"))
    assert sorted((user["item_no"], user["request_no"]) for user in users) == [
        (n, n // 25) for n in range(expected_count)
    ]
    user_ids = {int(user["user_id"]) for user in users}
    assert len(user_ids) == expected_count
    assert user_ids <= set(range(101, 101 + 4 * expected_count))


def test_approx_changed_users_is_within_tolerance(result_of, data_dir):
    users_by_date = group_users_by_period(data_dir, lambda date: date)
    rows = result_of(monitoring.approx_changed_users)
    assert {row["landed_date"]: row["row_count"] for row in rows} == {
        date: len(ids) for date, ids in users_by_date.items()
    }
    for row in rows:
        for column, days in (
            ("day_users", 1),
            ("week_users", 7),
            ("total_users", 10**6),
        ):
            window_users = {
                user
                for date in users_by_date
                if 0 <= (row["landed_date"] - date).days < days
                for user in users_by_date[date]
            }
            assert row[column] == approx_count(len(window_users))


def test_approx_lag_percentiles_are_within_rank_tolerance(result_of, data_dir):
    lags_by_date = defaultdict(list)
    for row in read_records(data_dir, "user_landing"):
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", row["processing_timestamp"] or ""
        ):
            with suppress(ValueError):
                processed_at = datetime.strptime(
                    row["processing_timestamp"], "%Y-%m-%d %H:%M:%S"
                )
                lags_by_date[row["landed_at"].date()].append(
                    (row["landed_at"] - processed_at) // timedelta(seconds=1)
                )
    rows = result_of(monitoring.approx_landing_lag)
    assert sorted(row["landed_date"] for row in rows) == sorted(lags_by_date)
    for row in rows:
        sorted_lags, count = sorted(lags_by_date[row["landed_date"]]), row["row_count"]
        assert (count, row["max_lag"]) == (len(sorted_lags), sorted_lags[-1])
        for percentile in (50, 95, 99):
            ranks = [
                rank
                for rank, lag in enumerate(sorted_lags, 1)
                if lag == row[f"p{percentile}_lag"]
            ]
            assert pytest.approx(percentile * count / 100, abs=count / 500 + 1) in ranks


def test_approx_hot_users_includes_heavy_hitters_and_excludes_infrequent_users(
    result_of, data_dir
):
    hot_users = {
        (row["week_start"], row["user_id"]): row
        for row in result_of(monitoring.approx_hot_users)
    }
    for week, users in group_users_by_period(
        data_dir, lambda date: date - timedelta(date.weekday())
    ).items():
        for user, count in Counter(users).items():
            row = hot_users.pop((week, user), None)
            if row is None:
                assert count < len(users) / 100
            else:
                assert count >= len(users) / 200
                assert row["week_rows"] == len(users)
                assert row["estimated_rows"] == pytest.approx(
                    count, abs=len(users) / 200
                )
    assert not hot_users


def test_approx_attribute_cardinality_is_within_tolerance(result_of, data_dir):
    values_by_attribute = defaultdict(list)
    for row in read_records(data_dir, "user_landing"):
        for name, value in (
            brute_force.parse_json_object(row["user_attributes"]) or {}
        ).items():
            if isinstance(value, str):
                values_by_attribute[name].append(value)
    expected = [
        (name, len(values), max(map(len, values)), approx_count(len(set(values))))
        for name, values in values_by_attribute.items()
    ]
    assert sorted(
        map(exactly, result_of(monitoring.approx_attribute_cardinality))
    ) == sorted(expected)


def test_deletion_risk_model_scores_and_labels_every_live_user(result_of, data_dir):
    cutoff = datetime(2025, 1, 20)
    is_live = {}
    deleted_users = set()
    for version in run_sql(
        f"{dimensions_sql.USER_HISTORY} ORDER BY valid_from", data_dir
    ).to_pylist():
        if version["valid_from"] < cutoff:
            is_live[version["user_id"]] = version["event_type"] != "D"
        elif (
            version["valid_from"] < cutoff + timedelta(days=14)
            and version["event_type"] == "D"
        ):
            deleted_users.add(version["user_id"])
    rows = result_of(reports.deletion_risk_model)
    expected = [(user, user in deleted_users) for user in is_live if is_live[user]]
    assert_same_rows([(row["user_id"], row["was_deleted"]) for row in rows], expected)
    assert all(0 <= row["risk"] <= 1 for row in rows)
