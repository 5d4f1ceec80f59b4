"""Test that every query with a SQL equivalent matches it exactly on typical, edge-case and empty tables."""

import pytest

from tests.helpers import assert_matches_sql, run_queries
from varve.queries import (
    dimensions,
    dimensions_sql,
    exports,
    exports_sql,
    landing,
    landing_sql,
    monitoring,
    monitoring_sql,
    reports,
    reports_sql,
    staging,
    staging_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)

EXPECTED = {
    landing.feed_to_dimensions: landing_sql.HISTORY_FROM_FEED,
    landing.feed_to_dimensions_incremental: landing_sql.HISTORY_FROM_FEED_BY_WATERMARK,
    landing.feed_rejects: landing_sql.REJECTED_RECORDS,
    landing.feed_batch_metrics: landing_sql.BATCH_METRICS,
    landing.scd2_source_order: landing_sql.HISTORY_IN_SOURCE_ORDER,
    landing.delivery_errors: landing_sql.UNCONVERTIBLE_LINES,
    landing.delivery_sinks_reconcile: landing_sql.SINK_DIFFERENCES,
    landing.catalog_refresh: landing_sql.PARTITION_STATISTICS,
    landing.landing_files_reconcile: landing_sql.FILE_NOTIFICATION_RECONCILIATION,
    staging.staging_full_refresh: staging_sql.STAGED_ROWS,
    staging.staging_incremental: staging_sql.STAGED_BY_WATERMARK,
    staging.staging_partition_overwrite: staging_sql.STAGED_BY_DAY,
    staging.staging_column_tests: staging_sql.COLUMN_TEST_RESULTS,
    staging.staging_rejects: staging_sql.INVALID_ROWS,
    staging.staging_rejects_replay: staging_sql.REPLAY_OUTCOMES,
    staging.staging_duplicate_ids: staging_sql.DUPLICATE_IDS,
    staging.landing_file_lineage: staging_sql.FILE_LINEAGE,
    staging.late_rows_dropped: staging_sql.LATE_ROWS,
    staging.incremental_run_log: staging_sql.RUN_LOG,
    staging.surrogate_keys: staging_sql.HASHED_ACTIVITY_KEYS,
    dimensions.scd1_full_refresh: dimensions_sql.CURRENT_USERS,
    dimensions.scd1_incremental: dimensions_sql.CURRENT_USERS_BY_WATERMARK,
    dimensions.scd1_live_mirror: dimensions_sql.LIVE_USERS,
    dimensions.scd1_composite_key: dimensions_sql.LATEST_EVENTS,
    dimensions.scd2_full_refresh: dimensions_sql.USER_HISTORY,
    dimensions.scd2_incremental: dimensions_sql.HISTORY_BY_WATERMARK,
    dimensions.scd2_append_strategy: dimensions_sql.APPENDED_HISTORY,
    dimensions.scd2_late_reprocess: dimensions_sql.REPROCESSED_HISTORY,
    dimensions.scd2_changes_only: dimensions_sql.HISTORY_WITHOUT_NOOP_CHANGES,
    dimensions.scd2_tied_versions: dimensions_sql.ORDER_HISTORY,
    dimensions.bootstrap_with_feed: dimensions_sql.STATE_AFTER_LOAD_AND_FEED,
    dimensions.models_run_all: dimensions_sql.MODEL_SUMMARIES,
    upkeep.scd2_integrity_audit: upkeep_sql.USERS_WITH_INVALID_HISTORY,
    upkeep.scd2_repair: upkeep_sql.REPAIRED_HISTORY,
    upkeep.scd2_drift_check: upkeep_sql.HISTORY_DRIFT,
    upkeep.scd2_file_rollback: upkeep_sql.ROLLED_BACK_VERSIONS,
    upkeep.scd2_add_attribute: upkeep_sql.WIDENED_HISTORY,
    upkeep.deleted_user_erasure: upkeep_sql.ERASURE_RECEIPTS,
    reports.users_as_of: reports_sql.POINT_IN_TIME_USERS,
    reports.snapshot_diff: reports_sql.NET_CHANGES,
    reports.snapshot_restatements: reports_sql.RESTATEMENTS,
    reports.attribute_change_log: reports_sql.ATTRIBUTE_CHANGES,
    reports.program_spells: reports_sql.PROGRAM_MEMBERSHIP_PERIODS,
    reports.daily_membership: reports_sql.DAILY_MEMBERSHIP,
    reports.activity_as_of_join: reports_sql.ACTIVITY_FACTS,
    reports.activity_fact_rekey: reports_sql.CORRECTED_FACTS,
    reports.activity_by_partner: reports_sql.WEEKLY_ACTIVITY,
    reports.merged_account_roots: reports_sql.MERGE_ROOTS,
    monitoring.payload_schema_drift: monitoring_sql.PAYLOAD_DRIFT,
    monitoring.landing_volume_anomalies: monitoring_sql.VOLUME_ANOMALIES,
    exports.settings_csv_export: exports_sql.RAW_DOCUMENTS,
    exports.settings_flat_export: exports_sql.FLAT_SETTINGS,
    exports.settings_with_users: exports_sql.USERS_WITH_SETTINGS,
    streams.stream_delivery_sinks: streams_sql.LINES_PER_DESTINATION,
    streams.stream_catalog_refresh: landing_sql.PARTITION_STATISTICS,
    streams.stream_feed_deduplicate: streams_sql.DISTINCT_CHANGES,
    streams.stream_change_rates: streams_sql.HOURLY_CHANGE_RATES,
    streams.stream_staging: staging_sql.STAGED_ROWS,
    streams.stream_scd1: dimensions_sql.CURRENT_USERS,
    streams.stream_scd2: dimensions_sql.USER_HISTORY,
    streams.stream_feed_to_dimensions: streams_sql.CURRENT_USERS_FROM_FEED,
    streams.stream_activity_enrich: reports_sql.ACTIVITY_FACTS,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    selected_queries = {
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module
    }
    return run_queries(spark, data_dir, selected_queries)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, results, data_dir):
    assert_matches_sql(results[query].result(), EXPECTED[query], data_dir)
