"""Verify that query results are unchanged when small edge-case tables are forced onto large-data code paths.

Broadcast joins are disabled, nearly every key is sliced as if it were skewed, and every directory has many files.
"""

import pytest

from tests.helpers import assert_matches_sql, run_queries
from tests.test_queries_against_sql import EXPECTED
from varve.operators import slices
from varve.operators.joins import BROADCAST_SETTING
from varve.queries import dimensions, landing, reports, staging, streams, upkeep

QUERIES = [
    streams.stream_scd2,
    streams.stream_activity_enrich,
    upkeep.deleted_user_erasure,
    upkeep.scd2_integrity_audit,
    upkeep.scd2_repair,
    upkeep.scd2_file_rollback,
    dimensions.scd2_incremental,
    dimensions.scd2_late_reprocess,
    dimensions.scd1_live_mirror,
    dimensions.scd2_changes_only,
    landing.scd2_source_order,
    staging.staging_rejects_replay,
    staging.late_rows_dropped,
    staging.surrogate_keys,
    reports.attribute_change_log,
    reports.program_spells,
    reports.merged_account_roots,
]


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, -1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.files.maxRecordsPerFile", 10)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(slices, "ROWS_PER_CANDIDATE", 2)
        return run_queries(session, odd_dir, QUERIES)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, results, odd_dir):
    assert_matches_sql(results[query].result(), EXPECTED[query], odd_dir)
