"""DuckDB reference SQL for the queries in ``staging``."""

from varve.queries.common_sql import (
    ATTRIBUTE_LIST,
    ATTRIBUTES,
    CHANGE_LIST,
    WITH_MODELS,
    WITH_RUNS,
    strict_timestamp,
)

_WITH_WATERMARKS = f"""{WITH_RUNS},
marks AS (
    SELECT runs.number::INT AS run_no, max(updated_at) FILTER (loaded.run_no < runs.number) AS mark_before,
           max(updated_at) AS mark_after
    FROM range(1, 4) AS runs(number) LEFT JOIN after_run_3 AS loaded ON loaded.run_no <= runs.number
    GROUP BY runs.number)"""

STAGED_ROWS = f"{WITH_MODELS} SELECT user_cdc_id, {CHANGE_LIST} FROM staged"

STAGED_BY_WATERMARK = (
    f"{WITH_RUNS} SELECT user_cdc_id, {CHANGE_LIST}, run_no FROM after_run_3"
)

STAGED_BY_DAY = f"""{WITH_MODELS}
SELECT user_cdc_id, {CHANGE_LIST}, change_date, run_no
FROM staged JOIN (SELECT updated_at::DATE AS change_date, max(first_run) AS run_no FROM valid_rows GROUP BY ALL)
  ON updated_at::DATE = change_date"""

COLUMN_TEST_RESULTS = f"""{WITH_MODELS},
null_counts AS (
    SELECT count(*) - count(COLUMNS(['user_cdc_id', 'user_id', 'event_type', 'file_path', 'updated_at'])),
           0::BIGINT AS loaded_at
    FROM checked),
outcomes AS (
    SELECT 'not_null' AS test_name, column_name, failures, failures AS failing_rows
    FROM (UNPIVOT null_counts ON COLUMNS(*) INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT 'unique', 'user_cdc_id', count(*), coalesce(sum(copies), 0)::BIGINT
    FROM (SELECT count(*) AS copies FROM checked GROUP BY user_cdc_id HAVING count(*) > 1))
SELECT *, failures = 0 AS passed FROM outcomes"""

INVALID_ROWS = f"""{WITH_MODELS}
SELECT landing_seq, failed_column, user_id, cdc_type, processing_timestamp, user_attributes, file_path
FROM checked WHERE failed_column IS NOT NULL"""

REPLAY_OUTCOMES = rf"""{WITH_MODELS},
restamped AS (
    SELECT *, regexp_replace(processing_timestamp, '^(.{{10}})T(.{{8}})Z$', '\1 \2') AS stamp
    FROM checked WHERE failed_column IS NOT NULL),
passed AS (
    SELECT landing_seq, upper(md5(user_id || '|' || stamp)) AS user_cdc_id, {ATTRIBUTE_LIST},
           max(landing_seq) OVER (PARTITION BY user_id, stamp) AS best_seq
    FROM restamped
    WHERE user_id IS NOT NULL AND cdc_type IS NOT NULL AND {strict_timestamp("stamp")} IS NOT NULL
      AND bad_member IS DISTINCT FROM 'user_attributes')
SELECT restamped.landing_seq,
       CASE WHEN passed.landing_seq IS NULL THEN 'still_invalid'
            WHEN passed.landing_seq < greatest(best_seq, staged.landing_seq) THEN 'superseded'
            WHEN staged.landing_seq IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome,
       passed.user_cdc_id, {", ".join(f"passed.{name}" for name in ATTRIBUTES)}
FROM restamped LEFT JOIN passed ON passed.landing_seq = restamped.landing_seq
LEFT JOIN staged ON staged.user_cdc_id = passed.user_cdc_id"""

DUPLICATE_IDS = f"""{WITH_MODELS}
SELECT user_cdc_id, user_id, updated_at, count(*) AS row_count, count(DISTINCT file_path) AS file_count,
       count(DISTINCT (cdc_type, {ATTRIBUTE_LIST})) AS variant_count, max(landing_seq) AS kept_seq
FROM valid_rows GROUP BY ALL HAVING count(*) > 1"""

FILE_LINEAGE = f"""{WITH_MODELS}
SELECT file_path, count(*) AS landed_rows, count(failed_column) AS rejected_rows,
       count(*) FILTER (failed_column IS NULL AND NOT is_staged) AS superseded_rows,
       count(*) FILTER (is_staged) AS staged_rows, count(*) FILTER (is_current) AS current_rows,
       min(updated_at) FILTER (is_staged) AS min_updated_at, max(updated_at) FILTER (is_staged) AS max_updated_at
FROM (SELECT *, landing_seq IN (SELECT landing_seq FROM staged) AS is_staged,
             landing_seq IN (SELECT landing_seq FROM users) AS is_current
      FROM checked)
GROUP BY file_path"""

LATE_ROWS = f"""{_WITH_WATERMARKS}
SELECT landing_seq, user_id, updated_at, run_no, mark_before AS mark,
       date_diff('second', updated_at, mark_before) AS seconds_behind,
       user_cdc_id NOT IN (SELECT user_cdc_id FROM after_run_3) AS is_lost
FROM valid_rows JOIN marks ON run_no = first_run WHERE updated_at <= mark_before"""

RUN_LOG = f"""{_WITH_WATERMARKS},
fates AS (
    SELECT *, landing_seq IN (SELECT landing_seq FROM after_run_3) AS is_loaded,
           (SELECT min(run_no) FROM after_run_3 WHERE after_run_3.user_id = checked.user_id) AS first_loaded
    FROM checked)
SELECT run_no, mark_before, mark_after, count(landing_seq) AS new_rows, count(failed_column) AS invalid_rows,
       count(*) FILTER (failed_column IS NULL AND updated_at <= mark_before) AS late_rows,
       count(*) FILTER (failed_column IS NULL AND coalesce(updated_at > mark_before, true) AND NOT is_loaded)
           AS superseded_rows,
       count(*) FILTER (is_loaded) AS loaded_rows, count(DISTINCT user_id) FILTER (is_loaded) AS changed_users,
       count(DISTINCT user_id) FILTER (is_loaded AND first_loaded = run_no) AS new_users
FROM marks LEFT JOIN fates ON first_run = run_no GROUP BY run_no, mark_before, mark_after"""

HASHED_ACTIVITY_KEYS = """
SELECT *, count(*) OVER (PARTITION BY hash_key) AS shared_by
FROM (SELECT DISTINCT activity_id,
             upper(md5(concat_ws('|', user_id, strftime(occurred_at, '%Y-%m-%d %H:%M:%S.%g'), activity_type,
                                 amount_cents))) AS hash_key
      FROM user_activity)"""
