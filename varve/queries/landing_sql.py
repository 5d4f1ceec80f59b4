"""Expected results of the ``landing`` queries, in DuckDB SQL."""

from varve.queries.common_sql import (
    ATTRIBUTE_LIST,
    HISTORY_LIST,
    WITH_FEED,
    intervals,
    json_object,
    strict_json,
    scd2_versions,
)

_WITH_FILE_NOTIFICATIONS = """
WITH announced AS (
    SELECT * FROM object_events
    WHERE event_source = 'object.store' AND detail_type = 'Object Created' AND bucket_name = 'lake-main'
      AND regexp_full_match(object_key, 'user-parquet/year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/[^/]+'))"""

HISTORY_FROM_FEED = f"""{WITH_FEED}
SELECT * EXCLUDE (file_path)
FROM (SELECT {HISTORY_LIST} FROM {scd2_versions("(SELECT *, NULL AS file_path FROM staged)")})"""

HISTORY_FROM_FEED_BY_WATERMARK = f"""
SELECT * EXCLUDE (emitted_at), 1 + (emitted_at >= '2025-01-20')::INT + (emitted_at >= '2025-01-27')::INT AS run_no
FROM (SELECT *, CASE WHEN is_current THEN valid_from ELSE valid_to::TIMESTAMP END AS emitted_at
      FROM ({HISTORY_FROM_FEED}))"""

REJECTED_RECORDS = f"""{WITH_FEED}
SELECT sequence_number, batch_id, event_name, reason, image FROM judged WHERE reason IS NOT NULL"""

BATCH_METRICS = f"""{WITH_FEED}
SELECT batch_id, min(received_at) AS received_at, count(*) AS received,
       count(*) FILTER (reason IS NULL AND event_type = 'I') AS inserts,
       count(*) FILTER (reason IS NULL AND event_type = 'U') AS updates,
       count(*) FILTER (reason IS NULL AND event_type = 'D') AS deletes,
       count(*) FILTER (reason IN ('no_image', 'no_user_id')) AS skipped,
       count(*) FILTER (reason IN ('no_event_name', 'undecodable')) AS failed,
       count(*) FILTER (batch_id > first_batch) AS redelivered
FROM (SELECT *, min(batch_id) OVER (PARTITION BY sequence_number) AS first_batch FROM judged)
GROUP BY batch_id"""

HISTORY_IN_SOURCE_ORDER = f"""{WITH_FEED}
SELECT sequence_number, user_id, event_type, {ATTRIBUTE_LIST},
       {intervals("user_id", "created_at", "sequence_number")}
FROM (SELECT * FROM valid_rows QUALIFY row_number() OVER (PARTITION BY sequence_number ORDER BY batch_id) = 1)"""

UNCONVERTIBLE_LINES = rf"""
SELECT line_id, arrived_at,
       CASE WHEN line_text IS NULL OR regexp_full_match(line_text, '[ \t\r\n]*') THEN 'empty'
            WHEN {strict_json("line_text")} IS NULL THEN 'malformed' ELSE 'not_object' END AS reason,
       line_text
FROM delivery_lines WHERE sink = 'parquet' AND {json_object("line_text")} IS NULL"""

SINK_DIFFERENCES = """
SELECT *, CASE WHEN parquet_count = 0 THEN 'json_only' WHEN json_count = 0 THEN 'parquet_only'
               ELSE 'unequal' END AS status
FROM (SELECT min(line_id) AS first_line_id, line_text, count(*) FILTER (sink = 'json') AS json_count,
             count(*) FILTER (sink = 'parquet') AS parquet_count
      FROM delivery_lines WHERE sink IN ('json', 'parquet') AND line_text IS NOT NULL GROUP BY line_text)
WHERE json_count <> parquet_count"""

PARTITION_STATISTICS = f"""{_WITH_FILE_NOTIFICATIONS}
SELECT regexp_extract(object_key, 'year=([0-9]+)', 1) AS year,
       regexp_extract(object_key, 'month=([0-9]+)', 1) AS month,
       regexp_extract(object_key, 'day=([0-9]+)', 1) AS day,
       count(DISTINCT object_key) AS file_count,
       coalesce(sum(size_bytes) FILTER (age = 1), 0)::BIGINT AS total_bytes,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY event_time DESC, event_id DESC) AS age
      FROM announced)
GROUP BY ALL"""

FILE_NOTIFICATION_RECONCILIATION = f"""{_WITH_FILE_NOTIFICATIONS}
SELECT file_path,
       CASE WHEN landed IS NULL THEN 'no_rows' WHEN events IS NULL THEN 'unannounced' ELSE 'matched' END AS status,
       coalesce(landed, 0) AS row_count, coalesce(events, 0) AS announcement_count, first_announced
FROM (SELECT file_path, count(*) AS landed FROM user_landing GROUP BY ALL)
FULL JOIN (SELECT 'lake-main/' || object_key AS file_path, count(DISTINCT event_id) AS events,
                  min(event_time) AS first_announced
           FROM announced GROUP BY ALL) USING (file_path)"""
