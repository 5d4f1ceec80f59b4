"""DuckDB reference SQL for the queries in ``streams`` that have no batch equivalent."""

from varve.queries.common_sql import (
    ATTRIBUTE_LIST,
    CDC_TYPE,
    WITH_FEED,
    json_object,
    latest,
)

LINES_PER_DESTINATION = rf"""
SELECT CASE WHEN sink = 'json' AND NOT regexp_matches(line_text, '[\r\n]') THEN 'json'
            WHEN sink = 'parquet' AND {json_object("line_text")} IS NOT NULL THEN 'parquet'
            ELSE 'error' END AS destination,
       strftime(arrived_at, '%Y') AS year, strftime(arrived_at, '%m') AS month, strftime(arrived_at, '%d') AS day,
       count(*) AS row_count
FROM delivery_lines GROUP BY ALL"""

DISTINCT_CHANGES = """
SELECT DISTINCT sequence_number, created_at, event_name, item_keys, new_image, old_image FROM change_feed"""

HOURLY_CHANGE_RATES = f"""
SELECT date_trunc('hour', created_at) AS hour_start, {CDC_TYPE} AS cdc_type, count(*) AS record_count,
       count(*) FILTER (lag > 60) AS slow_count, max(lag) AS max_lag_seconds
FROM (SELECT *, date_diff('second', date_trunc('second', created_at), date_trunc('second', received_at)) AS lag
      FROM change_feed WHERE event_name IS NOT NULL)
GROUP BY ALL"""

CURRENT_USERS_FROM_FEED = f"""{WITH_FEED}
SELECT user_scd1_id, user_id, event_type, {ATTRIBUTE_LIST}, updated_at FROM {latest("staged")}"""
