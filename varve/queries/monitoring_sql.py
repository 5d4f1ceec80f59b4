"""DuckDB reference SQL for the exact (non-approximate) queries in ``monitoring``."""

from varve.queries.common_sql import json_object

PAYLOAD_DRIFT = f"""
WITH payloads AS (
    SELECT *, count(*) OVER (PARTITION BY week_start) AS week_rows
    FROM (SELECT date_trunc('week', landed_at)::DATE AS week_start, {json_object("user_attributes")} AS doc
          FROM user_landing)
    WHERE doc IS NOT NULL),
counts AS (
    SELECT week_start, week_rows, member.key AS attribute,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type,
           count(*) AS row_count
    FROM payloads, json_each(doc) AS member GROUP BY ALL)
SELECT week_start, attribute, json_type, row_count, row_count / week_rows AS share,
       week_start = min(week_start) OVER (PARTITION BY attribute, json_type) AS is_new
FROM counts"""

VOLUME_ANOMALIES = """
WITH hourly AS (
    SELECT hour_start, count(landing_seq) AS row_count, hour(hour_start) AS clock, isodow(hour_start) > 5 AS weekend
    FROM range(TIMESTAMP '2024-12-09', TIMESTAMP '2025-02-03', INTERVAL 1 HOUR) AS hours(hour_start)
    LEFT JOIN user_landing ON date_trunc('hour', landed_at) = hour_start GROUP BY hour_start),
usual AS (
    SELECT clock, weekend, avg(row_count) AS expected, greatest(stddev_samp(row_count), 1) AS deviation
    FROM hourly WHERE hour_start < '2025-01-20' GROUP BY ALL)
SELECT hour_start, row_count, expected, (row_count - expected) / deviation AS z_score,
       abs(round(z_score, 6)) > 3 AS is_anomaly
FROM hourly JOIN usual USING (clock, weekend) WHERE hour_start >= '2025-01-20'"""
