"""DuckDB reference SQL for the queries in ``upkeep``."""

from varve.queries.common_sql import (
    HISTORY_LIST,
    WITH_APPENDS,
    WITH_MODELS,
    WITH_RUNS,
    differing_columns,
    deduplicated,
    string_at,
    scd2_versions,
)

USERS_WITH_INVALID_HISTORY = f"""{WITH_APPENDS}
SELECT user_id, count(*) AS row_count, count(*) FILTER (is_current) AS current_rows,
       count(DISTINCT user_scd2_id) FILTER (copies > 1) AS repeated_ids,
       count(*) FILTER (valid_from < covered_to) AS overlap_count,
       count(*) FILTER (valid_from > covered_to) AS gap_count
FROM (SELECT *, count(*) OVER (PARTITION BY user_scd2_id) AS copies,
             max(valid_to::TIMESTAMP) OVER (PARTITION BY user_id ORDER BY valid_from, run_no
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
      FROM appended_3)
GROUP BY user_id HAVING current_rows <> 1 OR repeated_ids + overlap_count + gap_count > 0"""

REPAIRED_HISTORY = f"""{WITH_APPENDS}
SELECT {HISTORY_LIST}, copies_removed
FROM kept_history
JOIN (SELECT user_scd2_id, count(*) - 1 AS copies_removed FROM appended_3 GROUP BY ALL) USING (user_scd2_id)"""

HISTORY_DRIFT = f"""{WITH_RUNS},
compared AS (
    SELECT user_scd2_id, user_id, valid_from,
           CASE WHEN kept.event_type IS NULL THEN 'missing' WHEN rebuilt.event_type IS NULL THEN 'extra'
                ELSE 'different' END AS status,
           {differing_columns("kept", "rebuilt", HISTORY_LIST)} AS unequal
    FROM kept_history AS kept FULL JOIN history AS rebuilt USING (user_scd2_id, user_id, valid_from))
SELECT * EXCLUDE (unequal), CASE WHEN status = 'different' THEN unequal ELSE [] END AS differing_columns
FROM compared WHERE len(unequal) > 0"""

ROLLED_BACK_VERSIONS = f"""{WITH_MODELS},
withdrawn AS (
    SELECT bucket_name || '/' || object_key AS file_path FROM object_events
    WHERE event_source = 'object.store' AND detail_type IN ('Object Created', 'Object Deleted')
    GROUP BY 1 HAVING last(detail_type ORDER BY event_time, event_id) = 'Object Deleted'),
corrected AS {scd2_versions(deduplicated("(SELECT * FROM valid_rows ANTI JOIN withdrawn USING (file_path))"))}
SELECT {HISTORY_LIST}, 'removed' AS action FROM history ANTI JOIN corrected USING (user_scd2_id)
UNION ALL
SELECT *, 'altered' FROM (SELECT {HISTORY_LIST} FROM corrected EXCEPT SELECT {HISTORY_LIST} FROM history)"""

WIDENED_HISTORY = f"""{WITH_MODELS}
SELECT {HISTORY_LIST}, {string_at("doc", "$.plan_tier")} AS plan_tier,
       {string_at("doc", "$.profile.locale")} AS locale
FROM history"""

ERASURE_RECEIPTS = f"""{WITH_MODELS}
SELECT user_scd1_id, updated_at AS deleted_at, landing_rows, file_count, version_count
FROM users
JOIN (SELECT user_id, count(*) AS landing_rows, count(DISTINCT file_path) AS file_count
      FROM user_landing GROUP BY ALL) USING (user_id)
JOIN (SELECT user_id, count(*) AS version_count FROM history GROUP BY ALL) USING (user_id)
WHERE event_type = 'D' AND updated_at < '2025-01-27'"""
