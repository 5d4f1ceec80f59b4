"""DuckDB reference SQL for the queries in ``reports``."""

from varve.queries.common_sql import (
    ATTRIBUTE_LIST,
    ATTRIBUTES,
    WITH_MODELS,
    differing_columns,
    valid_at,
    latest,
    deduplicated,
    string_at,
    scd2_versions,
)

_STATE_COLUMNS = ("event_type", *ATTRIBUTES)


def _build_facts_sql(history_table: str) -> str:
    return f"""(
    SELECT activity_id, activity.user_id, occurred_at, amount_cents,
           CASE WHEN activity.user_id IS NULL OR occurred_at IS NULL THEN 'incomplete'
                WHEN activity.user_id NOT IN (SELECT user_id FROM {history_table}) THEN 'unknown_user'
                WHEN user_scd2_id IS NULL THEN 'outside_history'
                WHEN event_type = 'D' THEN 'deleted' ELSE 'matched' END AS match_status,
           user_scd2_id, {ATTRIBUTE_LIST}
    FROM (SELECT DISTINCT * FROM user_activity) AS activity
    LEFT JOIN {history_table} ON {history_table}.user_id = activity.user_id AND {valid_at("occurred_at", history_table)})"""


_WITH_FACTS = f"{WITH_MODELS}, facts AS {_build_facts_sql('history')}"

POINT_IN_TIME_USERS = f"""{WITH_MODELS},
moments AS (
    SELECT unnest(['2024-12-31 23:59:59', '2025-01-19 23:59:59', '2025-01-31 23:59:59'])::TIMESTAMP AS as_of)
SELECT as_of, user_id, user_scd2_id, {ATTRIBUTE_LIST}, valid_from
FROM moments JOIN history ON {valid_at("as_of")} WHERE event_type <> 'D'"""

NET_CHANGES = f"""{WITH_MODELS},
earlier AS (SELECT * FROM history WHERE event_type <> 'D' AND {valid_at("TIMESTAMP '2025-01-01'")}),
later AS (SELECT * FROM history WHERE event_type <> 'D' AND {valid_at("TIMESTAMP '2025-02-01'")})
SELECT user_id, 'changed' AS change_kind, {differing_columns("earlier", "later", ATTRIBUTE_LIST)} AS changed_columns,
       {", ".join(f"later.{name}" for name in ATTRIBUTES)}
FROM earlier JOIN later USING (user_id) WHERE len({differing_columns("earlier", "later", ATTRIBUTE_LIST)}) > 0
UNION ALL SELECT user_id, 'added', [], {ATTRIBUTE_LIST} FROM later ANTI JOIN earlier USING (user_id)
UNION ALL SELECT user_id, 'removed', [], {ATTRIBUTE_LIST} FROM earlier ANTI JOIN later USING (user_id)"""

RESTATEMENTS = f"""{WITH_MODELS},
closed AS (SELECT * FROM valid_rows WHERE updated_at < '2025-01-20'),
known_then AS {latest(deduplicated("(SELECT * FROM closed WHERE landed_at < '2025-01-20')"))},
known_now AS {latest(deduplicated("closed"))}
SELECT user_id,
       {", ".join(f"known_{side}.{c} AS {side}_{c}" for side in ("then", "now") for c in ("updated_at", *_STATE_COLUMNS))}
FROM known_now LEFT JOIN known_then USING (user_id)
WHERE len({differing_columns("known_then", "known_now", ", ".join(_STATE_COLUMNS))}) > 0"""

ATTRIBUTE_CHANGES = f"{WITH_MODELS}\n" + " UNION ALL ".join(
    f"""SELECT later.user_id, later.valid_from AS changed_at, '{name}' AS attribute,
               earlier.{name}::VARCHAR AS old_value, later.{name}::VARCHAR AS new_value
        FROM history AS earlier JOIN history AS later
          ON later.user_id = earlier.user_id AND later.valid_from = earlier.valid_to::TIMESTAMP
        WHERE NOT earlier.is_current AND 'D' NOT IN (earlier.event_type, later.event_type)
          AND earlier.{name} IS DISTINCT FROM later.{name}""" for name in ATTRIBUTES
)

PROGRAM_MEMBERSHIP_PERIODS = f"""{WITH_MODELS},
members AS (
    SELECT *, (SELECT min(other.valid_from) FROM history AS other
               WHERE other.user_id = history.user_id AND other.valid_from > history.valid_from
                 AND (other.event_type = 'D' OR other.program_id IS DISTINCT FROM history.program_id)) AS ended_at
    FROM history WHERE event_type <> 'D' AND program_id IS NOT NULL),
spells AS (
    SELECT user_id, min(valid_from) AS started_at, program_id, ended_at, count(*) AS version_count
    FROM members GROUP BY ALL)
SELECT spells.user_id, started_at, spells.program_id, ended_at,
       date_diff('second', started_at, ended_at) AS duration_seconds, version_count,
       CASE WHEN ended_at IS NULL THEN 'open' WHEN event_type = 'D' THEN 'deleted'
            WHEN history.program_id IS NULL THEN 'cleared' ELSE 'moved' END AS end_reason,
       CASE WHEN event_type <> 'D' THEN history.program_id END AS next_program_id
FROM spells LEFT JOIN history ON history.user_id = spells.user_id AND valid_from = ended_at"""

DAILY_MEMBERSHIP = f"""{WITH_MODELS},
days AS (SELECT DATE '2024-12-08' + n::INT AS day FROM range(57) AS numbers(n)),
members AS (
    SELECT day, user_id, partner_id, program_id
    FROM days JOIN history ON {valid_at("day + TIME '23:59:59'")} WHERE event_type <> 'D'),
compared AS (
    SELECT snapshot_date, user_id, partner_id, program_id, bool_or(today) AS is_in, bool_or(NOT today) AS was_in
    FROM (SELECT day AS snapshot_date, *, true AS today FROM members UNION ALL SELECT day + 1, *, false FROM members)
    GROUP BY ALL)
SELECT snapshot_date, partner_id, program_id, count(*) FILTER (is_in) AS member_count,
       count(*) FILTER (NOT was_in) AS joined_count, count(*) FILTER (NOT is_in) AS left_count
FROM compared WHERE snapshot_date BETWEEN '2024-12-09' AND '2025-02-02' GROUP BY ALL"""

ACTIVITY_FACTS = f"{_WITH_FACTS} SELECT * FROM facts"

CORRECTED_FACTS = f"""{_WITH_FACTS},
lagging AS {scd2_versions(deduplicated("(SELECT * FROM valid_rows WHERE first_run < 3)"))},
stale AS {_build_facts_sql("lagging")}
SELECT activity_id, facts.user_id, facts.occurred_at, facts.amount_cents, stale.match_status AS old_match_status,
       stale.user_scd2_id AS old_scd2_id, facts.* EXCLUDE (activity_id, user_id, occurred_at, amount_cents)
FROM facts JOIN stale USING (activity_id)
WHERE len({differing_columns("facts", "stale", f"match_status, user_scd2_id, {ATTRIBUTE_LIST}")}) > 0"""

WEEKLY_ACTIVITY = f"""{_WITH_FACTS},
bases AS (
    SELECT 'as_was' AS basis, partner_id, user_id, occurred_at, amount_cents FROM facts
    UNION ALL
    SELECT 'as_is', users.partner_id, user_id, occurred_at, amount_cents FROM facts LEFT JOIN users USING (user_id))
SELECT basis, date_trunc('week', occurred_at)::DATE AS week_start, partner_id, count(*) AS activity_count,
       count(DISTINCT user_id) AS user_count, coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
FROM bases WHERE occurred_at IS NOT NULL GROUP BY ALL"""

MERGE_ROOTS = f"""{WITH_MODELS},
pointers AS (SELECT user_id, {string_at("doc", "$.merged_into")} AS target FROM users WHERE target IS NOT NULL),
walks AS (
    SELECT user_id, target, [user_id] AS visited FROM pointers
    UNION ALL
    SELECT walks.user_id, pointers.target, list_append(visited, walks.target)
    FROM walks JOIN pointers ON pointers.user_id = walks.target WHERE NOT list_contains(visited, walks.target)),
ends AS (SELECT * FROM walks WHERE target NOT IN (SELECT user_id FROM pointers))
SELECT user_id, CASE WHEN ends.target IS NULL THEN 'cycle'
                     WHEN ends.target IN (SELECT user_id FROM users) THEN 'resolved' ELSE 'dangling' END AS outcome,
       ends.target AS root_id, len(visited) AS hops
FROM pointers LEFT JOIN ends USING (user_id)"""
