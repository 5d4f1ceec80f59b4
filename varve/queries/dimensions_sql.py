"""Expected results of the ``dimensions`` queries, in DuckDB SQL."""

from varve.queries.common_sql import (
    ATTRIBUTE_LIST,
    CHANGE_LIST,
    HISTORY_LIST,
    WITH_APPENDS,
    WITH_FEED,
    WITH_MODELS,
    WITH_RUNS,
    is_decodable,
    intervals,
    json_object,
    latest,
    deduplicated,
    string_at,
    tracked_payload,
    typed_attributes,
    scd2_versions,
)

CURRENT_USERS = f"{WITH_MODELS} SELECT user_scd1_id, {CHANGE_LIST} FROM users"

CURRENT_USERS_BY_WATERMARK = f"{WITH_RUNS} SELECT user_scd1_id, {CHANGE_LIST}, run_no FROM {latest('after_run_3')}"

LIVE_USERS = f"{CURRENT_USERS} WHERE event_type <> 'D'"

LATEST_EVENTS = """
SELECT user_id, event_type, event_id, ts, value, props,
       count(*) OVER (PARTITION BY user_id, event_type) AS version_count
FROM events
QUALIFY row_number() OVER (PARTITION BY user_id, event_type ORDER BY ts DESC NULLS LAST, event_id DESC,
                                    value DESC NULLS LAST, props DESC NULLS LAST) = 1"""

USER_HISTORY = f"{WITH_MODELS} SELECT {HISTORY_LIST} FROM history"

HISTORY_BY_WATERMARK = f"""{WITH_RUNS}
SELECT {HISTORY_LIST}, coalesce(lead(run_no) OVER (PARTITION BY user_id ORDER BY valid_from), run_no) AS run_no
FROM kept_history"""

APPENDED_HISTORY = f"{WITH_APPENDS} SELECT * FROM appended_3"


def _build_history_after_run_sql(run_no: int) -> str:
    visible_rows = f"(SELECT * FROM valid_rows WHERE first_run <= {run_no})"
    return f"(SELECT {HISTORY_LIST} FROM {scd2_versions(deduplicated(visible_rows))})"


REPROCESSED_HISTORY = f"""{WITH_MODELS},
since_3 AS {_build_history_after_run_sql(3)},
since_2 AS (FROM since_3 INTERSECT {_build_history_after_run_sql(2)}),
since_1 AS (FROM since_2 INTERSECT {_build_history_after_run_sql(1)})
SELECT {HISTORY_LIST}, min(run_no) AS run_no
FROM (SELECT *, 1 AS run_no FROM since_1 UNION ALL SELECT *, 2 FROM since_2 UNION ALL SELECT *, 3 FROM since_3)
GROUP BY ALL"""

HISTORY_WITHOUT_NOOP_CHANGES = f"""{WITH_MODELS},
states AS (SELECT *, (event_type = 'D', {ATTRIBUTE_LIST}) AS state FROM staged),
breaks AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY updated_at) AS is_break
    FROM states),
runs AS (
    SELECT user_id, run, event_type = 'D' AS is_deleted, {ATTRIBUTE_LIST}, min(seen) AS updated_at,
           max(seen) AS last_seen_at, count(*) AS row_count
    FROM (SELECT *, updated_at AS seen, sum(is_break::INT) OVER (PARTITION BY user_id ORDER BY updated_at) AS run
          FROM breaks)
    GROUP BY ALL)
SELECT user_scd2_id, user_id, is_deleted, {ATTRIBUTE_LIST}, valid_from, valid_to, is_current, last_seen_at, row_count
FROM {scd2_versions("runs")}"""

ORDER_HISTORY = f"""
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, {intervals("o_custkey", "o_orderdate", "o_orderkey")}
FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL"""

STATE_AFTER_LOAD_AND_FEED = f"""{WITH_FEED},
bodies AS (SELECT *, {json_object("body")} AS doc FROM put_requests),
entries AS (
    SELECT request_id, submitted_at, entry.key::INT AS entry_no,
           coalesce(json_type(entry.value, '$.PutRequest.Item') = 'OBJECT', false) AS is_put,
           (entry.value -> CASE WHEN is_put THEN '$.PutRequest.Item' ELSE '$.DeleteRequest.Key' END)::VARCHAR AS item
    FROM bodies, json_each(doc, '$.user') AS entry
    WHERE len(list_filter(json_type(doc, '$.*'), lambda kind: kind <> 'ARRAY')) = 0),
loaded AS (
    SELECT *, {string_at("item", "$.user_id.S")} AS user_id, {tracked_payload("item")} AS user_attributes
    FROM entries WHERE {is_decodable("item")} AND user_id <> ''),
log AS (
    SELECT user_id, 'load' AS origin, {ATTRIBUTE_LIST}, is_put, (0, submitted_at, request_id, entry_no) AS place
    FROM {typed_attributes("loaded")}
    UNION ALL
    SELECT user_id, 'feed', {ATTRIBUTE_LIST}, event_type <> 'D', (1, NULL, sequence_number, batch_id) FROM accepted)
SELECT user_id, origin, {ATTRIBUTE_LIST} FROM log
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY place DESC) = 1 AND is_put"""


def _summaries(run_no: int, staged: str) -> str:
    models = {
        "user_cdc": staged,
        "user_scd1": latest(staged),
        "user_scd2": scd2_versions(staged),
    }
    return " UNION ALL ".join(
        f"""SELECT {run_no} AS run_no, '{model}' AS model, count(*) AS row_count,
                   count(DISTINCT user_id) AS user_count, count(*) FILTER (event_type = 'D') AS delete_count,
                   max(updated_at) AS max_updated_at
            FROM {relation}""" for model, relation in models.items()
    )


MODEL_SUMMARIES = f"""{WITH_RUNS}
{_summaries(1, "after_run_1")} UNION ALL {_summaries(2, "after_run_2")}
UNION ALL {_summaries(3, "after_run_3")} UNION ALL {_summaries(4, "staged")}"""
