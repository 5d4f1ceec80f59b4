"""Shared DuckDB SQL fragments for the expected-result queries, written for readability rather than speed."""

ATTRIBUTES = ("partner_id", "program_id", "program_start_date", "client_name")
ATTRIBUTE_LIST = ", ".join(ATTRIBUTES)
CHANGE_LIST = f"user_id, event_type, {ATTRIBUTE_LIST}, file_path, updated_at"
HISTORY_LIST = f"user_scd2_id, user_id, event_type, {ATTRIBUTE_LIST}, valid_from, valid_to, is_current, file_path, updated_at"
TIMESTAMP_FORMAT_SQL = "'%Y-%m-%d %H:%M:%S'"
FIRST_RUN_NO = (
    "(1 + (landed_at >= '2025-01-20')::INT + (landed_at >= '2025-01-27')::INT)"
)


def strict_json(text: str) -> str:
    """Build SQL returning ``text`` if strict JSON, else null. DuckDB also accepts trailing commas, NaN and Infinity."""
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"(CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text} END)"


def json_object(text: str) -> str:
    """Build SQL returning ``text`` if it is a strict JSON object, else null."""
    return (
        rf"(CASE WHEN regexp_matches({text}, '^\s*\{{') THEN {strict_json(text)} END)"
    )


def string_at(document: str, path: str) -> str:
    """Build SQL returning the JSON value at ``path`` if it is a string, else null."""
    return f"(CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN ({document} ->> '{path}') END)"


def strict_timestamp(text: str) -> str:
    """Build SQL parsing ``text`` as a timestamp; null unless it exactly matches the standard format."""
    parsed = f"try_strptime({text}, {TIMESTAMP_FORMAT_SQL})"
    return f"(CASE WHEN strftime({parsed}, {TIMESTAMP_FORMAT_SQL}) = {text} AND {text} >= '0001' THEN {parsed} END)"


def typed_attributes(relation: str) -> str:
    """Build SQL adding the payload as ``doc``, the typed attributes, and the first invalid field as ``bad_member``."""

    def parse_integer(name: str) -> str:
        return f"""CASE WHEN json_type(doc, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(round(try_cast(doc ->> '$.{name}' AS DOUBLE)) AS INT)
            WHEN regexp_full_match({string_at("doc", f"$.{name}")}, '[+-]?[0-9]+')
                THEN try_cast(doc ->> '$.{name}' AS INT) END AS {name}"""

    start_date = strict_timestamp(
        f"({string_at('doc', '$.program_start_date')} || ' 00:00:00')"
    )
    failure_cases = " ".join(
        f"WHEN {a} IS NULL AND json_type(doc, '$.{a}') <> 'NULL' THEN '{a}'"
        for a in ATTRIBUTES
    )
    return f"""(
        SELECT *, CASE WHEN user_attributes IS NOT NULL AND doc IS NULL THEN 'user_attributes'
                       {failure_cases} END AS bad_member
        FROM (SELECT *, {parse_integer("partner_id")}, {parse_integer("program_id")},
                     {start_date}::DATE AS program_start_date, {string_at("doc", "$.client_name")} AS client_name
              FROM (SELECT *, {json_object("user_attributes")} AS doc FROM {relation})))"""


def deduplicated(relation: str, order_by: str = "landing_seq DESC") -> str:
    """Build SQL deduplicating valid rows by user and timestamp, keeping the latest arrival."""
    return f"""(SELECT * FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY {order_by}) = 1)"""


def latest(staged: str) -> str:
    """Build SQL deriving the type 1 dimension from staged rows."""
    return f"""(SELECT upper(md5(user_id)) AS user_scd1_id, * FROM {staged}
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1)"""


def intervals(key: str, time_column: str, tie_breaker: str = "NULL::INT") -> str:
    """Build SQL for the ``valid_from``, ``valid_to`` (as a string) and ``is_current`` columns."""
    next_time = f"lead({time_column}) OVER (PARTITION BY {key} ORDER BY {time_column}, {tie_breaker})"
    return f"""{time_column} AS valid_from, strftime(coalesce({next_time}, TIMESTAMP '9999-12-31'), {TIMESTAMP_FORMAT_SQL}) AS valid_to,
        {next_time} IS NULL AS is_current"""


def scd2_versions(staged: str) -> str:
    """Build SQL deriving the type 2 dimension from staged rows."""
    version_id = f"upper(md5(user_id || '|' || strftime(updated_at, {TIMESTAMP_FORMAT_SQL}) || '.000'))"
    return f"(SELECT {version_id} AS user_scd2_id, *, {intervals('user_id', 'updated_at')} FROM {staged})"


def valid_at(timestamp: str, table_alias: str = "history") -> str:
    """Build a predicate checking that a version is valid at ``timestamp``."""
    return f"({table_alias}.valid_from <= {timestamp} AND {timestamp} < {table_alias}.valid_to::TIMESTAMP)"


def differing_columns(left: str, right: str, columns: str) -> str:
    """Build SQL returning the sorted names of the ``columns`` that differ between two rows."""
    cases = (
        f"CASE WHEN {left}.{c} IS DISTINCT FROM {right}.{c} THEN '{c}' END"
        for c in sorted(columns.split(", "))
    )
    return f"list_filter([{', '.join(cases)}], lambda name: name IS NOT NULL)"


WITH_MODELS = f"""
WITH RECURSIVE checked AS (
    SELECT *, upper(md5(concat_ws('|', user_id, processing_timestamp))) AS user_cdc_id, cdc_type AS event_type,
           {strict_timestamp("processing_timestamp")} AS updated_at, {FIRST_RUN_NO} AS first_run,
           CASE WHEN user_id IS NULL THEN 'user_id' WHEN cdc_type IS NULL THEN 'cdc_type'
                WHEN {strict_timestamp("processing_timestamp")} IS NULL THEN 'processing_timestamp'
                ELSE bad_member END AS failed_column
    FROM {typed_attributes("user_landing")}),
valid_rows AS (SELECT * FROM checked WHERE failed_column IS NULL),
staged AS {deduplicated("valid_rows")},
users AS {latest("staged")},
history AS {scd2_versions("staged")}"""


def _staging_run(run_no: int) -> str:
    watermark = f"(SELECT max(updated_at) FROM after_run_{run_no - 1})"
    new_rows = f"(SELECT * FROM valid_rows WHERE first_run <= {run_no} AND coalesce(updated_at > {watermark}, true))"
    return f"""after_run_{run_no} AS (
        SELECT * FROM after_run_{run_no - 1} UNION ALL SELECT *, {run_no} FROM {deduplicated(new_rows)})"""


WITH_RUNS = f"""{WITH_MODELS},
after_run_0 AS (SELECT *, 0 AS run_no FROM valid_rows WHERE false),
{_staging_run(1)}, {_staging_run(2)}, {_staging_run(3)},
kept_history AS {scd2_versions("after_run_3")}"""


def _append_run(run_no: int) -> str:
    new_rows = f"SELECT {CHANGE_LIST} FROM after_run_3 WHERE run_no = {run_no}"
    current_versions = f"""SELECT {CHANGE_LIST} FROM appended_{run_no - 1}
        WHERE is_current AND user_id IN (SELECT user_id FROM ({new_rows}))"""
    return f"""appended_{run_no} AS (SELECT * FROM appended_{run_no - 1}
        UNION ALL SELECT {HISTORY_LIST}, {run_no} FROM {scd2_versions(f"({new_rows} UNION ALL {current_versions})")})"""


WITH_APPENDS = f"""{WITH_RUNS},
appended_0 AS (SELECT {HISTORY_LIST}, run_no FROM kept_history WHERE false),
{_append_run(1)}, {_append_run(2)}, {_append_run(3)}"""


def is_decodable(item: str) -> str:
    """Build a predicate checking that ``item`` is a typed JSON item with no out-of-range numbers."""
    numbers = rf"""regexp_extract_all({item}, '\{{\s*"N"\s*:\s*"([^"]*)"', 1)"""
    is_out_of_range = (
        "lambda n: abs(n::DOUBLE) >= 1e38 AND try_cast(n AS DECIMAL(38, 0)) IS NULL"
    )
    return f"({json_object(item)} IS NOT NULL AND len(list_filter({numbers}, {is_out_of_range})) = 0)"


def tracked_payload(item: str) -> str:
    """Build SQL converting a decodable item's tracked attributes to plain JSON, leaving nested values unchanged."""
    values = (
        f"""'{a}', coalesce({item} -> '$.{a}.S', to_json(({item} ->> '$.{a}.N')::DOUBLE),
            {item} -> '$.{a}.M', {item} -> '$.{a}.L')"""
        for a in ATTRIBUTES
    )
    return f"json_object({', '.join(values)})::VARCHAR"


_EMPTY_OBJECT = r"'[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*'"
CDC_TYPE = "CASE event_name WHEN 'INSERT' THEN 'I' WHEN 'REMOVE' THEN 'D' ELSE 'U' END"

WITH_FEED = f"""
WITH imaged AS (
    SELECT *, CASE WHEN NOT regexp_full_match(new_image, {_EMPTY_OBJECT}) THEN new_image ELSE item_keys END AS image
    FROM change_feed),
opened AS (SELECT *, CASE WHEN {is_decodable("image")} THEN image END AS item FROM imaged),
judged AS (
    SELECT *, {string_at("item", "$.user_id.S")} AS user_id, {CDC_TYPE} AS event_type,
           date_trunc('second', received_at) AS updated_at, {tracked_payload("item")} AS user_attributes,
           CASE WHEN event_name IS NULL THEN 'no_event_name'
                WHEN image IS NULL OR regexp_full_match(image, {_EMPTY_OBJECT}) THEN 'no_image'
                WHEN item IS NULL THEN 'undecodable'
                WHEN coalesce({string_at("item", "$.user_id.S")}, '') = '' THEN 'no_user_id' END AS reason
    FROM opened),
accepted AS {typed_attributes("(SELECT * FROM judged WHERE reason IS NULL)")},
valid_rows AS (SELECT * FROM accepted WHERE bad_member IS NULL),
staged AS {deduplicated("valid_rows", "sequence_number DESC, batch_id DESC")}"""
