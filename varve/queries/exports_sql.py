"""Expected results of deterministic ``exports`` queries, in DuckDB SQL."""

from varve.queries.common_sql import WITH_MODELS, json_object, string_at

RAW_DOCUMENTS = "SELECT doc_id, doc FROM setting_docs"

FLAT_SETTINGS = f"""
SELECT doc_id, {string_at("doc", "$.user_id")} AS user_id, {string_at("doc", "$.theme")} AS theme,
       {string_at("doc", "$.locale")} AS locale, {string_at("doc", "$.signature")} AS signature,
       CASE WHEN json_type(doc, '$.page_size') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND size = floor(size)
            THEN try_cast(size AS INT) END AS page_size,
       CASE WHEN json_type(doc, '$.alerts.email') = 'BOOLEAN' THEN (doc ->> '$.alerts.email') = 'true'
            END AS email_alerts
FROM (SELECT *, try_cast(doc ->> '$.page_size' AS DOUBLE) AS size
      FROM (SELECT doc_id, {json_object("doc")} AS doc FROM setting_docs))
WHERE doc IS NOT NULL"""

USERS_WITH_SETTINGS = f"""{WITH_MODELS},
newest AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS documents FROM ({FLAT_SETTINGS}) WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY doc_id DESC) = 1)
SELECT user_id,
       CASE WHEN event_type IS NULL THEN 'unknown' WHEN event_type = 'D' THEN 'deleted' ELSE 'live' END AS user_status,
       partner_id, program_id, coalesce(documents, 0) AS doc_count, doc_id, theme, locale, email_alerts
FROM users FULL JOIN newest USING (user_id)"""
