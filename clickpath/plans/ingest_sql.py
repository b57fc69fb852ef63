"""Reference SQL (DuckDB dialect) stating what the feed-line jobs return."""

# Each landed line with its outcome and typed fields, using DuckDB's strict JSON reader.
LINES = r"""
j AS (
  SELECT file, line_no, value,
         regexp_full_match(value, '[\s\v\x1c-\x1f\x85\p{Z}]*') AS blank,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE FALSE END AS single,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
  FROM feed_lines
),
t AS (
  SELECT *,
    json_type(v, '$.id') AS t_id, json_type(v, '$.type') AS t_type, json_type(v, '$.event') AS t_event,
    json_type(v, '$.event."user-agent"') AS t_ua, json_type(v, '$.event.ip') AS t_ip,
    json_type(v, '$.event."customer-id"') AS t_cid, json_type(v, '$.event.timestamp') AS t_ts,
    json_type(v, '$.event.query') AS t_q, json_type(v, '$.event.page') AS t_p, json_type(v, '$.event.referrer') AS t_r,
    json_type(v, '$.event.product') AS t_prod, json_type(v, '$.event.position') AS t_pos
  FROM j
),
typed AS (
  SELECT *,
    single
    AND coalesce(t_id IN ('NULL', 'BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) IS NOT NULL OR t_id = 'NULL', TRUE)
    AND coalesce(t_type IN ('NULL', 'VARCHAR'), TRUE)
    AND coalesce(t_event IN ('NULL', 'OBJECT'), TRUE)
    AND coalesce(t_ua IN ('NULL', 'VARCHAR'), TRUE) AND coalesce(t_ip IN ('NULL', 'VARCHAR'), TRUE)
    AND coalesce(t_cid IN ('NULL', 'VARCHAR') OR (t_cid IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract_string(v, '$.event."customer-id"') AS BIGINT) IS NOT NULL), TRUE)
    AND coalesce(t_ts IN ('NULL', 'VARCHAR'), TRUE) AND coalesce(t_q IN ('NULL', 'VARCHAR'), TRUE)
    AND coalesce(t_p IN ('NULL', 'VARCHAR'), TRUE) AND coalesce(t_r IN ('NULL', 'VARCHAR'), TRUE)
    AND coalesce(t_prod IN ('NULL', 'BIGINT', 'UBIGINT'), TRUE) AND coalesce(t_pos IN ('NULL', 'BIGINT', 'UBIGINT'), TRUE)
    AS ok
  FROM t
),
f AS (
  SELECT file, line_no, value, blank, single, ok,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) END AS id,
    CASE WHEN ok THEN json_extract_string(v, '$.type') END AS type,
    CASE WHEN ok THEN json_extract_string(v, '$.event."user-agent"') END AS user_agent,
    CASE WHEN ok THEN json_extract_string(v, '$.event.ip') END AS ip,
    CASE WHEN ok AND t_cid IN ('BIGINT', 'UBIGINT') THEN CAST(TRY_CAST(json_extract_string(v, '$.event."customer-id"') AS BIGINT) AS VARCHAR)
         WHEN ok THEN json_extract_string(v, '$.event."customer-id"') END AS customer_id,
    CASE WHEN ok THEN json_extract_string(v, '$.event.timestamp') END AS timestamp_text,
    CASE WHEN ok THEN json_extract_string(v, '$.event.query') END AS query,
    CASE WHEN ok THEN json_extract_string(v, '$.event.page') END AS page,
    CASE WHEN ok THEN json_extract_string(v, '$.event.referrer') END AS referrer,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(v, '$.event.product') AS BIGINT) END AS product,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(v, '$.event.position') AS BIGINT) END AS position
  FROM typed
),
g AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              AND CAST(substr(timestamp_text, 12, 2) AS INTEGER) < 24
              AND CAST(substr(timestamp_text, 18, 2) AS INTEGER) < 60
         THEN TRY_CAST(timestamp_text AS TIMESTAMP) END AS "timestamp"
  FROM f
),
lines AS (
  SELECT *,
    CASE WHEN blank THEN 'blank' WHEN NOT single THEN 'malformed' WHEN NOT ok THEN 'mistyped'
         WHEN customer_id IS NULL THEN 'anonymous' WHEN ip IS NULL THEN 'no_ip'
         WHEN id IS NULL THEN 'missing_id' WHEN "timestamp" IS NULL THEN 'bad_timestamp' ELSE 'kept' END AS outcome
  FROM g
)"""

INGEST_AUDIT_SQL = f"WITH {LINES} SELECT file, outcome, count(*) AS lines FROM lines GROUP BY 1, 2"

REJECTED_LINES_SQL = f"""WITH {LINES}
SELECT file, line_no, value, outcome AS reason FROM lines
WHERE outcome IN ('malformed', 'mistyped', 'missing_id', 'bad_timestamp')"""

KEPT = """
kept AS (
  SELECT file, line_no, id, type AS event_type, "timestamp", customer_id, user_agent, ip, query, page, referrer
  FROM lines WHERE outcome = 'kept'
)"""

CLEAN_LINE_EVENTS_SQL = f"WITH {LINES},{KEPT} SELECT * FROM kept"

PARSE_EVENT_LINES_SQL = f"""WITH {LINES}
SELECT file, line_no, id, type, user_agent, ip, customer_id, timestamp_text, query, page, referrer, product, position
FROM lines WHERE outcome NOT IN ('blank', 'malformed', 'mistyped')"""

LANDING_FILE_CHECK_SQL = """
WITH a AS (SELECT file, count(*) AS actual_lines, sum(octet_length(encode(value)) + 1) AS actual_bytes FROM feed_lines GROUP BY 1),
names AS (SELECT file FROM feed_files UNION SELECT file FROM a)
SELECT n.file, m.line_count AS declared_lines, CAST(coalesce(a.actual_lines, 0) AS BIGINT) AS actual_lines,
       m.byte_count AS declared_bytes, CAST(coalesce(a.actual_bytes, 0) AS BIGINT) AS actual_bytes,
       CASE WHEN m.file IS NULL THEN 'unlisted'
            WHEN coalesce(a.actual_lines, 0) = 0 THEN 'missing'
            WHEN coalesce(a.actual_lines, 0) < m.line_count THEN 'short'
            WHEN coalesce(a.actual_lines, 0) > m.line_count THEN 'long'
            WHEN coalesce(a.actual_bytes, 0) <> m.byte_count THEN 'bytes_differ' ELSE 'ok' END AS status
FROM names n LEFT JOIN feed_files m USING (file) LEFT JOIN a USING (file)"""
