"""Reference SQL (DuckDB dialect) for the quality, export and device-policy jobs."""

from clickpath.plans.metrics_sql import CLEAN, sessions_cte

USABLE = r"""
usable AS (
  SELECT *, TRY_CAST(event."timestamp" AS TIMESTAMP) AS et FROM shop_events
  WHERE CASE WHEN regexp_full_match(event."timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              AND CAST(substr(event."timestamp", 12, 2) AS INTEGER) < 24
              AND CAST(substr(event."timestamp", 18, 2) AS INTEGER) < 60
             THEN TRY_CAST(event."timestamp" AS TIMESTAMP) IS NOT NULL ELSE FALSE END
)"""

REJECTED_EVENTS_SQL = rf"""
SELECT id, CAST(event."customer-id" AS VARCHAR) AS customer_id, event."timestamp" AS timestamp_text, received_at,
       CASE WHEN id IS NULL THEN 'missing_id' ELSE 'bad_timestamp' END AS reason
FROM shop_events
WHERE event."customer-id" IS NOT NULL AND event.ip IS NOT NULL
  AND (id IS NULL OR NOT coalesce(CASE WHEN regexp_full_match(event."timestamp", '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?')
              AND CAST(substr(event."timestamp", 12, 2) AS INTEGER) < 24
              AND CAST(substr(event."timestamp", 18, 2) AS INTEGER) < 60
             THEN TRY_CAST(event."timestamp" AS TIMESTAMP) IS NOT NULL ELSE FALSE END, FALSE))"""

EVENT_TYPE_PROFILE_SQL = """
SELECT type AS event_type, count(*) AS rows,
       count(*) FILTER (WHERE event."customer-id" IS NOT NULL AND event.ip IS NOT NULL) AS identified_rows,
       coalesce(type = 'placed_order', FALSE) AS is_purchase
FROM shop_events GROUP BY type"""

REPEATED_IDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_events WHERE id IS NOT NULL),
v AS (SELECT id, count(*) AS versions FROM d GROUP BY id),
r AS (SELECT id, count(*) AS rows, min(received_at) AS first_received, max(received_at) AS last_received
      FROM shop_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
SELECT r.id, r.rows, v.versions, v.versions > 1 AS conflicting, r.first_received, r.last_received
FROM r JOIN v USING (id)"""

MERGE_EVENT_VERSIONS_SQL = """
SELECT id, type, event, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC NULLS LAST, type DESC NULLS LAST,
     event."user-agent" DESC NULLS LAST, event.ip DESC NULLS LAST, event."customer-id" DESC NULLS LAST,
     event."timestamp" DESC NULLS LAST, event.query DESC NULLS LAST, event.page DESC NULLS LAST,
     event.referrer DESC NULLS LAST, event.product DESC NULLS LAST, event."position" DESC NULLS LAST,
     event IS NULL) AS rn
  FROM shop_events WHERE id IS NOT NULL
) WHERE rn = 1"""

LATE_ARRIVALS_SQL = f"""WITH {USABLE},
d AS (SELECT et, epoch_us(received_at) - epoch_us(et) AS delay FROM usable)
SELECT CAST(et AS DATE) AS event_date, count(*) AS rows, count(*) FILTER (WHERE delay > 3600000000) AS late_rows,
       count(*) FILTER (WHERE delay < 0) AS early_rows, max(delay) / 60000000.0 AS max_delay_minutes
FROM d GROUP BY 1"""

IDENTIFICATION_BY_DAY_SQL = f"""WITH {USABLE}
SELECT CAST(et AS DATE) AS event_date, count(*) AS rows,
       count(*) FILTER (WHERE event."customer-id" IS NOT NULL AND event.ip IS NOT NULL) AS identified,
       count(*) FILTER (WHERE event IS NULL OR event."customer-id" IS NULL) AS anonymous,
       count(*) FILTER (WHERE event."customer-id" IS NOT NULL AND event.ip IS NULL) AS no_ip
FROM usable GROUP BY 1"""

CSV_EXPORT_SQL = f"WITH {CLEAN},{sessions_cte()} SELECT * FROM sessionized"

PARTITIONED_EVENT_EXPORT_SQL = (
    f"WITH {CLEAN},{sessions_cte()} SELECT *, CAST(\"timestamp\" AS DATE) AS event_date FROM sessionized"
)

SPLIT = """
dgap AS (
  SELECT *, epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY customer_id, user_agent ORDER BY "timestamp")) AS gap
  FROM clean
),
dsess AS (
  SELECT * EXCLUDE (gap), 1 + SUM(CASE WHEN gap > 480000000 THEN 1 ELSE 0 END) OVER (
      PARTITION BY customer_id, user_agent ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dsid
  FROM dgap
),
dstart AS (
  SELECT customer_id, user_agent, dsid, min("timestamp") AS st FROM dsess GROUP BY 1, 2, 3
),
dnum AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY st, user_agent NULLS FIRST) AS INTEGER) AS session_id
  FROM dstart
),
split_events AS (
  SELECT e.id, e.event_type, e."timestamp", e.customer_id, e.user_agent, e.ip, e.query, e.page, e.referrer, n.session_id
  FROM dsess e JOIN dnum n ON e.customer_id = n.customer_id AND e.user_agent IS NOT DISTINCT FROM n.user_agent AND e.dsid = n.dsid
)"""

HYBRID = """
hord AS (
  SELECT *, epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) AS gap, lag(user_agent) OVER w AS prev_ua,
         row_number() OVER w AS rn
  FROM clean WINDOW w AS (PARTITION BY customer_id ORDER BY "timestamp", id, user_agent NULLS FIRST)
),
hybrid_events AS (
  SELECT id, event_type, "timestamp", customer_id, user_agent, ip, query, page, referrer,
         CAST(1 + SUM(CASE WHEN rn > 1 AND (gap > 480000000 OR (user_agent IS DISTINCT FROM prev_ua AND gap >= 120000000))
                      THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY "timestamp", id, user_agent NULLS FIRST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_id
  FROM hord
)"""

SESSIONIZE_BY_DEVICE_SQL = f"WITH {CLEAN},{SPLIT} SELECT * FROM split_events"

SESSIONIZE_HYBRID_SQL = f"WITH {CLEAN},{HYBRID} SELECT * FROM hybrid_events"

POLICY_SESSIONS = f"""WITH {CLEAN},{sessions_cte()},{SPLIT},{HYBRID},
allev AS (
  SELECT 'merge' AS policy, customer_id, session_id, "timestamp", event_type FROM sessionized
  UNION ALL SELECT 'split', customer_id, session_id, "timestamp", event_type FROM split_events
  UNION ALL SELECT 'hybrid', customer_id, session_id, "timestamp", event_type FROM hybrid_events
),
ps AS (
  SELECT policy, customer_id, session_id, min("timestamp") AS session_start,
         (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) AS duration_micros,
         (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 60000000.0 AS duration_minutes
  FROM allev GROUP BY 1, 2, 3
)"""

DEVICE_POLICY_COMPARISON_SQL = f"""{POLICY_SESSIONS}
SELECT policy, count(*) AS sessions, quantile_cont(duration_minutes, 0.5) AS median_minutes,
       count(*) FILTER (WHERE duration_micros < 60000000) / count(*) AS share_under_1_minute
FROM ps GROUP BY policy"""

ORDER_METRICS_BY_DEVICE_POLICY_SQL = f"""{POLICY_SESSIONS},
fp AS (SELECT customer_id, min("timestamp") AS fpt FROM clean WHERE event_type = 'placed_order' GROUP BY 1),
q AS (SELECT ps.* FROM ps JOIN fp USING (customer_id) WHERE ps.session_start < fp.fpt),
v AS (SELECT policy, customer_id, count(*) AS n FROM q GROUP BY 1, 2),
p AS (SELECT * FROM (VALUES ('merge'), ('split'), ('hybrid')) t(policy))
SELECT p.policy,
  (SELECT quantile_cont(n, 0.5) FROM v WHERE v.policy = p.policy) AS median_visits_before_order,
  (SELECT quantile_cont(duration_minutes, 0.5) FROM q WHERE q.policy = p.policy) AS median_session_duration_minutes_before_order
FROM p"""
