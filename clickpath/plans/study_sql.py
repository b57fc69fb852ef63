"""Reference SQL (DuckDB dialect) stating what the timeout-study jobs return."""

from clickpath.plans.metrics_sql import BINS, CLEAN, SWEEP_BASE, histogram_sql, sessions_cte

GAPS = """
gaps AS (
  SELECT customer_id, "timestamp",
         epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY customer_id ORDER BY "timestamp")) AS gap_micros
  FROM clean
)"""

EVENT_GAPS_SQL = f"WITH {CLEAN},{GAPS} SELECT customer_id, \"timestamp\", gap_micros / 60000000.0 AS gap_minutes FROM gaps"

GAP_HISTOGRAM_SQL = histogram_sql(f"WITH {CLEAN},{GAPS}", "SELECT gap_micros AS m FROM gaps WHERE gap_micros IS NOT NULL")

DURATION_HISTOGRAM_SQL = histogram_sql(f"WITH {CLEAN},{sessions_cte()}", "SELECT duration_micros AS m FROM sessions")

SWEEP_HIST = f"""{SWEEP_BASE},{BINS},
t AS (SELECT CAST(x AS INTEGER) AS timeout_minutes FROM range(5, 11) r(x)),
grid AS (SELECT t.timeout_minutes, bins.* FROM t, bins),
binned AS (
  SELECT timeout_minutes,
         CAST(CASE WHEN duration_micros = 2400000000 THEN 119 ELSE duration_micros // 20000000 END AS INTEGER) AS bin,
         count(*) AS frequency
  FROM sweep WHERE duration_micros <= 2400000000 GROUP BY 1, 2
),
hist AS (
  SELECT CAST(grid.timeout_minutes AS INTEGER) AS timeout_minutes, grid.bin, lower_minutes, upper_minutes,
         CAST(coalesce(frequency, 0) AS BIGINT) AS frequency
  FROM grid LEFT JOIN binned USING (timeout_minutes, bin)
)"""

TIMEOUT_SWEEP_SQL = f"{SWEEP_HIST} SELECT * FROM hist"

TIMEOUT_STUDY_SQL = f"""{SWEEP_HIST},{GAPS},
gbinned AS (
  SELECT CAST(CASE WHEN gap_micros = 2400000000 THEN 119 ELSE gap_micros // 20000000 END AS INTEGER) AS bin,
         count(*) AS frequency
  FROM gaps WHERE gap_micros >= 0 AND gap_micros <= 2400000000 GROUP BY 1
)
SELECT 'gap' AS histogram, CAST(NULL AS INTEGER) AS timeout_minutes, bins.bin, lower_minutes, upper_minutes,
       CAST(coalesce(frequency, 0) AS BIGINT) AS frequency
FROM bins LEFT JOIN gbinned USING (bin)
UNION ALL
SELECT 'duration', timeout_minutes, bin, lower_minutes, upper_minutes, frequency FROM hist"""

TIMEOUT_COMPARISON_SQL = f"""{SWEEP_BASE}
SELECT CAST(timeout_minutes AS INTEGER) AS timeout_minutes, count(*) AS sessions,
       count(*) FILTER (WHERE duration_micros < 60000000) / count(*) AS share_under_1_minute,
       count(*) FILTER (WHERE duration_micros >= 1800000000) / count(*) AS share_30_minutes_or_more
FROM sweep GROUP BY timeout_minutes"""

TIMEOUT_STABILITY_SEARCH_SQL = f"""WITH {CLEAN},{GAPS},
t AS (SELECT x AS t FROM range(1, 62) r(x)),
s AS (SELECT t.t, (SELECT count(DISTINCT customer_id) FROM clean)
                 + (SELECT count(*) FROM gaps WHERE gap_micros > t.t * 60000000) AS n FROM t),
c AS (SELECT a.t, a.n AS sessions, b.n AS next_sessions FROM s a JOIN s b ON b.t = a.t + 1
      WHERE a.t <= 60 AND a.n > 0 AND (a.n - b.n) < 0.01 * a.n ORDER BY a.t LIMIT 1)
SELECT CAST((SELECT t FROM c) AS INTEGER) AS chosen_timeout_minutes,
       CAST((SELECT sessions FROM c) AS BIGINT) AS sessions,
       CAST((SELECT next_sessions FROM c) AS BIGINT) AS next_sessions"""

DEVICE_SWITCH_GAP_HISTOGRAM_SQL = histogram_sql(
    f"""WITH {CLEAN},
ordered AS (
  SELECT "timestamp", user_agent,
         lag("timestamp") OVER w AS prev_t, lag(user_agent) OVER w AS prev_ua,
         row_number() OVER w AS rn
  FROM clean WINDOW w AS (PARTITION BY customer_id ORDER BY "timestamp", id, user_agent NULLS FIRST)
)""",
    "SELECT epoch_us(\"timestamp\") - epoch_us(prev_t) AS m FROM ordered WHERE rn > 1 AND user_agent IS DISTINCT FROM prev_ua",
)

SHARED = """
clean AS (
  SELECT event_id AS id, event_type, CAST(ts AS TIMESTAMP) AS "timestamp", CAST(user_id AS VARCHAR) AS customer_id
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)"""

SHARED_EVENTS_GAP_HISTOGRAM_SQL = histogram_sql(
    f"WITH {SHARED},{GAPS}", "SELECT gap_micros AS m FROM gaps WHERE gap_micros IS NOT NULL"
)

SHARED_EVENTS_ORDER_METRICS_SQL = f"""WITH {SHARED},{sessions_cte()},
fp AS (SELECT customer_id, min("timestamp") AS fpt FROM clean WHERE event_type = 'purchase' GROUP BY 1),
q AS (SELECT s.* FROM sessions s JOIN fp USING (customer_id) WHERE s.session_start < fp.fpt),
v AS (SELECT customer_id, count(*) AS n FROM q GROUP BY 1)
SELECT (SELECT quantile_cont(n, 0.5) FROM v) AS median_visits_before_order,
       (SELECT quantile_cont(duration_minutes, 0.5) FROM q) AS median_session_duration_minutes_before_order"""
