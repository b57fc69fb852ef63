"""Reference SQL (DuckDB dialect) stating what the session and purchase jobs return.

Each constant is a complete query over the input tables registered as views under
their own names.  It is written in the straightforward window form -- one window per
customer -- so that it checks the bucketed Spark plans from a different direction.
"""

# Clean events: identified rows with an id and a strictly formatted, valid event time.
CLEAN = r"""
clean AS (
  SELECT id, type AS event_type,
         TRY_CAST(event."timestamp" AS TIMESTAMP) AS "timestamp",
         CAST(event."customer-id" AS VARCHAR) AS customer_id,
         event."user-agent" AS user_agent, event.ip AS ip, event.query AS query,
         event.page AS page, event.referrer AS referrer
  FROM shop_events
  WHERE event."customer-id" IS NOT NULL AND event.ip IS NOT NULL AND id IS NOT NULL
    AND CASE WHEN regexp_full_match(event."timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              AND CAST(substr(event."timestamp", 12, 2) AS INTEGER) < 24
              AND CAST(substr(event."timestamp", 18, 2) AS INTEGER) < 60
             THEN TRY_CAST(event."timestamp" AS TIMESTAMP) IS NOT NULL ELSE FALSE END
)"""


def sessions_cte(timeout_micros: int = 480_000_000, source: str = "clean") -> str:
    """CTEs ``sessionized`` and ``sessions`` at one timeout over ``source``."""
    return f"""
gapped AS (
  SELECT *, epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY customer_id ORDER BY "timestamp")) AS gap
  FROM {source}
),
sessionized AS (
  SELECT * EXCLUDE (gap),
         CAST(1 + SUM(CASE WHEN gap > {timeout_micros} THEN 1 ELSE 0 END) OVER (
              PARTITION BY customer_id ORDER BY "timestamp"
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_id
  FROM gapped
),
sessions AS (
  SELECT customer_id, session_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
         (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) AS duration_micros,
         (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 60000000.0 AS duration_minutes,
         count(*) AS event_count
  FROM sessionized GROUP BY customer_id, session_id
)"""


FIRST = """
first_purchase AS (
  SELECT customer_id, min("timestamp") AS first_purchase_time FROM clean
  WHERE event_type = 'placed_order' GROUP BY customer_id
),
buyers AS (
  SELECT s.*, f.first_purchase_time FROM sessions s JOIN first_purchase f USING (customer_id)
),
qualifying AS (SELECT * FROM buyers WHERE session_start < first_purchase_time),
visits AS (SELECT customer_id, count(*) AS session_count FROM qualifying GROUP BY customer_id)"""

WITH_BUYERS = f"WITH {CLEAN},{sessions_cte()},{FIRST}"

CLEAN_EVENTS_SQL = f"WITH {CLEAN} SELECT * FROM clean"

SESSIONIZE_SQL = f"WITH {CLEAN},{sessions_cte()} SELECT * FROM sessionized"

SESSION_SUMMARY_SQL = (
    f"WITH {CLEAN},{sessions_cte()} "
    "SELECT customer_id, session_id, session_start, session_end, duration_minutes, event_count FROM sessions"
)

FIRST_PURCHASE_SQL = f"{WITH_BUYERS} SELECT * FROM first_purchase"

SESSIONS_BEFORE_PURCHASE_SQL = f"{WITH_BUYERS} SELECT * FROM visits"

DURATIONS_BEFORE_PURCHASE_SQL = f"{WITH_BUYERS} SELECT customer_id, session_id, duration_minutes FROM qualifying"

MEDIANS = """
  (SELECT quantile_cont(session_count, 0.5) FROM visits) AS median_visits_before_order,
  (SELECT quantile_cont(duration_minutes, 0.5) FROM qualifying) AS median_session_duration_minutes_before_order"""

ORDER_METRICS_SQL = f"{WITH_BUYERS} SELECT {MEDIANS}"

MEDIAN_VISITS_BEFORE_ORDER_SQL = (
    f"{WITH_BUYERS} SELECT (SELECT quantile_cont(session_count, 0.5) FROM visits) AS median_visits_before_order"
)

MEDIAN_DURATION_BEFORE_ORDER_SQL = (
    f"{WITH_BUYERS} SELECT (SELECT quantile_cont(duration_minutes, 0.5) FROM qualifying) "
    "AS median_session_duration_minutes_before_order"
)

STRICT_ORDER_METRICS_SQL = f"""{WITH_BUYERS},
counted AS (SELECT customer_id, count(*) FILTER (WHERE session_end < first_purchase_time) AS n FROM buyers GROUP BY customer_id)
SELECT (SELECT quantile_cont(n, 0.5) FROM counted) AS median_visits_before_order,
       (SELECT quantile_cont(duration_minutes, 0.5) FROM buyers WHERE session_end < first_purchase_time)
         AS median_session_duration_minutes_before_order"""

JOURNEY = """
journey AS (
  SELECT customer_id, min(first_purchase_time) AS first_purchase_time,
         count(*) FILTER (WHERE session_start < first_purchase_time) AS sessions_before,
         count(*) FILTER (WHERE session_end < first_purchase_time) AS sessions_ended_before,
         coalesce(sum(CASE WHEN session_start < first_purchase_time
                   THEN epoch_us(least(session_end, first_purchase_time)) - epoch_us(session_start) END), 0) / 60000000.0
           AS minutes_before_purchase,
         count(*) AS total_sessions
  FROM buyers GROUP BY customer_id
)"""

TIME_IN_SHOP_BEFORE_PURCHASE_SQL = f"{WITH_BUYERS},{JOURNEY} SELECT customer_id, minutes_before_purchase FROM journey"

CUSTOMER_PURCHASE_JOURNEY_SQL = f"{WITH_BUYERS},{JOURNEY} SELECT * FROM journey"

VISITS_BEFORE_ORDER_DISTRIBUTION_SQL = f"""{WITH_BUYERS},{JOURNEY}
SELECT sessions_before AS session_count, count(*) AS buyers FROM journey GROUP BY sessions_before"""

BINS = """
bins AS (SELECT CAST(b AS INTEGER) AS bin, b / 3.0 AS lower_minutes, (b + 1) / 3.0 AS upper_minutes FROM range(120) t(b))"""


def histogram_sql(prefix: str, values: str) -> str:
    """Histogram of ``values`` (a query yielding column ``m`` in microseconds)."""
    return f"""{prefix},{BINS},
vals AS ({values}),
binned AS (
  SELECT CAST(CASE WHEN m = 2400000000 THEN 119 ELSE m // 20000000 END AS INTEGER) AS bin, count(*) AS frequency
  FROM vals WHERE m >= 0 AND m <= 2400000000 GROUP BY 1
)
SELECT bins.bin, lower_minutes, upper_minutes, CAST(coalesce(frequency, 0) AS BIGINT) AS frequency
FROM bins LEFT JOIN binned USING (bin)"""


DURATION_BEFORE_ORDER_HISTOGRAM_SQL = histogram_sql(WITH_BUYERS, "SELECT duration_micros AS m FROM qualifying")


def _sweep_sessions(timeouts=range(5, 11)) -> str:
    parts = []
    for t in timeouts:
        parts.append(
            f"SELECT {t} AS timeout_minutes, customer_id, session_id, min(ts) AS session_start, max(ts) AS session_end,"
            f" epoch_us(max(ts)) - epoch_us(min(ts)) AS duration_micros FROM ("
            f" SELECT customer_id, ts, 1 + SUM(CASE WHEN gap > {t * 60_000_000} THEN 1 ELSE 0 END) OVER ("
            f"  PARTITION BY customer_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_id"
            f" FROM base) GROUP BY customer_id, session_id"
        )
    return " UNION ALL ".join(parts)


SWEEP_BASE = f"""WITH {CLEAN},
base AS (
  SELECT customer_id, "timestamp" AS ts, event_type,
         epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY customer_id ORDER BY "timestamp")) AS gap
  FROM clean
),
sweep AS ({_sweep_sessions()})"""

ORDER_METRICS_BY_TIMEOUT_SQL = f"""{SWEEP_BASE},
fp AS (SELECT customer_id, min(ts) AS fpt FROM base WHERE event_type = 'placed_order' GROUP BY customer_id),
q AS (SELECT s.* FROM sweep s JOIN fp USING (customer_id) WHERE s.session_start < fp.fpt),
v AS (SELECT timeout_minutes, customer_id, count(*) AS n FROM q GROUP BY 1, 2),
t AS (SELECT CAST(x AS INTEGER) AS timeout_minutes FROM range(5, 11) r(x))
SELECT t.timeout_minutes,
  (SELECT quantile_cont(n, 0.5) FROM v WHERE v.timeout_minutes = t.timeout_minutes) AS median_visits_before_order,
  (SELECT quantile_cont(duration_micros / 60000000.0, 0.5) FROM q WHERE q.timeout_minutes = t.timeout_minutes)
    AS median_session_duration_minutes_before_order
FROM t"""

ORDER_METRICS_BY_WEEK_SQL = f"""{WITH_BUYERS},
wk AS (SELECT customer_id, CAST(date_trunc('week', first_purchase_time) AS DATE) AS week_start FROM first_purchase),
qv AS (SELECT wk.week_start, v.session_count FROM visits v JOIN wk USING (customer_id)),
qd AS (SELECT wk.week_start, q.duration_minutes FROM qualifying q JOIN wk USING (customer_id))
SELECT week_start, count(*) AS buyers,
  (SELECT quantile_cont(session_count, 0.5) FROM qv WHERE qv.week_start = wk.week_start) AS median_visits_before_order,
  (SELECT quantile_cont(duration_minutes, 0.5) FROM qd WHERE qd.week_start = wk.week_start)
    AS median_session_duration_minutes_before_order
FROM wk GROUP BY week_start"""

CROSS_DAY_SESSIONS_SQL = f"""WITH {CLEAN},{sessions_cte()}
SELECT customer_id, session_id, session_start, session_end, duration_minutes,
       CAST(date_diff('day', CAST(session_start AS DATE), CAST(session_end AS DATE)) + 1 AS INTEGER) AS days_spanned
FROM sessions WHERE CAST(session_start AS DATE) <> CAST(session_end AS DATE)"""

ENTRY = """
entry AS (
  SELECT customer_id, session_id, page, referrer, event_type,
         rank() OVER (PARTITION BY customer_id, session_id ORDER BY "timestamp", id) AS r
  FROM sessionized
),
entry_vals AS (
  SELECT customer_id, session_id, min(page) AS entry_page, min(referrer) AS entry_referrer
  FROM entry WHERE r = 1 GROUP BY 1, 2
),
purch AS (
  SELECT customer_id, session_id, count(*) FILTER (WHERE event_type = 'placed_order') AS purchase_count
  FROM sessionized GROUP BY 1, 2
),
stable AS (
  SELECT s.customer_id, s.session_id, s.session_start, s.session_end, s.duration_minutes, s.event_count,
         p.purchase_count, e.entry_page, e.entry_referrer
  FROM sessions s JOIN purch p USING (customer_id, session_id) JOIN entry_vals e USING (customer_id, session_id)
)"""

SESSION_TABLE_SQL = f"WITH {CLEAN},{sessions_cte()},{ENTRY} SELECT * FROM stable"

DURATION_BY_REFERRER_SQL = f"""WITH {CLEAN},{sessions_cte()},{ENTRY}
SELECT entry_referrer AS referrer, count(*) AS sessions, avg(duration_minutes) AS mean_minutes,
       quantile_cont(duration_minutes, 0.5) AS median_minutes
FROM stable GROUP BY entry_referrer"""

REFERRER_CONVERSION_SQL = f"""WITH {CLEAN},{sessions_cte()},{ENTRY}
SELECT entry_referrer AS referrer, count(*) AS sessions, count(*) FILTER (WHERE purchase_count > 0) AS purchase_sessions,
       (count(*) FILTER (WHERE purchase_count > 0)) / count(*) AS conversion_rate
FROM stable GROUP BY entry_referrer"""

DAILY_SESSION_STATS_SQL = f"""WITH {CLEAN},{sessions_cte()},{ENTRY}
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions, count(DISTINCT customer_id) AS customers,
       CAST(sum(event_count) AS BIGINT) AS events, CAST(sum(purchase_count) AS BIGINT) AS purchases,
       quantile_cont(duration_minutes, 0.5) AS median_minutes
FROM stable GROUP BY 1"""

TOP_CUSTOMERS_BY_EVENTS_SQL = f"""WITH {CLEAN},{sessions_cte()},
c AS (SELECT customer_id, count(*) AS event_count FROM clean GROUP BY 1),
s AS (SELECT customer_id, count(*) AS sessions FROM sessions GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY event_count DESC, customer_id) AS INTEGER) AS rank, customer_id, event_count
      FROM c)
SELECT r.rank, r.customer_id, r.event_count, s.sessions FROM r JOIN s USING (customer_id) WHERE r.rank <= 20"""

VISITS_BETWEEN_ORDERS_SQL = f"""WITH {CLEAN},{sessions_cte()},
o AS (SELECT DISTINCT customer_id, "timestamp" AS order_time FROM clean WHERE event_type = 'placed_order'),
n AS (SELECT customer_id, order_time,
             CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_time) AS INTEGER) AS order_number,
             lag(order_time) OVER (PARTITION BY customer_id ORDER BY order_time) AS prev_time FROM o)
SELECT n.customer_id, n.order_number, n.order_time,
       (SELECT count(*) FROM sessions s WHERE s.customer_id = n.customer_id AND s.session_start < n.order_time
          AND (n.prev_time IS NULL OR s.session_start >= n.prev_time)) AS sessions
FROM n"""
