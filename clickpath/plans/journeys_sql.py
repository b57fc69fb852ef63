"""Reference SQL (DuckDB dialect) stating what the customer journey jobs return.

Built on the per-event session ids of :mod:`clickpath.plans.metrics_sql`, with one
window per customer, so it checks the bucketed Spark plans from another direction.
"""

from clickpath.plans.metrics_sql import CLEAN, FIRST, sessions_cte

PAGE_EXIT_RATES_SQL = f"""WITH {CLEAN},{sessions_cte()},
last_rank AS (
  SELECT customer_id, session_id, page,
         rank() OVER (PARTITION BY customer_id, session_id ORDER BY "timestamp" DESC, id DESC) AS r
  FROM sessionized
),
exit_page AS (SELECT customer_id, session_id, max(page) AS page FROM last_rank WHERE r = 1 GROUP BY 1, 2),
exits AS (SELECT page, count(*) AS exits FROM exit_page GROUP BY page),
shown AS (SELECT page, count(*) AS sessions FROM (SELECT DISTINCT customer_id, session_id, page FROM sessionized) GROUP BY page)
SELECT s.page, s.sessions, coalesce(e.exits, 0) AS exits,
       coalesce(e.exits, 0) / s.sessions AS exit_rate,
       coalesce(e.exits, 0) / (SELECT count(*) FROM sessions) AS share_of_all_exits
FROM shown s LEFT JOIN exits e ON s.page IS NOT DISTINCT FROM e.page"""

SESSIONS_PER_CUSTOMER_DISTRIBUTION_SQL = f"""WITH {CLEAN},{sessions_cte()},
per AS (
  SELECT customer_id, count(*) AS session_count,
         bool_or(customer_id IN (SELECT customer_id FROM clean WHERE event_type = 'placed_order')) AS buyer
  FROM sessions GROUP BY customer_id
)
SELECT CAST(session_count AS INTEGER) AS session_count, count(*) AS customers, count(*) FILTER (WHERE buyer) AS buyers,
       count(*) / (SELECT count(*) FROM per) AS share_of_customers
FROM per GROUP BY session_count"""

CONVERSION_BY_SESSION_NUMBER_SQL = f"""WITH {CLEAN},{sessions_cte()},{FIRST},
d AS (
  SELECT session_id AS session_number, count(*) AS buyers FROM buyers
  WHERE first_purchase_time BETWEEN session_start AND session_end GROUP BY 1
)
SELECT session_number, buyers, buyers / (SELECT sum(buyers) FROM d) AS share_of_buyers,
       sum(buyers) OVER (ORDER BY session_number) / (SELECT sum(buyers) FROM d) AS cumulative_share
FROM d"""

SEARCH_QUERIES_BEFORE_PURCHASE_SQL = f"""WITH {CLEAN},{sessions_cte()},{FIRST},
searched AS (
  SELECT CASE WHEN f.first_purchase_time IS NULL THEN 'non_buyers' ELSE 'buyers' END AS customer_group,
         lower(trim(e.query, ' ')) AS query, e.customer_id, e.session_id
  FROM sessionized e LEFT JOIN first_purchase f USING (customer_id)
  WHERE lower(trim(e.query, ' ')) <> ''
    AND (f.first_purchase_time IS NULL OR e."timestamp" < f.first_purchase_time)
),
counted AS (
  SELECT customer_group, query, count(DISTINCT (customer_id, session_id)) AS sessions,
         count(DISTINCT customer_id) AS customers
  FROM searched GROUP BY 1, 2
),
ranked AS (
  SELECT customer_group,
         CAST(row_number() OVER (PARTITION BY customer_group ORDER BY sessions DESC, query) AS INTEGER) AS rank,
         query, sessions, customers
  FROM counted
)
SELECT * FROM ranked WHERE rank <= 20"""

SESSION_PATH_TRANSITIONS_SQL = f"""WITH {CLEAN},{sessions_cte()},
ordered AS (
  SELECT page, lag(page) OVER (PARTITION BY customer_id, session_id ORDER BY "timestamp", id, page) AS prev_page
  FROM sessionized WHERE page IS NOT NULL
),
moves AS (
  SELECT prev_page AS from_page, page AS to_page, count(*) AS transitions FROM ordered
  WHERE prev_page IS NOT NULL AND prev_page <> page GROUP BY 1, 2
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_page) AS share_of_moves_from FROM moves"""
