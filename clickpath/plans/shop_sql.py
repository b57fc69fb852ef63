"""Reference SQL (DuckDB dialect) stating what the shop jobs return.

Orders are paired with all their touches and sessions with all their steps here, which the
Spark plans avoid.
"""

from clickpath.plans.metrics_sql import CLEAN, sessions_cte

REFERRER = "event.referrer AS referrer"
CLEAN_PRODUCTS = CLEAN.replace(REFERRER, f"{REFERRER}, event.product AS product, event.position AS position")
WITH_PRODUCT_SESSIONS = f"WITH {CLEAN_PRODUCTS},{sessions_cte()}"

WITH_REVENUE = f"""WITH {CLEAN},{sessions_cte()},
sold AS (
  SELECT s.customer_id, session_id, amount_cents
  FROM shop_orders JOIN sessionized s ON id = event_id
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY "timestamp", s.customer_id) = 1
),
entry AS (
  SELECT customer_id, session_id, referrer FROM sessionized
  QUALIFY row_number() OVER (PARTITION BY customer_id, session_id ORDER BY "timestamp", id, referrer NULLS LAST) = 1
),
revenue AS (
  SELECT s.customer_id, s.session_id, s.session_start, any_value(e.referrer) AS referrer,
         count(o.customer_id) AS orders, CAST(coalesce(sum(o.amount_cents), 0) AS BIGINT) AS revenue_cents
  FROM sessions s JOIN entry e USING (customer_id, session_id) LEFT JOIN sold o USING (customer_id, session_id)
  GROUP BY s.customer_id, s.session_id, s.session_start
)"""

SESSION_REVENUE_SQL = f"""{WITH_REVENUE}
SELECT customer_id, session_id, session_start, orders, revenue_cents FROM revenue"""

REFERRER_REVENUE_SQL = f"""{WITH_REVENUE}
SELECT referrer, count(*) AS sessions, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(revenue_cents) AS BIGINT) AS revenue_cents, sum(revenue_cents) / count(*) AS revenue_per_session_cents
FROM revenue GROUP BY referrer"""

REFERRER_ATTRIBUTION_SQL = f"""{WITH_REVENUE},
touches AS (
  SELECT o.customer_id, o.session_id, o.revenue_cents, t.referrer,
         row_number() OVER w AS n, count(*) OVER (PARTITION BY o.customer_id, o.session_id) AS touches
  FROM revenue o LEFT JOIN revenue t
    ON t.customer_id = o.customer_id AND t.session_id <= o.session_id AND t.referrer IS NOT NULL
  WHERE o.orders > 0
  WINDOW w AS (PARTITION BY o.customer_id, o.session_id ORDER BY t.session_id)
)
SELECT referrer, CAST(sum(CASE WHEN n = 1 THEN revenue_cents ELSE 0 END) AS BIGINT) AS first_touch_cents,
       CAST(sum(CASE WHEN n = touches THEN revenue_cents ELSE 0 END) AS BIGINT) AS last_touch_cents,
       sum(CAST(revenue_cents AS DOUBLE) / touches) AS linear_cents
FROM touches GROUP BY referrer"""

ORDER_RECONCILIATION_SQL = """
WITH ids AS (
  SELECT event_id FROM shop_orders UNION SELECT id FROM shop_events WHERE id IS NOT NULL AND type = 'placed_order'
)
SELECT i.event_id,
       CASE WHEN o.event_id IS NULL THEN 'no_order'
            WHEN NOT EXISTS (SELECT 1 FROM shop_events e WHERE e.id = i.event_id) THEN 'no_event'
            WHEN NOT EXISTS (SELECT 1 FROM shop_events e WHERE e.id = i.event_id AND e.type = 'placed_order')
              THEN 'not_a_purchase'
            WHEN NOT EXISTS (SELECT 1 FROM shop_events e WHERE e.id = i.event_id AND e.type = 'placed_order'
                             AND e.event."customer-id" IS NOT DISTINCT FROM o.customer_id) THEN 'other_customer'
            ELSE 'ok' END AS status,
       (SELECT count(*) FROM shop_events e WHERE e.id = i.event_id) AS event_rows, o.ordered_at, o.amount_cents
FROM ids i LEFT JOIN shop_orders o USING (event_id)"""

PURCHASE_FUNNEL_SQL = f"""WITH {CLEAN},{sessions_cte()},
viewed AS (
  SELECT customer_id, session_id, min("timestamp") AS t FROM sessionized
  WHERE event_type IN ('visit_related_product', 'visit_recently_visited_product', 'visit_personal_recommendation')
     OR (event_type = 'page_view' AND contains(page, '/products/'))
  GROUP BY ALL
),
carted AS (
  SELECT customer_id, session_id, min("timestamp") AS t FROM sessionized JOIN viewed v USING (customer_id, session_id)
  WHERE event_type = 'add_product_to_cart' AND "timestamp" >= v.t GROUP BY ALL
),
ordered AS (
  SELECT customer_id, session_id, min("timestamp") AS t FROM sessionized JOIN carted c USING (customer_id, session_id)
  WHERE event_type = 'placed_order' AND "timestamp" >= c.t GROUP BY ALL
)
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions, count(v.t) AS product_sessions,
       count(c.t) AS cart_sessions, count(o.t) AS order_sessions
FROM sessions LEFT JOIN viewed v USING (customer_id, session_id) LEFT JOIN carted c USING (customer_id, session_id)
     LEFT JOIN ordered o USING (customer_id, session_id)
GROUP BY 1"""

ABANDONED_CARTS_SQL = f"""WITH {CLEAN_PRODUCTS},
since AS (
  SELECT * FROM clean c WHERE product IS NOT NULL AND event_type IN ('add_product_to_cart', 'remove_product_from_cart')
    AND NOT EXISTS (SELECT 1 FROM clean o WHERE o.customer_id = c.customer_id AND o.event_type = 'placed_order'
                    AND o."timestamp" >= c."timestamp")
),
latest AS (
  SELECT * FROM since
  QUALIFY row_number() OVER (PARTITION BY customer_id, product ORDER BY "timestamp" DESC, event_type) = 1
)
SELECT customer_id, product, "timestamp" AS left_since FROM latest WHERE event_type = 'add_product_to_cart'"""

RECOMMENDATION_PERFORMANCE_SQL = f"""{WITH_PRODUCT_SESSIONS},
visits AS (
  SELECT event_type, position, EXISTS (
           SELECT 1 FROM sessionized a WHERE a.customer_id = v.customer_id AND a.session_id = v.session_id
             AND a.product = v.product AND a.event_type = 'add_product_to_cart' AND a."timestamp" >= v."timestamp"
         ) AS carted
  FROM sessionized v
  WHERE event_type IN ('visit_related_product', 'visit_recently_visited_product', 'visit_personal_recommendation')
)
SELECT event_type, position, count(*) AS visits, count(*) FILTER (carted) AS cart_visits,
       count(*) FILTER (carted) / count(*) AS cart_rate
FROM visits GROUP BY event_type, position"""

RELATED_PRODUCTS_SQL = f"""{WITH_PRODUCT_SESSIONS},
seen AS (SELECT DISTINCT customer_id, session_id, product FROM sessionized WHERE product IS NOT NULL),
pairs AS (
  SELECT a.product, b.product AS related_product, count(*) AS sessions
  FROM seen a JOIN seen b USING (customer_id, session_id) WHERE a.product <> b.product GROUP BY 1, 2
)
SELECT product, CAST(row_number() OVER w AS INTEGER) AS rank, related_product, sessions FROM pairs
WINDOW w AS (PARTITION BY product ORDER BY sessions DESC, related_product)
QUALIFY row_number() OVER w <= 10"""

WEEKLY_RETENTION_SQL = f"""WITH {CLEAN},
cohorts AS (
  SELECT customer_id, CAST(date_trunc('week', min("timestamp")) AS DATE) AS cohort_week FROM clean GROUP BY customer_id
),
sizes AS (SELECT cohort_week, count(*) AS customers FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, CAST(date_trunc('week', "timestamp") AS DATE)) // 7 AS INTEGER)
         AS week_number,
       any_value(customers) AS customers, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / any_value(customers) AS retention
FROM clean JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2"""

ANONYMOUS = CLEAN.replace("clean AS", "anonymous AS").replace(
    """event."customer-id" IS NOT NULL AND event.ip IS NOT NULL""", """event IS NOT NULL AND event."customer-id" IS NULL"""
)

IDENTIFY_ANONYMOUS_EVENTS_SQL = f"""WITH {CLEAN},{ANONYMOUS},
owners AS (
  SELECT ip, user_agent, any_value(customer_id) AS owner FROM clean WHERE ip <> '' AND user_agent <> ''
  GROUP BY ip, user_agent HAVING count(DISTINCT customer_id) = 1
),
everyone AS (
  SELECT *, FALSE AS was_anonymous FROM clean
  UNION ALL
  SELECT a.* REPLACE (owner AS customer_id), TRUE FROM anonymous a JOIN owners USING (ip, user_agent)
),{sessions_cte(source="everyone")}
SELECT * FROM sessionized"""

TIME_TO_FIRST_PURCHASE_SQL = f"""WITH {CLEAN},
customers AS (
  SELECT min("timestamp") AS since, min("timestamp") FILTER (event_type = 'placed_order') AS bought
  FROM clean GROUP BY customer_id
),
followed AS (
  SELECT bought, (epoch_us(coalesce(bought, (SELECT max("timestamp") FROM clean))) - epoch_us(since)) // 86400000000 AS day
  FROM customers
),
days AS (
  SELECT day, (SELECT count(*) FROM followed l WHERE l.day >= d.day) AS at_risk, count(*) AS purchases
  FROM followed d WHERE bought IS NOT NULL GROUP BY day
)
SELECT CAST(day AS INTEGER), at_risk, purchases,
       1 - (SELECT product(1 - e.purchases / e.at_risk) FROM days e WHERE e.day <= d.day) AS purchased_share
FROM days d"""

ITEMS = """
placed AS (SELECT DISTINCT customer_id, "timestamp" AS order_time FROM clean WHERE event_type = 'placed_order'),
numbered AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS order_number, lag(order_time) OVER w AS previous
  FROM placed WINDOW w AS (PARTITION BY customer_id ORDER BY order_time)
),
latest AS (
  SELECT n.*, product, event_type, "timestamp" AS added_at FROM numbered n JOIN clean c
    ON c.customer_id = n.customer_id AND c."timestamp" <= order_time AND (previous IS NULL OR c."timestamp" > previous)
  WHERE product IS NOT NULL AND event_type IN ('add_product_to_cart', 'remove_product_from_cart')
  QUALIFY row_number() OVER (PARTITION BY n.customer_id, order_number, product ORDER BY "timestamp" DESC, event_type) = 1
),
items AS (
  SELECT customer_id, order_number, order_time, product, added_at FROM latest WHERE event_type = 'add_product_to_cart'
)"""

ORDER_ITEMS_SQL = f"""WITH {CLEAN_PRODUCTS},{ITEMS}
SELECT * FROM items"""

PRODUCT_PERFORMANCE_SQL = f"""{WITH_PRODUCT_SESSIONS},{ITEMS},
viewed AS (
  SELECT customer_id, session_id, CASE WHEN event_type = 'page_view'
    THEN TRY_CAST(regexp_extract(substr(page, position('/products/' IN page) + 10), '^[0-9]+') AS BIGINT) ELSE product END AS product
  FROM sessionized
  WHERE event_type IN ('visit_related_product', 'visit_recently_visited_product', 'visit_personal_recommendation')
     OR (event_type = 'page_view' AND contains(page, '/products/'))
),
carted AS (SELECT customer_id, session_id, product FROM sessionized WHERE event_type = 'add_product_to_cart'),
views AS (SELECT product, count(DISTINCT (customer_id, session_id)) AS n FROM viewed GROUP BY product),
carts AS (SELECT product, count(DISTINCT (customer_id, session_id)) AS n FROM carted GROUP BY product),
sold AS (SELECT product, count(*) AS n FROM items GROUP BY product)
SELECT product, coalesce(v.n, 0) AS view_sessions, coalesce(c.n, 0) AS cart_sessions, coalesce(s.n, 0) AS orders,
       coalesce(s.n, 0) / v.n AS orders_per_view_session
FROM views v FULL JOIN carts c USING (product) LEFT JOIN sold s USING (product) WHERE product IS NOT NULL"""
CUSTOMER_VALUE_SCORES_SQL = """
WITH customers AS (
  SELECT customer_id, max(ordered_at) AS last_order_at, count(*) AS orders,
         CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS revenue_cents
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue_cents) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM customers"""
