"""Revenue of sessions and referrers, from the order system's own records.

An order is tied to the clickstream by the id of its purchase event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.config import DEFAULT_TIMEOUT_MINUTES, PURCHASE_EVENT
from clickpath.operators import sessions as S
from clickpath.operators.timeline import bucket_table, with_bucket


def session_revenue(
    events: DataFrame, orders: DataFrame, timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES
) -> DataFrame:
    """Every session with its start, entry ``referrer``, ``orders`` and ``revenue_cents``.

    An order belongs to the session of the event with its id.  If the id was delivered several
    times, the earliest event decides, then the smallest customer id, so an order counts once.
    Orders without a clean event belong to no session.  An unknown amount adds 0.
    """
    width = S.timeout_width([timeout_minutes])
    referrer = S.entry_measure("referrer")
    sales = [
        S.Measure("orders", F.count(F.lit(1)).alias("orders"), "sum"),
        S.Measure("revenue_cents", F.sum(F.coalesce("amount_cents", F.lit(0))).alias("revenue_cents"), "sum"),
    ]
    # Grouped before the join, so that an id delivered very often is combined map-side.
    placed = events.groupBy("id").agg(F.min(F.struct("timestamp", "customer_id")).alias("event"))
    sold = orders.select("event_id", "amount_cents").join(placed, F.col("event_id") == F.col("id"))
    sold = with_bucket(sold.select("event.*", "amount_cents"), width)
    sold = sold.groupBy("customer_id", "bucket").agg(*[m.bucket for m in sales])
    buckets = S.number_buckets(bucket_table(events, width, aggs=[referrer.bucket]), [timeout_minutes], ["session_id"])
    found = S.summarize(buckets.join(sold, ["customer_id", "bucket"], "left"), measures=[referrer, *sales])
    return found.select(
        "customer_id",
        "session_id",
        "session_start",
        F.col(referrer.name)["v"].alias("referrer"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("revenue_cents", F.lit(0)).alias("revenue_cents"),
    )


def referrer_revenue(sessions: DataFrame) -> DataFrame:
    """Sessions, orders and revenue per entry referrer; sessions without one are a group of their own."""
    return (
        sessions.groupBy("referrer")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("orders").alias("orders"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
        .withColumn("revenue_per_session_cents", F.col("revenue_cents") / F.col("sessions"))
    )


def referrer_attribution(sessions: DataFrame) -> DataFrame:
    """Revenue credited to the referrers of all visits that led to an order, in three ways.

    A session's touches are the customer's sessions with a referrer up to and including it.
    Its revenue goes to the first touch, to the last touch, or to all in equal parts.  Without
    touches it goes to the null referrer.

    No order is paired with its touches.  The sessions from one touch to the next have the same
    number of touches, so they are first added up, and a touch's equal shares are then a
    running sum from the customer's last touch backwards.
    """
    forwards = Window.partitionBy("customer_id").orderBy("session_id").rowsBetween(Window.unboundedPreceding, 0)
    touches = (
        sessions.withColumn("touch", F.count("referrer").over(forwards))
        .groupBy("customer_id", "touch")
        .agg(
            F.max("referrer").alias("referrer"),
            F.sum("orders").alias("orders"),
            F.sum("revenue_cents").alias("revenue"),
        )
    )
    backwards = Window.partitionBy("customer_id").orderBy(F.desc("touch")).rowsBetween(Window.unboundedPreceding, 0)
    untouched, revenue = F.col("touch") == 0, F.col("revenue")
    share = revenue / F.greatest("touch", F.lit(1))
    credits = touches.select(
        "referrer",
        F.when(untouched, F.col("orders")).otherwise(F.sum("orders").over(backwards)).alias("led_to"),
        F.when(untouched, revenue)
        .when(F.col("touch") == 1, F.sum("revenue").over(backwards))
        .otherwise(0)
        .alias("first_touch"),
        revenue.alias("last_touch"),
        F.when(untouched, revenue).otherwise(F.sum(share).over(backwards)).alias("linear"),
    )
    return (
        credits.where(F.col("led_to") > 0)
        .groupBy("referrer")
        .agg(
            F.sum("first_touch").alias("first_touch_cents"),
            F.sum("last_touch").alias("last_touch_cents"),
            F.sum("linear").alias("linear_cents"),
        )
    )


def order_reconciliation(raw: DataFrame, orders: DataFrame, purchase_event: str = PURCHASE_EVENT) -> DataFrame:
    """What is missing or differs between delivered purchase events and order records, per id.

    The status is the first that applies: ``no_order``, ``no_event``, ``not_a_purchase`` (the
    id's events are of other types), ``other_customer`` (no purchase event has the order's
    customer; unknown equals unknown) or ``ok``.
    """
    delivered = (
        raw.where(F.col("id").isNotNull())
        .groupBy("id", F.col("event")["customer-id"].alias("buyer"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("type") == purchase_event).alias("purchases"))
    )
    same_customer = (F.col("purchases") > 0) & F.col("buyer").eqNullSafe(F.col("customer_id"))
    by_id = (
        orders.join(delivered, F.col("event_id") == F.col("id"), "full")
        .groupBy(F.coalesce("event_id", "id").alias("any_id"))
        .agg(
            F.count("event_id").alias("orders"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("event_rows"),
            F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"),
            F.max(same_customer).alias("same_customer"),
            F.max("ordered_at").alias("ordered_at"),
            F.max("amount_cents").alias("amount_cents"),
        )
    )
    status = (
        F.when(F.col("orders") == 0, "no_order")
        .when(F.col("event_rows") == 0, "no_event")
        .when(F.col("purchases") == 0, "not_a_purchase")
        .when(~F.col("same_customer"), "other_customer")
        .otherwise("ok")
    )
    return by_id.where((F.col("orders") > 0) | (F.col("purchases") > 0)).select(
        F.col("any_id").alias("event_id"), status.alias("status"), "event_rows", "ordered_at", "amount_cents"
    )
