"""Purchases and the sessions that lead up to them.

A purchase is an event whose type is exactly the purchase event (case-sensitive, not
trimmed).  A buyer's first purchase time is their earliest purchase.  A session
*qualifies* when it starts strictly before that time, so the session holding the
purchase counts unless the purchase is its first instant.

Sessions carry their own earliest purchase (a bucket-level minimum); the customer's
first purchase is the minimum of those over a window on the customer.  That window
reuses the partitioning of the session aggregate, so the metrics need no join and no
second pass over the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.config import DEFAULT_TIMEOUT_MINUTES, PURCHASE_EVENT
from clickpath.functions.quantiles import median_columns
from clickpath.functions.timecols import micros_between, micros_to_minutes
from clickpath.operators.sessions import number_buckets, purchase_measures, sessions, timeout_width
from clickpath.operators.timeline import bucket_table


def first_purchases(events: DataFrame, purchase_event: str = PURCHASE_EVENT) -> DataFrame:
    """``customer_id, first_purchase_time`` for every customer with a purchase."""
    return (
        events.where(F.col("event_type") == F.lit(purchase_event))
        .groupBy("customer_id")
        .agg(F.min("timestamp").alias("first_purchase_time"))
    )


def with_first_purchase(sessions_df: DataFrame, keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Add ``first_purchase_time``: the minimum session purchase time over the customer."""
    w = Window.partitionBy(*keys)
    return sessions_df.withColumn("first_purchase_time", F.min("purchase_time").over(w))


def buyer_sessions(
    events: DataFrame,
    timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES,
    purchase_event: str = PURCHASE_EVENT,
) -> DataFrame:
    """All sessions of buyers, each with the buyer's ``first_purchase_time``."""
    s = sessions(events, timeout_minutes, purchase_measures(purchase_event))
    return with_first_purchase(s).where(F.col("first_purchase_time").isNotNull())


def qualifying(buyers: DataFrame) -> DataFrame:
    """Sessions that start strictly before the customer's first purchase."""
    return buyers.where(F.col("session_start") < F.col("first_purchase_time"))


def sessions_before_purchase(buyers: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``customer_id, session_count``; buyers without a qualifying session get no row."""
    return qualifying(buyers).groupBy(*by, "customer_id").agg(F.count(F.lit(1)).alias("session_count"))


def durations_before_purchase(buyers: DataFrame) -> DataFrame:
    return qualifying(buyers).select("customer_id", "session_id", "duration_minutes")


METRIC_NAMES = ("median_visits_before_order", "median_session_duration_minutes_before_order")


def once_per_customer(value, keys: tuple[str, ...]):
    """``value`` on one session row per customer (its lowest session id), null elsewhere."""
    w = Window.partitionBy(*keys)
    return F.when(F.col("session_id") == F.min("session_id").over(w), value)


def order_metrics_from_sessions(
    buyers: DataFrame, by: tuple[str, ...] = (), groups: int | None = None
) -> DataFrame:
    """Median qualifying sessions per buyer and median qualifying session minutes.

    Buyers without a qualifying session do not count; the duration median pools all
    qualifying sessions, time after the purchase included.  One row per group of ``by``
    (one row in all when ``by`` is empty), nulls for empty inputs.  Both medians come
    from the same rows: each buyer's count sits on one of its qualifying sessions.
    ``groups`` bounds the number of ``by`` groups when the caller knows it.
    """
    keys = (*by, "customer_id")
    q = qualifying(buyers)
    q = q.withColumn("_visits", once_per_customer(F.count(F.lit(1)).over(Window.partitionBy(*keys)), keys))
    return median_columns(q, {METRIC_NAMES[0]: "_visits", METRIC_NAMES[1]: "duration_minutes"}, by=by, groups=groups)


def order_metrics(
    events: DataFrame,
    timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES,
    purchase_event: str = PURCHASE_EVENT,
) -> DataFrame:
    """``median_visits_before_order, median_session_duration_minutes_before_order``."""
    return order_metrics_from_sessions(buyer_sessions(events, timeout_minutes, purchase_event))


def strict_order_metrics(buyers: DataFrame) -> DataFrame:
    """Order metrics counting only sessions that *end* strictly before the first purchase.

    Every buyer counts, with zero when no session ended before the purchase.
    """
    keys = ("customer_id",)
    ended = F.col("session_end") < F.col("first_purchase_time")
    b = buyers.withColumn("_visits", once_per_customer(F.count_if(ended).over(Window.partitionBy(*keys)), keys))
    b = b.withColumn("_minutes", F.when(ended, F.col("duration_minutes")))
    return median_columns(b, {METRIC_NAMES[0]: "_visits", METRIC_NAMES[1]: "_minutes"})


def purchase_journey(buyers: DataFrame) -> DataFrame:
    """One row per buyer: first purchase, visits before it, time in the shop, all visits."""
    start, end, fpt = F.col("session_start"), F.col("session_end"), F.col("first_purchase_time")
    before = start < fpt
    shop_micros = F.when(before, micros_between(start, F.least(end, fpt)))
    return buyers.groupBy("customer_id").agg(
        F.min(fpt).alias("first_purchase_time"),
        F.count_if(before).alias("sessions_before"),
        F.count_if(end < fpt).alias("sessions_ended_before"),
        micros_to_minutes(F.coalesce(F.sum(shop_micros), F.lit(0))).alias("minutes_before_purchase"),
        F.count(F.lit(1)).alias("total_sessions"),
    )


def visits_distribution(buyers: DataFrame) -> DataFrame:
    """``session_count, buyers``: how many buyers had each number of qualifying sessions."""
    per_buyer = buyers.groupBy("customer_id").agg(
        F.count_if(F.col("session_start") < F.col("first_purchase_time")).alias("session_count")
    )
    return per_buyer.groupBy("session_count").agg(F.count(F.lit(1)).alias("buyers"))


def visits_by_timeout(
    events: DataFrame,
    timeouts_minutes: list[int],
    purchase_event: str = PURCHASE_EVENT,
) -> DataFrame:
    """``timeout_minutes, visits, minutes`` of every session before a first purchase, at each timeout.

    ``visits`` is the buyer's number of such sessions, on the first of them only.  Sessions are
    numbered in time order, so it is the number of the last one to start before the purchase.  Buckets
    of later sessions, and of customers who never buy, are dropped before the rest are copied for
    each timeout.
    """
    names = [f"_sid_{i}" for i in range(len(timeouts_minutes))]
    buckets = bucket_table(events, timeout_width(timeouts_minutes), aggs=[purchase_measures(purchase_event)[0].bucket])
    buyers = with_first_purchase(number_buckets(buckets, timeouts_minutes, names))
    before = F.col("b_start") < F.col("first_purchase_time")
    visits = [F.max(F.when(before, F.col(n))).over(Window.partitionBy("customer_id")) for n in names]
    per_timeout = [
        F.struct(F.lit(int(t)).alias("timeout_minutes"), F.col(n).alias("session_id"), v.alias("visits"))
        for t, n, v in zip(timeouts_minutes, names, visits)
    ]
    counted = F.filter("_t", lambda t: t["session_id"] <= t["visits"])
    rows = (
        buyers.where(F.col("first_purchase_time").isNotNull())
        .select("customer_id", "b_start", "b_end", F.array(*per_timeout).alias("_t"))
        .select("customer_id", "b_start", "b_end", F.inline(counted))
    )
    sessions_df = rows.groupBy("timeout_minutes", "customer_id", "session_id").agg(
        F.max("visits").alias("visits"), micros_between(F.min("b_start"), F.max("b_end")).alias("micros")
    )
    return sessions_df.select(
        "timeout_minutes",
        F.when(F.col("session_id") == 1, F.col("visits")).alias("visits"),
        micros_to_minutes(F.col("micros")).alias("minutes"),
    )


def order_metrics_by_timeout(
    events: DataFrame,
    timeouts_minutes: list[int],
    purchase_event: str = PURCHASE_EVENT,
) -> DataFrame:
    """The two order metrics for each timeout, from one sweep over the events."""
    found = visits_by_timeout(events, timeouts_minutes, purchase_event)
    columns = dict(zip(METRIC_NAMES, ("visits", "minutes")))
    return median_columns(found, columns, by=("timeout_minutes",), groups=len(timeouts_minutes))


def order_metrics_by_week(buyers: DataFrame) -> DataFrame:
    """Order metrics per Monday-based week of the buyers' first purchase."""
    weekly = buyers.withColumn("week_start", F.to_date(F.date_trunc("week", F.col("first_purchase_time"))))
    counts = weekly.groupBy("week_start").agg(F.count_distinct("customer_id").alias("buyers"))
    metrics = order_metrics_from_sessions(weekly, by=("week_start",))
    return counts.join(metrics, "week_start", "left").select(
        "week_start", "buyers", "median_visits_before_order", "median_session_duration_minutes_before_order"
    )
