"""What orders contained, how products sell, and which customers order most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.config import (
    CART_ADD_EVENT,
    CART_REMOVE_EVENT,
    DEFAULT_TIMEOUT_MINUTES,
    PURCHASE_EVENT,
    RECOMMENDATION_EVENTS,
)
from clickpath.operators import sessions as S
from clickpath.operators.products import PRODUCT_PAGES
from clickpath.operators.timeline import rank_within

# Customers are rated from 1 to this by each measure.
SCORES = 5


def order_items(events: DataFrame, timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """The products that each order contained: those left in the cart since the customer's previous order.

    A cart event belongs to the order whose number is one more than the orders strictly before it.
    That count is the difference of two ranks, which are taken over short spans of a
    customer's time, so a busy customer is spread over many tasks.
    """
    kind, time, width = F.col("event_type"), F.col("timestamp"), S.timeout_width([timeout_minutes])
    carts = events.where(F.col("product").isNotNull() & kind.isin(CART_ADD_EVENT, CART_REMOVE_EVENT))
    moments = carts.select("customer_id", time.alias("t"), F.lit(0).alias("ordered")).distinct()
    orders = events.where(kind == PURCHASE_EVENT).select("customer_id", time.alias("t"), F.lit(1).alias("ordered")).distinct()
    among_all = rank_within(moments.unionByName(orders), ["customer_id"], "t", ["ordered"], width, out="place")
    among_carts = rank_within(moments.drop("ordered"), ["customer_id"], "t", [], width, out="cart_place")
    number = (F.col("place") - F.col("cart_place") + 1).alias("order_number")
    numbers = among_all.where("ordered = 0").join(among_carts, ["customer_id", "t"])
    numbers = numbers.select("customer_id", F.col("t").alias("timestamp"), number)
    left = (
        carts.join(numbers, ["customer_id", "timestamp"])
        .groupBy("customer_id", "order_number", "product")
        .agg(
            F.max(F.when(kind == CART_ADD_EVENT, time)).alias("added_at"),
            F.max(F.when(kind == CART_REMOVE_EVENT, time)).alias("removed"),
        )
        .where(F.col("added_at") >= F.coalesce("removed", "added_at"))
    )
    orders = rank_within(orders.drop("ordered"), ["customer_id"], "t", [], width, out="order_number")
    return left.join(orders.withColumnRenamed("t", "order_time"), ["customer_id", "order_number"]).select(
        "customer_id", "order_number", "order_time", "product", "added_at"
    )


def _viewed_product() -> Column:
    """The product that an event shows, if any: a product page's number, or the recommended product that was opened."""
    after = F.col("page").substr(F.locate(PRODUCT_PAGES, F.col("page")) + len(PRODUCT_PAGES), F.length("page"))
    number = F.regexp_extract(after, "^[0-9]+", 0).try_cast("bigint")
    page = (F.col("event_type") == "page_view") & F.col("page").contains(PRODUCT_PAGES)
    return F.when(page, number).when(F.col("event_type").isin(*RECOMMENDATION_EVENTS), F.col("product"))


def product_performance(events: DataFrame, timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """Per product, the sessions that show it, those that put it into the cart, and the orders that contain it."""
    carted = F.when(F.col("event_type") == CART_ADD_EVENT, F.col("product"))
    rows = events.select(
        "customer_id", "timestamp", _viewed_product().alias("viewed"), carted.alias("carted")
    ).where("viewed is not null or carted is not null")
    product = F.coalesce("viewed", "carted").alias("product")
    per_session = (
        S.with_session_ids(events, rows, timeout_minutes)
        .groupBy("customer_id", "session_id", product)
        .agg(F.count("viewed").alias("views"), F.count("carted").alias("adds"))
    )
    seen = per_session.groupBy("product").agg(
        F.count_if(F.col("views") > 0).alias("view_sessions"), F.count_if(F.col("adds") > 0).alias("cart_sessions")
    )
    sold = order_items(events, timeout_minutes).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    orders = F.coalesce("orders", F.lit(0).cast("long"))
    return seen.join(sold, "product", "left").select(
        "product",
        "view_sessions",
        "cart_sessions",
        orders.alias("orders"),
        (orders / F.nullif("view_sessions", F.lit(0))).alias("orders_per_view_session"),
    )


def _score_limits(customers: DataFrame, measure: str) -> DataFrame:
    """One row with ``limits``: the smallest value of ``measure`` that earns each score above the lowest.

    Distinct values are counted first and then sorted by range, so neither many customers nor many
    with one value meet in one task.
    """
    spread = customers.groupBy(F.col(measure).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    # The ranges must be the same for both uses below.
    spread = spread.repartitionByRange("value").withColumn("range", F.spark_partition_id()).checkpoint()
    along = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = spread.groupBy("range").agg(F.sum("n").alias("in_range"))
    starts = starts.select("range", F.coalesce(F.sum("in_range").over(along), F.lit(0)).alias("start"))
    within = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    smaller = F.col("start") + F.sum("n").over(within) - F.col("n")
    total = spread.agg(F.sum("n").alias("total")).scalar()
    score = F.floor(smaller * SCORES / total)
    ranked = spread.join(starts, "range").select("value", score.alias("score"))
    firsts = ranked.groupBy("score").agg(F.min("value").alias("value")).where("score > 0")
    return firsts.agg(F.collect_list(F.struct("score", "value")).alias("limits"))


def customer_value_scores(orders: DataFrame) -> DataFrame:
    """Each customer's latest order, number of orders and revenue, each rated from 1 to 5 against all customers.

    A score tells which fifth of the customers have strictly smaller values, so equal values get equal scores.
    """
    customers = (
        orders.where("customer_id is not null")
        .groupBy("customer_id")
        .agg(
            F.max("ordered_at").alias("last_order_at"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("amount_cents"), F.lit(0)).cast("long").alias("revenue_cents"),
        )
        .checkpoint()
    )

    measures = {"last_order_at": "recency_score", "orders": "frequency_score", "revenue_cents": "revenue_score"}
    limits = {f"{measure}_limits": _score_limits(customers, measure).scalar() for measure in measures}

    def score(measure: str) -> Column:
        reached = F.filter(f"{measure}_limits", lambda limit: limit["value"] <= F.col(measure))
        return (1 + F.coalesce(F.array_max(F.transform(reached, lambda limit: limit["score"])), F.lit(0))).cast("int")

    scores = [score(measure).alias(name) for measure, name in measures.items()]
    return customers.withColumns(limits).select(*customers.columns, *scores)
