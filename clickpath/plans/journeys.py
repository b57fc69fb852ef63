"""Jobs about how customers move through the shop: how often they come back, in which
session they first buy, what they search for before buying, which pages they move
between, and where they leave.

All of them work from the per-``(customer, time bucket)`` table of
:mod:`clickpath.operators.timeline`, so a customer with a very large share of the events
is combined map-side before any shuffle and never becomes one task.  Totals used as
denominators are scalar subqueries: Spark computes them once and folds them in as a
value, without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.config import DEFAULT_TIMEOUT_MINUTES, PURCHASE_EVENT
from clickpath.operators import purchases as P
from clickpath.operators import sessions as S
from clickpath.operators.timeline import bucket_table, with_bucket, with_previous
from clickpath.plans import tables

# How many queries each customer group reports in the search comparison.
TOP_QUERIES = 20


def _numbered_buckets(events: DataFrame, timeout_minutes: float, measures: list[S.Measure]) -> DataFrame:
    width = S.timeout_width([timeout_minutes])
    buckets = bucket_table(events, width, aggs=[m.bucket for m in measures])
    return S.number_buckets(buckets, [timeout_minutes], ["session_id"])


def page_exit_rates(spark: SparkSession, folder: str, timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """Per page: sessions that show it, sessions that end on it, and both exit shares.

    A session ends on the page of its last event (latest time, then largest id).
    ``exit_rate`` is exits over sessions showing the page; ``share_of_all_exits`` is exits
    over all sessions, since every session has exactly one exit.  A null page is a page.
    """
    events = tables.clean(spark, folder)
    exit_page = S.exit_measure("page")
    numbered = _numbered_buckets(events, timeout_minutes, [exit_page])
    exits = (
        S.summarize(numbered, measures=[exit_page])
        .select(F.col(exit_page.name)["v"].alias("page"))
        .groupBy("page")
        .agg(F.count(F.lit(1)).alias("exits"))
    )
    width = S.timeout_width([timeout_minutes])
    # Distinct pages per bucket first, so the join with session ids moves no raw events.
    pages = with_bucket(events, width).select("customer_id", "bucket", "page").distinct()
    ids = numbered.select("customer_id", "bucket", "session_id")
    shown = (
        pages.join(ids, ["customer_id", "bucket"])
        .select("page", "customer_id", "session_id")
        .distinct()
        .groupBy("page")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    total_sessions = exits.select(F.sum("exits")).scalar()
    e = exits.withColumnRenamed("page", "_exit_page")
    exit_count = F.coalesce(F.col("exits"), F.lit(0)).cast("long")
    return shown.join(e, shown["page"].eqNullSafe(e["_exit_page"]), "left").select(
        "page",
        "sessions",
        exit_count.alias("exits"),
        (exit_count / F.col("sessions")).alias("exit_rate"),
        (exit_count / total_sessions).alias("share_of_all_exits"),
    )


def sessions_per_customer_distribution(
    spark: SparkSession, folder: str, timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES
) -> DataFrame:
    """How many customers have 1, 2, 3, ... sessions, buyers or not, and their share."""
    events = tables.clean(spark, folder)
    s = S.sessions(events, timeout_minutes, S.purchase_measures())
    per = s.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("session_count"),
        (F.sum("purchase_count") > 0).alias("buyer"),
    )
    total_customers = per.select(F.count(F.lit(1))).scalar()
    return (
        per.groupBy(F.col("session_count").cast("int").alias("session_count"))
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if("buyer").alias("buyers"))
        .withColumn("share_of_customers", F.col("customers") / total_customers)
    )


def conversion_by_session_number(
    spark: SparkSession, folder: str, timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES
) -> DataFrame:
    """For n = 1, 2, ...: buyers whose first purchase falls in their n-th session.

    ``share_of_buyers`` is their share of all buyers and ``cumulative_share`` the share
    that have bought by their n-th session.  The running total is a window over the
    distribution itself, one row per session number seen, not over events or customers.
    """
    buyers = P.buyer_sessions(tables.clean(spark, folder), timeout_minutes)
    dist = (
        buyers.where(F.col("purchase_time") == F.col("first_purchase_time"))
        .groupBy(F.col("session_id").alias("session_number"))
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    total_buyers = dist.select(F.sum("buyers")).scalar()
    upto = Window.orderBy("session_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dist.select(
        "session_number",
        "buyers",
        (F.col("buyers") / total_buyers).alias("share_of_buyers"),
        (F.sum("buyers").over(upto) / total_buyers).alias("cumulative_share"),
    )


def search_text(query: Column) -> Column:
    """A search as counted: lower case, outer spaces removed; blank searches are null."""
    q = F.lower(F.trim(query))
    return F.when(q != F.lit(""), q)


def search_queries_before_purchase(
    spark: SparkSession,
    folder: str,
    timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES,
    top: int = TOP_QUERIES,
    purchase_event: str = PURCHASE_EVENT,
) -> DataFrame:
    """The most searched queries before a first purchase, against those of non-buyers.

    ``buyers`` counts searches made before the customer's first purchase (so in sessions
    that lead up to it); ``non_buyers`` counts every search of customers who never buy.
    Per group and query: the sessions and customers with that search, ranked by sessions
    then query, ``top`` per group (a top-k report).
    """
    events = tables.clean(spark, folder)
    numbered = _numbered_buckets(events, timeout_minutes, [S.purchase_measures(purchase_event)[0]])
    ids = P.with_first_purchase(numbered).select("customer_id", "bucket", "session_id", "first_purchase_time")
    width = S.timeout_width([timeout_minutes])
    searches = (
        with_bucket(events.withColumn("_q", search_text(F.col("query"))).where(F.col("_q").isNotNull()), width)
        .groupBy("customer_id", "bucket", "_q")
        .agg(F.min("timestamp").alias("_first_search"))
    )
    fp = F.col("first_purchase_time")
    counted = (
        searches.join(ids, ["customer_id", "bucket"])
        .where(fp.isNull() | (F.col("_first_search") < fp))
        .select(
            F.when(fp.isNull(), F.lit("non_buyers")).otherwise(F.lit("buyers")).alias("customer_group"),
            F.col("_q").alias("query"),
            "customer_id",
            "session_id",
        )
        .groupBy("customer_group", "query", "customer_id")
        .agg(F.count_distinct("session_id").alias("_s"))
        .groupBy("customer_group", "query")
        .agg(F.sum("_s").alias("sessions"), F.count(F.lit(1)).alias("customers"))
    )
    order = [F.col("sessions").desc(), F.col("query").asc()]
    tops = [counted.where(F.col("customer_group") == F.lit(g)).orderBy(*order).limit(top) for g in ("buyers", "non_buyers")]
    ranked = tops[0].unionByName(tops[1])
    w = Window.partitionBy("customer_group").orderBy(*order)
    return ranked.select(
        "customer_group",
        F.row_number().over(w).cast("int").alias("rank"),
        "query",
        "sessions",
        "customers",
    )


def session_path_transitions(
    spark: SparkSession, folder: str, timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES
) -> DataFrame:
    """Counts of moves from one page to another within the folder's sessions."""
    return page_transitions(tables.clean(spark, folder), timeout_minutes)


def page_transitions(events: DataFrame, timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """Counts of moves from one page to another within sessions of clean ``events``.

    Within a session, events that carry a page are taken in order of time, then id, then
    page; each consecutive pair on different pages is a move ``from_page -> to_page`` (a
    reload or a repeated delivery of the same page is not).  ``share_of_moves_from`` is
    the move's share of all moves out of ``from_page``.  Previous pages are found per
    ``(customer, session, time bucket)``, so a long session is not sorted in one task.
    """
    paged = S.sessionize(events, timeout_minutes).where(F.col("page").isNotNull())
    width = S.timeout_width([timeout_minutes])
    prev = with_previous(paged, ["customer_id", "session_id"], "timestamp", ["id", "page"], ["page"], width)
    moves = (
        prev.where(F.col("prev_page").isNotNull() & (F.col("prev_page") != F.col("page")))
        .groupBy(F.col("prev_page").alias("from_page"), F.col("page").alias("to_page"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
    out_of = Window.partitionBy("from_page")
    return moves.withColumn("share_of_moves_from", F.col("transitions") / F.sum("transitions").over(out_of))
