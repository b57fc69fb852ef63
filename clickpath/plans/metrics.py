"""Jobs about sessions and purchases over the tracker events of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.config import DEFAULT_TIMEOUT_MINUTES, PURCHASE_EVENT, SWEEP_MAX_MINUTES, SWEEP_MIN_MINUTES, run_dir
from clickpath.functions.bins import histogram
from clickpath.functions.quantiles import median_columns
from clickpath.operators import clean as C
from clickpath.operators import purchases as P
from clickpath.operators import sessions as S
from clickpath.operators.devices import POLICIES, policy_sessions
from clickpath.operators.timeline import rank_within
from clickpath.plans import tables
from clickpath.sources import store
from clickpath.sources.tracker import SHARED_PURCHASE_TYPE

SWEEP = list(range(SWEEP_MIN_MINUTES, SWEEP_MAX_MINUTES + 1))


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Identified tracker events with a usable id and time, in the stored layout."""
    return tables.clean(spark, folder)


def rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Identified events without a usable id or time, written to a quarantine table."""
    out = run_dir(spark, "rejected_events")
    store.write_parquet(C.rejected_events(tables.tracker_events(spark, folder)), out)
    return spark.read.parquet(out)


def sessionize(spark: SparkSession, folder: str, timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """Every clean event with its session id at the timeout."""
    return S.sessionize(tables.clean(spark, folder), timeout_minutes)


def session_summary(spark: SparkSession, folder: str, timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    return S.session_summary(tables.clean(spark, folder), timeout_minutes)


def first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return P.first_purchases(tables.clean(spark, folder))


def _buyers(spark: SparkSession, folder: str) -> DataFrame:
    return P.buyer_sessions(tables.clean(spark, folder))


def sessions_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return P.sessions_before_purchase(_buyers(spark, folder))


def durations_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return P.durations_before_purchase(_buyers(spark, folder))


def median_visits_before_order(spark: SparkSession, folder: str) -> DataFrame:
    return P.order_metrics_from_sessions(_buyers(spark, folder)).select(P.METRIC_NAMES[0])


def median_duration_before_order(spark: SparkSession, folder: str) -> DataFrame:
    return P.order_metrics_from_sessions(_buyers(spark, folder)).select(P.METRIC_NAMES[1])


def order_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The two order metrics, published from the stored sessionized events table.

    The job stores the sessionized events, reads the stored table back, computes both
    medians from its ``(customer_id, session_id)`` groups and writes them as one JSON
    object with both keys, nulls kept.
    """
    base = run_dir(spark, "order_metrics")
    table_path = f"{base}/events"
    store.write_events_table(S.sessionize(tables.clean(spark, folder)), table_path)
    return metrics_of_stored_table(spark, table_path, f"{base}/metrics.json")


def metrics_of_stored_table(spark: SparkSession, table_path: str, json_path: str | None = None) -> DataFrame:
    """Order metrics of a stored sessionized events table, optionally written as JSON."""
    return metrics_of_events(store.read_events_table(spark, table_path), json_path)


def metrics_of_events(stored: DataFrame, json_path: str | None = None) -> DataFrame:
    """Order metrics of sessionized events, optionally written as JSON; nulls if there are none."""
    buyers = P.with_first_purchase(S.sessions_of_table(stored)).where(F.col("first_purchase_time").isNotNull())
    metrics = P.order_metrics_from_sessions(buyers)
    if json_path is None:
        return metrics
    store.write_json_record(metrics, json_path)
    schema = "median_visits_before_order DOUBLE, median_session_duration_minutes_before_order DOUBLE"
    return stored.sparkSession.read.schema(schema).json(json_path)


def strict_order_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return P.strict_order_metrics(_buyers(spark, folder))


def time_in_shop_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return P.purchase_journey(_buyers(spark, folder)).select("customer_id", "minutes_before_purchase")


def customer_purchase_journey(spark: SparkSession, folder: str) -> DataFrame:
    return P.purchase_journey(_buyers(spark, folder))


def visits_before_order_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return P.visits_distribution(_buyers(spark, folder))


def duration_before_order_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return histogram(P.qualifying(_buyers(spark, folder)), "duration_micros")


def order_metrics_by_timeout(spark: SparkSession, folder: str) -> DataFrame:
    m = P.order_metrics_by_timeout(tables.clean(spark, folder), SWEEP)
    grid = spark.createDataFrame([(t,) for t in SWEEP], "timeout_minutes INT")
    return grid.join(m, "timeout_minutes", "left")


def order_metrics_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return P.order_metrics_by_week(_buyers(spark, folder))


def order_metrics_by_device_policy(spark: SparkSession, folder: str) -> DataFrame:
    """The two order metrics under the merge, split and hybrid device policies."""
    events = tables.clean(spark, folder)
    parts = []
    for policy in POLICIES:
        s = policy_sessions(events, policy, DEFAULT_TIMEOUT_MINUTES, S.purchase_measures())
        buyers = P.with_first_purchase(s).where(F.col("first_purchase_time").isNotNull())
        parts.append(P.order_metrics_from_sessions(buyers).select(F.lit(policy).alias("policy"), *P.METRIC_NAMES))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def device_policy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Session count, median minutes and share under one minute per device policy."""
    events = tables.clean(spark, folder)
    parts = []
    for policy in POLICIES:
        s = policy_sessions(events, policy, DEFAULT_TIMEOUT_MINUTES).select(
            F.lit(policy).alias("policy"), "duration_minutes", "duration_micros"
        )
        parts.append(s)
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    counts = allp.groupBy("policy").agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.count_if(F.col("duration_micros") < 60_000_000) / F.count(F.lit(1))).alias("share_under_1_minute"),
    )
    med = median_columns(allp, {"median_minutes": "duration_minutes"}, by=["policy"], groups=len(POLICIES))
    policies = spark.createDataFrame([(p,) for p in POLICIES], "policy STRING")
    found = policies.join(counts, "policy", "left").join(med, "policy", "left").fillna(0, ["sessions"])
    return found.select("policy", "sessions", "median_minutes", "share_under_1_minute")


def shared_events_order_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Order metrics over the shared generic events table read as a clickstream."""
    ev = tables.shared_clickstream(spark, folder)
    return P.order_metrics(ev, DEFAULT_TIMEOUT_MINUTES, SHARED_PURCHASE_TYPE)


def _entry_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return S.session_table(tables.clean(spark, folder))


def session_table(spark: SparkSession, folder: str) -> DataFrame:
    """Self-service session table (summary, purchases, entry page and referrer), written out."""
    out = run_dir(spark, "session_table")
    store.write_parquet(_entry_sessions(spark, folder), out)
    return spark.read.parquet(out)


def duration_by_referrer(spark: SparkSession, folder: str) -> DataFrame:
    s = _entry_sessions(spark, folder).withColumnRenamed("entry_referrer", "referrer")
    counts = s.groupBy("referrer").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("duration_minutes").alias("mean_minutes")
    )
    med = median_columns(s.withColumn("_r", F.struct("referrer")), {"median_minutes": "duration_minutes"}, by=["_r"])
    return counts.join(med, counts["referrer"].eqNullSafe(med["_r"]["referrer"]), "left").select(
        "referrer", "sessions", "mean_minutes", "median_minutes"
    )


def referrer_conversion(spark: SparkSession, folder: str) -> DataFrame:
    s = _entry_sessions(spark, folder).withColumnRenamed("entry_referrer", "referrer")
    return s.groupBy("referrer").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("purchase_count") > 0).alias("purchase_sessions"),
    ).withColumn("conversion_rate", F.col("purchase_sessions") / F.col("sessions"))


def daily_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    s = _entry_sessions(spark, folder).withColumn("session_date", F.to_date("session_start"))
    counts = s.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("event_count").cast("long").alias("events"),
        F.sum("purchase_count").cast("long").alias("purchases"),
    )
    med = median_columns(s, {"median_minutes": "duration_minutes"}, by=["session_date"])
    return counts.join(med, "session_date", "left")


def cross_day_sessions(spark: SparkSession, folder: str) -> DataFrame:
    s = S.sessions(tables.clean(spark, folder))
    start_d, end_d = F.to_date("session_start"), F.to_date("session_end")
    return s.where(start_d != end_d).select(
        "customer_id",
        "session_id",
        "session_start",
        "session_end",
        "duration_minutes",
        (F.datediff(end_d, start_d) + 1).cast("int").alias("days_spanned"),
    )


def visits_between_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per order of each customer, the sessions started since the previous order.

    Orders and session starts are merged into one timeline per customer; a running count
    of session starts (ordering an order before a session start at the same instant)
    gives the sessions strictly before each order, and consecutive orders subtract.
    """
    events = tables.clean(spark, folder)
    width = S.timeout_width([DEFAULT_TIMEOUT_MINUTES])
    orders = (
        events.where(F.col("event_type") == F.lit(PURCHASE_EVENT))
        .select("customer_id", F.col("timestamp").alias("t"))
        .distinct()
        .select("customer_id", "t", F.lit(0).alias("kind"))
    )
    starts = S.sessions(events).select("customer_id", F.col("session_start").alias("t"), F.lit(1).alias("kind"))
    timeline = orders.unionByName(starts)
    ranked = rank_within(timeline, ["customer_id"], "t", ["kind"], width, out="pos")
    ranked_orders = rank_within(orders, ["customer_id"], "t", [], width, out="order_number")
    # Position p of order k in the merged timeline: sessions before it = p - k.
    o = ranked.where(F.col("kind") == 0).join(ranked_orders.select("customer_id", "t", "order_number"), ["customer_id", "t"])
    o = o.withColumn("_before", (F.col("pos") - F.col("order_number")).cast("long"))
    prev = o.select(
        "customer_id", (F.col("order_number") + 1).alias("order_number"), F.col("_before").alias("_prev_before")
    )
    return o.join(prev, ["customer_id", "order_number"], "left").select(
        "customer_id",
        F.col("order_number").cast("int").alias("order_number"),
        F.col("t").alias("order_time"),
        (F.col("_before") - F.coalesce(F.col("_prev_before"), F.lit(0))).alias("sessions"),
    )


def top_customers_by_events(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The customers with the most clean events (a top-k report), with their session counts."""
    events = tables.clean(spark, folder)
    counts = events.groupBy("customer_id").agg(F.count(F.lit(1)).alias("event_count"))
    top_rows = counts.orderBy(F.col("event_count").desc(), F.col("customer_id").asc()).limit(top)
    sessions = S.sessions(events.join(top_rows.select("customer_id"), "customer_id", "left_semi"))
    per = sessions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sessions"))
    w = Window.orderBy(F.col("event_count").desc(), F.col("customer_id").asc())
    return (
        top_rows.join(per, "customer_id")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .select("rank", "customer_id", "event_count", "sessions")
    )
