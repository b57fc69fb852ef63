"""Data-quality and approximate jobs over the tracker events of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.config import run_dir
from clickpath.operators import gaps as G
from clickpath.operators import purchases as P
from clickpath.operators import quality as Q
from clickpath.operators import sessions as S
from clickpath.plans import tables
from clickpath.plans.study import timeout_grid
from clickpath.plans.metrics import SWEEP
from clickpath.schema import TRACKER_EVENT

# percentile_approx accuracy: rank error at most 1 / ACCURACY of the input size.
ACCURACY = 10_000


def event_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.event_type_profile(tables.tracker_events(spark, folder))


def repeated_ids(spark: SparkSession, folder: str) -> DataFrame:
    return Q.repeated_ids(tables.tracker_events(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_arrivals(tables.tracker_events(spark, folder))


def identification_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return Q.identification_by_day(tables.tracker_events(spark, folder))


def merge_event_versions(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Upsert the deliveries batch by batch into a table keyed by id, then merge the first
    batch once more; the final table keeps each id's latest version."""
    raw = tables.tracker_events(spark, folder)
    part = F.pmod(F.xxhash64(*raw.columns), F.lit(batches))
    base = run_dir(spark, "merge_event_versions")
    current = spark.createDataFrame([], TRACKER_EVENT)
    for step, b in enumerate([*range(batches), 0]):
        current = Q.merge_batch(current, raw.where(part == b), f"{base}/v{step:04d}")
    return current


def approx_daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact daily clean events and a HyperLogLog estimate of daily distinct customers."""
    ev = tables.clean(spark, folder)
    return ev.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("customer_id", 0.01).alias("approx_customers"),
    )


def approx_order_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The two order metrics by ``percentile_approx`` (rank error at most 1/10,000)."""
    buyers = P.buyer_sessions(tables.clean(spark, folder))
    keys = ("customer_id",)
    q = P.qualifying(buyers)
    q = q.withColumn("_visits", P.once_per_customer(F.count(F.lit(1)).over(Window.partitionBy(*keys)), keys))
    return q.agg(
        F.percentile_approx(F.col("_visits").cast("double"), 0.5, ACCURACY).alias(P.METRIC_NAMES[0]),
        F.percentile_approx("duration_minutes", 0.5, ACCURACY).alias(P.METRIC_NAMES[1]),
    )


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    s = S.sweep_sessions(tables.clean(spark, folder), SWEEP)
    found = s.groupBy("timeout_minutes").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("duration_minutes", [0.5, 0.9, 0.99], ACCURACY).alias("_q"),
    )
    found = timeout_grid(spark).join(found, "timeout_minutes", "left").fillna(0, ["sessions"])
    return found.select("timeout_minutes", "sessions", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    g = G.event_gaps(tables.clean(spark, folder)).where(F.col("gap_minutes").isNotNull())
    return g.agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("gap_minutes", [0.5, 0.9, 0.99], ACCURACY).alias("_q"),
    ).select("gaps", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
