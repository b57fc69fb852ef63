"""The timeout study: gap and duration distributions that guide the choice of timeout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.config import DEFAULT_TIMEOUT_MINUTES, run_dir
from clickpath.functions.bins import histogram
from clickpath.functions.timecols import minutes_to_micros
from clickpath.operators import gaps as G
from clickpath.operators import sessions as S
from clickpath.operators.timeline import bucket_table, with_previous_end
from clickpath.plans import tables
from clickpath.plans.metrics import SWEEP
from clickpath.sources import store


def event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return G.event_gaps(tables.clean(spark, folder)).select("customer_id", "timestamp", "gap_minutes")


def gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return G.gap_histogram(tables.clean(spark, folder))


def shared_events_gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return G.gap_histogram(tables.shared_clickstream(spark, folder))


def duration_histogram(spark: SparkSession, folder: str, timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    return histogram(S.sessions(tables.clean(spark, folder), timeout_minutes), "duration_micros")


def timeout_grid(spark: SparkSession) -> DataFrame:
    """One row per timeout of the sweep."""
    return spark.createDataFrame([(t,) for t in SWEEP], "timeout_minutes INT")


def sweep_histograms(events: DataFrame) -> DataFrame:
    """Duration histograms for every timeout of the sweep, from one pass over the events."""
    s = S.sweep_sessions(events, SWEEP)
    return histogram(s, "duration_micros", groups=timeout_grid(events.sparkSession))


def timeout_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return sweep_histograms(tables.clean(spark, folder))


def timeout_study(spark: SparkSession, folder: str) -> DataFrame:
    """Gap histogram and the sweep's duration histograms, written as two tables.

    Both are computed from one clean-event DataFrame; the returned rows are the two
    tables read back, tagged by ``histogram``.
    """
    events = tables.clean(spark, folder)
    base = run_dir(spark, "timeout_study")
    store.write_parquet(G.gap_histogram(events), f"{base}/gap_histogram")
    store.write_parquet(sweep_histograms(events), f"{base}/duration_histograms", partition_by=None)
    gap = spark.read.parquet(f"{base}/gap_histogram").select(
        F.lit("gap").alias("histogram"), F.lit(None).cast("int").alias("timeout_minutes"), "*"
    )
    dur = spark.read.parquet(f"{base}/duration_histograms").select(F.lit("duration").alias("histogram"), "*")
    return gap.unionByName(dur)


def timeout_comparison(spark: SparkSession, folder: str) -> DataFrame:
    s = S.sweep_sessions(tables.clean(spark, folder), SWEEP)
    n = F.count(F.lit(1))
    found = s.groupBy("timeout_minutes").agg(
        n.alias("sessions"),
        (F.count_if(F.col("duration_micros") < 60_000_000) / n).alias("share_under_1_minute"),
        (F.count_if(F.col("duration_micros") >= 30 * 60_000_000) / n).alias("share_30_minutes_or_more"),
    )
    # Every timeout has a row, also when there is no session.
    return timeout_grid(spark).join(found, "timeout_minutes", "left").fillna(0, ["sessions"])


def timeout_stability_search(
    spark: SparkSession, folder: str, lowest: int = 1, highest: int = 60, tolerance: float = 0.01
) -> DataFrame:
    """Shortest whole-minute timeout T with S(T) - S(T+1) < tolerance * S(T).

    S(T), the number of sessions at T, is the number of customers plus the number of
    gaps above T between one-minute buckets (no gap inside a bucket can exceed T), so
    every candidate is one conditional count in a single aggregate.
    """
    events = tables.clean(spark, folder)
    b = with_previous_end(bucket_table(events.select("customer_id", "timestamp"), minutes_to_micros(1)))
    ts = list(range(lowest, highest + 2))
    counts = b.agg(
        F.count_if(F.col("b_gap").isNull()).alias("_customers"),
        *[F.count_if(F.col("b_gap") > F.lit(minutes_to_micros(t))).alias(f"_g{t}") for t in ts],
    )
    s = {t: F.col("_customers") + F.col(f"_g{t}") for t in ts}
    chosen = F.lit(None).cast("int")
    chosen_s = F.lit(None).cast("long")
    chosen_next = F.lit(None).cast("long")
    for t in reversed(ts[:-1]):
        ok = (s[t] > 0) & ((s[t] - s[t + 1]) < F.lit(tolerance) * s[t])
        chosen = F.when(ok, F.lit(t)).otherwise(chosen)
        chosen_s = F.when(ok, s[t]).otherwise(chosen_s)
        chosen_next = F.when(ok, s[t + 1]).otherwise(chosen_next)
    return counts.select(
        chosen.alias("chosen_timeout_minutes"),
        chosen_s.cast("long").alias("sessions"),
        chosen_next.cast("long").alias("next_sessions"),
    )


def device_switch_gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return G.device_switch_histogram(tables.clean(spark, folder))
