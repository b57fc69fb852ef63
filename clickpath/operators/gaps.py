"""Event gaps: the time between a customer's consecutive events, across sessions.

Gaps guide the choice of the session timeout.  Per customer, all event times are
sorted (repeats included); each event's gap is the exact time since the previous one,
null for the first.  Within a tie one event gets the gap to the earlier time and the
others 0, so the multiset of gaps does not depend on tie order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.config import HISTOGRAM_BIN_MICROS, MICROS_PER_MINUTE
from clickpath.functions.bins import histogram
from clickpath.functions.timecols import micros_between, micros_to_minutes
from clickpath.operators.timeline import bucket_table, device_key, with_previous, with_previous_end

# Rows are sorted within one-minute buckets of a customer's timeline.
GAP_SORT_WIDTH_MICROS = MICROS_PER_MINUTE


def event_gaps(events: DataFrame, width_micros: int = GAP_SORT_WIDTH_MICROS) -> DataFrame:
    """``customer_id, timestamp, gap_micros, gap_minutes`` for every clean event."""
    ev = events.select("customer_id", "timestamp")
    g = with_previous(ev, ["customer_id"], "timestamp", [], [], width_micros)
    micros = micros_between(F.col("prev_timestamp"), F.col("timestamp"))
    return g.select(
        "customer_id",
        "timestamp",
        micros.alias("gap_micros"),
        micros_to_minutes(micros).alias("gap_minutes"),
    )


def gap_histogram(events: DataFrame) -> DataFrame:
    """Gap counts in the 120 twenty-second bins, without sorting any events.

    Events are combined into 20-second buckets per customer (one bin wide).  Every gap
    inside a bucket is under 20 seconds, so a bucket of ``n`` events adds ``n - 1`` to bin
    0; the gap into each bucket is the exact time from the previous bucket's last event.
    """
    return bucket_histogram(with_previous_end(bucket_table(events.select("customer_id", "timestamp"), HISTOGRAM_BIN_MICROS)))


def bucket_histogram(b: DataFrame) -> DataFrame:
    """The gaps in and before each of the given 20-second buckets, which carry the gap before them."""
    boundary = b.where(F.col("b_gap").isNotNull()).select(F.col("b_gap").alias("m"), F.lit(1).alias("w"))
    inner = b.where(F.col("b_events") > 1).select(F.lit(0).cast("long").alias("m"), (F.col("b_events") - 1).alias("w"))
    return histogram(boundary.unionByName(inner), "m", weight=F.col("w"))


def device_switch_gaps(events: DataFrame, width_micros: int = GAP_SORT_WIDTH_MICROS) -> DataFrame:
    """Gaps (``gap_micros``) at which a customer's user agent changes.

    Events are ordered by time, id, then user agent (null first, then binary order); a
    switch is an event whose agent differs from the previous event's, null equal only
    to null.
    """
    ev = events.select("customer_id", "timestamp", "id", device_key(F.col("user_agent")).alias("_dk"))
    p = with_previous(ev, ["customer_id"], "timestamp", ["id", "_dk"], ["_dk"], width_micros)
    switched = p.where(F.col("prev__dk").isNotNull() & (F.col("prev__dk") != F.col("_dk")))
    return switched.select(micros_between(F.col("prev_timestamp"), F.col("timestamp")).alias("gap_micros"))


def device_switch_histogram(events: DataFrame) -> DataFrame:
    return histogram(device_switch_gaps(events), "gap_micros")
