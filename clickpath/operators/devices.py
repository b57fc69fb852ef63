"""Device policies for sessions.

* ``merge``  -- the default: devices, IPs and referrers never split a session.
* ``split``  -- each ``(customer, user agent)`` pair is its own timeline, sessionized by
  the timeout; the customer's device sessions are then numbered together by start time,
  then user agent (null first, then binary order).  Sessions of two devices may overlap.
* ``hybrid`` -- one timeline per customer, ordered by time, id and user agent; an event
  starts a session when its gap exceeds the timeout, or when its user agent differs from
  the previous event's and the gap is at least the switch window.

All three run on time buckets.  For ``hybrid`` the bucket width is the shorter of the
timeout and the switch window, so neither rule can fire inside a bucket and only the
first and last events of each bucket (struct minimum and maximum) are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.config import DEFAULT_TIMEOUT_MINUTES, SWITCH_WINDOW_MINUTES
from clickpath.functions.timecols import minutes_to_micros
from clickpath.operators.sessions import Measure, number_buckets, sessions, summarize, timeout_width
from clickpath.operators.timeline import (
    bucket_table,
    device_key,
    rank_within,
    running_count,
    with_bucket,
    with_previous_end,
)
from clickpath.schema import STORED_COLUMNS

POLICIES = ("merge", "split", "hybrid")


def _with_device(events: DataFrame) -> DataFrame:
    return events.withColumn("_dk", device_key(F.col("user_agent")))


def split_buckets(
    events: DataFrame,
    timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES,
    measures: Sequence[Measure] = (),
) -> tuple[DataFrame, DataFrame]:
    """Bucket rows with the customer-level ``session_id`` under the split policy, and the
    device sessions themselves (one row per session)."""
    width = timeout_width([timeout_minutes])
    keys = ["customer_id", "_dk"]
    buckets = bucket_table(_with_device(events), width, keys, [m.bucket for m in measures])
    numbered = number_buckets(buckets, [timeout_minutes], ["_dsid"], keys)
    device_sessions = summarize(numbered, keys, "_dsid", measures)
    ranked = rank_within(device_sessions, ["customer_id"], "session_start", ["_dk"], width, out="session_id")
    ids = ranked.select("customer_id", "_dk", "_dsid", "session_id")
    bucket_ids = numbered.join(ids, ["customer_id", "_dk", "_dsid"])
    return bucket_ids, ranked.drop("_dsid")


def _event_order() -> Column:
    """Timeline order of the hybrid policy as a comparable struct: time, id, device."""
    return F.struct(F.col("timestamp").alias("t"), F.col("id").alias("i"), F.col("_dk").alias("d"))


def hybrid_buckets(
    events: DataFrame,
    timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES,
    switch_minutes: float = SWITCH_WINDOW_MINUTES,
    measures: Sequence[Measure] = (),
) -> DataFrame:
    """Bucket rows with ``session_id`` under the hybrid policy."""
    width = timeout_width([timeout_minutes, switch_minutes])
    buckets = bucket_table(
        _with_device(events),
        width,
        ["customer_id"],
        [F.min(_event_order()).alias("_first"), F.max(_event_order()).alias("_last"), *[m.bucket for m in measures]],
    )
    w = Window.partitionBy("customer_id").orderBy("bucket")
    b = with_previous_end(buckets).withColumn("_prev_dk", F.lag(F.col("_last")["d"]).over(w))
    gap = F.col("b_gap")
    brk = (gap > F.lit(minutes_to_micros(timeout_minutes))) | (
        (F.col("_first")["d"] != F.col("_prev_dk")) & (gap >= F.lit(minutes_to_micros(switch_minutes)))
    )
    return b.withColumn("session_id", running_count(brk, ["customer_id"]))


def policy_sessions(
    events: DataFrame,
    policy: str,
    timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES,
    measures: Sequence[Measure] = (),
) -> DataFrame:
    """Sessions (``customer_id, session_id, session_start, session_end, duration_*,
    event_count`` and measures) under one device policy."""
    if policy == "merge":
        return sessions(events, timeout_minutes, measures)
    if policy == "split":
        return split_buckets(events, timeout_minutes, measures)[1].drop("_dk")
    if policy == "hybrid":
        return summarize(hybrid_buckets(events, timeout_minutes, measures=measures), ["customer_id"], "session_id", measures)
    raise ValueError(f"unknown device policy {policy!r}; expected one of {POLICIES}")


def sessionize_by_device(events: DataFrame, timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """Every clean event with its split-policy ``session_id``."""
    width = timeout_width([timeout_minutes])
    bucket_ids, _ = split_buckets(events, timeout_minutes)
    ev = with_bucket(_with_device(events), width)
    ids = bucket_ids.select("customer_id", "_dk", "bucket", "session_id")
    return ev.join(ids, ["customer_id", "_dk", "bucket"]).select(*STORED_COLUMNS)


def sessionize_hybrid(
    events: DataFrame,
    timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES,
    switch_minutes: float = SWITCH_WINDOW_MINUTES,
) -> DataFrame:
    """Every clean event with its hybrid-policy ``session_id``."""
    width = timeout_width([timeout_minutes, switch_minutes])
    ids = hybrid_buckets(events, timeout_minutes, switch_minutes).select("customer_id", "bucket", "session_id")
    return with_bucket(events, width).join(ids, ["customer_id", "bucket"]).select(*STORED_COLUMNS)
