"""Sessions: split each customer's timeline where the inactivity gap exceeds a timeout.

Rule: per customer, in time order, ``session_id`` starts at 1 and rises by one at each
event whose gap to the customer's previous event is *strictly greater* than the timeout,
measured in exact microseconds.  Tied events share a session; midnight, device, IP and
purchases never split one.

The work runs on time buckets of width equal to the timeout (see
:mod:`clickpath.operators.timeline`): events are first combined per
``(customer, bucket)``, session ids are numbered over buckets, and sessions are
aggregated from buckets.  Per-event ids are joined back on ``(customer, bucket)``.  Many
timeouts can be evaluated in one pass over the same bucket table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.config import DEFAULT_TIMEOUT_MINUTES, PURCHASE_EVENT
from clickpath.functions.timecols import micros_between, micros_to_minutes, minutes_to_micros
from clickpath.operators.timeline import bucket_table, running_count, with_bucket, with_previous_end
from clickpath.schema import STORED_COLUMNS


@dataclass(frozen=True)
class Measure:
    """A per-session value built from an associative per-bucket aggregate.

    ``bucket`` is evaluated per ``(customer, bucket)``; ``merge`` (``min``, ``max`` or
    ``sum``) folds the bucket values of one session.
    """

    name: str
    bucket: Column
    merge: str = "min"

    def merged(self) -> Column:
        fn = {"min": F.min, "max": F.max, "sum": F.sum}[self.merge]
        return fn(self.name).alias(self.name)


def purchase_measures(purchase_event: str = PURCHASE_EVENT) -> list[Measure]:
    """The session's earliest purchase time and its number of purchase events."""
    is_purchase = F.col("event_type") == F.lit(purchase_event)
    return [
        Measure("purchase_time", F.min(F.when(is_purchase, F.col("timestamp"))).alias("purchase_time"), "min"),
        Measure("purchase_count", F.count_if(is_purchase).alias("purchase_count"), "sum"),
    ]


def entry_measure(column: str) -> Measure:
    """``column`` of the session's first event: earliest time, then smallest id.

    Rows still tied give their smallest non-null value.  A struct minimum does this and
    is associative: ``(timestamp, id, value is null, value)``.
    """
    key = F.struct(
        F.col("timestamp").alias("t"),
        F.col("id").alias("i"),
        F.col(column).isNull().alias("n"),
        F.col(column).alias("v"),
    )
    return Measure(f"_entry_{column}", F.min(key).alias(f"_entry_{column}"), "min")


def exit_measure(column: str) -> Measure:
    """``column`` of the session's last event: latest time, then largest id.

    Rows still tied give their largest value; a null loses to any value because a null
    struct field orders first.  The struct maximum ``(timestamp, id, value)`` is associative.
    """
    key = F.struct(F.col("timestamp").alias("t"), F.col("id").alias("i"), F.col(column).alias("v"))
    return Measure(f"_exit_{column}", F.max(key).alias(f"_exit_{column}"), "max")


def timeout_width(timeouts_minutes: Sequence[float]) -> int:
    """Bucket width for a set of timeouts: the shortest one, so no bucket holds a break."""
    width = minutes_to_micros(min(timeouts_minutes))
    if width < 1:
        raise ValueError("timeouts must be positive")
    return width


def number_buckets(
    buckets: DataFrame,
    timeouts_minutes: Sequence[float],
    names: Sequence[str],
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Session id columns for bucket rows, one per timeout."""
    b = with_previous_end(buckets, keys)
    for minutes, name in zip(timeouts_minutes, names):
        b = b.withColumn(name, running_count(F.col("b_gap") > F.lit(minutes_to_micros(minutes)), keys))
    return b


def summarize(
    numbered: DataFrame,
    keys: Sequence[str] = ("customer_id",),
    session_col: str = "session_id",
    measures: Sequence[Measure] = (),
    outer: Sequence[str] = (),
) -> DataFrame:
    """Fold numbered buckets into sessions: start, end, exact duration and event count."""
    s = numbered.groupBy(*outer, *keys, session_col).agg(
        F.min("b_start").alias("session_start"),
        F.max("b_end").alias("session_end"),
        F.sum("b_events").alias("event_count"),
        *[m.merged() for m in measures],
    )
    micros = micros_between(F.col("session_start"), F.col("session_end"))
    return s.withColumn("duration_micros", micros).withColumn(
        "duration_minutes", micros_to_minutes(F.col("duration_micros"))
    )


def sessions(
    events: DataFrame,
    timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES,
    measures: Sequence[Measure] = (),
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """One row per ``(customer_id, session_id)`` with ``session_start``, ``session_end``,
    ``duration_micros``, ``duration_minutes``, ``event_count`` and any extra measures."""
    buckets = bucket_table(events, timeout_width([timeout_minutes]), keys, [m.bucket for m in measures])
    numbered = number_buckets(buckets, [timeout_minutes], ["session_id"], keys)
    return summarize(numbered, keys, "session_id", measures)


def sweep_sessions(
    events: DataFrame,
    timeouts_minutes: Sequence[int],
    measures: Sequence[Measure] = (),
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Sessions at several timeouts in one pass, tagged with ``timeout_minutes`` (INT).

    One bucket table (width: the shortest timeout) and one sort serve every timeout; the
    bucket rows are then expanded once per timeout and folded into sessions.
    """
    timeouts = list(timeouts_minutes)
    names = [f"_sid_{i}" for i in range(len(timeouts))]
    buckets = bucket_table(events, timeout_width(timeouts), keys, [m.bucket for m in measures])
    numbered = number_buckets(buckets, timeouts, names, keys)
    per_timeout = F.explode(
        F.array(
            *[
                F.struct(F.lit(int(t)).alias("timeout_minutes"), F.col(n).alias("session_id"))
                for t, n in zip(timeouts, names)
            ]
        )
    ).alias("_t")
    cols = [*keys, "b_start", "b_end", "b_events", *[m.name for m in measures]]
    long = numbered.select(*cols, per_timeout).select(*cols, "_t.timeout_minutes", "_t.session_id")
    return summarize(long, keys, "session_id", measures, outer=["timeout_minutes"])


def with_session_ids(
    events: DataFrame, rows: DataFrame | None = None, timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES
) -> DataFrame:
    """``rows`` (by default all events) with the ``session_id`` (INT) they have in the timeline of ``events``.

    ``rows`` may be any selection of the events that keeps ``customer_id`` and ``timestamp``.
    """
    width = timeout_width([timeout_minutes])
    ids = number_buckets(bucket_table(events, width), [timeout_minutes], ["session_id"])
    ids = ids.select("customer_id", "bucket", "session_id")
    return with_bucket(events if rows is None else rows, width).join(ids, ["customer_id", "bucket"]).drop("bucket")


def sessionize(events: DataFrame, timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """Every clean event with its ``session_id`` (INT), repeats kept, stored column order."""
    return with_session_ids(events, timeout_minutes=timeout_minutes).select(*STORED_COLUMNS)


def session_summary(events: DataFrame, timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """The published session summary columns."""
    return sessions(events, timeout_minutes).select(
        "customer_id", "session_id", "session_start", "session_end", "duration_minutes", "event_count"
    )


def session_table(
    events: DataFrame,
    timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES,
    purchase_event: str = PURCHASE_EVENT,
) -> DataFrame:
    """Session summary plus purchase count and the first event's page and referrer."""
    ms = purchase_measures(purchase_event) + [entry_measure("page"), entry_measure("referrer")]
    s = sessions(events, timeout_minutes, ms)
    return s.select(
        "customer_id",
        "session_id",
        "session_start",
        "session_end",
        "duration_minutes",
        "event_count",
        F.col("purchase_count").cast("long").alias("purchase_count"),
        F.col("_entry_page")["v"].alias("entry_page"),
        F.col("_entry_referrer")["v"].alias("entry_referrer"),
    )


def sessions_of_table(
    sessionized: DataFrame,
    purchase_event: str = PURCHASE_EVENT,
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Sessions of an already sessionized table, one per ``(customer_id, session_id)``.

    A plain grouped aggregate: Spark combines each session map-side, so even a session
    holding a large share of all rows never reaches one task as rows.
    """
    is_purchase = F.col("event_type") == F.lit(purchase_event)
    s = sessionized.groupBy(*keys, "session_id").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        F.min(F.when(is_purchase, F.col("timestamp"))).alias("purchase_time"),
        F.count_if(is_purchase).alias("purchase_count"),
    )
    micros = micros_between(F.col("session_start"), F.col("session_end"))
    return s.withColumn("duration_micros", micros).withColumn(
        "duration_minutes", micros_to_minutes(F.col("duration_micros"))
    )
