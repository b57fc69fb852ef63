"""Time buckets: how a customer's timeline is split so that no task holds a whole customer.

A customer's events are grouped into fixed-width buckets of event time.  When the
bucket width is at most the inactivity timeout, no gap *inside* a bucket can exceed
the timeout, so session breaks can only fall between buckets.  Sessionizing then works
on one row per ``(customer, bucket)`` -- a partial aggregate computed map-side before
any shuffle -- and the per-customer window runs over at most ``time span / width`` rows,
however many events a busy customer sends.  The same argument holds for any break rule
that needs a minimum gap (the device-switch rule, histogram bins).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.timecols import epoch_micros, micros_between


def bucket_start(ts: Column, width_micros: int) -> Column:
    """Start, in epoch microseconds, of the ``width_micros`` bucket holding ``ts``.

    ``pmod`` keeps the flooring exact for any sign, so every bucket is exactly
    ``width_micros`` wide.
    """
    t = epoch_micros(ts)
    return t - F.pmod(t, F.lit(int(width_micros)))


def with_bucket(df: DataFrame, width_micros: int, ts: str = "timestamp", out: str = "bucket") -> DataFrame:
    return df.withColumn(out, bucket_start(F.col(ts), width_micros))


def bucket_table(
    events: DataFrame,
    width_micros: int,
    keys: Sequence[str] = ("customer_id",),
    aggs: Sequence[Column] = (),
    ts: str = "timestamp",
) -> DataFrame:
    """One row per ``(keys, bucket)``: first and last time, event count and extra aggregates.

    Only associative aggregates belong here, so Spark combines them map-side before the
    shuffle (a hot key sends one row per bucket and mapper, not its events).
    """
    return (
        with_bucket(events, width_micros, ts=ts)
        .groupBy(*keys, "bucket")
        .agg(
            F.min(ts).alias("b_start"),
            F.max(ts).alias("b_end"),
            F.count(F.lit(1)).alias("b_events"),
            *aggs,
        )
    )


def with_previous_end(buckets: DataFrame, keys: Sequence[str] = ("customer_id",), out: str = "b_gap") -> DataFrame:
    """Add the exact microseconds from the previous bucket's last event to this bucket's first.

    Null for a key's first bucket.
    """
    w = Window.partitionBy(*keys).orderBy("bucket")
    return buckets.withColumn(out, micros_between(F.lag("b_end").over(w), F.col("b_start")))


def running_count(flag: Column, keys: Sequence[str], order: str = "bucket") -> Column:
    """1 + the number of true flags up to and including this row, per key, as INT."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (F.lit(1) + F.sum(F.coalesce(flag, F.lit(False)).cast("long")).over(w)).cast("int")


def device_key(ua: Column) -> Column:
    """A non-null key that orders and compares user agents exactly, null first.

    A null agent gives 'n'; an agent ``a`` gives 'v' || a.  The map is one-to-one and keeps
    binary order, so it can be used in joins and windows where nulls must be one device.
    """
    return F.coalesce(F.concat(F.lit("v"), ua), F.lit("n"))


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str],
    width_micros: int,
    out: str = "rank",
) -> DataFrame:
    """1-based position of each row within its key, ordered by ``ts`` then ``tiebreak``.

    Computed in two levels so that a key with very many rows is not one task: rows are
    counted per ``(key, time bucket)``, the counts are summed over earlier buckets, and only
    rows of one bucket are sorted together.
    """
    keys = list(keys)
    b = with_bucket(df, width_micros, ts=ts, out="_rb")
    counts = b.groupBy(*keys, "_rb").agg(F.count(F.lit(1)).alias("_rc"))
    w = Window.partitionBy(*keys).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_ro", F.coalesce(F.sum("_rc").over(w), F.lit(0))).drop("_rc")
    inner = Window.partitionBy(*keys, "_rb").orderBy(ts, *tiebreak)
    ranked = b.withColumn("_rn", F.row_number().over(inner)).join(offsets, keys + ["_rb"])
    return ranked.withColumn(out, (F.col("_ro") + F.col("_rn")).cast("int")).drop("_rb", "_rn", "_ro")


def with_previous(
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str],
    carry: Sequence[str],
    width_micros: int,
    prefix: str = "prev_",
) -> DataFrame:
    """Add the previous row's ``ts`` and ``carry`` columns per key, in ``(ts, *tiebreak)`` order.

    Rows are sorted only within ``(key, time bucket)``.  The first row of a bucket takes the
    last row of the key's previous non-empty bucket, found from a per-bucket maximum of
    ``(ts, *tiebreak, *carry)`` that Spark combines before the shuffle.  The key's first row
    gets nulls.
    """
    keys = list(keys)
    order = [ts, *tiebreak]
    cols = [ts, *carry]
    ev = with_bucket(events, width_micros, ts=ts, out="_pb")
    w = Window.partitionBy(*keys, "_pb").orderBy(*order)
    for c in cols:
        ev = ev.withColumn(prefix + c, F.lag(c).over(w))
    ev = ev.withColumn("_pfirst", F.row_number().over(w) == 1)

    last_struct = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c).alias(c) for c in carry])
    last = with_bucket(events, width_micros, ts=ts, out="_pb").groupBy(*keys, "_pb").agg(F.max(last_struct).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_pb")
    last = last.withColumn("_plast", F.lag("_last").over(wb)).select(*keys, "_pb", "_plast")
    ev = ev.join(last, keys + ["_pb"])
    for c in cols:
        field = "_o0" if c == ts else c
        ev = ev.withColumn(prefix + c, F.when(F.col("_pfirst"), F.col("_plast")[field]).otherwise(F.col(prefix + c)))
    return ev.drop("_pb", "_pfirst", "_plast")
