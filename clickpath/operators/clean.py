"""Cleaning of delivered tracker events into the stored column layout.

An event is *identified* when its payload carries both a customer id and an IP.
Identified events with a usable id and time are clean; identified events without
one are quarantined with a reason.  Anonymous events are neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.timecols import parse_event_time
from clickpath.schema import CLEAN_COLUMNS


def customer_id_text() -> Column:
    """The payload's customer id as decimal text (0 gives '0')."""
    return F.col("event")["customer-id"].cast("string")


def is_identified() -> Column:
    """Customer id and IP both present; a null payload is not identified."""
    ev = F.col("event")
    return F.coalesce(ev["customer-id"].isNotNull() & ev["ip"].isNotNull(), F.lit(False))


def flatten_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten nested events to the stored columns, parsing the event time.

    Text columns are copied unchanged; unusable times become null.  ``keep`` names raw
    columns to carry along (such as ``received_at``).

    The time is a generated column, so it is parsed once for each event.  Spark would copy the
    expression of a plain column into every later filter on the time, and parse it there again.
    """
    ev = F.col("event")
    flat = raw.select(
        *[F.col(c) for c in keep],
        F.col("id"),
        F.col("type").alias("event_type"),
        ev["timestamp"].alias("_time"),
        customer_id_text().alias("customer_id"),
        ev["user-agent"].alias("user_agent"),
        ev["ip"].alias("ip"),
        ev["query"].alias("query"),
        ev["page"].alias("page"),
        ev["referrer"].alias("referrer"),
    )
    parsed = flat.select("*", F.explode(F.array(parse_event_time(F.col("_time")))).alias("timestamp"))
    return parsed.select(*keep, *CLEAN_COLUMNS)


def clean_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Identified events with a non-null id and a usable time, one row per input row."""
    flat = flatten_events(raw.where(is_identified() & F.col("id").isNotNull()), keep)
    return flat.where(F.col("timestamp").isNotNull()).select(*CLEAN_COLUMNS, *keep)


def clean_product_events(raw: DataFrame) -> DataFrame:
    """Clean events with the ``product`` they concern and the ``position`` of a recommended one."""
    ev = F.col("event")
    raw = raw.withColumns({"product": ev["product"], "position": ev["position"]})
    return clean_events(raw, keep=("product", "position"))


def rejected_events(raw: DataFrame) -> DataFrame:
    """Identified events that cannot be stored, with ``missing_id`` or ``bad_timestamp``."""
    ev = F.col("event")
    parsed = parse_event_time(ev["timestamp"])
    rej = raw.where(is_identified()).where(F.col("id").isNull() | parsed.isNull())
    return rej.select(
        F.col("id"),
        customer_id_text().alias("customer_id"),
        ev["timestamp"].alias("timestamp_text"),
        F.col("received_at"),
        F.when(F.col("id").isNull(), F.lit("missing_id")).otherwise(F.lit("bad_timestamp")).alias("reason"),
    )


def usable_time_rows(raw: DataFrame) -> DataFrame:
    """All delivered rows, identified or not, whose event time is usable, with it parsed."""
    return raw.withColumn("_event_time", parse_event_time(F.col("event")["timestamp"])).where(
        F.col("_event_time").isNotNull()
    )
