"""Declared schemas.  Nothing in this package infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

# Payload of a tracker event, field names as the tracker sends them.
EVENT_PAYLOAD = T.StructType(
    [
        T.StructField("user-agent", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("customer-id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("product", T.LongType()),
        T.StructField("position", T.LongType()),
    ]
)

# A delivered tracker event (the shop_events table).
TRACKER_EVENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("event", EVENT_PAYLOAD),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# One physical line of a landed JSON Lines file.
FEED_LINE = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# The landing manifest, one row per landed file.
FEED_FILE = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("byte_count", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# An order as the shop's order system records it.
SHOP_ORDER = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("ordered_at", T.TimestampType()),
        T.StructField("amount_cents", T.LongType()),
    ]
)

# Columns of a clean event, in stored order.
CLEAN_COLUMNS = [
    "id",
    "event_type",
    "timestamp",
    "customer_id",
    "user_agent",
    "ip",
    "query",
    "page",
    "referrer",
]

CLEAN_EVENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("referrer", T.StringType()),
    ]
)

# The stored, sessionized events table.
STORED_COLUMNS = CLEAN_COLUMNS + ["session_id"]
SESSIONIZED_EVENT = T.StructType(
    CLEAN_EVENT.fields + [T.StructField("session_id", T.IntegerType())]
)

# DDL of the stored events table.
EVENTS_TABLE_DDL = (
    "id BIGINT, event_type STRING, timestamp TIMESTAMP_NTZ, customer_id STRING, "
    "user_agent STRING, ip STRING, query STRING, page STRING, referrer STRING, session_id INT"
)

# Session summaries.
SESSION_COLUMNS = [
    "customer_id",
    "session_id",
    "session_start",
    "session_end",
    "duration_minutes",
    "event_count",
]

HISTOGRAM_COLUMNS = ["bin", "lower_minutes", "upper_minutes", "frequency"]

ORDER_METRIC_COLUMNS = [
    "median_visits_before_order",
    "median_session_duration_minutes_before_order",
]
