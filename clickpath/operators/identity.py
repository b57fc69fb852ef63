"""Anonymous events given to the customer who logs in on the same device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.config import DEFAULT_TIMEOUT_MINUTES
from clickpath.operators import sessions as S
from clickpath.operators.clean import clean_events, flatten_events

DEVICE = ["ip", "user_agent"]


def identify_anonymous_events(raw: DataFrame, timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """Clean events and the anonymous events of their devices, in sessions over both.

    A device is an IP address with a user agent.  It belongs to a customer if nobody else has logged in
    on it; anonymous events on shared or unknown devices are left out.  ``was_anonymous`` marks the
    events that got their customer from the device.
    """
    known = clean_events(raw)
    owners = (
        known.where("ip <> '' and user_agent <> ''")
        .groupBy(*DEVICE)
        .agg(F.min("customer_id").alias("customer_id"), F.max("customer_id").alias("other"))
        .where("customer_id = other")
        .drop("other")
    )
    nameless = flatten_events(raw.where(F.col("event").isNotNull() & F.col("event")["customer-id"].isNull()))
    nameless = nameless.where("id is not null and timestamp is not null").drop("customer_id").join(owners, DEVICE)
    events = known.withColumn("was_anonymous", F.lit(False)).unionByName(
        nameless.withColumn("was_anonymous", F.lit(True))
    )
    return S.with_session_ids(events, timeout_minutes=timeout_minutes).select(
        *known.columns, "was_anonymous", "session_id"
    )
