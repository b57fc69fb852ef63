"""Defaults shared by every job, and the session-level settings they rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Inactivity timeout, in minutes, used when a caller does not pass one.
DEFAULT_TIMEOUT_MINUTES = 8

# The one event type that marks a purchase; matched exactly, never trimmed or case-folded.
PURCHASE_EVENT = "placed_order"

# Events that put a product into the cart and take it out, and those that open a recommended product.
CART_ADD_EVENT = "add_product_to_cart"
CART_REMOVE_EVENT = "remove_product_from_cart"
RECOMMENDATION_EVENTS = (
    "visit_related_product",
    "visit_recently_visited_product",
    "visit_personal_recommendation",
)

# Timeout study: candidate timeouts (whole minutes, both ends included).
SWEEP_MIN_MINUTES = 5
SWEEP_MAX_MINUTES = 10

# Histograms: 120 bins of 20 seconds covering 0 to 40 minutes.
HISTOGRAM_BINS = 120
HISTOGRAM_BIN_MICROS = 20_000_000

# Stored-table limits on text columns, in characters.
MAX_EVENT_TYPE_CHARS = 50
MAX_IP_CHARS = 50
MAX_CUSTOMER_ID_CHARS = 255

# Lateness bound for arrivals: an event is late when it arrives more than this after its time.
LATENESS_BOUND_MINUTES = 60

# Device policy: a device switch starts a session when it comes this many minutes or more
# after the previous event.
SWITCH_WINDOW_MINUTES = 2

MICROS_PER_MINUTE = 60_000_000

# Settings this package expects: AQE re-plans joins and coalesces partitions at run time,
# and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A job
    that needs scratch space must not pick a machine-local folder on its own, so an unset
    setting is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/clickpath/{job}/{uuid.uuid4().hex}"
