"""Readers for the tracker's delivered events, the JSON Lines landing and its manifest.

Every reader declares its schema, so Parquet scans prune columns and push filters
down without ever sampling the data to infer types.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.config import run_dir
from clickpath.schema import FEED_FILE, FEED_LINE, SHOP_ORDER, TRACKER_EVENT


def read_tracker_events(spark: SparkSession, path: str) -> DataFrame:
    """Nested tracker events (``id, type, event{...}, received_at``) from Parquet."""
    return spark.read.schema(TRACKER_EVENT).parquet(path)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON Lines, one row per physical line (``file, line_no, value``)."""
    return spark.read.schema(FEED_LINE).parquet(path)


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """The landing manifest, one row per landed file."""
    return spark.read.schema(FEED_FILE).parquet(path)


def read_shop_orders(spark: SparkSession, path: str) -> DataFrame:
    """The order system's records, one row per order."""
    return spark.read.schema(SHOP_ORDER).parquet(path)


def read_jsonl_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON Lines files as ``file, line_no, value`` rows, large files split over tasks.

    ``path`` is a folder of files, which may lie in folders of their own, or a single file.  ``file`` is a
    file's path within the folder; files in a folder ``file=<name>`` are that ``name``.  A line ends at a line
    feed only, and an empty folder gives no rows.

    A task that reads a block of a file does not know how many lines come before it.  The lines are
    therefore stored once, under the shared folder, with their order within their block; the blocks are
    counted, and each block starts after the lines of the earlier ones.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    out = run_dir(spark, "landed_lines")
    lines.select(
        _file_name(path).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    ).write.parquet(out)
    lines = spark.read.schema("file STRING, block BIGINT, place BIGINT, value STRING").parquet(out)

    blocks = lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    line_no = F.col("before") + F.col("place") - F.col("first") + 1
    return lines.join(blocks, ["file", "block"]).select("file", line_no.alias("line_no"), "value")


def _file_name(path: str) -> Column:
    """The name of the file that a line is read from, below ``path``."""
    root = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", path).strip("/")
    # Spark gives the path as a URI, in which a plus sign stands for itself.
    found = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.substring_index(found, f"/{root}/", -1) if root else found
    named = F.regexp_extract(below, r"(?:^|/)file=([^/]+)/", 1)
    decoded = F.url_decode(F.replace(named, F.lit("+"), F.lit("%2B")))
    return F.when(named != "", decoded).when(below == found, F.col("_metadata.file_name")).otherwise(below)


def read_shared_clickstream(spark: SparkSession, path: str) -> DataFrame:
    """The shared generic ``events`` table read as clean clickstream events.

    ``customer_id`` is the decimal text of ``user_id`` and ``timestamp`` is ``ts``;
    columns the generic table lacks are null.  Rows without a user or time are
    dropped; repeats are kept.  Its purchase type is ``purchase``, which callers pass
    to the purchase-aware operators.
    """
    ev = spark.read.parquet(path)
    return ev.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        F.col("event_id").alias("id"),
        F.col("event_type"),
        F.col("ts").cast("timestamp_ntz").alias("timestamp"),
        F.col("user_id").cast("string").alias("customer_id"),
        F.lit(None).cast("string").alias("user_agent"),
        F.lit(None).cast("string").alias("ip"),
        F.lit(None).cast("string").alias("query"),
        F.lit(None).cast("string").alias("page"),
        F.lit(None).cast("string").alias("referrer"),
    )


# Purchase type of the shared generic events table.
SHARED_PURCHASE_TYPE = "purchase"
