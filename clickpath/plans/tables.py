"""Input tables of a folder, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators.clean import clean_events, clean_product_events
from clickpath.sources.tracker import (
    read_feed_files,
    read_feed_lines,
    read_shared_clickstream,
    read_shop_orders,
    read_tracker_events,
)


def path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def tracker_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_tracker_events(spark, path(folder, "shop_events"))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events of the folder's tracker events."""
    return clean_events(tracker_events(spark, folder))


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events with their product and slot."""
    return clean_product_events(tracker_events(spark, folder))


def shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_shop_orders(spark, path(folder, "shop_orders"))


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_lines(spark, path(folder, "feed_lines"))


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_files(spark, path(folder, "feed_files"))


def shared_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    return read_shared_clickstream(spark, path(folder, "events"))
