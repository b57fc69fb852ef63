"""Sinks and stored tables: the sessionized events table, quarantines, exports.

Paths are always passed in by the caller (normally a run folder under the shared
``spark.checkpoint.dir``).  Nothing here deletes anything it did not create.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.schema import EVENTS_TABLE_DDL, SESSIONIZED_EVENT, STORED_COLUMNS

# The filter's size follows the number of customers in a file.
BLOOM_FILTER = {"parquet.bloom.filter.enabled#customer_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def write_parquet(
    df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None, **options: str
) -> None:
    writer = df.write.mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_events_table(events: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write sessionized events, sorted by customer and time within each file.

    A customer's rows may lie in several files.  A query for one customer skips the others by the
    dictionary of their customer ids or, where a file holds too many for one, by its Bloom filter.
    That takes no shuffle by customer, which would put a busy one's events into one task.
    """
    out = events.select(*STORED_COLUMNS).sortWithinPartitions("customer_id", "timestamp")
    write_parquet(out, path, mode, **BLOOM_FILTER)


def read_events_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SESSIONIZED_EVENT).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """A Parquet folder, or None if it does not exist yet; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def create_table(spark: SparkSession, name: str, location: str, columns: str = EVENTS_TABLE_DDL) -> None:
    """``CREATE TABLE IF NOT EXISTS`` at ``location``, by default with the sessionized events' columns."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")


def append_to_table(df: DataFrame, name: str) -> None:
    """Add rows to a named table, matching columns by name."""
    df.select(*df.sparkSession.table(name).columns).write.mode("append").insertInto(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """``DROP TABLE IF EXISTS``; an external table's files stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a small result as JSON objects with every key present, nulls included."""
    df.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def scalar_query(spark: SparkSession, sql: str):
    """Run caller-supplied SQL and return the first cell of its result (None if empty)."""
    row = spark.sql(sql).first()
    return None if row is None else row[0]


def first_cell(spark: SparkSession, sql: str) -> DataFrame:
    """The first cell of ``sql``'s result as a one-row DataFrame with column ``value``."""
    df = spark.sql(sql)
    return df.limit(1).select(F.col(df.columns[0]).alias("value"))
