"""Exports and stored-table access: CSV, date-partitioned Parquet, SQL over the table, JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from clickpath.config import run_dir
from clickpath.operators import mixture as M
from clickpath.operators import gaps as G
from clickpath.operators.devices import sessionize_by_device as _by_device
from clickpath.operators.devices import sessionize_hybrid as _hybrid
from clickpath.operators.sessions import sessionize
from clickpath.plans import tables
from clickpath.schema import SESSIONIZED_EVENT, STORED_COLUMNS
from clickpath.sources import store

# CSV options under which every value reads back unchanged: quotes are doubled (so
# backslashes are plain text), white space is kept, null is an unquoted empty field and
# the empty string a quoted one, and timestamps keep their microseconds.
CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "multiLine": "true",
    "mode": "FAILFAST",
}

# On reading, a quoted empty field is first given this marker (a lone NUL character),
# then turned back into the empty string; an unquoted empty field is null.  Text made of
# NUL characters alone is written with one more, so that it cannot be taken for the marker.
_EMPTY_MARK = "\u0000"
_ONLY_MARKS = "^\\x00+$"


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to every string column."""
    return df.select(*(change(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes))


def write_csv(df: DataFrame, path: str) -> None:
    marked = _texts(df, lambda c: F.when(c.rlike(_ONLY_MARKS), F.concat(c, F.lit(_EMPTY_MARK))).otherwise(c))
    marked.write.mode("errorifexists").options(**CSV_OPTIONS).option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    return _texts(df, lambda c: F.when(c.rlike(_ONLY_MARKS), F.substring(c, 2, 2**31 - 1)).otherwise(c))


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sessionized events as header-less CSV and read them back."""
    out = run_dir(spark, "csv_export")
    write_csv(sessionize(tables.clean(spark, folder)).select(*STORED_COLUMNS), out)
    return read_csv(spark, out, SESSIONIZED_EVENT)


def write_by_date(events: DataFrame, path: str) -> None:
    """Replace the folder ``path`` by ``events``, partitioned by ``event_date``.

    Rows are dealt out by date first, with large dates split, so that a date gets few files.
    """
    dated = events.withColumn("event_date", F.to_date("timestamp")).hint("rebalance", "event_date")
    dated.write.mode("overwrite").partitionBy("event_date").parquet(path)


def partitioned_event_export(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionized events in a Parquet folder partitioned by event date, read back."""
    out = run_dir(spark, "partitioned_event_export")
    write_by_date(sessionize(tables.clean(spark, folder)), out)
    schema = StructType(SESSIONIZED_EVENT.fields + [StructField("event_date", DateType())])
    return spark.read.schema(schema).option("basePath", out).parquet(out)


def stored_events_view(spark: SparkSession, folder: str, view: str = "webshop_events") -> str:
    """Store the sessionized events and register them as a table named ``view``."""
    path = f"{run_dir(spark, 'stored_events')}/events"
    store.write_events_table(sessionize(tables.clean(spark, folder)), path)
    store.read_events_table(spark, path).createOrReplaceTempView(view)
    return view


# Question asked of the stored table when no SQL is given: how many sessions it holds.
DEFAULT_SCALAR_SQL = "SELECT count(DISTINCT customer_id, session_id) FROM webshop_events"


def scalar_sql_query(spark: SparkSession, folder: str, sql: str = DEFAULT_SCALAR_SQL) -> DataFrame:
    """Run caller-supplied SQL over the stored events table; the first cell as ``value``."""
    stored_events_view(spark, folder)
    return store.first_cell(spark, sql)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Append a sessionized events table to a SQL database over JDBC.

    Each partition is written in its own transaction, batched; validate first (see the
    feed store's checks), since a failure mid-write can leave some partitions written.
    """
    opts = {"batchsize": str(batch_size), **(properties or {})}
    df.select(*STORED_COLUMNS).write.mode("append").options(**opts).jdbc(url, table)


def sessionize_by_device(spark: SparkSession, folder: str) -> DataFrame:
    return _by_device(tables.clean(spark, folder))


def sessionize_hybrid(spark: SparkSession, folder: str) -> DataFrame:
    return _hybrid(tables.clean(spark, folder))


def gap_mixture_timeout(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a two-part normal mixture to log gaps; the crossing point is the timeout."""
    gaps = G.event_gaps(tables.clean(spark, folder)).where(F.col("gap_micros") > 0)
    spread = gaps.agg(F.min("gap_micros").alias("lo"), F.max("gap_micros").alias("hi")).first()
    cols = ["weight_1", "mean_1", "sd_1", "weight_2", "mean_2", "sd_2", "threshold_minutes"]
    schema = ", ".join(f"{c} DOUBLE" for c in cols)
    if spread is None or spread["lo"] is None or spread["lo"] == spread["hi"]:
        return spark.createDataFrame([tuple([None] * len(cols))], schema)
    import numpy as np

    hist = M.log_gap_histogram(gaps).collect()
    x = np.array([r["x"] for r in hist], dtype=float)
    n = np.array([r["n"] for r in hist], dtype=float)
    fit = M.fit_two_normals(x, n)
    if fit is None:
        return spark.createDataFrame([tuple([None] * len(cols))], schema)
    cross = M.crossing(*fit)
    threshold = None if cross is None else (10.0**cross) / 60.0
    return spark.createDataFrame([tuple(float(v) for v in fit) + (threshold,)], schema)
