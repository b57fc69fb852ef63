"""Streaming sessions, order metrics and gap histogram over arriving tracker events.

The stream reads delivered tracker events, in arrival order, with a declared schema.  *Late*
events -- those arriving more than the lateness bound after their event time, read as UTC -- go
to a side output and join no session.  Each batch combines its on-time events per customer and
time bucket and joins them to what earlier batches left open, by the same aggregates and windows
as the batch jobs.

The watermark trails the latest arrival by the lateness bound, so every later on-time event lies
at or after it.  What lies before it is final: a session whose end plus the timeout has been
passed is emitted once, and so are the gaps of a passed bucket.  What a batch must know of the
past is kept as a small table: the open sessions, the buckets of the last 40 minutes and, for the
order metrics, the lengths of the sessions of customers who have not bought yet.  When the session
of a first purchase closes, these lengths are counted, so no closed session is read again.

What has been read so far is what was emitted plus what is open.  After any run it equals the
batch result over the same on-time events, and the input needs no closing event: the next run goes
on where this one ended.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.config import (
    DEFAULT_TIMEOUT_MINUTES,
    HISTOGRAM_BIN_MICROS,
    HISTOGRAM_BINS,
    LATENESS_BOUND_MINUTES,
    PURCHASE_EVENT,
)
from clickpath.functions.counted_medians import CELLS, COUNTS, cell_counts, counted_medians, value_counts
from clickpath.functions.timecols import epoch_micros, micros_between, micros_to_minutes, minutes_to_micros
from clickpath.operators.clean import clean_events
from clickpath.operators.gaps import bucket_histogram
from clickpath.operators.purchases import METRIC_NAMES
from clickpath.operators.sessions import Measure, purchase_measures, summarize
from clickpath.operators.timeline import bucket_start, bucket_table, with_previous_end
from clickpath.schema import TRACKER_EVENT
from clickpath.sources import store

SESSION = (
    "customer_id STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, event_count BIGINT, "
    "purchase_time TIMESTAMP_NTZ, purchase_count BIGINT, received_at TIMESTAMP"
)
BUCKET = "customer_id STRING, b_start TIMESTAMP_NTZ, b_end TIMESTAMP_NTZ, b_events BIGINT, received_at TIMESTAMP, counted BOOLEAN"
# What sessions and gaps are made of.
SESSION_EVENT = ("customer_id", "event_type", "timestamp", "received_at")
GAP_EVENT = ("customer_id", "timestamp", "received_at")
# The length of a session before the first purchase, or that the customer has bought.
HISTORY = "customer_id STRING, micros BIGINT, bought BOOLEAN"
VISITS, MINUTES = 0, 1
METRICS = dict(zip((VISITS, MINUTES), METRIC_NAMES))


class TrackerStream:
    """Sessions, order metrics and the gap histogram maintained over a stream of events.

    ``root`` holds the checkpoints and every output, each under ``<name>/batch=<id>``, which a
    batch replayed after a restart overwrites: ``late`` (side output), ``sessions`` (closed
    sessions), ``metrics`` (the two medians over the closed sessions after each batch, with
    ``counts`` and ``cells``, from which they are read) and ``gaps`` (each batch's share of the
    histogram).  Every output costs what arrives and what is open; the medians also read the values
    close to the middle.  Sessions get their numbers when they are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES,
        lateness_minutes: float = LATENESS_BOUND_MINUTES,
        purchase_event: str = PURCHASE_EVENT,
        outputs: tuple[str, ...] = ("late", "sessions", "metrics", "gaps"),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.timeout = minutes_to_micros(timeout_minutes)
        self.lateness = minutes_to_micros(lateness_minutes)
        self.measures = [*purchase_measures(purchase_event), Measure("received_at", F.max("received_at").alias("received_at"), "max")]
        self.outputs = outputs
        self.writer = uuid.uuid4().hex

    def run(self, source: str) -> None:
        """Process every Parquet file of tracker events under ``source`` not yet processed."""
        raw = self.spark.readStream.schema(TRACKER_EVENT).parquet(source)
        cleaned = clean_events(raw, keep=("received_at",))
        late = F.unix_micros("received_at") - epoch_micros(F.col("timestamp")) > self.lateness
        on_time = cleaned.where(~late)
        # A batch is handed over as finished rows, so columns that it does not use must be left out before.
        queries = []
        if "late" in self.outputs:
            queries.append(self._start(cleaned.where(late), "late", self._write("late")))
        if "sessions" in self.outputs or "metrics" in self.outputs:
            queries.append(self._start(on_time.select(*SESSION_EVENT), "sessions", self._write_sessions))
        if "gaps" in self.outputs:
            queries.append(self._start(on_time.select(*GAP_EVENT), "gaps", self._write_gaps))
        for query in queries:
            query.awaitTermination()

    def _start(self, stream: DataFrame, name: str, sink: Callable[[DataFrame, int], None]):
        writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{self.root}/checkpoints/{name}")
        return writer.trigger(availableNow=True).start()

    def _write(self, name: str) -> Callable[[DataFrame, int], None]:
        return lambda df, batch_id: df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")

    # -- what a batch leaves for the next one ------------------------------------
    def _keep(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Keep ``rows`` for the next batch, in the place of those that this stream kept two batches ago.

        A batch replayed after a restart so finds what the batch before it kept.  One row tells the batch.
        """
        batch = F.lit(batch_id).cast("long").alias("batch")
        rows = rows.select("*", batch).unionByName(self.spark.range(1).select(batch), allowMissingColumns=True)
        store.write_parquet(rows, f"{self.root}/open/{name}/writer={self.writer}/turn={batch_id % 2}", "overwrite")

    def _kept(self, name: str, schema: str, batch_id: int | None = None) -> DataFrame:
        """What the given batch kept, by default the latest one."""
        path, places = f"{self.root}/open/{name}", "batch BIGINT, writer STRING, turn INT"
        found = store.read_if_written(self.spark, path, f"{schema}, {places}")
        if found is not None:
            marks = found.where("customer_id is null" if batch_id is None else f"customer_id is null and batch = {batch_id}")
            last = marks.select("batch", "writer", "turn").orderBy(F.desc("batch")).first()
            if last is not None:
                rows = self.spark.read.schema(schema).parquet(f"{path}/writer={last.writer}/turn={last.turn}")
                return rows.where("customer_id is not null")
        return self.spark.createDataFrame([], schema)

    def _passed(self, rows: DataFrame) -> int:
        """The watermark after the arrivals of ``rows``, in epoch microseconds."""
        latest = rows.agg(F.unix_micros(F.max("received_at"))).first()[0]
        return (latest or 0) - self.lateness

    # -- batches -----------------------------------------------------------------
    def _write_sessions(self, arrived: DataFrame, batch_id: int) -> None:
        spans = bucket_table(arrived, self.timeout, aggs=[m.bucket for m in self.measures]).drop("bucket")
        still = self._kept("sessions", SESSION, batch_id - 1)
        still = still.withColumnsRenamed({"session_start": "b_start", "session_end": "b_end", "event_count": "b_events"})
        found = self._joined(spans.unionByName(still)).persist()
        try:
            final = epoch_micros(F.col("session_end")) + self.timeout < self._passed(found)
            self._write("sessions")(found.where(final), batch_id)
            self._keep("sessions", found.where(~final), batch_id)
        finally:
            found.unpersist()
        if "metrics" in self.outputs:
            self._write_metrics(self.spark.read.schema(SESSION).parquet(f"{self.root}/sessions/batch={batch_id}"), batch_id)

    def _joined(self, spans: DataFrame) -> DataFrame:
        """Sessions of spans of events, which may overlap and hold no break themselves."""
        upto = Window.partitionBy("customer_id").orderBy("b_start")
        ended = F.max("b_end").over(upto.rowsBetween(Window.unboundedPreceding, -1))
        apart = spans.withColumn("_apart", micros_between(ended, F.col("b_start")) > self.timeout)
        numbered = apart.withColumn("session_id", F.count_if("_apart").over(upto))
        return summarize(numbered, measures=self.measures).select(*_names(SESSION))

    def _write_metrics(self, closed: DataFrame, batch_id: int) -> None:
        found = _before_purchase(self._kept("customers", HISTORY, batch_id - 1), closed).persist()
        try:
            self._write("counts")(value_counts(_order_values(found)), batch_id)
            self._keep("customers", found.where("bought or not counted").select(*_names(HISTORY)), batch_id)
        finally:
            found.unpersist()
        counts = self._read("counts", COUNTS).where(F.col("batch") <= batch_id)
        cells = cell_counts(counts.where(F.col("batch") == batch_id))
        if batch_id > 0:
            earlier = self.spark.read.schema(CELLS).parquet(f"{self.root}/cells/batch={batch_id - 1}")
            cells = cell_counts(cells.unionByName(earlier))
        self._write("cells")(cells, batch_id)
        cells = self.spark.read.schema(CELLS).parquet(f"{self.root}/cells/batch={batch_id}")
        self._write("metrics")(counted_medians(cells, counts, METRICS), batch_id)

    def _write_gaps(self, arrived: DataFrame, batch_id: int) -> None:
        time, one = F.col("timestamp"), F.lit(1).cast("long")
        events = arrived.select(
            "customer_id", time.alias("b_start"), time.alias("b_end"), one.alias("b_events"), "received_at", F.lit(False).alias("counted")
        )
        found = _with_gaps(events.unionByName(self._kept("gaps", BUCKET, batch_id - 1))).persist()
        try:
            passed = self._passed(found)
            final = F.col("bucket") + HISTOGRAM_BIN_MICROS < passed
            self._write("gaps")(bucket_histogram(found.where(final & ~F.col("counted"))), batch_id)
            # A bucket that has been counted still matters while the gap after it can lie within the histogram.
            near = epoch_micros(F.col("b_end")) >= passed - (HISTOGRAM_BINS + 1) * HISTOGRAM_BIN_MICROS
            kept = found.where(near | ~final).withColumn("counted", F.col("counted") | final)
            self._keep("gaps", kept.select(*_names(BUCKET)), batch_id)
        finally:
            found.unpersist()

    # -- results -----------------------------------------------------------------
    def _read(self, name: str, schema: str) -> DataFrame:
        found = store.read_if_written(self.spark, f"{self.root}/{name}", f"{schema}, batch BIGINT")
        return self.spark.createDataFrame([], f"{schema}, batch BIGINT") if found is None else found

    def sessions(self) -> DataFrame:
        """Every session so far; those that ended last may still grow."""
        found = self._read("sessions", SESSION).drop("batch").unionByName(self._kept("sessions", SESSION))
        return found.select(
            "customer_id",
            F.row_number().over(Window.partitionBy("customer_id").orderBy("session_start")).alias("session_id"),
            "session_start",
            "session_end",
            micros_to_minutes(_length()).alias("duration_minutes"),
            "event_count",
        )

    def metrics(self) -> DataFrame:
        """The two order metrics over every session so far; needs the ``metrics`` output."""
        cells, counts = self._read("cells", CELLS), self._read("counts", COUNTS).drop("batch")
        latest = cells.agg(F.max("batch")).first()[0]
        cells = cells.where(F.col("batch") == F.lit(latest)).drop("batch")
        # Of customers whose first purchase lies in an open session, the sessions up to it count too.
        still = _before_purchase(self._kept("customers", HISTORY), self._kept("sessions", SESSION))
        still = value_counts(_order_values(still))
        return counted_medians(cells.unionByName(cell_counts(still)), counts.unionByName(still), METRICS)

    def gap_histogram(self) -> DataFrame:
        """The gap histogram over all events so far."""
        still = bucket_histogram(_with_gaps(self._kept("gaps", BUCKET)).where("not counted"))
        passed = self._read("gaps", "bin INT, lower_minutes DOUBLE, upper_minutes DOUBLE, frequency BIGINT").drop("batch")
        bins = passed.unionByName(still).groupBy("bin", "lower_minutes", "upper_minutes")
        return bins.agg(F.sum("frequency").alias("frequency"))

    def late_events(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/late").drop("batch")


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _length() -> Column:
    return micros_between(F.col("session_start"), F.col("session_end"))


def _with_gaps(parts: DataFrame) -> DataFrame:
    """Parts of buckets put together, each bucket with the gap before it."""
    buckets = parts.groupBy("customer_id", bucket_start(F.col("b_start"), HISTOGRAM_BIN_MICROS).alias("bucket")).agg(
        F.min("b_start").alias("b_start"),
        F.max("b_end").alias("b_end"),
        F.sum("b_events").alias("b_events"),
        F.max("received_at").alias("received_at"),
        F.max("counted").alias("counted"),
    )
    return with_previous_end(buckets)


def _before_purchase(known: DataFrame, sessions: DataFrame) -> DataFrame:
    """What is ``known`` of customers (see ``HISTORY``) after further ``sessions``, and what is now ``counted``.

    A first purchase among the sessions counts the lengths of all that start before it.
    """
    rows = sessions.select(
        "customer_id", _length().alias("micros"), F.lit(False).alias("bought"), "session_start", "purchase_time"
    ).unionByName(known, allowMissingColumns=True)
    customer = Window.partitionBy("customer_id")
    first, earlier = F.min("purchase_time").over(customer), F.max("bought").over(customer)
    rows = rows.withColumns({"first": first, "earlier": earlier}).where("bought or not earlier")
    counts = ~F.col("earlier") & F.col("first").isNotNull() & F.coalesce(F.col("session_start") < F.col("first"), F.lit(True))
    buys = F.col("bought") | F.coalesce(F.col("purchase_time") == F.col("first"), F.lit(False))
    rows = rows.select("customer_id", "micros", buys.alias("bought"), counts.alias("counted"), "first")
    return rows.where("bought or counted or first is null").drop("first")


def _order_values(found: DataFrame) -> DataFrame:
    """``metric, value``: the visits of each buyer, and the minutes of each of them, from the ``counted`` lengths."""
    counted = found.where("counted")
    visits = counted.groupBy("customer_id").agg(F.count(F.lit(1)).cast("double").alias("value"))
    minutes = counted.select(F.lit(MINUTES).alias("metric"), micros_to_minutes(F.col("micros")).alias("value"))
    return visits.select(F.lit(VISITS).alias("metric"), "value").unionByName(minutes)
