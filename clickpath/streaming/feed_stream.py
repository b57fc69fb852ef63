"""Streaming feed ingest: landed lines in, quarantine and deduplicated events out.

Lines arrive as files of ``file, line_no, value`` rows, in landed order.  Each
micro-batch classifies its lines exactly as the batch ingest does, writes rejected lines
with their reason to the quarantine, and keeps one event per id: the one from the earliest
file in landed order, then with the smallest line number.

A second stream reads these candidates and appends those whose id is new.  The ids seen so far
are in its state store, split by id over the executors, so a batch costs what it brings and never
reads earlier events.  It runs to its end after each batch of candidates, in which an id has one event;
the order in which Spark reads rows therefore cannot change which event stays.  A batch replayed
after a restart from the checkpoint offers the same candidates again, and they are no longer new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickpath.operators import feed
from clickpath.operators.loading import load_order
from clickpath.schema import FEED_LINE
from clickpath.sources import store

KEPT = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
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


class FeedStream:
    """Continuous, restartable ingest of landed feed lines."""

    def __init__(self, spark: SparkSession, root: str, manifest: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest = manifest.select("file", "landed_at")

    def start(self, source: str) -> StreamingQuery:
        """Process every Parquet file of lines under ``source`` not yet processed."""
        stream = self.spark.readStream.schema(FEED_LINE).parquet(source)
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        classified = feed.classify_lines(batch).persist()
        try:
            self._write(feed.rejected_lines(classified), "quarantine", batch_id)
            kept = feed.kept_line_events(classified).join(self.manifest, "file", "left")
            kept = kept.withColumn("_rank", F.struct(load_order(kept).alias("o"), F.col("line_no").alias("l")))
            first = kept.groupBy("id").agg(F.min("_rank").alias("_rank"))
            winners = kept.join(first, ["id", "_rank"], "left_semi").select(*KEPT.fieldNames())
            # A replay adds the same rows again and touches no file that the second stream may have planned.
            store.write_parquet(winners, f"{self.root}/candidates", "append")
        finally:
            classified.unpersist()
        self._append_new()

    def _append_new(self) -> None:
        """Append the candidates not yet looked at whose id no earlier batch kept."""
        new = self.spark.readStream.schema(KEPT).parquet(f"{self.root}/candidates").dropDuplicates(["id"])
        writer = new.writeStream.foreachBatch(lambda df, batch_id: self._write(df, "events", batch_id))
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoint_ids").trigger(availableNow=True)
        writer.start().awaitTermination()

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        store.write_parquet(df, f"{self.root}/{name}/batch={batch_id}", "overwrite")

    def events(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/events").drop("batch")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/quarantine")
