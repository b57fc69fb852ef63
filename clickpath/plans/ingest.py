"""Feed ingest: landed JSON Lines into the sessionized events table, one file at a time.

A store is a folder (normally under the shared ``spark.checkpoint.dir``) holding

* ``events/run=<run>/part=<n>``  the sessionized events of some customers, as a run wrote them,
* ``parsed/run=<run>/part=<n>``  the events of the files that a run was the first to see,
* ``shared/run=<run>``           the ids that those files share with each other or with earlier files,
* ``checks/run=<run>``           the rules that those files break by themselves,
* ``quarantine/run=<run>``       their rejected lines with their reason,
* ``files/run=<run>``            every file's decision as of that run, with its load time,
* ``refused/run=<run>``          the ids for which files were refused as of that run,
* ``commits``                    one row per finished run: which run holds each part of the events table.

Customers are dealt to a fixed number of parts by a hash.  A run parses only files not seen before,
looks up only their ids among earlier ones, and writes only the parts in which a customer's events
change; the other parts stay where earlier runs put them.  A file that lands late keeps its place in
landed order: where it changes the decision on later files, their customers' parts are written anew too.
A file counts as seen once its lines have landed, whatever the manifest says, and a run with no new
file changes nothing.

A run becomes current only when its commit row is written, so a run stopped anywhere leaves the
previous table current and the next run redoes the work.  A store with a name also publishes the table as
a catalog view, which moves to the new parts after the commit: a query by name sees the old table
or the new one.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.config import DEFAULT_TIMEOUT_MINUTES, run_dir
from clickpath.operators import feed
from clickpath.operators import loading as L
from clickpath.operators.sessions import sessionize
from clickpath.plans import tables
from clickpath.plans.metrics import metrics_of_events
from clickpath.schema import CLEAN_COLUMNS, EVENTS_TABLE_DDL, ORDER_METRIC_COLUMNS, STORED_COLUMNS
from clickpath.sources import store
from clickpath.sources.tracker import read_jsonl_files

COMMITS_SCHEMA = "run STRING, parts MAP<INT, STRING>, committed_at TIMESTAMP"
FILES_SCHEMA = "file STRING, sound BOOLEAN, accepted BOOLEAN, loaded_at TIMESTAMP, run STRING"
SHARED_SCHEMA = "id BIGINT, file STRING, events BIGINT, run STRING"
VIOLATIONS_SCHEMA = "file STRING, violation STRING, rows BIGINT, run STRING"
PARSED_SCHEMA = (
    "file STRING, line_no BIGINT, id BIGINT, event_type STRING, timestamp TIMESTAMP_NTZ, customer_id STRING, "
    "user_agent STRING, ip STRING, query STRING, page STRING, referrer STRING, run STRING, part INT"
)
# Parts of an events table; choose more for a large one, so that a part stays near 1 GB.
PARTS = 16


class FeedStore:
    """The events table of one feed, loaded incrementally and restartably.

    ``parts`` counts for a new store; an existing one keeps its number.  With a ``name``, the
    current table can be queried by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES,
        parts: int = PARTS,
        name: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.timeout_minutes = timeout_minutes
        self.parts = parts
        self.name = name

    # -- reading -----------------------------------------------------------------
    def _read(self, table: str, schema: str) -> DataFrame:
        """A table of the store (empty before anything was written to it), runs without a commit included."""
        found = store.read_if_written(self.spark, f"{self.root}/{table}", schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def _commits(self) -> list:
        """The finished runs, latest last: one small row for each load there has been."""
        return self._read("commits", COMMITS_SCHEMA).orderBy("run").collect()

    def current_version(self) -> str | None:
        """The name of the latest finished run that changed anything."""
        commits = self._commits()
        return commits[-1].run if commits else None

    def events(self, customer_id: str | None = None) -> DataFrame:
        """The current events table (empty before the first run), or one customer's events.

        A customer's events are read from their part alone, whose files are sorted by customer.
        """
        commits = self._commits()
        parts = commits[-1].parts if commits else {}
        table = self._read("events", f"{EVENTS_TABLE_DDL}, run STRING, part INT")
        if customer_id is not None:
            part = self.spark.range(1).select(_part(F.lit(customer_id), len(parts) or 1)).first()[0]
            parts = {k: run for k, run in parts.items() if k == part}
            table = table.where(F.col("customer_id") == customer_id)
        return table.where(_in_parts(parts)).select(*STORED_COLUMNS)

    def file_log(self) -> DataFrame:
        """Every file seen so far: whether it was accepted, and when it was loaded."""
        log = self._read("files", FILES_SCHEMA).where(F.col("run") == F.lit(self.current_version()))
        return log.select("file", "accepted", "loaded_at")

    def violations(self) -> DataFrame:
        """The rules that the refused files break, with the number of events that do."""
        return self._violations([c.run for c in self._commits()])

    def _violations(self, runs: list[str]) -> DataFrame:
        committed = F.col("run").isin(runs)
        refused = self._read("refused", VIOLATIONS_SCHEMA).where(F.col("run") == F.lit(runs[-1] if runs else None))
        own = self._read("checks", VIOLATIONS_SCHEMA).where(committed)
        return own.unionByName(refused).drop("run")

    # -- loading -----------------------------------------------------------------
    def load(self, lines: DataFrame, files: DataFrame) -> DataFrame:
        """Load every landed file not yet loaded; returns the current events table.

        ``files`` is the manifest of everything landed so far, which gives the order of the files.
        """
        commits = self._commits()
        runs = [c.run for c in commits]
        parts = dict(commits[-1].parts) if commits else {}
        previous = self._read("files", FILES_SCHEMA).where(F.col("run") == F.lit(runs[-1] if runs else None)).drop("run")
        if runs:
            lines = lines.join(previous.select("file"), "file", "left_anti")
        if not lines.isEmpty():
            self._load_new(lines, files, runs, parts or dict.fromkeys(range(self.parts), ""), previous)
        self.publish()
        return self.events()

    def _load_new(self, lines: DataFrame, files: DataFrame, runs: list[str], parts: dict[int, str], previous: DataFrame) -> None:
        run = f"r{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        write = lambda df, table: store.write_parquet(df, f"{self.root}/{table}/run={run}")
        own = F.col("run") == run

        classified = feed.classify_lines(lines).checkpoint()
        new = feed.kept_line_events(classified).withColumn("part", _part(F.col("customer_id"), len(parts)))
        _together(
            lambda: write(feed.rejected_lines(classified), "quarantine"),
            lambda: self._write_parts(new, "parsed", run),
        )
        parsed = self._read("parsed", PARSED_SCHEMA)
        earlier = parsed.where(F.col("run").isin(runs)) if runs else None
        _together(
            lambda: write(L.intrinsic_violations(parsed.where(own)), "checks"),
            lambda: write(L.shared_ids(parsed.where(own), earlier), "shared"),
        )

        broken = self._read("checks", VIOLATIONS_SCHEMA).where(own).select("file", F.lit(False).alias("_sound")).distinct()
        seen = classified.select("file").distinct().join(broken, "file", "left")
        seen = seen.select("file", F.col("_sound").isNull().alias("sound"), F.current_timestamp().alias("loaded_at"))
        landed = files.groupBy("file").agg(F.min("landed_at").alias("landed_at"))
        log = previous.select("file", "sound", "loaded_at").unionByName(seen).join(landed, "file", "left")
        runs = [*runs, run]
        shared = self._read("shared", SHARED_SCHEMA).where(F.col("run").isin(runs)).drop("run").distinct()
        log = log.join(L.settle_files(log, shared), "file").checkpoint()
        _together(
            lambda: write(log.select("file", "sound", "accepted", "loaded_at"), "files"),
            lambda: write(L.known_id_violations(log, shared), "refused"),
            lambda: self._write_changed(log, previous, parts, runs),
        )
        commit = self.spark.createDataFrame([(run, parts)], "run STRING, parts MAP<INT, STRING>")
        commit = commit.withColumn("committed_at", F.current_timestamp())
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def _write_changed(self, log: DataFrame, previous: DataFrame, parts: dict[int, str], runs: list[str]) -> None:
        """Write the parts of the events table whose accepted files changed, and note the latest run as theirs."""
        parsed, run = self._read("parsed", PARSED_SCHEMA), runs[-1]
        changed = log.select("file", "accepted").join(previous.select("file", F.col("accepted").alias("_was")), "file", "left")
        changed = changed.where(F.col("accepted") != F.coalesce("_was", F.lit(False))).select("file")
        parsed = parsed.where(F.col("run").isin(runs))
        touched = [r.part for r in parsed.join(changed, "file", "left_semi").select("part").distinct().collect()]
        if touched:
            kept = parsed.where(F.col("part").isin(touched)).join(log.where("accepted").select("file"), "file", "left_semi")
            table = sessionize(kept.select(*CLEAN_COLUMNS), self.timeout_minutes)
            self._write_parts(table.withColumn("part", _part(F.col("customer_id"), len(parts))), "events", run)
        parts.update(dict.fromkeys(touched, run))

    def _write_parts(self, events: DataFrame, table: str, run: str) -> None:
        """Write events by part, each part in as many files as its size asks for, sorted by customer and time."""
        dealt = events.hint("rebalance", "part").sortWithinPartitions("part", "customer_id", "timestamp")
        store.write_parquet(dealt, f"{self.root}/{table}/run={run}", partition_by=["part"])

    def publish(self) -> None:
        """Create the named view if it is absent, or move it to the current table."""
        if self.name is None:
            return
        commits = self._commits()
        if commits and any(commits[-1].parts.values()):
            source = f"parquet.`{self.root}/events` WHERE {_in_parts_sql(commits[-1].parts)}"
            columns = ", ".join(STORED_COLUMNS)
        else:
            source = "range(0)"
            columns = ", ".join(f"CAST(NULL AS {c.split()[1]}) AS {c.split()[0]}" for c in EVENTS_TABLE_DDL.split(", "))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS SELECT {columns} FROM {source}")


def _together(*steps: Callable[[], None]) -> None:
    """Run steps that do not need each other at the same time, as most of a small load is waiting for jobs to start."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in [pool.submit(s) for s in steps]:
            step.result()


def _part(customer_id: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(customer_id), F.lit(parts)).cast("int").alias("part")


def _in_parts_sql(parts: dict[int, str]) -> str:
    """The condition for the folders that hold the table: for each run, the parts it was the last to write."""
    held: dict[str, list[int]] = {}
    for part, run in sorted(parts.items()):
        if run:
            held.setdefault(run, []).append(part)
    return " OR ".join(f"(run = '{r}' AND part IN ({', '.join(map(str, p))}))" for r, p in held.items()) or "false"


def _in_parts(parts: dict[int, str]) -> Column:
    return F.expr(_in_parts_sql(parts))


# -- jobs ---------------------------------------------------------------------------


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    """Classified lines, materialized once.

    The classification is one wide projection over the parsed variant; checkpointing it
    keeps the optimizer from copying that projection into every filter on ``outcome``,
    and gives the later steps a stable, recoverable input.
    """
    return feed.classify_lines(tables.feed_lines(spark, folder)).checkpoint()


def parse_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-typed JSON object line with the declared raw fields, anonymous ones included."""
    return feed.parsed_lines(_classified(spark, folder))


def clean_line_events(spark: SparkSession, folder: str) -> DataFrame:
    """Identified line events with a usable id and time, in the stored layout."""
    return feed.kept_line_events(_classified(spark, folder))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines with their reason, written to a quarantine table."""
    out = run_dir(spark, "rejected_lines")
    store.write_parquet(feed.rejected_lines(_classified(spark, folder)), out)
    return spark.read.parquet(out)


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    return feed.line_audit(_classified(spark, folder))


def landing_file_check(spark: SparkSession, folder: str) -> DataFrame:
    return feed.landing_check(tables.feed_lines(spark, folder), tables.feed_files(spark, folder))


RAW_EVENT_COLUMNS = (
    "file STRING, id BIGINT, type STRING, user_agent STRING, ip STRING, customer_id STRING, "
    "timestamp_text STRING, query STRING, page STRING, referrer STRING, product BIGINT, position BIGINT"
)


def rebuild_raw_event_table(
    spark: SparkSession, path: str, name: str = "raw_tracker_events", loads: int = 4
) -> DataFrame:
    """Drop and refill the catalog table ``name`` with every event of the JSON Lines files in ``path``.

    The files are appended in ``loads`` parts, dealt by a hash of their name; rejected lines go to a
    quarantine folder beside the table, each with its file and line number.  The table's files lie in a fresh folder, so dropping an
    earlier table of that name leaves that table's files alone.
    """
    out = run_dir(spark, name)
    store.drop_table(spark, name)
    store.create_table(spark, name, f"{out}/events", RAW_EVENT_COLUMNS)
    lines = read_jsonl_files(spark, path)
    for part in range(loads):
        classified = feed.classify_lines(lines.where(F.pmod(F.xxhash64("file"), F.lit(loads)) == part)).checkpoint()
        store.append_to_table(feed.parsed_lines(classified), name)
        store.write_parquet(feed.rejected_lines(classified), f"{out}/quarantine/load={part}")
    return spark.table(name)


def _loaded_store(spark: SparkSession, folder: str, job: str, name: str | None = None) -> FeedStore:
    fs = FeedStore(spark, run_dir(spark, job), name=name)
    fs.load(tables.feed_lines(spark, folder), tables.feed_files(spark, folder))
    return fs


def ingest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole landed feed into a new store and return its events table, also found as ``feed_events``."""
    return _loaded_store(spark, folder, "ingest_events", "feed_events").events()


def load_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per refused file, the violations that made the load refuse it."""
    return _loaded_store(spark, folder, "load_violations").violations()


def end_to_end_order_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed, then publish the order metrics from the stored table as JSON."""
    fs = _loaded_store(spark, folder, "end_to_end_order_metrics")
    return metrics_of_events(fs.events(), f"{fs.root}/metrics.json")


def daily_load_metrics(spark: SparkSession, folder: str, name: str = "daily_feed_events") -> DataFrame:
    """Load the feed day by day into the table ``name`` and keep the order metrics as of each day's end.

    One row per UTC date on which files landed: ``load_date``, its ``files``, those of them ``refused_files``,
    the ``events`` then in the table and the two medians.  Files missing from the manifest load last and
    have a null date.  A day's row is written once and does not change when later files land.
    """
    fs = FeedStore(spark, run_dir(spark, "daily_load_metrics"), name=name)
    lines, files = tables.feed_lines(spark, folder), tables.feed_files(spark, folder)
    day = (F.to_timestamp(F.lit("1970-01-01 00:00:00Z")), F.col("landed_at"))
    landed = files.withColumn("day", F.floor(F.timestamp_diff("HOUR", *day) / 24).cast("int"))
    unlisted = lines.join(files, "file", "left_anti").select("file").distinct()
    landed = landed.select("file", "landed_at", "day").unionByName(unlisted, allowMissingColumns=True).checkpoint()
    days = [r.day for r in landed.select("day").distinct().orderBy(F.asc_nulls_last("day")).collect()]

    def record(number: int, day: int | None, today: DataFrame, log: DataFrame, events: DataFrame) -> None:
        refused = today.join(log.where("not accepted"), "file", "left_semi")
        row = metrics_of_events(events).select(
            F.date_add(F.lit("1970-01-01").cast("date"), F.lit(day).cast("int")).alias("load_date"),
            F.lit(today.count()).cast("long").alias("files"),
            F.lit(refused.count()).cast("long").alias("refused_files"),
            F.lit(events.count()).cast("long").alias("events"),
            *ORDER_METRIC_COLUMNS,
        )
        store.write_parquet(row.coalesce(1), f"{fs.root}/metrics/{number}")

    # A load leaves the files of earlier tables alone, so a day's metrics are taken while later days load.
    with ThreadPoolExecutor(2) as pool:
        records = []
        for number, day in enumerate(days):
            today = landed.where(F.col("day").eqNullSafe(F.lit(day)))
            events = fs.load(lines.join(today, "file", "left_semi").select(*lines.columns), landed)
            records.append(pool.submit(record, number, day, today, fs.file_log(), events))
        for done in records:
            done.result()
    found = [f"{fs.root}/metrics/{number}" for number in range(len(days))]
    schema = "load_date DATE, files BIGINT, refused_files BIGINT, events BIGINT, " + ", ".join(f"{c} DOUBLE" for c in ORDER_METRIC_COLUMNS)
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)
