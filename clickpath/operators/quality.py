"""Data-quality views of the delivered tracker events: types, repeats, lateness, identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.config import LATENESS_BOUND_MINUTES, MICROS_PER_MINUTE, PURCHASE_EVENT
from clickpath.functions.timecols import epoch_micros
from clickpath.operators.clean import is_identified, usable_time_rows
from clickpath.schema import EVENT_PAYLOAD
from clickpath.sources import store

# So many ids at most are sent to every task, at about 50 bytes each.  With more, Spark chooses how to join them.
BROADCAST_IDS = 4_000_000


def event_type_profile(raw: DataFrame, purchase_event: str = PURCHASE_EVENT) -> DataFrame:
    """One row per exact type text (null its own group): rows, identified rows, purchase flag."""
    return raw.groupBy(F.col("type").alias("event_type")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_identified()).alias("identified_rows"),
    ).withColumn("is_purchase", F.coalesce(F.col("event_type") == F.lit(purchase_event), F.lit(False)))


def repeated_ids(raw: DataFrame) -> DataFrame:
    """Ids delivered on two or more rows, with their number of distinct versions.

    Versions are told apart by their arrival and 128 bits of the SHA-256 digest of the rest, so no payload is shuffled.
    """
    rest = F.to_json(F.struct(*[F.col(c) for c in raw.columns if c != "received_at"]))
    content = F.substring(F.unhex(F.sha2(rest, 256)), 1, 16)
    return (
        raw.where(F.col("id").isNotNull())
        .groupBy("id", "received_at", content.alias("content"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("id")
        .agg(
            F.sum("rows").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("rows") > 1)
        .withColumn("conflicting", F.col("versions") > 1)
        .select("id", "rows", "versions", "conflicting", "first_received", "last_received")
    )


def latest_version_key() -> Column:
    """Order of versions of one id: latest arrival, then greatest type, then greatest
    payload field by field; nulls lowest, strings in binary order."""
    return F.struct(F.col("received_at"), F.col("type"), F.col("event"))


def merge_versions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``current`` (both tracker-event tables keyed by id).

    Each id keeps its greatest version by :func:`latest_version_key`.  The rule is a
    maximum, so the result does not depend on how deliveries are split into batches or
    in which order they are merged, and merging a batch again changes nothing.
    """
    both = current.unionByName(batch).where(F.col("id").isNotNull())
    best = both.groupBy("id").agg(F.max(F.struct(latest_version_key().alias("k"), F.col("id").alias("i"))).alias("_m"))
    return best.select(
        "id",
        F.col("_m.k.type").alias("type"),
        F.col("_m.k.event").alias("event"),
        F.col("_m.k.received_at").alias("received_at"),
    )


def version_digest() -> Column:
    """64 bits that tell the versions of one id apart.  Hashing skips nulls, so each value is followed by whether it is null."""
    event = F.col("event")
    values = [F.col("received_at"), F.col("type"), *[event[name] for name in EVENT_PAYLOAD.fieldNames()]]
    return F.xxhash64(event.isNull(), *[part for value in values for part in (value, value.isNull())])


def merge_batch(current: DataFrame, batch: DataFrame, path: str) -> DataFrame:
    """``current``, a table keyed by id, after an upsert of ``batch``, storing only what changes under ``path``.

    The rows are those of :func:`merge_versions`.  Ids and digests tell which ids are new, which rows are
    stored already and which ids have several versions.  Whole rows are shuffled only for the last, so neither
    a new row nor one that is delivered again costs more than its id and digest.
    """
    batch = batch.where(F.col("id").isNotNull())
    known, added = [
        rows.select("id", version_digest().alias("digest"), F.lit(stored).alias("stored"))
        for rows, stored in ((current, True), (batch, False))
    ]
    found = known.unionByName(added).groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("stored").alias("stored"), F.min("digest").alias("low"), F.max("digest").alias("high")
    )
    kind = F.when(F.col("rows") == 1, "new").when(F.col("stored") & (F.col("low") == F.col("high")), "stored").otherwise("several")
    ids = found.where("rows > 1 or not stored").select("id", kind.alias("kind")).persist()
    try:
        counts = {row["kind"]: row["count"] for row in ids.groupBy("kind").count().collect()}
        new, several = counts.get("new", 0), counts.get("several", 0)
        if not new and not several:
            return current
        others = sum(counts.values()) - new
        if new < others:
            changed = _with_ids(batch, ids.where("kind = 'new'"), new, "left_semi")
        else:
            changed = _with_ids(batch, ids.where("kind != 'new'"), others, "left_anti")
        if several:
            open_ids = ids.where("kind = 'several'")
            store.write_parquet(open_ids.select("id"), f"{path}/replaced")
            versions = [_with_ids(rows, open_ids, several, "left_semi") for rows in (current, batch)]
            changed = changed.unionByName(merge_versions(*versions))
        store.write_parquet(changed, f"{path}/rows")
    finally:
        ids.unpersist()
    spark = batch.sparkSession
    if several:
        current = _with_ids(current, spark.read.schema("id BIGINT").parquet(f"{path}/replaced"), several, "left_anti")
    return current.unionByName(spark.read.schema(batch.schema).parquet(f"{path}/rows"))


def _with_ids(rows: DataFrame, ids: DataFrame, count: int, how: str) -> DataFrame:
    """The ``rows`` with (``left_semi``) or without (``left_anti``) one of the ``count`` ids."""
    ids = ids.select("id")
    return rows.join(F.broadcast(ids) if count <= BROADCAST_IDS else ids, "id", how)


def _delay_micros() -> Column:
    """Arrival delay: ``received_at`` minus the event time read as UTC, in microseconds."""
    return F.unix_micros(F.col("received_at")) - epoch_micros(F.col("_event_time"))


def late_arrivals(raw: DataFrame, bound_minutes: float = LATENESS_BOUND_MINUTES) -> DataFrame:
    """Per event date: rows, rows later than the bound, rows arriving before their time,
    and the largest delay in minutes."""
    rows = usable_time_rows(raw).withColumn("_delay", _delay_micros())
    return rows.groupBy(F.to_date("_event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > F.lit(int(bound_minutes * MICROS_PER_MINUTE))).alias("late_rows"),
        F.count_if(F.col("_delay") < 0).alias("early_rows"),
        (F.max("_delay") / F.lit(float(MICROS_PER_MINUTE))).alias("max_delay_minutes"),
    )


def identification_by_day(raw: DataFrame) -> DataFrame:
    """Per event date: rows, identified rows, anonymous rows and rows without an IP."""
    rows = usable_time_rows(raw)
    cid = F.col("event")["customer-id"]
    return rows.groupBy(F.to_date("_event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_identified()).alias("identified"),
        F.count_if(F.col("event").isNull() | cid.isNull()).alias("anonymous"),
        F.count_if(cid.isNotNull() & F.col("event")["ip"].isNull()).alias("no_ip"),
    )
