"""Per-file, all-or-nothing acceptance of landed files into the events table.

Files load in landed order (``landed_at``, then name; files missing from the manifest
last, by name).  A file is refused whole when one of its kept events

* repeats an id within the file (``repeated_id``),
* has an id already stored by an earlier *accepted* file (``known_id``),
* has an event type or IP over 50 characters, or a customer id over 255
  (``long_event_type``, ``long_ip``, ``long_customer_id``; Unicode characters).

A refused file adds nothing and its ids do not count later.  Whether a file is
accepted depends on earlier decisions, but only through ids that occur in more than one
file.  Ids that occur in the same set of files are one claim, so a file and its retry share a single
claim however long they are.  One pass over the claims in load order then settles every file: the number
of Spark jobs does not depend on how files overlap.  The pass runs in one task, which reads a row per
file and claim, of files that overlap others only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.config import MAX_CUSTOMER_ID_CHARS, MAX_EVENT_TYPE_CHARS, MAX_IP_CHARS

VIOLATIONS = ("repeated_id", "known_id", "long_event_type", "long_ip", "long_customer_id")


def load_order(files: DataFrame) -> Column:
    """Comparable load-order key of a file: unlisted files last, then landed time, then name."""
    return F.struct(
        F.col("landed_at").isNull().alias("unlisted"),
        F.col("landed_at").alias("landed_at"),
        F.col("file").alias("file"),
    )


def intrinsic_violations(kept: DataFrame) -> DataFrame:
    """``file, violation, rows`` for the checks that need only the file itself."""
    repeated = (
        kept.groupBy("file", "id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .groupBy("file").agg(F.sum("n").alias("rows"))
        .select("file", F.lit("repeated_id").alias("violation"), "rows")
    )
    lengths = kept.groupBy("file").agg(
        F.count_if(F.char_length("event_type") > MAX_EVENT_TYPE_CHARS).alias("long_event_type"),
        F.count_if(F.char_length("ip") > MAX_IP_CHARS).alias("long_ip"),
        F.count_if(F.char_length("customer_id") > MAX_CUSTOMER_ID_CHARS).alias("long_customer_id"),
    )
    long_rows = lengths.select(
        "file",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("violation"), F.col(k).alias("rows")) for k in VIOLATIONS[2:]])
        ).alias("_k"),
    ).select("file", "_k.violation", "_k.rows").where(F.col("rows") > 0)
    return repeated.unionByName(long_rows.select("file", "violation", F.col("rows").cast("long").alias("rows")))


def shared_ids(new: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """``id, file, events`` for the ids of ``new`` events that occur in several files, ``earlier`` ones included."""
    held = new.groupBy("id", "file").agg(F.count(F.lit(1)).alias("events"))
    if earlier is not None:
        again = earlier.select("id", "file").join(new.select("id").distinct(), "id", "left_semi")
        held = held.unionByName(again.groupBy("id", "file").agg(F.count(F.lit(1)).alias("events")))
    several = held.groupBy("id").agg((F.min("file") < F.max("file")).alias("_several")).where("_several")
    return held.join(several, "id", "left_semi")


def settle_files(files: DataFrame, shared: DataFrame) -> DataFrame:
    """``file, accepted`` for every one of ``files`` (``file, sound, landed_at``).

    ``sound`` files break no rule by themselves; ``shared`` holds the ids that several files have.
    """

    def too_late(claims: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The files that come too late for one of their claims.

        Each row holds a file with all its claims, in load order; a file that finds all of them free takes them.
        """
        taken: set[str] = set()
        for batch in claims:
            refused = []
            for file, own in zip(batch["file"].to_pylist(), batch["claims"].to_pylist()):
                if taken.isdisjoint(own):
                    taken.update(own)
                else:
                    refused.append(file)
            yield pa.RecordBatch.from_pydict({"file": pa.array(refused, pa.string())})

    claims = shared.join(files.where("sound").select("file", load_order(files).alias("_ord")), "file")
    # Ids with the same files get the same claim.
    sets = claims.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("file")).alias("x"),
        F.bit_xor(F.xxhash64(F.lit("claim"), "file")).alias("y"),
    )
    sets = sets.where("n > 1").select("id", F.concat_ws(":", "n", "x", "y").alias("claim"))
    claims = claims.join(sets, "id").groupBy("_ord", "file").agg(F.collect_set("claim").alias("claims"))
    in_order = claims.repartition(1).sortWithinPartitions("_ord").select("file", "claims")
    refused = in_order.mapInArrow(too_late, "file STRING").withColumn("_refused", F.lit(True))
    return files.join(refused, "file", "left").select("file", (F.col("sound") & F.col("_refused").isNull()).alias("accepted"))


def known_id_violations(files: DataFrame, shared: DataFrame) -> DataFrame:
    """``file, violation, rows`` for refused files' events whose id an earlier accepted file stored."""
    holders = shared.join(files.select("file", "accepted", load_order(files).alias("_ord")), "file")
    stored = holders.where("accepted").select("id", F.col("_ord").alias("_by"))  # one file at most for each id
    known = holders.where("not accepted").join(stored, "id").where(F.col("_by") < F.col("_ord"))
    return known.groupBy("file").agg(F.sum("events").alias("rows")).select("file", F.lit("known_id").alias("violation"), "rows")
