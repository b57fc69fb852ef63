"""Best-fit packing of documents into training sequences of fixed length.

Longest first, every document goes into the open sequence with the least room that still
holds it and does not conflict with it.  Two documents conflict when they share a source or
a duplicate cluster, so no sequence repeats a text or is made of one source alone.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.exact_dedup import squeezed
from clickpath.llm.frames import cut_lineage, documents, whole_text

SEQUENCE_CHARS = 16_384
# Pieces packed together in one task; sequences never span two such groups.
GROUP_PIECES = 4_096

PACKED = (
    "doc_id long, piece int, start long, length long, pack long, sequence int, position int, sequence_length long"
)


def _numbers(values: pd.Series) -> list[int]:
    """A small number for each value; nulls conflict with nothing and get -1."""
    return pd.factorize(values)[0].tolist()


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin of each item; items come longest first, and -1 marks no source or no cluster."""
    bins: list[tuple[int, int]] = []  # (room left, bin), ascending: the successor of a length fits tightest
    held_sources: list[int] = []  # bitmaps, one bit per source or cluster
    held_clusters: list[int] = []
    placed = []
    for length, source, cluster in zip(lengths, sources, clusters):
        s, c = (1 << source if source >= 0 else 0), (1 << cluster if cluster >= 0 else 0)
        at = bisect_left(bins, (length, -1))
        while at < len(bins) and (held_sources[bins[at][1]] & s or held_clusters[bins[at][1]] & c):
            at += 1
        if at < len(bins):
            room, to = bins.pop(at)
        else:
            room, to = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_sources[to] |= s
        held_clusters[to] |= c
        if room > length:
            insort(bins, (room - length, to))
        placed.append(to)
    return placed


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    cluster: Column | None = None,
) -> DataFrame:
    """Assign every character of every document to a training sequence.

    Returns one row per piece: ``doc_id``, ``piece`` (0, 1, ...), ``start`` and ``length`` (in
    characters), the sequence (``pack`` and ``sequence`` together name it), the piece's
    ``position`` in it and the ``sequence_length``.  A document longer than ``capacity`` is cut
    into full pieces and a rest.  ``cluster`` names a document's duplicate cluster; by default
    equal texts are one.  A null source conflicts with nothing.  Null and empty texts are
    pieces of length 0.  Other columns are ignored.

    Documents are dealt at random into groups of about ``GROUP_PIECES`` pieces and packed per
    group, so a hot source is spread evenly and no group grows with the data.
    """
    text = whole_text(text_column)
    cluster = F.xxhash64(squeezed(text)) if cluster is None else cluster
    sizes = cut_lineage(
        docs.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.length(text).cast("long").alias("n_chars"),
            F.xxhash64(F.col(source_column)).alias("source"),
            F.col(source_column).isNull().alias("no_source"),
            F.when(F.length(text) > 0, F.xxhash64(cluster)).alias("cluster"),
        )
    )
    pieces = sizes.select(
        "doc_id",
        F.when(~F.col("no_source"), F.col("source")).alias("source"),
        "cluster",
        "n_chars",
        F.explode(
            F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("n_chars") / capacity).cast("int") - 1))
        ).alias("piece"),
    ).withColumn("start", F.col("piece") * F.lit(capacity).cast("long"))
    pieces = pieces.withColumn("length", F.least(F.lit(capacity), F.col("n_chars") - F.col("start")))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        rows["sequence"] = best_fit(
            rows["length"].tolist(), _numbers(rows["source"]), _numbers(rows["cluster"]), capacity
        )
        rows["position"] = rows.groupby("sequence").cumcount()
        rows["sequence_length"] = rows.groupby("sequence")["length"].transform("sum")
        return rows[[c.split()[0] for c in PACKED.split(", ")]]

    return (
        pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
        .select("doc_id", "piece", "start", "length", "pack", "source", "cluster")
        .groupBy("pack")
        .applyInPandas(pack, PACKED)
    )


def with_texts(
    packed: DataFrame, docs: DataFrame, capacity: int = SEQUENCE_CHARS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Add each piece's ``text`` to the result of ``pack_documents``; ids of ``docs`` must be unique.

    Documents are cut before they meet their places, so no row holds more than a piece.
    """
    text = whole_text(text_column)
    last = F.greatest(F.lit(0), F.ceil(F.length(text) / capacity).cast("int") - 1)
    pieces = docs.select(
        F.col(id_column).cast("long").alias("_id"), text.alias("_text"), F.explode(F.sequence(F.lit(0), last)).alias("_piece")
    )
    pieces = pieces.withColumn("text", F.substring("_text", F.col("_piece") * capacity + 1, F.lit(capacity))).drop("_text")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("piece") == F.col("_piece"))
    return packed.join(pieces, same).drop("_id", "_piece")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents of a folder."""
    return pack_documents(documents(spark, folder))
