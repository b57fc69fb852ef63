"""Document fingerprints from closed syncmers.

A text is read as pieces: its words.  Where no white space parts words, as in Chinese, Japanese or
Thai, a piece of ``PIECE_CHARS`` characters starts at every character.  Of the runs of ``RUN`` pieces,
those are chosen whose smallest piece (by hash) is the first or the last one.  The choice looks at
nothing outside the run, so the same passage gives the same anchors wherever it stands and
whatever surrounds it.  The fingerprint keeps the smallest hashes of a document's anchors, which
are a fair sample of its passages, and so the share of passages that two texts have in common can
be told from their fingerprints.  ``shared_passages`` compares all anchors with their positions instead.
It also finds a short passage in two long texts, and tells where it stands in each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.llm.frames import free_name, whole_text

PIECE_CHARS = 6
WORD_CHARS = 24  # anything longer without white space is not a word
RUN = 4
KEPT_ANCHORS = 64
# Matching anchors at most this many pieces apart belong to one passage, so that it survives a changed word.
PASSAGE_GAP = 12

# Characters of scripts that put no spaces between words.
_UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
_WORD = rf"(?<!\S)(?:[^\s{_UNSPACED}]{{1,{WORD_CHARS}}}|\S{{1,{PIECE_CHARS}}})(?!\S)"
# What is looked at is the piece; what is passed over is a whole word or else one character.
_PIECE = rf"(?=({_WORD}|\S{{{PIECE_CHARS}}}))(?:(?<!\S)\1(?!\S)|\S)"


def with_anchors(df: DataFrame, text_column: str, name: str) -> DataFrame:
    """Add ``name``: the hash of the chosen run that starts at each piece of the text, null where none does.

    The array's index is the piece's position.  A text with fewer than ``RUN`` pieces has one
    anchor, the whole sequence; a null text or one without words has none.
    """
    hashes = free_name(df, "piece_hashes")
    pieces = F.regexp_extract_all(whole_text(text_column), F.lit(_PIECE), F.lit(1))
    df = df.withColumn(hashes, F.transform(pieces, lambda p: F.xxhash64(p)))

    def anchor(first: Column, at: Column) -> Column:
        inner = [F.get(hashes, at + i) for i in range(1, RUN - 1)]
        last = F.get(hashes, at + RUN - 1)
        # Past the end of the text ``last`` is null, and so is the comparison's right-hand run.
        chosen = last.isNotNull() & (F.least(first, last) <= F.least(*inner))
        return F.when(chosen, positive(F.xxhash64(first, *inner, last)))

    positive = lambda hashed: hashed.bitwiseAND(F.lit((1 << 63) - 1))
    short = F.when(F.size(hashes) > 0, F.array(positive(F.xxhash64(hashes)))).otherwise(F.array().cast("array<bigint>"))
    return df.withColumn(name, F.when(F.size(hashes) < RUN, short).otherwise(F.transform(hashes, anchor))).drop(hashes)


def fingerprint(anchors: Column | str) -> Column:
    """The smallest anchors as fixed-length hexadecimal numbers in ascending order, without repeats."""
    smallest = F.slice(F.sort_array(F.array_distinct(F.array_compact(anchors))), 1, KEPT_ANCHORS)
    return F.lower(F.array_join(F.transform(smallest, lambda a: F.lpad(F.hex(a), 16, "0")), ""))


def likeness(a: str, b: str) -> Column:
    """The share of passages two fingerprints have in common, from 0 to 1.

    Among the smallest anchors of both texts together, those present in both are counted; the
    share is taken of the texts' mean size, so texts that agree in one half score about 0.5.  Two
    empty fingerprints are alike, an empty one and another are not.
    """
    keys = lambda c: F.regexp_extract_all(c, F.lit("(.{16})"), F.lit(1))
    joint = F.slice(F.sort_array(F.array_union(keys(a), keys(b))), 1, KEPT_ANCHORS)
    shared = F.size(F.array_intersect(F.array_intersect(joint, keys(a)), keys(b)))
    overlap = shared / F.greatest(F.size(joint), F.lit(1))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(2 * overlap / (1 + overlap))


def _placed_anchors(docs: DataFrame, id_name: str, at_name: str) -> DataFrame:
    anchors = with_anchors(docs.select("doc_id", "text"), "text", "anchors")
    # For a plain posexplode Spark would filter out empty arrays first, and hash all pieces anew for each of them.
    placed = anchors.select(F.col("doc_id").alias(id_name), F.posexplode_outer("anchors").alias(at_name, "anchor"))
    return placed.where("anchor is not null")


def shared_passages(queries: DataFrame, docs: DataFrame, min_anchors: int = 3) -> DataFrame:
    """Where passages of the ``queries`` stand in the ``docs`` (both ``doc_id, text``), by all anchors of both.

    Returns ``query_id, doc_id, query_start, doc_start, n_pieces, n_anchors``, with places counted in
    pieces.  A passage is a chain of anchors at the same distance in both texts.  An anchor that a query
    repeats is taken from its first place there, so each place in a document matches a query once
    and repetitive texts cannot multiply.  Chains of fewer than ``min_anchors`` are left out.  A document
    is not compared with itself; ids are taken as unique.  Null and empty texts have no passages.
    """
    wanted = _placed_anchors(queries, "query_id", "query_at")
    wanted = wanted.groupBy("query_id", "anchor").agg(F.min("query_at").alias("query_at"))
    met = _placed_anchors(docs, "doc_id", "doc_at").join(wanted, "anchor").where("query_id <> doc_id")
    diagonal = ["query_id", "doc_id", "lag"]
    met = met.select("query_id", "doc_id", (F.col("doc_at") - F.col("query_at")).alias("lag"), "doc_at")
    along = Window.partitionBy(*diagonal).orderBy("doc_at")
    starts = F.coalesce(F.col("doc_at") - F.lag("doc_at").over(along) > PASSAGE_GAP, F.lit(False)).cast("int")
    met = met.withColumn("starts", starts).withColumn("passage", F.sum("starts").over(along))
    found = met.groupBy(*diagonal, "passage").agg(
        F.min("doc_at").alias("doc_start"), F.max("doc_at").alias("doc_end"), F.count(F.lit(1)).alias("n_anchors")
    )
    return found.where(F.col("n_anchors") >= min_anchors).select(
        "query_id",
        "doc_id",
        (F.col("doc_start") - F.col("lag")).alias("query_start"),
        "doc_start",
        (F.col("doc_end") - F.col("doc_start") + RUN).alias("n_pieces"),
        "n_anchors",
    )
