"""Exact duplicates: documents whose texts are equal once white space is removed.

Texts are grouped by a 128-bit content hash and, within a hash, by their bytes, so two
different texts never share a group even if their hashes collide.  The grouping combines
copies before the shuffle: a text that a third of all documents repeat costs each task one
row.  Only digests are joined back to the documents, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.frames import documents, free_name, whole_text

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def squeezed(text: Column) -> Column:
    """The text without any ASCII white space."""
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", content_hash=F.md5) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Of equal texts, the one with
    the most characters before white space was removed stays, then the smallest id.  Null
    texts count as empty, and all texts without other characters are equal.  Rows that repeat
    an id are counted as rows of their own; all of them are kept if their id is.  Other
    columns are ignored.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        F.length(whole_text(text_column)).alias("n_chars"),
        squeezed(whole_text(text_column)).alias("content"),
    ).withColumns({"hash": content_hash("content"), "text_sha256": F.sha2("content", 256)})
    groups = (
        texts.groupBy("hash", "content", "text_sha256")
        .agg(F.min(F.struct(-F.col("n_chars"), "doc_id")).alias("best"), F.count("*").alias("group_size"))
        .select("hash", "text_sha256", F.col("best.doc_id").alias("keep_id"), "group_size")
    )
    return (
        texts.select("doc_id", "hash", "text_sha256")
        .join(groups, ["hash", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, with their own columns.

    A row that comes twice under one id stays once; rows of one id with different texts are different documents.
    """
    # Ids are compared as text beside a null mark, so that the rows need no second shuffle to find repeats.
    key, no_id, content = free_name(docs, "kept_id"), free_name(docs, "no_id"), free_name(docs, "content_hash")
    named = lambda c: {key: F.coalesce(F.col(c).cast("string"), F.lit("")), no_id: F.col(c).isNull()}
    kept = exact_groups(docs, id_column, text_column).where("kept").withColumns(named("doc_id")).select(key, no_id)
    found = docs.withColumns(named(id_column)).join(kept, [key, no_id], "left_semi")
    found = found.withColumn(content, F.md5(squeezed(whole_text(text_column)))).dropDuplicates([key, no_id, content])
    return found.select(*(F.col(f"`{c}`") for c in docs.columns))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents of a folder by equal text."""
    return exact_groups(documents(spark, folder))
