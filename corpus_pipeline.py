"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is stored and read
again as the next stage's documents.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.config import run_dir
from clickpath.llm import exact_dedup, packing, private_data, simhash, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity chain rejects go."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each set of equal texts stays."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.drop_near_copies(docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data is replaced by its kind, and ``n_chars`` follows the new text."""
    return private_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every character that is left gets its place in a training sequence; each piece comes with its text."""
    return packing.with_texts(packing.pack_documents(docs), docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("private_data", redact_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is stored in the shared folder."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number}_{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
