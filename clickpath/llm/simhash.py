"""Near duplicates by SimHash: fingerprints that differ in few bits are linked.

Links are found by multi-index hashing.  A fingerprint is cut into segments.  If two
fingerprints differ in few bits, at least one of their segments differs in very few, so a
lookup of every value in a small Hamming ball around each segment finds the pair, and the
complete distance decides.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.components import connected_components
from clickpath.llm.frames import cut_lineage, documents, free_name

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BITS = 64
# Fingerprints expected to share one segment value when the number of segments is chosen.
BUCKET_FILL = 16


def _fingerprint(text: str | None, width: int) -> int:
    """The SimHash of one text: ASCII lower case, words between ASCII white space."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(width, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), ">u8")
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """A text's 64-bit SimHash over word shingles, as a long.

    A bit is 1 if it is set in over half of the shingles' hashes, repeats included.  A text
    with fewer words than a shingle is one shingle; a null text or one without words gives 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([_fingerprint(t.as_py(), shingle_words) for t in batch], pa.int64())

    return fingerprints(text)


def _segments(count: int, max_bits: int) -> list[tuple[int, int, int]]:
    """``(shift, width, radius)`` of each segment for ``count`` different fingerprints.

    The more segments, the fewer lookups; but a segment value must stay rare.  The radii add
    up to ``max_bits + 1`` less the number of segments: were every segment further apart than
    its radius, the whole would differ in more than ``max_bits`` bits.
    """
    number = max(m for m in range(1, max(2, max_bits) + 1) if m <= 2 or count <= BUCKET_FILL << (BITS // m))
    spare = max(0, max_bits + 1 - number)
    edges = [BITS * i // number for i in range(number + 1)]
    return [
        (low, high - low, spare // number + (i < spare % number))
        for i, (low, high) in enumerate(itertools.pairwise(edges))
    ]


def _ball(width: int, radius: int) -> list[int]:
    """Every bit pattern of ``width`` bits with at most ``radius`` ones."""
    return [
        sum(1 << b for b in bits) for r in range(radius + 1) for bits in itertools.combinations(range(width), r)
    ]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of different values of ``prints.print`` that differ in at most ``max_bits`` bits."""
    prints = prints.select("print").distinct()
    cuts = _segments(prints.count(), max_bits)
    part = lambda shift, width: F.shiftrightunsigned("print", shift).bitwiseAND(F.lit((1 << width) - 1))
    # The table and the lookups of all segments, told apart by the segment's number.
    table = prints.select(
        F.posexplode(F.array(*(part(s, w) for s, w, _ in cuts))).alias("segment", "value"), F.col("print").alias("b")
    )
    ball = lambda number, shift, width, radius: F.transform(
        F.array(*(F.lit(x).cast("long") for x in _ball(width, radius))),
        lambda x: F.struct(F.lit(number).alias("segment"), part(shift, width).bitwiseXOR(x).alias("value")),
    )
    lookups = prints.select(
        F.explode(F.concat(*(ball(i, *cut) for i, cut in enumerate(cuts)))).alias("at"), F.col("print").alias("a")
    ).select("at.*", "a")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (
        lookups.join(table, ["segment", "value"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()
    )


def near_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (hex) and ``component_id``.

    A component holds all documents reachable over links and is named by its smallest id.
    Documents with equal fingerprints are one node of the link graph, so copies cost nothing.
    Null texts count as empty; texts without words have fingerprint zero and are linked like
    any other.  Other columns are ignored.
    """
    prints = cut_lineage(
        docs.select(F.col(id_column).alias("doc_id"), fingerprint(text_column, shingle_words).alias("print"))
    )
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(nodes, max_bits)).withColumnRenamed("node", "print")
    named = cut_lineage(nodes.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print")))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.select("print", "component").join(ids, "component").select("print", "component_id")
    return prints.join(ids, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The first document of each component, with its own columns."""
    groups, key = near_groups(docs, id_column, text_column, shingle_words, max_bits), free_name(docs, "component_id")
    first = groups.select(F.col("component_id").alias(key)).distinct()
    return docs.join(first, F.col(id_column).eqNullSafe(F.col(key)), "left_semi")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents of a folder whose fingerprints are linked."""
    return near_groups(documents(spark, folder))
