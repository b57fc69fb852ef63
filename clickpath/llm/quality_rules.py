"""Quality rules from how well a text compresses.

Prose compresses within a narrow band that depends on its length, since a compressor needs text
to learn from.  Text that repeats itself compresses better than the band allows, random characters
and encoded binary data worse.  The bands hold for the whole document and, so that a long junk
passage cannot hide in a long text, for fixed chunks of it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.frames import documents, whole_text
from clickpath.llm.words import WORD, join_numbers, number_words

# From so many bytes on, a text's length over its compressed length lies between these limits.
BANDS = (
    (0, 0.0, 2.6),
    (256, 1.15, 2.8),
    (512, 1.25, 3.2),
    (1024, 1.35, 3.6),
    (2048, 1.4, 4.0),
    (8192, 1.45, 5.0),
    (65536, 1.5, 6.0),
)
CHUNK_BYTES = 2048
# The largest share of chunks that may lie outside their band.
BAD_CHUNKS = 0.3
LEVEL = 3

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

MEASURES = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
    "ratio: double, bad_chunks: double, in_band: boolean>"
)
_NAMES = [field.split(":")[0] for field in MEASURES[len("struct<") : -1].split(", ")]


def repeated_words(words: list[str]) -> int:
    """How many words lie in a window of three words that the text holds twice or more."""
    if len(words) < 4:
        return 0
    n = number_words(words)
    windows = join_numbers(join_numbers(n[:-2], n[1:-1]), n[2:])
    repeated = np.bincount(windows)[windows] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + len(repeated)] |= repeated
    return int(inside.sum())


def repeated_lines(text: str) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def _in_band(n_bytes: int, ratio: float) -> bool:
    _, low, high = BANDS[bisect_right(BANDS, n_bytes, key=lambda band: band[0]) - 1]
    return low <= ratio <= high


def compression(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """The ratio of the whole text, the share of chunks outside their band, and the verdict.

    The last chunk also takes the rest of the text.  An empty text has ratio 1 and is in its band.
    """
    if not data:
        return 1.0, 0.0, True
    ratio = lambda part: len(part) / len(compressor.compress(part))
    whole = ratio(data)
    cuts = [*range(0, max(1, len(data) - CHUNK_BYTES + 1), CHUNK_BYTES), len(data)]
    chunks = [data[a:b] for a, b in pairwise(cuts)] if len(cuts) > 2 else []
    bad = sum(not _in_band(len(c), ratio(c)) for c in chunks) / max(1, len(chunks))
    return whole, bad, _in_band(len(data), whole) and bad <= BAD_CHUNKS


def measure(text: Column | str) -> Column:
    """The measures of a text as a struct: counts of words and repeats, and how it compresses.

    ``in_band`` is the verdict of the compression bands.  Null texts count as empty.
    """

    @F.arrow_udf(MEASURES)
    def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for batch in batches:
            rows = []
            for value in batch:
                text = value.as_py() or ""
                words = WORD.findall(text)
                symbols = sum(map(text.count, SYMBOLS))
                counts = len(words), sum(map(len, words)), symbols, repeated_lines(text), repeated_words(words)
                rows.append(counts + compression(text.encode(), compressor))
            columns = zip(*rows) if rows else [[]] * len(_NAMES)
            types = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()]
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], _NAMES)

    return measures(text)


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its measures, ``base_failed`` and whether it is ``kept``.

    A document fails the base rules if it has fewer than ``MIN_WORDS`` words or if more than
    ``MAX_REPEATED_PERCENT`` percent of them lie in repeated windows.  Of the others, those whose
    compression lies in its band are kept.  Null and empty texts have no words and fail.  Rows with
    the same id are judged one by one, and other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), measure(whole_text(text_column)).alias("m"))
    rows = rows.select("doc_id", "m.*")
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    rows = rows.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repetitive)
    return rows.withColumn("kept", ~F.col("base_failed") & F.col("in_band"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the documents of a folder."""
    return judge(documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "ratio",
        "bad_chunks",
    )
