"""Periodic runs: stretches of a text that repeat themselves back to back.

A run of period ``p`` is a stretch of words in which words ``p`` apart are equal.  Its words thus
agree with those ``p`` further on along a diagonal of at least ``SEED`` words.  Runs of words of that
length are indexed, two places of one text that hold the same run are a seed, and a seed is extended
in both directions along its diagonal.  A table of how far each lag is covered keeps a diagonal from
being extended twice.

For longer periods the guaranteed overlap grows with the period, and so do the indexed runs of
words.  Inside a stretch of short period all seeds lie on diagonals that are known already or that also
pass the beginning of such a stretch, so only its beginning is looked up.  The work on a text thus stays
nearly proportional to its length, whatever it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.frames import whole_text
from clickpath.llm.words import WORD, join_numbers, number_words

# The fewest words of a run.
SHORTEST = 12
# Words that every run shares with itself one period later, for periods below SHORTEST.
SEED = SHORTEST // 2

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _seeds(numbers: np.ndarray, inner: np.ndarray, low: int, high: int) -> np.ndarray:
    """Pairs of places with equal ``numbers`` that lie ``low`` to ``high - 1`` apart, as sorted (lag, place) rows.

    One of the two places must not be ``inner``.  Of seeds side by side on one diagonal, the first is returned.
    """
    n = len(numbers)
    keys = np.sort(numbers * (n + 1) + np.arange(n))
    places = np.flatnonzero(~inner)

    def partners(nearest: np.ndarray, furthest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = numbers[places] * (n + 1)
        first = np.searchsorted(keys, row + np.clip(nearest, 0, n))
        count = np.searchsorted(keys, row + np.clip(furthest, 0, n)) - first
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(places, count), keys[at] % (n + 1)

    here, later = partners(places + low, places + high)
    there, earlier = partners(places - high + 1, places - low + 1)
    lags, starts = np.concatenate([later - here, there - earlier]), np.concatenate([here, earlier])
    seeds = np.unique(lags * n + starts)
    seeds = seeds[np.diff(seeds, prepend=-2) > 1]
    return np.stack([seeds // n, seeds % n], 1)


def find_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run as ``(start, length, period)``, by start and then period.

    ``period`` is the smallest period of the stretch, which has at least two periods and ``SHORTEST``
    words and cannot be extended.
    """
    n = len(words)
    if n < SHORTEST:
        return []
    single = number_words(words)
    three = join_numbers(join_numbers(single[:-2], single[1:-1]), single[2:])
    grams = [(1, single), (SEED, join_numbers(three[:-3], three[3:]))]

    def extend(i: int, j: int, step: int) -> int:
        """How many words agree from places i and j on, or before them if ``step`` is -1."""
        agreed = 0
        for size, numbers in reversed(grams):
            shift = size if step < 0 else 0
            while True:
                a, b = i + step * agreed - shift, j + step * agreed - shift
                if min(a, b) < 0 or max(a, b) >= len(numbers) or numbers[a] != numbers[b]:
                    break
                agreed += size
        return agreed

    runs: dict[tuple[int, int], int] = {}
    low, high = 1, SHORTEST
    while True:
        size, numbers = grams[-1]
        if numbers.max() + 1 == len(numbers):  # nothing of this size occurs twice
            break
        covered: dict[int, int] = {}
        edges = np.zeros(n + 2, np.int64)
        for (start, length), period in runs.items():
            if 2 * period <= size <= length:
                edges[start + 1] += 1
                edges[start + length - size + 1] -= 1
        for lag, place in _seeds(numbers, np.cumsum(edges)[: len(numbers)] > 0, low, high).tolist():
            if place < covered.get(lag, 0):
                continue
            start = place - extend(place, place + lag, -1)
            covered[lag] = place + extend(place, place + lag, 1)
            length = covered[lag] - start + lag
            if length >= max(SHORTEST, 2 * lag):
                runs.setdefault((start, length), lag)  # a multiple of the period comes later
        low, high = high, 2 * high
        if 2 * low > n:
            break
        half = grams[-1][1]
        grams.append((2 * size, join_numbers(half[:-size], half[size:])))
    return sorted((start, length, period) for (start, length), period in runs.items())


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words that no run holds after its first period, joined by spaces."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return " ".join(w for w, k in zip(words, kept) if k) if runs else " ".join(words)


def periodic_runs(text: Column | str) -> Column:
    """The runs of a text as ``struct<n_words, runs, collapsed>``; null counts as empty.

    ``runs`` holds ``start``, ``length`` and ``period``, all in words, by start and then period;
    ``collapsed`` is the text with one period of each run left.
    """

    @F.arrow_udf("struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts, runs, collapsed = [], [], []
            for value in batch:
                words = WORD.findall(value.as_py() or "")
                own = find_runs(words)
                counts.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), run)) for run in own])
                collapsed.append(collapse(words, own))
            columns = [pa.array(counts, pa.int64()), pa.array(runs, pa.list_(RUN)), pa.array(collapsed, pa.string())]
            yield pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])

    return found(text)


def with_periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, its ``runs``, the ``longest`` of them and the ``collapsed`` text.

    Of runs of equal length the first is the longest, then the one with the smaller period; it is null
    without a run.  Null and empty texts have no words.  Rows with the same id are read one by one, and
    other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), periodic_runs(whole_text(text_column)).alias("r"))
    by_length = F.transform(
        "runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))
    )
    rows = rows.select("doc_id", "r.*").withColumn("longest", F.array_max(by_length))
    longest = F.struct(
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
    )
    return rows.withColumn("longest", F.when(F.col("longest").isNotNull(), longest))
