"""Removal of passages that occurred before, byte by byte.

A byte goes if a string of ``LENGTH`` bytes around it also starts earlier.  Such windows are found
by hashes, not by sorting all positions:

1. Each window of ``LENGTH`` bytes has an anchor, the seed in it with the smallest hash.  Equal
   windows have equal anchors, so a window whose anchor is unique is too.
2. Neighbouring windows with one anchor form a segment.  A segment that occurred before as a
   whole is settled by one row.
3. Only what is left, mostly the edges of repeated passages, is compared window by window, by the
   hashes of both halves.  Its bytes travel once per segment, and the comparison stays inside the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.frames import documents, stored, whole_text

LENGTH = 100
SEED = 24
BLOCK = 1 << 19  # windows ranked at a time; positions must fit in the low bits of an anchor's order
CROWD = 1000  # open segments with one seed that a task compares at a time
_POSITION = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte, and the powers of the hash's base and of its inverse modulo 2**64."""
    powers = [
        np.cumprod(np.concatenate([[np.uint64(1)], np.full(BLOCK + LENGTH, b, np.uint64)]))
        for b in (_BASE, pow(_BASE, -1, 1 << 64))
    ]
    return np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64), *powers


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class _Hashes:
    """Hashes of any stretch of a block of bytes."""

    def __init__(self, block: np.ndarray):
        values, powers, self.inverse = _tables()
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[block] * powers[: len(block)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def all(self, length: int) -> np.ndarray:
        sums = self.sums[length:] - self.sums[: len(self.sums) - length]
        return _mixed(sums * self.inverse[: len(sums)])


def segments(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first, last, seed, whole)`` arrays: the windows of each segment, its anchor's hash and its own."""
    data = np.frombuffer(text, np.uint8)
    for offset in range(0, max(0, len(data) - LENGTH + 1), BLOCK):
        hashes = _Hashes(data[offset : offset + BLOCK + LENGTH - 1])
        seeds = hashes.all(SEED)
        # The smallest seed of each window; of equal ones, the leftmost.
        order = (seeds & ~_POSITION) | np.arange(len(seeds), dtype=np.uint64)
        width, reach = LENGTH - SEED + 1, 1
        while reach < width:
            step = min(reach, width - reach)
            order = np.minimum(order[:-step], order[step:])
            reach += step
        anchor = (order & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        whole = hashes.of(first, last + LENGTH) ^ _mixed((last - first + 1).astype(np.uint64))
        yield first + offset, last + offset, seeds[anchor[first]], whole


def _again(left: np.ndarray, right: np.ndarray, doc_id: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the same pair of ranks also stands earlier."""
    order = np.lexsort((at, doc_id, right, left))
    left, right = left[order], right[order]
    new = np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))[: len(order)]
    earliest = order[new][np.cumsum(new) - 1]
    again = np.empty(len(order), bool)
    again[order] = (doc_id[order] != doc_id[earliest]) | (at[order] != at[earliest])
    return again


def _runs(doc_id: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring spans of a document as one."""
    starts = np.flatnonzero(np.append(True, (doc_id[1:] != doc_id[:-1]) | (first[1:] != last[:-1] + 1))[: len(first)])
    return doc_id[starts], first[starts], last[np.append(starts[1:], len(first)) - 1] if len(first) else last


def _batch(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], schema.split())


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of all texts; what repeats within some megabytes of text is settled here and never meets in one task."""

    def settled(rows: list) -> pa.RecordBatch:
        doc_id, first, last, seed, whole = (np.concatenate(c) for c in zip(*rows))
        again = _again(seed, whole, doc_id, first)
        runs = _runs(doc_id[again], first[again], last[again])
        columns = [np.concatenate([c[~again], r]) for c, r in zip((doc_id, first, last), runs)]
        # A settled run needs no partner, so any seed will do.
        alone = _mixed(runs[0].astype(np.uint64) * np.uint64(_BASE) + runs[1].astype(np.uint64))
        columns += [np.concatenate([seed[~again], alone]), np.concatenate([whole[~again], alone])]
        return _batch("doc_id first last seed whole settled", *columns, np.arange(len(columns[0])) >= np.sum(~again))

    rows, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["content"]):
            for first, last, seed, whole in segments(text.as_py()):
                rows.append((np.full(len(first), doc_id, np.int64), first, last, seed, whole))
                size += len(first)
                if size > 1 << 18:
                    yield settled(rows)
                    rows, size = [], 0
    if rows:
        yield settled(rows)


def _context_rows(batches: Iterator[pa.RecordBatch], crowd: int) -> Iterator[pa.RecordBatch]:
    """The bytes of every open segment; those of a crowded seed go window by window, keyed by their own rank."""
    names = ["seed", "doc_id", "first", "context"]
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"].to_pylist(), batch["content"], batch["open"].to_pylist()):
            text = text.as_py()
            for span in spans:
                first, last = span["first"], span["last"]
                context = text[first : last + LENGTH]
                if span["rows"] <= crowd:
                    rows.append((span["seed"], doc_id, first, context))
                    continue
                ranks = _Hashes(np.frombuffer(context, np.uint8)).all(LENGTH).view(np.int64).tolist()
                rows += [(rank, doc_id, first + i, context[i : i + LENGTH]) for i, rank in enumerate(ranks)]
            if len(rows) > 1 << 14:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that occurred before, from contexts in the order of seed, document and position.

    A window is ranked by the pair of its halves' ranks.  Equal windows have equal seeds, so only the
    distinct windows of the latest seed are kept from one step to the next.
    """
    half, step = LENGTH // 2, BLOCK // (2 * LENGTH)
    kept = [np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64)]
    for whole_batch in batches:
        for offset in range(0, len(whole_batch), step):
            batch = whole_batch.slice(offset, step)
            contexts = batch["context"].to_pylist()
            ranks = _Hashes(np.frombuffer(b"".join(contexts), np.uint8)).all(half)
            sizes = np.array([len(c) for c in contexts])
            counts = sizes - LENGTH + 1
            row = np.repeat(np.arange(len(sizes)), counts)
            inner = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
            start = (np.cumsum(sizes) - sizes)[row] + inner
            seed, doc_id, first = (batch[c].to_numpy()[row] for c in ("seed", "doc_id", "first"))
            columns = [np.concatenate(c) for c in zip(kept, (ranks[start], ranks[start + half], doc_id, first + inner, seed))]
            again = _again(*columns[:4])
            found = [c[again] for c in columns[2:4]]
            kept = [c[~again & (columns[4] == columns[4][-1])] for c in columns]
            if len(found[0]):
                yield _batch("doc_id first last", *_runs(*found, found[1]))


def repeated_spans(texts: DataFrame, crowd: int = CROWD) -> DataFrame:
    """The windows of ``texts (doc_id, content binary)`` that occurred before, as ``doc_id, first, last``."""
    by_seed = Window.partitionBy("seed").orderBy("whole", "doc_id", "first")
    all_rows = by_seed.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_whole = Window.partitionBy("seed", "whole").orderBy("doc_id", "first")
    ranked = (
        texts.mapInArrow(
            _segment_rows, "doc_id long, first long, last long, seed long, whole long, settled boolean"
        )
        .withColumns(
            {
                "rows": F.count("*").over(all_rows),
                # What did not occur before as a whole may still share windows with another segment of its seed.
                "several": F.first("whole").over(all_rows) != F.last("whole").over(all_rows),
            }
        )
        .withColumn("again", F.col("settled") | (F.rank().over(by_whole) > 1))
        .where("again or several")
        .select("doc_id", "first", "last", "again", *(F.when(~F.col("again"), F.col(c)).alias(c) for c in ("seed", "rows")))
    )
    ranked = stored(ranked, "repeated_passages")
    unsettled = ranked.where("not again").groupBy("doc_id")
    unsettled = unsettled.agg(F.collect_list(F.struct("first", "last", "seed", "rows")).alias("open"))
    windows = (
        texts.join(unsettled, "doc_id")
        .mapInArrow(partial(_context_rows, crowd=crowd), "seed long, doc_id long, first long, context binary")
        .repartition("seed")
        .sortWithinPartitions("seed", "doc_id", "first")
        .mapInArrow(_window_rows, "doc_id long, first long, last long")
    )
    return ranked.where("again").select("doc_id", "first", "last").union(windows)


def _cut(contents: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed, runs = [], [], []
    for content, windows in zip(contents, spans):
        text, parts, done, count = content.as_py() or b"", [], 0, 0
        for start, end in sorted((w["first"], w["last"] + LENGTH) for w in windows.as_py() or []):
            if start > done or not count:
                parts.append(text[done:start])
                count += 1
            done = max(done, end)
        kept.append(b"".join([*parts, text[done:]]))
        removed.append(len(text) - len(kept[-1]))
        runs.append(count)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
        ["kept", "n_removed", "n_spans"],
    )


def remove_repeated(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", crowd: int = CROWD
) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` and ``kept``, the remaining UTF-8 bytes of every document.

    "Earlier" means in a document with a smaller id, or further left in the same one.  Strings are
    judged on the input, not on what is left of it, and never cross documents.  Null texts count as
    empty, and texts under ``LENGTH`` bytes stay whole.  What is left need not be valid UTF-8, since a
    character may be cut.  Rows that repeat an id must be equal; they count as one document.
    Texts without an id stay whole and are not compared.  Seeds with more than ``crowd`` open segments
    are spread over many tasks; the result is the same.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).cast("binary").alias("content"))
    spans = repeated_spans(texts.where("doc_id is not null"), crowd).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    cut = F.arrow_udf(_cut, "struct<kept:binary,n_removed:long,n_spans:long>")
    return (
        texts.join(spans, "doc_id", "left")
        .select("doc_id", F.octet_length("content").cast("long").alias("n_bytes"), cut("content", "spans").alias("cut"))
        .select("doc_id", "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document of a folder, as a digest."""
    return remove_repeated(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
