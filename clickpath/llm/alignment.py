"""Alignment of two tokenizers: which tokens of one cover the same text as which of the other.

Both tokenizers report where their tokens lie.  The character offsets of the byte-level tokenizer and the
spans of the piece tokenizer are coarse cuts: they cannot part tokens that share a character, and a
piece spelt out in bytes has no span of its own.  Such tokens are placed by the bytes that they decode to.
Where tokens of both end at the same byte, the text is cut into groups; tokens of the two that share a
byte are linked.

Both tokenizers start afresh at a space after other text and where a letter or digit is followed by another
character.  Each distinct part between such places is aligned once in a task, and a text's alignment is put
together from its parts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.frames import documents, stored, whole_text
from clickpath.llm.pieces import MARK, default_model, load_tokenizer

BYTE_MODEL_FILE = "byte_bpe_50k.json"
# White space, then anything but letters and digits up to a space, then letters and digits.
PART = re.compile(r"(?!\Z)\s*(?:[^\w\s]|_|[^\S ]\s*)*[^\W_]*")
# Stands before parts that do not start with a space.
FILLER = " a"
# Characters of the parts whose alignment a task keeps at hand (up to twice as many).
KEPT_CHARS = 2_000_000
# Rows handed back to Spark at a time.
BATCH_ROWS = 500
# Neighbouring rows that ask for the counts of their links together: 2 to this power.
BLOCK_BITS = 9

ALIGNED = pa.struct(
    [
        ("n_a", pa.int64()),
        ("n_b", pa.int64()),
        ("n_groups", pa.int64()),
        ("groups", pa.string()),
        ("pairs", pa.list_(pa.int64())),
        ("times", pa.list_(pa.int32())),
    ]
)


def default_byte_model() -> str:
    """The byte-level tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_MODEL_FILE)


def _byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves, the other bytes for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_ends(spans: list[tuple[int, int]], contents: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes.

    ``spans`` has the first and last character of each token, ``at`` the byte at which each character starts,
    and ``contents`` the number of bytes that each token decodes to.  A span counts if the next one starts
    where it ends.  Tokens within one character are counted in bytes from the last such cut on.
    """
    start, end = np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans)).reshape(-1, 2).T
    cut = (end > start) & np.append(end[:-1] == start[1:], True)
    coarse, decoded = at[end], np.cumsum(contents)
    last = np.maximum.accumulate(np.where(cut, np.arange(len(cut)), -1))
    return np.where(last < 0, decoded, coarse[last] + decoded - decoded[last])


# A part's groups as text, its links as packed numbers, and its numbers of byte-level tokens and pieces.
Part = tuple[str, bytes, int, int]


class Aligner:
    """Two tokenizers, and a table of the parts of texts that they have aligned.

    A full table becomes the older one, from which parts still in use are taken over.
    """

    def __init__(self, byte_model: str, piece_model: str):
        self.a = tokenizers.Tokenizer.from_file(byte_model)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = load_tokenizer(piece_model)
        alphabet = _byte_alphabet()
        plain = {i: t for t, i in self.a.get_vocab(with_added_tokens=False).items() if set(t) <= alphabet.keys()}
        self.a_bytes = [bytes(map(alphabet.__getitem__, plain.get(i, ""))) for i in range(max(plain) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        reserved = lambda i: self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i)
        pairs = (p[k : k + 2] for i, p in enumerate(pieces) if not reserved(i) for k in range(len(p) - 1))
        self.crossing = {pair for pair in pairs if pair[0].isalnum() and not pair[1].isalnum()}
        self.known: dict[str, Part | None] = {}
        self.older: dict[str, Part | None] = {}
        self.known_chars = 0

    def pieces(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        """Ids and character spans of the pieces; the tokenizer puts the first space in front by itself."""
        if text == " ":
            return [self.b.piece_to_id(MARK)], [(0, 1)]
        found = self.b.encode(text[1:], return_type="offset_mapping")
        spans = [(start + 1, end + 1) for start, end in found["offsets"]]
        return found["ids"], [(0, spans[0][1]), *spans[1:]]

    def parts(self, text: str) -> list[str]:
        """The parts of a text with a space in front; the whole text if it may hold a piece that crosses parts."""
        if not text:
            return []
        return [" " + text] if any(pair in text for pair in self.crossing) else PART.findall(" " + text)

    def align(self, parts: list[str]) -> list[Part | None]:
        """Align parts of texts, of which only the last one may end with white space.

        They are tokenized as one text.  A part is None if the tokens do not spell it.
        """
        framed = [x for part in parts for x in ((part,) if part[0] == " " else (FILLER, part))]
        text = "".join(framed)
        data = text.encode()
        found = self.a.encode(text, add_special_tokens=False)
        a_ids, (b_ids, b_spans) = found.ids, self.pieces(text)
        if not data == b"".join(map(self.a_bytes.__getitem__, a_ids)) == b"".join(map(self.b_bytes.__getitem__, b_ids)):
            return [None] if len(parts) == 1 else [x for part in parts for x in self.align([part])]
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        at = np.cumsum(np.append(0, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)))
        a, b = np.array(a_ids), np.array(b_ids)
        a_ends = byte_ends(found.offsets, self.a_sizes[a], at)
        b_ends = byte_ends(b_spans, self.b_sizes[b], at)

        # Between two neighbouring ends of either side lies one token of each: a link.
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        ends = ends[np.diff(ends, prepend=0) > 0]
        in_a, in_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        links = (a[in_a] << 32 | b[in_b]).tobytes()
        both = np.flatnonzero((a_ends[in_a] == ends) & (b_ends[in_b] == ends))
        a_text, b_text = list(map(str, a_ids)), list(map(str, b_ids))
        a_cuts, b_cuts = [0, *(in_a[both] + 1).tolist()], [0, *(in_b[both] + 1).tolist()]
        groups = [
            f"{a_text[i]}|{b_text[k]}" if j - i == 1 == l - k else f"{','.join(a_text[i:j])}|{','.join(b_text[k:l])}"
            for i, j, k, l in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:])
        ]
        last = at[np.cumsum(list(map(len, framed)))]
        g, n = ([0, *(np.searchsorted(x, last) + 1).tolist()] for x in (ends[both], ends))
        found = {
            part: (";".join(groups[i:j]), links[8 * k : 8 * l], a_cuts[j] - a_cuts[i], b_cuts[j] - b_cuts[i])
            for part, i, j, k, l in zip(framed, g, g[1:], n, n[1:])
        }
        return [found[part] for part in parts]

    def look_up(self, texts: list[list[str]]) -> list[list[Part | None]]:
        """The alignment of every part of some texts; those not known yet are aligned together."""
        if self.known_chars > KEPT_CHARS:
            self.older, self.known, self.known_chars = self.known, {}, 0
        new = set().union(*texts) - self.known.keys()
        again = new & self.older.keys()
        self.known.update((part, self.older[part]) for part in again)
        apart = {part for part in new - again if part[-1].isspace() or MARK in part}
        joined = sorted(new - again - apart)
        if joined:
            self.known.update(zip(joined, self.align(joined)))
        self.known.update((part, self.align([part])[0]) for part in apart)
        self.known_chars += sum(map(len, new))
        return [list(map(self.known.__getitem__, parts)) for parts in texts]


@lru_cache(maxsize=1)
def _aligner(byte_model: str, piece_model: str) -> Aligner:
    """The tokenizers and table of parts of a Python process, which its later tasks go on with."""
    return Aligner(byte_model, piece_model)


def align(text: Column | str, byte_model: str | None = None, piece_model: str | None = None) -> Column:
    """The alignment of a text behind one space, as a struct.

    ``n_a`` and ``n_b`` are the numbers of byte-level tokens and pieces.  ``groups`` lists their ids as
    ``a1,a2|b1;a3|b2,b3``.  ``pairs`` holds the distinct linked ids as ``a << 32 | b`` in ascending order
    and ``times`` how often each pair is linked.  Null and empty texts, and those that one tokenizer does
    not give back unchanged, have no tokens.
    """
    paths = byte_model or default_byte_model(), piece_model or default_model()

    def aligned(texts: pa.Array, aligner: Aligner) -> pa.Array:
        rows = []
        for found in aligner.look_up([aligner.parts(t or "") for t in texts.to_pylist()]):
            if not found or None in found:
                rows.append((0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int32)))
                continue
            groups, links, n_a, n_b = zip(*found)
            pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
            groups = ";".join(groups)
            rows.append((sum(n_a), sum(n_b), groups.count(";") + 1, groups, pairs, times.astype(np.int32)))
        columns = zip(*rows) if rows else [[]] * len(ALIGNED)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ALIGNED)], fields=list(ALIGNED))

    @F.arrow_udf("struct<n_a: long, n_b: long, n_groups: long, groups: string, pairs: array<long>, times: array<int>>")
    def batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _aligner(*paths)
        for batch in texts:
            for start in range(0, len(batch), BATCH_ROWS):
                yield aligned(batch.slice(start, BATCH_ROWS), aligner)

    return batches(text)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, best``: in how many rows a pair is linked, and whether no other pair of its first id has more.

    ``aligned`` has the ``pairs`` of ``align`` and a ``block`` that neighbouring rows share.
    """
    counts = (
        aligned.select("block", F.explode("pairs").alias("pair"))
        .groupBy("block", "pair").agg(F.count(F.lit(1)).alias("count"))
        .groupBy("pair").agg(F.sum("count").alias("count"))
        .withColumn("a", F.shiftright("pair", 32))
    )
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Weigh every link by the number of rows that hold its pair.

    ``aligned`` has ``doc_id`` and the ``pairs`` and ``times`` of ``align``; any other columns but these are
    kept.  Added are ``n_links``, ``n_best`` (links to the pieces that an id is linked with in most rows,
    ties included) and ``count_sum``, the sum of the counts over the links.

    The counts of all pairs may be many, so they are not handed to every task.  Neighbouring rows form
    a block, which asks for each of its distinct pairs once.
    """
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    rows = stored(aligned.withColumn("block", block), "aligned_tokens")
    needed = rows.select(F.col("block").alias("asked_by"), F.explode("pairs").alias("pair")).distinct()
    answers = needed.join(pair_counts(rows), "pair")
    kept = [f for f in rows.schema.fields if f.name not in ("block", "pairs", "times")]

    def weigh(own: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("pair")
        pair, count, best = (counts[c].to_numpy() for c in ("pair", "count", "best"))
        pairs, times = own["pairs"].combine_chunks(), own["times"].combine_chunks()
        at = np.searchsorted(pair, pairs.flatten().to_numpy())
        times = times.flatten().to_numpy().astype(np.int64)
        ends = np.cumsum([0, *pairs.value_lengths().to_numpy()])
        total = lambda values: pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[ends]).astype(np.int64))
        out = own.select([f.name for f in kept])
        for name, values in (("n_links", times), ("n_best", times * best[at]), ("count_sum", times * count[at])):
            out = out.append_column(name, total(values))
        return out

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return (
        rows.groupBy("block")
        .cogroup(answers.groupBy("asked_by"))
        .applyInArrow(weigh, f"{schema}, n_links long, n_best long, count_sum long")
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Align the documents of a folder: counts of tokens, groups and links, and a digest of the groups."""
    aligned = documents(spark, folder).select("doc_id", align(whole_text()).alias("x")).select("doc_id", "x.*")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return score_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
