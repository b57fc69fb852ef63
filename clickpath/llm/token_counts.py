"""Token counts from a compiled finite-state tokenizer.

Byte-pair merging can be read from left to right: the tokens of a text's beginning end in the
one token that the tokenizer would also leave beside the token before it.  What a longer text
can still change lies within the longest vocabulary entry that may be under way, so finitely
many states suffice.  Each transition carries the number of tokens it adds (which is negative
when tokens merge), and a text's count is the sum over its path.

A mark of white space after a word always leads back to the same state.  The state map of a
marked word is thus constant, composing maps adds their counts, and a running sum over all words
of a batch gives every text's count at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.frames import documents, whole_text
from clickpath.llm.pieces import KEPT_LENGTH, KEPT_WORDS, MARK, default_model, load_tokenizer, marked_words

TOKEN_LIMIT = 4_096
# Compiled states a task keeps; beyond them compilation starts afresh.
KEPT_STATES = 300_000


class Transducer:
    """The tokenizer's automaton, compiled state by state as texts reach them.

    A state is the text under way (the longest end of the input that begins a vocabulary entry)
    and, for each place in it where a token may still start, the token that ends there and how
    many tokens have followed since.
    """

    def __init__(self, model_file: str):
        self.tokenizer = load_tokenizer(model_file)
        size = self.tokenizer.get_piece_size()
        special = lambda i: self.tokenizer.is_control(i) or self.tokenizer.is_unknown(i) or self.tokenizer.is_byte(i)
        self.pieces = {self.tokenizer.id_to_piece(i) for i in range(size) if not special(i)}
        self.starts = {p[:n] for p in self.pieces for n in range(1, len(p))}
        self.beside: dict[tuple[str, str], bool] = {}
        self.restart()

    def restart(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.next: list[dict[str, tuple[int, int]]] = []
        self.start = self.state("", ((None, 0),))

    def state(self, under_way: str, places: tuple) -> int:
        key = (under_way, places)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.next.append({})
        return self.numbers[key]

    def stays(self, left: str | None, right: str) -> bool:
        """Whether the tokenizer leaves ``left`` and ``right`` as they are side by side."""
        if left is None:
            left = ""
        known = self.beside.get((left, right))
        if known is None:
            if len(self.beside) > 4 * KEPT_STATES:
                self.beside.clear()
            known = self.beside[left, right] = self.tokens(left + right) == [p for p in (left, right) if p]
        return known

    def tokens(self, text: str) -> list[str]:
        """The tokenizer's pieces of a text that need not start with a mark."""
        if text.startswith(MARK):
            return self.tokenizer.encode(text[1:], out_type=str) if len(text) > 1 else [MARK]
        # A line feed is a token of its own and shields the text from the mark in front.
        return self.tokenizer.encode("\n" + text, out_type=str)[2:]

    def step(self, number: int, char: str) -> tuple[int, int]:
        """The transition for ``char``: the next state and the tokens added."""
        under_way, places = self.states[number]
        text = under_way + char
        if char not in self.pieces:  # written as bytes, which never merge
            found = self.start, len(char.encode())
        else:
            # places[i] belongs to the start of the last i characters under way.
            for n in range(len(text), 0, -1):
                before = places[n - 1]
                if before is not None and text[-n:] in self.pieces and self.stays(before[0], text[-n:]):
                    token, added = text[-n:], 1 - before[1]
                    break
            keep = next(n for n in range(len(text), -1, -1) if n == 0 or text[-n:] in self.starts)
            after = [(token, 0)]
            for i in range(1, keep + 1):
                place = places[i - 1]
                after.append(place and text[-i:] in self.starts and (place[0], place[1] + added) or None)
            found = self.state(text[len(text) - keep :], tuple(after)), added
        self.next[number][char] = found
        return found

    def count(self, text: str) -> int:
        """The number of tokens of a marked word."""
        if len(self.states) > KEPT_STATES:
            self.restart()
        at, total = self.start, 0
        for char in text:
            at, added = self.next[at].get(char) or self.step(at, char)
            total += added
        return total


class _WordCounts(dict):
    """The token count of each distinct marked word, from the transducer."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, word: str) -> int:
        count = self.transducer.count(word)
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = count
        return count


@lru_cache(maxsize=1)
def _word_counts(model_file: str) -> _WordCounts:
    """The compiled automaton of a Python process, which its later tasks go on with."""
    return _WordCounts(Transducer(model_file))


def token_count(text: Column | str, model_file: str | None = None) -> Column:
    """The number of tokens of a text, without begin or end tokens; null and empty texts have none."""
    path = model_file or default_model()

    @F.arrow_udf("long")
    def counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _word_counts(path)
        for batch in texts:
            added, ends = [np.zeros(1, np.int64)], [0]
            for text in batch:
                own = marked_words(text.as_py() or "")
                added.append(np.fromiter(map(words.__getitem__, own), np.int64, len(own)))
                ends.append(ends[-1] + len(own))
            yield pa.array(np.diff(np.cumsum(np.concatenate(added))[ends]), pa.int64())

    return counts(text)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    counted = documents(spark, folder).select(
        "doc_id",
        F.octet_length(whole_text()).cast("long").alias("n_bytes"),
        token_count(whole_text()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
