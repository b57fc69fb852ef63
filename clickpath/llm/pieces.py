"""SentencePiece encoding and decoding with a table of distinct words.

The tokenizer marks white space, and no piece of its vocabulary crosses from a word into the
next mark.  A text is therefore the sum of its marked words, and each distinct word of a task
is segmented once; the texts' ids are joined from that table by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.frames import documents, whole_text

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
# A run of marks and the word after it; a text starts with a mark of its own.
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
# Words whose pieces a task keeps at hand, and the longest of them in characters.
KEPT_WORDS = 300_000
KEPT_LENGTH = 48


def default_model() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@lru_cache(maxsize=2)
def load_tokenizer(model_file: str) -> sentencepiece.SentencePieceProcessor:
    """The tokenizer, loaded once per Python process; its pieces must not cross a mark."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size()))
    if any(MARK in piece.lstrip(MARK) for piece in pieces) or tokenizer.encode("a  b ") == tokenizer.encode("a b"):
        raise ValueError(f"{model_file} has pieces across words or drops white space; encode whole texts instead")
    return tokenizer


def marked_words(text: str) -> list[str]:
    """The marked words that make up a text; none for an empty text."""
    return MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else []


class _Words(dict):
    """The ids of each distinct marked word as packed 32-bit numbers, segmented when first asked for."""

    def __init__(self, tokenizer: sentencepiece.SentencePieceProcessor):
        self.tokenizer, self.lone_mark = tokenizer, [tokenizer.piece_to_id(MARK)]

    def __missing__(self, word: str) -> bytes:
        # The tokenizer puts the first mark in front by itself.
        ids = np.array(self.tokenizer.encode(word[1:]) if len(word) > 1 else self.lone_mark, np.int32).tobytes()
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _words(model_file: str) -> _Words:
    """The word table of a Python process, which its later tasks go on with."""
    return _Words(load_tokenizer(model_file))


def encode(text: Column | str, model_file: str | None = None) -> Column:
    """The piece ids of a text as ``array<int>``, without begin or end ids; null gives null."""
    path = model_file or default_model()

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _words(path)
        for batch in texts:
            packed = [b"".join(map(words.__getitem__, marked_words(t.as_py() or ""))) for t in batch]
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
            values = pa.array(np.frombuffer(b"".join(packed), np.int32))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=batch.is_null())

    return ids(text)


def decode(ids: Column | str, model_file: str | None = None) -> Column:
    """The text of piece ids; null gives null and no ids give an empty text."""
    path = model_file or default_model()

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(path)
        for batch in batches:
            yield pa.array(
                [tokenizer.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in batch], pa.string()
            )

    return texts(ids)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: the number of pieces, and digests of ids and decoded text.

    Null texts count as empty.
    """
    encoded = documents(spark, folder).select("doc_id", encode(whole_text()).alias("ids"))
    return encoded.select("doc_id", "ids", decode("ids").alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
