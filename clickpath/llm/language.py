"""Language identification with string kernels.

Two texts are alike in so far as they share character n-grams of all lengths up to three
(the blended spectrum), whatever their number.  The kernel to a set of landmark texts stands in
for the full kernel matrix (Nystroem), and ridge regression learns one language against the
rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.frames import documents

UNKNOWN = "und"
MAX_N = 3
GRAMS = 1 << 15  # hashed n-grams
# Training documents per language, on average over samples, and landmarks over all languages.
TRAINED_PER_LANGUAGE = 300
LANDMARKS = 200
LANDMARKS_PER_LANGUAGE = 10  # at least, if there are many languages
RIDGE = 0.1
BATCH = 64  # texts per matrix product
SLICE = 1 << 20  # characters hashed at a time

_LETTER_OR_NUMERAL = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether a text has a letter; numerals such as ½ or ² are none."""
    return any(found[0].isalpha() for found in _LETTER_OR_NUMERAL.finditer(text))


def presence(text: str, row: np.ndarray) -> None:
    """Set ``row`` to 1 at the hash of every n-gram of ``text`` in lower case."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    for start in range(0, len(codes), SLICE):
        part = codes[start : start + SLICE + MAX_N - 1]
        grams = np.zeros(len(part), np.uint32)
        for n in range(1, min(MAX_N, len(part)) + 1):
            grams = (grams[: len(part) - n + 1] + part[n - 1 :]) * np.uint32(2654435761)
            row[(grams ^ (grams >> np.uint32(15))) % np.uint32(GRAMS)] = 1


def _packed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    row = np.zeros(GRAMS, np.uint8)
    for batch in texts:
        out = []
        for text in batch:
            row[:] = 0
            presence(text.as_py() or "", row)
            out.append(np.packbits(row).tobytes())
        yield pa.array(out, pa.binary())


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-grams x languages: the landmarks' kernel weights, spread over their n-grams


def fit(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Learn the values of ``label_column`` from the text alone.

    About ``TRAINED_PER_LANGUAGE`` documents of each language are used, chosen by a hash of
    their id; rows with a null label or no letters are left out.
    """
    known = labelled.where(F.col(label_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
    counts = dict(known.groupBy(label_column).count().collect())
    if not counts:
        return LanguageModel([], np.zeros((GRAMS, 0), np.float32))
    share = F.create_map(*(F.lit(v) for k, n in counts.items() for v in (k, min(1.0, TRAINED_PER_LANGUAGE / n))))
    chosen = F.pmod(F.xxhash64(id_column), F.lit(1_000_003)) < F.element_at(share, F.col(label_column)) * 1_000_003
    sample = (
        known.where(chosen)
        .select(F.col(id_column).alias("id"), F.col(label_column).alias("lang"), F.arrow_udf(_packed, "binary")(text_column).alias("bits"))
        .toArrow()
        .sort_by([("id", "ascending"), ("bits", "ascending")])
    )
    languages = sorted(set(sample["lang"].to_pylist()))
    y = np.where(np.array(sample["lang"].to_pylist())[:, None] == np.array(languages)[None], 1.0, -1.0)
    packed = np.stack([np.frombuffer(b, np.uint8) for b in sample["bits"].to_pylist()])

    def scaled(rows: np.ndarray) -> np.ndarray:
        x = np.unpackbits(rows, axis=1).astype(np.float32)
        return x / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))

    wanted = max(LANDMARKS, LANDMARKS_PER_LANGUAGE * len(languages))
    landmarks = scaled(packed[np.random.default_rng(0).permutation(len(packed))[:wanted]])
    # Only the products with the landmarks are kept, not the texts' n-grams one by one.
    parts = np.array_split(packed, -(-len(packed) // 500))
    to_landmarks = np.concatenate([scaled(part) @ landmarks.T for part in parts]).astype(float)
    among = (landmarks @ landmarks.T).astype(float)
    # Every language weighs the same, however many documents it has.
    weight = (1 / (y > 0).sum(0))[(y > 0).argmax(1)][:, None]
    weight *= len(packed) / weight.sum()
    normal = to_landmarks.T @ (weight * to_landmarks) + RIDGE * among + 1e-6 * np.eye(len(landmarks))
    alpha = np.linalg.solve(normal, to_landmarks.T @ (weight * y))
    return LanguageModel(languages, (landmarks.T @ alpha).astype(np.float32))


def predict(model: LanguageModel, text: Column | str) -> Column:
    """``struct<lang, score>``: the most likely language and how well it fits, from 0 to 1.

    A null text, or one without letters, is ``und`` with score 0.  Equal scores go to the
    language that comes first in the alphabet.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predictions(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        x = np.zeros((BATCH, GRAMS), np.float32)
        for batch in texts:
            names, scores = [], []
            for start in range(0, len(batch), BATCH):
                part = [t.as_py() or "" for t in batch[start : start + BATCH]]
                x[:] = 0
                for row, text in zip(x, part):
                    presence(text, row)
                found = (x @ model.weights) / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))
                for text, row in zip(part, found):
                    known = len(row) > 0 and has_letter(text)
                    names.append(model.languages[int(row.argmax())] if known else UNKNOWN)
                    scores.append(float(np.clip((row.max() + 1) / 2, 0, 1)) if known else 0.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predictions(text)


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the labelled ones.

    ``held_out`` marks the documents whose label was not used.
    """
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict(model, "text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
