"""Toxicity by a classifier chain.

The categories are predicted one after the other, each by a linear model over word features.
Later models also see the earlier categories' scores; in training those come from models that
have not seen the document (out-of-fold), so a later model learns how far to trust them.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.frames import documents, free_name

# Labelled documents that the chain is fitted on, at most.
MAX_LABELLED = 8_000
FOLDS = 4
FEATURES = 1 << 16
SELECTED_FEATURES = 600
LEAST_DOCUMENTS = 3  # training documents a feature must occur in
RIDGE = 0.3
SLICE = 1 << 19  # feature counts summed at a time
# Share of documents without the category that the decision threshold lets through in training.
FALSE_ALARMS = 0.002
# Words whose scores a task keeps at hand.
KEPT_WORDS = 400_000

_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: the word itself and its beginnings, which inflected forms share."""
    return [zlib.crc32(part.encode()) % FEATURES for part in {f"{word} ", *(word[:n] for n in (4, 5, 6, 7))}]


def _counts(text: str | None) -> tuple[int, Counter]:
    words = Counter(_WORD.findall((text or "").lower()))
    features: Counter = Counter()
    for word, n in words.items():
        for f in word_features(word):
            features[f] += n
    return words.total(), features


def _feature_counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        rows = [_counts(t.as_py()) for t in batch]
        yield pa.array(
            [{"words": n, "features": list(f), "counts": list(f.values())} for n, f in rows],
            pa.struct([("words", pa.int64()), ("features", pa.list_(pa.int32())), ("counts", pa.list_(pa.float32()))]),
        )


@dataclass
class Linear:
    """A logistic model: ``bias + sum of word weights / sqrt(words) + weights of earlier scores``."""

    weights: np.ndarray  # one per hashed feature
    earlier: np.ndarray  # one per earlier category
    bias: float
    threshold: float = 0.0


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method; the last column of x is the bias."""
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], RIDGE)
    penalty[-1] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, x.T @ (p - y) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _summed(keys: np.ndarray, size: int, weights: Callable[[slice], np.ndarray]) -> np.ndarray:
    """The sum of the weights of each key below ``size``, worked out a slice at a time to spare memory."""
    total = np.zeros(size)
    for start in range(0, len(keys), SLICE):
        part = slice(start, start + SLICE)
        total += np.bincount(keys[part], weights(part), size)
    return total


class _Sample:
    """The training documents' scaled feature counts, as one sparse matrix by rows."""

    def __init__(self, words: np.ndarray, features: list[np.ndarray], counts: list[np.ndarray]):
        found = np.zeros(FEATURES, np.int64)
        for f in features:
            found[f] += 1
        self.rarity = np.log((len(words) + 1) / (found + 1)).astype(np.float32)
        common = [found[f] >= LEAST_DOCUMENTS for f in features]
        self.rows = np.repeat(np.arange(len(words), dtype=np.int32), [k.sum() for k in common])
        self.columns = np.concatenate([np.zeros(0, np.int32), *(f[k] for f, k in zip(features, common))])
        self.values = np.concatenate([np.zeros(0, np.float32), *(c[k] for c, k in zip(counts, common))])
        scale = (1 / np.sqrt(np.maximum(words, 1))).astype(np.float32)
        self.values *= scale[self.rows]
        self.values *= self.rarity[self.columns]
        self.size = len(words)

    def fit(self, y: np.ndarray, chosen: np.ndarray, earlier: np.ndarray) -> Linear:
        """Fit on the chosen rows, with the features that tell the classes apart best."""
        sums = []
        for k in (0, 1):
            own = chosen & (y == k)
            n = max(1, own.sum())
            mean = _summed(self.columns, FEATURES, lambda s: self.values[s] * own[self.rows[s]]) / n
            square = _summed(self.columns, FEATURES, lambda s: self.values[s] ** 2 * own[self.rows[s]]) / n
            sums.append((mean, (square - mean**2 + 1e-3) / n))
        apart = np.abs(sums[1][0] - sums[0][0]) / np.sqrt(sums[0][1] + sums[1][1])
        best = np.sort(np.argsort(-apart, kind="stable")[:SELECTED_FEATURES])
        place = np.full(FEATURES, -1, np.int32)
        place[best] = np.arange(len(best))
        take = np.flatnonzero(place[self.columns] >= 0)
        x = np.zeros((self.size, len(best) + earlier.shape[1] + 1))
        x[self.rows[take], place[self.columns[take]]] = self.values[take]
        x[:, len(best) : -1], x[:, -1] = earlier, 1
        x = x[chosen]
        w = _logistic(x, y[chosen].astype(float))
        weights = np.zeros(FEATURES)
        weights[best] = w[: len(best)]
        return Linear(weights, w[len(best) : -1], float(w[-1]))

    def score(self, model: Linear, earlier: np.ndarray) -> np.ndarray:
        return (
            _summed(self.rows, self.size, lambda s: self.values[s] * model.weights[self.columns[s]])
            + earlier @ model.earlier
            + model.bias
        )


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: list[str], id_column: str = "doc_id", text_column: str = "text"
) -> list[Linear]:
    """Fit one model per category of ``labels`` (0 or 1), in the given order.

    At most ``MAX_LABELLED`` labelled documents are used, chosen by a hash of their id.  Rows
    with a null label are left out.  A category without both classes gets a model that never
    fires.
    """
    sample = (
        labels.where(" and ".join(f"`{c}` is not null" for c in categories))
        .select(F.col(id_column).alias("labelled_id"), *(F.col(c).alias(f"is_{i}") for i, c in enumerate(categories)))
        .orderBy(F.xxhash64("labelled_id"))
        .limit(MAX_LABELLED)
    )
    texts = docs.select(F.col(id_column).alias("labelled_id"), F.col(text_column).alias("text"))
    counted = F.arrow_udf(_feature_counts, "struct<words:long,features:array<int>,counts:array<float>>")
    rows = (
        texts.join(F.broadcast(sample), "labelled_id")
        .select("labelled_id", *(f"is_{i}" for i in range(len(categories))), counted("text").alias("x"))
        .select("*", "x.*")
        .drop("x")
        .toArrow()
    )
    order = np.argsort(rows["labelled_id"].to_numpy(), kind="stable")
    lists = lambda c: [np.asarray(v.values) for v in rows[c]]
    take = lambda c: list(map(lists(c).__getitem__, order))
    labelled = [rows[f"is_{i}"].to_numpy()[order].astype(int) for i in range(len(categories))]
    data = _Sample(rows["words"].to_numpy()[order], take("features"), take("counts"))
    del rows  # the driver needs the room for fitting
    pa.default_memory_pool().release_unused()
    fold = np.arange(data.size) % FOLDS
    earlier, chain = np.zeros((data.size, 0)), []
    for i in range(len(categories)):
        y = labelled[i]
        unseen = np.zeros(data.size)
        if min((y == 0).sum(), (y == 1).sum()) < 2 * FOLDS:
            model = Linear(np.zeros(FEATURES), np.zeros(i), -30.0)
            unseen[:] = -30.0
        else:
            for k in range(FOLDS):
                unseen[fold == k] = data.score(data.fit(y, fold != k, earlier), earlier)[fold == k]
            model = data.fit(y, np.ones(data.size, bool), earlier)
            model.threshold = float(np.quantile(unseen[y == 0], 1 - FALSE_ALARMS))
        model.weights = model.weights.copy()
        chain.append(model)
        earlier = np.hstack([earlier, np.clip(unseen, -10, 10)[:, None]])
    for model in chain:
        model.weights *= data.rarity
    return chain


class _WordWeights(dict):
    """A word's summed feature weight, worked out when first asked for."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= KEPT_WORDS:
            self.clear()
        found = self[word] = float(self.weights[word_features(word)].sum())
        return found


def chain_scores(chain: list[Linear], text: Column | str) -> Column:
    """The probability of each category, as an array in the chain's order; null texts count as empty.

    0.5 is the decision threshold of each category, not an even chance.
    """

    @F.arrow_udf("array<double>")
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = [_WordWeights(m.weights) for m in chain]
        for batch in texts:
            out = []
            for text in batch:
                words = _WORD.findall((text.as_py() or "").lower())
                logits: list[float] = []
                for model, table in zip(chain, tables):
                    own = sum(map(table.__getitem__, words)) / max(1, len(words)) ** 0.5
                    logits.append(own + float(np.clip(logits, -10, 10) @ model.earlier) + model.bias)
                out.append([1 / (1 + np.exp(min(30.0, m.threshold - z))) for m, z in zip(chain, logits)])
            yield pa.array(out, pa.list_(pa.float64()))

    return scores(text)


def score_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, toxic, toxicity, low_quality`` for every document.

    The chain predicts low quality first (``quality`` 0), since garbled text hides or imitates
    insults, and then toxicity.  Documents are scored whatever their language.
    """
    chain = _fit(docs, labels, id_column, text_column)
    return docs.select(
        F.col(id_column).alias("doc_id"), chain_scores(chain, text_column).alias("scores")
    ).select(
        "doc_id",
        (F.col("scores")[1] > 0.5).alias("toxic"),
        F.col("scores")[1].alias("toxicity"),
        F.col("scores")[0].alias("low_quality"),
    )


def _fit(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str) -> list[Linear]:
    labels = labels.select(id_column, (1 - F.col("quality")).alias("low_quality"), "toxic")
    return fit_chain(docs, labels, ["low_quality", "toxic"], id_column, text_column)


def drop_toxic(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that the chain does not find toxic, with their own columns."""
    chain, name = _fit(docs, labels, id_column, text_column), free_name(docs, "scores")
    scored = docs.withColumn(name, chain_scores(chain, text_column))
    return scored.where(F.col(name)[1] <= 0.5).select(*(F.col(f"`{c}`") for c in docs.columns))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of a folder with a chain fitted on the folder's labels."""
    return score_documents(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
