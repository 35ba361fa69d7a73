"""Toxicity categories by a classifier chain of linear models.

The categories are predicted one after another. Each model reads the words of a text and the
probabilities of the categories before it. In training these probabilities come from models
that haven't seen the text (out-of-fold), as they will for new texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.stages import map_columns
from tillwright.llm.words import MARKS, hash_spans, spans, utf8

#: Features in fewer texts of the training sample, or in over a third of them, don't count.
_SEEN = 8


def word_features(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct words of a text and of their first four and six bytes.

    The beginnings make inflected and joined forms of a word count as that word.
    """
    data = utf8(text and text.lower())
    starts, stops = spans(data, MARKS)
    heads = (hash_spans(data, starts, np.minimum(starts + n, stops)) ^ np.uint64(n) for n in (4, 6))
    return np.unique(np.concatenate([hash_spans(data, starts, stops), *heads]))


def known_features(text: str | None, vocabulary: np.ndarray) -> np.ndarray:
    """The places of a text's features in a vocabulary of sorted hashes."""
    own = word_features(text)
    place = np.minimum(np.searchsorted(vocabulary, own), len(vocabulary) - 1)
    return place[vocabulary[place] == own] if len(vocabulary) else place[:0]


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


@dataclass
class Linear:
    """Logistic regression on the words of a text and on earlier probabilities."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float = 0.0

    def predict(self, slots: np.ndarray, sizes: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """`slots` has the words of the texts one after another, `sizes` their numbers."""
        of = np.repeat(np.arange(len(sizes)), sizes)
        score = np.bincount(of, self.words[slots], len(sizes)) + _logit(earlier) @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))

    @staticmethod
    def fit(slots: np.ndarray, sizes: np.ndarray, earlier: np.ndarray, truth: np.ndarray, width: int, steps: int = 120, shrink: float = 1e-3) -> Linear:
        """Adaptive gradient steps on the logistic loss; weights near zero are set to zero, so rare words don't add up."""
        model = Linear(np.zeros(width), np.zeros(earlier.shape[1]))
        if not len(truth) or truth.min() == truth.max():
            model.bias = 0.0 if not len(truth) else 20.0 * (2 * truth[0] - 1)
            return model
        of, past = np.repeat(np.arange(len(sizes)), sizes), _logit(earlier)
        share = truth.mean()
        weight = np.where(truth == 1, 0.5 / share, 0.5 / (1 - share)) / len(truth)
        model.bias, squares, past_squares, bias_square = 0.0, np.full(width, 1e-8), np.full(earlier.shape[1], 1e-8), 1e-8
        for _ in range(steps):
            error = (truth - model.predict(slots, sizes, earlier)) * weight
            slope = np.bincount(slots, error[of], width)
            squares += slope**2
            rate = 0.3 / np.sqrt(squares)
            moved = model.words + rate * slope
            model.words = np.sign(moved) * np.maximum(np.abs(moved) - rate * shrink, 0)
            slope = past.T @ error
            past_squares += slope**2
            model.earlier += 0.1 * slope / np.sqrt(past_squares)
            bias_square += error.sum() ** 2
            model.bias += 0.1 * error.sum() / np.sqrt(bias_square)
        return model


@dataclass
class Chain:
    """One linear model per category, in order."""

    categories: list[str]
    vocabulary: np.ndarray
    models: list[Linear] = field(default_factory=list)

    def predict(self, texts: list[str | None]) -> np.ndarray:
        own = [known_features(text, self.vocabulary) for text in texts]
        slots, sizes = np.concatenate([np.zeros(0, np.int64), *own]), np.array([len(s) for s in own], int)
        known = np.zeros((len(texts), 0))
        for model in self.models:
            known = np.column_stack((known, model.predict(slots, sizes, known)))
        return known


def fit_chain(texts: list[str], labels: np.ndarray, categories: list[str], folds: int = 3) -> Chain:
    """Fit the chain; `labels` has a column of 0 and 1 for each category."""
    hashes, seen = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(word_features, texts)]), return_counts=True)
    vocabulary = hashes[(seen >= _SEEN) & (seen <= len(texts) / 3)] if len(texts) > 10 * _SEEN else hashes
    own = [known_features(text, vocabulary) for text in texts]
    fold = np.arange(len(texts)) % folds

    def rows(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        taken = [own[k] for k in np.flatnonzero(chosen)]
        return np.concatenate([np.zeros(0, np.int64), *taken]), np.array([len(s) for s in taken], int)

    chain, known = Chain(categories, vocabulary), np.zeros((len(texts), 0))
    for k in range(len(categories)):
        truth, unseen = labels[:, k], np.zeros(len(texts))
        chain.models.append(Linear.fit(*rows(fold >= 0), known, truth, len(vocabulary)))
        if k + 1 < len(categories):
            for f in range(folds):
                model = Linear.fit(*rows(fold != f), known[fold != f], truth[fold != f], len(vocabulary))
                unseen[fold == f] = model.predict(*rows(fold == f), known[fold == f])
            known = np.column_stack((known, unseen))
    return chain


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, categories: dict[str, str], id_col: str = "doc_id", text_col: str = "text", sample: int = 4000
) -> Chain:
    """Fit a chain on up to `sample` labelled documents, taken by a hash of their ids.

    `categories` maps each category, in the order of the chain, to a condition on the labels.
    Documents with a null label or text are left out.
    """
    truths = {f"is_{name}": F.expr(condition).cast("int") for name, condition in categories.items()}
    chosen = labels.select(id_col, *(c.alias(n) for n, c in truths.items())).dropna().orderBy(F.xxhash64(id_col), id_col).limit(sample)
    rows = docs.select(id_col, text_col).dropna().join(chosen, id_col).orderBy(F.xxhash64(id_col), id_col).limit(2 * sample).collect()
    truth = np.array([[r[n] for n in truths] for r in rows]).reshape(-1, len(truths))
    return fit_chain([r[text_col] for r in rows], truth, list(categories))


def score_toxicity(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and the probability of each category, one row per input row.

    Null and empty texts have no toxic word and get the probabilities of that. Other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def rows(ids: list, texts: list) -> Iterable[tuple]:
        for i, chances in zip(ids, shared.value.predict(texts).tolist(), strict=True):
            yield i, *chances

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs, [id_col, text_col], rows, ", ".join([f"`{id_col}` {kind}", *(f"`{c}` double" for c in chain.categories)]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is toxic, from a chain that first judges its quality."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    chain = fit_toxicity(docs, labels, {"low_quality": "quality = 0", "toxic": "toxic = 1"})
    return score_toxicity(docs, chain).select(
        "doc_id", (F.col("toxic") >= 0.5).alias("toxic"), F.col("toxic").alias("toxic_score"), F.col("low_quality").alias("low_quality_score")
    )
