"""Language of a text from a linear-chain conditional random field over its words.

Each word gets a score for each language from its letter trigrams, its first and last
letters and a lexicon of frequent words. Learned transitions between neighbouring words and
the forward-backward algorithm turn the scores into probabilities, so a passage in a second
language is labelled as such. A text's language is the one that most of its words have.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.stages import keep_rows, map_columns
from tillwright.llm.words import MARKS, hash_spans, spans, utf8

UNKNOWN = "und"
_SLOTS = 1 << 16
_AFFIX = 4
#: Training chains: runs of words of one language, several runs one after another.
_RUN, _RUNS = 16, 4


@dataclass
class WordFeatures:
    """Feature numbers of the words of one or more texts: letter trigrams, and three per word."""

    grams: np.ndarray
    sizes: np.ndarray
    fixed: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        if not len(self.sizes):
            return np.zeros((0, weights.shape[1]), weights.dtype)
        first = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))
        return np.add.reduceat(weights[self.grams], first, axis=0) + weights[self.fixed].sum(1)


def word_features(text: str | None, lexicon: np.ndarray) -> WordFeatures:
    """Features of the lower-case words of a text; `lexicon` holds sorted word hashes."""
    data = utf8(text and text.lower())
    starts, stops = spans(data, MARKS)
    framed = np.full(len(data) + 2, 32, np.uint32)
    inside = ~MARKS[data]
    framed[1:-1][inside] = data[inside]
    grams = (framed[:-2] << 16 | framed[1:-1] << 8 | framed[2:])[inside] * np.uint32(2654435761) >> np.uint32(16)
    head = hash_spans(data, starts, np.minimum(starts + _AFFIX, stops)) % _SLOTS + _SLOTS
    tail = hash_spans(data, np.maximum(stops - _AFFIX, starts), stops) % _SLOTS + 2 * _SLOTS
    word = hash_spans(data, starts, stops)
    place = np.minimum(np.searchsorted(lexicon, word), len(lexicon) - 1)
    known = np.where(lexicon[place] == word, place + 1, 0) + 3 * _SLOTS
    return WordFeatures(grams.astype(np.int64), stops - starts, np.stack([head, tail, known], 1).astype(np.int64))


def posteriors(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The probability of each label for each word: forward-backward over all chains at once.

    `scores` has the words of the chains one after another, `lengths` their numbers of
    words, `moves` the score of each label after each other.
    """
    emit = np.exp(scores - scores.max(1, keepdims=True)) if len(scores) else scores
    step = np.exp(moves)
    order = np.argsort(-lengths, kind="stable")
    begins = (np.cumsum(lengths) - lengths)[order]
    # How many chains have a word at each place; longer chains come first.
    running = len(order) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    forward = np.empty_like(emit)
    now = np.ones((len(order), emit.shape[1]), emit.dtype)
    for t, n in enumerate(running.tolist()):
        at = begins[:n] + t
        now = (now[:n] @ step if t else now[:n]) * emit[at]
        now /= now.sum(1, keepdims=True)
        forward[at] = now
    after = np.ones((len(order), emit.shape[1]), emit.dtype)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = begins[:n] + t
        forward[at] *= after[:n]
        back = (emit[at] * after[:n]) @ step.T
        after[:n] = back / back.sum(1, keepdims=True)
    return forward / forward.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    labels: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def word_labels(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text, the probability of each language for each of its words."""
        # A text's features take far more room than its scores, so they aren't kept.
        made = [word_features(text, self.lexicon).scores(self.weights) for text in texts]
        lengths = np.array([len(scores) for scores in made], np.int64)
        return np.split(posteriors(np.concatenate(made), lengths, self.moves), np.cumsum(lengths)[:-1])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of each text and its share of the words; `und` and 0 without letters."""
        found = []
        for text, words in zip(texts, self.word_labels(texts) if self.labels and texts else [()] * len(texts), strict=True):
            if not len(words) or not any(map(str.isalpha, text)):
                found.append((UNKNOWN, 0.0))
            else:
                share = words.mean(0)
                found.append((self.labels[int(share.argmax())], min(1.0, float(share.max()))))
        return found


def train(texts: list[str], labels: list[str], passes: int = 6, rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Fit the field on texts of known language.

    Runs of words of different texts follow one another in the training chains, so that the
    transitions are learned from text that switches its language.
    """
    names = sorted(set(labels))
    hashes = []
    for text in texts:
        data = utf8(text.lower())
        hashes.append(hash_spans(data, *spans(data, MARKS)))
    seen, times = np.unique(np.concatenate([*hashes, np.zeros(1, np.uint64)]), return_counts=True)
    lexicon = seen[times >= min(5, times.max())]
    weights = np.zeros((3 * _SLOTS + len(lexicon) + 1, len(names)), np.float32)
    moves = np.zeros((len(names), len(names)), np.float32)
    runs = []
    for text, label in zip(texts, labels, strict=True):
        made = word_features(text, lexicon)
        ends = np.concatenate(([0], np.cumsum(made.sizes)))
        for k in range(0, len(made.sizes), _RUN):
            stop = min(k + _RUN, len(made.sizes))
            runs.append((made.grams[ends[k] : ends[stop]], made.sizes[k:stop], made.fixed[k:stop], names.index(label)))
    rng, size = np.random.default_rng(seed), 256 * _RUNS
    squares, move_squares = np.full(weights.shape, 1e-3, np.float32), np.full(moves.shape, 1e-3, np.float32)
    for _ in range(passes):
        order = rng.permutation(len(runs))
        for k in range(0, len(order), size):
            own = [runs[i] for i in order[k : k + size]]
            grams, sizes, fixed = (np.concatenate([r[i] for r in own]) for i in range(3))
            truth = np.repeat([r[3] for r in own], [len(r[1]) for r in own])
            lengths = np.add.reduceat([len(r[1]) for r in own], np.arange(0, len(own), _RUNS))
            chance = posteriors(WordFeatures(grams, sizes, fixed).scores(weights), lengths, moves)
            error = -chance
            error[np.arange(len(truth)), truth] += 1
            slope, per_gram = np.zeros_like(weights), np.repeat(error, sizes, axis=0)
            for j in range(len(names)):
                slope[:, j] = np.bincount(grams, per_gram[:, j], len(weights))
                for column in fixed.T:
                    slope[:, j] += np.bincount(column, error[:, j], len(weights))
            inner = np.ones(len(truth), bool)
            inner[np.cumsum(lengths) - 1] = False
            pair = np.flatnonzero(inner)
            move = -(chance[pair].T @ chance[pair + 1])
            np.add.at(move, (truth[pair], truth[pair + 1]), 1)
            for value, change, total in ((weights, slope, squares), (moves, move, move_squares)):
                total += change**2
                value += rate * change / np.sqrt(total)
    return LanguageModel(names, lexicon, weights, moves)


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", per_label: int = 150) -> LanguageModel:
    """Train on about `per_label` documents of each language, chosen by a hash of their ids.

    Rows without text or label are left out. A table without labels gives a model that calls
    every text unknown.
    """
    labelled = docs.select(id_col, text_col, label_col).dropna(subset=[text_col, label_col])
    counts = {label: n for label, n in labelled.groupBy(label_col).count().collect()}
    if not counts:
        return LanguageModel([], np.zeros(1, np.uint64), np.zeros((3 * _SLOTS + 2, 1), np.float32), np.zeros((1, 1), np.float32))
    chance = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, per_label / n)))
    place = F.xxhash64(id_col)
    sample = (
        labelled.filter((place.bitwiseAND(F.lit(0xFFFFFF)) / F.lit(float(1 << 24))) < chance[F.col(label_col)])
        .orderBy(place).limit(2 * per_label * len(counts)).select(text_col, label_col).collect()
    )
    return train([r[0] for r in sample], [r[1] for r in sample])


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, `lang_pred` and `score` (the share of words in that language).

    One row per input row; `und` with score 0 where the text is null or has no letter. Only
    the text is read besides the id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(ids: list, texts: list) -> Iterable[tuple]:
        for i, (label, score) in zip(ids, shared.value.predict(texts), strict=True):
            yield i, label, score

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs, [id_col, text_col], rows, f"`{id_col}` {kind}, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents whose text has a language, all columns unchanged; null texts and those without letters go.

    A model without labels can't tell languages, so every text with a letter stays.
    """
    if not model.labels:
        return keep_rows(docs, text_col, lambda texts: [any(map(str.isalpha, text or "")) for text in texts])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_rows(docs, text_col, lambda texts: [label != UNKNOWN for label, _ in shared.value.predict(texts)])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(docs.filter(~held_out))
    return label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
