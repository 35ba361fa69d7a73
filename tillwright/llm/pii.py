"""Personal data in texts: patterns, and a skip-chain conditional random field beside them.

Patterns find e-mail and IP addresses, card and phone numbers in their full forms. The field
looks at everything that resembles one of these (a mention): its shape, the mentions before and
after it, and the mentions of the same number or address elsewhere in the text, however far.
Loopy message passing makes the labels of a text agree, so that a phone number written in full
once is also found where its country code is missing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.stages import map_columns

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MENTION = re.compile(r"(?<![\w@.%+(-])(?:\+?\(?[0-9][0-9() .-]*[0-9](?![\w@])|[\w.%+-]*@[\w.-]*\w)")
_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[Span]:
    """Goes from one @ to the next, so that long runs without one cost nothing."""
    end, start, at = 0, 0, text.find("@")
    while at >= 0:
        before = text[max(start, end) : at]
        name = len(before) - len(before.rstrip(_LOCAL))
        start = at + 1
        if name and (domain := _DOMAIN.match(text, start)):
            end = domain.end()
            yield "email", at - name, end
        at = text.find("@", max(start, end))


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find: kind, start and end (exclusive) in code points, by start, then kind."""
    found = list(_emails(text)) if "@" in text else []
    found += [
        ("ip", *m.span()) for m in _IP.finditer(text)
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups())
    ]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _DIGITS.sub("", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_DIGITS.sub("", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@dataclass
class Mentions:
    """What may be personal data in one text; labels are 0 (none) or a kind's number from 1."""

    spans: list[tuple[int, int]]
    known: np.ndarray
    features: np.ndarray
    twins: list[tuple[int, int]]

    @staticmethod
    def of(text: str, found: list[Span]) -> Mentions | None:
        places = [m.span() for m in _MENTION.finditer(text)]
        if not places:
            return None
        known, last, twins, shapes = np.zeros(len(places), int), {}, [], []
        k = 0
        for n, (start, end) in enumerate(places):
            while k < len(found) and found[k][2] <= start:
                k += 1
            if k < len(found) and found[k][1] < end:
                known[n] = KINDS.index(found[k][0]) + 1
            part = text[start:end]
            digits = _DIGITS.sub("", part)
            shapes.append((
                1, "@" in part, part.count(".") == 3, part[0] == "+", "(" in part, "-" in part, " " in part,
                len(digits) < 7, 7 <= len(digits) <= 9, 10 <= len(digits) <= 12, 13 <= len(digits) <= 19, len(digits) > 19,
            ))
            # The same address, or the same last seven digits: the most recent one is the twin.
            twin = part.lower() if "@" in part or len(digits) < 7 else digits[-7:]
            if twin in last:
                twins.append((last[twin], n))
            last[twin] = n
        return Mentions(places, known, np.array(shapes, np.float64), twins)


@dataclass
class SkipChain:
    """Scores of a mention's features, of neighbouring labels and of twins' labels."""

    shape: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def beliefs(self, text: Mentions, rounds: int = 10) -> np.ndarray:
        """The probability of each label for each mention, by loopy message passing.

        Mentions that a pattern found keep their label and inform the others.
        """
        own = text.features @ self.shape
        own -= own.max(1, keepdims=True)
        fixed = text.known > 0
        own[fixed] = -50
        own[fixed, text.known[fixed]] = 0
        n = len(own)
        edges = [(k, k + 1, self.chain) for k in range(n - 1)] + [(a, b, self.skip) for a, b in text.twins]
        source = np.array([x for a, b, _ in edges for x in (a, b)], int)
        target = np.array([x for a, b, _ in edges for x in (b, a)], int)
        if not len(source):
            return np.exp(own) / np.exp(own).sum(1, keepdims=True)
        pair = np.exp(np.stack([x for _, _, score in edges for x in (score, score.T)]))
        back = np.arange(len(source)) ^ 1
        messages = np.zeros((len(source), own.shape[1]))
        for _ in range(rounds):
            total = own.copy()
            np.add.at(total, target, messages)
            sent = total[source] - messages[back]
            sent = np.einsum("ei,eij->ej", np.exp(sent - sent.max(1, keepdims=True)), pair)
            messages = (messages + np.log(sent / sent.sum(1, keepdims=True))) / 2
        total = own.copy()
        np.add.at(total, target, messages)
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)

    def spans(self, text: str | None, sure: float = 0.9) -> tuple[list[Span], list[Span]]:
        """The pattern spans of a text and those that the field adds; the latter overlap none of the former."""
        found = pattern_spans(text or "")
        mentions = Mentions.of(text, found) if text else None
        if mentions is None or mentions.known.all():
            return found, []
        chance = self.beliefs(mentions)
        label = chance.argmax(1)
        added = (mentions.known == 0) & (label > 0) & (chance.max(1) >= sure)
        return found, [(KINDS[label[k] - 1], *mentions.spans[k]) for k in np.flatnonzero(added)]


_COUNTRY = re.compile(r"\+[0-9]{1,3}[ .-]?(?=[(0-9])")


def _shortened(text: str, found: list[Span]) -> tuple[str, list[Span]]:
    """A text with its phone numbers as people write them at home, without the country's code."""
    parts, spans, end, gone = [], [], 0, 0
    for kind, start, stop in found:
        code = _COUNTRY.match(text, start) if kind == "phone" and start >= end else None
        if code:
            parts.append(text[end:start])
            end = code.end()
            spans.append((kind, start - gone, stop - gone - (end - start)))
            gone += end - start
        else:
            spans.append((kind, start - gone, stop - gone))
    return "".join([*parts, text[end:]]), spans


def fit_skip_chain(texts: Iterable[str], steps: int = 300, hidden: float = 0.5, seed: int = 7) -> SkipChain:
    """Learn from what the patterns find in some texts, by pseudo-likelihood.

    Each mention is predicted from its shape and the labels of its neighbours and twins. Half of
    the shapes are hidden, and half of the others' labels, so that the field learns to go by either. Texts with phone numbers
    are learned a second time without the countries' codes, which no pattern finds.
    """
    size, shapes, before, after, twin, truth = len(KINDS) + 1, [], [], [], [], []
    full = [(text, pattern_spans(text)) for text in texts]
    short = [_shortened(text, found) for text, found in full if any(kind == "phone" for kind, _, _ in found)]
    for text, found in full + short:
        own = Mentions.of(text, found)
        if own is None:
            continue
        one_hot = np.eye(size)[own.known]
        none = np.zeros((1, size))
        linked = np.zeros_like(one_hot)
        for a, b in own.twins:
            linked[a] += one_hot[b]
            linked[b] += one_hot[a]
        shapes.append(own.features)
        before.append(np.concatenate((none, one_hot[:-1])))
        after.append(np.concatenate((one_hot[1:], none)))
        twin.append(linked)
        truth.append(one_hot)
    width = 12
    model = SkipChain(np.zeros((width, size)), np.zeros((size, size)), np.zeros((size, size)))
    if not shapes:
        return model
    shape, left, right, linked, labels = map(np.concatenate, (shapes, before, after, twin, truth))
    rng = np.random.default_rng(seed)
    for _ in range(steps):
        seen, near = (rng.random((2, len(shape), 1)) >= hidden).astype(float)
        seen, before, after, twin = shape * seen, left * near, right * near, linked * near
        score = seen @ model.shape + before @ model.chain + after @ model.chain.T + twin @ model.skip
        chance = np.exp(score - score.max(1, keepdims=True))
        error = (labels - chance / chance.sum(1, keepdims=True)) / len(labels)
        model.shape += 2 * (seen.T @ error) - 1e-4 * model.shape
        model.chain += 2 * (before.T @ error + error.T @ after) - 1e-4 * model.chain
        both = twin.T @ error
        model.skip += both + both.T - 1e-4 * model.skip
    return model


def fit_personal_data_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 2000) -> SkipChain:
    """Learn from about `sample` texts that hold a digit or an @, chosen by a hash of their ids."""
    marked = docs.select(id_col, text_col).filter(F.col(text_col).rlike("[0-9@]"))
    share = sample / max(1, marked.count())
    chosen = marked.filter(F.xxhash64(id_col).bitwiseAND(F.lit(0xFFFFFF)) < F.lit(share * (1 << 24)))
    return fit_skip_chain(r[0] for r in chosen.orderBy(id_col).limit(2 * sample).select(text_col).collect())


_SPANS = "array<struct<kind: string, start: int, stop: int>>"


def personal_data(docs: DataFrame, model: SkipChain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id with the spans that the patterns `found` and that the field `added`.

    One row per input row; starts and ends (exclusive) are in code points. Null texts have
    none. Other columns are ignored.
    """

    def rows(ids: list, texts: list) -> Iterable[tuple]:
        for i, text in zip(ids, texts, strict=True):
            yield i, *([dict(zip(("kind", "start", "stop"), s, strict=True)) for s in spans] for spans in model.spans(text))

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs, [id_col, text_col], rows, f"`{id_col}` {kind}, found {_SPANS}, added {_SPANS}")


def redact(docs: DataFrame, model: SkipChain, text_col: str = "text") -> DataFrame:
    """The same rows with each span in `text_col` replaced by its kind, as in `<email>`."""
    at = docs.columns.index(text_col)

    def rows(*columns: list) -> Iterable[tuple]:
        for row in zip(*columns, strict=True):
            text = row[at]
            found, added = model.spans(text)
            parts, end = [], 0
            for kind, start, stop in sorted(found + added, key=lambda s: s[1]):
                if start >= end:
                    parts += [text[end:start], f"<{kind}>"]
                end = max(end, stop)
            yield (*row[:at], "".join(parts) + text[end:] if parts else text, *row[at + 1 :])

    return map_columns(docs, docs.columns, rows, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data: counts and a digest of the patterns' spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = personal_data(docs, fit_personal_data_model(docs))
    rank = F.array(*map(F.lit, KINDS))
    every = F.array_sort(F.transform(
        F.concat("found", "added"),
        lambda s: F.struct(s.start.alias("start"), F.array_position(rank, s.kind).alias("rank"), s.kind.alias("kind"), s.stop.alias("stop")),
    ))
    return found.select(
        "doc_id",
        *(F.expr(f"CAST(size(filter(found, s -> s.kind = '{kind}')) AS long) AS n_{kind}") for kind in KINDS),
        F.sha2(_listed(F.col("found")).cast("binary"), 256).alias("base_sha256"),
        _listed(every).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )
