"""Quality filter whose limits follow each language and source.

A text is measured (word length, symbols, repeated lines and word windows). The
values of each language and source go into mergeable quantile sketches, the
sketches give limits, and documents beyond the limits of their own group go.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.stages import map_columns, saved
from tillwright.llm.words import BLANKS, hash_spans, spans, utf8, windows

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_NEWLINE = np.zeros(256, bool)
_NEWLINE[10] = True
_WINDOW = 5

COUNTS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
#: What the limits are set on, and the least distance of a limit from the group's upper quartile.
MEASURES = {
    "chars_per_word": ("try_divide(word_chars, n_words)", 2.0),
    "symbols_per_word": ("try_divide(n_symbols, n_words)", 0.2),
    "dup_line_share": ("try_divide(n_dup_lines, n_lines)", 0.3),
    "repeat_share": ("try_divide(n_repeat_words, n_words)", 0.1),
}


def text_counts(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, their code points, symbols, lines with a word, repeated lines, and words in repeated windows."""
    data = utf8(text)
    starts, stops = spans(data, BLANKS)
    n = len(starts)
    chars = int(((data & 0xC0) != 0x80).sum() - BLANKS[data].sum())
    line_starts, line_stops = spans(data, _NEWLINE)
    worded = np.searchsorted(starts, line_stops) > np.searchsorted(starts, line_starts)
    lines = hash_spans(data, line_starts[worded], line_stops[worded])
    _, place, times = np.unique(
        windows(hash_spans(data, starts, stops), _WINDOW), return_inverse=True, return_counts=True
    )
    repeated = np.flatnonzero(times[place] > 1)
    edges = np.zeros(n + 1, np.int64)
    edges[repeated] += 1
    edges[repeated + _WINDOW] -= 1
    covered = int((np.cumsum(edges) > 0).sum())
    return n, chars, int(_SYMBOLS[data].sum()), len(lines), len(lines) - len(np.unique(lines)), covered


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The id, the group columns and the counts of each whole text (null: no words)."""

    def rows(ids: list, texts: list, *keys: list) -> Iterable[tuple]:
        for i, text, *key in zip(ids, texts, *keys, strict=True):
            yield i, *key, *text_counts(text)

    types = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join(f"`{c}` {types[c]}" for c in (id_col, *groups))
    return map_columns(docs, [id_col, text_col, *groups], rows, f"{schema}, {COUNTS}")


def limits(counts: DataFrame, groups: tuple[str, ...] = ("lang", "source"), spread: float = 4.0, min_rows: int = 200) -> DataFrame:
    """The upper limit of each measure for each group.

    A limit lies `spread` interquartile ranges above the upper quartile, or further where
    the values hardly vary. It is blended with the limit of the merged sketches of all groups with
    the same first key (its language): a group of `min_rows` documents has half of the say, a larger
    one more. The sketches are approximate and drawn at random, so a document right at a limit may
    be judged differently in another run.
    """
    worded = counts.filter("n_words > 0")
    own = worded.groupBy(*groups).agg(
        F.count("*").alias("n"),
        *(F.kll_sketch_agg_double(F.expr(value)).alias(m) for m, (value, _) in MEASURES.items()),
    )
    wide = own.groupBy(F.col(groups[0]).alias("wide_key")).agg(
        *(F.kll_merge_agg_double(m).alias(f"wide_{m}") for m in MEASURES)
    )
    both = own.join(wide, F.col(groups[0]).eqNullSafe(F.col("wide_key")))

    def upper(sketch: str, name: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + F.greatest(spread * (high - low), F.lit(MEASURES[name][1]))

    def limit(name: str) -> Column:
        say = F.col("n") / (F.col("n") + min_rows)
        return (say * upper(name, name) + (1 - say) * upper(f"wide_{name}", name)).alias(f"max_{name}")

    return both.select(*groups, *(limit(m) for m in MEASURES))


def adaptive_filter(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, ...] = ("lang", "source"), spread: float = 4.0, min_rows: int = 200) -> DataFrame:
    """Each document's id, counts, `base_failed` and `kept`, one row per input row.

    `base_failed` is the fixed floor: under 10 words, or over a fifth of the words in
    repeated five-word windows. The rest is kept if it lies within the limits of its
    language and source. Null language or source is a group of its own; null text has no
    words and fails. Other columns are ignored.
    """
    counts = saved(measure(docs, id_col, text_col, groups), "text-counts")
    bounds = limits(counts, groups, spread, min_rows)
    names = {g: f"of_{g}" for g in groups}
    same = [counts[g].eqNullSafe(F.col(names[g])) for g in groups]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    within = reduce(and_, (F.coalesce(F.expr(value) <= F.col(f"max_{m}"), F.lit(True)) for m, (value, _) in MEASURES.items()))
    joined = counts.join(bounds.withColumnsRenamed(names), same, "left")
    return joined.select(
        id_col, *groups, *(c.split()[0] for c in COUNTS.split(", ")),
        failed.alias("base_failed"), (~failed & within).alias("kept"),
    )


def quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality filter, with what was counted in each."""
    kept = adaptive_filter(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lang", "source",
    )
