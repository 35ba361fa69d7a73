"""Benchmark passages in documents, found by greedy string tiling.

Five-word windows that a document shares with a test item, by their Karp-Rabin hashes, are
seeds; their words are compared further. The longest run that both sides have is marked first,
then the longest that is left beside it, until none of five words remains. Running hashes of one
length at a time find it, so repeated words cost no more than others. The share of the item that is
marked shows a leak even where its parts stand apart or in another order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.stages import keep_rows, map_columns
from tillwright.llm.words import folded_words, mix, windows

SEED = 5
#: Characters of test items that one pass over the documents looks for. It bounds what each
#: executor holds; more items take more passes.
CHARS_PER_PASS = 20_000_000


_BASE = 0x9E3779B97F4A7C15


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """The Karp-Rabin hash of each run of `size` words, all from one running sum."""
    power, inverse = (np.cumprod(np.full(len(words) + 1, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * power[:-1])))
    return (total[size:] - total[:-size]) * inverse[: len(words) - size + 1]


def tiles(text: np.ndarray, item: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy tiling of word hashes: start in the text, start in the item, words; longest first.

    No word of either side is in two tiles.
    """
    text, item, found, longest, fresh = text.copy(), item.copy(), [], min(len(text), len(item)), 0
    while True:
        low, high = SEED - 1, longest
        while low < high:  # a common run holds common runs of every smaller length
            middle = (low + high + 1) // 2
            low, high = (middle, high) if np.isin(_runs(item, middle), _runs(text, middle)).any() else (low, middle - 1)
        if low < SEED:
            return found
        longest, places, end = low, {}, 0
        for b, run in enumerate(_runs(item, longest).tolist()):
            places.setdefault(run, []).append(b)
        own, used = _runs(text, longest), np.zeros(len(item), bool)
        for a in np.flatnonzero(np.isin(own, np.array(list(places), np.uint64))).tolist():
            open_places = places[int(own[a])]
            while a >= end and open_places:
                b = open_places.pop(0)
                if not used[b : b + longest].any():
                    found.append((a, b, longest))
                    used[b : b + longest], end = True, a + longest
                    # Marked words equal no other word from now on.
                    for side, at in ((text, a), (item, b)):
                        side[at : at + longest] = mix(np.arange(fresh, fresh + longest, dtype=np.uint64))
                        fresh += longest


@dataclass
class ItemSeeds:
    """The seeds of some test items, in order of their hashes."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    owners: np.ndarray
    first_bits: np.ndarray
    short: dict[bytes, list]

    @staticmethod
    def of(rows: Iterable[tuple]) -> ItemSeeds:
        rows = [(i, folded_words(text)) for i, text in rows]
        own = [windows(words, SEED) for _, words in rows]
        seeds = np.concatenate([np.zeros(0, np.uint64), *own])
        order = np.argsort(seeds, kind="stable")
        short: dict[bytes, list] = {}
        for i, words in rows:
            if 0 < len(words) < SEED:
                short.setdefault(words.tobytes(), []).append(i)
        first_bits = np.zeros(1 << 22, bool)
        first_bits[seeds >> np.uint64(42)] = True
        return ItemSeeds(
            [i for i, _ in rows], [words for _, words in rows], seeds[order],
            np.repeat(np.arange(len(rows)), [len(s) for s in own])[order], first_bits, short,
        )

    def found_in(self, text: str | None) -> Iterator[tuple]:
        """For each item that shares a seed with the text: its id, its marked share and the number of tiles.

        An item of under five words has no seed. It is found where it makes a whole line.
        """
        if self.short and text:
            lines = {folded_words(line).tobytes() for line in text.split("\n")}
            yield from ((i, 1.0, 1) for line in lines.intersection(self.short) for i in self.short[line])
        words = folded_words(text)
        hashes = windows(words, SEED)
        near = np.flatnonzero(self.first_bits[hashes >> np.uint64(42)])
        low, high = (np.searchsorted(self.seeds, hashes[near], side) for side in ("left", "right"))
        shared = near[low < high]
        if not len(shared):
            return
        # Only words in shared seeds can be in a tile; a word that no item has parts those that don't touch.
        covered = np.unique(shared[:, None] + np.arange(SEED))
        parts = np.flatnonzero(np.diff(covered) > 1) + 1
        compared = np.insert(words[covered], parts, mix(np.arange(1 << 40, (1 << 40) + len(parts), dtype=np.uint64)))
        distinct = np.unique(hashes[shared])
        low, high = (np.searchsorted(self.seeds, distinct, side) for side in ("left", "right"))
        for owner in sorted({o for a, b in zip(low.tolist(), high.tolist(), strict=True) for o in self.owners[a:b].tolist()}):
            marked = tiles(compared, self.words[owner])
            yield self.ids[owner], sum(n for _, _, n in marked) / len(self.words[owner]), len(marked)


def benchmark_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", coverage: float = 0.5,
) -> DataFrame:
    """The pairs of a document and a test item of which the document has at least `coverage`.

    Columns: the document's id, the item's id, `coverage` and `tiles` (runs that it is made of).
    Case and punctuation don't count. Null texts match nothing, and items of under five
    words only whole lines; rows that repeat are reported each time. Other columns are ignored. The items go
    through in parts of bounded size, each held by every executor while the documents pass.
    """
    kinds = [df.schema[c].dataType.simpleString() for df, c in ((docs, id_col), (items, item_col))]
    schema = f"doc {kinds[0]}, item {kinds[1]}, coverage double, tiles long"
    found = None
    for known in _parts(items, item_col, item_text_col):

        def rows(ids: list, texts: list, known=known) -> Iterable[tuple]:
            for i, text in zip(ids, texts, strict=True):
                yield from ((i, *leak) for leak in known.value.found_in(text) if leak[1] >= coverage)

        leaks = map_columns(docs, [id_col, text_col], rows, schema)
        found = leaks if found is None else found.union(leaks)
    return found.withColumnsRenamed({"doc": id_col, "item": item_col})


def without_leaks(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", coverage: float = 0.5
) -> DataFrame:
    """The documents that have less than `coverage` of every test item, all columns unchanged."""
    for known in _parts(items, item_col, item_text_col):
        docs = keep_rows(
            docs, text_col,
            lambda texts, known=known: [all(leak[1] < coverage for leak in known.value.found_in(text)) for text in texts],
        )
    return docs


def _parts(items: DataFrame, item_col: str, text_col: str) -> Iterator[Broadcast]:
    """The items in parts of about CHARS_PER_PASS characters at most."""
    chars = items.agg(F.sum(F.length(text_col))).first()[0] or 0
    parts = 1 + chars // CHARS_PER_PASS
    for part in range(parts):
        own = items.filter(F.coalesce(F.pmod(F.xxhash64(text_col), F.lit(parts)), F.lit(0)) == part)
        yield items.sparkSession.sparkContext.broadcast(ItemSeeds.of(own.select(item_col, text_col).toLocalIterator()))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_leaks(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
