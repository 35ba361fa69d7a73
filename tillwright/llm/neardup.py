"""Near-duplicate documents by Order MinHash, verified by banded alignment.

A text's five-word windows are labelled by how often each occurred before. For each hash
function a sketch keeps the two smallest labelled windows in the order of the text. Two texts
agree on a sketch if they share the windows and their order, which follows edit similarity
and not only shared content. Texts with an equal sketch are candidates, and the one of them that
meets the most texts leads them: an original is close to its versions, which may differ from each
other. First each text is aligned with its best leader only, which joins most classes. After that
each round aligns the classes that still share a sketch with a new leader of theirs. When leaders
have all but ceased to find links, the texts that are left mostly share no more than a passage.
Of these every pair with a common sketch is settled: two texts that align have one of their rarest
words in common too, at places that leave room for the rest, and only such pairs are aligned.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.stages import Scratch, map_columns
from tillwright.llm.words import folded_words, mix, windows

WINDOW = 5
_KEPT = 2
#: Leaders are followed by rare words after a round in which fewer than this share of the aligned pairs were near duplicates.
_YIELD = 0.005
#: Pairs that one task aligns.
_PAIRS = 4000
#: Slots that stand for keys when few of very many documents are looked up.
_SLOTS = 1 << 24


def order_sketches(words: np.ndarray, sketches: int) -> np.ndarray:
    """One 64-bit value per hash function: its two smallest labelled windows, in text order."""
    if not len(words):
        return np.zeros(0, np.int64)
    found = windows(words, min(WINDOW, len(words)))
    order = np.argsort(found, kind="stable")
    new = np.concatenate(([True], np.diff(found[order]) != 0))
    place = np.arange(len(found))
    earlier = np.empty(len(found), np.uint64)
    earlier[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    labelled = mix(found + earlier * np.uint64(0x9E3779B97F4A7C15))
    values, seeds = np.empty(sketches, np.uint64), mix(np.arange(1, sketches + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(sketches):
        seeded = labelled * seeds[k]
        low = int(seeded.argmin())
        value = seeded[low]
        if len(seeded) > 1:
            seeded[low] = np.iinfo(np.uint64).max
            other = int(seeded.argmin())
            pair = (value, seeded[other]) if low < other else (seeded[other], value)
            value = windows(np.array(pair), _KEPT)[0]
        values[k] = value
    return mix(values + np.arange(sketches, dtype=np.uint64)).view(np.int64)


def alignment(left: np.ndarray, right: np.ndarray, least: float) -> float:
    """The share of the longer text's words that align in order, if it is `least` or more; else 0 or a lower bound.

    The longest common subsequence within a diagonal band, one bit per word of `right`. Texts
    that reach `least` can't leave the band: its half-width is how many words may go unaligned.
    """
    longer = max(len(left), len(right))
    if min(len(left), len(right)) < least * longer:
        return 0.0
    half = int((1 - least) * longer) + 1
    at: dict[int, int] = defaultdict(int)
    for j, word in enumerate(right.tolist()):
        at[word] |= 1 << j
    full = (1 << len(right)) - 1
    band, row = (1 << (2 * half + 1)) - 1, full
    for i, word in enumerate(left.tolist()):
        if word in at:
            near = band << (i - half) if i > half else band >> (half - i)
            match = row & at[word] & near
            if match:
                row = (row + match | row - match) & full
    return (len(right) - row.bit_count()) / longer


def rare_words(words: np.ndarray, texts_with: np.ndarray, least: float) -> tuple[np.ndarray, ...]:
    """A text's rarest words, for each how many words of the text are rarer, and its first and last place.

    If two texts align to `least`, the rarest aligned word is among these in both: all rarer words
    go unaligned. `texts_with` says of each of the 65,536 words how many texts have it.
    """
    order = np.lexsort((words, texts_with[words]))
    ranked = words[order]
    starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    lasts = np.maximum.reduceat(order, starts)
    near = len(words) - starts >= least * len(words)
    return tuple(found[near].astype(np.int32) for found in (ranked[starts], starts, order[starts], lasts))


def sketch_texts(docs: DataFrame, id_col: str, text_col: str, sketches: int) -> DataFrame:
    """For each document digests of its text and of its words, their number, its sketches, and 16 bits of each word for alignment."""

    def rows(ids: list, exact: list, texts: list) -> Iterable[tuple]:
        for i, text_md5, text in zip(ids, exact, texts, strict=True):
            words = folded_words(text)
            key = hashlib.md5(words.tobytes()).digest() if len(words) else None
            yield i, text_md5, key, len(words), order_sketches(words, sketches).tolist(), words.astype("<u2").tobytes()

    kind = docs.schema[id_col].dataType.simpleString()
    named = docs.select(F.col(id_col).alias("id"), _exact(text_col).alias("exact"), F.col(text_col).alias("text"))
    return map_columns(named, ["id", "exact", "text"], rows, f"id {kind}, exact binary, text_key binary, n_words int, sketches array<long>, words binary")


def _exact(text_col: str) -> F.Column:
    return F.unhex(F.md5(F.coalesce(text_col, F.lit(""))))


def words_of(keys: DataFrame, made: DataFrame, copies: DataFrame, scratch: Scratch) -> DataFrame:
    """The words of the texts with these keys, each from the copy that `copies` names.

    That copy is found by its id too, so a text with many copies is no hot key.
    """
    wanted = copies.join(keys, "text_key").withColumnRenamed("text_key", "wanted")
    chosen = (F.col("text_key") == F.col("wanted")) & F.col("id").eqNullSafe(F.col("first_id"))
    return scratch.saved(made.select("text_key", "id", "words").join(wanted, chosen).groupBy("text_key").agg(F.min("words").alias("words")), "words")


def aligned(pairs: DataFrame, made: DataFrame, copies: DataFrame, least: float, scratch: Scratch) -> DataFrame:
    """The classes `a` and `b` of those pairs of text keys, `member` and `leader`, whose words align."""
    words = words_of(pairs.select(F.explode(F.array("member", "leader")).alias("text_key")).distinct(), made, copies, scratch)
    left = words.select(F.col("text_key").alias("member"), F.col("words").alias("member_words"))
    right = words.select(F.col("text_key").alias("leader"), F.col("words").alias("leader_words"))

    def rows(*columns: list) -> Iterable[tuple]:
        for a, b, one, other in zip(*columns, strict=True):
            if alignment(np.frombuffer(one, "<u2"), np.frombuffer(other, "<u2"), least) >= least:
                yield a, b

    # Pairs are short rows, but each takes up to milliseconds: tasks get equal numbers of them.
    joined = pairs.repartition(pairs.count() // _PAIRS + 1).join(left, "member").join(right, "leader")
    links = scratch.saved(map_columns(joined, ["a", "b", "member_words", "leader_words"], rows, "a binary, b binary"), "aligned")
    scratch.remove(words)
    return links


def connected(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest key that each linked key, but for that key itself, is connected with, as `node` and `root`.

    Every round points each node at the smallest key among its neighbours, and the neighbours
    at that key too, until no link changes. Only counts reach the driver.
    """
    edges, before = scratch.saved(links.filter("a <> b").distinct(), "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        # The larger neighbours of a node, and the node itself, link to the smallest of them.
        up = both.join(least, "a")
        earlier, edges = edges, scratch.saved(
            up.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).filter("a <> b").distinct(), "links"
        )
        scratch.remove(earlier)
        after = edges.agg(F.count("*"), F.countDistinct("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before or after[0] == 0:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        before = after


def joined_classes(classes: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """The root of each text after links between classes; only the roots take part in the search."""
    moved = connected(links, scratch)
    onward = classes.join(moved.select(F.col("node").alias("root"), F.col("root").alias("new_root")), "root", "left")
    return scratch.saved(onward.select("node", F.coalesce("new_root", "root").alias("root")).union(moved), "classes")


def pairs_by_rare_words(placed: DataFrame, made: DataFrame, copies: DataFrame, least: float, scratch: Scratch) -> DataFrame:
    """All pairs of texts of different classes that share a bucket, but for those that can't align to `least`."""
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("bucket")
    texts = scratch.saved(placed.join(mixed, "bucket").groupBy("text_key", "n_words", "root").agg(F.collect_set("bucket").alias("buckets")), "texts")
    words = words_of(texts.select("text_key"), made, copies, scratch)

    def counts(found: list) -> Iterable[tuple]:
        texts_with = np.bincount(np.concatenate([np.unique(np.frombuffer(own, "<u2")) for own in found]))
        return ((int(word), int(texts_with[word])) for word in np.flatnonzero(texts_with))

    texts_with = np.zeros(1 << 16, np.int64)
    # One row for each of at most 65,536 words, however many texts there are.
    for word, n in map_columns(words, ["words"], counts, "word int, n long").groupBy("word").agg(F.sum("n")).collect():
        texts_with[word] = n

    def rows(keys: list, found: list) -> Iterable[tuple]:
        for key, own in zip(keys, found, strict=True):
            yield key, *rare_words(np.frombuffer(own, "<u2"), texts_with, least)

    lists = ["word", "rarer", "first", "last"]
    rare = map_columns(words, ["text_key", "words"], rows, "text_key binary, " + ", ".join(f"{name} array<int>" for name in lists))
    each = scratch.saved(rare.join(texts, "text_key").select(*texts.columns, F.inline(F.arrays_zip(*lists))), "rare")
    one, other = each.alias("one"), each.alias("other")
    needed = least * F.greatest("one.n_words", "other.n_words")
    before = F.least("one.last", "other.last")
    after = F.least(F.col("one.n_words") - F.col("one.first"), F.col("other.n_words") - F.col("other.first"))
    near = (
        (F.col("one.word") == F.col("other.word")) & (F.col("one.text_key") < F.col("other.text_key")) & (F.col("one.root") != F.col("other.root"))
        & (F.col("one.n_words") - F.col("one.rarer") >= needed) & (F.col("other.n_words") - F.col("other.rarer") >= needed)
        & (before + after >= needed) & F.arrays_overlap("one.buckets", "other.buckets")
    )
    pairs = scratch.saved(one.join(other, near).select(
        F.col("one.text_key").alias("member"), F.col("other.text_key").alias("leader"), F.col("one.root").alias("a"), F.col("other.root").alias("b")
    ).distinct(), "pairs")
    scratch.remove(texts, words, each)
    return pairs


def text_links(made: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """The root of each text that links connect with others, from the sketches of all texts."""
    # Copies are dropped before a text becomes a row for each sketch.
    texts = made.filter("text_key is not null").groupBy("text_key").agg(F.first("n_words").alias("n_words"), F.first("sketches").alias("sketches"))
    buckets = texts.select("text_key", "n_words", F.explode(F.array_distinct("sketches")).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("n_words").alias("n")).filter("n > 1")
    members = scratch.saved(buckets.join(shared, "bucket"), "buckets")
    met = scratch.saved(members.groupBy("text_key").agg(F.sum("n").alias("met")), "met")
    copies = scratch.saved(made.filter("text_key is not null").groupBy("text_key").agg(F.min("id").alias("first_id")), "copies")

    waiting = members.select("bucket", "text_key", "n_words").join(met, "text_key")
    classes, turn, leading = made.sparkSession.createDataFrame([], "node binary, root binary"), 0, True
    while True:
        placed = scratch.saved(waiting.join(classes, F.col("text_key") == F.col("node"), "left").select(
            *waiting.columns, F.coalesce("root", "text_key").alias("root")
        ), "placed")
        if not leading:
            scratch.remove_all_but(made, copies, classes, placed)
            links = aligned(pairs_by_rare_words(placed, made, copies, similarity, scratch), made, copies, similarity, scratch)
            return classes if links.isEmpty() else joined_classes(classes, links, scratch)
        lead = F.max(F.struct("met", "text_key", "n_words", "root")).alias("lead")
        # Only the first two rounds start from all members.
        scratch.remove_all_but(made, copies, classes, placed, *((members, met) if turn == 0 else ()))
        leaders = scratch.saved(placed.groupBy("bucket").agg(lead, F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("bucket", "lead"), "leaders")
        # Texts whose lengths differ too much can't align; no words are fetched for them.
        longer, shorter = F.greatest("n_words", "lead.n_words"), F.least("n_words", "lead.n_words")
        led = placed.join(leaders, "bucket").filter((F.col("root") != F.col("lead.root")) & (shorter >= similarity * longer))
        if turn == 0:
            led = led.groupBy("text_key", "root").agg(F.max("lead").alias("lead"))
        pairs = scratch.saved(led.select(
            F.col("text_key").alias("member"), F.col("lead.text_key").alias("leader"), F.col("root").alias("a"), F.col("lead.root").alias("b")
        ).distinct(), "pairs")
        links = aligned(pairs, made, copies, similarity, scratch)
        found, tried = links.count(), pairs.count()
        if found:
            classes = joined_classes(classes, links, scratch)
        if turn:
            leading = found > _YIELD * tried
            # A leader has met its whole bucket and leaves it.
            spent = leaders.select("bucket", F.col("lead.text_key").alias("text_key"))
            waiting = placed.join(leaders.select("bucket"), "bucket").join(spent, ["bucket", "text_key"], "left_anti").drop("root")
        turn += 1


def classify(docs: DataFrame, id_col: str, text_col: str, similarity: float, sketches: int, scratch: Scratch) -> DataFrame:
    """Each row's `id`, the digest of its `exact` text and its `class`, null for texts without a word."""
    made = scratch.saved(sketch_texts(docs, id_col, text_col, sketches), "sketches")
    classes = text_links(made, similarity, scratch)
    rows = scratch.saved(made.join(classes, F.col("text_key") == F.col("node"), "left").select(
        "id", "exact", F.coalesce("root", "text_key").alias("class")
    ), "classes")
    scratch.remove_all_but(rows)
    return rows


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.85, sketches: int = 32) -> DataFrame:
    """Each document's id with the smallest id of its group, as `class_id`.

    Texts are near duplicates if `similarity` of the longer one's words align; case and
    punctuation don't count. Classes are closed over links. One row per input row; a text that
    is null or has no word is alone in its class, and other columns are ignored. Of the pairs at
    the least similarity, over nine in ten have a sketch in common; more `sketches` find more.
    """
    rows = classify(docs, id_col, text_col, similarity, sketches, Scratch(docs.sparkSession))
    first = rows.filter("class is not null").groupBy("class").agg(F.min("id").alias("class_id"))
    return rows.join(first, "class", "left").select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))


def split_by_slot(docs: DataFrame, keys: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The documents that surely have none of these keys, and those that may have one.

    Every key marks one of 17 million slots, 64 to a row, so the list that every executor gets stays
    small however many keys there are. Only the second part, the keys' own documents and a few
    others, need be shuffled for a join.
    """
    slot = F.pmod(F.xxhash64(*columns), F.lit(_SLOTS))
    part, bit = F.shiftright(slot, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    marked = keys.groupBy(part.alias("slot_part")).agg(F.bit_or(bit).alias("slot_bits"))
    placed = docs.join(F.broadcast(marked), part == F.col("slot_part"), "left")
    listed = F.coalesce(F.col("slot_bits").bitwiseAND(bit) != 0, F.lit(False))
    return placed.filter(~listed).select(*docs.columns), placed.filter(listed).select(*docs.columns)


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each class the text with the smallest id stays.

    Of rows that agree in id and text one stays; rows that repeat an id with another text are
    documents of their own. Rows without id stay.
    """
    scratch = Scratch(docs.sparkSession)
    rows = classify(docs, id_col, text_col, 0.85, 32, scratch).filter("id is not null and class is not null")
    first = rows.groupBy("class").agg(F.min(F.struct("id", "exact")).alias("first"))
    others = rows.join(first, "class").filter(F.struct("id", "exact") != F.col("first")).select(F.col("id").alias(id_col), "exact").distinct()
    twins = scratch.saved(others, "others")
    again = scratch.saved(rows.groupBy(F.col("id").alias(id_col), "exact").count().filter("count > 1").drop("count"), "repeated")
    scratch.remove_all_but(twins, again)
    unlisted, listed = split_by_slot(docs.withColumn("exact", _exact(text_col)), twins.union(again), [id_col, "exact"])
    kept = listed.join(twins, [id_col, "exact"], "left_anti")
    once = unlisted.unionByName(kept.join(again, [id_col, "exact"], "left_anti"))
    if not again.isEmpty():
        once = once.unionByName(kept.join(again, [id_col, "exact"], "left_semi").dropDuplicates([id_col, "exact"]))
    return once.select(*docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
