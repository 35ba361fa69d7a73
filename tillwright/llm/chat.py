"""Conversations as prefix trees of formatted turns, for training on each shared turn once.

Conversations that begin with the same turns share these turns' tokens. A tree is laid out
depth first as one token sequence. Each turn has its place in the sequence, the position ids
that it would have in its conversation, and the intervals of its ancestors, to which its
tokens may attend beside each other.

Sorted by their turns, conversations come in depth-first order, and a turn is new where a
conversation leaves the one before it. The sorted rows are dealt out in ranges. A first pass
sums each range up, the driver adds the sums up (one small row per range), and a second pass
lays the turns out, so a tree may be larger than any one task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.bpe import BytePairs, shared_pairs
from tillwright.llm.stages import arrow_schema, map_columns, saved
from tillwright.plans.storage import shared_root

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def format_turn(role: str | None, text: str | None) -> str:
    """A turn between control strings. What could read as one inside gets a backslash more."""
    role = (role or "").replace("\\", "\\\\").replace("\n", "\\n")
    return f"{START}{_CONTROL.sub(r'<\\\1|', role)}\n{_CONTROL.sub(r'<\\\1|', text or '')}{END}\n"


def plain(text: str) -> str:
    """A text as it was before its control strings were escaped."""
    return _ESCAPED.sub(r"<\1|", text)


def parse_turn(turn: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, text = turn[len(START) : -len(END) - 1].partition("\n")
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], plain(role)), plain(text)


@dataclass
class Layout:
    """Where the layout of a tree stands: the tokens so far and the turns of the last conversation."""

    tokens: int = 0
    path: list[tuple[str, int, int]] = field(default_factory=list)  # key, start, tokens

    def shared(self, keys: list[str]) -> int:
        """How many turns a conversation has in common with the last one."""
        n = 0
        while n < min(len(keys), len(self.path)) and self.path[n][0] == keys[n]:
            n += 1
        return n

    def add(self, keys: list[str], sizes: list[int]) -> int:
        """Lay a conversation out; returns the number of its turns that were there already."""
        n = self.shared(keys)
        if n == 0:
            self.tokens = 0
        del self.path[n:]
        for key, size in zip(keys[n:], sizes[n:], strict=True):
            self.path.append((key, self.tokens, size))
            self.tokens += size
        return n

    def after(self, first: list[str], own: Layout, one_tree: bool) -> Layout:
        """The state after a range that was laid out alone, as `own`, and begins with the path `first`."""
        n = self.shared(first)
        if n == 0 or not one_tree:
            return own
        shift = self.tokens - sum(size for _, _, size in self.path[:n])
        path = [
            self.path[k] if k < n and self.path[k][0] == key else (key, start + shift, size)
            for k, (key, start, size) in enumerate(own.path)
        ]
        return Layout(own.tokens + shift, path)


def _joined(spans: Iterable[tuple[int, int]]) -> list[dict]:
    made: list[dict] = []
    for start, stop in spans:
        if made and made[-1]["stop"] == start:
            made[-1]["stop"] = stop
        else:
            made.append({"start": start, "stop": stop})
    return made


def conversation_paths(turns: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per conversation: `conv_id`, the key of each prefix, and its turns as token ids.

    Turns go by `turn`; where that repeats, by role and text. Control strings are the two ids
    after the vocabulary. Role and text are encoded apart, so that no token holds some of both;
    `heads` counts the tokens before each text. A row without `conv_id` is a conversation of its
    own, numbered in `alone`.
    """
    numbered = turns.withColumn("alone", F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()))
    whole = numbered.groupBy("conv_id", "alone").agg(
        F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns")
    )
    encoder = shared_pairs(turns.sparkSession, ranks)

    def rows(ids: list, alone: list, conversations: list) -> Iterator[tuple]:
        pairs = encoder()
        start, end = (k.to_bytes(4, "little") for k in control_ids(pairs))
        texts = [[format_turn(t["role"], t["text"]) for t in own] for own in conversations]
        parts = [text[len(START) : -len(END) - 1].partition("\n") for own in texts for text in own]
        encoded = iter(pairs.encode_all(part for role, line_end, text in parts for part in (role + line_end, text)))
        line_end = pairs.encode_all(["\n"])[0]
        for conv_id, number, own in zip(ids, alone, texts, strict=True):
            keys, key, heads, tokens = [], b"", [], []
            for text in own:
                key = hashlib.md5(key + text.encode()).digest()
                keys.append(key.hex())
                head = start + next(encoded)
                heads.append(len(head) // 4)
                tokens.append(head + next(encoded) + end + line_end)
            yield conv_id, number, keys, heads, tokens

    kind = turns.schema["conv_id"].dataType.simpleString()
    return map_columns(whole, ["conv_id", "alone", "turns"], rows, f"conv_id {kind}, alone long, keys array<string>, heads array<int>, ids array<binary>")


def control_ids(pairs: BytePairs) -> tuple[int, int]:
    """The ids that begin and end a turn."""
    last = max(pairs.tokens)
    return last + 1, last + 2


TURN = (
    "tree string, key string, start long, position long, n_tokens long, ids binary, "
    "loss struct<start: long, stop: long>, ancestors array<struct<start: long, stop: long>>"
)


def prefix_trees(paths: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Every distinct turn of the trees once.

    `tree` is the key of the first turn and `start` the turn's place in the tree's sequence;
    its position ids run from `position`; `ancestors` are the intervals of the sequence that
    it attends to beside itself; `loss` is the interval of the text that an assistant says,
    without role and control tokens, and null for other roles.
    """
    spark = paths.sparkSession
    shared_root(spark)
    distinct = paths.dropDuplicates(["keys"]).select("keys", "heads", "ids")
    # The number of a range is a column, and the checkpoint keeps each range in order.
    ranges = distinct.repartitionByRange("keys").sortWithinPartitions("keys").withColumn("range", F.spark_partition_id()).checkpoint()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, first, number, one_tree = Layout(), None, None, True
        for batch in batches:
            for keys, ids, number in zip(*(batch.column(c).to_pylist() for c in ("keys", "ids", "range")), strict=True):
                first = first or keys
                one_tree &= keys[0] == first[0]
                own.add(keys, [len(i) // 4 for i in ids])
        if first:
            path = [{"key": k, "start": s, "size": n} for k, s, n in own.path]
            yield pa.RecordBatch.from_pylist(
                [{"range": number, "first": first, "one_tree": one_tree, "tokens": own.tokens, "path": path}], schema=arrow
            )

    schema = "range int, first array<string>, one_tree boolean, tokens long, path array<struct<key: string, start: long, size: long>>"
    arrow = arrow_schema(schema)
    state, begins = Layout(), {}
    for r in ranges.select("keys", "ids", "range").mapInArrow(summed, schema).orderBy("range").collect():
        begins[r.range] = state
        state = state.after(r.first, Layout(r.tokens, [tuple(p) for p in r.path]), r.one_tree)
    known = spark.sparkContext.broadcast(begins)
    turn = arrow_schema(TURN)
    encoder = shared_pairs(spark, ranks)

    def laid_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = None
        assistant, line_end = encoder().encode_all(["assistant\n", "\n"])
        ending = 1 + len(line_end) // 4
        for batch in batches:
            made = []
            for keys, heads, ids, number in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if layout is None:
                    begin = known.value[number]
                    layout = Layout(begin.tokens, list(begin.path))
                for k in range(layout.add(keys, [len(i) // 4 for i in ids]), len(keys)):
                    key, start, size = layout.path[k]
                    above = [(s, s + n) for _, s, n in layout.path[:k]]
                    said = ids[k][4 : 4 * heads[k]] == assistant
                    loss = {"start": start + heads[k], "stop": start + size - ending} if said else None
                    made.append((keys[0], key, start, sum(b - a for a, b in above), size, ids[k], loss, _joined(above)))
            yield pa.RecordBatch.from_pylist([dict(zip(turn.names, row, strict=True)) for row in made], schema=turn)

    return ranges.mapInArrow(laid_out, TURN)


def read_back(paths: DataFrame, trees: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The conversations decoded from the trees' tokens: `conv_id` and the array `turns`.

    A turn has its role, its text, `said`, which is what the tokens under the loss stand for (null
    where there are none), and the length of the formatted turn, `n_chars`.
    """
    encoder = shared_pairs(trees.sparkSession, ranks)

    def rows(keys: list, starts: list, tokens: list, losses: list) -> Iterable[tuple]:
        pairs = encoder()
        control = dict(zip(control_ids(pairs), (START, END), strict=True))
        for key, start, ids, loss in zip(keys, starts, tokens, losses, strict=True):
            turn = b"".join(control[i].encode() if i in control else pairs.tokens[i] for i in np.frombuffer(ids, "<u4").tolist()).decode()
            said = loss and plain(pairs.decode(ids[4 * (loss["start"] - start) : 4 * (loss["stop"] - start)]).decode())
            yield key, *parse_turn(turn), said, len(turn)

    parsed = map_columns(trees, ["key", "start", "ids", "loss"], rows, "key string, role string, text string, said string, n_chars long")
    placed = paths.select("conv_id", "alone", F.posexplode("keys").alias("place", "key"))
    return placed.join(parsed, "key").groupBy("conv_id", "alone").agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "text", "said", "n_chars"))).alias("turns")
    ).drop("alone")


def conversation_digests(turns: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Digests of every conversation, and of what its loss covers, read back from the trees.

    Null roles and texts count as empty; each row without `conv_id` is a conversation of its own.
    """
    paths = saved(conversation_paths(turns, ranks), "conversations")
    trees = saved(prefix_trees(paths, ranks), "prefix-trees")
    said = F.array_join(F.transform("turns", lambda t: t.said), "")
    return read_back(paths, trees, ranks).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "").cast("binary"), 256).alias("turns_sha256"),
        F.length(said).cast("long").alias("loss_chars"),
        F.sha2(said.cast("binary"), 256).alias("loss_sha256"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda total, t: total + t.n_chars).alias("formatted_chars"),
    )
