"""Byte-level BPE: texts to token ids by a vocabulary of ranks, and back.

The pieces of a text are merged on segment trees. The leaves of a tree are the byte
positions of a piece, each with the rank of the pair that starts there; a node keeps the
leftmost minimum below it, so the root is the next merge. A merge changes three leaves
(its own, the left neighbour's and the one that goes) and the nodes above them. Trees of
one size are rows of one matrix, which takes the next merge of every piece in one step.
A very long piece, such as a megabyte without a space, has a tree of its own.
"""

from __future__ import annotations

import base64
import os
import uuid
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import batched

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.stages import map_columns

#: White space as Unicode defines it; `\\s` in Python also takes the separators 1C to 1F.
_SPACE = "".join(rf"\u{c:04x}" for c in [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
#: How byte-level vocabularies split a text before merging.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_NONE = np.iinfo(np.int64).max
#: Bounds on what one encoder holds: words whose ids it remembers, texts that are split at one time, and rows of a matrix.
_CACHED = 200_000
_TEXTS = 250
_ROWS = 5000
#: Pieces of more bytes are merged one by one: so few come together that steps over a matrix don't pay.
_LONG = 512
_encoders: dict[str, "BytePairs"] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Encoder and decoder for one vocabulary; it remembers the ids of recent words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(SPLIT).findall
        self._bytes = np.array([ranks.get(bytes([b]), 0) for b in range(256)])
        self._width = max(self.tokens, default=0) + 1
        merges = sorted(
            (ranks[left] * self._width + ranks[right], rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if (left := token[:k]) in ranks and (right := token[k:]) in ranks
        )
        # The last entry stands for every pair that makes no token.
        self._pairs = np.array([p for p, _ in merges] + [_NONE])
        self._merged = np.array([r for _, r in merges] + [_NONE])
        self._ids: dict[str, bytes] = {}

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text (null: none), as little-endian unsigned 32-bit integers."""
        return [ids for some in batched(texts, _TEXTS) for ids in self._encode(some)]

    def _encode(self, texts: Sequence[str | None]) -> list[bytes]:
        # A piece is one object for all texts, however often it occurs.
        seen: dict[str, str] = {}
        split = [[seen.setdefault(piece, piece) for piece in self._split(text or "")] for text in texts]
        if len(self._ids) > _CACHED:
            self._ids = {}
        self._learn([piece for piece in seen if piece not in self._ids])
        return [b"".join(map(self._ids.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces and remember their ids; a piece that is a token as a whole needs no merge."""
        sized = defaultdict(list)
        for piece in pieces:
            data = piece.encode()
            if data in self.ranks:
                self._ids[piece] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > _LONG:
                self._ids[piece] = self._merge_long(data)
            else:
                sized[(len(data) - 1).bit_length()].append((piece, data))
        for size, same in sized.items():
            rows = max(1, _ROWS * 16 >> size)
            for k in range(0, len(same), rows):
                own, data = zip(*same[k : k + rows], strict=True)
                self._ids.update(zip(own, self._merge(data, 1 << size), strict=True))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self._width + right
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._merged[at], _NONE)

    def _merge(self, pieces: Sequence[bytes], width: int) -> list[bytes]:
        """Merge pieces of up to `width` bytes, each on its own tree."""
        n = len(pieces)
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        length = np.array([len(p) for p in pieces])
        place = np.arange(width)
        live = place < length[:, None]
        token = self._bytes[data]
        # Position `width` stands for no neighbour on either side.
        after = np.where(place + 1 < length[:, None], place + 1, width)
        before = np.tile(np.concatenate((np.array([width]), place[:-1])), (n, 1))
        key = np.full((n, width), _NONE)
        paired = after < width
        ranks = self._rank(token[:, :-1], token[:, 1:])
        paired[:, :-1] &= ranks < _NONE
        key[:, :-1] = np.where(paired[:, :-1], np.where(paired[:, :-1], ranks, 0) * width + place[:-1], _NONE)
        tree = np.full((n, 2 * width), _NONE)
        tree[:, width:] = key
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        row = np.flatnonzero(tree[:, 1] < _NONE)
        while len(row):
            best = tree[row, 1]
            at = best % width
            gone = after[row, at]
            token[row, at] = best // width
            live[row, gone] = False
            follows = after[row, gone]
            after[row, at] = follows
            some = follows < width
            before[row[some], follows[some]] = at[some]
            self._set(tree, row, gone, np.full(len(row), _NONE), width)
            self._set(tree, row, at, self._pair_key(token, row, at, follows, width), width)
            left = before[row, at]
            some = left < width
            if some.any():
                r, p = row[some], left[some]
                self._set(tree, r, p, self._pair_key(token, r, p, at[some], width), width)
            row = row[tree[row, 1] < _NONE]
        ids, ends = token[live].astype("<u4").tobytes(), np.cumsum(live.sum(1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _merge_long(self, data: bytes) -> bytes:
        """Merge one piece on its own tree; a change climbs only as far as it alters a minimum."""
        n, width = len(data), 1 << (len(data) - 1).bit_length()
        token = self._bytes[np.frombuffer(data, np.uint8)]
        ranks = self._rank(token[:-1], token[1:])
        nodes, at = np.full(2 * width, _NONE), np.flatnonzero(ranks < _NONE)
        nodes[width + at] = ranks[at] * width + at
        level = width
        while level > 1:
            nodes[level // 2 : level] = np.minimum(nodes[level : 2 * level : 2], nodes[level + 1 : 2 * level : 2])
            level //= 2
        tree, ids = array("q", nodes.tobytes()), array("q", token.astype(np.int64).tobytes())
        after, before = array("q", range(1, n + 1)), array("q", range(-1, n - 1))
        tokens, ranked = self.tokens, self.ranks.get

        def renew(left: int, right: int) -> None:
            """Set the leaf of `left` to its pair with `right`; without such a pair it has none."""
            rank = ranked(tokens[ids[left]] + tokens[ids[right]]) if right < n else None
            value, node = _NONE if rank is None else rank * width + left, left + width
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node >>= 1

        while (best := tree[1]) < _NONE:
            rank, left = divmod(best, width)
            ids[left] = rank
            gone = after[left]
            after[left] = follows = after[gone]
            renew(gone, n)
            ids[gone] = -1
            if follows < n:
                before[follows] = left
            renew(left, follows)
            if before[left] >= 0:
                renew(before[left], left)
        kept = np.frombuffer(ids, np.int64)
        return kept[kept >= 0].astype("<u4").tobytes()

    def _pair_key(self, token: np.ndarray, row: np.ndarray, left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
        some = right < width
        rank = self._rank(token[row, left], token[row, np.where(some, right, 0)])
        some &= rank < _NONE
        return np.where(some, np.where(some, rank, 0) * width + left, _NONE)

    @staticmethod
    def _set(tree: np.ndarray, row: np.ndarray, leaf: np.ndarray, value: np.ndarray, width: int) -> None:
        """Set one leaf in each row and renew the nodes above it."""
        node = leaf + width
        tree[row, node] = value
        while width > 1:
            value = np.minimum(value, tree[row, node ^ 1])
            node >>= 1
            tree[row, node] = value
            width >>= 1


def shared_pairs(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[], BytePairs]:
    """A function that gives a task its encoder; a Python worker makes it once and keeps it for its later tasks."""
    vocabulary, name = spark.sparkContext.broadcast(ranks), uuid.uuid4().hex

    def pairs() -> BytePairs:
        if name not in _encoders:
            _encoders.clear()
            _encoders[name] = BytePairs(vocabulary.value)
        return _encoders[name]

    return pairs


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of each whole text and the text decoded from them again.

    One row per input row: the id, `n_tokens`, `ids` (little-endian unsigned 32-bit
    integers) and `decoded` (UTF-8 bytes). Null and empty texts have no tokens. Control
    strings in a text are ordinary text. Other columns are ignored.
    """
    encoder = shared_pairs(docs.sparkSession, ranks)

    def rows(keys: list, texts: list) -> Iterable[tuple]:
        pairs = encoder()
        for key, ids in zip(keys, pairs.encode_all(texts), strict=True):
            yield key, len(ids) // 4, ids, pairs.decode(ids)

    key_type = docs.schema[id_col].dataType.simpleString()
    return map_columns(
        docs, [id_col, text_col], rows, f"`{id_col}` {key_type}, n_tokens long, ids binary, decoded binary"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
