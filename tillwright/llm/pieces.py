"""SentencePiece BPE: texts to ids of a piece vocabulary, and back.

All new words of a batch lie in one flat array of symbols. In each round every word merges its
best pair, at all places where it stands, from the left; then the array is compacted, and words
without a pair leave it. So the number of numpy steps depends on the length of words and not on
how many there are.

A long word, such as a text without spaces, has several merges a round. It is cut into blocks as
long as the longest piece. A pair that is the best of its own and both adjacent blocks can merge at
once: better pairs further away would have to grow into a piece longer than the longest to reach it.
"""

from __future__ import annotations

import codecs
import os
import uuid
from collections.abc import Callable, Iterable

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tillwright.llm.stages import map_columns

#: Stands for a space in pieces.
SPACE = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_NONE = np.iinfo(np.int64).max
_CACHED = 500_000
_CACHED_CHARS = 64
_merger: dict[str, "PieceMerger"] = {}

codecs.register_error("replace_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceMerger:
    """Encoder and decoder for one model file's content; it remembers the ids of recent words.

    For BPE models with byte fallback, a space put before each text, and no other normalisation.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm, kinds = proto.normalizer_spec, {p.type for p in proto.pieces}
        if (
            proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or norm.precompiled_charsmap
            or not norm.add_dummy_prefix or norm.remove_extra_whitespaces or kinds - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        ):
            raise ValueError("only BPE models with byte fallback and unchanged text are supported")
        pieces = {p.piece: k for k, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self._bytes = np.zeros(256, np.int64)
        self._out: list[bytes] = []
        self._silent = {k for k, p in enumerate(proto.pieces) if p.type == _CONTROL}
        self._spaced = {k for p, k in pieces.items() if p.startswith(SPACE)}
        for k, p in enumerate(proto.pieces):
            if p.type == _BYTE:
                self._bytes[int(p.piece[1:-1], 16)] = k
                self._out.append(bytes([int(p.piece[1:-1], 16)]))
            elif p.type == _NORMAL:
                self._out.append(p.piece.replace(SPACE, " ").encode())
            else:
                self._out.append(proto.trainer_spec.unk_surface.encode() if p.type == _UNKNOWN else b"")

        # Symbols are pieces, then single characters: those that are no piece keep their code point.
        self._first = len(proto.pieces)
        self._width = self._first + 0x110000
        self._chars = np.arange(0x110000) + self._first
        for p, k in pieces.items():
            if len(p) == 1:
                self._chars[ord(p)] = k
        self._reach = max(map(len, pieces), default=1) + 1
        order = {score: r for r, score in enumerate(sorted({-p.score for p in proto.pieces}))}
        pairs = sorted(
            (left * self._width + right, order[-proto.pieces[k].score], k)
            for p, k in pieces.items()
            for cut in range(1, len(p))
            if (left := self._symbol(p[:cut], pieces)) is not None and (right := self._symbol(p[cut:], pieces)) is not None
        )
        # The last entry stands for every pair that makes no piece.
        self._pairs, self._ranks, self._merged = np.array([*pairs, (_NONE, _NONE, 0)]).T.copy()
        self._ids: dict[str, bytes] = {}
        self._words = regex.compile(self._word_pattern(pieces)).findall

    def _symbol(self, part: str, pieces: dict[str, int]) -> int | None:
        return int(self._chars[ord(part)]) if len(part) == 1 else pieces.get(part)

    def _word_pattern(self, pieces: dict[str, int]) -> str:
        """Words that no piece reaches across: spaces, then other characters."""
        if any(regex.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            return r"(?s).+"
        pattern = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        runs = [p for p in pieces if len(p) > 1 and not p.strip(SPACE)]
        if runs and not any(p.startswith(SPACE * 2) and p not in runs for p in pieces):
            # Spaces merge from the left. If that fills the longest piece first, a long run starts with such pieces.
            longest = len(max(runs, key=len))
            if list(map(len, self._split(SPACE * (2 * longest + 1)))) == [longest, longest, 1]:
                return f"{SPACE}{{{longest}}}(?={SPACE}{{{longest + 1}}})|{pattern}"
        return pattern

    def _split(self, word: str) -> list[bytes]:
        return [self._out[k] for k in np.frombuffer(self._merge([word])[0], "<i4").tolist()]

    def encode_all(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text; null and empty texts have none."""
        split = [self._words(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self._ids) > _CACHED:
            self._ids = {}
        new = list({word for words in split for word in words}.difference(self._ids))
        self._ids.update(zip(new, self._merge(new), strict=True))
        made = [np.frombuffer(b"".join(map(self._ids.__getitem__, words)), "<i4") for words in split]
        for word in new:
            if len(word) > _CACHED_CHARS:
                del self._ids[word]
        return made

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for; bytes that aren't UTF-8 become U+FFFD each."""
        ids = ids.tolist()
        # Control ids have no text, but end a character's bytes.
        cuts = [-1, *(at for at, k in enumerate(ids) if k in self._silent), len(ids)]
        parts = [ids[a + 1 : b] for a, b in zip(cuts, cuts[1:], strict=False) if b > a + 1]
        text = "".join(b"".join(map(self._out.__getitem__, part)).decode("utf-8", "replace_each_byte") for part in parts)
        return text[1:] if parts and parts[0][0] in self._spaced else text

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols."""
        pair = left * self._width + right
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._ranks[at], _NONE), self._merged[at]

    def _merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers."""
        if not words:
            return []
        symbol = self._chars[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank, piece = np.full(len(symbol), _NONE), np.zeros(len(symbol), np.int64)
        self._renew(np.arange(len(symbol)), symbol, word, rank, piece)
        done = []
        while len(symbol):
            start = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(np.append(start, len(word)))
            live = np.repeat(np.minimum.reduceat(rank, start) < _NONE, sizes)
            if not live.all():
                done.append((word[~live], symbol[~live]))
                symbol, word, rank, piece = symbol[live], word[live], rank[live], piece[live]
                continue
            at = self._chosen(np.arange(len(word)) - np.repeat(start, sizes), word, symbol, rank, piece)
            symbol[at] = piece[at]
            stays = np.ones(len(symbol), bool)
            stays[at + 1] = False
            symbol, word, rank, piece = symbol[stays], word[stays], rank[stays], piece[stays]
            at -= np.arange(len(at))
            changed = np.zeros(len(symbol), bool)
            changed[at] = changed[np.maximum(at - 1, 0)] = True
            self._renew(np.flatnonzero(changed), symbol, word, rank, piece)
        word, symbol = (np.concatenate(part) for part in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return self._ids_of(word[order], symbol[order], len(words))

    def _renew(self, at: np.ndarray, symbol: np.ndarray, word: np.ndarray, rank: np.ndarray, piece: np.ndarray) -> None:
        """Rank the pairs that start at the given places anew."""
        rank[at] = _NONE
        at = at[at + 1 < len(word)]
        at = at[word[at] == word[at + 1]]
        rank[at], piece[at] = self._look_up(symbol[at], symbol[at + 1])

    def _chosen(self, place: np.ndarray, word: np.ndarray, symbol: np.ndarray, rank: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Where a pair merges in this round: no better one is in its own and the adjacent blocks of its word."""
        opens = place % self._reach == 0
        block, first = np.cumsum(opens) - 1, np.flatnonzero(opens)
        joined = word[first[1:]] == word[first[:-1]]

        def around(own: np.ndarray, join: Callable, none: int) -> np.ndarray:
            """A value of each block joined with those of the blocks beside it in the word."""
            every = own.copy()
            every[1:] = join(every[1:], np.where(joined, own[:-1], none))
            every[:-1] = join(every[:-1], np.where(joined, own[1:], none))
            return every

        best = (rank == around(np.minimum.reduceat(rank, first), np.minimum, _NONE)[block]) & (rank < _NONE)
        # Pairs of equal rank that overlap merge from the left: every other one, if all before it can.
        index = np.arange(len(rank))
        run = np.maximum.accumulate(np.where(np.concatenate(([True], rank[1:] != rank[:-1])), index, 0))
        waiting = np.cumsum(~best)
        taken = best & (waiting == waiting[run]) & ((index - run) % 2 == 0)
        several = around(np.add.reduceat(taken.astype(np.int64), first), np.add, 0) > 1
        at = np.flatnonzero(taken & several[block])
        if len(at):
            # A merge may make a pair as good as itself or better. That one goes before equal pairs further right.
            eager = np.zeros(len(first), np.int64)
            np.maximum.at(eager, block[at], self._makes_better(at, word, symbol, rank, piece, taken))
            held = around(eager, np.maximum, 0)[block] > 0
            if held.any():
                lead = np.full(len(first), _NONE)
                np.minimum.at(lead, block[best], index[best])
                before = np.concatenate(([_NONE], np.where(joined, lead[:-1], _NONE)))
                taken &= ~held | (index == np.minimum(lead, before)[block])
        return np.flatnonzero(taken)

    def _makes_better(self, at: np.ndarray, word: np.ndarray, symbol: np.ndarray, rank: np.ndarray, piece: np.ndarray, taken: np.ndarray) -> np.ndarray:
        """Whether merging at a place makes a pair that is no worse, beside neighbours as they are or merged."""
        found = np.zeros(len(at), bool)
        last = len(word) - 1
        for step, merges in ((-1, False), (-2, True), (2, False), (2, True)):
            other = np.clip(at + step, 0, last)
            near = (other == at + step) & (word[other] == word[at])
            if merges:
                near &= taken[other]
            beside = np.where(merges, piece[other], symbol[other])
            left, right = (beside, piece[at]) if step < 0 else (piece[at], beside)
            found |= near & (self._look_up(left, right)[0] <= rank[at])
        return found

    def _ids_of(self, word: np.ndarray, symbol: np.ndarray, n: int) -> list[bytes]:
        """Ids of merged symbols by word; a character that is no piece becomes its bytes."""
        odd = symbol >= self._first
        if odd.any():
            own = [self._bytes[list(chr(c).encode())] for c in (symbol[odd] - self._first).tolist()]
            sizes = np.ones(len(symbol), np.int64)
            sizes[odd] = [len(ids) for ids in own]
            word, symbol, odd = np.repeat(word, sizes), np.repeat(symbol, sizes), np.repeat(odd, sizes)
            symbol[odd] = np.concatenate(own)
        ids, ends = symbol.astype("<i4").tobytes(), np.cumsum(np.bincount(word, minlength=n)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The piece ids of each whole text, without begin or end ids, and the text decoded from them again.

    `model` is the content of a model file. One row per input row, repeated rows included: the id,
    `n_tokens`, `ids` and `decoded`. Null and empty texts have no ids. Other columns are ignored.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def rows(keys: list, texts: list) -> Iterable[tuple]:
        if name not in _merger:
            _merger.clear()
            _merger[name] = PieceMerger(shared.value)
        merger = _merger[name]
        for key, ids in zip(keys, merger.encode_all(texts), strict=True):
            yield key, len(ids), ids, merger.decode(ids)

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs, [id_col, text_col], rows, f"`{id_col}` {kind}, n_tokens long, ids array<int>, decoded string")


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), model).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
