"""Words of a text as numpy arrays of 64-bit hashes, computed on its UTF-8 bytes.

Text operators compare and count words by hash, so no Python object is made per
word. A hash depends only on the word's bytes: every executor computes the same.
"""

from __future__ import annotations

import unicodedata

import numpy as np

#: Bytes that end a word when words are runs of anything but ASCII white space.
BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
#: Bytes that end a word when punctuation doesn't count: ASCII but letters and digits.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Scripts that put no space between words: Thai, Lao, Burmese, Khmer, Tai, Japanese, Bopomofo and Chinese.
_UNSPACED = (
    (0xE00, 0xF00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x1950, 0x19E0), (0x1A20, 0x1AB0), (0x3005, 0x3008), (0x3040, 0x3130),
    (0x31A0, 0x3200), (0x3400, 0x4DC0), (0x4E00, 0xA000), (0xA9E0, 0xAA00), (0xAA60, 0xAAE0), (0xF900, 0xFB00), (0xFF66, 0xFFA0),
    (0x1B000, 0x1B170), (0x20000, 0x40000),
)
#: By code point: 2 for characters of these scripts, 1 for punctuation, symbols and white space beyond ASCII, else 0.
_KINDS = np.zeros(0x110000, np.uint8)
for _low, _high in _UNSPACED:
    _KINDS[_low:_high] = 2
_KINDS[[c for c in range(128, 0x20000) if unicodedata.category(chr(c))[0] in "PSZ" or chr(c).isspace()]] = 1

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.cumprod(np.full(4096, _BASE))


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if n > len(_powers):
        _powers = np.cumprod(np.full(2 * n, _BASE))
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all its 64 bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) in bytes of each run of bytes that `ends` doesn't mark."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~ends[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = stops - starts
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    taken = data[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(taken * _powers_to(int(lengths.max()))[place], first))


def utf8(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _spaced(text: str) -> str:
    """The text with spaces for punctuation beyond ASCII and around each character of the unspaced scripts."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = _KINDS[codes]
    if not kinds.any():
        return text
    alone = np.flatnonzero(kinds == 2)
    codes = np.insert(np.where(kinds == 1, np.uint32(32), codes), np.concatenate((alone, alone + 1)), 32)
    return codes.tobytes().decode("utf-32-le")


def folded_words(text: str | None) -> np.ndarray:
    """Hashes of the lower-case words of a text, punctuation left out.

    In scripts without spaces between words each character counts as one.
    """
    text = text and text.lower()
    if text and not text.isascii():
        text = _spaced(text)
    data = utf8(text)
    return hash_spans(data, *spans(data, MARKS))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` words in a row."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : k + n]
    return mix(total)
