"""Hashed words of many texts at once, for operators that count or compare words inside Spark tasks.

Texts are joined to pieces of about a megabyte and hashed with array operations:
a 64-bit prefix hash gives the hash of any span of a piece (word, affix,
character n-gram) in constant time. A piece holds whole texts. Only a text longer
than a piece is divided, between words and counted from its own start, so what is
found in a text never depends on the texts beside it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

PIECE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Value of each byte in a hash; A-Z counts as a-z.
_VALUES = scramble(np.arange(1, 257, dtype=np.uint64))
_VALUES[65:91] = _VALUES[97:123]

#: Bytes that separate words: space, and tab to carriage return.
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
NOT_SPACE = ~_IS_SPACE
#: ASCII letters and every byte of a character beyond ASCII.
LETTERS = np.array([chr(b).isalpha() or b > 127 for b in range(128)] + [True] * 128)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Piece:
    """Words of a stretch of joined texts: ``starts`` and ``ends`` in bytes, ``text`` the index of each word's text."""

    def __init__(self, data: np.ndarray, is_word: np.ndarray, first_byte: int, text_starts: np.ndarray):
        edge = np.flatnonzero(np.diff(is_word[data].view(np.int8), prepend=0, append=0))
        self.data, self.starts, self.ends = data, edge[::2], edge[1::2]
        self.text = np.searchsorted(text_starts, self.starts + first_byte, side="right") - 1
        size = 1 << max(20, int(len(data)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.empty(len(data) + 1, dtype=np.uint64)
        self._sums[0] = 0
        np.cumsum(_VALUES[data] * up[: len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte spans from ``starts`` to ``ends``."""
        return scramble((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def words(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)


def pieces(texts: Iterable[str | None], is_word: np.ndarray = NOT_SPACE) -> Iterator[Piece]:
    """The words of ``texts`` (None counts as empty), piece by piece in order."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) + 1
    text_starts = np.concatenate([[0], np.cumsum(lengths)])[: len(encoded)]
    data = np.frombuffer(b"\n".join(encoded), dtype=np.uint8)
    text_ends = np.minimum(text_starts + lengths, len(data))
    start = 0
    while start < len(data):
        whole = np.searchsorted(text_ends, start + PIECE_BYTES, side="right")
        end = int(text_ends[whole - 1]) if whole else 0
        if end <= start:
            # The text that starts here, or goes on here, is longer than a piece.
            end, last = start + PIECE_BYTES, int(text_ends[whole])
            while end < last and is_word[data[end]]:
                gap = np.flatnonzero(~is_word[data[end : end + 65536]])
                end = end + int(gap[0]) if len(gap) else min(last, end + 65536)
        yield Piece(data[start:end], is_word, start, text_starts)
        start = end


def hashed_words(texts: Iterable[str | None], is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``texts`` in order, and the index of its text."""
    parts = [(p.words(), p.text) for p in pieces(texts, is_word)]
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate([w for w, _ in parts]), np.concatenate([t for _, t in parts])


def ngram_hashes(words: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words within one text, and the index of its text."""
    count = max(0, len(words) - width + 1)
    mixed = np.full(count, np.uint64(width))
    for k in range(width):
        mixed = scramble(mixed * _BASE + words[k : k + count])
    whole = text[:count] == text[width - 1 : width - 1 + count]
    return mixed[whole], text[:count][whole]
