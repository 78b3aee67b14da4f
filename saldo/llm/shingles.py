"""Sets of word shingles of texts as 64-bit hashes, computed in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked through in pieces of about this many bytes, which keeps
# the arrays in the processor's cache.  A longer text is one piece.
PIECE_BYTES = 1 << 18
_ROOT = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finalizer of multiplications)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * _ROOT)
    values[65:91] = values[97:123]  # A-Z count as a-z
    return values


_BYTES = _byte_values()
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Shingler:
    """Turns texts into sorted sets of hashed shingles of ``width`` words."""

    def __init__(self, width: int):
        self.width = width
        self._powers(PIECE_BYTES * 2)

    def _powers(self, size: int) -> None:
        inverse = pow(int(_ROOT), -1, 1 << 64)
        steps = np.full(size, _ROOT)
        back = np.full(size, np.uint64(inverse))
        steps[0] = back[0] = 1
        self.up = np.multiply.accumulate(steps)
        self.down = np.multiply.accumulate(back)

    def words(self, data: np.ndarray, bounds: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words and the number of words before each bound."""
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
        if len(data) > len(self.up):
            self._powers(len(data))
        letter = ~_IS_SPACE[data]
        first = letter.copy()
        first[1:] &= ~letter[:-1]
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        first[inner] = letter[inner]
        last = letter.copy()
        last[:-1] &= ~letter[1:]
        last[inner - 1] = letter[inner - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self.up[:len(data)], out=total[1:])
        hashes = mixed((total[ends] - total[starts]) * self.down[starts])
        return hashes, np.searchsorted(starts, bounds)

    def sets(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """The sorted shingle set of each text between two bounds."""
        words, at = self.words(data, bounds)
        k = self.width
        rolled = np.zeros(max(len(words) - k + 1, 0), np.uint64)
        for i in range(k):
            rolled = mixed(rolled + words[i:i + len(rolled)] + np.uint64(i + 1))
        out = []
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= k:
                out.append(np.unique(rolled[a:b - k + 1]))
            elif b > a:  # fewer words: the whole sequence is one shingle
                h = np.full(1, b - a, np.uint64)
                for w in words[a:b]:
                    h = mixed(h + w)
                out.append(h)
            else:
                out.append(np.zeros(0, np.uint64))
        return out

    def pieces(self, texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Index of the first text and the sets of each piece of the column."""
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        i = 0
        while i < len(texts):
            j = int(np.searchsorted(bounds, bounds[i] + PIECE_BYTES, "right")) - 1
            j = min(max(j, i + 1), len(texts))
            yield i, self.sets(raw[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
            i = j
