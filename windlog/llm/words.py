"""Words of whole texts as NumPy arrays: where they are and their 64-bit hashes, with no Python loop over words.

A word is a maximal run of characters other than space and the control characters 9 to 13. UTF-8 never
uses those bytes inside a longer character, so words are found on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, so memory follows the longest text, not the batch, and the
#: arrays of a slice stay in the processor's cache.
SLICE_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit (the splitmix finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def powers(count: int, base: int) -> np.ndarray:
    """The first ``count`` powers of an odd base, modulo 2**64."""
    return _powers(1 << max(count - 1, 1).bit_length(), base)[:count]


@dataclass
class TextSlice:
    """Some neighbouring texts of a batch: their bytes, and where each begins (one entry more than texts)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def solid(self) -> np.ndarray:
        return ~_SPACE[self.data]

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word, in bytes."""
        begins, ends = self.solid.copy(), self.solid.copy()
        begins[1:] &= ~self.solid[:-1]
        ends[:-1] &= ~self.solid[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        begins[edges] = self.solid[edges]
        ends[edges - 1] = self.solid[edges - 1]
        return np.flatnonzero(begins), np.flatnonzero(ends) + 1

    @cached_property
    def first_word(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.spans[0], self.offsets)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first_word))

    def _summed(self, values: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values[self.data] * powers(len(self.data), _BASE), out=total[1:])
        return total

    @cached_property
    def _sums(self) -> np.ndarray:
        return self._summed(_BYTES)

    @cached_property
    def _folded_sums(self) -> np.ndarray:
        return self._summed(_FOLDED)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
        """Hashes of the byte ranges; ``fold`` takes A-Z as a-z."""
        total = self._folded_sums if fold else self._sums
        back = powers(len(self.data) + 1, pow(_BASE, -1, 1 << 64))
        return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))

    def strings(self, width: int) -> np.ndarray:
        """Hashes of all strings of ``width`` bytes, also those that reach into the next text."""
        count = max(len(self.data) - width + 1, 0)
        back = powers(len(self.data) + 1, pow(_BASE, -1, 1 << 64))
        return mix((self._sums[width:] - self._sums[:count]) * back[:count] + np.uint64(width))

    def sums(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(mask, out=total[1:])
        return np.diff(total[self.offsets])


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an array of texts, and where each text begins; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a batch of texts between texts, each slice at most ``slice_bytes`` long or a single text."""
    data, offsets = byte_view(texts)
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield TextSlice(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def windows(part: TextSlice, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and the index of each run's first word."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[k:k + count]
    at = np.flatnonzero(part.text_of_word[:count] == part.text_of_word[width - 1:])
    return mix(out[at]), at


def distinct_within(texts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Indexes, in order, of the first occurrence of each hash within its text."""
    _, first = np.unique(mix(hashes ^ mix(texts.astype(np.uint64) + np.uint64(1))), return_index=True)
    return np.sort(first)
