"""Words of many texts at once, as NumPy arrays.

A word is a longest run of characters other than space and the control characters 9 to 13. These
separators are single bytes in UTF-8 and never part of another character, so words are found on the
bytes of a whole Arrow batch without a Python loop over documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SHINGLE_FACTOR = 0xD6E8FEB86659FD93

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _grow_powers(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 1 << 16)
        factors = np.full(size, _BASE, dtype=np.uint64)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
        factors[1:] = _BASE_INVERSE
        _inverse_powers = np.multiply.accumulate(factors)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a batch of documents, in order.

    data: UTF-8 bytes of all texts; start, end: byte range of each word; first: index of each
    document's first word, with the total number of words as one more entry; edges: offset of each text
    in data, with the total as one more entry.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    edges: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each document."""
        return np.diff(self.first)

    @property
    def documents(self) -> np.ndarray:
        """Index of the document that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same for equal words in any batch."""
        n = len(self.data)
        _grow_powers(n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _powers[:n], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * _inverse_powers[self.start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, and the offset of each text with the total as one more entry."""
    texts = pc.fill_null(texts, "")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; null texts have none. lower: A-Z become a-z first, other letters stay."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SEPARATOR[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), offsets)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` consecutive entries, document borders ignored."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out, factor = np.zeros(n, dtype=np.uint64), np.uint64(_SHINGLE_FACTOR)
    for k in range(size):
        out *= factor
        out += hashes[k : k + n]
    return mix(out)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Whether a window of `size` words that lies in one document starts at each word position."""
    total = int(first[-1])
    if total < size:
        return np.zeros(0, dtype=bool)
    whole = np.ones(total + 1, dtype=bool)
    for k in range(1, size):
        whole[np.maximum(first[1:] - k, first[:-1])[first[1:] > first[:-1]]] = False
    return whole[: total - size + 1]
