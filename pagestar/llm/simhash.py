"""Fingerprints of word windows and their search within a Hamming radius, as NumPy arrays."""

from __future__ import annotations

import numpy as np

RADIUS = 3
_BLOCKS = RADIUS + 1
_BLOCK_BITS = 64 // _BLOCKS
_LANES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
LONGEST_WINDOW = 127


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Running counts of each of the 64 bits over word hashes, eight counts of 8 bits to a number.

    The counts overflow, but differences over windows of up to LONGEST_WINDOW words are exact.
    """
    sums = np.zeros((8, len(hashes) + 1), dtype=np.uint64)
    for k in range(8):
        np.cumsum((hashes >> np.uint64(k)) & _LANES, out=sums[k, 1:])
    return sums


def fingerprints(sums: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of `size` words: the bits that most of its words have set."""
    above = np.uint64(127 - size // 2) * _LANES
    out = np.zeros(max(sums.shape[1] - size, 0), dtype=np.uint64)
    for k in range(8 if len(out) else 0):
        counts = sums[k, size:] - sums[k, :-size]
        counts += above
        counts &= _HIGH
        counts >>= np.uint64(7 - k)
        out |= counts
    return out


class HammingIndex:
    """All fingerprints within RADIUS bits of a query.

    Fingerprints are cut into one block more than the radius, so two within it agree on a whole block.
    """

    def __init__(self, prints: np.ndarray) -> None:
        self.prints = prints
        blocks = [self._block(prints, b) for b in range(_BLOCKS)]
        self.orders = [np.argsort(block, kind="stable") for block in blocks]
        self.sorted = [block[order] for block, order in zip(blocks, self.orders, strict=True)]
        self.known = np.zeros((_BLOCKS, 1 << _BLOCK_BITS), dtype=bool)
        for b, block in enumerate(blocks):
            self.known[b, block] = True

    @staticmethod
    def _block(prints: np.ndarray, b: int) -> np.ndarray:
        return ((prints >> np.uint64(b * _BLOCK_BITS)) & np.uint64((1 << _BLOCK_BITS) - 1)).astype(np.int64)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query index, fingerprint index) within the radius, each once."""
        pairs = []
        for b in range(_BLOCKS):
            block = self._block(queries, b)
            hits = np.flatnonzero(self.known[b, block])
            low = np.searchsorted(self.sorted[b], block[hits], "left")
            count = np.searchsorted(self.sorted[b], block[hits], "right") - low
            query = np.repeat(hits, count)
            place = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
            found = self.orders[b][place]
            near = np.bitwise_count(queries[query] ^ self.prints[found]) <= RADIUS
            pairs.append(np.stack([query[near], found[near]]))
        query, found = np.unique(np.concatenate(pairs, axis=1), axis=1)
        return query, found
