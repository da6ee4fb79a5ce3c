"""Shingle sets of documents, their MinHash samples, band keys and odd sketches, as NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pagestar.llm.words import find_words, mix, window_hashes, window_starts

SHINGLE_WORDS = 5
BANDS, ROWS = 26, 4
SAMPLES = BANDS * ROWS
BIN_BITS = 10
BINS = 1 << BIN_BITS
SKETCH_BITS = 2048

_RANDOM = np.random.Generator(np.random.PCG64(5081))
_FACTORS = _RANDOM.integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _RANDOM.integers(0, 2**63, SAMPLES, dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted within the text, and where each set begins.

    A text of fewer words than a shingle has its whole word sequence as its only shingle; a text
    without words has none.
    """
    words = find_words(texts, lower=True)
    hashes, first, counts = words.hashes(), words.first, words.counts
    whole = window_starts(first, SHINGLE_WORDS)
    values, owners = window_hashes(hashes, SHINGLE_WORDS)[whole], words.documents[: len(whole)][whole]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        alone = [window_hashes(hashes[first[i] : first[i + 1]], int(counts[i]))[0] for i in short]
        values = np.concatenate([values, mix(np.array(alone, dtype=np.uint64) + counts[short].astype(np.uint64))])
        owners = np.concatenate([owners, short])
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[fresh], np.searchsorted(owners[fresh], np.arange(len(counts) + 1))


def samples(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash samples, one row for each non-empty set: the smallest of its members under each hash."""
    begins = first[:-1][np.diff(first) > 0]
    out = np.empty((len(begins), SAMPLES), dtype=np.uint64)
    for k in range(SAMPLES if len(begins) else 0):
        out[:, k] = np.minimum.reduceat((values ^ _MASKS[k]) * _FACTORS[k], begins)
    return out


def band_keys(sampled: np.ndarray) -> np.ndarray:
    """One key for each band of ROWS samples; sets that agree on a whole band share its key."""
    keys = np.zeros((len(sampled), BANDS), dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys + sampled[:, k::ROWS])
    return mix(keys + np.arange(BANDS, dtype=np.uint64))


def odd_sketches(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Parity bitmaps, one row for each set.

    The hash range is cut into BINS bins, and the smallest member in each bin is a MinHash sample under
    one permutation. Each sample flips one bit, so samples that two sets share cancel in the XOR.
    """
    count = len(first) - 1
    owners = np.repeat(np.arange(count), np.diff(first))
    bins = (values >> np.uint64(64 - BIN_BITS)).astype(np.int64) + owners * BINS
    smallest = np.ones(len(values), dtype=bool)
    smallest[1:] = bins[1:] != bins[:-1]
    places = (mix(values[smallest]) % np.uint64(SKETCH_BITS)).astype(np.int64) + owners[smallest] * SKETCH_BITS
    flips = np.bincount(places, minlength=count * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(count, SKETCH_BITS), axis=1)
