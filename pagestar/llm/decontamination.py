"""Benchmark items in documents: SimHash windows within a Hamming radius, confirmed by shingle similarity."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pagestar.llm.batches import map_texts
from pagestar.llm.simhash import HammingIndex, bit_sums, fingerprints
from pagestar.llm.words import Words, find_words, window_hashes
from pagestar.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.75
# Window lengths; an item is looked for by the longest of them that its parts can fill.
WINDOW_WORDS = (1, 2, 3, 4, 5, 6, 8, 11, 15, 20, 27)
# Items are sent to the tasks in groups of about this many characters; more items take more passes.
GROUP_CHARACTERS = 1 << 24


class ItemIndex:
    """Benchmark items, found by the fingerprints of their parts."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        words = find_words(pa.array([text for _, text in items], pa.large_string()), lower=True)
        hashes, first = words.hashes(), words.first
        self.ids = [item_id for item_id, _ in items]
        self.sizes = words.counts
        self.shingles = [_shingles(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        parts: dict[int, list[tuple[np.uint64, int, int]]] = defaultdict(list)
        sums = bit_sums(hashes)
        for item, size in enumerate(self.sizes.tolist()):
            if size:
                window, offsets = _parts(size)
                prints = fingerprints(sums[:, first[item] : first[item + 1] + 1], window)
                parts[window] += [(prints[offset], item, offset) for offset in offsets]
        self.windows = {
            window: (HammingIndex(np.array([p for p, _, _ in found], dtype=np.uint64)),
                     np.array([item for _, item, _ in found]), np.array([offset for _, _, offset in found]))
            for window, found in parts.items()}

    def find(self, words: Words) -> dict[tuple[int, int], tuple[float, int]]:
        """Similarity and first word of the best passage for each (document index, item index)."""
        hashes, owners = words.hashes(), words.documents
        sums = bit_sums(hashes)
        starts: dict[tuple[int, int], set[int]] = defaultdict(set)
        for window, (index, items, offsets) in self.windows.items():
            at, part = index.search(fingerprints(sums, window))
            inside = owners[at] == owners[at + window - 1]
            at, part = at[inside], part[inside]
            for document, item, start in zip(
                    owners[at].tolist(), items[part].tolist(), (at - offsets[part]).tolist(), strict=True):
                starts[document, item].add(start)
        best = {}
        for (document, item), places in sorted(starts.items()):
            found = self._best_passage(hashes, words.first[document : document + 2], item, np.array(sorted(places)))
            if found[0] >= SIMILARITY:
                best[document, item] = found
        return best

    def _best_passage(self, hashes: np.ndarray, bounds: np.ndarray, item: int, starts: np.ndarray) -> tuple[float, int]:
        """The most similar passage that begins near one of the starts, which words put in or left out may move."""
        low, high = int(bounds[0]), int(bounds[1])
        total = self.shingles[item].total()
        slack, reach = total // 4, int(total / SIMILARITY)
        best = 0.0, 0
        # Starts whose passages may overlap are searched together.
        for near in np.split(starts, np.flatnonzero(np.diff(starts) > 2 * slack + reach) + 1):
            begin = max(int(near[0]) - slack, low)
            end = min(int(near[-1]) + slack + reach + SHINGLE_WORDS, high)
            value, place = _most_similar(hashes[begin:end], self.shingles[item], int(self.sizes[item]), near - begin, slack)
            if value > best[0]:
                best = value, begin + place - low
            if value == 1:
                break
        return best


def _most_similar(hashes: np.ndarray, item: Counter, size: int, starts: np.ndarray, slack: int) -> tuple[float, int]:
    """Similarity and first word of the passage of `hashes` most similar to an item of `size` words.

    The best passage begins and ends with shingles that the item has. One of them is common to both unless the
    passage has had it as often as the item before, so a running count gives the similarity of all passages that
    begin at one place. Passages below SIMILARITY may be passed over.
    """
    known, weights = np.array(list(item), dtype=np.uint64), np.array(list(item.values()))
    order = np.argsort(known)
    known, weights = known[order], weights[order]
    shingles = window_hashes(hashes, min(SHINGLE_WORDS, size))
    kind = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    places = np.flatnonzero(known[kind] == shingles)
    total, kind = item.total(), kind[places]
    if len(places) < SIMILARITY * total:
        return 0.0, 0
    # For each shared shingle, the one that has to lie before a passage if this one is to count in it.
    order = np.argsort(kind, kind="stable")
    back = np.arange(len(order)) - weights[kind[order]]
    same = (back >= 0) & (kind[order][back] == kind[order])
    barrier = np.full(len(places), -1)
    barrier[order[same]] = order[back[same]]

    last = np.searchsorted(places, places + int(total / SIMILARITY))
    after = np.minimum(np.searchsorted(starts, places), len(starts) - 1)
    distance = np.minimum(np.abs(starts[after] - places), np.abs(starts[np.maximum(after - 1, 0)] - places))
    # A passage may lack shingles at its start that the item has there, besides being moved.
    begins = np.flatnonzero((distance <= 2 * slack) & (last - np.arange(len(places)) >= SIMILARITY * total))
    best = 0.0, 0
    for k in begins[np.argsort(distance[begins], kind="stable")].tolist():
        common = np.cumsum(barrier[k : last[k]] < k)
        values = common / (places[k : last[k]] - places[k] + 1 + total - common)
        if values.max() > best[0]:
            best = float(values.max()), int(places[k])
            if best[0] == 1:
                break
    return best


@lru_cache(maxsize=None)
def _parts(size: int) -> tuple[int, list[int]]:
    """Window length and offsets of the parts of an item of `size` words.

    The longest windows are taken of which every similar passage has at least one unchanged.
    """
    shingles = max(size - SHINGLE_WORDS + 1, 1)
    for window in sorted((w for w in WINDOW_WORDS if w <= size), reverse=True):
        for step in (window, (window + 1) // 2):
            offsets = sorted({*range(0, size - window + 1, step), size - window})
            if _least_loss(size, window, offsets) > (1 - SIMILARITY) * shingles:
                return window, offsets
    return 1, list(range(size))


def _least_loss(size: int, window: int, offsets: list[int]) -> float:
    """The least loss by which changed words can touch all parts.

    A passage that lacks e shingles at the ends of an item of s, and differs in d inside, has the similarity
    (s - e - d) / (s + d), so it is similar enough while e + (1 + SIMILARITY) * d <= (1 - SIMILARITY) * s.
    A change k words from an end costs k shingles there. Inside, the cheapest one, a word put in, takes four
    shingles and makes five; a change close behind another one costs only the words between them.
    """
    each = 1 + SIMILARITY
    alone = SHINGLE_WORDS - 1 + SIMILARITY * SHINGLE_WORDS
    places = sorted({*offsets, *(o + window - 1 for o in offsets)})
    losses: list[float] = []
    least = float("inf")
    for k, place in enumerate(places):
        # Parts that lie wholly between two changes would stay unchanged.
        whole = bisect_right(offsets, place - window)
        untouched = offsets[whole - 1] if whole else -1
        earlier = range(bisect_left(places, untouched), k)
        ways = [losses[j] + min(alone, each * (place - places[j])) for j in earlier]
        if untouched < 0:
            ways.append(min(alone, place + 1))
        losses.append(min(ways, default=float("inf")))
        if place >= offsets[-1]:
            least = min(least, losses[-1])
        # The last change may be the first of those at the end.
        before = [0.0] if untouched < 0 else [losses[j] for j in earlier]
        if before:
            least = min(least, min(before) + size - place)
    return least


def _shingles(hashes: np.ndarray) -> Counter:
    """Shingles weighted by how often they occur; fewer words are one shingle."""
    return Counter(window_hashes(hashes, min(SHINGLE_WORDS, max(len(hashes), 1))).tolist())


def contaminated_documents(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents hold: doc_id, item_id, similarity, start_word.

    docs (doc_id, text), benchmark (item_id, text). An item is held if some passage of about its length
    has a weighted Jaccard similarity of five-word shingles of at least 0.75 with it. One row per document
    and item, for the best passage; documents without items have no row. A-Z and a-z are the same. Null and
    empty texts hold nothing and, as items, are found nowhere; repeated documents are judged each.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    characters = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    groups = 1 + characters // GROUP_CHARACTERS
    group = F.pmod(F.xxhash64("item_id", "text"), F.lit(groups))
    found = [_search(docs, benchmark, [tuple(r) for r in items.where(group == g).collect()]) for g in range(groups)]
    return reduce(DataFrame.union, found)


def _search(docs: DataFrame, benchmark: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    index = ItemIndex(items)
    id_type = benchmark.schema["item_id"].dataType
    item_type = to_arrow_type(id_type)

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = index.find(find_words(batch.column("text"), lower=True))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array([document for document, _ in found], pa.int64())),
             pa.array([index.ids[item] for _, item in found], item_type),
             pa.array([value for value, _ in found.values()], pa.float64()),
             pa.array([start for _, start in found.values()], pa.int64())],
            names=["doc_id", "item_id", "similarity", "start_word"])

    return map_texts(docs.select("doc_id", "text"), search,
                     f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {id_type.simpleString()}, "
                     "similarity double, start_word bigint")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the benchmark table in the documents table; see contaminated_documents."""
    return contaminated_documents(
        spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
