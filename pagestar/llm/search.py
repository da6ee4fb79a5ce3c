"""Ranked lexical search of all documents for each of a set of queries, by dense matrix products.

A term's part in a score is its weight (how rare it is) times its impact in the document (how often it
stands there for the document's length), both whole numbers. Documents are first reduced to the terms that
queries have. Queries are then taken in tiles with a small vocabulary of their own: the impacts of a batch
of documents times the weights of a tile give all its scores at once. Sums stay below 2^53, so float64
holds them exactly, and ties are told apart by doc_id.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagestar.llm.batches import slices
from pagestar.llm.words import Words, find_words, text_bytes
from pagestar.sources.tables import materialize, new_run_folder, read_table

TOP = 50
# A document's length counts half, its impact saturates with this factor.
LENGTH_SHARE, SATURATION = 50, 20
IMPACT_SCALE, WEIGHT_SCALE = 1_000_000_000, 1000
# No impact is larger, as a term that stands tf times has at most IMPACT_SCALE * tf / (1000 * tf).
MOST_IMPACT = IMPACT_SCALE // 1000
# Queries searched for in one pass over the documents: as many as hold this many terms together.
PASS_TERMS = 1 << 18
_NO_ID = np.iinfo(np.int64).min

# Digits, letters and all bytes of characters beyond ASCII form terms; A-Z are lowered, the rest parts terms.
_TERM_BYTES = np.full(256, ord(" "), dtype=np.uint8)
for _kept in (range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)):
    _TERM_BYTES[_kept] = _kept
_TERM_BYTES[0x41:0x5B] = range(0x61, 0x7B)


def find_terms(texts: pa.Array) -> Words:
    """The terms of each text: runs of letters, digits and characters beyond ASCII, with A-Z lowered."""
    data, offsets = text_bytes(texts)
    lowered = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(_TERM_BYTES[data]))
    return find_words(lowered)


class Query(NamedTuple):
    key: object
    terms: np.ndarray  # hashes of its different terms


def _queries(items: DataFrame, key: str) -> Iterator[list[Query]]:
    """The queries in groups of bounded size, so that any number of them passes through the driver."""
    held, size = [], 0
    for row in items.select(key, "text").toLocalIterator():
        terms = np.unique(find_terms(pa.array([row["text"]], pa.string())).hashes())
        held.append(Query(row[key], terms))
        size += len(terms) + 1
        if size >= PASS_TERMS:
            yield held
            held, size = [], 0
    if held:
        yield held


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Documents with at least one term: doc_id, n_terms, and the vocabulary's terms in it with how often.

    vocabulary: sorted hashes; terms are given by their place in it.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (piece for batch in batches for piece in slices(batch)):
            words = find_terms(piece.column("text"))
            hashes = words.hashes()
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[place] == hashes if len(vocabulary) else np.zeros(len(hashes), dtype=bool)
            pairs, times = np.unique(words.documents[known] * len(vocabulary) + place[known], return_counts=True)
            owner, term = np.divmod(pairs, max(len(vocabulary), 1))
            edges = pa.array(np.searchsorted(owner, np.arange(piece.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(edges, pa.array(v.astype(np.int32))) for v in (term, times)]
            counted = pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(words.counts), *lists],
                                                 names=["doc_id", "n_terms", "terms", "times"])
            yield counted.filter(pa.array(words.counts > 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, times array<int>")


class Sizes(NamedTuple):
    """How many queries and terms a tile has, and documents a batch."""

    queries: int = 64
    terms: int = 4096
    documents: int = 2048


class _Tile(NamedTuple):
    """Some queries and some of the terms they have; weights[k, q] is the weight of terms[k] in query q."""

    queries: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def _tiles(queries: list[Query], vocabulary: np.ndarray, weights: np.ndarray, sizes: Sizes) -> Iterator[_Tile]:
    for begin in range(0, len(queries), sizes.queries):
        own = [np.searchsorted(vocabulary, q.terms) for q in queries[begin : begin + sizes.queries]]
        compact = np.unique(np.concatenate(own))
        # A sum over a tile's terms must stay below 2^53.
        most = min(sizes.terms, (1 << 53) // (MOST_IMPACT * int(weights.max(initial=1) + 1)))
        for k in range(0, len(compact), most):
            terms = compact[k : k + most]
            dense = np.zeros((len(terms), len(own)))
            for q, places in enumerate(own):
                inside = places[(places >= terms[0]) & (places <= terms[-1])]
                dense[np.searchsorted(terms, inside), q] = weights[inside]
            yield _Tile(np.arange(begin, begin + len(own)), terms, dense)


class _Best:
    """The best rows (query, doc_id, score) so far; equal scores by doc_id."""

    def __init__(self, n_queries: int, top: int):
        self.top, self.least, self.size = top, np.ones(n_queries, dtype=np.int64), 0
        self.rows: list[tuple[np.ndarray, ...]] = []

    def add(self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """scores: one row for each document, one column for each of queries."""
        document, column = np.nonzero(scores >= self.least[queries])
        self.rows.append((queries[column], doc_ids[document], scores[document, column]))
        self.size += len(document)
        if self.size > 4 * self.top * len(self.least):
            self.prune()

    def prune(self) -> tuple[np.ndarray, ...]:
        query, doc_id, score = (np.concatenate(c) for c in zip(*self.rows, strict=True))
        order = np.lexsort((doc_id, -score, query))
        query, doc_id, score = query[order], doc_id[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        full = place == self.top - 1
        # Equal scores may still win by their doc_id.
        self.least[query[full]] = score[full]
        kept = place < self.top
        self.rows = [(query[kept], doc_id[kept], score[kept])]
        self.size = int(kept.sum())
        return self.rows[0]


def _impacts(times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return IMPACT_SCALE * times // (1000 * times + SATURATION * lengths)


def _best_documents(counted: DataFrame, queries: list[Query], vocabulary: np.ndarray, weights: np.ndarray,
                    n_documents: int, n_terms: int, top: int, sizes: Sizes) -> DataFrame:
    """Each task's best documents of each query: query, doc_id, score."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, best = list(_tiles(queries, vocabulary, weights, sizes)), _Best(len(queries), top)
        for batch in (b.slice(k, sizes.documents) for b in batches for k in range(0, b.num_rows, sizes.documents)):
            lengths = batch.column("n_terms").to_numpy()
            relative = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * n_documents // n_terms
            terms = batch.column("terms").flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
            times = batch.column("times").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            impacts = _impacts(times, relative[owner])
            doc_ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            scores, at = None, None
            for tile in [*tiles, None]:
                if scores is not None and (tile is None or tile.queries[0] != at[0]):
                    best.add(at, doc_ids, scores)
                    scores = None
                if tile is not None:
                    place = np.minimum(np.searchsorted(tile.terms, terms), len(tile.terms) - 1)
                    here = tile.terms[place] == terms
                    dense = np.zeros((batch.num_rows, len(tile.terms)))
                    dense[owner[here], place[here]] = impacts[here]
                    part = (dense @ tile.weights).astype(np.int64)
                    scores, at = part if scores is None else scores + part, tile.queries
        if best.rows:
            query, doc_id, score = best.prune()
            yield pa.RecordBatch.from_arrays(
                [pa.array(query.astype(np.int32)), pa.array(doc_id, mask=doc_id == _NO_ID), pa.array(score)],
                names=["query", "doc_id", "score"])

    return counted.mapInArrow(search, "query int, doc_id long, score long")


def search_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, key: str = "item_id", top: int = TOP,
                     sizes: Sizes = Sizes()) -> DataFrame:
    """The highest-scoring documents of docs (doc_id, text) for each row of items (key, text).

    One row per hit: key, rank (from 1), doc_id and score, the score above 0; equal scores by doc_id, null
    first. Null texts and texts without terms neither find nor are found, and don't count as documents.
    Repeated doc_ids are documents of their own, repeated keys queries of their own. Empty tables give no
    rows. Other columns are ignored.

    Items pass through the driver in groups of up to PASS_TERMS terms; each group reads docs once.
    """
    hits = None
    for queries in _queries(items, key):
        found = _search(spark, docs, queries, top, sizes)
        keys = spark.createDataFrame([(k, q.key) for k, q in enumerate(queries)],
                                     f"query int, {key} {items.schema[key].dataType.simpleString()}")
        found = found.join(F.broadcast(keys), "query").select(key, "rank", "doc_id", "score")
        hits = found if hits is None else hits.unionByName(found)
    return hits if hits is not None else spark.createDataFrame(
        [], f"{key} {items.schema[key].dataType.simpleString()}, rank int, doc_id long, score long")


def _search(spark: SparkSession, docs: DataFrame, queries: list[Query], top: int, sizes: Sizes) -> DataFrame:
    vocabulary = np.unique(np.concatenate([q.terms for q in queries]))
    counted = materialize(spark, count_terms(docs, vocabulary), new_run_folder(spark, "term-counts"))
    n_documents, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(WEIGHT_SCALE * math.log((2 * n_documents + 2) / (2 * n + 1)))
                        for n in holding.tolist()], dtype=np.int64)
    found = _best_documents(counted, queries, vocabulary, weights, n_documents, n_terms, top, sizes)
    in_order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top)


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents of the documents table for each item of the benchmark table."""
    return search_documents(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
