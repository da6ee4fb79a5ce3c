"""Repeated passages: 13 or more words that several documents have, found by recompression.

Each round joins neighbouring symbols into pairs and names a pair by its content alone, so equal passages get
the same symbols inside, in whatever task and wherever they stand. Where two symbols of the last round meet,
the words around the border name the place. Spark brings places of one name together: those that a single
document has are done with, and at those that several share, the windows of 13 words around them are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagestar.llm.batches import map_texts, packed, part_bits
from pagestar.llm.words import Words, find_words, mix, window_hashes, window_starts
from pagestar.sources.tables import materialize, new_run_folder, read_table

WINDOW_WORDS = 13
ROUNDS = 3
# A border of the last round depends on up to this many words on either side, and symbols hold at most
# LONGEST_SYMBOL words, so every window has a border at one of the places 4 to 9.
CONTEXT_WORDS = 4
LONGEST_SYMBOL = WINDOW_WORDS + 1 - 2 * CONTEXT_WORDS


def borders(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, whether a symbol of the last round begins there; documents are kept apart.

    In each round a symbol that its name puts on the left side joins a following one on the right side.
    Equal neighbours, as in runs of one word, are on the same side and stay apart.
    """
    begins = np.ones(len(hashes), dtype=bool)
    heads = np.zeros(len(hashes) + 1, dtype=bool)
    heads[first] = True
    at, names = np.arange(len(hashes)), hashes
    for turn in range(ROUNDS):
        sides = mix(names + np.uint64(turn + 1)) >> np.uint64(63) == 1
        ends = np.append(at[1:], len(hashes))
        join = sides[:-1] & ~sides[1:] & ~heads[at[1:]] & (ends[1:] - at[:-1] <= LONGEST_SYMBOL)
        second = np.flatnonzero(join) + 1
        names = names.copy()
        names[second - 1] = mix(names[second - 1] * np.uint64(0x9E3779B97F4A7C15) + names[second])
        stay = np.ones(len(at), dtype=bool)
        stay[second] = False
        begins[at[second]] = False
        at, names = at[stay], names[stay]
    return begins


def named_windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each whole window: its first word, the name of its border place, and a signature.

    The place is the first border at the places 4 to 9 of the window, named by the words around it and
    its distance from the window's first word. Equal windows have equal names and signatures.
    """
    hashes, first = words.hashes(), words.first
    start = np.flatnonzero(window_starts(first, WINDOW_WORDS))
    if not len(start):
        return start, np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
    begins = borders(hashes, first)
    following = np.where(begins, np.arange(len(hashes)), len(hashes))
    following = np.minimum.accumulate(following[::-1])[::-1]
    place = following[start + CONTEXT_WORDS]
    around = window_hashes(hashes, 2 * CONTEXT_WORDS)[place - CONTEXT_WORDS]
    return start, around, window_hashes(hashes, WINDOW_WORDS)[start]


def _window_keys(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start, names, signatures = named_windows(words)
    return start, names, (signatures >> np.uint64(32)).astype(np.uint32)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Windows of docs (doc_id, text) that also start in a document with a smaller doc_id: doc_id, keys.

    keys lists a hash of the name and signature of each such window of the document.
    """
    bits = part_bits(docs.sparkSession)

    def name(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column("text"))
        start, names, signatures = _window_keys(words)
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[words.documents[start]]
        return packed((names >> np.uint64(64 - bits)).astype(np.int64), names=names.view(np.int64),
                      signatures=signatures.view(np.int32), docs=ids.astype(np.int64))

    lists = map_texts(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text"), name,
                      "part int, names array<bigint>, signatures array<int>, docs array<bigint>")
    windows = lists.repartition("part").select("part", F.inline(F.arrays_zip("names", "signatures", "docs"))).toDF(
        "part", "name", "signature", "doc_id")
    place = Window.partitionBy("part", "name")
    shared = windows.withColumns({"first": F.min("doc_id").over(place), "last": F.max("doc_id").over(place)}).where("first < last")
    again = shared.withColumn("first", F.min("doc_id").over(Window.partitionBy("part", "name", "signature"))).where("doc_id > first")
    return again.groupBy("doc_id").agg(F.collect_list(F.expr("name ^ shiftleft(signature, 7)")).alias("keys"))


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Take repeated passages out of docs (doc_id, text): doc_id, n_words, n_removed, kept_text.

    A word goes if a window of 13 consecutive words around it also starts in a document with a smaller
    doc_id. Windows are judged on the texts as given. kept_text has the other words, joined by one space.
    Null texts count as empty; documents of fewer than 13 words and those without a doc_id keep
    everything; rows that repeat a doc_id don't take words from each other.
    """
    again = materialize(spark, repeated_windows(docs), new_run_folder(spark, "repeats")).withColumnRenamed("doc_id", "again_id")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(again, F.col("doc_id") == F.col("again_id"), "left")

    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column("text"))
        start, names, signatures = _window_keys(words)
        keys = names.view(np.int64) ^ (signatures.view(np.int32) << np.int32(7)).astype(np.int64)
        windows = np.searchsorted(start, words.first)
        lists = batch.column("keys")
        removed = np.zeros(len(words.start) + 1, dtype=np.int64)
        for k in np.flatnonzero(lists.is_valid()):
            low, high = windows[k], windows[k + 1]
            hit = start[low:high][np.isin(keys[low:high], lists[int(k)].values.to_numpy())]
            np.add.at(removed, hit, 1)
            np.add.at(removed, hit + WINDOW_WORDS, -1)
        gone = np.cumsum(removed)[:-1] > 0
        data, kept = words.data.tobytes(), []
        for low, high in zip(words.first[:-1], words.first[1:], strict=True):
            stay = np.flatnonzero(~gone[low:high]) + low
            kept.append(b" ".join([data[a:b] for a, b in zip(words.start[stay].tolist(), words.end[stay].tolist(), strict=True)]))
        before = np.concatenate([[0], np.cumsum(gone)])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(words.counts, pa.int64()),
             pa.array(before[words.first[1:]] - before[words.first[:-1]], pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"])

    return map_texts(texts.select("doc_id", "text", "keys"), remove,
                     "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table without repeated passages, the kept text as its digest; see remove_repeats."""
    kept = remove_repeats(spark, read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
