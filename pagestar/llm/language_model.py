"""Stupid-backoff scores of documents under a word bigram model of the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagestar.llm.batches import map_texts, packed, part_bits, slices
from pagestar.llm.words import Words, find_words, mix
from pagestar.sources.tables import materialize, new_run_folder, read_table

BACKOFF = 0.4
# Words with at least this share of all words, so never more than 2^17, are known to every task by a small
# number. All other words are counted where their bigrams meet.
FREQUENT_SHARE = 2.0 ** -17
# Bigrams of two words with at least this share are counted beforehand, and their rows are spread by
# document. Any other bigram is rarer than that, so no task gathers much of one.
COMMON_SHARE = 2.0 ** -9
_ID_BITS = 18
_START = 0
_RARE = np.uint64(1 << 63)
_MERGE_WORDS = 1 << 22


def _word_keys(words: Words) -> np.ndarray:
    """A negative number for each word, equal for equal words."""
    return (words.hashes() | _RARE).view(np.int64)


class Vocabulary:
    """Frequent words by number, from 1; 0 is the start of a document, other words keep their key."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, total: int, documents: int) -> None:
        order = np.argsort(keys)
        self.keys = keys[order]
        self.sizes = np.concatenate([[max(documents, 1)], counts[order]])
        self.common = self.sizes >= COMMON_SHARE * total
        self.common[_START] = True

    def bigrams(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last word of each bigram, one for each word, and whether both are common."""
        last = _word_keys(words)
        if len(self.keys):
            place = np.minimum(np.searchsorted(self.keys, last), len(self.keys) - 1)
            last = np.where(self.keys[place] == last, place + 1, last)
        first = np.concatenate([[_START], last[:-1]])[: len(last)]
        first[words.first[:-1][words.counts > 0]] = _START
        common = (first >= 0) & (last >= 0) & self.common[np.maximum(first, 0)] & self.common[np.maximum(last, 0)]
        return first, last, common


def word_counts(docs: DataFrame) -> DataFrame:
    """word (key) and n, over all texts of docs, A-Z lower-cased."""

    def merge(kept: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        words, place = np.unique(np.concatenate([w for w, _ in kept]), return_inverse=True)
        return words, np.bincount(place, np.concatenate([n for _, n in kept]), len(words)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for piece in (piece for batch in batches for piece in slices(batch)):
            kept.append(np.unique(_word_keys(find_words(piece.column("text"), lower=True)), return_counts=True))
            size += len(kept[-1][0])
            if size > _MERGE_WORDS:
                kept = [merge(kept)]
                size = len(kept[0][0])
                if size > _MERGE_WORDS // 2:
                    yield _counts(*kept.pop())
                    size = 0
        if kept:
            yield _counts(*merge(kept))

    counted = docs.select("text").mapInArrow(count, "word bigint, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _counts(words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "n"])


def common_bigrams(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """pair (both numbers in one) and n of the bigrams of common words, at most 2^18, over all texts of docs."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        first, last, common = vocabulary.bigrams(find_words(batch.column("text"), lower=True))
        pairs, n = np.unique((first[common] << _ID_BITS) | last[common], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    return map_texts(docs.select("text"), count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def document_bigrams(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Bigrams of each document of docs, brought together by their rare word: one row for each and document.

    word: the rare word, or both numbers in one if both words are frequent; other: the other word; after:
    whether word comes second; doc_id; n. A bigram of two rare words has a row for either. pair_count and
    word_count are the numbers of the bigram and of the rare word in all texts; pair_count isn't right for
    what common_bigrams counts. Bigrams of rows without a doc_id are counted but not returned.
    """
    bits = part_bits(docs.sparkSession)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column("text"), lower=True)
        first, last, common = vocabulary.bigrams(words)
        frequent, second, leading = (np.flatnonzero(x) for x in ((first >= 0) & (last >= 0), last < 0, first < 0))
        at = np.concatenate([frequent, second, leading])
        word = np.concatenate([(first[frequent] << _ID_BITS) | last[frequent], last[second], first[leading]])
        other = np.concatenate([np.zeros_like(frequent), first[second], last[leading]])
        after = np.arange(len(at)) < len(frequent) + len(second)
        owners, places = words.documents[at], mix(word.view(np.uint64))
        keys = mix(mix(places + other.view(np.uint64)) + (2 * owners + after).astype(np.uint64))
        _, chosen, n = np.unique(keys, return_index=True, return_counts=True)
        # Neighbouring rows of one document compress well.
        order = np.argsort(owners[chosen], kind="stable")
        chosen, n = chosen[order], n[order]
        parts = np.where(common[at[chosen]], keys[chosen], places[chosen]) >> np.uint64(64 - bits)
        owners = owners[chosen]
        named = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)[owners]
        return packed(parts.astype(np.int64), words=word[chosen], others=other[chosen], afters=after[chosen],
                      docs=batch.column("doc_id").fill_null(0).to_numpy()[owners],
                      counts=np.where(named, n, -n).astype(np.int32))

    lists = map_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), count, "part int, words array<bigint>, "
                      "others array<bigint>, afters array<boolean>, docs array<bigint>, counts array<int>")
    rows = lists.repartition("part").select(
        "part", F.inline(F.arrays_zip("words", "others", "afters", "docs", "counts"))).toDF(
        "part", "word", "other", "after", "doc_id", "n")
    rows = rows.withColumn("pair_count", F.sum(F.abs("n")).over(Window.partitionBy("word", "part", "after", "other")))
    # Every occurrence of a word is the second word of one bigram.
    rows = rows.withColumn("word_count", F.sum(F.when(F.col("after"), F.abs("n"))).over(Window.partitionBy("word", "part")))
    return rows.where("n > 0").drop("part")


def backoff_scores(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Score every document of docs (doc_id, text) under the bigrams of all of them.

    One row per document: doc_id, n_words, log_score (sum of the logs of its words' scores) and
    mean_log_score, null without words. A word is scored by what the rest of the corpus says, so its own
    occurrence doesn't count: (count(bigram) - 1) / (count(first word) - 1), or BACKOFF * the word's share
    of the corpus where the bigram occurs nowhere else. Bigrams start at each document's start. Null texts have no
    words. Rows that repeat a doc_id are scored together; rows without one count in the model and get
    no score.
    """
    counts = materialize(spark, word_counts(docs), new_run_folder(spark, "word-counts"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = counts.where(F.col("n") >= FREQUENT_SHARE * total).toPandas()
    vocabulary = Vocabulary(frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64), total, docs.count())

    # Both tables have a bounded number of rows, so they are sent to all tasks.
    common = materialize(spark, common_bigrams(docs, vocabulary), new_run_folder(spark, "common-bigrams"))
    common = F.broadcast(common.toDF("word", "common_count"))
    sizes = F.broadcast(spark.createDataFrame(pa.table({"base": np.arange(len(vocabulary.sizes)), "size": vocabulary.sizes})))

    rows = document_bigrams(docs, vocabulary).join(common, "word", "left")
    rows = rows.withColumn("pair_count", F.coalesce("common_count", "pair_count"))
    # A score needs the count of one word, of the first if the model has the bigram, else of the last. If
    # that word is rare, the row that is kept by it adds its part, and the row kept by the other the rest.
    seen, frequent = F.col("pair_count") > 1, F.col("word") >= 0
    first, last = F.shiftright("word", _ID_BITS), F.col("word").bitwiseAND((1 << _ID_BITS) - 1)
    base = F.when(frequent, F.when(seen, first).otherwise(last)).when(F.col("after") == seen, F.col("other"))
    own = F.when(~frequent & (F.col("after") != seen), F.col("word_count"))
    whole = F.col("after") | (F.col("other") >= 0)
    pair_score = F.when(seen, F.log(F.col("pair_count") - 1)).otherwise(float(np.log(BACKOFF / max(total, 1))))
    rows = rows.select("doc_id", "n", base.alias("base"), own.alias("own"), F.when(seen, -1).otherwise(1).alias("sign"),
                       F.when(whole, F.col("n")).otherwise(0).alias("n_words"), pair_score.alias("pair_score"))
    # A row without either word has no part in this score.
    size = F.coalesce("size", "own")
    word_score = F.coalesce(F.when(F.col("sign") < 0, -F.log(size - 1)).otherwise(F.log(size)), F.lit(0.0))
    scored = rows.join(sizes, "base", "left").groupBy(F.col("doc_id").alias("scored_id")).agg(
        F.sum("n_words").alias("n_words"),
        F.sum(F.col("n_words") * F.col("pair_score") + F.col("n") * word_score).alias("log_score"))
    return docs.select("doc_id").join(scored, F.col("doc_id") == F.col("scored_id"), "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0)).alias("n_words"), F.coalesce("log_score", F.lit(0.0)).alias("log_score"),
        (F.col("log_score") / F.col("n_words")).alias("mean_log_score"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of the documents table; see backoff_scores."""
    return backoff_scores(spark, read_table(spark, tables_dir, "documents"))
