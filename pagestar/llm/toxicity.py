"""Toxicity of texts: disguised words are restored, then telling words and word stems are weighed."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestar.llm import minhash
from pagestar.llm.batches import map_texts
from pagestar.llm.deobfuscation import Restorer, plain_words
from pagestar.sources.tables import materialize, new_run_folder, read_table

REJECT_FROM = 0.7
# The character model learns from words that at least two labelled documents have, and one in so many.
RAREST_WORD = 10_000
STEM_LETTERS = (4, 5, 6)
LEAST_TOXIC, LEAST_SHARE = 6, 0.95
# Documents without a telling word are toxic this often at most.
PRIOR_ROWS = 2.0


class ToxicityModel:
    """Telling features with the share of toxic documents among those that have them."""

    def __init__(self, shares: dict[str, float], base: float, restorer: Restorer) -> None:
        self.shares, self.base, self.restorer = shares, base, restorer
        self.heads = {feature.rstrip("~")[: STEM_LETTERS[0]] for feature in shares}

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic: each telling feature is an independent reason."""
        clean, head = 1 - self.base, STEM_LETTERS[0]
        words = [w for w in self.restorer.words(text or "") if w[:head] in self.heads]
        for feature in self.shares.keys() & features(words):
            clean *= 1 - self.shares[feature]
        return 1 - clean


def features(words: Iterable[str]) -> set[str]:
    """Words and their stems; a stem is marked, so that it differs from the word of the same letters."""
    words = set(words)
    return words.union(*({f"{w[:n]}~" for w in words if len(w) > n} for n in STEM_LETTERS))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents whose labels the model never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def different_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled docs outside the held-out third as rows of toxic and words, one for all near copies.

    Documents that share any of three MinHash samples are near copies. Labels grow with the documents, so both
    are shuffled by doc_id; the texts are read twice from that one shuffle, and nothing else moves them.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out()).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    texts = docs.where("doc_id IS NOT NULL").where(~held_out()).select("doc_id", "text", F.monotonically_increasing_id().alias("row"))

    def word_lists(batch: pa.RecordBatch) -> pa.Array:
        return pa.array([sorted(plain_words(t or "")) for t in batch.column("text").to_pylist()], pa.list_(pa.string()))

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, first = minhash.shingle_sets(batch.column("text"))
        smallest = iter(minhash.samples(values, first)[:, :3].astype("int64").tolist())
        keys = [next(smallest) if size else [0, 0, 0] for size in first[1:] - first[:-1]]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "row", "toxic")), *(pa.array(k, pa.int64()) for k in zip(*keys, strict=True)),
             word_lists(batch)], names=["doc_id", "row", "toxic", "k0", "k1", "k2", "words"])

    def words(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("toxic"), word_lists(batch)], names=["toxic", "words"])

    rows = map_texts(texts.join(known.hint("shuffle_hash"), "doc_id"), read,
                     f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row bigint, toxic int, "
                     "k0 bigint, k1 bigint, k2 bigint, words array<string>")
    # Equal words make equal choices, whatever the order of the rows.
    kept = rows.select("toxic", F.xxhash64("words").alias("digest"), "k0", "k1", "k2", "row", "doc_id")
    for key in ("k0", "k1", "k2"):
        kept = kept.groupBy(F.col(key).alias("same")).agg(F.min(F.struct(*kept.columns)).alias("least")).select("least.*")
    kept = kept.groupBy("doc_id", "toxic").agg(F.collect_list("row").alias("rows"))
    chosen = texts.join(kept.hint("shuffle_hash"), "doc_id").where(F.array_contains("rows", F.col("row")))
    return map_texts(chosen.select("toxic", "text"), words, "toxic int, words array<string>")


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on docs (doc_id, text) and all their labels (doc_id, toxic) outside the held-out third.

    Near copies would make every word of one toxic text look telling, so one document counts for all of them
    (see different_texts). Without labelled documents every text scores 0.
    """
    stems = [F.array_distinct(F.transform(
        F.filter("words", lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("~")))) for n in STEM_LETTERS]
    # The empty feature stands for the documents themselves.
    found = different_texts(docs, labels).select("toxic", F.explode(F.concat(F.array(F.lit("")), "words", *stems)).alias("feature"))
    counted = found.groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).where("n > 1 OR feature = ''")
    counted = materialize(spark, counted, new_run_folder(spark, "toxicity-features"))
    _, total, toxic = counted.where("feature = ''").first() or ("", 0, 0)
    counted = counted.where("feature <> ''").orderBy("feature")

    telling = counted.where((F.col("toxic") >= LEAST_TOXIC) & (F.col("toxic") >= LEAST_SHARE * F.col("n")))
    base = toxic / total if total else 0.0
    shares = {f: (t + PRIOR_ROWS * base) / (n + PRIOR_ROWS) for f, n, t in telling.collect()}
    common = counted.where(~F.col("feature").endswith("~") & (F.col("n") >= max(2, total / RAREST_WORD)))
    language = Counter({w: n ** 0.5 for w, n, _ in common.collect()})
    language.update({w: 50.0 for w in shares if not w.endswith("~")})
    return ToxicityModel(shares, min(base, 0.1) if not shares else 0.02, Restorer(language))


def toxicity_scores(spark: SparkSession, docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """Score docs (doc_id, text) with a model fitted on labelled documents.

    One row per document: doc_id, held_out (whether its label was kept from the model), score (0 to 1)
    and predicted (1 from REJECT_FROM). Null and empty texts get the score of a text without telling
    words. Labels and all columns other than the text are never inputs of a score.
    """
    model = fit_toxicity(spark, labelled, labels)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [model.score(t) for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    scored = map_texts(docs.select("doc_id", "text"), score,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))


def without_toxic(spark: SparkSession, docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs that toxicity_scores doesn't predict as toxic, each judged by its own text."""
    model = fit_toxicity(spark, labelled, labels)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array([model.score(t) < REJECT_FROM for t in batch.column("text").to_pylist()], pa.bool_()))

    return map_texts(docs, keep, docs.schema)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the documents table by its labels table; see toxicity_scores."""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity_scores(spark, docs, docs, read_table(spark, tables_dir, "labels"))
