"""Mixing sources to target weights with an exact word budget for each source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagestar.sources.tables import materialize, new_run_folder, read_table

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
# Ranges of the random key within a source; each range is one small window, however large the source.
KEY_RANGES = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Target words of each source, from sizes (source, source_size): one row per source.

    Sources in code-point order, null last, take the weights in turn and share the sum of all sizes.
    A source's target stops at most_repeats times its size; what exceeds that is shared again by weight
    among the others until no target is above its limit. Sources fill in order of limit per weight, so
    running sums over that order give the final share directly.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weighted = sizes.withColumn("turn", turn).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("most", most_repeats * F.col("source_size"))
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("most") / F.col("weight"), "turn").rowsBetween(Window.unboundedPreceding, -1)
    left = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(filled), F.lit(0))).cast("double")
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0))
    shares = weighted.withColumn("share", left / left_weight)
    # Shares rise up to the first source that its share doesn't fill, which sets it for all that follow.
    level = F.max(F.when(F.col("share") * F.col("weight") <= F.col("most"), F.col("share"))).over(everything)
    target = F.least(F.col("most").cast("double"), F.coalesce(level * F.col("weight"), F.col("most").cast("double")))
    return shares.select("source", "source_size", target.alias("target"))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                most_repeats: int = MOST_REPEATS, row_key: str | None = None) -> DataFrame:
    """How many words of each document of docs (doc_id, text, source) the mix takes.

    One row per document: doc_id, size (words of the text, null text 0), source_size, target (words
    wanted of its source) and taken. A source whose target exceeds its size is taken whole as often as
    it fits; the rest is filled with documents in the order of a hash of doc_id, up to the exact word,
    so only the document at the cut is taken in part. The hash makes reruns agree. Repeated rows count
    each for itself; a null source is a source; no rows give no rows. row_key names a column that tells
    rows apart whose doc_ids don't; it is added to the result.
    """
    keys = [row_key] if row_key else []
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = materialize(spark, docs.select("doc_id", "source", size.alias("size"), *keys), new_run_folder(spark, "sizes"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(spark, source_targets(totals, weights, most_repeats), new_run_folder(spark, "targets"))

    key = F.xxhash64("doc_id")
    keyed = sized.withColumn("key", key).withColumn("range", F.pmod(F.shiftrightunsigned(key, 20), F.lit(KEY_RANGES)))
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("source", "range", F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("range_start"))
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size", *keys).rowsBetween(
        Window.unboundedPreceding, -1)
    placed = keyed.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = _join_null_safe(_join_null_safe(placed, ranges, "source", "range"), targets, "source")

    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    part = F.least(F.greatest(rest - F.col("range_start") - F.col("start"), F.lit(0)), F.col("size"))
    return placed.select("doc_id", "size", "source_size", "target",
                         (epochs * F.col("size") + part).cast("bigint").alias("taken"), *keys)


def _join_null_safe(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on keys that may be null, without repeating them."""
    renamed = right.withColumnsRenamed({k: f"other_{k}" for k in keys})
    same: Column = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"other_{k}"))
    return left.join(renamed, same).drop(*(f"other_{k}" for k in keys))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all sources of the documents table; see mix_sources."""
    return mix_sources(spark, read_table(spark, tables_dir, "documents"))
