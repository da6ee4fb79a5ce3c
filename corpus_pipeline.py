"""The corpus pipeline: documents pass through five stages, each written and read again by the next.

Run it with run(spark, tables_dir), or take single stages from STAGES. Between the stages each row has a
key of its own, as doc_ids may be null or repeated; a stage that gets rows without one writes them with it.

Every stage keeps all columns of the documents, whatever their names, and takes empty tables. Null and empty
texts aren't toxic, have no copies, benchmark items or secrets, and no words that the mix could take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestar.llm.decontamination import contaminated_documents
from pagestar.llm.mixing import mix_sources
from pagestar.llm.near_duplicates import near_duplicates
from pagestar.llm.secrets import mask_secrets
from pagestar.llm.toxicity import without_toxic
from pagestar.sources.tables import materialize, new_run_folder, read_table

# Column names reserved for the pipeline: a key of each row, present between the stages.
ROW_KEY = "_pipeline_row"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labels table, doesn't reject."""
    kept = without_toxic(spark, docs, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return kept if ROW_KEY in docs.columns else kept.withColumn(ROW_KEY, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all that have none."""
    docs = _keyed(spark, docs)
    return _without(docs, near_duplicates(spark, docs, ROW_KEY).where("not kept").select(ROW_KEY))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    docs = _keyed(spark, docs)
    rows = docs.select(F.col(ROW_KEY).alias("doc_id"), "text")
    leaks = contaminated_documents(spark, rows, read_table(spark, tables_dir, "benchmark"))
    return _without(docs, leaks.select(F.col("doc_id").alias(ROW_KEY)).distinct())


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with how many of their words it takes, repeats counted.

    Adds size, target and taken; where the documents have such a column, the new one's name begins with mix_.
    """
    docs = _keyed(spark, docs)
    rows = docs.select("doc_id", "text", "source", ROW_KEY)
    added = [F.col(c).alias(f"mix_{c}" if c in docs.columns else c) for c in ("size", "target", "taken")]
    taken = mix_sources(spark, rows, row_key=ROW_KEY).where("taken > 0").select(ROW_KEY, *added)
    return docs.join(taken, ROW_KEY).drop(ROW_KEY)


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """docs with a key for each row, written with the rows where they have none, so that it stays the same."""
    if ROW_KEY in docs.columns:
        return docs
    return materialize(spark, docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), new_run_folder(spark, "keyed"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """docs without the rows of the given keys; the shuffled side is only keys where they are few."""
    return docs.join(dropped, ROW_KEY, "left_anti")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return what the last one keeps."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), new_run_folder(spark, f"pipeline-{name}"))
    return docs
