"""Streaming jobs that recompute batch results for the keys a micro-batch touched.

Profile records depend on the whole crawl run (the chosen fetch of each URL,
blocked runs, gap-free renumbering per roster file), and character upserts
on the whole star.  Each micro-batch therefore appends its new rows to an
accumulated state table and re-runs the batch operators only for the crawl
runs or sites it touched, replacing their partitions of the output.  Every
write is keyed by batch_id or run_id, so a replayed batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagestar.operators import extract, star
from pagestar.plans import loading, staging
from pagestar.sources import fetches
from pagestar.streaming.crawl_streams import write_batch_once


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def profile_record_stream(stream: DataFrame, roster: DataFrame, catalog: DataFrame, state_dir: str,
                          out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep profile records of every crawl run up to date as fetches arrive.

    Only fetches of sites with profile pages are kept. state_dir/fetches holds their compact log (no
    html) and state_dir/parsed the parsed pages, both in a folder for each batch and run, so that a batch
    reads the runs it touches and no others. state_dir/touched has the runs that each batch recomputed, and
    out_path their records. The current records of a run are those of the last batch that touched it.
    """
    profiles = F.broadcast(catalog.where(F.col("layout").isin(*extract.PROFILE_LAYOUTS)).select("site"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.join(profiles, "site", "left_semi")

        def kept(df: DataFrame, name: str, runs: list[int]) -> DataFrame:
            """All rows so far of these runs, after those of this batch are written."""
            write_batch_once(df, f"{state_dir}/{name}", batch_id, ("run_id",))
            schema = T.StructType([*df.schema.fields, T.StructField("batch_id", T.LongType())])
            return (spark.read.schema(schema).parquet(f"{state_dir}/{name}")
                    .where((F.col("batch_id") <= batch_id) & F.col("run_id").isin(runs))
                    .drop("batch_id").dropDuplicates(["fetch_id"]))

        runs = batch.select("run_id").distinct()
        # A batch touches few crawl runs: one for each site that is being crawled.
        touched = [r.run_id for r in runs.collect()]
        write_batch_once(runs, f"{state_dir}/touched", batch_id)
        seen = kept(batch.select(*fetches.FETCH_COLUMNS).dropDuplicates(["fetch_id"]), "fetches", touched)
        pages = kept(extract.parse_pages(batch), "parsed", touched)
        recs = extract.profile_records(roster.join(runs, "run_id", "left_semi"), seen, pages, catalog).records
        write_batch_once(recs.select(*extract.RECORD_COLUMNS), out_path, batch_id)

    return (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_profile_records(spark: SparkSession, state_dir: str, out_path: str) -> DataFrame:
    """Current profile records, without runs that turned out to be blocked."""
    cols = [c for c in extract.RECORD_COLUMNS]
    schema = ("site string, run_id bigint, source string, row_pos bigint, name string, gender string, "
              "member string, release_date string")
    if not _exists(spark, f"{state_dir}/touched"):
        return spark.createDataFrame([], schema)
    last = (spark.read.parquet(f"{state_dir}/touched").groupBy("run_id")
            .agg(F.max("batch_id").alias("batch_id")))
    # A batch attempt that stopped before its marker may have written its rows twice.
    recs = (spark.read.schema(schema + ", batch_id bigint").parquet(out_path)
            .join(last, ["run_id", "batch_id"], "left_semi").select(*cols)
            .dropDuplicates(["run_id", "source", "row_pos"]))
    log = spark.read.parquet(f"{state_dir}/fetches").drop("batch_id")
    blocked = fetches.blocked_runs(log).select("run_id")
    return recs.join(blocked, "run_id", "left_anti").select(*cols)


def upsert_staged_batch(batch: DataFrame, batch_id: int, catalog: DataFrame, formats: list[str],
                        loaded: star.Star, state_dir: str) -> None:
    """Work out again what the staged records so far add to the loaded star, for the sites of a batch.

    Cleaning a row may depend on rows of its file that arrive later, so the additions of every site that
    the batch touches are built anew from all its rows. state_dir holds the rows as they came, the accepted
    records, and the added facts and dimension members, all by batch_id; those of the last batch that
    touched a site count.
    """
    spark = batch.sparkSession

    def written(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
        write_batch_once(df, f"{state_dir}/{name}", batch_id, partition_by)
        schema = T.StructType([*df.schema.fields, T.StructField("batch_id", T.LongType())])
        return spark.read.schema(schema).parquet(f"{state_dir}/{name}")

    arrived = written(batch, "rows", "site").where(F.col("batch_id") <= batch_id).drop("batch_id")
    sites = written(batch.select("site").distinct(), "touched").where(F.col("batch_id") == batch_id).select("site").distinct()
    rows = arrived.join(sites, "site", "left_semi")
    accepted = written(staging.staged_stages(rows, catalog, formats).accepted, "accepted")
    facts, dims = loading.merge_new_characters_into(
        accepted.where(F.col("batch_id") == batch_id).drop("batch_id"), loaded.facts, loaded.dims)
    written(facts.select(*star.FACT_COLUMNS), "facts")
    written(dims.select(*star.DIM_COLUMNS), "dims")


def character_upsert_stream(staged_stream: DataFrame, catalog: DataFrame, formats: list[str], loaded: star.Star,
                            state_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the characters that the loaded star lacks as staged records stream in (see upsert_staged_batch).

    The result is the same for every order and batching of the rows; loaded rows never change.
    """
    return (staged_stream.writeStream
            .foreachBatch(lambda batch, batch_id: upsert_staged_batch(batch, batch_id, catalog, formats, loaded, state_dir))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_upserted_star(spark: SparkSession, loaded: star.Star, state_dir: str) -> star.Star:
    """The loaded star with the current additions of an upsert stream."""
    if not _exists(spark, f"{state_dir}/touched"):
        return loaded
    last = (spark.read.schema("site string, batch_id bigint").parquet(f"{state_dir}/touched")
            .groupBy("site").agg(F.max("batch_id").alias("batch_id")))

    def merged(base: DataFrame, name: str, key: list[str]) -> DataFrame:
        base = base.select(*(star.FACT_COLUMNS if name == "facts" else star.DIM_COLUMNS))
        schema = T.StructType([*base.schema.fields, T.StructField("batch_id", T.LongType())])
        # A batch attempt that stopped before its marker may have written its rows twice.
        added = (spark.read.schema(schema).parquet(f"{state_dir}/{name}")
                 .join(last, ["site", "batch_id"], "left_semi").dropDuplicates(key))
        return base.unionByName(added.drop("batch_id"))

    return star.Star(merged(loaded.facts, "facts", ["site", "character_id"]),
                     merged(loaded.dims, "dims", ["site", "dim", "member_id"]))
