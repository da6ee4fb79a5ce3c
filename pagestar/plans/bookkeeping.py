"""Between two crawls: what became of every character of the last one, and the name files that the next one needs.

Each job takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestar.functions.text import strip
from pagestar.operators import extract
from pagestar.plans import crawl, loading, staging
from pagestar.sources import fetches, rosters
from pagestar.sources.tables import (LOADED_CHARACTER_INFO, LOOKUP_LINES, materialize, new_run_folder, read_table,
                                     site_catalog, with_site_info)

# Which table of a list page holds the characters, by layout.
CHARACTER_TABLES = {"wide_table": 0, "list_detail": 0, "ragged_table": 1}


def list_page_entries(log: DataFrame, parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Listed characters that no extraction job sees: site, run_id, n.

    These are the table rows of list pages in blocked runs, and one entry for each list page whose deciding
    fetch failed.
    """
    lists = catalog.where(F.col("layout").isin(*CHARACTER_TABLES))
    chosen = fetches.latest_fetch_per_url(log)
    failed = with_site_info(chosen.where(F.col("status") != fetches.OK_STATUS), lists, "list_url").where(
        F.col("url").startswith(F.col("list_url"))).select("site", "run_id")
    blocked = chosen.where(F.col("status") == fetches.OK_STATUS).join(fetches.blocked_runs(log), "run_id", "left_semi")
    rows = with_site_info(extract.table_rows(parsed.join(blocked, "fetch_id", "left_semi"), lists), lists, "layout")
    table = reduce(lambda rest, item: rest.when(F.col("layout") == item[0], item[1]), CHARACTER_TABLES.items(), F)
    unseen = rows.where(F.col("tbody_index") == table).select("site", "run_id").unionByName(failed)
    return unseen.groupBy("site", "run_id").agg(F.count("*").alias("n"))


def balance_crawl_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters that each crawl run listed, by what became of them: site, run_id, outcome, entries.

    blocked: the run was blocked; no_page: the page couldn't be used; not_extracted: the page lacks a value;
    tba: not released yet; rejected: not fit for the star; loaded: a fact. Each listed character, blank and
    repeated ones too, has one outcome.
    """
    catalog, work = site_catalog(spark, tables_dir), new_run_folder(spark, "balance")
    crawled, accepted, rejected = loading.crawl_stages(spark, tables_dir, work)
    # Both were written by the crawl's stages.
    log, parsed = spark.read.parquet(f"{work}/fetches"), spark.read.parquet(f"{work}/parsed")
    profiles = catalog.where(F.col("layout").isin(*extract.PROFILE_LAYOUTS)).select("site")
    names = crawl.read_roster(spark, tables_dir).join(F.broadcast(profiles), "site", "left_semi")
    extracted = spark.read.parquet(f"{work}/records")

    def counted(rows: DataFrame, stage: str) -> DataFrame:
        return rows.groupBy("site", "run_id").agg(F.count("*").alias("n")).withColumn("stage", F.lit(stage))

    run_of_file = F.regexp_extract("file_name", r"(\d+)$", 1).cast("long").alias("run_id")
    counts = reduce(DataFrame.unionByName, [
        counted(names, "named"), counted(extracted, "extracted"), counted(crawled.rejected, "not_extracted"),
        counted(accepted.select("site", run_of_file), "loaded"), counted(rejected.select("site", run_of_file), "rejected"),
        list_page_entries(log, parsed, catalog).withColumn("stage", F.lit("unseen"))])
    stages = ("named", "extracted", "not_extracted", "loaded", "rejected", "unseen")
    runs = counts.groupBy("site", "run_id").agg(
        *(F.coalesce(F.sum(F.when(F.col("stage") == s, F.col("n"))), F.lit(0)).alias(s) for s in stages))
    blocked = fetches.blocked_runs(log).select("run_id", F.lit(True).alias("blocked"))
    runs = runs.join(blocked, "run_id", "left")
    # Names that reach a page are extracted or not; list pages have no names.
    pageless = F.greatest(F.col("named") - F.col("extracted") - F.col("not_extracted"), F.lit(0)) + F.col("unseen")
    outcomes = {
        "blocked": F.when(F.col("blocked"), pageless), "no_page": F.when(F.col("blocked").isNull(), pageless),
        "not_extracted": F.col("not_extracted"), "tba": F.col("extracted") - F.col("loaded") - F.col("rejected"),
        "rejected": F.col("rejected"), "loaded": F.col("loaded")}
    each = F.array(*(F.struct(F.lit(o).alias("outcome"), n.cast("long").alias("entries")) for o, n in outcomes.items()))
    return runs.select("site", "run_id", F.inline(each)).where("entries > 0")


def roster_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """site, name: everyone that a profile site's rosters, staged records or loaded star name."""
    sources = (crawl.read_roster(spark, tables_dir), staging.accepted_records(spark, tables_dir),
               read_table(spark, tables_dir, LOADED_CHARACTER_INFO))
    profiles = site_catalog(spark, tables_dir).where(F.col("layout").isin(*extract.PROFILE_LAYOUTS)).select("site")
    names = reduce(DataFrame.unionByName, [s.select("site", strip("name").alias("name")) for s in sources])
    return names.join(F.broadcast(profiles), "site", "left_semi").where("name != ''").distinct()


def lookup_genders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """site, name, gender: everyone on a ragged-list site; the last lookup that has a name gives its gender."""
    ragged = site_catalog(spark, tables_dir).where(F.col("layout") == "ragged_table").select("site")
    known = rosters.read_lookup(read_table(spark, tables_dir, LOOKUP_LINES)).values.select(
        "site", F.col("key").alias("name"), F.struct("run_id", "value").alias("found"))
    listed = crawl.extract_ragged_table_records(spark, tables_dir).select("site", strip("name").alias("name"))
    names = known.unionByName(listed, allowMissingColumns=True).join(F.broadcast(ragged), "site", "left_semi")
    last = names.where("name != ''").groupBy("site", "name").agg(F.max("found")["value"].alias("gender"))
    return last.withColumn("gender", F.coalesce("gender", F.when(F.contains("name", F.lit("Aqua")), "Male")))


def prepare_next_crawl(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the name files of the next crawl, and return their names: site, name, gender, line.

    Profile sites get a roster of names, ragged-list sites a lookup of 'name - gender' lines. They are written
    as text, one file for each site, to site=<site> in the new folder. Names whose line is null are in no file:
    someone has to supply their gender, or a line of text can't hold them.
    """
    folder = folder or new_run_folder(spark, "next-crawl")
    roster = roster_names(spark, tables_dir).select("site", "name", F.lit(None).cast("string").alias("gender"), F.col("name").alias("line"))
    pair = F.concat("name", F.lit(" - "), "gender")
    lookup = lookup_genders(spark, tables_dir).withColumn("line", F.when(F.size(F.split(pair, "-")) == 2, pair))
    entries = roster.unionByName(lookup).withColumn("line", F.when(~F.col("line").rlike(r"[\r\n]"), F.col("line")))
    entries = materialize(spark, entries, new_run_folder(spark, "next-crawl-names"))
    # One task for each site, as each has one file; lines pass through it without being gathered.
    entries.where("line IS NOT NULL").select("site", "line").repartition("site").write.mode("errorifexists").partitionBy("site").text(folder)
    return entries
