"""Validated loading of per-site stars into a target, and the jobs that drive it.

A load first writes the built star once to the run's shared folder, which
cuts the lineage: the checks, the counts and the table writes all read that
small copy instead of re-running extraction and cleaning.  Constraint checks
run on all three tables of every site before anything is written; a site
that fails writes none of its tables, the others still load.  Additions and
updates are checked against what the target holds, and written as a whole or
not at all.  Targets are databases, see plans/storage.py.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagestar.operators import constraints, extract, star
from pagestar.operators.sequence import dense_sequence
from pagestar.plans import staging, storage
from pagestar.sources import fetches, rosters
from pagestar.sources.staged import READ_CSV_OPTIONS, write_staged_csv
from pagestar.sources.tables import (LOADED_CHARACTER_INFO, LOADED_DIMS, LOOKUP_LINES, PAGE_FETCHES,
                                     ROSTER_LINES, date_formats, materialize, new_run_folder,
                                     read_table, site_catalog, with_site_info)

CREATE, OVERWRITE, COMPLETE = "create", "overwrite", "complete"

# What a run rejects or leaves out is added to tables of the target, tagged with the run.
QUARANTINE = "quarantine"


class TargetNotEmpty(RuntimeError):
    """A load into tables that already hold rows was refused."""


class StarViolations(RuntimeError):
    """A change to a loaded star would break its keys or required values; nothing was written."""


class LoadResult(NamedTuple):
    facts: DataFrame      # fact rows in the target after the load
    report: DataFrame     # (site, table_name, status, row_count) per site and table
    rejected: DataFrame   # records the star build rejected, with the reason


def _expected_counts(facts: DataFrame, dims: DataFrame, catalog: DataFrame) -> DataFrame:
    sites = catalog.select("site", "schema_name", "second_dim")
    tables = sites.select("site", "schema_name", F.explode(F.array(
        F.lit("gender_dim"), F.concat(F.col("second_dim"), F.lit("_dim")), F.lit(storage.FACT_TABLE)))
        .alias("table_name"))
    fact_n = facts.groupBy("site").agg(F.count(F.lit(1)).alias("n")).select(
        "site", F.lit(storage.FACT_TABLE).alias("table_name"), "n")
    dim_n = dims.groupBy("site", "dim").agg(F.count(F.lit(1)).alias("n")).select(
        "site", F.concat(F.col("dim"), F.lit("_dim")).alias("table_name"), "n")
    return (tables.join(fact_n.unionByName(dim_n), ["site", "table_name"], "left")
            .select("site", "schema_name", "table_name",
                    F.coalesce("n", F.lit(0)).cast("long").alias("expected")))


def keep_rejects(rejected: DataFrame, target: str, table: str, run: str) -> DataFrame:
    """Add what a run rejected to a table of the target and return this run's rows."""
    rejected.withColumn("run", F.lit(run)).write.mode("append").saveAsTable(f"{target}.{table}")
    return rejected.sparkSession.table(f"{target}.{table}").where(F.col("run") == run).drop("run")


def load_star(spark: SparkSession, built: star.Star, catalog: DataFrame, target: str,
              mode: str = CREATE, rejected: DataFrame | None = None, strict: bool = False) -> LoadResult:
    """Validate and write every site's star into the target.

    mode 'create' refuses sites whose target tables hold rows (strict raises
    TargetNotEmpty instead); 'overwrite' replaces the tables of every valid
    site; 'complete' finishes an interrupted load, writing only the tables
    that are absent or whose row count differs from the built star.
    Rejected records, when given, are added to the target's quarantine.
    """
    work = new_run_folder(spark, "star-build")
    facts, dims = storage.run_concurrently([
        lambda: materialize(spark, built.facts, f"{work}/facts"),
        lambda: materialize(spark, built.dims, f"{work}/dims")])
    info = catalog.select("site", "schema_name", "second_dim").collect()
    failed = {r["site"] for r in constraints.star_violations(facts, dims)
              .select("site").distinct().collect()}
    expected = _expected_counts(facts, dims, catalog)
    existing = storage.table_row_counts(spark, target)
    state = (expected.join(existing, ["schema_name", "table_name"], "left")
             .withColumn("held", F.col("row_count").isNotNull())
             .withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("long"))).collect()
    by_site: dict[str, list] = {}
    for r in state:
        by_site.setdefault(r["site"], []).append(r)
    statuses, writes = {}, set()
    for site, rows in by_site.items():
        if site in failed:
            statuses[site] = "failed_checks"
        elif mode == CREATE and any(r["row_count"] > 0 for r in rows):
            statuses[site] = "refused_not_empty"
        elif mode == COMPLETE and all(r["held"] and r["row_count"] == r["expected"] for r in rows):
            statuses[site] = "complete"
        else:
            statuses[site] = "loaded"
            writes |= {(site, r["table_name"]) for r in rows
                       if mode != COMPLETE or not r["held"] or r["row_count"] != r["expected"]}
    if strict and any(s == "refused_not_empty" for s in statuses.values()):
        raise TargetNotEmpty(f"target {target} already holds rows for "
                             f"{sorted(k for k, v in statuses.items() if v == 'refused_not_empty')}")
    schema_of = {r["site"]: r["schema_name"] for r in info}
    storage.replace_star_rows(storage.star_rows(facts, dims, catalog), target, [(schema_of[s], t) for s, t in writes])
    storage.show_site_views(spark, target, info)
    report = spark.createDataFrame(
        [(r["site"], r["table_name"], statuses[r["site"]],
          r["expected"] if (r["site"], r["table_name"]) in writes else r["row_count"]) for r in state],
        "site string, table_name string, status string, row_count bigint")
    quarantine = spark.createDataFrame([], "site string, reason string") if rejected is None else keep_rejects(
        rejected, target, QUARANTINE, work.rsplit("/", 1)[-1])
    return LoadResult(storage.read_facts(spark, target, catalog), report, quarantine)


def star_table_counts(spark: SparkSession, target: str, catalog: DataFrame) -> DataFrame:
    """(site, table_name, row_count) of each site's three target tables, 0 when absent."""
    sites = catalog.select("site", "schema_name", F.explode(F.array(
        F.lit("gender_dim"), F.concat(F.col("second_dim"), F.lit("_dim")), F.lit(storage.FACT_TABLE)))
        .alias("table_name"))
    counts = storage.table_row_counts(spark, target)
    return (sites.join(counts, ["schema_name", "table_name"], "left")
            .select("site", "table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


# --- staged-record runs -------------------------------------------------------

def build_from_staged(spark: SparkSession, tables_dir: str) -> tuple[star.Star, DataFrame]:
    """Star of every site from staged records, and the rejected records."""
    accepted, rejected = staging.written_records(spark, staging.load_stages(spark, tables_dir))
    return staging.written_star(spark, accepted), rejected.select(*staging.RECORD_COLUMNS, "reason")


def load_staged_into(spark: SparkSession, tables_dir: str, target: str, mode: str = CREATE) -> LoadResult:
    """Clean, build, validate and load staged records into the target."""
    built, rejected = build_from_staged(spark, tables_dir)
    return load_star(spark, built, site_catalog(spark, tables_dir), target, mode, rejected)


def load_star_from_staged(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Default run: staged records -> validated star per site, loaded into a fresh target."""
    target = target or storage.new_target()
    return load_staged_into(spark, tables_dir, target, CREATE).facts


def reload_star_overwrite(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Replace every valid site's star tables in the target with a fresh build."""
    return load_staged_into(spark, tables_dir, target, OVERWRITE).facts


def restart_star_load(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Finish an interrupted load: write only tables that are absent or incomplete."""
    load_staged_into(spark, tables_dir, target, COMPLETE)
    return star_table_counts(spark, target, site_catalog(spark, tables_dir))


def seed_target(spark: SparkSession, facts: DataFrame, dims: DataFrame, catalog: DataFrame,
                target: str) -> None:
    """Write an existing star (facts and dims of all sites) into a target as it is."""
    info = catalog.select("site", "schema_name", "second_dim").collect()
    storage.replace_star_rows(storage.star_rows(facts, dims, catalog), target, storage.site_table_names(info))
    storage.show_site_views(spark, target, info)


def list_star_tables(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Each target database's schemas and star tables, creating the missing ones empty."""
    catalog = site_catalog(spark, tables_dir)
    target = target or storage.new_target()
    info = catalog.select("site", "database_name", "schema_name", "second_dim").collect()
    storage.create_star_tables(spark, target, info)
    storage.show_site_views(spark, target, info)
    return catalog.select("database_name", "schema_name", F.explode(F.array(
        F.lit("gender_dim"), F.concat(F.col("second_dim"), F.lit("_dim")), F.lit(storage.FACT_TABLE)))
        .alias("table_name"))


# --- merge (upsert of new characters) ------------------------------------------

def new_members(records: DataFrame, dims: DataFrame) -> DataFrame:
    """Labels of records (gender, member, second_dim) that dims lack, numbered on from their largest ids."""
    labels = star.distinct_dimension_members(records).join(dims.select("site", "dim", "member"), ["site", "dim", "member"], "left_anti")
    top = dims.groupBy("site", "dim").agg(F.max("member_id").alias("_top"))
    return (star.build_dimensions(labels).join(top, ["site", "dim"], "left")
            .select("site", "dim", (F.coalesce("_top", F.lit(0)) + F.col("member_id")).cast("int").alias("member_id"), "member"))


def require_valid(new_facts: DataFrame, new_dims: DataFrame, facts: DataFrame, dims: DataFrame) -> None:
    """Raise StarViolations if rows can't join a star with these facts and dims."""
    found = constraints.star_violations(new_facts, new_dims, facts, dims).limit(5).collect()
    if found:
        raise StarViolations("nothing was written, as there are: " + "; ".join(
            f"{r['kind']} in {r['table_name']}.{r['column_name']} of site {r['site']}, key {r['key_value']}" for r in found))


def merge_new_characters_into(accepted: DataFrame, facts: DataFrame, dims: DataFrame
                              ) -> tuple[DataFrame, DataFrame]:
    """New fact rows and new dimension members that add the star's missing characters.

    A character is (site, name); existing ones are ignored and among new
    records with the same name the smallest (file_name, row_pos) wins.  New
    labels get ids after the site's largest id of their dimension, in
    code-point order; new facts get ids after the site's largest fact id,
    in (file_name, row_pos) order.
    """
    fresh = accepted.join(facts.select("site", "name").distinct(), ["site", "name"], "left_anti")
    first = (fresh.groupBy("site", "name")
             .agg(F.min_by(F.struct("gender", "member", "second_dim", "parsed_date", "file_name", "row_pos"),
                           F.struct("file_name", "row_pos")).alias("r"))
             .select("site", "name", "r.*"))
    new_dims = new_members(first, dims)
    all_dims = dims.select("site", "dim", "member_id", "member").unionByName(new_dims)
    top_fact = facts.groupBy("site").agg(F.max("character_id").alias("_top"))
    ordered = dense_sequence(first, ["site"], ["file_name", "row_pos"], "_n")
    with_ids = (ordered.join(top_fact, "site", "left")
                .withColumn("character_id", (F.coalesce("_top", F.lit(0)) + F.col("_n")).cast("long")))
    new_facts = star.build_facts(star.substitute_keys(with_ids, all_dims))
    return new_facts, new_dims


def merge_new_characters(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Append the staged characters and labels that a loaded target lacks; returns all its facts.

    Rows of the target stay as they are, and a second merge of the same records adds nothing. If an addition
    breaks a key or a required value, StarViolations is raised and nothing is written.
    """
    catalog = site_catalog(spark, tables_dir)
    facts = storage.read_facts(spark, target, catalog)
    dims = storage.read_dims(spark, target, catalog)
    accepted = staging.load_stages(spark, tables_dir).accepted
    work = new_run_folder(spark, "merge")
    new_facts, new_dims = merge_new_characters_into(accepted, facts, dims)
    new_facts = materialize(spark, new_facts, f"{work}/facts")
    new_dims = materialize(spark, new_dims, f"{work}/dims")
    require_valid(new_facts, new_dims, facts, dims)
    storage.add_star_rows(storage.star_rows(new_facts, new_dims, catalog), target)
    return storage.read_facts(spark, target, catalog)


# --- staging CSV export ----------------------------------------------------------

def export_staged_csv(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write cleaned records as headed CSV staging data sets, one per site, and read them back.

    The target's tables staged_region and staged_faction hold them, as their member columns are named
    differently; each staging file is a partition. An export replaces all that an earlier one left there.
    """
    target = target or storage.new_target()
    storage.create_target(spark, target)
    cleaned = materialize(spark, staging.load_stages(spark, tables_dir).cleaned.select(*staging.RECORD_COLUMNS, "second_dim"),
                          new_run_folder(spark, "cleaned"))
    back = None
    for second in ("region", "faction"):
        table, folder = f"{target}.staged_{second}", new_run_folder(spark, f"staged-csv-{second}")
        part = cleaned.where(F.col("second_dim") == second)
        write_staged_csv(part, folder, second, partition_by=("site", "file_name"))
        storage.create_table(spark, table, f"row_pos bigint, name string, gender string, {second} string, "
                             "release_date string, site string, file_name string", "site, file_name", f"csv {READ_CSV_OPTIONS}")
        files = [r.asDict() for r in part.select("site", "file_name").distinct().collect()]
        storage.point_partitions(spark, table, folder, files, whole_table=True)
        read = spark.table(table).select("site", "file_name", "row_pos", "name", "gender", F.col(second).alias("member"), "release_date")
        back = read if back is None else back.unionByName(read)
    return back


# --- full run from the crawl ------------------------------------------------------

class CrawlRecords(NamedTuple):
    records: DataFrame    # extracted records of all layouts
    rejected: DataFrame   # extraction rejections with the reason
    skipped: DataFrame    # chosen fetches routed 'skipped'
    blocked: DataFrame    # blocked runs


def crawl_records(spark: SparkSession, tables_dir: str, log: DataFrame, parsed: DataFrame) -> CrawlRecords:
    """Records of every layout extracted from a crawl log, its parsed pages, rosters and lookups."""
    catalog = site_catalog(spark, tables_dir)
    roster = rosters.read_roster(read_table(spark, tables_dir, ROSTER_LINES))
    lookup = rosters.read_lookup(read_table(spark, tables_dir, LOOKUP_LINES)).values
    parts = [extract.profile_records(roster, log, parsed, catalog),
             extract.wide_table_records(log, parsed, catalog),
             extract.list_detail_records(log, parsed, catalog),
             extract.ragged_table_records(log, parsed, catalog, lookup)]
    cols = extract.RECORD_COLUMNS
    records, rejected = parts[0].records.select(*cols), parts[0].rejected.select(*cols, "reason")
    for p in parts[1:]:
        records = records.unionByName(p.records.select(*cols))
        rejected = rejected.unionByName(p.rejected.select(*cols, "reason"))
    usable = fetches.usable_fetches(log)
    return CrawlRecords(records, rejected, usable.where(F.col("route") == "skipped"),
                        fetches.blocked_runs(log))


def stages_from_records(records: DataFrame, catalog: DataFrame, formats: list[str]) -> staging.StagedStages:
    """The staged chain applied to extracted records.

    A crawl run plays the part of a staging file and (source, row_pos) the
    part of the position: records are numbered 0.. per run in that order,
    which gives the fact ids and the extent of the anchored date fill.
    """
    rows = with_site_info(records, catalog, "layout", "second_dim", "date_format")
    rows = dense_sequence(rows, ["site", "run_id"], ["source", "row_pos"], "_pos", start=0)
    rows = rows.select("site", F.format_string("run-%020d", F.col("run_id")).alias("file_name"),
                       F.col("_pos").alias("row_pos"), "name", "gender", "member", "release_date",
                       "layout", "second_dim", "date_format")
    return staging.record_stages(rows, formats)


class CrawlRun(NamedTuple):
    load: LoadResult          # facts, per-table report and rejected records of the star load
    extraction_rejected: DataFrame  # page rows the extractors rejected, with the reason
    skipped: DataFrame        # chosen fetches that were not usable (status other than 200)
    blocked: DataFrame        # crawl runs that were blocked, whose records were discarded


def crawl_stages(spark: SparkSession, tables_dir: str, work: str) -> tuple[CrawlRecords, DataFrame, DataFrame]:
    """What a crawl shows: the extracted records, those a star accepts, and those it rejects.

    The parsed pages, the extracted records and the screened records are each written once, so the four
    extractors share one parse and the star outputs one cleaning pass.
    """
    catalog = site_catalog(spark, tables_dir)
    parsed = materialize(spark, extract.parse_pages(read_table(spark, tables_dir, PAGE_FETCHES)), f"{work}/parsed")
    # Without bodies and repeated deliveries, for every layout to choose its fetches from.
    log = materialize(spark, fetches.dedupe_fetches(read_table(spark, tables_dir, PAGE_FETCHES)), f"{work}/fetches")
    crawled = crawl_records(spark, tables_dir, log, parsed)
    stages = stages_from_records(materialize(spark, crawled.records, f"{work}/records"), catalog, date_formats(catalog))
    accepted, rejected = staging.written_records(spark, stages)
    return crawled, accepted, rejected.select(*staging.RECORD_COLUMNS, "reason")


def run_crawl_to_star(spark: SparkSession, tables_dir: str, target: str) -> CrawlRun:
    """Full run: crawl log -> records per layout -> validated star per site -> target.

    What the extractors rejected, the fetches skipped and the runs blocked are added to the target's tables
    extraction_rejected, skipped_fetches and blocked_runs.
    """
    work = new_run_folder(spark, "crawl-records")
    crawled, accepted, rejected = crawl_stages(spark, tables_dir, work)
    load = load_star(spark, staging.written_star(spark, accepted), site_catalog(spark, tables_dir), target, CREATE, rejected)
    run = work.rsplit("/", 1)[-1]
    return CrawlRun(load, *(keep_rejects(rows, target, name, run) for name, rows in (
        ("extraction_rejected", crawled.rejected), ("skipped_fetches", crawled.skipped), ("blocked_runs", crawled.blocked))))


def crawl_to_star(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Full run from the crawl log into a fresh target; returns the loaded fact rows."""
    return run_crawl_to_star(spark, tables_dir, target or storage.new_target()).load.facts


# --- refresh of a loaded star from a later crawl -------------------------------------

# Values that extraction puts where a page has none; they never replace what is known.
DEFAULT_GENDER, DEFAULT_MEMBER = "Any", "Unknown"
REFRESHED_COLUMNS = ("site", "character_id", "name", "gender", "member", "release_date", "action")


def latest_records(accepted: DataFrame) -> DataFrame:
    """One record per character (site, name): that of the last run, and there the first."""
    values = F.struct("gender", "member", "second_dim", "parsed_date", "file_name", "row_pos")
    return accepted.groupBy("site", "name").agg(
        F.max_by(values, F.struct("file_name", -F.col("row_pos"))).alias("r")).select("site", "name", "r.*")


def refreshed_facts(latest: DataFrame, facts: DataFrame, dims: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every fact after a refresh, with its labels, its old ids and what happens to it (action).

    A fact takes the values of its character's record unless another fact of the site has the same name.
    Characters without a fact are added with ids that follow the site's largest.
    """
    gender = dims.where(F.col("dim") == "gender").select("site", F.col("member_id").alias("gender_id"), F.col("member").alias("gender"))
    second = dims.where(F.col("dim") != "gender").select("site", F.col("dim").alias("second_dim"), F.col("member_id").alias("second_id"), "member")
    loaded = with_site_info(facts, catalog, "second_dim").withColumn(
        "second_id", F.when(F.col("second_dim") == "region", F.col("region_id")).otherwise(F.col("faction_id")))
    loaded = loaded.join(gender, ["site", "gender_id"], "left").join(second, ["site", "second_dim", "second_id"], "left")
    records = latest.select("site", "name", F.struct("gender", "member", F.col("parsed_date").alias("release_date")).alias("record"))
    alone = F.count("*").over(Window.partitionBy("site", "name")) == 1
    loaded = loaded.withColumn("alone", alone).join(records, ["site", "name"], "left")
    takes = F.col("alone") & F.col("record").isNotNull()

    def value(name: str, default: str | None = None) -> F.Column:
        new = F.col("record")[name]
        known = (new == default) & F.col(name).isNotNull() if default else F.lit(False)
        return F.when(takes & ~known, new).otherwise(F.col(name))

    new = {"gender": value("gender", DEFAULT_GENDER), "member": value("member", DEFAULT_MEMBER), "release_date": value("release_date")}
    same = F.lit(True)
    for name, column in new.items():
        same = same & column.eqNullSafe(F.col(name))
    # An id stays where its label does.
    kept_ids = [F.when(new[label].eqNullSafe(F.col(label)), F.col(key)).alias(f"old_{key}")
                for label, key in (("gender", "gender_id"), ("member", "second_id"))]
    common = ("site", "character_id", "name", "second_dim", "region_id", "faction_id")
    after = loaded.select(*common, *kept_ids, *(column.alias(name) for name, column in new.items()),
                          F.when(same, "unchanged").otherwise("updated").alias("action"))

    top = facts.groupBy("site").agg(F.max("character_id").alias("top"))
    fresh = latest.join(facts.select("site", "name"), ["site", "name"], "left_anti")
    added = dense_sequence(fresh, ["site"], ["file_name", "row_pos"], "n").join(top, "site", "left").select(
        "site", (F.coalesce("top", F.lit(0)) + F.col("n")).alias("character_id"), "name", "second_dim", "gender", "member",
        F.col("parsed_date").alias("release_date"), F.lit("added").alias("action"))
    return after.unionByName(added, allowMissingColumns=True)


def refresh_star_from_crawl(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Bring a loaded target up to date with the crawl; returns all its facts with labels and an action.

    Changed values are applied, new characters and labels added, and the rest kept. Records of blocked runs
    don't count, and those that a star rejects are added to the target's quarantine. Keys and required values
    are checked first: if a change breaks them, StarViolations is raised and nothing is written. A second
    refresh from the same crawl changes nothing.
    """
    catalog, work = site_catalog(spark, tables_dir), new_run_folder(spark, "refresh")
    _, accepted, rejected = crawl_stages(spark, tables_dir, work)
    storage.create_target(spark, target)
    keep_rejects(rejected, target, QUARANTINE, work.rsplit("/", 1)[-1])
    facts = storage.read_facts(spark, target, catalog)
    # Written, the dimensions' size is known, so that small ones are broadcast.
    dims = materialize(spark, storage.read_dims(spark, target, catalog), f"{work}/dims")
    after = materialize(spark, refreshed_facts(latest_records(accepted), facts, dims, catalog), f"{work}/after")

    changed = after.where(F.col("action") != "unchanged")
    new_dims = materialize(spark, new_members(changed, dims), f"{work}/new-dims")
    ids = dims.unionByName(new_dims).groupBy("site", "dim", "member").agg(F.min("member_id").alias("member_id"))
    keyed = star.substitute_keys(changed, materialize(spark, ids, f"{work}/ids"))
    second_id = F.coalesce("old_second_id", "second_id")
    changed_facts = materialize(spark, keyed.select(
        "site", "character_id", "name", F.coalesce("old_gender_id", "gender_id").alias("gender_id"),
        *(F.when(F.col("second_dim") == dim, second_id).otherwise(F.col(f"{dim}_id")).alias(f"{dim}_id") for dim in ("region", "faction")),
        "release_date"), f"{work}/changed")
    kept = facts.join(changed_facts.select("site", "character_id"), ["site", "character_id"], "left_anti")
    require_valid(changed_facts, new_dims, kept, dims)

    storage.add_star_rows({t: r for t, r in storage.star_rows(changed_facts, new_dims, catalog).items() if t != storage.FACT_TABLE}, target)
    touched = {r["site"] for r in changed_facts.select("site").distinct().collect()}
    rows = storage.star_rows(kept.unionByName(changed_facts), new_dims, catalog)
    storage.replace_star_rows(rows, target, [(r["schema_name"], storage.FACT_TABLE) for r in catalog.select(
        "site", "schema_name").collect() if r["site"] in touched])
    return after.select(*REFRESHED_COLUMNS)
