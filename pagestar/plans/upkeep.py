"""Jobs that look after loaded stars: one star of all games, and repair of quarantined records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagestar.operators.constraints import star_violations
from pagestar.plans import loading, staging, storage
from pagestar.sources.tables import (LOADED_CHARACTER_INFO, LOADED_DIMS, materialize, new_run_folder, read_table, site_catalog,
                                     with_site_info)

# --- one star of all games ---------------------------------------------------------

DEFAULT_LABELS = {"gender": loading.DEFAULT_GENDER, "region": loading.DEFAULT_MEMBER, "faction": loading.DEFAULT_MEMBER}


def shared_star(facts: DataFrame, dims: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Facts of all sites with ids of dimensions that they share, and these dimensions (dim, member_id, member).

    Labels are those of the old ids; where an id has none, the extraction's default stands for it. Each
    dimension holds the labels that facts use, numbered 1..n in code-point order.
    """
    rows = with_site_info(facts, catalog, "second_dim")
    labels = []
    for dim, default in DEFAULT_LABELS.items():
        members = dims.where(F.col("dim") == dim).select("site", F.col("member_id").alias(f"{dim}_id"), F.col("member").alias(dim))
        rows = rows.join(members, ["site", f"{dim}_id"], "left")
        used = F.lit(True) if dim == "gender" else F.col("second_dim") == dim
        rows = rows.withColumn(dim, F.when(used, F.coalesce(dim, F.lit(default))))
        labels.append(F.struct(F.lit(dim).alias("dim"), F.col(dim).alias("member")))
    spark = facts.sparkSession
    rows = materialize(spark, rows, new_run_folder(spark, "labelled-facts"))
    used = rows.select(F.explode(F.array(*labels)).alias("l")).select("l.*").where("member is not null").distinct()
    number = F.row_number().over(Window.partitionBy("dim").orderBy("member"))
    shared = materialize(spark, used.select("dim", number.alias("member_id"), "member"), new_run_folder(spark, "shared-dims"))
    for dim in DEFAULT_LABELS:
        ids = shared.where(F.col("dim") == dim).select(F.col("member").alias(dim), F.col("member_id").alias(f"new_{dim}_id"))
        rows = rows.join(ids, dim, "left")
    return rows.select("site", "character_id", "name", *(F.col(f"new_{dim}_id").alias(f"{dim}_id") for dim in DEFAULT_LABELS),
                       "release_date"), shared


def build_shared_star(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Join the loaded stars of all games into one star in the target; returns its facts.

    Writes shared_gender, shared_region and shared_faction (id and label), shared_game (each site's database
    and schema) and shared_character_info, in place of earlier ones. The separate stars stay as they are. If
    keys or required values are broken, StarViolations is raised and nothing is written.
    """
    target, catalog = target or storage.new_target(), site_catalog(spark, tables_dir)
    facts, dims = shared_star(read_table(spark, tables_dir, LOADED_CHARACTER_INFO), read_table(spark, tables_dir, LOADED_DIMS), catalog)
    facts = materialize(spark, facts, new_run_folder(spark, "shared-facts"))
    # Ids hold for all sites; the members that each site uses are its dimensions.
    used = facts.select("site", F.explode(F.array(*(F.struct(F.lit(dim).alias("dim"), F.col(f"{dim}_id").alias("member_id"))
                                                    for dim in DEFAULT_LABELS))).alias("u")).select("site", "u.*").distinct()
    found = star_violations(facts, used.join(dims, ["dim", "member_id"])).limit(5).collect()
    if found:
        raise loading.StarViolations(f"nothing was written: {found}")
    storage.create_target(spark, target)
    tables = {dim: dims.where(F.col("dim") == dim).select(F.col("member_id").alias(f"{dim}_id"), F.col("member").alias(dim))
              for dim in DEFAULT_LABELS}
    tables |= {"game": catalog.select("site", "database_name", "schema_name"), storage.FACT_TABLE: facts}
    for name, rows in tables.items():
        storage.replace_table(spark, f"{target}.shared_{name}", rows)
    return spark.table(f"{target}.shared_{storage.FACT_TABLE}")


# --- repair of quarantined records ---------------------------------------------------

REPAIRED_COLUMNS = ("site", "file_name", "row_pos", "name", "gender", "member", "release_date", "outcome")


def repaired_records(rejected: DataFrame, evidence: DataFrame, facts: DataFrame) -> DataFrame:
    """Rejected records with what evidence shows for the same site and name, and what becomes of them (outcome).

    A missing value is taken if all evidence of the character agrees on it. open: a value is still missing;
    known: facts have the character, or an earlier record here adds it; added: a new character.
    """
    agreed = {"gender": "gender", "member": "member", "parsed_date": "parsed_date"}
    shown = evidence.groupBy("site", "name").agg(
        *(F.when(F.min(c) == F.max(c), F.min(c)).alias(f"shown_{c}") for c in agreed))
    rows = rejected.join(shown, ["site", "name"], "left").withColumns({c: F.coalesce(c, f"shown_{c}") for c in agreed})
    still_open = F.col("name").isNull() | F.col("gender").isNull() | F.col("member").isNull() | F.col("parsed_date").isNull()
    loaded = facts.select("site", "name").distinct().withColumn("is_loaded", F.lit(True))
    earlier = F.row_number().over(Window.partitionBy("site", "name", "is_open").orderBy("file_name", "row_pos")) > 1
    rows = rows.withColumn("is_open", still_open).join(loaded, ["site", "name"], "left").withColumn("earlier", earlier)
    return rows.withColumn("outcome", F.when(F.col("is_open"), "open").when(F.col("is_loaded") | F.col("earlier"), "known").otherwise("added"))


def repair_quarantined_records(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Complete rejected staged records from the crawl and add the characters that a loaded target lacks.

    Returns every rejected record after the repair. Open ones are kept in the target's quarantine with their
    reason. Loaded facts don't change, and a second run adds nothing.
    """
    catalog, work = site_catalog(spark, tables_dir), new_run_folder(spark, "repair")
    _, rejected = staging.written_records(spark, staging.load_stages(spark, tables_dir))
    _, evidence, _ = loading.crawl_stages(spark, tables_dir, work)
    facts, dims = storage.read_facts(spark, target, catalog), storage.read_dims(spark, target, catalog)
    repaired = materialize(spark, repaired_records(rejected, evidence, facts), f"{work}/repaired")
    new_facts, new_dims = loading.merge_new_characters_into(repaired.where("outcome = 'added'"), facts, dims)
    new_facts, new_dims = materialize(spark, new_facts, f"{work}/facts"), materialize(spark, new_dims, f"{work}/dims")
    loading.require_valid(new_facts, new_dims, facts, dims)
    storage.add_star_rows(storage.star_rows(new_facts, new_dims, catalog), target)
    loading.keep_rejects(repaired.where("outcome = 'open'").select(*staging.RECORD_COLUMNS, "reason"), target, loading.QUARANTINE,
                         work.rsplit("/", 1)[-1])
    return repaired.withColumn("release_date", F.col("parsed_date")).select(*REPAIRED_COLUMNS)
