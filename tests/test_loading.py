import datetime

import pytest
from pyspark.sql import functions as F

from pagestar.operators.star import Star
from pagestar.plans import loading, sql, storage
from pagestar.sources import fetches
from pagestar.sources.tables import PAGE_FETCHES, read_table

CATALOG = ("site string, layout string, base_url string, list_url string, second_dim string, "
           "date_format string, database_name string, schema_name string")
FACTS = ("site string, character_id long, name string, gender_id int, region_id int, faction_id int, "
         "release_date date")
DIMS = "site string, dim string, member_id int, member string"
D = datetime.date(2024, 5, 1)


def _catalog(spark):
    return spark.createDataFrame([
        ("a", "wide_table", "b/", "l", "region", "%B %d, %Y", "db1", "load_test_a"),
        ("b", "profile_faction", "b/", None, "faction", "%B %d, %Y", "db1", "load_test_b"),
    ], CATALOG)


def _star(spark, bad_fk=False):
    facts = spark.createDataFrame([
        ("a", 1, "Ada", 1, 1, None, D), ("a", 2, "Bo", 2, 1, None, D), ("a", 4, "Ada", 1, 1, None, D),
        ("b", 1, "Cy", 1, None, 99 if bad_fk else 1, D),
    ], FACTS)
    dims = spark.createDataFrame([
        ("a", "gender", 1, "Female"), ("a", "gender", 2, "Male"), ("a", "region", 1, "North"),
        ("b", "gender", 1, "Male"), ("b", "faction", 1, "Guild"),
    ], DIMS)
    return Star(facts, dims)


def _counts(spark, target, catalog):
    return {(r["site"], r["table_name"]): r["row_count"]
            for r in loading.star_table_counts(spark, target, catalog).collect()}


def test_load_then_refuse_second_load(spark):
    catalog, target = _catalog(spark), storage.new_target()
    first = loading.load_star(spark, _star(spark), catalog, target)
    assert first.facts.count() == 4
    before = _counts(spark, target, catalog)
    assert before == {("a", "gender_dim"): 2, ("a", "region_dim"): 1, ("a", "character_info"): 3,
                      ("b", "gender_dim"): 1, ("b", "faction_dim"): 1, ("b", "character_info"): 1}
    second = loading.load_star(spark, _star(spark), catalog, target)
    assert {r["status"] for r in second.report.collect()} == {"refused_not_empty"}
    assert _counts(spark, target, catalog) == before
    with pytest.raises(loading.TargetNotEmpty):
        loading.load_star(spark, _star(spark), catalog, target, strict=True)
    got = sql.run_sql(spark, "SELECT count(*) AS n FROM load_test_a.character_info")
    assert got.error is None and got.result.first()["n"] == 3


def test_failed_site_writes_nothing(spark):
    catalog, target = _catalog(spark), storage.new_target()
    result = loading.load_star(spark, _star(spark, bad_fk=True), catalog, target)
    status = {r["site"]: r["status"] for r in result.report.collect()}
    assert status == {"a": "loaded", "b": "failed_checks"}
    counts = _counts(spark, target, catalog)
    assert counts[("b", "character_info")] == 0 and counts[("b", "gender_dim")] == 0
    assert counts[("a", "character_info")] == 3


def test_overwrite_and_complete(spark):
    catalog, target = _catalog(spark), storage.new_target()
    star = _star(spark)
    loading.load_star(spark, star, catalog, target)
    smaller = Star(star.facts.where(F.col("character_id") != 4), star.dims)
    loading.load_star(spark, smaller, catalog, target, mode=loading.OVERWRITE)
    assert _counts(spark, target, catalog)[("a", "character_info")] == 2
    # A partial fact table is completed, a complete one is left alone.
    result = loading.load_star(spark, star, catalog, target, mode=loading.COMPLETE)
    status = {r["site"]: r["status"] for r in result.report.collect()}
    assert status == {"a": "loaded", "b": "complete"}
    assert _counts(spark, target, catalog)[("a", "character_info")] == 3


def test_jdbc_tables_dimensions_first(spark):
    from pagestar.plans import jdbc

    star = _star(spark)
    rows = _catalog(spark).select("site", "schema_name", "second_dim").collect()
    names = [name for name, _ in jdbc.star_tables(star.facts, star.dims, rows)]
    assert names == ["load_test_a.gender_dim", "load_test_a.region_dim", "load_test_b.gender_dim",
                     "load_test_b.faction_dim", "load_test_a.character_info", "load_test_b.character_info"]
    tables = dict(jdbc.star_tables(star.facts, star.dims, rows))
    assert tables["load_test_b.character_info"].columns == [
        "character_id", "name", "gender_id", "faction_id", "release_date"]


def test_jdbc_tables_have_keys(spark):
    from pagestar.plans import jdbc

    statements = jdbc.create_statements(_catalog(spark).where("site = 'b'").collect())
    assert statements == [
        "CREATE SCHEMA IF NOT EXISTS load_test_b",
        "CREATE TABLE IF NOT EXISTS load_test_b.gender_dim (gender_id INT PRIMARY KEY, gender TEXT)",
        "CREATE TABLE IF NOT EXISTS load_test_b.faction_dim (faction_id INT PRIMARY KEY, faction TEXT)",
        "CREATE TABLE IF NOT EXISTS load_test_b.character_info (character_id BIGINT PRIMARY KEY, name TEXT NOT NULL, "
        "gender_id INT NOT NULL REFERENCES load_test_b.gender_dim (gender_id), "
        "faction_id INT NOT NULL REFERENCES load_test_b.faction_dim (faction_id), release_date DATE NOT NULL)"]


def test_crawl_run_writes_what_it_leaves_out(spark, tables_dir):
    target = storage.new_target()
    run = loading.run_crawl_to_star(spark, tables_dir, target)
    assert run.load.facts.count() > 0
    log = read_table(spark, tables_dir, PAGE_FETCHES)
    left_out = {"extraction_rejected": run.extraction_rejected, "skipped_fetches": fetches.usable_fetches(log).where("route = 'skipped'"),
                "blocked_runs": fetches.blocked_runs(log)}
    for name, want in left_out.items():
        assert spark.table(f"{target}.{name}").count() == want.count() > 0


def test_merge_is_checked_against_the_target(spark):
    catalog, star, target = _catalog(spark), _star(spark), storage.new_target()
    loading.load_star(spark, star, catalog, target)
    facts, dims = storage.read_facts(spark, target, catalog), storage.read_dims(spark, target, catalog)
    none = dims.limit(0)
    loading.require_valid(spark.createDataFrame([("a", 5, "Di", 1, 1, None, D)], FACTS), none, facts, dims)
    for bad in (("a", 4, "Di", 1, 1, None, D), ("a", 5, "Di", 1, 9, None, D), ("a", 5, None, 1, 1, None, D)):
        with pytest.raises(loading.StarViolations):
            loading.require_valid(spark.createDataFrame([bad], FACTS), none, facts, dims)
    with pytest.raises(loading.StarViolations):
        loading.require_valid(facts.limit(0), spark.createDataFrame([("a", "region", 1, "South")], DIMS), facts, dims)
