"""Accounts of a crawl and name files for the next one, against other jobs over the same tables."""
import collections

from pyspark.sql import functions as F

from pagestar.plans import bookkeeping, crawl, loading, staging
from pagestar.sources.tables import site_catalog


def totals(df, *keys):
    return {tuple(r)[:-1]: r["count"] for r in df.groupBy(*keys).count().collect()}


def test_every_listed_character_is_accounted_for(spark, tables_dir):
    found = bookkeeping.balance_crawl_load(spark, tables_dir).collect()
    assert len({(r.site, r.run_id, r.outcome) for r in found}) == len(found)
    loaded, entries = collections.Counter(), collections.Counter()
    for r in found:
        entries[r.site, r.run_id] += r.entries
        loaded[r.site,] += r.entries * (r.outcome == "loaded")
    assert +loaded == totals(loading.crawl_to_star(spark, tables_dir), "site")

    layouts = {r.site: r.layout for r in site_catalog(spark, tables_dir).collect()}
    named = {k: n for k, n in totals(crawl.read_roster(spark, tables_dir), "site", "run_id").items() if "profile" in layouts[k[0]]}
    assert {k: n for k, n in entries.items() if "profile" in layouts[k[0]]} == named
    failed = totals(crawl.failed_roster_names(spark, tables_dir).select(
        "site", F.when(F.col("reason") == "blocked", "blocked").otherwise("no_page").alias("outcome")), "site", "outcome")
    mine = collections.Counter()
    for r in found:
        if "profile" in layouts[r.site] and r.outcome in ("blocked", "no_page"):
            mine[r.site, r.outcome] += r.entries
    assert mine == failed

    chosen = {r.fetch_id: r for r in crawl.latest_fetch_per_url(spark, tables_dir).collect()}
    lists = {r.site: r.list_url for r in site_catalog(spark, tables_dir).collect()}
    listed = collections.Counter()
    for r in crawl.html_table_rows(spark, tables_dir).collect():
        if r.fetch_id in chosen and "profile" not in layouts[r.site] and r.tbody_index == (layouts[r.site] == "ragged_table"):
            listed[r.site, chosen[r.fetch_id].run_id] += 1
    for r in chosen.values():
        if r.status != 200 and "profile" not in layouts[r.site] and r.url.startswith(lists[r.site]):
            listed[r.site, r.run_id] += 1
    assert {k: n for k, n in entries.items() if "profile" not in layouts[k[0]]} == listed


def test_name_files_hold_what_the_next_crawl_reads(spark, tables_dir, tmp_path):
    found = bookkeeping.prepare_next_crawl(spark, tables_dir, str(tmp_path / "names")).collect()
    assert len({(r.site, r.name) for r in found}) == len(found)
    for site in {r.site for r in found if r.line is not None}:
        file, = (tmp_path / "names" / f"site={site}").glob("part-*")
        assert sorted(file.read_text().splitlines()) == sorted(r.line for r in found if r.site == site and r.line is not None)

    layouts = {r.site: r.layout for r in site_catalog(spark, tables_dir).collect()}
    names = {(r.site, r.name.strip()) for source in (crawl.read_roster, staging.accepted_records)
             for r in source(spark, tables_dir).select("site", "name").collect() if r.name and r.name.strip() and "profile" in layouts[r.site]}
    rosters = {(r.site, r.name) for r in found if "profile" in layouts[r.site]}
    assert names <= rosters and all(r.line == r.name and r.gender is None for r in found if (r.site, r.name) in rosters)
    genders = {}
    for r in sorted(crawl.read_lookup(spark, tables_dir).collect(), key=lambda r: r.run_id):
        if r.key and layouts[r.site] == "ragged_table":
            genders[r.site, r.key] = r.value
    lookups = {(r.site, r.name): r for r in found if layouts[r.site] == "ragged_table"}
    assert genders.keys() <= lookups.keys()
    for key, r in lookups.items():
        assert r.gender == genders.get(key, "Male" if "Aqua" in r.name else None)
        assert r.line == (f"{r.name} - {r.gender}" if r.gender is not None and "-" not in r.name else None)
