import datetime
from collections import Counter, defaultdict

from conftest import rows

from pagestar.plans import loading, storage
from pagestar.sources.tables import LOADED_CHARACTER_INFO, LOADED_DIMS, new_run_folder, read_table, site_catalog

D1, D2 = datetime.date(2024, 5, 1), datetime.date(2025, 6, 2)


def refreshed(accepted, facts, dims, second_dims):
    """What a refresh makes of a star, worked out fact by fact."""
    latest = {}
    for r in sorted(accepted, key=lambda r: (r["file_name"], -r["row_pos"])):
        latest[r["site"], r["name"]] = r
    labels = {(d["site"], d["dim"], d["member_id"]): d["member"] for d in dims}
    names = Counter((f["site"], f["name"]) for f in facts)
    out, top = [], defaultdict(int)
    for f in facts:
        site, second = f["site"], second_dims[f["site"]]
        top[site] = max(top[site], f["character_id"])
        old = (labels.get((site, "gender", f["gender_id"])), labels.get((site, second, f[f"{second}_id"])), f["release_date"])
        new, r = old, latest.get((site, f["name"]))
        if r and names[site, f["name"]] == 1:
            new = (old[0] if r["gender"] == "Any" and old[0] else r["gender"],
                   old[1] if r["member"] == "Unknown" and old[1] else r["member"], r["parsed_date"])
        out.append((site, f["character_id"], f["name"], *new, "unchanged" if new == old else "updated"))
    for (site, name), r in sorted(latest.items(), key=lambda i: (i[0][0], i[1]["file_name"], i[1]["row_pos"])):
        if not names[site, name]:
            top[site] += 1
            out.append((site, top[site], name, r["gender"], r["member"], r["parsed_date"], "added"))
    return sorted(tuple(map(str, r)) for r in out)


def test_refresh_equals_brute_force_and_settles(spark, tables_dir):
    catalog, target = site_catalog(spark, tables_dir), storage.new_target()
    facts, dims = read_table(spark, tables_dir, LOADED_CHARACTER_INFO), read_table(spark, tables_dir, LOADED_DIMS)
    loading.seed_target(spark, facts, dims, catalog, target)
    _, accepted, _ = loading.crawl_stages(spark, tables_dir, new_run_folder(spark, "test-crawl"))
    second_dims = {r["site"]: r["second_dim"] for r in catalog.collect()}
    want = refreshed(accepted.collect(), facts.collect(), dims.collect(), second_dims)
    assert {r[-1] for r in want} == {"unchanged", "updated", "added"}

    assert rows(loading.refresh_star_from_crawl(spark, tables_dir, target)) == want
    after = rows(storage.read_facts(spark, target, catalog))
    assert len(after) == len(want)
    again = rows(loading.refresh_star_from_crawl(spark, tables_dir, target))
    assert again == sorted((*r[:-1], "unchanged") for r in want)
    assert rows(storage.read_facts(spark, target, catalog)) == after
    assert spark.table(f"{target}.quarantine").select("run").distinct().count() == 2


def test_defaults_and_shared_names(spark):
    catalog = spark.createDataFrame([("a", "region")], "site string, second_dim string")
    facts = spark.createDataFrame([("a", 1, "Ada", 1, 1, None, D1), ("a", 2, "Bo", 9, 1, None, D1), ("a", 3, "Cy", 1, 1, None, D1),
                                   ("a", 4, "Cy", 1, 1, None, D1)], "site string, character_id long, name string, gender_id int, "
                                  "region_id int, faction_id int, release_date date")
    dims = spark.createDataFrame([("a", "gender", 1, "Female"), ("a", "region", 1, "North")],
                                 "site string, dim string, member_id int, member string")
    accepted = spark.createDataFrame(
        [("a", "Ada", "Any", "Unknown", "region", D1, "run-1", 0), ("a", "Bo", "Any", "South", "region", D2, "run-1", 3),
         ("a", "Bo", "Male", "East", "region", D1, "run-1", 4), ("a", "Bo", "Male", "West", "region", D1, "run-0", 0),
         ("a", "Cy", "Male", "South", "region", D2, "run-1", 1), ("a", "Di", "Any", "Unknown", "region", D2, "run-1", 2)],
        "site string, name string, gender string, member string, second_dim string, parsed_date date, file_name string, row_pos long")
    found = loading.refreshed_facts(loading.latest_records(accepted), facts, dims, catalog)
    assert rows(found.select(*loading.REFRESHED_COLUMNS)) == refreshed(accepted.collect(), facts.collect(), dims.collect(), {"a": "region"}) == [
        ("a", "1", "Ada", "Female", "North", str(D1), "unchanged"), ("a", "2", "Bo", "Any", "South", str(D2), "updated"),
        ("a", "3", "Cy", "Female", "North", str(D1), "unchanged"), ("a", "4", "Cy", "Female", "North", str(D1), "unchanged"),
        ("a", "5", "Di", "Any", "Unknown", str(D2), "added")]
