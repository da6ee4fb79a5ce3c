import datetime

from conftest import rows

from pagestar.plans import loading, staging, storage, upkeep
from pagestar.sources.tables import LOADED_CHARACTER_INFO, LOADED_DIMS, read_table, site_catalog

D1, D2 = datetime.date(2024, 5, 1), datetime.date(2025, 6, 2)


def test_shared_star_keeps_every_fact_and_label(spark, tables_dir):
    facts, dims = read_table(spark, tables_dir, LOADED_CHARACTER_INFO).collect(), read_table(spark, tables_dir, LOADED_DIMS).collect()
    second = {r["site"]: r["second_dim"] for r in site_catalog(spark, tables_dir).collect()}
    labels = {(d["site"], d["dim"], d["member_id"]): d["member"] for d in dims}
    want = {}
    for f in facts:
        kind = second[f["site"]]
        want[f["site"], f["character_id"]] = (f["name"], f["release_date"], labels.get((f["site"], "gender", f["gender_id"])) or "Any",
                                              kind, labels.get((f["site"], kind, f[f"{kind}_id"])) or "Unknown")
    target = storage.new_target()
    upkeep.build_shared_star(spark, tables_dir, target)
    found = upkeep.build_shared_star(spark, tables_dir, target).collect()
    members = {dim: {r[0]: r[1] for r in spark.table(f"{target}.shared_{dim}").collect()} for dim in ("gender", "region", "faction")}
    got = {(r["site"], r["character_id"]): (r["name"], r["release_date"], members["gender"][r["gender_id"]], *next(
        (dim, members[dim][r[f"{dim}_id"]]) for dim in ("region", "faction") if r[f"{dim}_id"])) for r in found}
    assert got == want and len(found) == len(facts)
    for dim, named in members.items():
        used = {v[2] if dim == "gender" else v[4] for v in want.values() if dim in ("gender", v[3])}
        assert [named[k] for k in sorted(named)] == sorted(used) and min(named) == 1
    assert spark.table(f"{target}.shared_game").count() == len(second)


def test_repaired_records(spark):
    columns = "site string, name string, gender string, member string, parsed_date date, file_name string, row_pos long"
    rejected = spark.createDataFrame([
        ("a", "Ada", None, "North", D1, "f", 0), ("a", "Bo", "Male", None, None, "f", 2), ("a", "Bo", "Male", None, None, "f", 1),
        ("a", "Cy", None, "North", D1, "f", 3), ("a", None, None, "North", D1, "f", 4), ("b", "Bo", "Male", None, D2, "f", 5)], columns)
    evidence = spark.createDataFrame([("a", "Ada", "Female", "South", D2, "r", 0), ("a", "Bo", "Other", "East", D2, "r", 1),
                                      ("a", "Cy", "Male", "x", D1, "r", 2), ("a", "Cy", "Female", "x", D1, "r", 3)], columns)
    facts = spark.createDataFrame([("a", "Ada")], "site string, name string")
    found = upkeep.repaired_records(rejected, evidence, facts).select("row_pos", "name", "gender", "member", "parsed_date", "outcome")
    assert rows(found) == [
        ("0", "Ada", "Female", "North", str(D1), "known"), ("1", "Bo", "Male", "East", str(D2), "added"), ("2", "Bo", "Male", "East", str(D2), "known"),
        ("3", "Cy", "None", "North", str(D1), "open"), ("4", "None", "None", "North", str(D1), "open"), ("5", "Bo", "Male", "None", str(D2), "open")]


def test_repair_adds_characters_once(spark, tables_dir):
    catalog, target = site_catalog(spark, tables_dir), storage.new_target()
    loading.seed_target(spark, read_table(spark, tables_dir, LOADED_CHARACTER_INFO), read_table(spark, tables_dir, LOADED_DIMS), catalog, target)
    before = storage.read_facts(spark, target, catalog).count()
    first = upkeep.repair_quarantined_records(spark, tables_dir, target)
    assert first.count() == staging.quarantine_bad_records(spark, tables_dir).count()
    after = storage.read_facts(spark, target, catalog).count()
    assert after == before + first.where("outcome = 'added'").count()
    second = upkeep.repair_quarantined_records(spark, tables_dir, target)
    assert second.where("outcome = 'added'").count() == 0 and storage.read_facts(spark, target, catalog).count() == after
