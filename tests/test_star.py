import datetime

from pyspark.sql import functions as F

from pagestar.operators import constraints, star
from pagestar.plans.staging import staged_stages

CATALOG = ("site string, layout string, base_url string, list_url string, second_dim string, "
           "date_format string, database_name string, schema_name string")
STAGED = ("file_name string, site string, row_pos long, name string, gender string, region string, "
          "faction string, release_date string")

# A made-up ragged-list staging file with launch-roster rows, correction targets,
# a not-yet-released row, a repeated delivery and a null token.
RAGGED = [
    ("f1", "ow", 0, "Tracer", "Female", "England", None, "24 May 2016 (launch)"),
    ("f1", "ow", 1, "Lúcio", "Male", "Brazil", None, "Brazil"),
    ("f1", "ow", 2, "Torbjörn", "Male", "Sweden", None, "Sweden"),
    ("f1", "ow", 3, "Bastion", "Male", "Germany", None, "Germany"),
    ("f1", "ow", 4, "Ana", "Female", "Egypt", None, "19 July 2016"),
    ("f1", "ow", 5, "Zed", "Male", "Peru", None, "TBA (soon)"),
    ("f1", "ow", 6, "Wrecking Ball", "Male", "Colony", None, "24 July 2018"),
    ("f1", "ow", 7, "Juno", "Female", "Colony", None, "20 August 2024"),
    ("f1", "ow", 8, "Kit", "Female", "Brazil", None, "4 October 2022"),
    ("f1", "ow", 8, "Kit", "Female", "Brazil", None, "4 October 2022"),
    ("f1", "ow", 9, "NA", "Female", "Brazil", None, "4 October 2022"),
]


def _stages(spark):
    catalog = spark.createDataFrame(
        [("ow", "ragged_table", "b/", "l", "region", "%d %B %Y", "db", "ow_schema")], CATALOG)
    staged = spark.createDataFrame(RAGGED, STAGED)
    return staged_stages(staged, catalog, ["%d %B %Y"])


def test_ragged_star(spark):
    stages = _stages(spark)
    built = star.build_star(stages.accepted)
    facts = sorted((r["character_id"], r["name"], r["gender_id"], r["region_id"], r["release_date"])
                   for r in built.facts.collect())
    d = datetime.date
    assert facts == [
        (1, "Tracer", 1, 3, d(2016, 5, 24)), (2, "Lucio", 3, 1, d(2016, 5, 24)),
        (3, "Torbjorn", 3, 6, d(2016, 5, 24)), (4, "Bastion", 2, 4, d(2016, 5, 24)),
        (5, "Ana", 1, 2, d(2016, 7, 19)), (7, "Wrecking Ball", 3, 7, d(2018, 7, 24)),
        (8, "Juno", 1, 5, d(2024, 8, 20)), (9, "Kit", 1, 1, d(2022, 10, 4)),
    ]
    dims = {(r["dim"], r["member_id"]): r["member"] for r in built.dims.collect()}
    assert [dims[("gender", i)] for i in (1, 2, 3)] == ["Female", "Genderless", "Male"]
    assert [dims[("region", i)] for i in range(1, 8)] == [
        "Brazil", "Egypt", "England", "Germany", "Mars", "Sweden", "The Moon"]
    reasons = {r["row_pos"]: r["reason"] for r in stages.rejected.collect()}
    assert reasons == {9: "null_name"}


def test_constraint_violations(spark):
    built = star.build_star(_stages(spark).accepted)
    facts = built.facts
    assert constraints.star_violations(facts, built.dims).count() == 0
    dup = facts.unionByName(facts.where("character_id = 1"))
    kinds = [r["kind"] for r in constraints.star_violations(dup, built.dims).collect()]
    assert kinds == ["pk_duplicate"]
    nulled = facts.withColumn("name", F.when(F.col("character_id") == 2, None).otherwise(F.col("name")))
    assert [r["column_name"] for r in constraints.star_violations(nulled, built.dims).collect()] == ["name"]
    bad_fk = facts.withColumn("region_id", F.when(F.col("character_id") == 2, 99).otherwise(F.col("region_id")))
    fk = constraints.foreign_key_violations(bad_fk, built.dims).collect()
    assert [(r["character_id"], r["missing_id"]) for r in fk] == [(2, 99)]
    repeated_name = facts.unionByName(facts.where("character_id = 1").withColumn("character_id", F.lit(100).cast("long")))
    assert constraints.star_violations(repeated_name, built.dims).count() == 0
