import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagestar.functions import dates, text
from pagestar.operators import analytics, star
from pagestar.plans import reports, staging
from pagestar.sources.tables import site_catalog

WORDS = st.text(alphabet="ab (),Éé ", max_size=14)


def python_cut_after_year(s):
    return s[: s.index(",") + 6] if "," in s else None


def python_token(s, n):
    parts = s.split(" ")
    return parts[n] if len(parts) > n else None


@settings(max_examples=20, deadline=None)
@given(st.lists(WORDS, min_size=1, max_size=8))
def test_text_functions_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(text.cut_before("v").alias("a"), text.cut_after_year("v").alias("b"),
                    text.halve_doubled("v").alias("c"), text.nth_token("v", 1).alias("d")).collect()
    want = [(v.split("(")[0], python_cut_after_year(v), v[: len(v) // 2 + 1].strip(), python_token(v, 1))
            for v in values]
    assert [tuple(r) for r in got] == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.dates(min_value=datetime.date(1969, 1, 1), max_value=datetime.date(2068, 12, 31)),
                min_size=1, max_size=10),
       st.sampled_from(["%B %d, %Y", "%d %B %Y", "%d-%b-%y"]))
def test_parse_date_matches_strptime(spark, values, fmt):
    texts = [d.strftime(fmt) for d in values]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["d"] for r in df.select(dates.parse_with_format(F.col("t"), fmt).alias("d")).collect()]
    assert got == [datetime.datetime.strptime(t, fmt).date() for t in texts]


def test_ids_do_not_depend_on_partitioning(spark, tables_dir):
    base = staging.assign_character_ids(spark, tables_dir)
    one = {tuple(r) for r in base.repartition(1).collect()}
    many = {tuple(r) for r in star.assign_character_ids(
        base.drop("character_id").repartition(7, "row_pos")).select(*base.columns).collect()}
    assert one == many


def test_star_round_trip_and_count_totals(spark, tables_dir):
    accepted = staging.accepted_table(spark, tables_dir)
    built = star.build_star(accepted)
    catalog = site_catalog(spark, tables_dir)
    joined = analytics.star_join_labels(built.facts, built.dims, catalog)
    assert sorted(map(tuple, analytics.labelled(joined).collect())) == sorted(
        map(tuple, star.accepted_view(accepted).collect()))
    per_gender = {}
    for r in analytics.count_by_gender(joined).collect():
        per_gender[r["site"]] = per_gender.get(r["site"], 0) + r["gender_count"]
    totals = {r["site"]: r["character_number"]
              for r in analytics.count_characters(built.facts, catalog).collect() if r["character_number"]}
    assert per_gender == totals


def test_loaded_counts_sum_to_totals(spark, tables_dir):
    by_gender = {}
    for r in reports.count_by_gender(spark, tables_dir).collect():
        by_gender[r["site"]] = by_gender.get(r["site"], 0) + r["gender_count"]
    totals = {r["site"]: r["character_number"] for r in reports.count_characters(spark, tables_dir).collect()
              if r["character_number"]}
    assert by_gender == totals
