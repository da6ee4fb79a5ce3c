import datetime
import os

import pytest
from pyspark.errors import PySparkException

from pagestar.operators import extract, predict
from pagestar.plans import crawl
from pagestar.sources import fetches, rosters
from pagestar.sources.tables import PAGE_FETCHES, read_table, site_catalog

CATALOG = ("site string, layout string, base_url string, list_url string, second_dim string, "
           "date_format string, database_name string, schema_name string")
LOG = ("fetch_id long, site string, run_id long, url string, fetched_at timestamp_ntz, status int, "
       "reason string, html string")
T0 = datetime.datetime(2026, 1, 1)

# Made-up pages in the shapes the extractors read.
PROFILE = ('<h1> Ada Vale </h1><div data-source="gender"><div> Female </div></div>'
           '<div data-source="nation"><div><a>North</a>reach</div></div>'
           '<div data-source="releaseDate"><div>May 22, 2024<br>2 years ago</div></div>')
NO_GENDER = ('<h1>Rover</h1><div data-source="birthplace"><div>Isle</div></div>'
             '<div data-source="releaseDate"><div>\nMay 1, 2020</div></div>')
WIDE = ("<table><tbody><tr><th>h</th></tr>"
        "<tr><td>i</td><td>Cy</td><td>5</td><td>None</td><td>Tall Male</td><td>March 3, 2021</td><td>1.3</td></tr>"
        "<tr><td>i</td><td>Traveler</td><td>5</td><td>Vale</td><td>Either</td><td>May 1, 2020</td><td>1.0</td></tr>"
        "<tr><td>i</td><td>Solo</td><td>Male</td></tr></tbody></table>")
RAGGED = ("<table><tbody><tr><td>nav</td></tr></tbody></table><table><tbody><tr><th>h</th></tr>"
          "<tr><td>a</td><td>b</td><td>Tracer</td><td>c</td><td>d</td><td>England</td><td>24 May 2016</td></tr>"
          "<tr><td>a</td><td>b</td><td>Kit</td><td>c</td><td>d</td><td>Brazil</td></tr>"
          "<tr><td>a</td><td>b</td><td>Zed</td><td>c</td><td>d</td><td>Peru</td><td>e</td><td>TBA</td></tr>"
          "<tr><td>a</td><td>b</td></tr></tbody></table>")


def _catalog(spark):
    return spark.createDataFrame([
        ("p", "profile_nation", "https://p/wiki/", None, "region", "%B %d, %Y", "d", "sp"),
        ("w", "wide_table", "https://w/wiki/", "https://w/list", "region", "%B %d, %Y", "d", "sw"),
        ("r", "ragged_table", "https://r/wiki/", "https://r/list", "region", "%d %B %Y", "d", "sr"),
    ], CATALOG)


def _log(spark):
    t = lambda m: T0 + datetime.timedelta(minutes=m)
    return spark.createDataFrame([
        (1, "p", 1, "https://p/wiki/Ada_Vale", t(1), 200, "OK", PROFILE),
        (2, "p", 1, "https://p/wiki/Rover", t(2), 200, "OK", NO_GENDER),
        (3, "p", 1, "https://p/wiki/Gone", t(3), 404, "Not Found", None),
        (4, "p", 1, "https://p/wiki/Ada_Vale", t(0), 500, None, None),   # older retry
        (1, "p", 1, "https://p/wiki/Ada_Vale", t(1), 200, "OK", PROFILE),  # repeated delivery
        (5, "w", 2, "https://w/list?page=1", t(5), 200, "OK", WIDE),
        (6, "r", 3, "https://r/list?page=1", t(6), 200, "OK", RAGGED),
    ], LOG)


def test_profile_records_and_renumbering(spark):
    roster = spark.createDataFrame(
        [("p", 1, "roster.txt", 0, "Ada Vale"), ("p", 1, "roster.txt", 1, "Gone"), ("p", 1, "roster.txt", 2, "Rover")],
        "site string, run_id long, file_name string, row_pos long, name string")
    log, catalog = _log(spark), _catalog(spark)
    out = extract.profile_records(roster, log, extract.parse_pages(log), catalog)
    got = sorted((r["row_pos"], r["name"], r["gender"], r["member"], r["release_date"]) for r in out.records.collect())
    assert got == [(0, "Ada Vale", "Female", "Northreach", "May 22, 2024"), (1, "Rover", "Any", "Isle", "Unknown")]
    failed = extract.failed_roster_names(roster, log, catalog).collect()
    assert [(r["name"], r["reason"], r["status"]) for r in failed] == [("Gone", "status", 404)]


def test_wide_table_records(spark):
    log, catalog = _log(spark), _catalog(spark)
    out = extract.wide_table_records(log, extract.parse_pages(log), catalog)
    got = sorted((r["row_pos"], r["name"], r["gender"], r["member"], r["release_date"]) for r in out.records.collect())
    assert got == [(0, "Cy", "Male", "Unknown", "March 3, 2021"), (1, "Traveler", "Any", "Vale", "May 1, 2020")]
    assert [r["reason"] for r in out.rejected.collect()] == ["missing_cell"]


def test_ragged_records_with_lookup(spark):
    log, catalog = _log(spark), _catalog(spark)
    # Made-up lookup lines: a malformed one, a repeated key (last wins) and a blank line.
    lines = spark.createDataFrame(
        [("r", 3, "lk.txt", 0, "Tracer - Female"), ("r", 3, "lk.txt", 1, "Kit - Male"),
         ("r", 3, "lk.txt", 2, "Kit-Female"), ("r", 3, "lk.txt", 3, "Jo-Ann - Female"), ("r", 3, "lk.txt", 4, "")],
        "site string, run_id long, file_name string, line_no long, line string")
    lookup = rosters.read_lookup(lines)
    assert sorted((r["key"], r["value"]) for r in lookup.values.collect()) == [("Kit", "Female"), ("Tracer", "Female")]
    assert lookup.malformed.count() == 2
    out = extract.ragged_table_records(log, extract.parse_pages(log), catalog, lookup.values)
    got = sorted((r["row_pos"], r["name"], r["gender"], r["member"], r["release_date"]) for r in out.records.collect())
    assert got == [(0, "Tracer", "Female", "England", "24 May 2016"), (1, "Kit", "Female", "Brazil", "Brazil"),
                   (2, "Zed", "Male", "Peru", "TBA")]
    assert [r["reason"] for r in out.rejected.collect()] == ["missing_cell"]


def test_predict_gender_matches_brute_force(spark):
    # Made-up training names and probes.
    train = [("s", "Alina", "Female"), ("s", "Marina", "Female"), ("s", "Boris", "Male"),
             ("s", "Doris", "Female"), ("s", "Iris", "Female"), ("s", "Otis", "Male"), ("s", "Tom", "Male")]
    probes = [("s", 1, "Karina"), ("s", 2, "Felis"), ("s", 3, "Xq"), ("s", 4, "Ana")]
    model, prior = predict.train_gender_model(spark.createDataFrame(train, "site string, name string, gender string"))
    got = {r["k"]: r["predicted_gender"] for r in predict.predict_gender(
        spark.createDataFrame(probes, "site string, k long, name string"), model, prior, ["k"]).collect()}

    def brute(name):
        for k in (3, 2, 1):
            votes = {}
            for _, n, g in train:
                if len(n) >= k and len(name) >= k and n.lower()[-k:] == name.lower()[-k:]:
                    votes[g] = votes.get(g, 0) + 1
            if votes:
                return max(votes.items(), key=lambda kv: (kv[1], kv[0]))[0]
        counts = {}
        for _, _, g in train:
            counts[g] = counts.get(g, 0) + 1
        return max(counts.items(), key=lambda kv: (kv[1], kv[0]))[0]

    assert got == {k: brute(n) for _, k, n in probes}


def test_profile_records_and_rejects_cover_every_joined_page(spark, tables_dir):
    odd = os.path.join(os.path.dirname(tables_dir), "odd")
    tables = odd if os.path.isdir(odd) else tables_dir
    log, catalog = read_table(spark, tables, PAGE_FETCHES), site_catalog(spark, tables)
    roster = crawl.read_roster(spark, tables)
    parsed = extract.parse_pages(log, catalog, extract.PROFILE_LAYOUTS)
    found = extract.profile_records(roster, log, parsed, catalog)
    assert found.records.count() + found.rejected.count() == extract.roster_page_join(roster, log, catalog).count()


def test_list_detail_records(spark):
    """List rows take faction and date from their own page; rows whose page is missing or failed keep nulls."""
    def listed(*names):
        cells = "".join(f"<tr><td>{n}</td><td>5</td><td>Tall {g}</td></tr>" for n, g in names)
        return f"<table><tbody><tr><th>h</th></tr>{cells}<tr><td>Trailblazer</td><td>5</td><td>Any</td></tr><tr><td>x</td></tr></tbody></table>"

    def detail(faction, date):
        return "".join(f'<div data-source="{k}"><div> {v} </div></div>' for k, v in (("faction", faction), ("release_date", date)) if v)

    catalog = spark.createDataFrame([("l", "list_detail", "https://l/wiki/", "https://l/list", "faction", "%B %d, %Y", "d", "sl")], CATALOG)
    pages = [("list?page=1", 200, listed(("Ada and Bo", "Female"), ("Cy", "Male"), ("Di", "Male"), ("Ed", "Male"), ("Cy", "Male"))),
             ("wiki/Ada_%26_Bo", 200, detail("Guild (old)", "May 1, 2020")), ("wiki/Cy", 404, None), ("wiki/Ed", 200, detail("", "May 2, 2020"))]
    log = spark.createDataFrame([(k, "l", 1, f"https://l/{url}", T0, status, None, html) for k, (url, status, html) in enumerate(pages)], LOG)
    found = extract.list_detail_records(log, extract.parse_pages(log), catalog)
    assert sorted((r["row_pos"], r["name"], r["gender"], r["member"], r["release_date"]) for r in found.records.collect()) == [
        (0, "Ada and Bo", "Female", "Guild (old)", "May 1, 2020"), (1, "Cy", "Male", None, None), (2, "Di", "Male", None, None),
        (4, "Cy", "Male", None, None), (5, "Trailblazer", "Any", None, None)]
    assert sorted((r["name"], r["reason"]) for r in found.rejected.collect()) == [("Ed", "missing_faction"), ("x", "missing_cell")]


def test_ragged_row_widths_and_field_coverage(spark, tmp_path):
    log = _log(spark)
    log.write.parquet(f"{tmp_path}/page_fetches.parquet")
    _catalog(spark).write.parquet(f"{tmp_path}/site_catalog.parquet")
    widths = crawl.ragged_row_widths(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, widths)) == [("r", 2, 1), ("r", 6, 1), ("r", 7, 1), ("r", 8, 1)]
    coverage = {r["field_key"]: tuple(r)[2:] for r in crawl.page_field_coverage(spark, str(tmp_path)).collect()}
    assert coverage == {"h1": (2, 2, 0), "title_span": (2, 0, 0), "gender": (2, 1, 0), "nation": (2, 1, 0), "birthplace": (2, 1, 0),
                        "faction": (2, 0, 0), "releaseDate": (2, 2, 0)}


def test_strict_routing_stops_a_blocked_crawl(spark):
    fetched = spark.createDataFrame([(k, "p", 1, f"u{k}", T0, status, None, None) for k, status in enumerate((200, 404, 403))], LOG)
    assert sorted(r["route"] for r in fetches.route_fetches(fetched).collect()) == ["blocked", "ok", "skipped"]
    assert fetches.route_fetches(fetched.where("status != 403"), strict=True).count() == 2
    with pytest.raises(PySparkException, match="blocked with status 403"):
        fetches.route_fetches(fetched, strict=True).collect()
