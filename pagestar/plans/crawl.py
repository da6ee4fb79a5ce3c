"""Jobs over the crawl log, rosters and lookups: fetch health, parsing and extraction.

Each job takes (spark, tables_dir) and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestar.functions.text import WHITESPACE
from pagestar.operators import extract, predict
from pagestar.sources import fetches, rosters
from pagestar.sources.tables import (LOOKUP_LINES, PAGE_FETCHES, ROSTER_LINES, materialize, new_run_folder,
                                     read_table, shared_folder, site_catalog)


def quarantine(spark: SparkSession, rejected: DataFrame, kind: str) -> None:
    """Write rejected rows to the quarantine of their kind in the shared folder, each run to a part of its own.

    Reading the kind's folder gives all runs, told apart by the column run: its start time in UTC and a random part.
    """
    run = f"{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    rejected.write.mode("errorifexists").parquet(f"{shared_folder(spark)}/pagestar/quarantine/{kind}/run={run}")


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAGE_FETCHES)


def dedupe_fetch_log(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the crawl log with one row per fetch_id as a table and read it back."""
    path = out_path or new_run_folder(spark, "fetch_log")
    log = _log(spark, tables_dir)
    # Written first, so that Spark knows their size and can send them to the scans of the log.
    repeated = materialize(spark, fetches.repeated_fetches(log), new_run_folder(spark, "repeated_fetches"))
    fetches.dedupe_bodies(log, repeated).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("fetch_id", "site", "run_id", "url", "fetched_at",
                                           "status", "reason", "html")


def latest_fetch_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deciding fetch of every URL in every crawl run."""
    return fetches.latest_fetch_per_url(_log(spark, tables_dir))


def route_fetches_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch routed to ok, blocked or skipped by its status."""
    return fetches.route_fetches(_log(spark, tables_dir))


def blocked_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl runs that hit a 403 or 429."""
    return fetches.blocked_runs(_log(spark, tables_dir))


def fetch_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl health per site, run and status."""
    return fetches.fetch_status_summary(_log(spark, tables_dir))


def approx_distinct_urls_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct URLs per site."""
    return fetches.distinct_urls(_log(spark, tables_dir))


def read_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster files as ordered names."""
    return rosters.read_roster(read_table(spark, tables_dir, ROSTER_LINES))


def read_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gender per name and run from the lookup files; malformed lines go to the quarantine."""
    lookup = rosters.read_lookup(read_table(spark, tables_dir, LOOKUP_LINES))
    quarantine(spark, lookup.malformed, "lookup_lines")
    return lookup.values


def build_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page URL of every roster name."""
    return rosters.build_page_urls(read_roster(spark, tables_dir), site_catalog(spark, tables_dir))


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.parse_pages(_log(spark, tables_dir))


def page_title_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped h1 and title-span text of every fetched page."""
    return extract.page_titles(_parsed(spark, tables_dir))


def infobox_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every infobox field of every fetched page."""
    return extract.infobox_fields(_parsed(spark, tables_dir))


def html_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table-body row of every list page, as raw cell texts."""
    catalog = site_catalog(spark, tables_dir)
    parsed = extract.parse_pages(_log(spark, tables_dir), catalog, list_pages=True)
    rows = extract.table_rows(parsed, catalog)
    return rows.select("fetch_id", "site", "url", "tbody_index", "row_pos", "cells")


def roster_page_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster names paired with their usable profile page, renumbered without gaps."""
    joined = extract.roster_page_join(read_roster(spark, tables_dir), _log(spark, tables_dir),
                                      site_catalog(spark, tables_dir))
    return joined.select("site", "run_id", "file_name", "line_no", "row_pos", "url", "fetch_id")


def failed_roster_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster names whose page could not be used, with the reason."""
    return extract.failed_roster_names(read_roster(spark, tables_dir), _log(spark, tables_dir),
                                       site_catalog(spark, tables_dir))


def _parsed_once(spark: SparkSession, log: DataFrame, catalog: DataFrame, layout: str,
                 list_pages: bool | None = None) -> DataFrame:
    """Parsed pages of one layout, written so that records and rejects share one parse."""
    parsed = extract.parse_pages(log, catalog, [layout], list_pages=list_pages)
    return materialize(spark, parsed, new_run_folder(spark, f"pages-{layout}"))


def _records(spark: SparkSession, found: extract.Extraction, layout: str, member: str) -> DataFrame:
    """The records, with the second dimension under its own name; rejects go to the quarantine."""
    quarantine(spark, found.rejected, layout)
    return found.records.withColumnRenamed("member", member)


def _profile(spark: SparkSession, tables_dir: str, layout: str, member: str) -> DataFrame:
    log = _log(spark, tables_dir)
    catalog = site_catalog(spark, tables_dir).where(F.col("layout") == layout)
    found = extract.profile_records(read_roster(spark, tables_dir), log, _parsed_once(spark, log, catalog, layout), catalog)
    return _records(spark, found, layout, member).select(
        "site", "run_id", "source", "row_pos", "name", "gender", member, "release_date")


def extract_profile_nation_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of nation-style profile pages; pages missing a field go to the quarantine."""
    return _profile(spark, tables_dir, "profile_nation", "region")


def extract_profile_faction_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of faction-style profile pages; pages missing a field go to the quarantine."""
    return _profile(spark, tables_dir, "profile_faction", "faction")


def extract_wide_table_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of wide-table list pages; rejected rows go to the quarantine."""
    log, catalog = _log(spark, tables_dir), site_catalog(spark, tables_dir)
    parsed = _parsed_once(spark, log, catalog, "wide_table", list_pages=True)
    return _records(spark, extract.wide_table_records(log, parsed, catalog), "wide_table", "region")


def extract_list_detail_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of list-detail sites, list rows enriched from detail pages; rejected rows go to the quarantine."""
    log, catalog = _log(spark, tables_dir), site_catalog(spark, tables_dir)
    parsed = _parsed_once(spark, log, catalog, "list_detail")
    return _records(spark, extract.list_detail_records(log, parsed, catalog), "list_detail", "faction")


def extract_ragged_table_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of ragged-list pages with genders from the run's lookup; rejected rows go to the quarantine."""
    log, catalog = _log(spark, tables_dir), site_catalog(spark, tables_dir)
    lookup = rosters.read_lookup(read_table(spark, tables_dir, LOOKUP_LINES)).values
    parsed = _parsed_once(spark, log, catalog, "ragged_table", list_pages=True)
    return _records(spark, extract.ragged_table_records(log, parsed, catalog, lookup), "ragged_table", "region")


def page_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile site and field: pages, pages having it, pages where it is empty."""
    log = _log(spark, tables_dir)
    catalog = site_catalog(spark, tables_dir)
    parsed = extract.parse_pages(log, catalog, extract.PROFILE_LAYOUTS)
    return extract.field_coverage(log, parsed, catalog)


def ragged_row_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per cell count in the character tables of ragged-list sites."""
    log = _log(spark, tables_dir)
    catalog = site_catalog(spark, tables_dir)
    chosen = fetches.latest_fetch_per_url(log).select("fetch_id")
    parsed = extract.parse_pages(log, catalog, ["ragged_table"], list_pages=True)
    rows = extract.table_rows(parsed.join(chosen, "fetch_id", "left_semi"), catalog)
    ragged = catalog.where(F.col("layout") == "ragged_table").select("site")
    return (rows.join(F.broadcast(ragged), "site", "left_semi").where(F.col("tbody_index") == 1)
            .groupBy("site", F.size("cells").alias("width")).agg(F.count(F.lit(1)).alias("rows")))


# DuckDB SQL stating what the jobs above return (compared with them by the tests).
_DEDUPED = "(SELECT DISTINCT ON (fetch_id) * FROM page_fetches)"

LATEST_FETCH_PER_URL_SQL = f"""
SELECT arg_max(site, (fetched_at, fetch_id)) AS site, run_id, url,
       arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id, max(fetched_at) AS fetched_at,
       arg_max(status, (fetched_at, fetch_id)) AS status, count(*) AS attempts
FROM {_DEDUPED} GROUP BY run_id, url
"""

ROUTE_FETCHES_BY_STATUS_SQL = f"""
SELECT fetch_id, site, run_id, url, status,
  CASE WHEN status = 200 THEN 'ok' WHEN status IN (403, 429) THEN 'blocked' ELSE 'skipped' END AS route
FROM {_DEDUPED}
"""

BLOCKED_RUNS_SQL = f"""
SELECT min(site) AS site, run_id,
  min(CASE WHEN status IN (403, 429) THEN fetched_at END) AS first_blocked_at,
  count(*) FILTER (WHERE status IN (403, 429)) AS blocked_fetches, count(*) AS total_fetches
FROM {_DEDUPED} GROUP BY run_id HAVING count(*) FILTER (WHERE status IN (403, 429)) > 0
"""

FETCH_STATUS_SUMMARY_SQL = f"""
SELECT site, run_id, status, count(*) AS fetches, count(DISTINCT url) AS urls,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM {_DEDUPED} GROUP BY site, run_id, status
"""

READ_ROSTER_SQL = """
SELECT site, run_id, file_name, line_no AS row_pos,
  CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS name
FROM roster_lines
"""

BUILD_PAGE_URLS_SQL = f"""
WITH r AS ({READ_ROSTER_SQL})
SELECT file_name, row_pos, r.site,
  CASE WHEN c.layout = 'list_detail'
       THEN c.base_url || replace(replace(name, ' ', '_'), 'and', '%26')
       ELSE c.base_url || replace(name, ' ', '_') END AS url
FROM r JOIN site_catalog c ON r.site = c.site
"""


def predict_missing_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted gender of ragged-list names missing from their run's lookup."""
    log = _log(spark, tables_dir)
    catalog = site_catalog(spark, tables_dir)
    lookup = rosters.read_lookup(read_table(spark, tables_dir, LOOKUP_LINES)).values
    model, prior = predict.train_gender_model(
        lookup.select("site", F.col("key").alias("name"), F.col("value").alias("gender")))
    parsed = extract.parse_pages(log, catalog, ["ragged_table"], list_pages=True)
    rows = extract.chosen_list_rows(log, parsed, catalog, "ragged_table", 1)
    # Used twice, so written once: pages are parsed a single time.
    misses = materialize(spark, predict.lookup_misses(rows, lookup), new_run_folder(spark, "lookup_misses"))
    return predict.predict_gender(misses, model, prior, ["run_id", "source", "row_pos"])

_WS_CHARS = "concat(chr(" + "), chr(".join(str(ord(c)) for c in WHITESPACE) + "))"

READ_LOOKUP_SQL = f"""
SELECT site, run_id, key, arg_max(value, (file_name, line_no)) AS value
FROM (SELECT site, run_id, file_name, line_no,
             trim(string_split(line, '-')[1], {_WS_CHARS}) AS key,
             trim(string_split(line, '-')[2], {_WS_CHARS}) AS value
      FROM lookup_lines WHERE len(string_split(line, '-')) = 2)
GROUP BY site, run_id, key
"""

DEDUPE_FETCH_LOG_SQL = """
SELECT DISTINCT ON (fetch_id) fetch_id, site, run_id, url, fetched_at, status, reason, html FROM page_fetches
"""

# Exact distinct URL counts; the estimate must equal them for sites under 1,000 URLs.
APPROX_DISTINCT_URLS_PER_SITE_SQL = """
SELECT site, CAST(count(DISTINCT url) AS DOUBLE) AS distinct_urls FROM page_fetches GROUP BY site
"""
