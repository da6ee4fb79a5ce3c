"""Record extraction from fetched pages, as Spark jobs over the crawl log.

Pages are parsed once (functions.html) in the task that reads them, before
any shuffle, so only the compact parsed parts move between stages, never the
raw HTML.  Everything after the parse is built-in Spark: explode of table
rows, array indexing of cells, text cleaning, and joins with rosters,
lookups and the chosen fetch of each URL.

Each layout's extractor returns an Extraction: the records and the rows it
rejects with a reason (the quarantine).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagestar.functions import html as html_parser
from pagestar.functions.text import (default_if_empty, halve_doubled, nth_token, page_url,
                                     remove_newlines, strip)
from pagestar.operators.sequence import dense_sequence
from pagestar.sources import fetches
from pagestar.sources.tables import with_site_info

cloudpickle.register_pickle_by_value(html_parser)

PROFILE_LAYOUTS = ("profile_nation", "profile_faction")

RECORD_COLUMNS = ("site", "run_id", "source", "row_pos", "name", "gender", "member",
                  "release_date")


class Extraction(NamedTuple):
    records: DataFrame
    rejected: DataFrame


def _split(df: DataFrame, reason: Column, cols) -> Extraction:
    tagged = df.withColumn("reason", reason)
    return Extraction(tagged.where(F.col("reason").isNull()).select(*cols),
                      tagged.where(F.col("reason").isNotNull()).select(*cols, "reason"))


def parse_pages(log: DataFrame, catalog: DataFrame | None = None, layouts=None,
                list_pages: bool | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed parts of every distinct 200 fetch with a body, with the log columns named in keep.

    The parse runs map-side over the log; duplicates of a fetch are removed
    afterwards, on the small parsed rows.  Filters cannot pass through the
    Python stage, so the pages to parse are chosen before it: with layouts,
    only pages of those sites; with list_pages True (False), only pages under
    (not under) the site's list_url.  Both are map-side joins with the
    broadcast catalog.
    """
    columns = ("fetch_id", "site", "run_id", "url", *keep, "html")
    bodies = log.where((F.col("status") == fetches.OK_STATUS) & F.col("html").isNotNull()).select(*columns)
    if catalog is not None and (layouts is not None or list_pages is not None):
        sites = catalog.select("site", "layout", "list_url")
        if layouts is not None:
            sites = sites.where(F.col("layout").isin(*layouts))
        bodies = bodies.join(F.broadcast(sites.select("site", "list_url")), "site", "inner")
        if list_pages is not None:
            under = F.col("list_url").isNotNull() & F.col("url").startswith(F.col("list_url"))
            bodies = bodies.where(under if list_pages else ~F.coalesce(under, F.lit(False)))
        bodies = bodies.select(*columns)
    passed = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in bodies.schema.fields if f.name != "html")
    schema = f"{passed}, {html_parser.PARSED_DDL}"
    return bodies.mapInArrow(html_parser.parse_batches, schema).dropDuplicates(["fetch_id"])


def field(key: str) -> Column:
    """The parsed infobox entry for a key (NULL when the page has no such field)."""
    return F.get(F.filter(F.col("fields"), lambda f: f["field_key"] == key), 0)


def page_titles(parsed: DataFrame) -> DataFrame:
    return parsed.select("fetch_id", "site", "url", strip("h1_text").alias("h1_text"),
                         strip("title_text").alias("title_text"))


def infobox_fields(parsed: DataFrame) -> DataFrame:
    entries = parsed.select("fetch_id", "site", F.explode("fields").alias("f"))
    return entries.select("fetch_id", "site", F.col("f.field_key").alias("field_key"),
                          strip("f.value_text").alias("value_text"),
                          F.col("f.first_line").alias("first_line"))


def table_rows(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows of every tbody of every list page (url under the site's list_url)."""
    pages = with_site_info(parsed, catalog, "list_url").where(
        F.col("list_url").isNotNull() & F.col("url").startswith(F.col("list_url")))
    bodies = pages.select("fetch_id", "site", "run_id", "url",
                          F.posexplode("tables").alias("tbody_index", "rows"))
    return bodies.select("fetch_id", "site", "run_id", "url", F.col("tbody_index").cast("int"),
                         F.posexplode("rows").alias("row_pos", "cells")).withColumn(
        "row_pos", F.col("row_pos").cast("long"))


def cell(i: int) -> Column:
    """Cell i of the row (negative counts from the end); NULL when missing."""
    cells = F.col("cells")
    return F.get(cells, F.lit(i)) if i >= 0 else F.get(cells, F.size(cells) + i)


def chosen_list_rows(log: DataFrame, parsed: DataFrame, catalog: DataFrame, layout: str,
                      tbody: int) -> DataFrame:
    usable = fetches.usable_fetches(log).where(F.col("route") == "ok").select("fetch_id")
    rows = table_rows(parsed.join(usable, "fetch_id", "left_semi"), catalog)
    layouts = catalog.where(F.col("layout") == layout).select("site")
    return (rows.join(F.broadcast(layouts), "site", "left_semi")
            .where(F.col("tbody_index") == tbody)
            .withColumnRenamed("url", "source"))


def wide_table_records(log: DataFrame, parsed: DataFrame, catalog: DataFrame) -> Extraction:
    """Records from the first table of wide-table list pages."""
    rows = chosen_list_rows(log, parsed, catalog, "wide_table", 0)
    name = strip(cell(1))
    token = nth_token(strip(cell(-3)), 1)
    region = strip(cell(-4))
    out = rows.select(
        "site", "run_id", "source", "row_pos",
        name.alias("name"),
        F.when(name == "Traveler", F.lit("Any")).otherwise(token).alias("gender"),
        F.when(region == "None", F.lit("Unknown")).otherwise(region).alias("member"),
        F.when(cell(-2) == "", F.lit("Unknown")).otherwise(strip(cell(-2))).alias("release_date"),
        F.when(F.size("cells") < 4, F.lit("missing_cell"))
         .when((name != "Traveler") & token.isNull(), F.lit("missing_gender_token")).alias("reason"))
    return _split(out, F.col("reason"), RECORD_COLUMNS)


def list_detail_records(log: DataFrame, parsed: DataFrame, catalog: DataFrame) -> Extraction:
    """Names and genders from list pages, faction and date from each name's detail page."""
    rows = chosen_list_rows(log, parsed, catalog, "list_detail", 0)
    rows = with_site_info(rows, catalog, "base_url")
    name = strip(cell(0))
    token = nth_token(strip(cell(2)), 1)
    listed = rows.select(
        "site", "run_id", "source", "row_pos", name.alias("name"),
        F.when(name == "Trailblazer", F.lit("Any")).otherwise(token).alias("gender"),
        page_url(F.col("base_url"), name, True).alias("detail_url"),
        F.when(F.size("cells") < 3, F.lit("missing_cell"))
         .when((name != "Trailblazer") & token.isNull(), F.lit("missing_gender_token"))
         .alias("list_reason"))
    chosen = fetches.latest_fetch_per_url(log).select(
        "run_id", F.col("url").alias("detail_url"), F.col("fetch_id").alias("detail_fetch_id"),
        F.col("status").alias("detail_status"))
    details = parsed.select(F.lit(True).alias("has_detail"), F.col("fetch_id").alias("detail_key"),
                            field("faction").alias("faction_field"),
                            field("release_date").alias("date_field"))
    # Rows without a detail page find nothing; keys of their own keep them from meeting in one task.
    has_detail = F.col("detail_fetch_id").isNotNull()
    joined = (listed.join(chosen, ["run_id", "detail_url"], "left")
              .withColumn("has_detail", has_detail)
              .withColumn("detail_key", F.coalesce("detail_fetch_id", F.xxhash64("run_id", "source", "row_pos")))
              .join(details, ["has_detail", "detail_key"], "left"))
    ok = F.col("detail_status") == fetches.OK_STATUS
    faction_text = F.col("faction_field.value_text")
    date_text = F.col("date_field.value_text")
    out = joined.select(
        "site", "run_id", "source", "row_pos", "name", "gender",
        F.when(ok, strip(faction_text)).alias("member"),
        F.when(ok, strip(date_text)).alias("release_date"),
        F.coalesce(F.col("list_reason"),
                   F.when(ok & faction_text.isNull(), F.lit("missing_faction"))
                   .when(ok & date_text.isNull(), F.lit("missing_release_date"))).alias("reason"))
    return _split(out, F.col("reason"), RECORD_COLUMNS)


def ragged_row_region(n: Column) -> Column:
    """Index of the region cell by row width: 5 or 6 cells -> -1, 7 -> -2, else -3."""
    return F.when(n.isin(5, 6), F.lit(-1)).when(n == 7, F.lit(-2)).otherwise(F.lit(-3))


def ragged_table_records(log: DataFrame, parsed: DataFrame, catalog: DataFrame,
                         lookup: DataFrame) -> Extraction:
    """Records from the second table of ragged-list pages, gender from the run's lookup."""
    rows = chosen_list_rows(log, parsed, catalog, "ragged_table", 1)
    n = F.size("cells")
    raw = cell(2)
    region_cell = F.get(F.col("cells"), n + ragged_row_region(n))
    probe = rows.select("site", "run_id", "source", "row_pos", "cells",
                        remove_newlines(raw).alias("key"))
    genders = lookup.select("run_id", "key", F.col("value").alias("_looked_up"))
    joined = probe.join(genders, ["run_id", "key"], "left")
    out = joined.select(
        "site", "run_id", "source", "row_pos",
        remove_newlines(strip(raw)).alias("name"),
        F.when(raw.contains("Aqua"), F.lit("Male"))
         .otherwise(F.coalesce(strip("_looked_up"), F.lit("Male"))).alias("gender"),
        remove_newlines(strip(region_cell)).alias("member"),
        F.when(cell(-1) == "", F.lit("Unknown")).otherwise(strip(cell(-1))).alias("release_date"),
        F.when(n < 3, F.lit("missing_cell")).alias("reason"))
    return _split(out, F.col("reason"), RECORD_COLUMNS)


def roster_page_join(roster: DataFrame, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roster names of profile sites paired with a usable chosen fetch of their page.

    Survivors are renumbered 0.. per file in line order.
    """
    profile = with_site_info(roster, catalog, "base_url", "layout").where(
        F.col("layout").isin(*PROFILE_LAYOUTS))
    rows = profile.select("site", "run_id", "file_name", F.col("row_pos").alias("line_no"), "name",
                          page_url(F.col("base_url"), F.col("name")).alias("url"))
    usable = fetches.usable_fetches(log).where(F.col("route") == "ok").select(
        "run_id", "url", "fetch_id")
    kept = rows.join(usable, ["run_id", "url"], "inner")
    return dense_sequence(kept, ["site", "file_name"], ["line_no"], "row_pos", start=0)


def failed_roster_names(roster: DataFrame, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roster lines of profile sites that roster_page_join drops, with the reason."""
    profile = with_site_info(roster, catalog, "base_url", "layout").where(
        F.col("layout").isin(*PROFILE_LAYOUTS))
    rows = profile.select("site", "run_id", "file_name", F.col("row_pos").alias("line_no"), "name",
                          page_url(F.col("base_url"), F.col("name")).alias("url"))
    blocked = fetches.blocked_runs(log).select("run_id", F.lit(True).alias("_blocked"))
    chosen = fetches.latest_fetch_per_url(log).select("run_id", "url", "status")
    joined = rows.join(blocked, "run_id", "left").join(chosen, ["run_id", "url"], "left")
    reason = (F.when(F.col("_blocked"), F.lit("blocked"))
              .when(F.col("status").isNull(), F.lit("not_fetched"))
              .when(F.col("status") != fetches.OK_STATUS, F.lit("status")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("site", "run_id", "file_name", "line_no", "name", "reason",
                    F.when(F.col("reason") == "status", F.col("status")).alias("status")))


def profile_records(roster: DataFrame, log: DataFrame, parsed: DataFrame,
                    catalog: DataFrame) -> Extraction:
    """Records of profile pages, nation-style and faction-style sites together.

    member holds the region on nation sites and the faction on faction sites.
    """
    # Pages without a body were not parsed; they stay in and are rejected for the fields they lack.
    joined = (roster_page_join(roster, log, catalog)
              .join(parsed.select("fetch_id", "h1_text", "title_text", "fields"), "fetch_id", "left"))
    joined = with_site_info(joined, catalog, "layout")
    nation_site = F.col("layout") == "profile_nation"
    gender, nation, birthplace = field("gender"), field("nation"), field("birthplace")
    faction, released = field("faction"), field("releaseDate")
    gender_text = strip(gender["value_text"])
    rover = nation_site & gender.isNull() & (F.col("name") == "Rover")
    region = F.when(nation.isNotNull(), default_if_empty(strip(nation["value_text"]), "Unknown")) \
        .otherwise(default_if_empty(strip(birthplace["value_text"]), "Unknown"))
    faction_text = strip(faction["value_text"])
    faction_value = F.when(faction_text == "", F.lit("Unknown")).otherwise(halve_doubled(faction_text))
    name = F.when(nation_site, strip("h1_text")).otherwise(strip("title_text"))
    reason = (F.when(name.isNull(), F.lit("missing_name"))
              .when(gender.isNull() & ~rover, F.lit("missing_gender"))
              .when(gender.isNotNull() & gender_text.isNull(), F.lit("missing_gender"))
              .when(nation_site & nation.isNull() & birthplace.isNull(), F.lit("missing_region"))
              .when(nation_site & region.isNull(), F.lit("missing_region"))
              .when(~nation_site & faction_text.isNull(), F.lit("missing_faction"))
              .when(released.isNull() | released["first_line"].isNull(),
                    F.lit("missing_release_date")))
    out = joined.select(
        "site", "run_id", F.col("file_name").alias("source"), "row_pos", name.alias("name"),
        F.when(rover, F.lit("Any")).otherwise(default_if_empty(gender_text, "Any")).alias("gender"),
        F.when(nation_site, region).otherwise(faction_value).alias("member"),
        default_if_empty(released["first_line"], "Unknown").alias("release_date"),
        "layout", reason.alias("reason"))
    return _split(out, F.col("reason"), (*RECORD_COLUMNS, "layout"))


def field_coverage(log: DataFrame, parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per profile site and needed field: chosen pages, pages having it, pages where it is empty."""
    chosen = fetches.latest_fetch_per_url(log).where(F.col("status") == fetches.OK_STATUS)
    pages = parsed.join(chosen.select("fetch_id"), "fetch_id", "left_semi")
    profile = catalog.where(F.col("layout").isin(*PROFILE_LAYOUTS)).select("site")
    pages = pages.join(F.broadcast(profile), "site", "left_semi")
    checks = [("h1", F.col("h1_text")), ("title_span", F.col("title_text"))]
    entries = [F.struct(F.lit(k).alias("field_key"), v.isNotNull().alias("present"),
                        (v.isNotNull() & (F.coalesce(strip(v), F.lit("")) == "")).alias("empty"))
               for k, v in checks]
    for key in ("gender", "nation", "birthplace", "faction", "releaseDate"):
        f = field(key)
        entries.append(F.struct(F.lit(key).alias("field_key"), f.isNotNull().alias("present"),
                                (f.isNotNull() & (F.coalesce(strip(f["value_text"]), F.lit("")) == ""))
                                .alias("empty")))
    stacked = pages.select("site", F.explode(F.array(*entries)).alias("e"))
    return (stacked.groupBy("site", F.col("e.field_key").alias("field_key"))
            .agg(F.count(F.lit(1)).alias("pages"), F.count_if("e.present").alias("present"),
                 F.count_if("e.empty").alias("empty")))
