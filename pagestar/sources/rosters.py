"""Line-oriented inputs: roster files (one name per line) and name-gender lookups."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagestar.functions.text import page_url, quote_literal, strip
from pagestar.sources.tables import with_site_info


def read_roster(lines: DataFrame) -> DataFrame:
    """Roster lines as ordered names: one trailing carriage return removed, nothing else.

    Blank names, repeats, spaces, case and accents are kept.
    """
    line = F.col("line")
    name = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    return lines.select("site", "run_id", "file_name", F.col("line_no").alias("row_pos"),
                        name.alias("name"))


class Lookup(NamedTuple):
    values: DataFrame       # (site, run_id, key, value), one row per run and key
    malformed: DataFrame    # lines that do not split into exactly two parts


def read_lookup(lines: DataFrame, sep: str = "-") -> Lookup:
    """Name -> value lookup per run; the valid line with the largest (file_name, line_no) wins.

    A line is valid when splitting at every separator gives exactly two
    parts; key and value are those parts stripped of Unicode white space.
    """
    parts = F.split(F.col("line"), quote_literal(sep), -1)
    split = lines.withColumn("_parts", parts)
    valid = split.where(F.size("_parts") == 2)
    values = (valid.select("site", "run_id", "file_name", "line_no",
                           strip(F.get("_parts", 0)).alias("key"),
                           strip(F.get("_parts", 1)).alias("value"))
              .groupBy("site", "run_id", "key")
              .agg(F.max_by("value", F.struct("file_name", "line_no")).alias("value")))
    malformed = (split.where(F.size("_parts") != 2)
                 .select("site", "run_id", "file_name", "line_no", "line",
                         F.lit("not_two_parts").alias("reason")))
    return Lookup(values, malformed)


def build_page_urls(roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """Page URL of every roster name; list-detail sites also turn 'and' into '%26'."""
    rows = with_site_info(roster, catalog, "base_url", "layout")
    return rows.select("file_name", "row_pos", "site",
                       page_url(F.col("base_url"), F.col("name"),
                                F.col("layout") == "list_detail").alias("url"))
