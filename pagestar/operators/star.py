"""Building a star schema from cleaned records.

A site's star is two dimensions, gender and region or faction, numbered 1..n
in code-point order of their labels, and a character fact table whose id is
the record's position among the site's staged records.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagestar.functions.dates import parse_date
from pagestar.operators.sequence import dense_sequence

FACT_COLUMNS = ("site", "character_id", "name", "gender_id", "region_id", "faction_id",
                "release_date")
DIM_COLUMNS = ("site", "dim", "member_id", "member")
ACCEPTED_COLUMNS = ("site", "character_id", "name", "gender", "member", "release_date")

# Order in which rejection reasons are tested; the first failing one is reported.
REJECT_REASONS = ("null_name", "null_gender", "null_member", "null_date", "bad_date")


def assign_character_ids(records: DataFrame, order_cols: Sequence[str] = ("file_name", "row_pos"),
                         out_col: str = "character_id") -> DataFrame:
    """Fact id = 1-based rank of the record's position among its site's records.

    Positions are unique per site; ids are dense before any row is dropped and
    do not depend on partitioning.
    """
    return dense_sequence(records, ["site"], list(order_cols), out_col)


def parse_release_dates(records: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Add parsed_date: release_date parsed with the site's date_format column."""
    return records.withColumn(
        "parsed_date", parse_date(F.col("release_date"), F.col("date_format"), formats))


def reject_reason() -> F.Column:
    """First failing acceptance test of a dated record, NULL when accepted."""
    return (F.when(F.col("name").isNull(), "null_name")
            .when(F.col("gender").isNull(), "null_gender")
            .when(F.col("member").isNull(), "null_member")
            .when(F.col("release_date").isNull(), "null_date")
            .when(F.col("parsed_date").isNull(), "bad_date"))


class Screened(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def split_screened(with_reason: DataFrame) -> Screened:
    """Split records by their reason: accepted rows have none."""
    return Screened(with_reason.where(F.col("reason").isNull()).drop("reason"),
                    with_reason.where(F.col("reason").isNotNull()))


def accepted_view(accepted: DataFrame) -> DataFrame:
    """Accepted records with the contract columns: parsed date as release_date."""
    return accepted.select("site", "character_id", "name", "gender", "member",
                           F.col("parsed_date").alias("release_date"))


def distinct_dimension_members(accepted: DataFrame) -> DataFrame:
    """(site, dim, member) for every distinct gender and second-dimension label."""
    genders = accepted.select("site", F.lit("gender").alias("dim"), F.col("gender").alias("member"))
    seconds = accepted.select("site", F.col("second_dim").alias("dim"), "member")
    return genders.unionByName(seconds).distinct()


def build_dimensions(members: DataFrame) -> DataFrame:
    """Number each (site, dim)'s members 1..n in code-point order of the label.

    Dimensions hold distinct labels (a few per site), so one window per
    (site, dim) is small.
    """
    w = Window.partitionBy("site", "dim").orderBy("member")
    return members.select("site", "dim", F.row_number().over(w).cast("int").alias("member_id"),
                          "member")


def substitute_keys(accepted: DataFrame, dims: DataFrame) -> DataFrame:
    """Add gender_id and second_id: the dimension ids of the record's labels."""
    gender_dim = dims.where(F.col("dim") == "gender").select(
        "site", F.col("member").alias("gender"), F.col("member_id").alias("gender_id"))
    second_dim = dims.where(F.col("dim") != "gender").select(
        "site", F.col("dim").alias("second_dim"), "member", F.col("member_id").alias("second_id"))
    return (accepted.join(gender_dim, ["site", "gender"], "left")
            .join(second_dim, ["site", "second_dim", "member"], "left"))


def build_facts(keyed: DataFrame) -> DataFrame:
    """Fact rows: region_id on region sites, faction_id on faction sites."""
    second = F.col("second_id")
    return keyed.select(
        "site", "character_id", "name", "gender_id",
        F.when(F.col("second_dim") == "region", second).cast("int").alias("region_id"),
        F.when(F.col("second_dim") == "faction", second).cast("int").alias("faction_id"),
        F.col("parsed_date").alias("release_date"))


class Star(NamedTuple):
    facts: DataFrame
    dims: DataFrame


def build_star(accepted: DataFrame, dims: DataFrame | None = None) -> Star:
    """Dimensions and facts of every site from accepted records (one star per site).

    dims: the dimensions of these records, if they are already built.
    """
    dims = build_dimensions(distinct_dimension_members(accepted)) if dims is None else dims
    return Star(build_facts(substitute_keys(accepted, dims)), dims)
