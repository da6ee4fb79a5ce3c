"""Queries over a loaded star: labelled facts, canned counts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def star_join_labels(facts: DataFrame, dims: DataFrame, catalog: DataFrame) -> DataFrame:
    """Facts with their gender and second-dimension labels (inner joins on both ids).

    Dimensions are per site, so both joins match on (site, dim, member_id).
    """
    sites = F.broadcast(catalog.select("site", "second_dim"))
    rows = facts.join(sites, "site", "inner").withColumn(
        "second_id", F.when(F.col("second_dim") == "region", F.col("region_id"))
        .otherwise(F.col("faction_id")))
    genders = dims.where(F.col("dim") == "gender").select(
        "site", F.col("member_id").alias("gender_id"), F.col("member").alias("gender"))
    seconds = dims.where(F.col("dim") != "gender").select(
        "site", F.col("dim").alias("second_dim"), F.col("member_id").alias("second_id"), "member")
    return (rows.join(genders, ["site", "gender_id"], "inner")
            .join(seconds, ["site", "second_dim", "second_id"], "inner"))


def labelled(joined: DataFrame) -> DataFrame:
    return joined.select("site", "character_id", "name", "gender", "member", "release_date")


def count_by_gender(joined: DataFrame) -> DataFrame:
    """Facts per site and gender member; grouping by id keeps equal labels apart."""
    return (joined.groupBy("site", "gender_id", "gender")
            .agg(F.count(F.lit(1)).alias("gender_count")))


def count_by_second_dim_ranked(joined: DataFrame) -> DataFrame:
    """Facts per site and second-dimension member with a competition rank by count."""
    counts = (joined.groupBy("site", F.col("second_dim").alias("dim"),
                             F.col("second_id").alias("member_id"), "member")
              .agg(F.count(F.lit(1)).alias("member_count")))
    w = Window.partitionBy("site").orderBy(F.desc("member_count"))
    return counts.withColumn("count_rank", F.rank().over(w).cast("int"))


def count_characters(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Number of facts per catalog site, 0 for sites without facts."""
    counts = facts.groupBy("site").agg(F.count(F.lit(1)).alias("character_number"))
    return (catalog.select("site").join(counts, "site", "left")
            .select("site", F.coalesce("character_number", F.lit(0)).cast("long")
                    .alias("character_number")))


def releases_per_year(facts: DataFrame) -> DataFrame:
    """Releases per site and year, with the site's running total."""
    yearly = (facts.groupBy("site", F.year("release_date").alias("release_year"))
              .agg(F.count(F.lit(1)).alias("releases")))
    w = Window.partitionBy("site").orderBy("release_year").rowsBetween(Window.unboundedPreceding, 0)
    return yearly.withColumn("cumulative", F.sum("releases").over(w).cast("long"))


def gender_by_second_dim(joined: DataFrame) -> DataFrame:
    """Facts per site, gender and second member, with their share of the site."""
    cells = (joined.groupBy("site", "gender_id", "gender", F.col("second_id").alias("member_id"),
                            "member")
             .agg(F.count(F.lit(1)).alias("characters")))
    # A site has few cells, so its total is a window over them, not a second pass over the facts.
    total = F.sum("characters").over(Window.partitionBy("site"))
    return cells.withColumn("share", (F.col("characters") / total).cast("double"))


def top_members(ranked: DataFrame, k: int = 3) -> DataFrame:
    """The k second-dimension members with the most facts per site."""
    w = Window.partitionBy("site").orderBy(F.desc("member_count"), F.asc_nulls_last("member"),
                                           F.asc("member_id"))
    return (ranked.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k)
            .select("site", "position", "member_id", "member", "member_count"))


def release_date_quartiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate first quartile, median and third quartile release date per site.

    Dates are turned into day numbers for percentile_approx, whose sketch
    is merged map-side; accuracy 10000 keeps the rank error near n / 10000.
    """
    days = facts.select("site", F.unix_date("release_date").alias("d"))
    q = (days.groupBy("site")
         .agg(F.percentile_approx("d", [0.25, 0.5, 0.75], accuracy).alias("q")))
    return q.select("site", F.date_from_unix_date(F.col("q")[0]).alias("q1"),
                    F.date_from_unix_date(F.col("q")[1]).alias("median"),
                    F.date_from_unix_date(F.col("q")[2]).alias("q3"))


def new_characters(accepted: DataFrame, facts: DataFrame) -> DataFrame:
    """Accepted records whose (site, name) no loaded fact has."""
    return accepted.join(facts.select("site", "name").distinct(), ["site", "name"], "left_anti")


def changed_characters(accepted: DataFrame, joined: DataFrame) -> DataFrame:
    """(site, name) pairs unique on both sides whose labels or date differ."""
    def once(df: DataFrame, prefix: str) -> DataFrame:
        grouped = df.groupBy("site", "name").agg(
            F.count(F.lit(1)).alias("_n"),
            F.first("gender").alias(prefix + "gender"), F.first("member").alias(prefix + "member"),
            F.first("release_date").alias(prefix + "release_date"))
        return grouped.where(F.col("_n") == 1).drop("_n")
    both = once(joined, "old_").join(once(accepted, "new_"), ["site", "name"], "inner")
    differs = ~(F.col("old_gender").eqNullSafe(F.col("new_gender"))
                & F.col("old_member").eqNullSafe(F.col("new_member"))
                & F.col("old_release_date").eqNullSafe(F.col("new_release_date")))
    return both.where(differs).select("site", "name", "old_gender", "new_gender", "old_member",
                                      "new_member", "old_release_date", "new_release_date")


def longest_release_gaps(facts: DataFrame) -> DataFrame:
    """Per site, the longest stretch without a release: the two dates and the days between.

    Releases are first reduced to distinct dates per site (a few thousand at
    most), so the ordered window never holds a site's facts.  Ties go to the
    earliest gap.  Sites with fewer than two release dates do not appear.
    """
    dates = facts.select("site", "release_date").where(F.col("release_date").isNotNull()).distinct()
    w = Window.partitionBy("site").orderBy("release_date")
    gaps = (dates.withColumn("previous_release", F.lag("release_date").over(w))
            .where(F.col("previous_release").isNotNull())
            .withColumn("gap_days", F.datediff("release_date", "previous_release")))
    best = gaps.groupBy("site").agg(
        F.max(F.struct(F.col("gap_days"), F.negative(F.unix_date("previous_release")).alias("_k"),
                       F.col("previous_release"), F.col("release_date"))).alias("g"))
    return best.select("site", F.col("g.previous_release").alias("gap_start"),
                       F.col("g.release_date").alias("gap_end"), F.col("g.gap_days").alias("gap_days"))
