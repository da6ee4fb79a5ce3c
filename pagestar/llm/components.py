"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestar.sources.tables import materialize, new_run_folder


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Columns (node, component) for every node of edges (a, b); component is its smallest node.

    Each round hangs the larger neighbours of a node, then its smaller ones, below the smallest, until
    every component is a star. The smallest neighbour comes from an aggregate that is combined before
    its shuffle, so a node with very many links is never gathered in one place. Rounds are written to
    the shared folder, which cuts the lineage. No edges: an empty result.
    """
    star = edges.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
    star = star.where("child != parent").distinct()
    state = None
    while True:
        star = materialize(spark, star, new_run_folder(spark, "components"))
        now = star.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
        if now == state:
            return star.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
                star.select("parent", "parent").distinct())
        state = now
        star = _smaller_below_smallest(_larger_below_smallest(star))


def _larger_below_smallest(star: DataFrame) -> DataFrame:
    links = star.select(F.col("child").alias("x"), F.col("parent").alias("y")).union(star.select("parent", "child"))
    smallest = links.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
    return links.where("y > x").join(smallest, "x").select(F.col("y").alias("child"), F.col("m").alias("parent")).distinct()


def _smaller_below_smallest(star: DataFrame) -> DataFrame:
    smallest = star.groupBy("child").agg(F.min("parent").alias("m"))
    moved = star.join(smallest, "child").where("parent != m").select(F.col("parent").alias("child"), F.col("m").alias("parent"))
    return moved.union(smallest.select("child", "m")).distinct()
