"""The crawl log: one row per HTTP fetch, delivered at least once.

Rows sharing a fetch_id are copies of one fetch.  The raw `html` column is
by far the largest; every operator here that does not need it drops it
before the first shuffle so that only small columns move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK_STATUS = 200
BLOCKING_STATUSES = (403, 429)

FETCH_COLUMNS = ("fetch_id", "site", "run_id", "url", "fetched_at", "status")


def dedupe_fetches(log: DataFrame) -> DataFrame:
    """One row per fetch_id, without the reason and html columns."""
    return log.select(*FETCH_COLUMNS).dropDuplicates(["fetch_id"])


def repeated_fetches(log: DataFrame) -> DataFrame:
    """The fetch_ids that the log has more than once, as repeated_id."""
    return (log.groupBy(F.col("fetch_id").alias("repeated_id")).agg(F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("repeated_id"))


def dedupe_bodies(log: DataFrame, repeated: DataFrame) -> DataFrame:
    """One row per fetch_id with its page body; repeated is the result of repeated_fetches.

    Few fetches are delivered twice. Only their pages are shuffled; all others go straight through.
    """
    log = log.select(*FETCH_COLUMNS, "reason", "html")
    known = F.col("fetch_id").eqNullSafe(F.col("repeated_id"))
    again = log.join(repeated, known, "left_semi").dropDuplicates(["fetch_id"])
    return log.join(repeated, known, "left_anti").unionByName(again)


def route(status: Column, strict: bool = False) -> Column:
    """'ok' for 200, 'blocked' for 403 or 429, 'skipped' for any other status.

    strict stops the job with an error at the first blocking status instead.
    """
    blocked = F.lit("blocked")
    if strict:
        blocked = F.raise_error(F.concat(F.lit("the crawl was blocked with status "), status.cast("string")))
    return (F.when(status == OK_STATUS, F.lit("ok"))
            .when(status.isin(*BLOCKING_STATUSES), blocked)
            .otherwise(F.lit("skipped")))


def route_fetches(log: DataFrame, strict: bool = False) -> DataFrame:
    """Each distinct fetch with its route; strict fails on a blocked crawl (see route)."""
    return dedupe_fetches(log).select("fetch_id", "site", "run_id", "url", "status",
                                      route(F.col("status"), strict).alias("route"))


def latest_fetch_per_url(log: DataFrame) -> DataFrame:
    """The deciding fetch of every (run_id, url): latest fetched_at, then larger fetch_id.

    Duplicates are removed on fetch_id first, so the count of attempts is a
    plain count; the group-by combines map-side, so a URL polled millions of
    times costs one partial row per task.
    """
    chosen = F.max(F.struct("fetched_at", "fetch_id", "status", "site"))
    return (dedupe_fetches(log).groupBy("run_id", "url")
            .agg(chosen.alias("c"), F.count(F.lit(1)).alias("attempts"))
            .select("c.site", "run_id", "url", "c.fetch_id", "c.fetched_at", "c.status",
                    "attempts"))


def blocked_runs(log: DataFrame) -> DataFrame:
    """Runs with at least one 403/429 fetch, when the first came and how many."""
    fetches = dedupe_fetches(log)
    blocked = F.col("status").isin(*BLOCKING_STATUSES)
    return (fetches.groupBy("run_id")
            .agg(F.min("site").alias("site"),
                 F.min(F.when(blocked, F.col("fetched_at"))).alias("first_blocked_at"),
                 F.count_if(blocked).alias("blocked_fetches"),
                 F.count(F.lit(1)).alias("total_fetches"))
            .where(F.col("blocked_fetches") > 0)
            .select("site", "run_id", "first_blocked_at", "blocked_fetches", "total_fetches"))


def usable_fetches(log: DataFrame) -> DataFrame:
    """Chosen fetches of runs that were not blocked, with their route."""
    runs = blocked_runs(log).select("run_id")
    return (latest_fetch_per_url(log).join(runs, "run_id", "left_anti")
            .withColumn("route", route(F.col("status"))))


def fetch_status_summary(log: DataFrame) -> DataFrame:
    """Per site, run and status: fetches, distinct URLs, first and last fetch time."""
    return (dedupe_fetches(log).groupBy("site", "run_id", "status")
            .agg(F.count(F.lit(1)).alias("fetches"), F.count_distinct("url").alias("urls"),
                 F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at")))


def distinct_urls(log: DataFrame) -> DataFrame:
    """Distinct URLs per site, counted exactly for every site.

    The distinct URLs are found first, each counted once, so a site with most
    of the log is shared by all tasks.
    """
    urls = log.where(F.col("url").isNotNull()).select("site", "url").distinct()
    counted = urls.groupBy("site").agg(F.count(F.lit(1)).cast("double").alias("distinct_urls"))
    sites = log.select("site").distinct()
    return (sites.join(counted.withColumnRenamed("site", "_site"), F.col("site").eqNullSafe(F.col("_site")), "left")
            .select("site", F.coalesce("distinct_urls", F.lit(0.0)).alias("distinct_urls")))
