"""URL filter: explicit rules first, then the reputation of the host."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestar.sources.tables import materialize, new_run_folder

# Host with optional path start, and whether it allows or blocks.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
# A host is blocked if its share of bad pages exceeds BLOCK_ABOVE even at the lower end of its posterior.
BLOCK_ABOVE = 0.5
STANDARD_DEVIATIONS = 1.645
LEAST_STRENGTH, MOST_STRENGTH = 1.0, 1000.0
LEVELS = ("host", "domain", "suffix", "all")
# Common public suffixes of two labels, under which anyone can register a domain.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx",
                      "com.tr", "com.tw", "github.io", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlParts:
    """Host and path of a URL column, both empty for a null or one without ://."""

    host: Column
    path: Column


def url_parts(url: str = "url") -> UrlParts:
    """Split a URL: the host ends at the first / ? or #, the path at the first ? or #."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    return UrlParts(F.translate(F.regexp_extract(text, pattern, 1), _UPPER, _LOWER), F.regexp_extract(text, pattern, 2))


def matching_rule(rules: dict[str, str], host: str = "host", path: str = "path") -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path starts the URL's."""
    chain = F
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), F.col(host)), F.lit(f".{rule_host}")) & F.startswith(F.col(path), F.lit(slash + rest))
        chain = chain.when(fits, rule)
    return F.lit(None).cast("string") if chain is F else chain


def with_parents(hosts: DataFrame, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Add a host's registered domain, its public suffix and "all", which every host shares.

    suffixes: public suffixes of two labels; any other host's suffix is its last label.
    """
    last = {n: F.substring_index("host", ".", -n) for n in (1, 2, 3)}
    two = last[2].isin(*suffixes)
    return hosts.withColumns({"domain": F.when(two, last[3]).otherwise(last[2]),
                              "suffix": F.when(two, last[2]).otherwise(last[1]), "all": F.lit("")})


def host_reputation(spark: SparkSession, outcomes: DataFrame, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> dict[str, DataFrame]:
    """Posterior shares of bad pages by host, registered domain, suffix and over all.

    outcomes has host and bad (boolean). Pages of one host are alike, so they tell less of its domain than
    as many pages of different hosts would, and so on up: evidence counts for the level above as far as the
    spread between members allows. Then each level's prior is the mean of the level above it, as strong as
    that spread tells. Each table has the key column, mean, weight (how many pages the posterior counts as) and
    strength (the same for a member that has no pages of its own). "all" has one row.
    """
    counts = outcomes.where("host IS NOT NULL AND bad IS NOT NULL").groupBy("host").agg(
        F.count("*").cast("double").alias("n"), F.sum(F.col("bad").cast("double")).alias("bad"))
    evidence = {"host": materialize(spark, with_parents(counts, suffixes), new_run_folder(spark, "host-outcomes"))}
    total = evidence["host"].agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = ((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 1)
    strengths = {}
    for k, level in enumerate(LEVELS[:-1]):
        parents = LEVELS[k + 1 :]
        strengths[level] = strength = evidence[level].agg(_strength(overall)).first()[0]
        counted = F.col("n") / (1 + F.greatest(F.col("n") - 1, F.lit(0)) / (strength + 1))
        above = evidence[level].groupBy(parents[0]).agg(
            F.sum(counted).alias("n"), F.sum(counted * F.col("bad") / F.col("n")).alias("bad"), *(F.max(p).alias(p) for p in parents[1:]))
        evidence[parents[0]] = materialize(spark, above, new_run_folder(spark, f"{parents[0]}-outcomes"))

    known = evidence["all"].select("all", ((F.col("bad") + 0.5) / (F.col("n") + 1)).alias("mean"), (F.col("n") + 1).alias("weight"))
    levels = {"all": known.withColumn("strength", F.lit(strengths["suffix"]))}
    for parent, level in (("all", "suffix"), ("suffix", "domain"), ("domain", "host")):
        strength, below = strengths[level], strengths.get({"suffix": "domain", "domain": "host"}.get(level), 0.0)
        members = evidence[level].join(levels[parent].select(parent, F.col("mean").alias("prior")), parent)
        posterior = members.select(level, ((strength * F.col("prior") + F.col("bad")) / (strength + F.col("n"))).alias("mean"),
                                   (strength + F.col("n")).alias("weight"), F.lit(below).alias("strength"))
        levels[level] = materialize(spark, posterior, new_run_folder(spark, f"{level}-reputation"))
    return levels


def _strength(mean: float) -> Column:
    """Pages' worth of evidence in a prior, by the method of moments over the members of a level.

    With equal true shares the squared errors (bad - n * mean)^2 add up to the sum of n * mean * (1 - mean);
    what they have beyond that is spread between members.
    """
    n = F.col("n")
    chance = n * mean * (1 - mean)
    spread = F.sum(F.pow(F.col("bad") - n * mean, F.lit(2)) - chance) / F.nullif(F.sum(chance * (n - 1)), F.lit(0.0))
    strength = F.when(spread > 0, 1 / spread - 1).otherwise(MOST_STRENGTH)
    return F.least(F.greatest(F.coalesce(strength, F.lit(MOST_STRENGTH)), F.lit(LEAST_STRENGTH)), F.lit(MOST_STRENGTH))


def judge_urls(spark: SparkSession, pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] = RULES,
               suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Judge every row of pages (page_id, url) by rules, then by what outcomes (host, bad) say of its host.

    page_id, host, path, rule (the longest that fits, else null), verdict (allow or block), bad_share and
    lower_bound (of the host's posterior). A host without outcomes has the mean of the nearest level above
    that has some, with the weight of a prior and not of that level's pages, so one bad host blocks no others
    of its domain or suffix; without any outcomes it is allowed. Null URLs and those without :// have an empty
    host, and are judged like any other host.
    """
    parts = url_parts()
    judged = pages.select("page_id", parts.host.alias("host"), parts.path.alias("path"))
    levels = host_reputation(spark, outcomes, suffixes)
    hosts = with_parents(judged.select("host").distinct(), suffixes)
    shares, weights = [], []
    for level in LEVELS:
        weight = F.col("weight") if level == "host" else F.col("strength")
        hosts = hosts.join(levels[level].select(level, F.col("mean").alias(f"{level}_mean"), weight.alias(f"{level}_weight")), level, "left")
        shares.append(f"{level}_mean")
        weights.append(f"{level}_weight")
    mean = F.coalesce(*shares)
    deviation = F.sqrt(mean * (1 - mean) / (F.coalesce(*weights) + 1))
    reputation = hosts.select("host", mean.alias("bad_share"), (mean - STANDARD_DEVIATIONS * deviation).alias("lower_bound"))
    rule = matching_rule(rules)
    verdict = reduce(lambda chain, r: chain.when(F.col("rule") == r, rules[r]), rules, F)
    by_host = F.when(F.col("lower_bound") > BLOCK_ABOVE, "block").otherwise("allow")
    return judged.join(reputation, "host", "left").withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", (verdict.otherwise(by_host) if rules else by_host).alias("verdict"),
        "bad_share", "lower_bound")
