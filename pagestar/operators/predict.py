"""Predicting a missing gender from the name, learned from the lookup files.

The model is a back-off over name endings: for each site, every lookup
name's endings of every length (lower-cased) vote for its gender.  A name missing
from the lookup takes the majority gender of the longest ending seen in
training; with no matching ending it takes the site's majority gender.
Training and prediction are group-bys and joins, so they scale with the
lookups and the pages; the model has one row per (site, ending).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagestar.functions.text import remove_newlines, strip


def endings(name: Column) -> Column:
    """Array of (length, ending) for every ending of the lower-cased name, the whole name included."""
    low = F.lower(name)
    lengths = F.when(F.length(low) > 0, F.sequence(F.lit(1), F.length(low)))
    return F.transform(lengths, lambda k: F.struct(k.alias("length"), F.right(low, k).alias("ending")))


def train_gender_model(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ending votes and site priors from (site, name, gender) rows.

    Returns (model, prior): model rows (site, length, ending, gender, support,
    votes) hold the winning gender per ending; prior rows (site, gender)
    the site's most frequent gender.  Ties go to the larger label.
    """
    rows = labelled.where(F.col("name").isNotNull() & F.col("gender").isNotNull())
    votes = (rows.select("site", "gender", F.explode(endings(F.col("name"))).alias("e"))
             .where(F.col("e.ending").isNotNull())
             .groupBy("site", F.col("e.length").alias("length"), F.col("e.ending").alias("ending"), "gender")
             .agg(F.count(F.lit(1)).alias("n")))
    model = (votes.groupBy("site", "length", "ending")
             .agg(F.max(F.struct("n", "gender")).alias("best"), F.sum("n").alias("support"))
             .select("site", "length", "ending", F.col("best.gender").alias("gender"), "support",
                     F.col("best.n").alias("votes")))
    prior = (rows.groupBy("site", "gender").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("site").agg(F.max(F.struct("n", "gender")).alias("best"))
             .select("site", F.col("best.gender").alias("gender")))
    return model, prior


def predict_gender(names: DataFrame, model: DataFrame, prior: DataFrame, key_cols) -> DataFrame:
    """Predicted gender for (site, name, *key_cols) rows, with the ending used and its support."""
    key_cols = list(key_cols)
    probes = (names.select(*key_cols, "site", "name", F.explode(endings(F.col("name"))).alias("_e"))
              .select(*key_cols, "site", "name", F.col("_e.length").alias("_length"),
                      F.col("_e.ending").alias("_ending")))
    hits = probes.join(model.select("site", F.col("length").alias("_length"), F.col("ending").alias("_ending"),
                                    F.col("gender").alias("_gender"), F.col("support").alias("_support"),
                                    F.col("votes").alias("_votes")),
                       ["site", "_length", "_ending"], "inner")
    best = (hits.groupBy(*key_cols, "site", "name")
            .agg(F.max(F.struct(F.col("_length").alias("length"), F.col("_gender").alias("gender"),
                                F.col("_ending").alias("ending"), F.col("_support").alias("support"),
                                F.col("_votes").alias("votes"))).alias("b")))
    out = (names.select(*key_cols, "site", "name").join(best, [*key_cols, "site", "name"], "left")
           .join(prior.withColumnRenamed("gender", "_prior"), "site", "left"))
    return out.select(
        *key_cols, "site", "name",
        F.coalesce(F.col("b.gender"), F.col("_prior"), F.lit("Male")).alias("predicted_gender"),
        F.col("b.ending").alias("ending"),
        F.coalesce(F.col("b.support"), F.lit(0)).cast("long").alias("support"),
        F.coalesce(F.col("b.votes") / F.col("b.support"), F.lit(0.0)).cast("double").alias("confidence"))


def lookup_misses(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Ragged-list table rows whose name the run's lookup lacks (the 'Aqua' rule aside)."""
    raw = F.get(F.col("cells"), 2)
    probe = rows.where(F.size("cells") >= 3).select(
        "site", "run_id", "source", "row_pos", remove_newlines(raw).alias("key"),
        remove_newlines(strip(raw)).alias("name"), raw.contains("Aqua").alias("_aqua"))
    return (probe.where(~F.col("_aqua"))
            .join(lookup.select("run_id", "key"), ["run_id", "key"], "left_anti")
            .drop("_aqua", "key"))
