"""Integrity checks of a star before it is loaded.

Spark's file tables do not enforce primary, foreign or not-null keys, so a
star is validated with joins and aggregations and only written when clean.
Every check returns its violations as rows, per site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def second_id():
    """The fact's region or faction id, whichever is set."""
    return F.coalesce(F.col("region_id"), F.col("faction_id"))


def primary_key_violations(new_facts: DataFrame, existing_facts: DataFrame | None = None) -> DataFrame:
    """(site, character_id) keys that are NULL, repeated among new facts, or already loaded."""
    counts = new_facts.groupBy("site", "character_id").agg(F.count(F.lit(1)).alias("new_count"))
    if existing_facts is None:
        flagged = counts.withColumn("existing", F.lit(False))
    else:
        loaded = existing_facts.select("site", "character_id").distinct().withColumn("_loaded", F.lit(True))
        flagged = (counts.join(loaded, ["site", "character_id"], "left")
                   .withColumn("existing", F.coalesce(F.col("_loaded"), F.lit(False))).drop("_loaded"))
    bad = F.col("character_id").isNull() | (F.col("new_count") > 1) | F.col("existing")
    return flagged.where(bad).select("site", "character_id", "new_count", "existing")


def not_null_counts(facts: DataFrame) -> DataFrame:
    """Per site and required fact column, the number of NULLs (second_id = region or faction id)."""
    cols = {"character_id": F.col("character_id"), "name": F.col("name"),
            "gender_id": F.col("gender_id"), "second_id": second_id(),
            "release_date": F.col("release_date")}
    agg = facts.groupBy("site").agg(*[F.count_if(c.isNull()).alias(k) for k, c in cols.items()])
    return agg.select("site", F.explode(F.array(*[
        F.struct(F.lit(k).alias("column_name"), F.col(k).alias("nulls")) for k in cols
    ])).alias("kv")).select("site", "kv.column_name", "kv.nulls")


def _key_columns(facts: DataFrame) -> DataFrame:
    """One row per fact and non-null dimension id: (site, character_id, column_name, dim, id)."""
    refs = F.array(
        F.struct(F.lit("gender_id").alias("column_name"), F.lit("gender").alias("dim"),
                 F.col("gender_id").alias("member_id")),
        F.struct(F.lit("region_id").alias("column_name"), F.lit("region").alias("dim"),
                 F.col("region_id").alias("member_id")),
        F.struct(F.lit("faction_id").alias("column_name"), F.lit("faction").alias("dim"),
                 F.col("faction_id").alias("member_id")))
    return (facts.select("site", "character_id", F.explode(refs).alias("r"))
            .select("site", "character_id", "r.column_name", "r.dim", "r.member_id")
            .where(F.col("member_id").isNotNull()))


def foreign_key_violations(facts: DataFrame, dims: DataFrame) -> DataFrame:
    """Fact rows whose gender, region or faction id has no member in the site's dimension."""
    members = dims.select("site", "dim", "member_id").distinct()
    return (_key_columns(facts).join(members, ["site", "dim", "member_id"], "left_anti")
            .select("site", "character_id", "column_name",
                    F.col("member_id").cast("int").alias("missing_id")))


def _repeated(new: DataFrame, existing: DataFrame | None, *keys: str) -> DataFrame:
    """Keys of new rows that occur more than once, rows already loaded included."""
    rows = new.select(*keys, F.lit(True).alias("_new"))
    if existing is not None:
        rows = rows.unionByName(existing.select(*keys, F.lit(False).alias("_new")))
    return rows.groupBy(*keys).agg(F.count("*").alias("_count"), F.max("_new").alias("_new")).where("_count > 1 and _new")


def star_violations(facts: DataFrame, dims: DataFrame, existing_facts: DataFrame | None = None,
                    existing_dims: DataFrame | None = None) -> DataFrame:
    """All violations of a star as (site, table_name, kind, column_name, key_value).

    pk_duplicate: a fact or dimension key occurring more than once; not_null: a required fact value missing;
    fk_missing: a dimension id without a member.  With rows already loaded (existing), their keys and
    members count too, but only the new rows are judged.
    """
    fact_pk = (_repeated(facts, existing_facts, "site", "character_id")
               .select("site", F.lit("character_info").alias("table_name"),
                       F.lit("pk_duplicate").alias("kind"), F.lit("character_id").alias("column_name"),
                       F.col("character_id").cast("long").alias("key_value")))
    dim_pk = (_repeated(dims, existing_dims, "site", "dim", "member_id")
              .select("site", F.concat(F.col("dim"), F.lit("_dim")).alias("table_name"),
                      F.lit("pk_duplicate").alias("kind"), F.lit("member_id").alias("column_name"),
                      F.col("member_id").cast("long").alias("key_value")))
    if existing_dims is not None:
        dims = dims.select("site", "dim", "member_id").unionByName(existing_dims.select("site", "dim", "member_id"))
    required = [("character_id", F.col("character_id")), ("name", F.col("name")),
                ("gender_id", F.col("gender_id")), ("release_date", F.col("release_date")),
                ("second_id", second_id())]
    nulls = (facts.select("site", "character_id", F.explode(F.array(*[
        F.when(c.isNull(), F.lit(k)) for k, c in required])).alias("column_name"))
        .where(F.col("column_name").isNotNull())
        .select("site", F.lit("character_info").alias("table_name"), F.lit("not_null").alias("kind"),
                "column_name", F.col("character_id").cast("long").alias("key_value")))
    fk = (foreign_key_violations(facts, dims)
          .select("site", F.lit("character_info").alias("table_name"), F.lit("fk_missing").alias("kind"),
                  "column_name", F.col("character_id").cast("long").alias("key_value")))
    return fact_pk.unionByName(dim_pk).unionByName(nulls).unionByName(fk)
