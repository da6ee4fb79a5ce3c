"""Staged records: flat extracted rows kept as headed CSV files.

The staging table has one row per CSV row (file_name, row_pos) with every
value as read, as strings.  Rows may be delivered more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagestar.functions.text import null_if_token
from pagestar.sources.tables import with_site_info

# Columns of a staged record as they are stored: all strings except the position.
STAGED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("row_pos", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("faction", T.StringType()),
    T.StructField("release_date", T.StringType()),
])

RECORD_COLUMNS = ("site", "file_name", "row_pos", "name", "gender", "member", "release_date")


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read staged records with the fixed all-string schema (no inference)."""
    return spark.read.schema(STAGED_SCHEMA).parquet(path)


def normalize_staged_nulls(staged: DataFrame, catalog: DataFrame, keep_site_info: bool = False) -> DataFrame:
    """One row per (file_name, row_pos) with null tokens read as NULL.

    member is the region on region sites and the faction on faction sites.
    With keep_site_info, the site's layout, second_dim and date_format are
    kept for later steps.
    """
    rows = staged.dropDuplicates(["file_name", "row_pos"])
    rows = with_site_info(rows, catalog, "layout", "second_dim", "date_format")
    member = F.when(F.col("second_dim") == "region", F.col("region")).otherwise(F.col("faction"))
    out = rows.select(
        "site", "file_name", "row_pos",
        null_if_token("name").alias("name"),
        null_if_token("gender").alias("gender"),
        null_if_token(member).alias("member"),
        null_if_token("release_date").alias("release_date"),
        "layout", "second_dim", "date_format",
    )
    return out if keep_site_info else out.select(*RECORD_COLUMNS)


def repeated_staged_rows(staged: DataFrame) -> DataFrame:
    """Positions delivered more than once, with whether all copies are equal."""
    whole = F.struct(*[F.col(c) for c in staged.columns])
    return (staged.groupBy("file_name", "row_pos")
            .agg(F.min("site").alias("site"), F.count(F.lit(1)).alias("copies"),
                 F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
            .where(F.col("copies") > 1)
            .select("site", "file_name", "row_pos", "copies",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("same")))


# CSV dialect of the staging files: headed, double quote doubled inside quoted
# values, embedded newlines allowed, values never trimmed, empty field = NULL.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "\"\"",
}


def write_staged_csv(records: DataFrame, path: str, member_name: str,
                     partition_by: tuple[str, ...] = ()) -> None:
    """Write cleaned records as headed CSV (row_pos, name, gender, <member>, release_date).

    With partition_by, one CSV data set is written per value combination.
    The folder must not exist yet: an existing staging set is never replaced.
    """
    (records.select(*partition_by, F.col("row_pos"), "name", "gender",
                    F.col("member").alias(member_name), "release_date")
     .write.mode("errorifexists").options(**CSV_OPTIONS).partitionBy(*partition_by).csv(path))


# An unquoted empty field reads as the null token, a quoted one as the empty string. The token never occurs in
# written files, so NULL and '' both survive the round trip.
READ_CSV_OPTIONS = "OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in dict(
    CSV_OPTIONS, nullValue=r"\0null\0", emptyValue="").items()) + ")"
