"""Access to the input tables of a job and to the run's shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Input tables, one Parquet data set each under the tables folder.
SITE_CATALOG = "site_catalog"
ROSTER_LINES = "roster_lines"
LOOKUP_LINES = "lookup_lines"
PAGE_FETCHES = "page_fetches"
STAGED_RECORDS = "staged_records"
LOADED_CHARACTER_INFO = "loaded_character_info"
LOADED_DIMS = "loaded_dims"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def site_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site catalog: one row per site with its layout, URLs, format and target."""
    return read_table(spark, tables_dir, SITE_CATALOG)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables.

    This is the session's checkpoint directory when one is set, else its
    warehouse directory; both are shared by all executors.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared folder, for one run."""
    return f"{shared_folder(spark)}/pagestar/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write df as Parquet to a new folder and read it back.

    Cuts the lineage: later jobs read the small written copy instead of
    recomputing the plan, and a lost executor costs a re-read, not a rerun.
    """
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def date_formats(catalog: DataFrame) -> list[str]:
    """Distinct date formats of the site catalog (a small, fixed config table)."""
    return sorted(r[0] for r in catalog.select("date_format").distinct().collect() if r[0] is not None)


def with_site_info(df: DataFrame, catalog: DataFrame, *cols: str) -> DataFrame:
    """Attach catalog columns to rows by site.

    The catalog holds one row per site, so it is broadcast: its size is bounded
    by the number of sites, not by the data.
    """
    return df.join(F.broadcast(catalog.select("site", *cols)), "site", "inner")
