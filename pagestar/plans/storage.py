"""Star tables in the session catalog.

A target is a database that holds the stars of all sites in four tables, each partitioned by the site's
schema name, so one job writes a table for all sites:

  <target>.gender_dim       (gender_id, gender)
  <target>.region_dim       (region_id, region)
  <target>.faction_dim      (faction_id, faction)
  <target>.character_info   (character_id, name, gender_id, region_id, faction_id, release_date)

Views <schema>.<table> show each site's part with its own columns. Tables are replaced by writing the new
rows to a new folder and pointing the partitions there: readers see the old rows or the new ones, a write
that stops half-way changes nothing, and no file is removed. Rows are added with plain inserts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestar.sources.tables import new_run_folder, shared_folder

DIM_TABLES = {"gender": "gender_dim", "region": "region_dim", "faction": "faction_dim"}
FACT_TABLE = "character_info"
TABLE_COLUMNS = {table: f"{dim}_id int, {dim} string" for dim, table in DIM_TABLES.items()} | {
    FACT_TABLE: "character_id bigint, name string, gender_id int, region_id int, faction_id int, release_date date"}


def site_tables(second_dim: str) -> list[tuple[str, list[str]]]:
    """The three tables of a site's star with their columns."""
    return [(DIM_TABLES[dim], [f"{dim}_id", dim]) for dim in ("gender", second_dim)] + [
        (FACT_TABLE, ["character_id", "name", "gender_id", f"{second_dim}_id", "release_date"])]


def run_concurrently(actions: Iterable[Callable[[], object]], workers: int = 8) -> list:
    """Run independent Spark actions from a thread pool; Spark schedules their jobs side by side.

    For many small jobs (one per table kind or per catalog entry) this hides
    per-job latency; on a cluster the jobs share the executors.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(workers, len(actions))) as pool:
        return list(pool.map(lambda a: a(), actions))


# --- partitioned catalog tables ----------------------------------------------------

def create_table(spark: SparkSession, name: str, columns: str, partition_by: str, form: str = "parquet") -> None:
    """Create a partitioned table if absent; columns includes those of partition_by, form may have options."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {form} PARTITIONED BY ({partition_by})")


def replace_table(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Make rows the content of an unpartitioned table, which is created if absent."""
    folder = new_run_folder(spark, name)
    rows.write.parquet(folder)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{_quoted(folder)}'")
    else:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{_quoted(folder)}'")


def _spec(values: dict[str, str]) -> str:
    return ", ".join(f"{k} = '{_quoted(v)}'" for k, v in values.items())


def _quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def held_partitions(spark: SparkSession, table: str) -> set[str]:
    """The partitions that a table has, as Spark names them."""
    return {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def partition_name(spark: SparkSession, values: dict[str, str]) -> str:
    """How Spark names a partition, in paths and lists: column=value/..., special characters escaped."""
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    return "/".join(f"{k}={escape(v)}" for k, v in values.items())


def _values(spark: SparkSession, name: str) -> dict[str, str]:
    unescape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    return {k: unescape(v) for k, v in (part.split("=", 1) for part in name.split("/"))}


def point_partitions(spark: SparkSession, table: str, folder: str, partitions: Iterable[dict[str, str]],
                     whole_table: bool = False) -> None:
    """Let partitions of a table hold what was written for them below a folder, nothing if there is nothing.

    With whole_table, all its other partitions are emptied.
    """
    held, new, partitions = held_partitions(spark, table), [], list(partitions)
    if whole_table:
        given = {partition_name(spark, values) for values in partitions}
        partitions += [_values(spark, name) for name in held - given]
    files = spark._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for values in partitions:
        name = partition_name(spark, values)
        place = f"{folder}/{name}"
        files.mkdirs(spark._jvm.org.apache.hadoop.fs.Path(place))
        if name in held:
            spark.sql(f"ALTER TABLE {table} PARTITION ({_spec(values)}) SET LOCATION '{_quoted(place)}'")
        else:
            new.append(f"PARTITION ({_spec(values)}) LOCATION '{_quoted(place)}'")
    if new:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")


# --- star tables -------------------------------------------------------------------

def new_target() -> str:
    """A name for a target that doesn't exist yet."""
    return f"stars_{uuid.uuid4().hex[:12]}"


def create_target(spark: SparkSession, target: str) -> None:
    """Create a target's database in the shared folder and its four tables, where absent."""
    if not spark.catalog.databaseExists(target):
        spark.sql(f"CREATE DATABASE {target} LOCATION '{_quoted(new_run_folder(spark, target))}'")
    for table, columns in TABLE_COLUMNS.items():
        create_table(spark, f"{target}.{table}", f"{columns}, schema_name string", "schema_name")


def create_star_tables(spark: SparkSession, target: str, catalog_rows: Iterable) -> None:
    """Create the target and each site's three tables in it, empty, where absent."""
    create_target(spark, target)
    for table, schemas in _by_table(site_table_names(catalog_rows)).items():
        held = held_partitions(spark, f"{target}.{table}")
        missing = [{"schema_name": s} for s in schemas if partition_name(spark, {"schema_name": s}) not in held]
        point_partitions(spark, f"{target}.{table}", new_run_folder(spark, "empty-tables"), missing)


def site_table_names(catalog_rows: Iterable) -> list[tuple[str, str]]:
    """(schema_name, table_name) of every site's three tables."""
    return [(r["schema_name"], t) for r in catalog_rows for t, _ in site_tables(r["second_dim"])]


def _by_table(tables: Iterable[tuple[str, str]]) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for schema, table in sorted(set(tables)):
        out.setdefault(table, []).append(schema)
    return out


def table_row_counts(spark: SparkSession, target: str) -> DataFrame:
    """(schema_name, table_name, row_count) of every site table that the target holds, 0 for empty ones."""
    create_target(spark, target)
    counts = None
    for table in TABLE_COLUMNS:
        held = spark.createDataFrame([(n.split("=", 1)[1],) for n in held_partitions(spark, f"{target}.{table}")], "schema_name string")
        n = spark.table(f"{target}.{table}").groupBy("schema_name").agg(F.count("*").alias("n"))
        part = held.join(n, "schema_name", "left").select("schema_name", F.lit(table).alias("table_name"),
                                                          F.coalesce("n", F.lit(0)).cast("long").alias("row_count"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def star_rows(star_facts: DataFrame, star_dims: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The rows of every table kind with their schema_name, ready to write."""
    sites = F.broadcast(catalog.select("site", "schema_name"))
    dims, facts = star_dims.join(sites, "site"), star_facts.join(sites, "site")
    out = {table: dims.where(F.col("dim") == dim).select(F.col("member_id").alias(f"{dim}_id"), F.col("member").alias(dim), "schema_name")
           for dim, table in DIM_TABLES.items()} | {FACT_TABLE: facts}
    for table, columns in TABLE_COLUMNS.items():
        typed = [F.col(name).cast(kind) for name, kind in (c.split(" ") for c in columns.split(", "))]
        out[table] = out[table].select(*typed, "schema_name")
    return out


def replace_star_rows(rows: dict[str, DataFrame], target: str, tables: Iterable[tuple[str, str]]) -> None:
    """Make rows the whole content of the given (schema_name, table_name) tables; others stay as they are."""
    spark = next(iter(rows.values())).sparkSession
    create_target(spark, target)
    wanted = _by_table(tables)
    folders = {table: new_run_folder(spark, f"{target}-{table}") for table in wanted}
    run_concurrently([lambda t=t, s=s: rows[t].where(F.col("schema_name").isin(*s)).write.partitionBy("schema_name").parquet(folders[t])
                      for t, s in wanted.items()])
    # Facts come last, so they never refer to members that aren't there yet.
    for table in sorted(wanted, key=lambda t: t == FACT_TABLE):
        point_partitions(spark, f"{target}.{table}", folders[table], [{"schema_name": s} for s in wanted[table]])


def add_star_rows(rows: dict[str, DataFrame], target: str) -> None:
    """Add rows to the target's tables, dimensions before facts."""
    for table in [*DIM_TABLES.values(), FACT_TABLE]:
        if table in rows:
            rows[table].write.mode("append").insertInto(f"{target}.{table}")


def show_site_views(spark: SparkSession, target: str, catalog_rows: Iterable) -> None:
    """Show each site's tables as views <schema>.<table>; a table of that name, whoever made it, is an error."""

    def show(row) -> None:
        schema = row["schema_name"]
        if not spark.catalog.databaseExists(schema):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{_quoted(shared_folder(spark))}/pagestar/schemas/{schema}'")
        for table, columns in site_tables(row["second_dim"]):
            spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.{table} AS SELECT {', '.join(columns)} "
                      f"FROM {target}.{table} WHERE schema_name = '{_quoted(schema)}'")

    run_concurrently([lambda r=r: show(r) for r in catalog_rows])


def read_facts(spark: SparkSession, target: str, catalog: DataFrame) -> DataFrame:
    """Fact rows of all sites in the target, with the site and both second-id columns."""
    return (spark.table(f"{target}.{FACT_TABLE}").join(F.broadcast(catalog.select("site", "schema_name")), "schema_name")
            .select("site", "character_id", "name", "gender_id", "region_id", "faction_id", "release_date"))


def read_dims(spark: SparkSession, target: str, catalog: DataFrame) -> DataFrame:
    """Dimension members of all sites in the target as (site, dim, member_id, member)."""
    out = None
    for dim, table in DIM_TABLES.items():
        part = spark.table(f"{target}.{table}").select(
            "schema_name", F.lit(dim).alias("dim"), F.col(f"{dim}_id").alias("member_id"), F.col(dim).alias("member"))
        out = part if out is None else out.unionByName(part)
    return (out.join(F.broadcast(catalog.select("site", "schema_name")), "schema_name")
            .select("site", "dim", "member_id", "member"))
