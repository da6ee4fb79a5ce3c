"""Loading stars into, and reading results from, an external relational database.

The database is reached over JDBC with Spark's built-in data source; the
caller passes the URL and connection properties (user, password, driver).
Tables are created with their keys where absent, and dimensions are written before facts, so the database
checks every commit; writes are batched and run from several partitions at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestar.plans import storage


def star_tables(facts: DataFrame, dims: DataFrame, catalog_rows) -> list[tuple[str, DataFrame]]:
    """(qualified table name, rows) of every site's star, dimensions first."""
    out_dims, out_facts = [], []
    for r in catalog_rows:
        site, schema, second = r["site"], r["schema_name"], r["second_dim"]
        for dim in ("gender", second):
            out_dims.append((f"{schema}.{dim}_dim", dims.where(
                (F.col("site") == site) & (F.col("dim") == dim)).select(
                F.col("member_id").cast("int").alias(f"{dim}_id"), F.col("member").alias(dim))))
        out_facts.append((f"{schema}.{storage.FACT_TABLE}", facts.where(F.col("site") == site).select(
            "character_id", "name", "gender_id", f"{second}_id", "release_date")))
    return out_dims + out_facts


def create_statements(catalog_rows) -> list[str]:
    """SQL that creates every site's schema and tables where absent, with primary and foreign keys."""
    out = []
    for r in catalog_rows:
        schema, second = r["schema_name"], r["second_dim"]
        out.append(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        out += [f"CREATE TABLE IF NOT EXISTS {schema}.{dim}_dim ({dim}_id INT PRIMARY KEY, {dim} TEXT)" for dim in ("gender", second)]
        out.append(f"CREATE TABLE IF NOT EXISTS {schema}.{storage.FACT_TABLE} ("
                   "character_id BIGINT PRIMARY KEY, name TEXT NOT NULL, "
                   + "".join(f"{dim}_id INT NOT NULL REFERENCES {schema}.{dim}_dim ({dim}_id), " for dim in ("gender", second))
                   + "release_date DATE NOT NULL)")
    return out


def run_statements(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    """Run SQL statements in the database over one connection."""
    settings = spark._jvm.java.util.Properties()
    for key, value in properties.items():
        settings.setProperty(key, str(value))
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, settings)
    try:
        for sql in statements:
            connection.createStatement().execute(sql)
    finally:
        connection.close()


def write_star_jdbc(facts: DataFrame, dims: DataFrame, catalog_rows, url: str, properties: dict,
                    batch_size: int = 10000, partitions: int = 8) -> None:
    """Append every site's star to the database, dimensions before facts; absent tables are created."""
    catalog_rows = list(catalog_rows)
    run_statements(facts.sparkSession, url, properties, create_statements(catalog_rows))
    for name, rows in star_tables(facts, dims, catalog_rows):
        (rows.coalesce(partitions).write.mode("append")
         .option("batchsize", str(batch_size)).option("numPartitions", str(partitions))
         .jdbc(url, name, properties=properties))


def read_star_jdbc(spark: SparkSession, url: str, query: str, properties: dict) -> DataFrame:
    """A query result from the database as a DataFrame (the query runs in the database)."""
    return spark.read.format("jdbc").options(url=url, query=query, **properties).load()


def read_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict, key: str,
                    lower: int, upper: int, partitions: int = 8) -> DataFrame:
    """A whole table read in parallel ranges of a numeric key."""
    return (spark.read.format("jdbc")
            .options(url=url, dbtable=table, partitionColumn=key, lowerBound=str(lower),
                     upperBound=str(upper), numPartitions=str(partitions), **properties).load())
