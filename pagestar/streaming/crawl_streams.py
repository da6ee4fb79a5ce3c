"""Streaming jobs over the crawl log and the staging area.

Sources are streaming DataFrames (for example a file stream of arriving log
files).  State lives in Structured Streaming's state store under the
checkpoint location, so a stopped job resumes where it left off.

Upserts are kept as changelogs: each micro-batch appends the rows it changed
into its own partition (batch_id=N); a replayed batch whose partition is
already there writes nothing, so replays are idempotent and no file is ever
replaced.  The current table is the latest version of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagestar.sources import fetches

# Longest delay with which a log row may arrive after its fetch.
MAX_LATENESS = "4 days"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_batch_once(df: DataFrame, path: str, batch_id: int, partition_by=()) -> None:
    """Append a micro-batch's rows under batch_id=N unless that batch was written before.

    Spark commits a write job's files together, so an existing batch
    partition means an earlier attempt finished.  An empty batch writes a
    marker file so that its replay is recognised too.
    """
    spark = df.sparkSession
    done = f"{path}/_batches/batch_id={batch_id}"
    if _exists(spark, done):
        return
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("append")
     .partitionBy("batch_id", *partition_by).parquet(path))
    spark.createDataFrame([(batch_id,)], "id long").coalesce(1).write.mode("append").parquet(done)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    write_batch_once(df, path, batch_id)


def latest_version(spark: SparkSession, path: str, key_cols, schema: str | None = None) -> DataFrame:
    """Current rows of a changelog: the version from the latest batch of every key."""
    log = spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
    w = Window.partitionBy(*key_cols).orderBy(F.desc("batch_id"))
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")


def ntz_to_instant(c):
    """TIMESTAMP_NTZ (UTC wall clock) as a TIMESTAMP instant, whatever the session time zone."""
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c})")
    return F.timestamp_micros(micros)


def instant_to_ntz(c):
    """TIMESTAMP instant back to its UTC wall clock as TIMESTAMP_NTZ."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({c}), TIMESTAMP_NTZ'1970-01-01 00:00:00')")


def distinct_fetches(stream: DataFrame) -> DataFrame:
    """Each fetch once: copies share fetch_id and fetched_at, and arrive within MAX_LATENESS.

    The event time `_event` is fetched_at as an instant, for the watermark.
    """
    return (stream.withColumn("_event", ntz_to_instant("fetched_at"))
            .withWatermark("_event", MAX_LATENESS)
            .dropDuplicatesWithinWatermark(["fetch_id"]))


def latest_fetch_stream(stream: DataFrame, out_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append every fetch, without its page, to the log at out_path; read_latest_fetches picks the deciding ones.

    Rows may arrive in any order, however late, and more than once, so a stream that decides would have to
    keep every fetch_id in its state for ever. This one keeps no state.
    """
    return (stream.select(*fetches.FETCH_COLUMNS).writeStream.outputMode("append")
            .format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
            .start())


def read_latest_fetches(spark: SparkSession, out_path: str) -> DataFrame:
    """The deciding fetch of every (run_id, url) that has arrived so far."""
    log = spark.read.schema("fetch_id bigint, site string, run_id bigint, url string, fetched_at timestamp_ntz, "
                            "status int").parquet(out_path)
    return fetches.latest_fetch_per_url(log)


def status_window_stream(stream: DataFrame, out_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Hourly fetch counts per site and status, each window written once, when final."""
    counts = (distinct_fetches(stream.select("fetch_id", "site", "status", "fetched_at"))
              .groupBy("site", "status", F.window("_event", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("fetches"))
              .select("site", "status", instant_to_ntz("w.start").alias("window_start"),
                      instant_to_ntz("w.end").alias("window_end"), "fetches"))
    return (counts.writeStream.outputMode("append").format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
            .start())


def hourly_counts(log: DataFrame) -> DataFrame:
    """The same hourly counts of a log that has ended, computed in batch."""
    return (fetches.dedupe_fetches(log).groupBy("site", "status", F.window("fetched_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("fetches"))
            .select("site", "status", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "fetches"))


def read_status_windows(spark: SparkSession, out_path: str) -> DataFrame:
    """The windows that are final: those that ended MAX_LATENESS before the latest fetch that has arrived."""
    return spark.read.schema("site string, status int, window_start timestamp_ntz, "
                             "window_end timestamp_ntz, fetches bigint").parquet(out_path)


def blocked_alert_streams(stream: DataFrame, alerts_path: str, first_path: str, checkpoint: str,
                          trigger: dict | None = None) -> list[StreamingQuery]:
    """One alert per run at its first blocking fetch, and the earliest blocking time per run."""
    blocked = stream.where(F.col("status").isin(*fetches.BLOCKING_STATUSES)).select(
        "site", "run_id", "fetch_id", "fetched_at")
    trig = trigger or {"availableNow": True}
    alerts = (blocked.dropDuplicates(["run_id"])
              .select("site", "run_id", F.col("fetched_at").alias("alerted_at_fetch"))
              .writeStream.outputMode("append").format("parquet").option("path", alerts_path)
              .option("checkpointLocation", f"{checkpoint}/alerts").trigger(**trig).start())
    first = (blocked.groupBy("run_id").agg(F.min("site").alias("site"),
                                           F.min("fetched_at").alias("first_blocked_at"))
             .writeStream.outputMode("update")
             .foreachBatch(lambda df, bid: _write_batch(df, first_path, bid))
             .option("checkpointLocation", f"{checkpoint}/first").trigger(**trig).start())
    return [alerts, first]


def read_blocked_alerts(spark: SparkSession, alerts_path: str, first_path: str) -> DataFrame:
    alerts = spark.read.schema("site string, run_id bigint, alerted_at_fetch timestamp_ntz").parquet(alerts_path)
    first = latest_version(
        spark, first_path, ["run_id"],
        "run_id bigint, site string, first_blocked_at timestamp_ntz, batch_id bigint").select(
        "run_id", F.min("first_blocked_at").over(Window.partitionBy("run_id")).alias("first_blocked_at"))
    return alerts.select("site", "run_id").join(first.distinct(), "run_id", "inner").select(
        "site", "run_id", "first_blocked_at")
