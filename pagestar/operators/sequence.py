"""Order-dependent operators that stay parallel when one group is huge.

A window partitioned by site or file puts a whole group into one task.  When
one site holds a third of all rows that task becomes the job.  Both helpers
here split each group into position buckets of bounded size, do the window
work inside buckets, and carry the per-bucket summary (one row per bucket)
across buckets with a second, tiny window.  Results are deterministic: they
depend only on the data, never on partitioning or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per position bucket; bounds the rows one window task sees.
BUCKET_ROWS = 1 << 20


def dense_sequence(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   out_col: str, bucket_rows: int = BUCKET_ROWS, start: int = 1) -> DataFrame:
    """Number rows start, start+1, ... within each group in order_cols order.

    order_cols must be unique within a group; the last one must be integral
    (a position such as row_pos or line_no).  Equivalent to
    row_number() over (partition by group order by order_cols) + start - 1.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    bucket_key = order_cols[:-1] + ["_bucket"]
    keyed = df.withColumn("_bucket", F.floor(F.col(order_cols[-1]) / F.lit(bucket_rows)))
    counts = keyed.groupBy(*group_cols, *bucket_key).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(*bucket_key).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy(*group_cols, *bucket_key).orderBy(*order_cols)
    return (keyed.join(offsets, [*group_cols, *bucket_key], "inner")
            .withColumn(out_col, (F.col("_offset") + F.row_number().over(within) + (start - 1))
                        .cast("long"))
            .drop("_bucket", "_offset"))


def ordered_scan(df: DataFrame, group_cols: Sequence[str], sub_col: str, pos_col: str,
                 marked: Column, value_col: str, stop: Column, seq_col: str | None,
                 last_col: str, stop_col: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Numbering and anchored look-back in one bucketed pass.

    Rows are ordered by (sub_col, pos_col) within group_cols; (sub_col,
    pos_col) must be unique per group and pos_col integral.  Adds:
      seq_col   1-based rank within the group (skipped when None);
      last_col  value_col of the latest `marked` row at or before the row
                within its (group, sub_col), NULL if none;
      stop_col  smallest pos_col of a `stop` row within (group, sub_col).
    One small aggregate per bucket, one join and one window over buckets of
    at most bucket_rows rows: no task ever holds a whole group.
    """
    group_cols = list(group_cols)
    sub = [*group_cols, sub_col]
    keyed = (df.withColumn("_b", F.floor(F.col(pos_col) / F.lit(bucket_rows)))
             .withColumn("_m", F.when(marked, F.struct(F.col(pos_col).alias("p"),
                                                       F.col(value_col).alias("v")))))
    summary = keyed.groupBy(*sub, "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_m").alias("_lm"),
        F.min(F.when(stop, F.col(pos_col))).alias("_sb"))
    before_in_group = Window.partitionBy(*group_cols).orderBy(sub_col, "_b").rowsBetween(
        Window.unboundedPreceding, -1)
    before_in_sub = Window.partitionBy(*sub).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole_sub = Window.partitionBy(*sub)
    carry = summary.select(
        *sub, "_b",
        F.coalesce(F.sum("_n").over(before_in_group), F.lit(0)).alias("_offset"),
        F.last("_lm", ignorenulls=True).over(before_in_sub).alias("_cm"),
        F.min("_sb").over(whole_sub).alias(stop_col))
    within = Window.partitionBy(*sub, "_b").orderBy(pos_col)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    out = (keyed.join(carry, [*sub, "_b"], "inner")
           .withColumn(last_col, F.coalesce(F.last("_m", ignorenulls=True).over(upto),
                                            F.col("_cm")).getField("v")))
    if seq_col is not None:
        out = out.withColumn(seq_col, (F.col("_offset") + F.row_number().over(within)).cast("long"))
    return out.drop("_b", "_m", "_offset", "_cm")
