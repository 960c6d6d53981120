"""Bursts: runs of complaints about one product arriving close together.

A burst is a maximal run of a product's rows, in receipt order, in which each
row comes at most ``gap`` after the previous one.  This is gaps-and-islands
over receipt time.  So that a product with a large share of the rows never has
to be sorted in one task, rows are first cut into (product, hour) buckets:

1. per bucket, the latest receipt time and the previous bucket's latest time
   (a window over the small bucket table);
2. per row, the previous receipt time within its bucket (window partitioned by
   product and bucket) or, for a bucket's first row, the previous bucket's
   latest time; a row starts a burst when that gap is too large;
3. a burst number per row from the starts counted in earlier buckets (prefix
   sum over the bucket table) plus the starts so far in its own bucket;
4. one aggregate per (product, burst number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.functions import present_text

_MICROS_PER_HOUR = 3_600_000_000


def complaint_bursts(raw: DataFrame, gap_minutes: int = 30, min_rows: int = 5) -> DataFrame:
    gap_micros = gap_minutes * 60 * 1_000_000
    rows = (
        raw.select(present_text("product").alias("product"), "received_at")
        .where(F.col("product").isNotNull())
        .withColumn("t", F.unix_micros("received_at"))
        .withColumn("bucket", F.floor(F.col("t") / F.lit(_MICROS_PER_HOUR)).cast("bigint"))
    )
    by_bucket = Window.partitionBy("product").orderBy("bucket")
    in_bucket = Window.partitionBy("product", "bucket").orderBy("t")

    buckets = (
        rows.groupBy("product", "bucket")
        .agg(F.max("t").alias("last_t"))
        .withColumn("prev_bucket_last_t", F.lag("last_t").over(by_bucket))
    )
    flagged = (
        rows.join(buckets.select("product", "bucket", "prev_bucket_last_t"), ["product", "bucket"])
        .withColumn("prev_t", F.coalesce(F.lag("t").over(in_bucket), F.col("prev_bucket_last_t")))
        .withColumn(
            "starts",
            F.when(F.col("prev_t").isNull() | (F.col("t") - F.col("prev_t") > gap_micros), 1).otherwise(0),
        )
        .withColumn("starts_so_far", F.sum("starts").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    )
    offsets = (
        flagged.groupBy("product", "bucket")
        .agg(F.sum("starts").alias("bucket_starts"))
        .withColumn(
            "starts_before",
            F.coalesce(F.sum("bucket_starts").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
    )
    numbered = flagged.join(offsets.select("product", "bucket", "starts_before"), ["product", "bucket"]).withColumn(
        "burst", F.col("starts_before") + F.col("starts_so_far")
    )
    return (
        numbered.groupBy("product", "burst")
        .agg(
            F.min("received_at").alias("burst_start"),
            F.max("received_at").alias("burst_end"),
            F.count(F.lit(1)).alias("complaints"),
        )
        .where(F.col("complaints") >= min_rows)
        .select("product", "burst_start", "burst_end", "complaints")
    )


def merged_bursts(runs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of one product that overlap or lie at most ``gap_minutes`` apart, made one."""
    by_start = Window.partitionBy("product").orderBy("burst_start", "burst_end")
    before = F.max("burst_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("burst_start") - F.unix_micros(before) > gap_minutes * 60_000_000
    return (
        runs.withColumn("starts", F.when(before.isNull() | apart, 1).otherwise(0))
        .withColumn("burst", F.sum("starts").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("product", "burst")
        .agg(F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("complaints").alias("complaints"))
        .drop("burst")
    )
