"""Distributions, correlations, sketches and sampling over complaints.

Every aggregate here is mergeable (counts, sums, moments, HyperLogLog++,
quantile summaries), so Spark computes it with a partial aggregate on each
partition and a small final merge: a product holding a large share of the
rows costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.functions import product_key
from complaintlens.operators.ingest import (
    TYPED_COLUMNS,
    feature_complaints,
    stability_complaints,
)


def rating_distribution(typed: DataFrame) -> DataFrame:
    """Complaints per (product_key, rating value) and their share of the product."""
    rows = typed.where(F.col("product").isNotNull() & F.col("rating").isNotNull())
    counts = rows.groupBy(product_key("product").alias("product_key"), "rating").agg(
        F.count(F.lit(1)).alias("complaints")
    )
    return counts.withColumn("share", F.col("complaints") / F.sum("complaints").over(Window.partitionBy("product_key")))


def rating_response_correlation(typed: DataFrame) -> DataFrame:
    """Pearson correlation of response time and rating per product_key.

    NULL with fewer than two rows or when either variable has no spread.
    """
    rows = feature_complaints(typed)
    agg = rows.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.covar_pop("response_time", "rating").alias("cov"),
        F.stddev_pop("response_time").alias("sd_t"),
        F.stddev_pop("rating").alias("sd_r"),
    )
    # Central moments are merged with a numerically stable update; the ratio
    # is taken only where both spreads are positive.
    ok = (F.col("complaints") >= 2) & (F.col("sd_t") > 0) & (F.col("sd_r") > 0)
    r = F.try_divide(F.col("cov"), F.col("sd_t") * F.col("sd_r"))
    return agg.select("product_key", "complaints", F.when(ok, r).alias("correlation"))


def response_time_quantiles(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of response time per product_key.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most n / accuracy, and always returns values of the group.
    """
    rows = typed.where(F.col("product").isNotNull() & F.col("response_time").isNotNull())
    q = F.percentile_approx("response_time", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(product_key("product").alias("product_key")).agg(
        F.count(F.lit(1)).alias("complaints"), q.alias("q")
    ).select(
        "product_key",
        "complaints",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_distinct_complaint_ids(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct complaint ids per (product, month), with exact row counts.

    HyperLogLog++ with a 1% relative standard deviation; the estimate is capped
    by the row count, which can never be exceeded.
    """
    return (
        stability_complaints(typed)
        .groupBy("product", "month")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.approx_count_distinct("complaint_id", rsd).alias("approx_ids"),
        )
        .select("product", "month", "row_count", F.least("approx_ids", "row_count").alias("distinct_ids"))
    )


def frequent_features(typed: DataFrame, support: float = 0.05) -> DataFrame:
    """Per month, features drawing at least ``support`` of the month's complaints.

    Counts per (month, feature) are mergeable and bounded by features x months,
    so the heavy hitters are found from exact counts in one aggregate plus a
    window over the already-small per-month table.
    """
    rows = feature_complaints(typed)
    counts = rows.groupBy("month", "feature").agg(F.count(F.lit(1)).alias("est_count"))
    total = F.sum("est_count").over(Window.partitionBy("month"))
    return (
        counts.withColumn("n", total)
        .where(F.col("est_count") >= F.lit(support) * F.col("n"))
        .select("month", "feature", "est_count")
    )


#: Equal rows whose keys are held at once.
_COPIES = 1 << 16


def stratified_sample(typed: DataFrame, k: int = 100, seed: int = 42) -> DataFrame:
    """Up to ``k`` rows per product_key, uniformly at random without replacement.

    Each row gets a key hashed from the seed, its values and, for equal rows, a
    running number, so the same rows are drawn however the input is split; the ``k``
    smallest keys per product are kept.  Equal rows are counted before the shuffle and only
    their ``k`` smallest keys are made rows again.  The filter on ``row_number`` lets Spark take a
    partial top-k of every partition, so a hot product ships at most ``k`` rows of each.
    """
    rows = typed.where(F.col("product").isNotNull())
    w = Window.partitionBy("product_key").orderBy("_u")
    copies = F.sequence("_first", F.least(F.col("_n"), F.col("_first") + (_COPIES - 1)))
    keys = F.transform(copies, lambda copy: F.xxhash64("_row", copy.cast("int")))
    return (
        rows.groupBy(*TYPED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("product_key", product_key("product"))
        .withColumn("_row", F.xxhash64(F.lit(seed), *TYPED_COLUMNS))
        .withColumn("_first", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"), F.lit(_COPIES))))
        .withColumn("_u", F.explode(F.slice(F.array_sort(keys), 1, k)))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .select("product_key", *TYPED_COLUMNS)
    )
