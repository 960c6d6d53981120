"""Support channels ("modes"): which channels customers rate highest.

All channel views aggregate the complaint rows to the (product, mode) or
(product, month, mode) grain first; rankings then run as windows over those
few rows per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.functions import product_key
from complaintlens.operators.ingest import mode_complaints

REPORT_COLUMNS = ("product", "mode", "avg_rating", "priority")


def mode_ratings(typed: DataFrame) -> DataFrame:
    """Mean rating per exact (product, mode) over all months."""
    return (
        mode_complaints(typed)
        .groupBy("product", "mode")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("complaints"))
    )


def rank_modes(ratings: DataFrame) -> DataFrame:
    """Priority 1, 2, ... among spellings of a product that fold to the same lower case."""
    w = Window.partitionBy(F.lower("product")).orderBy(
        F.col("avg_rating").desc(), F.col("mode").asc(), F.col("product").asc()
    )
    return ratings.withColumn("priority", F.row_number().over(w))


def mode_report(typed: DataFrame, product: str | None = None) -> DataFrame:
    """Channels per product ranked by mean rating, best first.

    With ``product``, the rows of that product (any case) keep the priorities
    of the full report: a product is ranked by itself, so the others are left
    out before anything is counted.
    """
    return rank_modes(mode_ratings(for_product(typed, product))).select(*REPORT_COLUMNS)


def for_product(df: DataFrame, product: str | None) -> DataFrame:
    """Rows whose product, lower-cased, equals the trimmed, lower-cased argument."""
    if product is None:
        return df
    return df.where(F.lower("product") == F.lower(F.lit(product.strip(" "))))


def mode_share(typed: DataFrame) -> DataFrame:
    """Share of each product's complaints that came through each channel."""
    rows = typed.where(F.col("product").isNotNull() & F.col("mode").isNotNull())
    counts = rows.groupBy("product", "mode").agg(F.count(F.lit(1)).alias("complaints"))
    w = Window.partitionBy("product")
    return counts.withColumn("share", F.col("complaints") / F.sum("complaints").over(w))


def monthly_mode_ranking(typed: DataFrame) -> DataFrame:
    """Channels ranked by mean rating per product and month."""
    rows = mode_complaints(typed).where(F.col("month").isNotNull())
    agg = rows.groupBy("product", "month", "mode").agg(
        F.count(F.lit(1)).alias("complaints"), F.avg("rating").alias("avg_rating")
    )
    w = Window.partitionBy("product", "month").orderBy(F.col("avg_rating").desc(), F.col("mode").asc())
    return agg.withColumn("rank", F.row_number().over(w))


def response_time_by_mode(typed: DataFrame) -> DataFrame:
    """Volume, mean and worst response time per (product_key, mode)."""
    rows = typed.where(
        F.col("product").isNotNull() & F.col("mode").isNotNull() & F.col("response_time").isNotNull()
    )
    return rows.groupBy(product_key("product").alias("product_key"), "mode").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.avg("response_time").alias("avg_response_time"),
        F.max("response_time").alias("max_response_time"),
    )


def complaint_rollup(typed: DataFrame) -> DataFrame:
    """Counts and mean rating per (product_key, mode), per product_key, and in total.

    One ROLLUP aggregate produces all three levels in a single shuffle.
    """
    rows = typed.where(F.col("product").isNotNull() & F.col("mode").isNotNull()).select(
        product_key("product").alias("product_key"), "mode", "rating"
    )
    agg = rows.rollup("product_key", "mode").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("complaints"),
        F.avg("rating").alias("avg_rating"),
    )
    level = F.when(F.col("gid") == 0, "product_mode").when(F.col("gid") == 1, "product").otherwise("all")
    return agg.select(level.alias("level"), "product_key", "mode", "complaints", "avg_rating")


def mode_ratings_lines(typed: DataFrame) -> DataFrame:
    """``product_mode`` (product, ``_``, mode) and mean rating, for every product."""
    return mode_ratings(typed).select(
        F.concat_ws("_", "product", "mode").alias("product_mode"), "avg_rating"
    )


def channel_mix_shift(typed: DataFrame) -> DataFrame:
    """Each channel's share of a product's monthly complaints and its move since last month.

    Rows with a present product and channel and a valid month count; repeats
    count.  ``share_change`` is in percentage points against the same channel
    in the calendar month just before; when the channel had no complaints
    then but the product had, the earlier share is 0; when the product had no
    complaints that month at all, the change is NULL.
    """
    from complaintlens.functions import month_index

    rows = typed.where(F.col("product").isNotNull() & F.col("mode").isNotNull() & F.col("month").isNotNull())
    counts = rows.groupBy("product", "month", "mode").agg(F.count(F.lit(1)).alias("complaints"))
    totals = counts.groupBy("product", "month").agg(F.sum("complaints").alias("month_total"))
    shares = counts.join(totals, ["product", "month"]).withColumn(
        "share", F.col("complaints") / F.col("month_total")
    )
    prev_totals = totals.select(
        "product", F.add_months("month", 1).alias("month"), F.lit(True).alias("had_prev_month")
    )
    by_channel = Window.partitionBy("product", "mode").orderBy(month_index("month")).rangeBetween(-1, -1)
    prev_share = F.coalesce(F.max("share").over(by_channel), F.lit(0.0))
    return (
        shares.join(prev_totals, ["product", "month"], "left")
        .withColumn(
            "prev_share",
            F.when(F.col("had_prev_month"), prev_share),
        )
        .withColumn("share_change", (F.col("share") - F.col("prev_share")) * 100)
        .select("product", "month", "mode", "complaints", "share", "prev_share", "share_change")
    )


def channel_complaint_rates(typed: DataFrame, channel_customers: DataFrame) -> DataFrame:
    """Complaints per thousand customers who used a channel, per product, month and channel.

    Channels without customers have no rate and no row; those without complaints have rate 0.
    """
    counts = typed.where("product is not null and month is not null and mode is not null").groupBy("product", "month", "mode").agg(F.count(F.lit(1)).alias("n"))
    actual = F.coalesce("n", F.lit(0)).cast("bigint")
    return channel_customers.where("active_customers > 0").join(counts, ["product", "month", "mode"], "left").select(
        "product", "month", "mode", actual.alias("actual"), "active_customers", (actual * 1000.0 / F.col("active_customers")).alias("per_thousand")
    )


def faster_channel_advice(typed: DataFrame, min_complaints: int = 5) -> DataFrame:
    """Channels that answer slower than another one rated at least as high, with the time it would save.

    Of all channels rated as high or higher for a product's feature, a window finds the
    fastest; no channels are paired.
    """
    rows = typed.where("product is not null and feature is not null and mode is not null and response_time is not null and rating is not null")
    groups = (
        rows.groupBy(product_key("product").alias("product_key"), "feature", F.lower(F.trim("mode")).alias("channel"))
        .agg(F.count(F.lit(1)).alias("complaints"), F.avg("response_time").alias("avg_response_time"), F.avg("rating").alias("rating"))
        .where(F.col("complaints") >= min_complaints)
    )
    as_good = Window.partitionBy("product_key", "feature").orderBy(F.col("rating").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    fastest = F.min(F.struct("avg_response_time", (-F.col("rating")).alias("worse"), "channel")).over(as_good)
    saved = F.col("avg_response_time") - F.col("fastest.avg_response_time")
    return groups.withColumn("fastest", fastest).where(saved > 0).select(
        "product_key",
        "feature",
        "channel",
        "complaints",
        "avg_response_time",
        F.col("fastest.channel").alias("faster_channel"),
        F.col("fastest.avg_response_time").alias("faster_response_time"),
        (F.col("complaints") * saved).alias("time_saved"),
    )
