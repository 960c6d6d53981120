"""Response times beyond which customers rate the handling of a complaint worse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: Complaints that each side of a target has at least.
LEAST_COMPLAINTS = 5
#: Response times added up together; bounds the work of a window over one product's feature.
TOGETHER = 4096


@F.udf(BinaryType(), useArrow=False)
def _exact(apart, fast, slow):
    """Sorts like ``apart ** 2 / (fast * slow)``; different fractions of longs have different bytes."""
    return ((int(apart) ** 2 << 256) // (fast * slow)).to_bytes(66, "big")


def response_time_targets(complaints: DataFrame, least: int = LEAST_COMPLAINTS) -> DataFrame:
    """Per product and feature, the response time that best divides good from bad ratings.

    A target divides the complaints into fast ones, answered within it, and slow ones.  Each side
    has ``least`` complaints or more and the fast side the higher mean rating.  The best target
    leaves the smallest squared differences between ratings and their side's mean, the smallest
    such time on a tie.  Features without a target have no row.

    Complaints are added up per response time first.  Running totals go over bands of response
    times and then within each band, so a busy feature spreads over tasks.
    """
    keys = ["product_key", "feature"]
    band = F.floor(F.col("response_time") / F.lit(TOGETHER)).alias("band")
    times = complaints.groupBy(*keys, band, F.col("response_time").alias("target")).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    over = Window.partitionBy(*keys).orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    bands = times.groupBy(*keys, "band").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    bands = bands.select(
        *keys, "band", *(F.coalesce(F.sum(c).over(over), F.lit(0)).alias(f"{c}_before") for c in ("n", "total")), *(F.sum(c).over(whole).alias(f"{c}_all") for c in ("n", "total"))
    )
    within = Window.partitionBy(*keys, "band").orderBy("target")
    running = times.select(*keys, "band", "target", *(F.sum(c).over(within).alias(c) for c in ("n", "total"))).join(bands, [*keys, "band"])
    fast, fast_total = F.col("n") + F.col("n_before"), F.col("total") + F.col("total_before")
    splits = running.select(
        *keys, "target", fast.alias("fast"), fast_total.alias("fast_total"), (F.col("n_all") - fast).alias("slow"), (F.col("total_all") - fast_total).alias("slow_total")
    ).where((F.col("fast") >= least) & (F.col("slow") >= least))
    # The squared differences shrink by the means' distance squared, weighted with both sides' sizes.
    long = lambda c: F.col(c).cast("decimal(19,0)")
    splits = splits.withColumn("apart", long("fast_total") * long("slow") - long("slow_total") * long("fast")).where("apart > 0")
    # Filters may run in any order, so the division has to bear an empty side.
    gain = F.try_divide(F.pow(F.col("apart").cast("double"), F.lit(2)), F.col("fast").cast("double") * F.col("slow"))
    splits = splits.withColumn("gain", gain)
    most = splits.groupBy(*keys).agg(F.max("gain").alias("most"))
    # Only targets too close for doubles to tell apart are compared exactly.
    near = splits.join(most, keys).where(F.col("gain") >= F.col("most") * (1 - 1e-9))
    order = F.struct(_exact("apart", "fast", "slow").alias("gain"), (-F.col("target").cast("bigint")).alias("less"))
    best = near.groupBy(*keys).agg(F.max_by(F.struct("target", "fast", "slow", "fast_total", "slow_total"), order).alias("best"))
    return best.select(
        *keys, "best.target", F.col("best.fast").alias("fast_complaints"), F.col("best.slow").alias("slow_complaints"),
        (F.col("best.fast_total") / F.col("best.fast")).alias("fast_rating"), (F.col("best.slow_total") / F.col("best.slow")).alias("slow_rating"),
    )
