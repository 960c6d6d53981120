"""Feature support: which feature earns the best rating for its service cost.

Per (product_key, month, feature): mean rating, mean response time, the unit
cost of servicing it (``default_cost`` without a cost row), the service cost
``avg_response_time x unit_cost``, rating per cost, the deviation of rating
and cost from the product's monthly means, and the best feature.

Plan shape: the complaints are aggregated to (product_key, month, feature)
first (partial aggregation absorbs a hot product), then left-joined to the
small cost lookup, then a window partitioned by (product_key, month) computes
the means and the top feature over a handful of rows per partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.functions import month_index, parse_month_argument, two_decimals_text
from complaintlens.operators.ingest import feature_complaints

REPORT_COLUMNS = (
    "product_key",
    "month",
    "feature",
    "avg_rating",
    "avg_cost",
    "rating_per_cost",
    "rating_shortfall_pct",
    "cost_excess_pct",
    "is_best",
)


def for_product_key(df: DataFrame, product: str | None, column: str = "product_key") -> DataFrame:
    """Rows whose lower-cased product equals the trimmed, lower-cased argument."""
    if product is None:
        return df
    return df.where(F.col(column) == F.lower(F.lit(product.strip(" "))))


def for_month(df: DataFrame, month: str | _dt.date | None) -> DataFrame:
    """Rows of one month, given as a date or as ``M/yy`` text (trimmed)."""
    if month is None:
        return df
    if not isinstance(month, _dt.date):
        month = parse_month_argument(month)
    return df.where(F.col("month") == F.lit(month))


def feature_averages(rows: DataFrame) -> DataFrame:
    """Mean rating and response time, and the complaint count, per feature."""
    return rows.groupBy("product_key", "month", "feature").agg(
        F.avg("rating").alias("avg_rating"),
        F.avg("response_time").alias("avg_response_time"),
        F.count(F.lit(1)).alias("complaints"),
        F.sum(F.col("response_time").cast("bigint")).alias("sum_response_time"),
    )


def with_unit_cost(features: DataFrame, costs: DataFrame, default_cost: int = 10) -> DataFrame:
    """Left join on (product_key, feature); no cost row means ``default_cost``.

    ``has_cost`` tells which rows found a cost row.
    """
    return (
        features.join(costs.withColumn("has_cost", F.lit(True)), ["product_key", "feature"], "left")
        .withColumn("has_cost", F.coalesce(F.col("has_cost"), F.lit(False)))
        .withColumn("unit_cost", F.coalesce(F.col("unit_cost"), F.lit(int(default_cost))))
    )


def service_cost(avg_response_time: Column, unit_cost: Column) -> Column:
    """Cost of servicing a feature: mean response time x cost per unit of it."""
    return avg_response_time * unit_cost


def rating_per_cost(avg_rating: Column, avg_cost: Column) -> Column:
    """Ratio of the averages; NULL when the cost is 0."""
    return F.when(avg_cost != 0, avg_rating / avg_cost)


def _pct(num: Column, den: Column) -> Column:
    return F.round(F.when(den != 0, num / den * 100), 6)


def rating_shortfall_pct(rating: Column, mean: Column) -> Column:
    """``(mean - rating) / mean x 100``, 6 decimals; positive is worse, NULL on a zero mean."""
    return _pct(mean - rating, mean)


def cost_excess_pct(cost: Column, mean: Column) -> Column:
    """``(cost - mean) / mean x 100``, 6 decimals; positive is worse, NULL on a zero mean."""
    return _pct(cost - mean, mean)


def _group() -> Window:
    return Window.partitionBy("product_key", "month")


def with_product_means(features: DataFrame) -> DataFrame:
    """``mean_rating`` and ``mean_cost``: unweighted means over a product's features in a month."""
    w = _group()
    return features.withColumn("mean_rating", F.avg("avg_rating").over(w)).withColumn(
        "mean_cost", F.avg("avg_cost").over(w)
    )


def with_deviations(features: DataFrame) -> DataFrame:
    """Rating shortfall and cost excess of each feature against its product's means."""
    means = with_product_means(features)
    return means.withColumn(
        "rating_shortfall_pct", rating_shortfall_pct(F.col("avg_rating"), F.col("mean_rating"))
    ).withColumn("cost_excess_pct", cost_excess_pct(F.col("avg_cost"), F.col("mean_cost")))


def best_feature(features: DataFrame) -> DataFrame:
    """Flag ``is_best``: the highest rating per cost above 0 in each (product_key, month).

    A feature with zero cost and a positive rating scores infinitely high; ties
    go to the smallest feature name by byte order.  Spark evaluates the
    ``row_number`` over each small group after one shuffle on its key.
    """
    score = F.when((F.col("avg_cost") == 0) & (F.col("avg_rating") > 0), F.lit(float("inf"))).otherwise(
        F.col("rating_per_cost")
    )
    order = _group().orderBy(F.col("_score").desc_nulls_last(), F.col("feature").asc())
    return (
        features.withColumn("_score", score)
        .withColumn("is_best", (F.row_number().over(order) == 1) & F.coalesce(F.col("_score") > 0, F.lit(False)))
        .drop("_score")
    )


def hot_spots(report: DataFrame) -> DataFrame:
    """Features rated below (``low_rating``) or costing above (``high_cost``) the means.

    Both tests are strict; a NULL deviation is neither.  The best feature can
    be a hot spot too.
    """
    low = F.coalesce(F.col("rating_shortfall_pct") > 0, F.lit(False))
    high = F.coalesce(F.col("cost_excess_pct") > 0, F.lit(False))
    return (
        report.withColumn("low_rating", low)
        .withColumn("high_cost", high)
        .where(F.col("low_rating") | F.col("high_cost"))
    )


def feature_report(
    typed: DataFrame,
    costs: DataFrame,
    product: str | None = None,
    month: str | _dt.date | None = None,
    default_cost: int = 10,
) -> DataFrame:
    """The feature report; ``product`` and ``month`` select a slice of it.

    The filters select whole (product_key, month) groups before aggregation,
    so the slice equals the same rows of the full report.
    """
    rows = for_month(for_product_key(feature_complaints(typed), product), month)
    return feature_report_from_averages(feature_averages(rows), costs, default_cost)


def feature_report_from_averages(
    averages: DataFrame, costs: DataFrame, default_cost: int = 10, columns: tuple[str, ...] = REPORT_COLUMNS
) -> DataFrame:
    """The feature report from per-feature averages (``avg_rating``, ``avg_response_time``)."""
    joined = with_unit_cost(averages, costs, default_cost)
    costed = joined.withColumn("avg_cost", service_cost(F.col("avg_response_time"), F.col("unit_cost"))).withColumn(
        "rating_per_cost", rating_per_cost(F.col("avg_rating"), F.col("avg_cost"))
    )
    return best_feature(with_deviations(costed)).select(*columns)


def selection_size(typed: DataFrame, product: str, month: str | _dt.date | None = None) -> DataFrame:
    """Complaints the feature report would use for a product (and month).

    Tells an unknown product or month (0) from a real, possibly empty-looking,
    result.
    """
    rows = for_month(for_product_key(feature_complaints(typed), product), month)
    return rows.agg(F.count(F.lit(1)).alias("matching"))


def hot_spot_findings(report: DataFrame) -> DataFrame:
    """A sentence per feature rated below or costing above its product's monthly mean."""
    finding = F.concat_ws(
        ", ",
        F.when(
            F.col("low_rating"),
            F.concat(F.col("feature"), F.lit(" is rated "), two_decimals_text("rating_shortfall_pct"), F.lit("% less than average")),
        ),
        F.when(
            F.col("high_cost"),
            F.concat(F.col("feature"), F.lit(" costs "), two_decimals_text("cost_excess_pct"), F.lit("% more than average")),
        ),
    )
    return hot_spots(report).select(
        "product_key", "month", "feature", "low_rating", "high_cost", finding.alias("finding")
    )


def hot_spot_frequency(report: DataFrame) -> DataFrame:
    """Per (product_key, feature): months reported, rated low, costing high, best."""
    return report.groupBy("product_key", "feature").agg(
        F.count(F.lit(1)).alias("months"),
        F.count(F.when(F.col("rating_shortfall_pct") > 0, 1)).alias("months_low_rating"),
        F.count(F.when(F.col("cost_excess_pct") > 0, 1)).alias("months_high_cost"),
        F.count(F.when(F.col("is_best"), 1)).alias("months_best"),
    )


def best_feature_changes(report: DataFrame) -> DataFrame:
    """Months whose best feature differs from the best of the calendar month before."""
    best = report.where(F.col("is_best")).select("product_key", "month", F.col("feature").alias("best"))
    w = Window.partitionBy("product_key").orderBy(month_index("month")).rangeBetween(-1, -1)
    return (
        best.withColumn("previous_best", F.max("best").over(w))
        .where(F.col("previous_best").isNotNull() & (F.col("previous_best") != F.col("best")))
        .select("product_key", "month", "previous_best", "best")
    )


def cost_coverage(typed: DataFrame, costs: DataFrame) -> DataFrame:
    """Complaint features against cost rows: matched, costed by default, or unused."""
    counted = feature_complaints(typed).groupBy("product_key", "feature").agg(F.count(F.lit(1)).alias("complaints"))
    joined = counted.join(costs, ["product_key", "feature"], "full")
    status = (
        F.when(F.col("complaints").isNotNull() & F.col("unit_cost").isNotNull(), "matched")
        .when(F.col("complaints").isNotNull(), "default_cost")
        .otherwise("unused_cost")
    )
    return joined.select(
        "product_key",
        "feature",
        F.coalesce(F.col("complaints"), F.lit(0)).alias("complaints"),
        "unit_cost",
        status.alias("status"),
    )


def _costed_features(typed: DataFrame, costs: DataFrame, default_cost: int) -> DataFrame:
    return with_unit_cost(feature_averages(feature_complaints(typed)), costs, default_cost).withColumn(
        "total_cost", F.col("sum_response_time") * F.col("unit_cost").cast("bigint")
    )


def service_cost_totals(typed: DataFrame, costs: DataFrame, default_cost: int = 10) -> DataFrame:
    """Total cost of servicing complaints per (product_key, month)."""
    return (
        _costed_features(typed, costs, default_cost)
        .groupBy("product_key", "month")
        .agg(
            F.sum("complaints").cast("bigint").alias("complaints"),
            F.sum("total_cost").cast("bigint").alias("total_cost"),
            F.count(F.lit(1)).alias("features"),
            F.coalesce(F.sum(F.when(~F.col("has_cost"), F.col("complaints"))), F.lit(0)).cast("bigint").alias("default_costed"),
        )
    )


def costliest_features(typed: DataFrame, costs: DataFrame, top: int = 3, default_cost: int = 10) -> DataFrame:
    """The ``top`` features with the highest total service cost per product_key."""
    totals = (
        _costed_features(typed, costs, default_cost)
        .groupBy("product_key", "feature")
        .agg(F.sum("total_cost").cast("bigint").alias("total_cost"))
    )
    w = Window.partitionBy("product_key").orderBy(F.col("total_cost").desc(), F.col("feature").asc())
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)


def feature_cost_trend(report: DataFrame) -> DataFrame:
    """Service cost per complaint of each feature against the calendar month before.

    ``avg_cost`` (mean response time x unit cost) is the cost of servicing one
    complaint about the feature; ``change_pct`` compares it with the same
    feature's cost in the month just before, NULL without that month or with
    a zero cost then.
    """
    w = Window.partitionBy("product_key", "feature").orderBy(month_index("month")).rangeBetween(-1, -1)
    prev = F.col("prev_avg_cost")
    return (
        report.select("product_key", "month", "feature", "avg_cost")
        .withColumn("prev_avg_cost", F.max("avg_cost").over(w))
        .withColumn("change_pct", F.when(prev != 0, (F.col("avg_cost") - prev) / prev * 100))
    )


def rating_change_drivers(typed: DataFrame) -> DataFrame:
    """How much each feature moved its product's mean rating since the calendar month before.

    Months count if the product has complaints in the month before too.  A feature's
    ``contribution`` is its share of the complaints times the distance of its rating from the
    product's earlier mean, less the same for the earlier month.  So it grows with better
    ratings and with more complaints about well-rated features, and the contributions sum
    to ``rating_change``.
    """
    counts = feature_complaints(typed).groupBy("product_key", "month", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    # Every count stands in its own month and, as the earlier one, in the month after.
    nothing = F.lit(0).cast("bigint")
    own = F.struct("month", F.col("n").alias("n"), F.col("total").alias("total"), nothing.alias("prev_n"), nothing.alias("prev_total"))
    after = F.struct(
        F.add_months("month", 1).alias("month"), nothing.alias("n"), nothing.alias("total"), F.col("n").alias("prev_n"), F.col("total").alias("prev_total")
    )
    sums = ("n", "total", "prev_n", "prev_total")
    both = counts.select("product_key", "feature", F.explode(F.array(own, after)).alias("c")).select("product_key", "feature", "c.*")
    both = both.groupBy("product_key", "month", "feature").agg(*(F.sum(c).alias(c) for c in sums))
    for c in sums:
        both = both.withColumn(f"all_{c}", F.sum(c).over(_group()))
    before = F.col("all_prev_total") / F.col("all_prev_n")
    contribution = (F.col("total") - F.col("n") * before) / F.col("all_n") - (F.col("prev_total") - F.col("prev_n") * before) / F.col("all_prev_n")
    return both.where((F.col("all_n") > 0) & (F.col("all_prev_n") > 0)).select(
        "product_key",
        "month",
        "feature",
        F.col("n").alias("complaints"),
        F.col("prev_n").alias("prev_complaints"),
        F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("avg_rating"),
        F.when(F.col("prev_n") > 0, F.col("prev_total") / F.col("prev_n")).alias("prev_avg_rating"),
        (F.col("all_total") / F.col("all_n") - before).alias("rating_change"),
        contribution.alias("contribution"),
    )
