"""The three reports and the views derived from them, as jobs over a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.operators import causes, features, ingest, modes, restatements, shifts, stability, statistics, targets
from complaintlens.plans.inputs import active_customers, service_costs, typed_complaints, undated_complaints
from complaintlens.sources import tables
from complaintlens.sources.store import stored


# -- stability ---------------------------------------------------------------


def stability_report(spark: SparkSession, folder: str, rate_pct: int = 10) -> DataFrame:
    """Per product and month: complaints against the tolerated number."""
    return stability.stability_report(
        typed_complaints(spark, folder), active_customers(spark, folder), rate_pct
    )


def _baseline(spark: SparkSession, folder: str) -> DataFrame:
    return stability.complaint_baseline(typed_complaints(spark, folder), active_customers(spark, folder))


def stability_matrix(spark: SparkSession, folder: str, rate_pct: int = 10) -> DataFrame:
    """The stability ratio pivoted to one row per product and a column per month."""
    # The pivot asks for the months first: the small report is stored, not computed twice.
    return stability.stability_matrix(stored(stability_report(spark, folder, rate_pct), "stability-report"))


def report_axes(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted products and months of the stability report."""
    return stability.report_axes(stability_report(spark, folder))


def complaint_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Month-on-month change of complaints per product."""
    return stability.complaint_trend(stability_report(spark, folder))


def rolling_complaint_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints per product over the trailing three calendar months."""
    return stability.rolling_complaint_counts(stability_report(spark, folder), 3)


def year_over_year_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints against the same month a year earlier."""
    return stability.year_over_year(stability_report(spark, folder))


def yearly_stability(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly stability report rolled up to calendar years."""
    return stability.yearly_stability(stability_report(spark, folder))


def products_over_standard(spark: SparkSession, folder: str, rate_pct: int = 10) -> DataFrame:
    """Product-months above the tolerated number, with the excess."""
    return stability.products_over_standard(stability_report(spark, folder, rate_pct))


def baseline_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints without a customer baseline, or a baseline without complaints."""
    return stability.baseline_gaps(stability_report(spark, folder))


def over_standard_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive months above the standard."""
    return stability.over_standard_streaks(stability_report(spark, folder))


def complaint_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Product-months more than three standard deviations from the product's mean."""
    return stability.complaint_volume_anomalies(stability_report(spark, folder))


def rate_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Months ok and over the standard per product at rates 5, 10, 15 and 20."""
    return stability.rate_sensitivity(_baseline(spark, folder), (5, 10, 15, 20))


def min_rate_for_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest whole tolerated rate that would keep each month within the standard."""
    return stability.min_rate_for_standard(_baseline(spark, folder))


def complaints_per_thousand_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints per thousand active customers."""
    return stability.complaints_per_thousand(_baseline(spark, folder))


def complaint_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a product's complaints moved to a lasting new level."""
    return shifts.level_shifts(stability_report(spark, folder))


def breach_root_causes(spark: SparkSession, folder: str, rate_pct: int = 10) -> DataFrame:
    """For each month over the standard, the narrowest part of the complaints behind most of the rise."""
    return causes.breach_root_causes(typed_complaints(spark, folder), products_over_standard(spark, folder, rate_pct))


# -- features ----------------------------------------------------------------


def feature_report(
    spark: SparkSession,
    folder: str,
    product: str | None = None,
    month: str | None = None,
    default_cost: int = 10,
) -> DataFrame:
    """Per product, month and feature: rating, cost, deviations and the best feature."""
    return features.feature_report(
        typed_complaints(spark, folder), service_costs(spark, folder), product, month, default_cost
    )


def hot_spot_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences naming features rated below or costing above average."""
    return features.hot_spot_findings(feature_report(spark, folder))


def hot_spot_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Months each feature was rated low, cost high or was best."""
    return features.hot_spot_frequency(feature_report(spark, folder))


def best_feature_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose best feature differs from the month before."""
    return features.best_feature_changes(feature_report(spark, folder))


def cost_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint features against cost rates: matched, default-costed, unused."""
    return features.cost_coverage(typed_complaints(spark, folder), service_costs(spark, folder))


def service_cost_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total service cost per product and month."""
    return features.service_cost_totals(typed_complaints(spark, folder), service_costs(spark, folder))


def costliest_features(spark: SparkSession, folder: str) -> DataFrame:
    """The three costliest features per product over all months."""
    return features.costliest_features(typed_complaints(spark, folder), service_costs(spark, folder))


def feature_cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Service cost per complaint of each feature, month on month."""
    return features.feature_cost_trend(feature_report(spark, folder))


def rating_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Which features moved a product's mean rating since the month before."""
    return features.rating_change_drivers(typed_complaints(spark, folder))


# -- channels ----------------------------------------------------------------


def channel_mix_shift(spark: SparkSession, folder: str) -> DataFrame:
    """How each channel's share of a product's monthly complaints moves."""
    return modes.channel_mix_shift(typed_complaints(spark, folder))



def mode_report(spark: SparkSession, folder: str, product: str | None = None) -> DataFrame:
    """Support channels per product ranked by mean rating."""
    return modes.mode_report(undated_complaints(spark, folder), product)


def mode_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each product's complaints per channel."""
    return modes.mode_share(undated_complaints(spark, folder))


def monthly_mode_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Channels ranked by mean rating per product and month."""
    return modes.monthly_mode_ranking(typed_complaints(spark, folder))


def response_time_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Response time per product and channel."""
    return modes.response_time_by_mode(undated_complaints(spark, folder))


def complaint_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and ratings by product and channel with subtotals and a total."""
    return modes.complaint_rollup(undated_complaints(spark, folder))


# -- statistics --------------------------------------------------------------


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.rating_distribution(undated_complaints(spark, folder))


def rating_response_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.rating_response_correlation(typed_complaints(spark, folder))


def response_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.response_time_quantiles(undated_complaints(spark, folder))


def approx_distinct_complaint_ids(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.approx_distinct_complaint_ids(typed_complaints(spark, folder))


def frequent_features_approx(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.frequent_features(typed_complaints(spark, folder), 0.05)


def stratified_complaint_sample(spark: SparkSession, folder: str, k: int = 100, seed: int = 42) -> DataFrame:
    return statistics.stratified_sample(typed_complaints(spark, folder), k, seed)


# -- combined ----------------------------------------------------------------


def product_month_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One line per product and month: stability, best feature, hot spots, top channel.

    The feature and channel parts are first reduced to one row per
    (product_key, month) and per product, then left-joined to the report.
    """
    report = stability_report(spark, folder)
    feat = feature_report(spark, folder)
    per_month = feat.groupBy("product_key", "month").agg(
        F.max(F.when(F.col("is_best"), F.col("feature"))).alias("best_feature"),
        F.count(F.when((F.col("rating_shortfall_pct") > 0) | (F.col("cost_excess_pct") > 0), 1)).alias("hot_spots"),
    )
    # The best channel of an exact spelling is its row with the smallest priority.
    top_mode = (
        mode_report(spark, folder)
        .groupBy("product")
        .agg(F.min_by("mode", "priority").alias("top_mode"))
    )
    return (
        report.withColumn("product_key", F.lower("product"))
        .join(per_month, ["product_key", "month"], "left")
        .join(top_mode, ["product"], "left")
        .select(
            "product",
            "month",
            "actual",
            "stability_ratio",
            "status",
            "best_feature",
            F.coalesce(F.col("hot_spots"), F.lit(0)).alias("hot_spots"),
            "top_mode",
        )
    )


# -- channels, customers and late corrections -----------------------------------


def channel_complaint_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints per thousand users of a channel, per product, month and channel."""
    users = ingest.channel_customers_lookup(tables.read_table(spark, folder, "channel_customer_counts"))
    return modes.channel_complaint_rates(typed_complaints(spark, folder), users)


def faster_channel_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Which channel would answer a feature's complaints faster without being rated worse."""
    return modes.faster_channel_advice(undated_complaints(spark, folder))


def month_end_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Product-months whose count changed after closing through late or corrected lines."""
    return restatements.month_end_restatements(tables.complaint_records(spark, folder), active_customers(spark, folder))


def response_time_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and feature, the response time beyond which ratings get worse."""
    return targets.response_time_targets(ingest.feature_complaints(typed_complaints(spark, folder)))
