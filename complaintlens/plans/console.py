"""Console jobs: replay sessions and answer the requests they served."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.operators import console, features, modes, reviews, stability
from complaintlens.operators.ingest import feature_complaints, mode_complaints, stability_complaints
from complaintlens.plans.inputs import active_customers, service_costs, typed_complaints, undated_complaints
from complaintlens.sources import tables
from complaintlens.sources.store import stored

def _replay(spark: SparkSession, folder: str) -> DataFrame:
    return console.session_replay(tables.report_requests(spark, folder))


def console_session_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every request's outcome: served, settings changed, ended or after the end."""
    return _replay(spark, folder).select("request_id", "session_id", "seq", "option", "status", "rate_pct")


def serve_feature_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each served feature request with its slice of the feature report.

    A slice is one whole (product_key, month) group of the report, so only
    the complaint rows of requested groups are aggregated: the rows are
    semi-joined to the (few) distinct requested keys first.
    """
    requests = stored(console.served(_replay(spark, folder), 2).where(F.col("month_arg").isNotNull()), "feature-requests")
    keys = requests.select(F.col("product_arg").alias("product_key"), F.col("month_arg").alias("month")).distinct()
    rows = feature_complaints(typed_complaints(spark, folder)).join(keys, ["product_key", "month"], "left_semi")
    report = features.feature_report_from_averages(features.feature_averages(rows), service_costs(spark, folder))
    joined = requests.join(
        report,
        (report["product_key"] == requests["product_arg"]) & (report["month"] == requests["month_arg"]),
    )
    return joined.select("request_id", *features.REPORT_COLUMNS)


def serve_mode_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each served channel request with the ranking rows of its product.

    Priorities are ranked among all spellings of a product that lower-case
    alike, so the rows of requested products (in any spelling) are selected
    before aggregation and ranked as whole groups.
    """
    requests = console.served(_replay(spark, folder), 3)
    keys = requests.select(F.col("product_arg").alias("product_key")).distinct()
    rows = (
        mode_complaints(typed_complaints(spark, folder))
        .withColumn("product_key", F.lower("product"))
        .join(keys, "product_key", "left_semi")
    )
    report = modes.rank_modes(modes.mode_ratings(rows)).select(*modes.REPORT_COLUMNS)
    joined = requests.join(report, F.lower(report["product"]) == requests["product_arg"])
    return joined.select("request_id", "product", "mode", "avg_rating", "priority")


def stability_request_summary(spark: SparkSession, folder: str) -> DataFrame:
    """For every served stability request, the stability report summarized at its rate."""
    requests = console.served(_replay(spark, folder), 1).select("request_id", "rate_pct")
    baseline = stability.complaint_baseline(typed_complaints(spark, folder), active_customers(spark, folder))
    summary = stability.summary_at_rates(baseline, requests.select("rate_pct"))
    return requests.join(summary, "rate_pct").select("request_id", "rate_pct", *stability.SUMMARY_COLUMNS)


def request_selection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints each served feature or channel request selects, and what that means."""
    replay = _replay(spark, folder)
    typed = typed_complaints(spark, folder)
    feature_counts = feature_complaints(typed).groupBy("product_key", "month").agg(F.count(F.lit(1)).alias("n"))
    mode_counts = (
        mode_complaints(typed)
        .groupBy(F.lower("product").alias("product_key"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    feature_requests = console.served(replay, 2)
    fr = feature_requests.join(
        feature_counts,
        (feature_counts["product_key"] == feature_requests["product_arg"])
        & (feature_counts["month"] == feature_requests["month_arg"]),
        "left",
    ).select("request_id", "option", "month_arg", F.coalesce("n", F.lit(0)).alias("matching"))
    mode_requests = console.served(replay, 3)
    mr = mode_requests.join(
        mode_counts, mode_counts["product_key"] == mode_requests["product_arg"], "left"
    ).select("request_id", "option", F.lit(True).alias("month_ok"), F.coalesce("n", F.lit(0)).alias("matching"))
    fr = fr.select("request_id", "option", F.col("month_arg").isNotNull().alias("month_ok"), "matching")
    both = fr.unionByName(mr)
    outcome = (
        F.when(~F.col("month_ok"), "invalid_month")
        .when(F.col("matching") > 0, "results")
        .otherwise("no_match")
    )
    return both.select(
        "request_id",
        "option",
        F.when(F.col("month_ok"), F.col("matching")).otherwise(F.lit(0)).cast("bigint").alias("matching"),
        outcome.alias("outcome"),
    )


def _served_reports(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.served_reports(console.session_replay(tables.report_requests(spark, folder), keep=("requested_at",)))


def complaint_review_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Each complaint with the console reports on its product before and after it came."""
    complaints = undated_complaints(spark, folder).where("product is not null")
    return reviews.complaint_review_lag(complaints, _served_reports(spark, folder))


def session_data_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Console sessions with the complaints that arrived between their reports."""
    return reviews.session_data_changes(_served_reports(spark, folder), stability_complaints(typed_complaints(spark, folder)))


def outdated_report_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Served feature reports whose advice changed through complaints that arrived later."""
    times = tables.report_requests(spark, folder).select("request_id", "requested_at")
    requests = console.served(_replay(spark, folder), 2).where("month_arg is not null").join(times, "request_id")
    requests = stored(requests.select("request_id", "requested_at", F.col("product_arg").alias("product_key"), F.col("month_arg").alias("month")), "answered-requests")
    return reviews.outdated_report_answers(requests, feature_complaints(typed_complaints(spark, folder)), service_costs(spark, folder))
