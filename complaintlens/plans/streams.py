"""Streaming jobs over the complaint feed, as jobs over a table folder.

The feed is the complaint table read as a file stream; sinks and checkpoints
go to new folders under the session's shared storage unless given.  Each job
returns its final result once the available input has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.operators import bursts, stability
from complaintlens.plans.inputs import active_customers, service_costs
from complaintlens.session import new_work_dir
from complaintlens.sources import tables
from complaintlens.streaming import feeds


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.stream_table(spark, folder, "complaint_records")


def _dirs(spark: SparkSession, name: str, work: str | None) -> tuple[str, str]:
    base = work or new_work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def streaming_dedup(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The feed without exact repeats of earlier rows, appended to a stored table."""
    sink, ckpt = _dirs(spark, "dedup", work)
    return feeds.dedup_stream(spark, _feed(spark, folder), sink, ckpt)


def daily_intake_counts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Rows, files and stability rejects received per UTC day."""
    sink, ckpt = _dirs(spark, "daily_intake", work)
    return feeds.daily_intake_stream(spark, _feed(spark, folder), sink, ckpt)


def weekly_sliding_intake(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Complaints per product over seven-day windows sliding by a day."""
    sink, ckpt = _dirs(spark, "weekly_intake", work)
    return feeds.weekly_sliding_stream(spark, _feed(spark, folder), sink, ckpt)


def incremental_complaint_load(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Deliveries merged batch by batch into a table keyed by file and line."""
    sink, ckpt = _dirs(spark, "incremental_load", work)
    return feeds.incremental_load_stream(spark, _feed(spark, folder), sink, ckpt)


def live_feature_report(spark: SparkSession, folder: str, work: str | None = None, default_cost: int = 10) -> DataFrame:
    """The feature report kept current while files arrive, corrected lines replacing earlier ones."""
    sink, ckpt = _dirs(spark, "live_feature_report", work)
    return feeds.live_feature_report_stream(spark, _feed(spark, folder), service_costs(spark, folder), sink, ckpt, default_cost)


def streaming_complaint_counts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Complaints per product and month from the feed, late rows counted apart."""
    sink, ckpt = _dirs(spark, "complaint_counts", work)
    return feeds.complaint_counts_stream(spark, _feed(spark, folder), sink, ckpt)


def streaming_standard_breaches(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """One alert per product-month whose complaints exceed the tolerated number."""
    sink, ckpt = _dirs(spark, "breaches", work)
    expected = stability.with_stability(
        active_customers(spark, folder).withColumn("actual", F.lit(0)), 10
    ).select("product", "month", "expected")
    return feeds.standard_breaches_stream(spark, _feed(spark, folder), expected, sink, ckpt)


def complaint_bursts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Bursts of at least five complaints about one product, each within 30 minutes of the last.

    Read from the feed as a stream; ``complaint_bursts_batch`` gives the same
    result from the stored table in one batch job.
    """
    sink, ckpt = _dirs(spark, "bursts", work)
    return feeds.bursts_stream(spark, _feed(spark, folder), sink, ckpt)


def complaint_bursts_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts computed from the stored complaint table in one batch job."""
    return bursts.complaint_bursts(tables.complaint_records(spark, folder), 30, 5)
