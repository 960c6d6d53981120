"""Jobs about the customers behind the complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.functions import present_text
from complaintlens.operators import chains, customers, ingest
from complaintlens.plans.inputs import typed_complaints
from complaintlens.session import new_work_dir
from complaintlens.sources import tables
from complaintlens.streaming.feeds import latest_version


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "complaint_customers")


def _linked(spark: SparkSession, folder: str) -> DataFrame:
    lines = latest_version(tables.complaint_records(spark, folder), "product")
    texts = [present_text(c).alias(c) for c in ("complaint_id", "product", "mode")]
    return chains.linked_complaints(lines.select("source_file", "line_no", "received_at", *texts), _links(spark, folder))


def repeat_complainants(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who complained and those who came back within three months."""
    return customers.repeat_complainants(typed_complaints(spark, folder), _links(spark, folder))


def time_to_next_complaint(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, the share of customers who complain about the same product again within so many days."""
    until = tables.complaint_records(spark, folder).agg(F.max("received_at").alias("end"))
    return chains.time_to_next_complaint(_linked(spark, folder), until, chains.bucket_width(_links(spark, folder)))


def channel_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent ways through the support channels of customers who complain about a product again."""
    return chains.channel_paths(_linked(spark, folder), long_chains=chains.bucket_width(_links(spark, folder)) is not None)


def trouble_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Products after which customers go on to complain about other products."""
    return chains.trouble_sources(_linked(spark, folder), width=chains.bucket_width(_links(spark, folder)))


def features_complained_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of features that the same customers complain about."""
    return customers.features_complained_together(typed_complaints(spark, folder), _links(spark, folder))


def complainants_by_period(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Different customers who complained about a product in any span of months.

    The complaints' summaries are added to those under ``store``, and the spans are answered
    from all of them.  So the next month's complaints need a run over these alone.
    """
    store = store or new_work_dir(spark, "customer-summaries")
    customers.customer_summaries(typed_complaints(spark, folder), _links(spark, folder)).write.mode("append").parquet(store)
    return customers.complainants_by_period(spark.read.parquet(store))
