"""Data-quality jobs over the raw complaint feed and the lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from complaintlens.operators import quality
from complaintlens.sources import tables


def duplicate_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Rows occurring more than once, identical in every column, with their copies."""
    return quality.duplicate_complaints(tables.complaint_records(spark, folder))


def redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """File lines delivered more than once with differing content."""
    return quality.redelivered_lines(tables.complaint_records(spark, folder))


def source_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: rows, repeats, receipt times and rejects per report."""
    return quality.source_file_quality(tables.complaint_records(spark, folder))


def lookup_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup keys carrying more than one distinct value."""
    return quality.lookup_key_conflicts(
        tables.active_customer_counts(spark, folder), tables.service_cost_rates(spark, folder)
    )


def product_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Product spellings differing only in case or surrounding white space."""
    return quality.product_name_variants(tables.complaint_records(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint rows received 30 or more days after their month ended."""
    return quality.late_arrivals(tables.complaint_records(spark, folder), 30)
