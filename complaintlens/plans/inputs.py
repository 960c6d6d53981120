"""The typed inputs every report job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from complaintlens.operators import ingest
from complaintlens.sources import tables


def typed_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.typed_complaints(tables.complaint_records(spark, folder))


def undated_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Typed complaints for reports over all months: the dates are not read."""
    return ingest.typed_complaints(tables.complaint_records(spark, folder), dated=False)


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.active_customers_lookup(tables.active_customer_counts(spark, folder))


def service_costs(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.service_costs_lookup(tables.service_cost_rates(spark, folder))
