"""Input tables as delivered: raw, all-text complaint data in Parquet.

Each reader takes the folder holding the tables and returns the raw table with
an explicit schema; no typing or cleaning happens here (see
``complaintlens.operators.ingest``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COMPLAINT_FIELDS = (
    "complaint_id",
    "date_text",
    "mode",
    "product",
    "feature",
    "response_time",
    "rating",
)

RAW_COMPLAINTS = StructType(
    [StructField(name, StringType()) for name in COMPLAINT_FIELDS]
    + [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("received_at", TimestampType()),
    ]
)

RAW_ACTIVE_CUSTOMERS = StructType(
    [
        StructField("product", StringType()),
        StructField("active_customers", StringType()),
        StructField("month_text", StringType()),
    ]
)

RAW_SERVICE_COSTS = StructType(
    [
        StructField("product", StringType()),
        StructField("feature", StringType()),
        StructField("unit_cost", StringType()),
    ]
)

UPLOAD_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

REPORT_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("session_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("menu_option", StringType()),
        StructField("product_text", StringType()),
        StructField("month_text", StringType()),
        StructField("rate_text", StringType()),
    ]
)

COMPLAINT_CUSTOMERS = StructType([StructField("complaint_id", StringType()), StructField("customer_id", LongType())])

CHANNEL_CUSTOMERS = StructType([StructField(name, StringType()) for name in ("product", "mode", "active_customers", "month_text")])

SCHEMAS = {
    "complaint_customers": COMPLAINT_CUSTOMERS,
    "channel_customer_counts": CHANNEL_CUSTOMERS,
    "complaint_records": RAW_COMPLAINTS,
    "active_customer_counts": RAW_ACTIVE_CUSTOMERS,
    "service_cost_rates": RAW_SERVICE_COSTS,
    "upload_lines": UPLOAD_LINES,
    "report_requests": REPORT_REQUESTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table by name with its explicit schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def complaint_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "complaint_records")


def active_customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "active_customer_counts")


def service_cost_rates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "service_cost_rates")


def upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_lines")


def report_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_requests")


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read an input table as a file stream.

    A glob is used so that a table stored as a single file and a table stored
    as a folder of files are both picked up; new files arriving later become
    new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(folder, name) + "*")
