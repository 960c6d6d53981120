"""Loading jobs: raw inputs into typed stored tables, rejects kept apart.

Stored tables go to the folder given by the caller, or to a new folder under
the session's shared storage (``spark.checkpoint.dir``).  Every write uses
Spark's overwrite mode through its commit protocol, so a rerun after a stop
replaces the table whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from complaintlens.operators import ingest, modes
from complaintlens.session import new_work_dir
from complaintlens.sources import csv_files, tables

TYPED_COMPLAINTS = StructType(
    [
        StructField("complaint_id", StringType()),
        StructField("month", DateType()),
        StructField("mode", StringType()),
        StructField("product", StringType()),
        StructField("feature", StringType()),
        StructField("response_time", IntegerType()),
        StructField("rating", IntegerType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("received_at", TimestampType()),
    ]
)

MODE_RATINGS = StructType(
    [StructField("product_mode", StringType()), StructField("avg_rating", DoubleType())]
)


def store_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored rows.

    Partitioned writes use a rebalance hint: adaptive execution splits a hot
    partition value over several tasks and merges small ones, so one large
    month neither lands in one task nor leaves many tiny files.
    """
    columns = df.columns
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*columns)


def ingest_complaints(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Typed complaint table, one row per input row, stored partitioned by month.

    Rows without a valid month are stored too, under the NULL partition.
    """
    typed = ingest.typed_complaints(tables.complaint_records(spark, folder))
    return store_table(spark, typed, store or new_work_dir(spark, "complaints"), ["month"])


def ingest_active_customers(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Active-customer lookup (one row per product and month) with its rejects stored apart."""
    raw = tables.active_customer_counts(spark, folder)
    base = store or new_work_dir(spark, "active_customers")
    store_table(spark, ingest.active_customer_rejects(raw), f"{base}/rejects")
    return store_table(spark, ingest.active_customers_lookup(raw), f"{base}/lookup")


def ingest_service_costs(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Service-cost lookup (one row per product_key and feature) with its rejects stored apart."""
    raw = tables.service_cost_rates(spark, folder)
    base = store or new_work_dir(spark, "service_costs")
    store_table(spark, ingest.service_cost_rejects(raw), f"{base}/rejects")
    return store_table(spark, ingest.service_costs_lookup(raw), f"{base}/lookup")


def complaint_rejects(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every complaint row a report cannot use, stored as a rejects table."""
    rejects = ingest.complaint_rejects(tables.complaint_records(spark, folder))
    return store_table(spark, rejects, store or new_work_dir(spark, "complaint_rejects"))


def load_inputs(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load all three inputs into typed stored tables; report rows read, stored, rejected."""
    base = store or new_work_dir(spark, "inputs")
    complaints = ingest_complaints(spark, folder, f"{base}/complaints")
    customers = ingest_active_customers(spark, folder, f"{base}/active_customers")
    costs = ingest_service_costs(spark, folder, f"{base}/service_costs")

    customer_rejects = spark.read.parquet(f"{base}/active_customers/rejects")
    cost_rejects = spark.read.parquet(f"{base}/service_costs/rejects")
    parts = [
        ("complaint_records", tables.complaint_records(spark, folder), "rows_read"),
        ("complaint_records", complaints, "rows_stored"),
        ("active_customer_counts", tables.active_customer_counts(spark, folder), "rows_read"),
        ("active_customer_counts", customers, "rows_stored"),
        ("active_customer_counts", customer_rejects, "rows_rejected"),
        ("service_cost_rates", tables.service_cost_rates(spark, folder), "rows_read"),
        ("service_cost_rates", costs, "rows_stored"),
        ("service_cost_rates", cost_rejects, "rows_rejected"),
    ]
    # One tagged row per input row, summed per table in a single aggregate.
    # It starts from a row of zeros per table, so an empty table is listed too.
    tagged = spark.createDataFrame(
        [(name, 0, 0, 0) for name in ("complaint_records", "active_customer_counts", "service_cost_rates")],
        "table_name string, rows_read int, rows_stored int, rows_rejected int",
    )
    for name, df, measure in parts:
        rows = df.select(
            F.lit(name).alias("table_name"),
            *[F.lit(1 if m == measure else 0).alias(m) for m in ("rows_read", "rows_stored", "rows_rejected")],
        )
        tagged = tagged.unionByName(rows)
    return tagged.groupBy("table_name").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in ("rows_read", "rows_stored", "rows_rejected")]
    )


def mode_ratings_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Mean rating per product and channel, stored as tab-separated text and read back."""
    lines = modes.mode_ratings_lines(ingest.typed_complaints(tables.complaint_records(spark, folder), dated=False))
    path = out or new_work_dir(spark, "mode_ratings")
    csv_files.write_mode_ratings(lines, path)
    return csv_files.read_tab_separated(spark, path, MODE_RATINGS)


def export_report_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The typed complaint table written as CSV with a header and read back unchanged."""
    typed = ingest.typed_complaints(tables.complaint_records(spark, folder))
    path = out or new_work_dir(spark, "complaints_csv")
    csv_files.export_csv(typed, path, overwrite=out is not None)
    return csv_files.read_csv(spark, path, TYPED_COMPLAINTS)
