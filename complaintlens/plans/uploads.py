"""Jobs over uploaded complaint files: parse, validate, type and store.

``upload_files_to_store`` appends each load under its own ``load_id`` folder
and records the load in a manifest only after the rows are written; readers
take only committed loads.  A stopped load is thus invisible and its files are
loaded again on the next run, while a committed file is never loaded twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.operators import ingest
from complaintlens.session import new_work_dir
from complaintlens.sources import tables, uploads

STORED_COLUMNS = (
    "complaint_id",
    "month",
    "mode",
    "product",
    "feature",
    "response_time",
    "rating",
    "source_file",
    "line_no",
)


def parse_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded complaint lines parsed by position into the seven text fields."""
    return uploads.parse_upload_lines(tables.upload_lines(spark, folder))


def malformed_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded lines that are not well-formed seven-field records, with the reason."""
    return uploads.malformed_upload_lines(tables.upload_lines(spark, folder))


def typed_upload_rows(parsed: DataFrame) -> DataFrame:
    """Parsed upload fields typed with the complaint rules (no receipt time yet)."""
    raw = parsed.withColumnRenamed("file_name", "source_file").withColumn(
        "received_at", F.lit(None).cast("timestamp")
    )
    return ingest.typed_complaints(raw).select(*STORED_COLUMNS)


def _committed(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{store}/manifest")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":  # no load committed yet
            return None
        raise


def load_uploads(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Append the files of ``lines`` not loaded before; return the stored table."""
    load_id = uuid.uuid4().hex
    manifest = _committed(spark, store)
    new_lines = lines
    if manifest is not None:
        new_lines = lines.join(
            manifest.select(F.col("file_name")).distinct(), "file_name", "left_anti"
        )
    parsed = uploads.parse_upload_lines(new_lines)
    typed = typed_upload_rows(parsed).withColumn("load_id", F.lit(load_id))
    (
        typed.hint("rebalance", "month")
        .write.mode("append")
        .partitionBy("load_id", "month")
        .parquet(f"{store}/complaints")
    )
    (
        uploads.malformed_upload_lines(new_lines)
        .withColumn("load_id", F.lit(load_id))
        .write.mode("append")
        .partitionBy("load_id")
        .parquet(f"{store}/malformed")
    )
    # Commit: the load becomes visible once its files are in the manifest.
    (
        new_lines.select("file_name")
        .distinct()
        .withColumn("load_id", F.lit(load_id))
        .write.mode("append")
        .parquet(f"{store}/manifest")
    )
    return stored_uploads(spark, store)


def stored_uploads(spark: SparkSession, store: str) -> DataFrame:
    """The stored complaint rows of committed loads."""
    committed = spark.read.parquet(f"{store}/manifest").select("load_id").distinct()
    rows = spark.read.parquet(f"{store}/complaints")
    return rows.join(committed, "load_id", "left_semi").select(*STORED_COLUMNS)


def stored_malformed(spark: SparkSession, store: str) -> DataFrame:
    """The malformed lines of committed loads, with the reason."""
    committed = spark.read.parquet(f"{store}/manifest").select("load_id").distinct()
    return spark.read.parquet(f"{store}/malformed").join(committed, "load_id", "left_semi").drop("load_id")


def upload_files_to_store(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Parse, type and append uploaded complaint files to the stored complaint table."""
    return load_uploads(spark, tables.upload_lines(spark, folder), store or new_work_dir(spark, "uploads"))
