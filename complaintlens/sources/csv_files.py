"""CSV and tab-separated text in and out.

Exports are written by Spark's CSV writer, in files of bounded length with a header
line; fields holding the separator, a quote or a line break are quoted and
inner quotes doubled.  NULL is written as an empty unquoted field and an empty
string as ``""``, so the two stay apart when the files are read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"
#: Records per exported file.  One task reads a file back, since fields may hold line breaks.
FILE_RECORDS = 250_000

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str, overwrite: bool = False) -> str:
    """Write ``df`` as CSV files with a header line into folder ``path``."""
    (
        df.write.mode("overwrite" if overwrite else "errorifexists")
        .options(**_CSV_OPTIONS)
        .option("emptyValue", '""')
        .option("maxRecordsPerFile", FILE_RECORDS)
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by :func:`export_csv` back with an explicit schema.

    Multi-line mode keeps quoted line breaks inside their field.
    """
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        # An unquoted empty field is handed over as ``nullValue`` and a quoted
        # one as ``emptyValue``; a NUL sentinel for the former keeps Spark
        # from also turning the quoted empty string into NULL.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_tab_separated(df: DataFrame, path: str, overwrite: bool = True) -> str:
    """Tab-separated text, no header; replaces the folder's earlier output."""
    (
        df.write.mode("overwrite" if overwrite else "errorifexists")
        .option("sep", "\t")
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path


def read_tab_separated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


# -- the three inputs as CSV files ---------------------------------------------

_INPUT_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "enforceSchema": "true",
}


def _read_by_position(spark: SparkSession, path: str, names: list[str], escape: str = '"', multi_line: bool = False) -> DataFrame:
    """All-text columns named by position; the header line is skipped, never trusted.

    Permissive mode keeps short rows (missing fields NULL) and long rows
    (extra fields ignored).  ``multi_line`` allows line breaks in quoted fields; each file
    is then read by one task.
    """
    from pyspark.sql.types import StringType, StructField

    schema = StructType([StructField(n, StringType()) for n in names])
    return spark.read.schema(schema).options(**_INPUT_CSV_OPTIONS).option("escape", escape).option("multiLine", multi_line).csv(path)


def read_complaints(spark: SparkSession, path: str, escape: str = '"', multi_line: bool = False) -> DataFrame:
    """Complaint CSV files (Id, Date, Mode, Product, Feature, ResponseTime, Rating).

    Returns the raw complaint table: the seven text fields, the file each row
    came from as ``source_file``, and the file's modification time as
    ``received_at``.  CSV files carry no line numbers, so ``line_no`` is NULL
    (use the upload-line parser when line numbers matter).
    """
    from pyspark.sql import functions as F

    from complaintlens.sources.tables import COMPLAINT_FIELDS

    rows = _read_by_position(spark, path, list(COMPLAINT_FIELDS), escape, multi_line)
    return rows.select(
        *COMPLAINT_FIELDS,
        F.col("_metadata.file_name").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def read_active_customers(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Customer-count CSV files (Product, ActiveCustomer, Month) as raw text columns."""
    return _read_by_position(spark, path, ["product", "active_customers", "month_text"], multi_line=multi_line)


def read_service_costs(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Service-cost CSV files (Product, Feature, Cost) as raw text columns."""
    return _read_by_position(spark, path, ["product", "feature", "unit_cost"], multi_line=multi_line)


def plain_decimal(c):
    """A double as plain decimal text (never scientific notation).

    18 decimal places keep every double of a mean rating exact enough to read
    back as the same double; trailing zeros are dropped (``4.0`` stays ``4.0``).
    """
    from pyspark.sql import functions as F

    text = c.cast("decimal(38,18)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, "0+$", ""), "\\.$", ".0")


def write_mode_ratings(ratings: DataFrame, path: str) -> str:
    """``product_mode``, a tab and the mean rating as a decimal per line, for all products."""
    from pyspark.sql import functions as F

    lines = ratings.select("product_mode", plain_decimal(F.col("avg_rating")).alias("avg_rating"))
    return write_tab_separated(lines, path, overwrite=True)
