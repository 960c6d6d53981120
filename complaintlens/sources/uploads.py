"""Raw uploaded complaint CSV lines: cleaning, validation and parsing by position.

Uploaded files arrive as one row per text line.  A line is split into fields
on commas outside quotes.  A field that starts with ``"`` is quoted; inside it,
both ``""`` and ``\\"`` stand for one quote, and it ends at the next other
quote.  Fields are not trimmed.  Everything is done with Spark's Java regular
expressions, so parsing runs inside whole-stage code generation with no
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlens.sources.tables import COMPLAINT_FIELDS

HEADER = "Id,Date,Mode,Product,Feature,ResponseTime,Rating"

# Inside a quoted field: any character but a quote or backslash, a doubled
# quote, or a backslash (with the quote it escapes, if any).  Possessive
# loops keep the matcher from backtracking on long fields.
_QUOTED_BODY = r'(?:[^"\\]|""|\\"?)*+'
_QUOTED = rf'"{_QUOTED_BODY}"[^,]*+'
_UNQUOTED = r'[^",][^,]*+'
_FIELD = rf"(?:{_QUOTED}|{_UNQUOTED}|)"
_WELL_QUOTED_LINE = rf"^(?s){_FIELD}(?:,{_FIELD})*+$"


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return and, on line 1, a leading byte-order mark."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^﻿", "")).otherwise(no_cr)


def quotes_closed(line: Column) -> Column:
    """False when some field opens a quote that never closes."""
    return line.rlike(_WELL_QUOTED_LINE)


def split_fields(line: Column) -> Column:
    """The raw fields of a well-quoted line, quotes still in place.

    A comma is put in front so that every match is a separator followed by a
    field: matches are never empty and always start at the next separator.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f"(?s),({_FIELD})"), 1)


def unquote(field: Column) -> Column:
    """Value of a raw field: quoted fields lose their quotes and escapes."""
    body = F.regexp_extract(field, f'(?s)^"({_QUOTED_BODY})"', 1)
    rest = F.regexp_extract(field, f'(?s)^"{_QUOTED_BODY}"(.*)$', 1)
    value = F.concat(F.regexp_replace(body, r'""|\\"', '"'), rest)
    return F.when(field.startswith('"'), value).otherwise(field)


def classified_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines with ``kind`` (empty, header, unclosed_quote, record) and raw fields."""
    line = clean_line(F.col("line"), F.col("line_no"))
    kind = (
        F.when(F.col("clean") == "", "empty")
        .when(F.col("clean") == HEADER, "header")
        .when(~quotes_closed(F.col("clean")), "unclosed_quote")
        .otherwise("record")
    )
    return (
        lines.select("file_name", "line_no", line.alias("clean"))
        .withColumn("kind", kind)
        .withColumn("fields", F.when(F.col("kind") == "record", split_fields(F.col("clean"))))
    )


def parse_upload_lines(lines: DataFrame) -> DataFrame:
    """One row per complaint line with its first seven fields as text.

    Empty lines, header lines and lines with an unclosed quote are skipped;
    short lines give NULL for missing fields and extra fields are ignored.
    """
    values = F.transform(F.col("fields"), unquote)
    return (
        classified_lines(lines)
        .where(F.col("kind") == "record")
        .select(
            "file_name",
            "line_no",
            *[F.get(values, i).alias(name) for i, name in enumerate(COMPLAINT_FIELDS)],
        )
    )


def malformed_upload_lines(lines: DataFrame, expected_fields: int = 7) -> DataFrame:
    """Lines with an unclosed quote or a field count other than ``expected_fields``."""
    count = F.size("fields")
    reason = (
        F.when(F.col("kind") == "unclosed_quote", "unclosed_quote")
        .when(count < expected_fields, "short")
        .when(count > expected_fields, "long")
    )
    return (
        classified_lines(lines)
        .where(F.col("kind").isin("record", "unclosed_quote"))
        .select(
            "file_name",
            "line_no",
            reason.alias("reason"),
            F.when(F.col("kind") == "record", count).cast("int").alias("field_count"),
        )
        .where(F.col("reason").isNotNull())
    )
