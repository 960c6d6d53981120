"""Data-quality views over the raw complaint feed and the lookups.

Repeated rows are found by grouping on every column (Spark's grouping treats
NULL as equal to NULL), so duplicates never need to be paired up.  Where a
view needs both per-row and per-distinct-row counts it first collapses exact
copies with one partial aggregate, which also absorbs hot files and keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlens.functions import present_text, unix_day
from complaintlens.operators.ingest import (
    active_customer_rows,
    reject_reason,
    service_cost_rows,
    with_parsed_month,
)
from complaintlens.sources.store import stored
from complaintlens.sources.tables import COMPLAINT_FIELDS, RAW_COMPLAINTS

RAW_COLUMNS = tuple(f.name for f in RAW_COMPLAINTS.fields)


def duplicate_complaints(raw: DataFrame) -> DataFrame:
    """Groups of rows identical in all ten columns, with the number of copies."""
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _all_equal(c: str) -> Column:
    """Aggregate: every value of ``c`` in the group is the same (NULL equal to NULL)."""
    n_values = F.count(F.col(c))
    same_values = F.min(F.col(c)).eqNullSafe(F.max(F.col(c)))
    return same_values & ((n_values == 0) | (n_values == F.count(F.lit(1))))


def redelivered_lines(raw: DataFrame) -> DataFrame:
    """Lines of a file delivered more than once with differing content.

    Lines are counted by their key alone first, and only those that came more than once are
    looked at.  Of these, copies are collapsed; then each (source_file, line_no) is checked
    field by field with min/max/null counts, so no group is ever collected.
    """
    again = raw.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    again = stored(again.select(F.col("source_file").alias("file"), F.col("line_no").alias("line")), "redelivered-lines")
    same_line = F.col("source_file").eqNullSafe(F.col("file")) & F.col("line_no").eqNullSafe(F.col("line"))
    distinct = raw.join(again, same_line, "left_semi").groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_line = distinct.groupBy("source_file", "line_no").agg(
        F.sum("n").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        *[(~_all_equal(c)).alias(f"changed_{c}") for c in COMPLAINT_FIELDS],
    )
    changed = F.filter(
        F.array(*[F.when(F.col(f"changed_{c}"), F.lit(c)) for c in COMPLAINT_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return per_line.where(F.col("versions") > 1).select(
        "source_file",
        "line_no",
        "deliveries",
        "versions",
        "first_received_at",
        "last_received_at",
        changed.alias("changed_columns"),
    )


def source_file_quality(raw: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows, receipt times and rejects per report."""
    flags = [
        reject_reason(report).isNotNull().alias(f"{report}_reject")
        for report in ("stability", "feature", "mode")
    ]
    distinct = with_parsed_month(
        raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    ).select("*", *flags)
    return distinct.groupBy("source_file").agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        *[
            F.coalesce(F.sum(F.when(F.col(f"{r}_reject"), F.col("n"))), F.lit(0)).cast("bigint").alias(f"{r}_rejects")
            for r in ("stability", "feature", "mode")
        ],
    )


def lookup_key_conflicts(raw_customers: DataFrame, raw_costs: DataFrame) -> DataFrame:
    """Lookup keys whose usable rows carry more than one distinct value."""
    customers = (
        active_customer_rows(raw_customers)
        .where(F.col("reason").isNull())
        .select(
            F.lit("active_customers").alias("lookup"),
            "product",
            F.date_format("month", "yyyy-MM").alias("item"),
            F.col("active_customers").cast("bigint").alias("value"),
        )
    )
    costs = (
        service_cost_rows(raw_costs)
        .where(F.col("reason").isNull())
        .select(
            F.lit("service_costs").alias("lookup"),
            F.col("product_key").alias("product"),
            F.col("feature").alias("item"),
            F.col("unit_cost").cast("bigint").alias("value"),
        )
    )
    return (
        customers.unionByName(costs)
        .groupBy("lookup", "product", "item")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("distinct_values") > 1)
    )


def product_name_variants(raw: DataFrame) -> DataFrame:
    """Product spellings that differ only in case or surrounding white space.

    Rows are counted per exact spelling first; the fold then groups the few
    spellings, so the sorted spelling list per folded name stays small.
    """
    product = present_text("product")
    per_spelling = (
        raw.select(product.alias("product"))
        .where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    folded = F.lower(F.regexp_replace("product", r"^\s+|\s+$", ""))
    return (
        per_spelling.groupBy(folded.alias("folded"))
        .agg(
            F.array_sort(F.collect_list("product")).alias("spellings"),
            F.sum("n").cast("bigint").alias("row_count"),
        )
        .where(F.size("spellings") > 1)
    )


def late_arrivals(raw: DataFrame, min_days: int = 30) -> DataFrame:
    """Rows received ``min_days`` or more days after their complaint month ended."""
    next_month_day = F.unix_date(F.add_months(F.col("month"), 1))
    return (
        with_parsed_month(raw)
        .select(
            "source_file",
            "line_no",
            present_text("product").alias("product"),
            "month",
            "received_at",
        )
        .where(F.col("month").isNotNull())
        .withColumn("days_after_month", (unix_day("received_at") - next_month_day).cast("int"))
        .where(F.col("days_after_month") >= min_days)
    )
