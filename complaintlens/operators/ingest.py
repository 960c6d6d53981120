"""Typing of the raw inputs, and the rules that decide which rows a report uses.

``typed_complaints`` keeps every input row and replaces unusable fields by
NULL; each report then selects the rows whose needed fields are all present.
The two lookups keep one row per key and set aside the rows they cannot use,
with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlens.functions import (
    with_month,
    is_present,
    present_text,
    product_key,
    whole_number,
)

TYPED_COLUMNS = (
    "complaint_id",
    "month",
    "mode",
    "product",
    "feature",
    "response_time",
    "rating",
    "source_file",
    "line_no",
    "received_at",
)

# Fields each report needs, in the order in which a failing field is named.
FIELD_ORDER = ("month", "product", "feature", "mode", "response_time", "rating")
REPORT_NEEDS = {
    "stability": ("month", "product"),
    "feature": ("month", "product", "feature", "response_time", "rating"),
    "mode": ("product", "mode", "rating"),
}


def typed_complaints(raw: DataFrame, dated: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per raw complaint row, repeats kept.

    ``month`` is the first day of the complaint month (NULL if the date is not
    a valid ``M/d/yy``); texts are exact or NULL; numbers are whole numbers or
    NULL.  Projection only: no shuffle.  Without ``dated`` there is no ``month`` and the
    dates are neither read nor parsed.  Columns named in ``keep`` stay as they are.
    """
    rows = with_month(raw, "date_text", "month", 3, 0, 2) if dated else raw
    return rows.select(
        present_text("complaint_id").alias("complaint_id"),
        *(["month"] if dated else []),
        present_text("mode").alias("mode"),
        present_text("product").alias("product"),
        present_text("feature").alias("feature"),
        whole_number("response_time").alias("response_time"),
        whole_number("rating").alias("rating"),
        "source_file",
        "line_no",
        "received_at",
        *keep,
    )


def usable_for(report: str) -> Column:
    """Predicate over typed complaints: the row has every field ``report`` needs."""
    cond = F.lit(True)
    for field in REPORT_NEEDS[report]:
        cond = cond & F.col(field).isNotNull()
    return cond


def one_per_key(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per key holding the largest ``value``: repeated rows never add up."""
    return df.groupBy(*keys).agg(F.max(value).alias(value))


def stability_complaints(typed: DataFrame) -> DataFrame:
    return typed.where(usable_for("stability"))


def feature_complaints(typed: DataFrame) -> DataFrame:
    """Rows the feature report counts, with ``product_key`` (lower-cased product)."""
    return typed.where(usable_for("feature")).withColumn("product_key", product_key("product"))


def mode_complaints(typed: DataFrame) -> DataFrame:
    return typed.where(usable_for("mode"))


def _field_failure(field: str, month_col: str) -> Column:
    """Reason a raw field fails, NULL when it is usable."""
    raw_name = "date_text" if field == "month" else field
    raw = F.col(raw_name)
    missing = F.lit(f"{field}_missing")
    invalid = F.lit(f"{field}_invalid")
    if field == "month":
        parsed = F.col(month_col)
    elif field in ("response_time", "rating"):
        parsed = whole_number(raw)
    else:
        return F.when(~is_present(raw), missing)
    return F.when(~is_present(raw), missing).when(parsed.isNull(), invalid)


def reject_reason(report: str, month_col: str = "month") -> Column:
    """First failing field among those ``report`` needs, over raw complaint rows.

    ``month_col`` holds the parsed month (see :func:`with_parsed_month`).
    """
    needs = REPORT_NEEDS[report]
    return F.coalesce(*[_field_failure(f, month_col) for f in FIELD_ORDER if f in needs])


def with_parsed_month(raw: DataFrame, out: str = "month") -> DataFrame:
    """Raw complaint rows with the parsed complaint month added as ``out``."""
    return with_month(raw, "date_text", out, 3, 0, 2)


def complaint_rejects(raw: DataFrame) -> DataFrame:
    """Quarantine list: one row per (raw row, report) the row fails.

    The per-report reasons are computed side by side and exploded; a row can
    fail several reports, and repeated input rows give repeated output rows.
    """
    failures = F.array(
        *[
            F.struct(F.lit(report).alias("report"), reject_reason(report).alias("reason"))
            for report in REPORT_NEEDS
        ]
    )
    return (
        with_parsed_month(raw)
        .select("source_file", "line_no", "received_at", F.explode(failures).alias("f"))
        .where(F.col("f.reason").isNotNull())
        .select("source_file", "line_no", "received_at", "f.report", "f.reason")
    )


def _lookup_reason(checks: list[tuple[str, Column, Column | None]]) -> Column:
    """First failing check as ``<field>_missing`` / ``<field>_invalid``."""
    reasons = []
    for field, raw, parsed in checks:
        r = F.when(~is_present(raw), F.lit(f"{field}_missing"))
        if parsed is not None:
            r = r.when(parsed.isNull(), F.lit(f"{field}_invalid"))
        reasons.append(r)
    return F.coalesce(*reasons)


def active_customer_rows(raw: DataFrame) -> DataFrame:
    """Raw customer rows with parsed ``month``, ``count`` and a ``reason`` (NULL if usable)."""
    raw = with_month(raw, "month_text", "__month", 2, 0, 1)
    month = F.col("__month")
    count = whole_number("active_customers")
    reason = _lookup_reason(
        [
            ("product", F.col("product"), None),
            ("month", F.col("month_text"), month),
            ("active_customers", F.col("active_customers"), count),
        ]
    )
    return raw.select(
        "product",
        "month_text",
        F.col("active_customers").alias("active_customers_text"),
        month.alias("month"),
        count.cast("bigint").alias("active_customers"),
        reason.alias("reason"),
    )


def active_customers_lookup(raw: DataFrame) -> DataFrame:
    """One row per exact (product, month): the largest usable count.

    Repeated or conflicting rows never add up.  The lookup is small (products
    x months), so joins against it are broadcast by adaptive execution once its
    real size is known.
    """
    return one_per_key(
        active_customer_rows(raw).where(F.col("reason").isNull()), ["product", "month"], "active_customers"
    )


def channel_customers_lookup(raw: DataFrame) -> DataFrame:
    """One row per exact (product, month, mode): the largest usable count of the channel's customers."""
    rows = with_month(raw, "month_text", "month", 2, 0, 1).select(
        present_text("product").alias("product"),
        "month",
        present_text("mode").alias("mode"),
        whole_number("active_customers").cast("bigint").alias("active_customers"),
    )
    return one_per_key(rows.dropna(), ["product", "month", "mode"], "active_customers")


def active_customer_rejects(raw: DataFrame) -> DataFrame:
    return (
        active_customer_rows(raw)
        .where(F.col("reason").isNotNull())
        .select(
            "product",
            F.col("active_customers_text").alias("active_customers"),
            "month_text",
            "reason",
        )
    )


def service_cost_rows(raw: DataFrame) -> DataFrame:
    cost = whole_number("unit_cost")
    reason = _lookup_reason(
        [
            ("product", F.col("product"), None),
            ("feature", F.col("feature"), None),
            ("unit_cost", F.col("unit_cost"), cost),
        ]
    )
    return raw.select(
        "product",
        "feature",
        F.col("unit_cost").alias("unit_cost_text"),
        product_key("product").alias("product_key"),
        cost.alias("unit_cost"),
        reason.alias("reason"),
    )


def service_costs_lookup(raw: DataFrame) -> DataFrame:
    """One row per (lower-cased product, exact feature): the largest usable cost."""
    return one_per_key(
        service_cost_rows(raw).where(F.col("reason").isNull()), ["product_key", "feature"], "unit_cost"
    )


def service_cost_rejects(raw: DataFrame) -> DataFrame:
    return (
        service_cost_rows(raw)
        .where(F.col("reason").isNotNull())
        .select("product", "feature", F.col("unit_cost_text").alias("unit_cost"), "reason")
    )
