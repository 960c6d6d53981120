"""Stability: complaints per product and month against the tolerated number.

The tolerated number ("expected") is ``active_customers x rate_pct / 100``,
truncated toward zero.  The stability ratio ``(expected - actual) / expected``
is 1 with no complaints, 0 on the standard and negative above it.

Plan shape: the complaint table is reduced by a partial aggregate to one row
per (product, month) before anything else, so skew in the complaint volume of
one product never reaches a join or window.  Everything after that works on
the product x month grid, whose size is bounded by the lookup, and windows are
partitioned by product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.functions import month_index, month_label, two_decimals_text
from complaintlens.operators.ingest import stability_complaints

STATUS_OK = "ok"
STATUS_NO_BASELINE = "no_baseline"
STATUS_ZERO_EXPECTED = "zero_expected"

REPORT_COLUMNS = (
    "product",
    "month",
    "actual",
    "expected",
    "stability_ratio",
    "ratio_text",
    "status",
)


def check_rate(rate_pct: int) -> int:
    if isinstance(rate_pct, bool) or not isinstance(rate_pct, int):
        raise ValueError(f"rate_pct must be a whole number of percent, got {rate_pct!r}")
    return rate_pct


def complaint_counts(typed: DataFrame) -> DataFrame:
    """``actual`` per exact (product, month) among countable complaints; repeats count."""
    return (
        stability_complaints(typed)
        .groupBy("product", "month")
        .agg(F.count(F.lit(1)).alias("actual"))
    )


def complaint_baseline(typed: DataFrame, customers: DataFrame) -> DataFrame:
    """Complaint counts against customer counts per (product, month).

    The rate does not enter yet, so one grid serves any rate.
    """
    return actual_vs_expected(complaint_counts(typed), customers)


def actual_vs_expected(counts: DataFrame, customers: DataFrame) -> DataFrame:
    """Full outer join of complaint counts and customer counts on exact (product, month).

    ``actual`` is 0 without complaints; ``active_customers`` is NULL without a
    customer row.  Both sides are already one row per key, so the join never
    multiplies rows.
    """
    return counts.join(customers, ["product", "month"], "full").select(
        "product",
        "month",
        F.coalesce(F.col("actual"), F.lit(0)).cast("bigint").alias("actual"),
        F.col("active_customers"),
    )


def int_div(x: Column, d: Column | int) -> Column:
    """Exact integer division of bigints, truncating toward zero (SQL ``div``)."""
    d = d if isinstance(d, Column) else F.lit(d)
    return F.call_function("div", x.cast("bigint"), d.cast("bigint"))


def expected_complaints(active_customers: Column, rate_pct: Column | int) -> Column:
    """``active_customers x rate_pct / 100``, integer division toward zero."""
    rate = rate_pct if isinstance(rate_pct, Column) else F.lit(rate_pct)
    return int_div(active_customers.cast("bigint") * rate.cast("bigint"), 100)


def status_of(expected: Column) -> Column:
    return (
        F.when(expected.isNull(), F.lit(STATUS_NO_BASELINE))
        .when(expected == 0, F.lit(STATUS_ZERO_EXPECTED))
        .otherwise(F.lit(STATUS_OK))
    )


def stability_ratio(expected: Column, actual: Column) -> Column:
    """``(expected - actual) / expected``; NULL when expected is NULL or 0."""
    return F.when(expected != 0, (expected - actual).cast("double") / expected.cast("double"))


def with_stability(baseline: DataFrame, rate_pct: Column | int) -> DataFrame:
    """Add expected, ratio, its text and status to a (product, month) grid."""
    expected = expected_complaints(F.col("active_customers"), rate_pct)
    return (
        baseline.withColumn("expected", expected)
        .withColumn("stability_ratio", stability_ratio(F.col("expected"), F.col("actual")))
        .withColumn("ratio_text", two_decimals_text("stability_ratio"))
        .withColumn("status", status_of(F.col("expected")))
    )


def stability_report(typed: DataFrame, customers: DataFrame, rate_pct: int = 10) -> DataFrame:
    """Per product and month: actual, expected, stability_ratio, ratio_text, status.

    ``typed`` is the typed complaint table, ``customers`` the active-customer
    lookup (one row per product and month).  Products match exactly.
    """
    check_rate(rate_pct)
    return with_stability(complaint_baseline(typed, customers), rate_pct).select(*REPORT_COLUMNS)


def report_axes(report: DataFrame) -> DataFrame:
    """Sorted distinct products (byte order) and months (by date), with positions.

    Both axes are small (distinct products, distinct months), so each is
    numbered by one window over the distinct values.
    """
    products = report.select(F.lit("product").alias("axis"), F.col("product").alias("value"), F.col("product").alias("k1"), F.lit(0).alias("k2")).distinct()
    months = (
        report.select("month")
        .distinct()
        .select(
            F.lit("month").alias("axis"),
            month_label("month").alias("value"),
            F.lit(None).cast("string").alias("k1"),
            month_index("month").alias("k2"),
        )
    )
    w = Window.partitionBy("axis").orderBy("k2", "k1")
    return (
        products.unionByName(months)
        .withColumn("position", F.row_number().over(w))
        .select("axis", "value", "position")
    )


def month_columns(report: DataFrame) -> list[tuple[str, object]]:
    """(label, month) of the distinct months of a report, in calendar order.

    This is the one value brought to the driver: a pivot needs its column
    names up front, and the list is as long as the number of months.
    """
    rows = report.select("month").where(F.col("month").isNotNull()).distinct().orderBy("month").collect()
    months = [r["month"] for r in rows]
    short = [m.strftime("%-m/%y") for m in months]
    # Months a century apart share a short label; those get the full year.
    return [(s if short.count(s) == 1 else f"{m.month}/{m.year}", m) for s, m in zip(short, months)]


def stability_matrix(report: DataFrame, months: Sequence[tuple[str, object]] | None = None) -> DataFrame:
    """One row per product, one double column per month label, in calendar order."""
    months = list(months) if months is not None else month_columns(report)
    pivoted = report.groupBy("product").pivot("month", [m for _, m in months]).agg(F.first("stability_ratio"))
    return pivoted.toDF("product", *[label for label, _ in months])


def complaint_trend(report: DataFrame) -> DataFrame:
    """Change of ``actual`` against the calendar month just before, if the report has it."""
    w = Window.partitionBy("product").orderBy(month_index("month")).rangeBetween(-1, -1)
    prev = F.max("actual").over(w)
    delta = F.col("actual") - F.col("prev_actual")
    return (
        report.select("product", "month", "actual")
        .withColumn("prev_actual", prev)
        .withColumn("delta", delta)
        .withColumn(
            "trend",
            F.when(F.col("delta") > 0, "increasing")
            .when(F.col("delta") < 0, "decreasing")
            .when(F.col("delta") == 0, "flat"),
        )
    )


def rolling_complaint_counts(report: DataFrame, months: int = 3) -> DataFrame:
    """Sum of ``actual`` over this calendar month and the ``months - 1`` before it."""
    w = Window.partitionBy("product").orderBy(month_index("month")).rangeBetween(-(months - 1), 0)
    return report.select("product", "month", "actual").withColumn(
        f"rolling_{months}m", F.sum("actual").over(w).cast("bigint")
    )


def year_over_year(report: DataFrame) -> DataFrame:
    """``actual`` against the same product twelve months earlier, with change in percent."""
    w = Window.partitionBy("product").orderBy(month_index("month")).rangeBetween(-12, -12)
    prev = F.col("prev_year_actual")
    return (
        report.select("product", "month", "actual")
        .withColumn("prev_year_actual", F.max("actual").over(w))
        .withColumn(
            "change_pct",
            F.when(prev != 0, (F.col("actual") - prev).cast("double") / prev.cast("double") * 100),
        )
    )


def _over(report_status: Column, ratio: Column) -> Column:
    return (report_status == STATUS_OK) & (ratio < 0)


def yearly_stability(report: DataFrame) -> DataFrame:
    """Roll the monthly report up to calendar years per product."""
    has_expected = F.col("expected").isNotNull()
    agg = report.groupBy("product", F.year("month").alias("year")).agg(
        F.sum("actual").cast("bigint").alias("actual"),
        F.coalesce(F.sum("expected"), F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce(F.sum(F.when(has_expected, F.col("actual"))), F.lit(0)).cast("bigint").alias("covered_actual"),
        F.count(F.when(_over(F.col("status"), F.col("stability_ratio")), 1)).alias("months_over"),
    )
    ratio = F.when(
        F.col("expected") != 0,
        (F.col("expected") - F.col("covered_actual")).cast("double") / F.col("expected").cast("double"),
    )
    return agg.select("product", "year", "actual", "expected", "covered_actual", ratio.alias("ratio"), "months_over")


def products_over_standard(report: DataFrame) -> DataFrame:
    """Report rows above the standard, with the excess over the tolerated number."""
    return report.where(_over(F.col("status"), F.col("stability_ratio"))).select(
        "product",
        "month",
        "actual",
        "expected",
        "stability_ratio",
        (F.col("actual") - F.col("expected")).alias("excess"),
    )


def baseline_gaps(report: DataFrame) -> DataFrame:
    """Product-months with complaints but no baseline, or a baseline but no complaints."""
    gap = F.when(F.col("status") == STATUS_NO_BASELINE, "no_baseline").when(F.col("actual") == 0, "no_complaints")
    return (
        report.withColumn("gap", gap)
        .where(F.col("gap").isNotNull())
        .select("product", "month", "gap", "actual", "expected")
    )


def over_standard_streaks(report: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar months above the standard, per product.

    Gaps and islands: among the months that are over, ``month_index`` minus the
    row number is constant within a run of consecutive months.
    """
    over = report.where(_over(F.col("status"), F.col("stability_ratio"))).select(
        "product", "month", month_index("month").alias("mi")
    )
    w = Window.partitionBy("product").orderBy("mi")
    return (
        over.withColumn("run", F.col("mi") - F.row_number().over(w))
        .groupBy("product", "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).cast("int").alias("months"),
        )
        .select("product", "first_month", "last_month", "months")
    )


def complaint_volume_anomalies(report: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Months whose ``actual`` lies more than ``threshold`` population SDs from the product mean."""
    w = Window.partitionBy("product")
    return (
        report.select("product", "month", "actual")
        .withColumn("mean_actual", F.avg("actual").over(w))
        .withColumn("sd_actual", F.stddev_pop("actual").over(w))
        .where(
            (F.col("sd_actual") > 0)
            & (F.abs(F.col("actual") - F.col("mean_actual")) > F.lit(threshold) * F.col("sd_actual"))
        )
        .withColumn("z", (F.col("actual") - F.col("mean_actual")) / F.col("sd_actual"))
    )


def rate_sensitivity(baseline: DataFrame, rates: Sequence[int] = (5, 10, 15, 20)) -> DataFrame:
    """Months ok / over / zero-expected per product for several tolerated rates.

    The grid is multiplied by the (short, fixed) list of rates with an explode,
    so each rate is evaluated in the same pass.
    """
    for r in rates:
        check_rate(r)
    graded = with_stability(
        baseline.withColumn("rate_pct", F.explode(F.array(*[F.lit(int(r)) for r in rates]))),
        F.col("rate_pct"),
    )
    return graded.groupBy("rate_pct", "product").agg(
        F.count(F.when(F.col("status") == STATUS_OK, 1)).alias("months_ok"),
        F.count(F.when(_over(F.col("status"), F.col("stability_ratio")), 1)).alias("months_over"),
        F.count(F.when(F.col("status") == STATUS_ZERO_EXPECTED, 1)).alias("months_zero_expected"),
    )


def min_rate_for_standard(baseline: DataFrame) -> DataFrame:
    """Smallest whole rate at which the month's complaints are within the standard.

    ``ceil(100 x actual / active_customers)`` in integer arithmetic.
    """
    ac = F.col("active_customers")
    num = F.col("actual") * 100
    return baseline.where(ac > 0).select(
        "product",
        "month",
        "actual",
        "active_customers",
        int_div(num + ac - 1, ac).alias("min_rate_pct"),
    )


def complaints_per_thousand(baseline: DataFrame) -> DataFrame:
    """Complaints per thousand active customers, where the customer count is above 0."""
    ac = F.col("active_customers")
    return baseline.where(ac > 0).select(
        "product",
        "month",
        "actual",
        "active_customers",
        (F.col("actual").cast("double") * 1000 / ac.cast("double")).alias("per_thousand"),
    )


SUMMARY_COLUMNS = ("product_months", "over_standard", "no_baseline", "zero_expected")
_RATES = -(2**31), 2**31 - 1  # every rate there can be
_RATES_PER_BUCKET = 1 << 16


def summary_at_rates(baseline: DataFrame, rates: DataFrame) -> DataFrame:
    """The stability report summarized at each ``rate_pct`` of ``rates``, however many there are.

    Each product-month expects nobody, or is over the standard, for one range of rates.  So
    it adds one where the range starts and takes it off behind the end, and a running sum
    over these changes gives the count at any rate.  The sum runs in buckets of rates: no
    task sorts all changes, and there are at most 65,536 buckets.
    """
    size = F.abs("active_customers")
    # Rates up to ``none`` (in size) expect nobody; up to ``over`` the complaints exceed the number.
    none, over = (int_div(x, F.nullif(size, F.lit(0))) for x in (F.lit(99), F.col("actual") * 100 - 1))
    positive = F.col("active_customers") > 0

    def span(kind: str, first: Column, last: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), first.cast("bigint").alias("first"), last.cast("bigint").alias("last"))

    low, high = map(F.lit, _RATES)
    spans = F.array(
        span("product_months", low, high),
        F.when(size.isNull(), span("no_baseline", low, high)),
        F.when(size == 0, span("zero_expected", low, high)).when(size > 0, span("zero_expected", -none, none)),
        F.when(positive, span("over_standard", none + 1, over)).when(size > 0, span("over_standard", -over, -none - 1)),
    )
    ranges = baseline.select(F.explode(spans).alias("s")).select("s.*").where("first <= last")
    change = F.explode(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("n")), F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("n"))))
    changes = ranges.select("kind", change.alias("c")).select("kind", F.greatest("c.at", low).alias("at"), "c.n").where(F.col("at") <= high)
    asked = rates.select(F.lit(None).cast("string").alias("kind"), F.col("rate_pct").cast("bigint").alias("at"), F.lit(0).alias("n"))
    points = changes.union(asked.distinct()).groupBy("at").agg(
        *(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(k) for k in SUMMARY_COLUMNS),
        F.max(F.col("kind").isNull()).alias("asked"),
    )
    points = points.withColumn("bucket", F.floor(F.col("at") / _RATES_PER_BUCKET))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = points.groupBy("bucket").agg(*(F.sum(k).alias(k) for k in SUMMARY_COLUMNS)).select(
        "bucket", *(F.coalesce(F.sum(k).over(earlier), F.lit(0)).alias(f"{k}_before") for k in SUMMARY_COLUMNS)
    )
    so_far = Window.partitionBy("bucket").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    sums = (F.col(f"{k}_before") + F.sum(k).over(so_far) for k in SUMMARY_COLUMNS)
    return (
        points.join(buckets, "bucket")
        .select(F.col("at").cast("int").alias("rate_pct"), "asked", *(x.alias(k) for x, k in zip(sums, SUMMARY_COLUMNS)))
        .where("asked").drop("asked")
    )
