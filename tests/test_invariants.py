"""Invariants of the reports on the odd tables (nulls, repeats, dirty keys)."""

from pyspark.sql import functions as F

from complaintlens.operators import features, ingest, stability
from complaintlens.sources import tables


def _inputs(spark, folder):
    typed = ingest.typed_complaints(tables.complaint_records(spark, folder))
    customers = ingest.active_customers_lookup(tables.active_customer_counts(spark, folder))
    costs = ingest.service_costs_lookup(tables.service_cost_rates(spark, folder))
    return typed, customers, costs


def test_stability_invariants(spark, odd_dir):
    typed, customers, _ = _inputs(spark, odd_dir)
    report = stability.stability_report(typed, customers)
    countable = typed.where(ingest.usable_for("stability")).count()
    assert report.agg(F.sum("actual")).first()[0] == countable
    assert report.where(F.col("stability_ratio") > 1).count() == 0
    assert report.groupBy("product", "month").count().where("count > 1").count() == 0
    assert report.where((F.col("status") == "ok") != F.col("stability_ratio").isNotNull()).count() == 0


def test_feature_invariants(spark, odd_dir):
    typed, _, costs = _inputs(spark, odd_dir)
    report = features.feature_report(typed, costs)
    assert report.groupBy("product_key", "month").agg(F.count(F.when(F.col("is_best"), 1)).alias("b")).where("b > 1").count() == 0
    sums = report.groupBy("product_key", "month").agg(
        F.sum("rating_shortfall_pct").alias("r"), F.sum("cost_excess_pct").alias("c")
    )
    assert sums.where(F.abs("r") > 1e-3).count() == 0
    assert sums.where(F.abs("c") > 1e-3).count() == 0


def test_filtered_report_is_a_slice(spark, odd_dir):
    typed, _, costs = _inputs(spark, odd_dir)
    full = features.feature_report(typed, costs)
    # A padded product_key cannot be asked for: the argument is trimmed.
    some = (
        full.where(F.col("product_key") == F.trim("product_key"))
        .select("product_key", "month")
        .distinct()
        .orderBy("product_key", "month")
        .first()
    )
    label = f"{some.month.month}/{some.month.year % 100:02d}"
    sliced = features.feature_report(typed, costs, product=f"  {some.product_key.upper()} ", month=label)
    expected = full.where((F.col("product_key") == some.product_key) & (F.col("month") == some.month))
    assert sorted(map(tuple, sliced.collect())) == sorted(map(tuple, expected.collect()))


def test_repartitioning_changes_nothing(spark, odd_dir):
    typed, customers, costs = _inputs(spark, odd_dir)
    once = stability.stability_report(typed, customers).collect()
    spread = stability.stability_report(typed.repartition(13, "received_at"), customers.repartition(3)).collect()
    assert sorted(map(tuple, once), key=repr) == sorted(map(tuple, spread), key=repr)
    f1 = features.feature_report(typed, costs).collect()
    f2 = features.feature_report(typed.repartition(7), costs.repartition(2)).collect()
    assert sorted(map(tuple, f1), key=repr) == sorted(map(tuple, f2), key=repr)
