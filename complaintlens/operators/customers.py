"""Customers who complain, and those who come back."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.functions import folded_text, month_index, present_text
from complaintlens.operators.ingest import stability_complaints
from complaintlens.sources.store import stored

#: Size of a customer sketch: 2 to this power registers, a standard error of 0.8%.
SKETCH_BITS = 14


def customer_links(links: DataFrame) -> DataFrame:
    """Distinct pairs of complaint_id and customer_id, both present."""
    return links.select(present_text("complaint_id").alias("complaint_id"), "customer_id").dropna().distinct()


def repeat_complainants(typed: DataFrame, links: DataFrame, months: int = 3) -> DataFrame:
    """Complaints, customers and returning customers per product and month.

    ``links`` says which customers (customer_id) a complaint (complaint_id) came from.  A
    customer returns with at least two complaints about the product in the ``months``
    calendar months that end with the row's.  Rows are reduced to one per customer, product
    and month first, so a customer with very many complaints is one short series.
    """
    by_complaint = Window.partitionBy("complaint_id")
    # A joint complaint counts once, for the first of its customers.
    links = customer_links(links).withColumn("counts", (F.col("customer_id") == F.min("customer_id").over(by_complaint)).cast("bigint"))
    complaints = stability_complaints(typed).where("complaint_id is not null").select("product", "month", "complaint_id").distinct()
    by_customer = complaints.join(links, "complaint_id").groupBy("product", "month", "customer_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("counts").alias("counts"), F.min("complaint_id").alias("least"), F.max("complaint_id").alias("greatest")
    )
    recent = Window.partitionBy("product", "customer_id").orderBy(month_index("month")).rangeBetween(1 - months, 0)
    returned = F.min("least").over(recent) != F.max("greatest").over(recent)
    return by_customer.withColumn("returned", returned).groupBy("product", "month").agg(
        F.sum("counts").alias("complaints"),
        F.count(F.lit(1)).alias("customers"),
        (F.sum("pairs") / F.count(F.lit(1))).alias("complaints_per_customer"),
        F.count(F.when(F.col("returned"), 1)).alias("repeat_customers"),
    )


def features_complained_together(typed: DataFrame, links: DataFrame, least_customers: int = 10, least_share: float = 0.005) -> DataFrame:
    """Sets of two or more features that enough customers have complained about, and their lift.

    ``lift`` is how many times as many customers complained about the whole set as if its
    features had nothing to do with one another.  A customer's features are one list, each in it
    once, so one with very many complaints is still a short list.  The search over these lists
    counts the single features too.
    """
    complaints = stability_complaints(typed).where("complaint_id is not null and feature is not null")
    complaints = complaints.select("complaint_id", folded_text("feature").alias("feature")).distinct()
    pairs = complaints.join(customer_links(links), "complaint_id").select("customer_id", "feature").distinct()
    baskets = stored(pairs.groupBy("customer_id").agg(F.collect_list("feature").alias("items")).select("items"), "customer-baskets")
    total = baskets.count()
    enough = max(least_customers, math.ceil(least_share * total - 1e-9))
    # Half a customer less than enough, so that rounding loses no set.
    growth = FPGrowth(itemsCol="items", minSupport=min(1.0, (enough - 0.5) / max(total, 1)))
    sets = stored(growth.fit(baskets).freqItemsets.where(F.col("freq") >= enough), "feature-sets")
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("feature"), F.col("freq").alias("n"))
    sets = sets.where(F.size("items") > 1).select(F.array_sort("items").alias("features"), F.col("freq").alias("customers"))
    chance = sets.select("features", "customers", F.explode("features").alias("feature")).join(single, "feature").groupBy("features", "customers")
    return chance.agg((F.col("customers") / total / F.product(F.col("n") / total)).alias("lift"))


def customer_summaries(typed: DataFrame, links: DataFrame) -> DataFrame:
    """A sketch of the customers who complained per product and month: product, month, sketch.

    Sketches of the same product and month from several deliveries can be kept side by side.
    """
    complaints = stability_complaints(typed).where("complaint_id is not null").select(folded_text("product").alias("product"), "month", "complaint_id").distinct()
    linked = complaints.join(customer_links(links), "complaint_id")
    return linked.groupBy("product", "month").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))


def complainants_by_period(summaries: DataFrame) -> DataFrame:
    """Different customers who complained about a product between any two months, from the summaries.

    The error is below 1% in two of three cases and stays within 5%.  A product's
    months, at most as many as the calendar has, are one row; each first month then takes in one
    month after the other.
    """
    months = summaries.groupBy("product", "month").agg(F.hll_union_agg("sketch").alias("sketch"))
    series = months.groupBy("product").agg(F.array_sort(F.collect_list(F.struct("month", "sketch"))).alias("months"))

    def take_in(spans: Column, month: Column) -> Column:
        union = F.when(F.size(spans["spans"]) > 0, F.hll_union(spans["sketch"], month["sketch"])).otherwise(month["sketch"])
        span = F.struct(month["month"].alias("to_month"), F.hll_sketch_estimate(union).cast("double").alias("customers"))
        return F.struct(union.alias("sketch"), F.concat(spans["spans"], F.array(span)).alias("spans"))

    nothing = F.struct(F.lit(b"").alias("sketch"), F.array().cast("array<struct<to_month: date, customers: double>>").alias("spans"))
    onwards = F.transform(
        F.sequence(F.lit(1), F.size("months")),
        lambda k: F.struct(F.element_at("months", k)["month"].alias("from_month"), F.aggregate(F.slice("months", k, F.size("months")), nothing, take_in)["spans"].alias("spans")),
    )
    return series.select("product", F.inline(onwards)).select("product", "from_month", F.inline("spans"))
