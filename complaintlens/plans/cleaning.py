"""From raw deliveries to one clean complaint table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from complaintlens.functions import folded_text
from complaintlens.operators import cleaning
from complaintlens.plans.inputs import active_customers
from complaintlens.session import new_work_dir
from complaintlens.sources import store, tables
from complaintlens.streaming.feeds import latest_version


def clean_complaint_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The latest version of every usable complaint line, with misspelt products set right.

    Stores three tables under ``out``, which a later run replaces together: ``complaints``;
    ``quarantine``, the unusable lines with the reason; and ``similar_products``, every unknown
    product with all known ones at most two edits away.
    """
    out = out or new_work_dir(spark, "clean-complaints")
    known = active_customers(spark, folder).select(folded_text("product").alias("name")).distinct()

    def write(target: str) -> None:
        checked = cleaning.checked_lines(latest_version(tables.complaint_records(spark, folder)))
        store.write_report(checked, f"{target}/lines")
        checked = store.read_stored(spark, f"{target}/lines")
        store.write_report(checked.where("reason is not null"), f"{target}/quarantine")
        products = checked.where("reason is null").select(folded_text("product").alias("name")).distinct()
        store.write_report(cleaning.similar_names(products.join(known, "name", "left_anti"), known), f"{target}/similar_products")
        similar = store.read_stored(spark, f"{target}/similar_products")
        store.write_report(cleaning.clean_complaints(checked, cleaning.corrected_products(products, known, similar)), f"{target}/complaints")

    return store.read_stored(spark, f"{store.publish(spark, out, write)}/complaints")
