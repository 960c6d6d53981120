"""One clean complaint table: latest lines, misspelt products set right, unusable lines apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlens.functions import folded_text
from complaintlens.operators.ingest import reject_reason, typed_complaints, with_parsed_month

#: Characters at the start of a name that deletion keys are made from; bounds their number.
KEYED = 10


def _deletions(text: Column) -> Column:
    """The text without each one of its characters."""
    each = F.sequence(F.lit(1), F.length(text))
    return F.when(
        F.length(text) > 0, F.transform(each, lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))))
    ).otherwise(F.array().cast("array<string>"))


def deletion_keys(name: Column, distance: int) -> Column:
    """What is left of the name's start after up to ``distance`` deletions.

    Names within ``distance`` edits of each other share such a key: an insertion or deletion
    is one deletion on one side, and a replacement one on each.
    """
    start = F.substring(name, 1, KEYED)
    keys = latest = F.array(start)
    for _ in range(distance):
        latest = F.array_distinct(F.flatten(F.transform(latest, _deletions)))
        keys = F.concat(keys, latest)
    return F.array_distinct(keys)


def similar_names(names: DataFrame, known: DataFrame, distance: int = 2) -> DataFrame:
    """``name``, ``known`` and ``distance`` of all pairs at most ``distance`` edits apart.

    Both tables have a column ``name``.  Edits insert, delete or replace one character.  Names
    meet through shared deletion keys, never all with all.
    """
    keyed = names.select("name").dropna().distinct().select("name", F.explode(deletion_keys(F.col("name"), distance)).alias("key"))
    others = known.select(F.col("name").alias("known")).dropna().distinct().select("known", F.explode(deletion_keys(F.col("known"), distance)).alias("key"))
    pairs = keyed.join(others, "key").select("name", "known").distinct()
    return pairs.withColumn("distance", F.levenshtein("name", "known", distance)).where("distance >= 0")


def checked_lines(lines: DataFrame) -> DataFrame:
    """Complaint lines typed, with the ``reason`` why one is unusable (null if it isn't)."""
    reasons = with_parsed_month(lines, "__month").withColumn("reason", reject_reason("stability", "__month"))
    return typed_complaints(reasons, keep=("reason",))


def corrected_products(products: DataFrame, known: DataFrame, similar: DataFrame) -> DataFrame:
    """``name`` and ``product`` for names that are to be replaced by the nearest known one.

    Ties go to the smaller known name in byte order.
    """
    unknown = similar.join(known, "name", "left_anti").join(products, "name", "left_semi")
    return unknown.groupBy("name").agg(F.min(F.struct("distance", "known"))["known"].alias("product"))


def clean_complaints(checked: DataFrame, corrections: DataFrame) -> DataFrame:
    """The usable lines with folded texts and corrected products."""
    rows = checked.where("reason is null").withColumn("name", folded_text("product"))
    return rows.join(corrections.withColumnRenamed("product", "__right"), "name", "left").select(
        "complaint_id", "month", folded_text("mode").alias("mode"), F.coalesce("__right", "name").alias("product"), F.col("product").alias("original_product"),
        folded_text("feature").alias("feature"), "response_time", "rating", "source_file", "line_no", "received_at",
    )
