"""Product-months whose complaint count changed after the month's books were closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.functions import month_end_plus
from complaintlens.operators.ingest import stability_complaints, typed_complaints
from complaintlens.operators.stability import expected_complaints
from complaintlens.sources.tables import COMPLAINT_FIELDS


def month_end_restatements(raw: DataFrame, customers: DataFrame, close_after_days: int = 30, rate_pct: int = 10) -> DataFrame:
    """Complaints per product and month as known at closing and as known now, where they differ.

    A line of an uploaded file can be delivered again with other values; the latest delivery
    holds.  A delivery is the one known at closing if it came before and the next one didn't.
    """
    line = ("source_file", "line_no", "received_at")
    # All deliveries of a line are brought together once, for both steps.
    # Of deliveries of the same time the one greater in its fields, taken in order, holds.
    deliveries = raw.repartition("source_file", "line_no").groupBy(*line).agg(F.max(F.struct(*COMPLAINT_FIELDS)).alias("value"))
    by_time = Window.partitionBy("source_file", "line_no").orderBy(F.col("received_at").asc_nulls_first())
    known = deliveries.select(*line, "value.*", F.lead("received_at").over(by_time).alias("next_at"))
    typed = stability_complaints(typed_complaints(known, keep=("next_at",)))
    closing = month_end_plus(F.col("month"), close_after_days)
    at_closing = (F.col("received_at") < closing) & (F.col("next_at").isNull() | (F.col("next_at") >= closing))
    counts = typed.groupBy("product", "month").agg(
        F.count(F.when(at_closing, 1)).alias("closed_actual"), F.count(F.when(F.col("next_at").isNull(), 1)).alias("final_actual")
    )
    expected = expected_complaints(F.col("active_customers"), rate_pct)
    changed = (F.col("expected") > 0) & ((F.col("closed_actual") > F.col("expected")) != (F.col("final_actual") > F.col("expected")))
    return (
        counts.where("closed_actual <> final_actual")
        .join(customers, ["product", "month"], "left")
        .withColumn("expected", expected)
        .select("product", "month", "closed_actual", "final_actual", "expected", F.coalesce(changed, F.lit(False)).alias("verdict_changed"))
    )
