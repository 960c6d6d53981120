"""What lies behind a rise in complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.functions import folded_text
from complaintlens.operators.ingest import stability_complaints

#: Calendar months before a breach that say what is usual.
MONTHS = 3


def breach_root_causes(typed: DataFrame, breaches: DataFrame) -> DataFrame:
    """Per breach (product and month), the smallest part of the complaints that explains half of the rise.

    A part is all complaints, those about one feature, through one channel, or both; ``feature``
    and ``channel`` are null where they don't limit it and empty for complaints without one.  The
    rise is the month's number above the mean of the ``MONTHS`` before, each of which must have
    complaints.  Of parts of the same size the one with the larger rise is taken, then the first
    by feature and channel.  Complaints are counted per cell first, and cells only meet the
    breaches they matter for.
    """
    present = [F.coalesce(c, F.lit("")) for c in (F.col("feature"), folded_text("mode"))]
    cells = stability_complaints(typed).groupBy("product", "month", present[0].alias("feature"), present[1].alias("channel")).agg(F.count(F.lit(1)).alias("n"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(MONTHS))).alias("ahead")
    near = cells.select("product", "feature", "channel", "n", "month", ahead).withColumn("month", F.expr("add_months(month, ahead)"))
    now, before = F.sum(F.when(F.col("ahead") == 0, F.col("n")).otherwise(0)), F.sum(F.when(F.col("ahead") > 0, F.col("n")).otherwise(0))
    near = near.join(breaches.select("product", "month"), ["product", "month"])
    complete = near.where("ahead > 0").groupBy("product", "month").agg(F.count_distinct("ahead").alias("months")).where(F.col("months") == MONTHS)
    parts = (
        near.groupBy("product", "month", "feature", "channel").agg(now.alias("now"), before.alias("before"))
        .groupingSets(
            [["product", "month", *part] for part in ([], ["feature"], ["channel"], ["feature", "channel"])], "product", "month", "feature", "channel"
        )
        # Rises are counted in parts of a month, so that they compare exactly.
        .agg(F.sum("now").alias("complaints"), F.sum("before").alias("before"), (MONTHS * F.sum("now") - F.sum("before")).alias("rise"), F.grouping_id().alias("limits"))
    )
    whole = parts.where("limits = 3 and rise > 0").select("product", "month", F.col("rise").alias("product_rise")).join(complete, ["product", "month"])
    order = F.struct("complaints", (-F.col("rise")).alias("less"), "feature", "channel", "before")
    best = parts.join(whole, ["product", "month"]).where("2 * rise >= product_rise").groupBy("product", "month", "product_rise").agg(F.min(order).alias("part"))
    return best.select(
        "product", "month", "part.feature", "part.channel", "part.complaints", (F.col("part.before") / MONTHS).alias("usual"),
        (-F.col("part.less") / MONTHS).alias("rise"), (F.col("product_rise") / MONTHS).alias("product_rise"),
    )
