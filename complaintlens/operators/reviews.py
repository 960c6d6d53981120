"""Console reports set against the complaints that arrive around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.functions import product_key
from complaintlens.operators.asof import HOUR, events_so_far, nearest_events
from complaintlens.operators.console import SERVED
from complaintlens.operators.features import feature_averages, feature_report_from_averages
from complaintlens.sources.store import stored


def served_reports(replay: DataFrame) -> DataFrame:
    """Served report requests with ``product_key``, null for reports on all products."""
    about = F.when(F.col("option").isin(2, 3), F.lower(F.trim("product_text")))
    return replay.where(F.col("status") == SERVED).select("request_id", "session_id", "requested_at", about.alias("product_key"))


def complaint_review_lag(complaints: DataFrame, reports: DataFrame) -> DataFrame:
    """Each complaint with the last report on its product before it came and the next one after.

    ``complaints`` has source_file, line_no, received_at and product (present); repeated rows
    stay.  ``waiting_seconds`` runs from the receipt to the next report.
    """
    rows = complaints.select("source_file", "line_no", "received_at", "product", product_key().alias("product_key"))
    near = nearest_events(rows, reports.where("product_key is not null"), ["product_key"], "received_at", "requested_at", "request_id")
    waiting = F.floor((F.unix_micros("next.at") - F.unix_micros("row.received_at")) / F.lit(1_000_000)).cast("bigint")
    columns = [F.col(f"row.{c}") for c in ("source_file", "line_no", "received_at", "product")]
    return near.select(*columns, F.col("last.id").alias("last_request_id"), F.col("next.id").alias("next_request_id"), waiting.alias("waiting_seconds"))


def session_data_changes(reports: DataFrame, complaints: DataFrame) -> DataFrame:
    """Per console session, the complaints that arrived between its first and its last report.

    ``arrived`` counts all of them, ``arrived_on_request`` those about a product that one of the
    session's reports is on.  Both are differences of running counts at the two times, so
    sessions may overlap and last as long as they like.
    """
    sessions = reports.groupBy("session_id").agg(F.min("requested_at").alias("first_report_at"), F.max("requested_at").alias("last_report_at"))
    complaints = complaints.select("received_at", product_key().alias("product_key"))

    def arrived(spans: DataFrame, keys: list[str], name: str) -> DataFrame:
        ends = F.array(F.struct(F.col("first_report_at").alias("at"), F.lit(-1).alias("sign")), F.struct(F.col("last_report_at").alias("at"), F.lit(1).alias("sign")))
        counts = events_so_far(spans.select("session_id", *keys, F.inline(ends)), complaints, keys, "at", "received_at")
        return counts.groupBy("row.session_id").agg(F.sum(F.col("so_far") * F.col("row.sign")).alias(name))

    on_products = reports.where("product_key is not null").select("session_id", "product_key").distinct().join(sessions, "session_id")
    counted = sessions.join(arrived(sessions, [], "arrived"), "session_id").join(arrived(on_products, ["product_key"], "arrived_on_request"), "session_id", "left")
    return counted.fillna(0, ["arrived_on_request"]).select("session_id", "first_report_at", "last_report_at", "arrived", "arrived_on_request")


def _answers(averages: DataFrame, costs: DataFrame, when: str) -> DataFrame:
    """Complaints and best feature of each product and month."""
    report = feature_report_from_averages(averages, costs, columns=("product_key", "month", "feature", "complaints", "is_best"))
    best = F.max(F.when(F.col("is_best"), F.col("feature")))
    return report.groupBy("product_key", "month").agg(F.sum("complaints").alias(f"complaints_{when}"), best.alias(f"best_{when}"))


def outdated_report_answers(requests: DataFrame, complaints: DataFrame, costs: DataFrame) -> DataFrame:
    """Feature reports whose best feature was another one when they were served than it is now.

    ``requests`` has request_id, requested_at, product_key and month; those without complaints
    now have no row.  ``complaints`` are those of the feature report.  What had arrived by a
    request comes from running totals per feature, so no complaint is paired with a request.
    A report without a best feature differs from one that has one.
    """
    keys = ["product_key", "month"]
    asked = complaints.join(requests.select(*keys).distinct(), keys, "left_semi")
    now = stored(feature_averages(asked), "feature-averages")  # small, and needed for both answers
    times = requests.select(*keys, "requested_at").distinct().join(now.select(*keys, "feature"), keys)
    so_far = events_so_far(times, asked, [*keys, "feature"], "requested_at", "received_at", 24 * HOUR, ("rating", "response_time"))
    then = so_far.where("so_far > 0").select(
        "row.product_key",
        # Each time has a report of its own, as each month has.
        F.struct("row.month", "row.requested_at").alias("month"),
        "row.feature",
        (F.col("rating_so_far") / F.col("so_far")).alias("avg_rating"),
        (F.col("response_time_so_far") / F.col("so_far")).alias("avg_response_time"),
        F.col("so_far").alias("complaints"),
    )
    then = _answers(then, costs, "then").select("product_key", "month.*", "complaints_then", "best_then")
    both = requests.join(_answers(now, costs, "now"), keys).join(then, [*keys, "requested_at"], "left").fillna(0, ["complaints_then"])
    outdated = (~F.col("best_then").eqNullSafe(F.col("best_now"))).alias("outdated")
    return both.select("request_id", *keys, "complaints_then", "complaints_now", "best_then", "best_now", outdated)
