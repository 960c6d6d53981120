"""Physical plans: filters reach the scan, no Python per row, bounded shuffles."""

import contextlib
import io
import os
import tempfile

from pyspark.sql import functions as F

from complaintlens.operators.asof import events_so_far
from complaintlens.operators.cleaning import checked_lines
from complaintlens.operators.restatements import month_end_restatements
from complaintlens.plans import console, loading, reports
from complaintlens.sources import tables
from complaintlens.streaming.feeds import latest_version


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_reports_run_no_python_per_row(spark, small_dir):
    for job in (reports.stability_report, reports.feature_report, reports.mode_report, reports.hot_spot_findings):
        text = plan_text(job(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(reports.mode_report(spark, small_dir))
    schema_line = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "product" in schema_line and "mode" in schema_line and "rating" in schema_line
    assert "feature" not in schema_line and "complaint_id" not in schema_line


def test_complaints_aggregated_before_exchange(spark, small_dir):
    text = plan_text(reports.stability_report(spark, small_dir))
    assert "partial_count" in text


def test_stored_complaints_prune_month_partitions(spark, small_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="run-"), "complaints")
    stored = loading.ingest_complaints(spark, small_dir, store)
    one_month = stored.where(F.col("month") == F.lit("2014-03-01").cast("date"))
    text = plan_text(one_month)
    assert "PartitionFilters: [isnotnull(month" in text
    assert one_month.count() == stored.where(F.col("month") == F.lit("2014-03-01").cast("date")).count()


def test_sample_takes_partial_top_k_before_shuffle(spark, small_dir):
    text = plan_text(reports.stratified_complaint_sample(spark, small_dir))
    assert "WindowGroupLimit" in text


def test_windows_are_partitioned(spark, small_dir):
    for job in (reports.feature_report, reports.complaint_trend, reports.mode_report):
        text = plan_text(job(spark, small_dir))
        for line in text.splitlines():
            if line.startswith("Arguments") and "windowspecdefinition" in line:
                assert "windowspecdefinition(" in line and "specifiedwindowframe" in line
        assert "SinglePartition" not in text


def test_serving_aggregates_only_requested_groups(spark, small_dir):
    text = plan_text(console.serve_feature_requests(spark, small_dir))
    assert "LeftSemi" in text


def before_first_shuffle(df) -> str:
    """The steps of the plan between the first table's scan and its shuffle."""
    tree = plan_text(df).split("\n\n")[0]
    return tree.split("Scan parquet")[0].rsplit("Exchange", 1)[1]


def test_events_are_moved_before_they_are_counted(spark, small_dir):
    complaints = tables.complaint_records(spark, small_dir).select("product", "received_at")
    times = spark.range(1).select(F.lit("a").alias("product"), F.current_timestamp().alias("at"))
    assert "Aggregate" not in before_first_shuffle(events_so_far(times, complaints, ["product"], "at", "received_at"))


def test_events_are_moved_once_to_be_counted(spark, small_dir):
    complaints = tables.complaint_records(spark, small_dir).select("product", "received_at")
    times = spark.range(1).select(F.lit("a").alias("product"), F.current_timestamp().alias("at"))
    tree = plan_text(events_so_far(times, complaints, ["product"], "at", "received_at")).split("\n\n")[0]
    assert tree.split("Scan parquet")[0].split("Window", 1)[1].count("Exchange") == 1


def test_answers_then_and_now_share_the_averages(spark, small_dir):
    text = plan_text(console.outdated_report_answers(spark, small_dir))
    scans = [line for line in text.splitlines() if line.startswith("Location") and "complaint_records" in line]
    assert len(scans) == 2  # both of what had arrived, over one shuffle


def test_lines_are_moved_before_versions_are_compared(spark, small_dir):
    complaints = tables.complaint_records(spark, small_dir)
    assert "Aggregate" not in before_first_shuffle(latest_version(complaints))


def test_cleaning_moves_lines_before_versions_are_compared(spark, small_dir):
    checked = checked_lines(latest_version(tables.complaint_records(spark, small_dir)))
    assert "Aggregate" not in before_first_shuffle(checked)


def test_restatements_move_deliveries_once(spark, small_dir):
    customers = spark.createDataFrame([], "product string, month date, active_customers bigint")
    report = month_end_restatements(tables.complaint_records(spark, small_dir), customers)
    assert "Aggregate" not in before_first_shuffle(report)
    tree = plan_text(report).split("\n\n")[0].split("Scan parquet")[0]
    assert tree.split("Window", 1)[1].count("Exchange") == 1
