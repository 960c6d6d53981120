"""Loading and data-quality jobs against their SQL statements, plus storage checks."""

import datetime as dt
import os
import tempfile

import pytest

from complaintlens.operators import quality as quality_operators
from complaintlens.plans import loading, quality
from complaintlens.sources import csv_files
from complaintlens.sources.tables import RAW_COMPLAINTS

JOBS = {
    "ingest_complaints": loading.ingest_complaints,
    "ingest_active_customers": loading.ingest_active_customers,
    "ingest_service_costs": loading.ingest_service_costs,
    "load_inputs": loading.load_inputs,
    "complaint_rejects": loading.complaint_rejects,
    "mode_ratings_export": loading.mode_ratings_export,
    "export_report_csv": loading.export_report_csv,
    "duplicate_complaints": quality.duplicate_complaints,
    "redelivered_lines": quality.redelivered_lines,
    "source_file_quality": quality.source_file_quality,
    "lookup_key_conflicts": quality.lookup_key_conflicts,
    "product_name_variants": quality.product_name_variants,
    "late_arrivals": quality.late_arrivals,
}


def test_complaints_stored_partitioned_by_month_and_replaced_on_rerun(spark, small_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="run-"), "complaints")
    first = loading.ingest_complaints(spark, small_dir, store).count()
    again = loading.ingest_complaints(spark, small_dir, store).count()
    assert first == again
    parts = [p for p in os.listdir(store) if p.startswith("month=")]
    assert "month=__HIVE_DEFAULT_PARTITION__" in parts
    assert len(parts) > 12


def test_csv_export_round_trip_keeps_awkward_text(spark):
    from pyspark.sql import functions as F

    from complaintlens.plans.loading import TYPED_COMPLAINTS
    from complaintlens.sources import csv_files

    # Made-up rows for the test: quotes, commas, line breaks, padding, accents,
    # an empty string and NULLs.
    rows = [
        ("a,b", None, ' "x" ', "Crédit", "line1\nline2\r\nline3", 5, -1, "f.csv", 2, None),
        ("", None, "  ", "Crédit", 'say ""hi""', None, 0, "f.csv", 3, None),
        (None, None, "\\", "x" * 5000, "tab\there", 2147483647, None, "g.csv", 4, None),
    ]
    df = spark.createDataFrame(rows, TYPED_COMPLAINTS).withColumn("month", F.lit("2013-01-01").cast("date")).withColumn(
        "received_at", F.lit("2013-02-03 04:05:06.123456").cast("timestamp")
    )
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "csv")
    csv_files.export_csv(df, out)
    back = csv_files.read_csv(spark, out, TYPED_COMPLAINTS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_mode_ratings_written_as_plain_decimals(spark):
    from pyspark.sql import functions as F

    from complaintlens.plans.loading import MODE_RATINGS
    from complaintlens.sources import csv_files

    values = [4.0, 10 / 3, 5.0e-5, 0.0, 2.5, 1 / 7]
    df = spark.createDataFrame([(f"P_{i}", v) for i, v in enumerate(values)], MODE_RATINGS)
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "ratings")
    csv_files.write_mode_ratings(df, out)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".csv"))
    assert "E" not in text and "e-" not in text
    assert "P_0\t4.0\n" in text
    back = {r.product_mode: r.avg_rating for r in csv_files.read_tab_separated(spark, out, MODE_RATINGS).collect()}
    assert back == {f"P_{i}": v for i, v in enumerate(values)}
    assert df.where(F.col("avg_rating").isNull()).count() == 0


def test_exported_files_have_bounded_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "FILE_RECORDS", 10)
    csv_files.export_csv(spark.range(35).coalesce(1), f"{tmp_path}/out")
    assert len(list((tmp_path / "out").glob("*.csv"))) == 4
    assert csv_files.read_csv(spark, f"{tmp_path}/out", spark.range(1).schema).count() == 35


def test_redelivered_lines_looks_at_lines_that_came_again_only(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(quality_operators, "stored", lambda df, purpose: kept.append(df) or df)
    at = dt.datetime(2020, 1, 1)
    rows = [(str(k), *["x"] * 6, "f", line, at) for k, line in ((1, 1), (2, 2), (2, 2), (3, 3), (4, 3), (5, None), (6, None))]
    found = quality_operators.redelivered_lines(spark.createDataFrame(rows, RAW_COMPLAINTS)).collect()
    assert {(r["line_no"], r["deliveries"], r["versions"], *r["changed_columns"]) for r in found} == {(3, 2, 2, "complaint_id"), (None, 2, 2, "complaint_id")}
    assert {r["line"] for r in kept[0].collect()} == {2, 3, None}
