"""Odd inputs: very long lines, months a century apart, empty tables, other file splits."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from complaintlens import __main__ as command_line
from complaintlens.operators import statistics
from complaintlens.plans import loading, uploads
from complaintlens.plans.inputs import typed_complaints
from complaintlens.sources import uploads as upload_lines


def test_very_long_line_and_double_carriage_return(spark):
    # Made-up upload lines.
    rows = [("f", 2, "a" + "," * 100_000), ("f", 3, "1,1/2/13,Phone,Card,Fee,5,3\r\r")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    bad = upload_lines.malformed_upload_lines(lines).collect()
    assert [r["line_no"] for r in bad] == [2]
    cleaned = lines.where("line_no = 3").select(upload_lines.clean_line(F.col("line"), F.col("line_no"))).first()[0]
    assert cleaned.endswith("3\r")


def test_unreadable_manifest_stops_the_load(spark):
    store = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{store}/manifest")  # there, but without a readable file
    lines = spark.createDataFrame([("f", 2, "1,1/2/13,Phone,Card,Fee,5,3")], "file_name string, line_no long, line string")
    with pytest.raises(AnalysisException):
        uploads.load_uploads(spark, lines, store)


def test_sample_does_not_depend_on_the_split(spark, small_dir):
    typed = typed_complaints(spark, small_dir)
    one, many = (sorted(map(str, statistics.stratified_sample(t, 5).collect())) for t in (typed.coalesce(1), typed.repartition(7)))
    assert one == many and one


def test_empty_lookup_is_in_the_load_summary(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ("complaint_records", "active_customer_counts", "service_cost_rates"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (table.limit(0) if name == "service_cost_rates" else table).write.parquet(f"{folder}/{name}.parquet")
    counts = {r["table_name"]: r["rows_read"] for r in loading.load_inputs(spark, folder).collect()}
    assert counts["service_cost_rates"] == 0 and len(counts) == 3


def test_command_line_takes_job_parameters(spark, small_dir):
    out = f"{tempfile.mkdtemp(prefix='run-')}/report"
    command_line.main(["reports.stability_report", small_dir, out, "--set", "rate_pct=0"])
    assert spark.read.parquet(out).agg(F.max("expected")).first()[0] == 0
