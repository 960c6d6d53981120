"""One run from CSV files to the stored reports."""

import tempfile

import pytest

from complaintlens import csv_reports
from complaintlens.plans import reports
from complaintlens.sources import csv_files, tables
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def run(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="run-")
    csv_files.export_csv(tables.complaint_records(spark, odd_dir).select(*tables.COMPLAINT_FIELDS), f"{work}/complaints")
    csv_files.export_csv(tables.active_customer_counts(spark, odd_dir), f"{work}/customers")
    csv_files.export_csv(tables.service_cost_rates(spark, odd_dir), f"{work}/costs")

    def start(out, *more):
        inputs = [f"--{name}={work}/{name}" for name in ("complaints", "customers", "costs")]
        outputs = [f"--{name}-out={work}/{out}/{name}" for name in ("stability", "feature", "mode")]
        return f"{work}/{out}", csv_reports.main([*inputs, *outputs, "--multi-line", *more], spark)

    return start


def test_reports_equal_those_of_the_tables(spark, odd_dir, run):
    out, unknown = run("known", "--product=everyday checking", "--month=6/16", "--rate=12", "--default-cost=7")
    assert unknown == []
    expected = {
        "stability": reports.stability_report(spark, odd_dir, 12),
        "feature": reports.feature_report(spark, odd_dir, "everyday checking", "6/16", 7),
        "mode": reports.mode_report(spark, odd_dir, "everyday checking"),
    }
    for name, df in expected.items():
        assert_same_rows(spark_rows(spark.read.parquet(f"{out}/{name}")), spark_rows(df), df.columns)


def test_unknown_product_is_reported(run, capsys):
    _, unknown = run("unknown", "--product=no such product", "--month=6/16")
    assert len(unknown) == 2 and "no such product" in capsys.readouterr().out


@pytest.mark.parametrize("wrong", ["--rate=ten", "--rate=1.5", "--month=13/13"])
def test_unreadable_arguments_end_the_run(run, wrong):
    with pytest.raises(SystemExit):
        run("wrong", "--product=x", "--month=6/16", wrong)
