"""Stored reports: written where asked, replaced only when asked."""

import os
import tempfile

import pytest

from complaintlens.plans import reports
from complaintlens.sources.store import read_stored, write_report


def test_report_written_and_replaced_only_when_asked(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "stability")
    report = reports.stability_report(spark, small_dir)
    write_report(report, path)
    with pytest.raises(Exception):
        write_report(report, path)
    write_report(report, path, overwrite=True)
    back = read_stored(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, report.collect()), key=repr)


def test_report_as_csv(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "modes")
    report = reports.mode_report(spark, small_dir)
    write_report(report, path, format="csv", header="true")
    assert read_stored(spark, path, format="csv", schema=report.schema, header="true").count() == report.count()
