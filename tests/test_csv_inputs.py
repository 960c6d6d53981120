"""The three inputs read from CSV files give the same reports as the hand tables."""

import os
import tempfile

from complaintlens.operators import ingest, stability
from complaintlens.sources import csv_files
from tests import hand_tables as hand


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_inputs_match_hand_tables(spark):
    root = tempfile.mkdtemp(prefix="run-")
    lines = ["Id,Date,Mode,Product,Feature,ResponseTime,Rating"]
    for r in hand.COMPLAINTS:
        lines.append(",".join(f'"{v}"' if "," in v else v for v in r))
    lines.append("99,1/5/13,Phone,Savings")  # short line: kept with NULLs
    lines.append("98,1/5/13,Phone,Savings,Login,2,5,extra")  # long line: extra field ignored
    _write(f"{root}/complaints", "complaints.csv", "\r\n".join(lines))
    _write(f"{root}/customers", "customers.csv", "\r\n".join(["Product,ActiveCustomer,Month"] + [",".join(r) for r in hand.CUSTOMERS]))
    _write(f"{root}/costs", "costs.csv", "\r\n".join(["Product,Feature ,Cost"] + [",".join(r) for r in hand.COSTS]))

    raw = csv_files.read_complaints(spark, f"{root}/complaints")
    assert raw.count() == len(hand.COMPLAINTS) + 2
    short = raw.where("complaint_id = '99'").first()
    assert short.feature is None and short.rating is None
    assert raw.where("complaint_id = '98'").first().rating == "5"
    assert raw.where("complaint_id = '5'").first().feature == "Fees, other"

    typed = ingest.typed_complaints(raw.where("complaint_id NOT IN ('98', '99')"))
    from_csv = stability.stability_report(typed, ingest.active_customers_lookup(csv_files.read_active_customers(spark, f"{root}/customers")))
    from_tables = stability.stability_report(
        ingest.typed_complaints(hand.complaints(spark)), ingest.active_customers_lookup(hand.customers(spark))
    )
    assert sorted(map(tuple, from_csv.collect()), key=repr) == sorted(map(tuple, from_tables.collect()), key=repr)
    costs = ingest.service_costs_lookup(csv_files.read_service_costs(spark, f"{root}/costs"))
    assert costs.count() == 5
