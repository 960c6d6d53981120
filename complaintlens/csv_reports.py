"""The three reports from CSV files, for one product and month.

    python -m complaintlens.csv_reports --complaints in/complaints.csv --customers in/customers.csv \\
        --costs in/costs.csv --product "everyday checking" --month 6/16 --rate 10 \\
        --stability-out out/stability --feature-out out/feature --mode-out out/mode

The stability report covers all products and months, the feature report the chosen product
and month, and the mode report the chosen product.  Inputs are files or folders of files with
a header line.  Reports are stored as Parquet; an existing output folder is an error.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from complaintlens.functions import parse_month_argument
from complaintlens.operators import features, ingest, modes, stability
from complaintlens.session import build_session
from complaintlens.sources import csv_files
from complaintlens.sources.store import write_report


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m complaintlens.csv_reports", description=__doc__.splitlines()[0])
    parser.add_argument("--complaints", required=True, help="complaint CSV files")
    parser.add_argument("--customers", required=True, help="CSV files of active customers")
    parser.add_argument("--costs", required=True, help="CSV files of service costs")
    parser.add_argument("--product", required=True)
    parser.add_argument("--month", required=True, type=parse_month_argument, help="as M/yy")
    parser.add_argument("--rate", type=int, default=10, help="tolerated complaints per hundred customers")
    parser.add_argument("--default-cost", type=int, default=10, help="cost of features without a rate")
    parser.add_argument("--multi-line", action="store_true", help="quoted fields may hold line breaks")
    for report in ("stability", "feature", "mode"):
        parser.add_argument(f"--{report}-out", required=True, help=f"new folder for the {report} report")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> list[str]:
    """Stores the three reports; returns (and prints) what the inputs don't know."""
    args = _parser().parse_args(argv)
    spark = spark or build_session("complaint reports")
    typed = ingest.typed_complaints(csv_files.read_complaints(spark, args.complaints, multi_line=args.multi_line))
    customers = ingest.active_customers_lookup(csv_files.read_active_customers(spark, args.customers, args.multi_line))
    costs = ingest.service_costs_lookup(csv_files.read_service_costs(spark, args.costs, args.multi_line))

    write_report(stability.stability_report(typed, customers, args.rate), args.stability_out)
    write_report(features.feature_report(typed, costs, args.product, args.month, args.default_cost), args.feature_out)
    write_report(modes.mode_report(typed, args.product), args.mode_out)

    unknown = []
    if spark.read.parquet(args.mode_out).isEmpty():
        unknown.append(f"No rated complaints about product {args.product!r}")
    if spark.read.parquet(args.feature_out).isEmpty():
        unknown.append(f"No complaints with rating and response time about product {args.product!r} in {args.month:%B %Y}")
    for line in unknown:
        print(line)
    return unknown


if __name__ == "__main__":
    main()
