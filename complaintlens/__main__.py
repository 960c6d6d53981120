"""Run one job over a table folder and store its result.

    python -m complaintlens reports.stability_report /data/tables /data/out/stability
    python -m complaintlens console.serve_feature_requests /data/tables /data/out/served --format csv

The job is named as ``<plans module>.<function>``; every job function takes
(spark, folder) and returns a DataFrame.  The result is written with
``sources.store.write_report``; an existing output folder is replaced only
with ``--overwrite``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from complaintlens.session import build_session
from complaintlens.sources.store import write_report


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m complaintlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<plans module>.<function>, e.g. reports.stability_report")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("out", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
    parser.add_argument("--master", default=None, help="Spark master; default: from spark-submit")
    parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, e.g. rate_pct=12 or product=Checking"
    )
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    module = importlib.import_module(f"complaintlens.plans.{module_name}")
    job = getattr(module, function_name)
    parameters = dict(x.split("=", 1) for x in args.set)
    for name, value in parameters.items():
        if "int" in str(inspect.signature(job).parameters[name].annotation):
            parameters[name] = int(value)
    spark = build_session(master=args.master)
    options = {"header": "true"} if args.format == "csv" else {}
    write_report(job(spark, args.folder, **parameters), args.out, format=args.format, overwrite=args.overwrite, **options)


if __name__ == "__main__":
    main()
