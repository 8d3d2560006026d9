"""Command line: run one report or the whole audience job and write the result.

    python -m audiscope list
    python -m audiscope run REPORT --tables DIR --out PATH [--format parquet]
    python -m audiscope job --tables DIR --out DIR [--model NAME] [--from-csv]

On a cluster, submit with spark-submit; the session is taken from the
environment (``SparkSession.builder.getOrCreate()``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from audiscope.operators import models
from audiscope.plans import csv_ingest, modelling, reports
from audiscope.plans.jobs import AudienceRun
from audiscope.streaming import reports as streaming

MODULES = (reports, modelling, csv_ingest, streaming)


def available() -> dict:
    """Reports by name: every public function of the plan modules taking (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "tables_dir"):
                    found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="audiscope", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list report names")
    run = sub.add_parser("run", help="run one report and write it")
    run.add_argument("report")
    run.add_argument("--tables", required=True, help="folder holding the input Parquet tables")
    run.add_argument("--out", required=True, help="output path")
    run.add_argument("--format", default="parquet")
    job = sub.add_parser("job", help="run the whole audience job, writing every step below --out")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--model", choices=models.MODEL_NAMES, default=models.BOOSTED_TREES,
                     help="classifier that scores the unknown comments")
    job.add_argument("--from-csv", action="store_true", help="take the comments from the CSV exports of the tables folder")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(available()))
        return 0
    spark = SparkSession.builder.appName("audiscope").getOrCreate()
    if args.command == "run":
        reports_by_name = available()
        if args.report not in reports_by_name:
            parser.error(f"unknown report {args.report!r}; see 'list'")
        df = reports_by_name[args.report](spark, args.tables)
        df.write.mode("overwrite").format(args.format).save(args.out)
        return 0
    run_all = AudienceRun(spark, args.tables, out=args.out, scorer=args.model, from_csv=args.from_csv)
    for step in (run_all.model_metrics, run_all.owner_fraction, run_all.owner_terms, run_all.owner_creators,
                 run_all.audience_users):
        step()
    print(run_all.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
