"""Run one report from the command line and store its result as parquet.

    python -m kpiforge REPORT SOURCE_FOLDER OUTPUT_FOLDER [--state-folder FOLDER]

OUTPUT_FOLDER must not exist yet. Builds and streams keep their history, progress and earlier
results in the state folder and go on from there the next time; without it they start anew.

REPORT is the name of a function in :mod:`kpiforge.plans.jobs`, such as
``revenue_summary_mart``; SOURCE_FOLDER holds the raw parquet sources. The
session comes from ``SparkSession.builder``, so ``spark-submit`` settings
(master, checkpoint folder, memory) apply.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from kpiforge.plans import jobs


def report_names() -> list[str]:
    """Names of the reports, which all take ``(spark, folder)`` first."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kpiforge", description="Run one kpiforge report.")
    parser.add_argument("report", choices=report_names())
    parser.add_argument("source_folder")
    parser.add_argument("output_folder")
    parser.add_argument("--state-folder")
    args = parser.parse_args(argv)
    report = getattr(jobs, args.report)
    options = {}
    if args.state_folder:
        if "target" not in inspect.signature(report).parameters:
            parser.error(f"{args.report} keeps no state")
        options["target"] = args.state_folder
    spark = SparkSession.builder.appName(f"kpiforge-{args.report}").getOrCreate()
    report(spark, args.source_folder, **options).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
