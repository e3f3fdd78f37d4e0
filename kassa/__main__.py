"""Run one job from the command line.

    python -m kassa <job> <exports folder> [--output DIR] [--show N] [--master local[8]]

``<job>`` is a function of ``kassa.plans.jobs`` taking (session, folder),
for example ``customer_tiers`` or ``record_stock_changes_batch``.  With
``--output`` the result is written there as Parquet and the job's own tables
go below it (``spark.kassa.output.dir``); otherwise the first rows are shown.
Under ``spark-submit`` the session of the submitting cluster is used.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import SparkSession

from kassa.plans import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m kassa", description="Run one kassa job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding <table>.parquet exports and feeds")
    parser.add_argument("--output", help="write the result (and the job's tables) below this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"kassa-{args.job}").config("spark.sql.session.timeZone", "UTC")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if args.output:
        spark.conf.set("spark.kassa.output.dir", args.output)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        target = os.path.join(args.output, args.job, "result")
        result.write.mode("overwrite").parquet(target)
        print(target)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
