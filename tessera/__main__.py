"""Run one job from the command line and write its result as Parquet.

Usage::

    spark-submit --py-files tessera.zip tessera/__main__.py ledger.closing_balance_job /data/bank /out/balances
    python -m tessera weekly.impact_job /data/retail /out/impact --show 20

The job is named as ``<domain module>.<function>`` from ``tessera.plans``
or ``tessera.streaming.jobs``; it receives the Spark session and the data
folder. The output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = ("audience", "clickstream", "delivery", "ledger", "subscriptions", "weekly")


def resolve(name: str):
    module, _, func = name.rpartition(".")
    if module in PLAN_MODULES:
        mod = importlib.import_module(f"tessera.plans.{module}")
    elif module == "streaming":
        mod = importlib.import_module("tessera.streaming.jobs")
    else:
        raise SystemExit(f"unknown job module {module!r}; use one of {', '.join(PLAN_MODULES)} or streaming")
    if not func.endswith("_job") or not hasattr(mod, func):
        raise SystemExit(f"{name!r} is not a job; job functions end in _job")
    return getattr(mod, func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job as <module>.<function>, e.g. ledger.closing_balance_job")
    parser.add_argument("data_dir", help="folder holding the raw <table>.parquet inputs")
    parser.add_argument("output", help="new folder for the result (Parquet)")
    parser.add_argument("--show", type=int, default=0, help="also print this many result rows")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"tessera {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        spark.read.parquet(args.output).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
