"""Command line: list the jobs, or run one and write its result as Parquet.

    python -m pricepanel list
    python -m pricepanel run ytd_return /data/landed --output /data/marts/ytd_return
    python -m pricepanel run best_day /data/landed --show 5 --local

Under ``spark-submit`` the session comes from the cluster's settings; ``--local``
starts a local session for development instead.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pricepanel.plans import jobs

# Helpers in the jobs module that build shared inputs rather than answer a query.
_INPUTS = {
    "feed",
    "raw",
    "bars",
    "returns",
    "features",
    "summary",
    "peaks",
    "drawdown",
    "lookup_table",
    "configured_universe",
    "run_date",
    "raw_run_date",
    "run_landing",
    "refresh_store",
    "symbol_blocks",
}


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and name not in _INPUTS
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricepanel", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("data_dir", help="folder holding feed_bars.parquet and the other landed tables")
    run.add_argument("--output", help="write the result here as Parquet, replacing what is there")
    run.add_argument("--store", help="folder of the lasting raw table that a loading job continues")
    run.add_argument("--as-of", type=dt.date.fromisoformat, help="run date of a backfill or daily increment")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--local", action="store_true", help="use a local session")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    job = getattr(jobs, args.job)
    options = {k: v for k, v in (("store", args.store), ("as_of", args.as_of)) if v is not None}
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown))}")

    if args.local:
        from pricepanel.session import local_session

        spark = local_session()
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"pricepanel-{args.job}").getOrCreate()
    result = job(spark, args.data_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
