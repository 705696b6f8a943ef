"""Command-line runner: ``python -m litlake <job> <raw-folder> [options]``.

Runs one job from ``litlake.jobs`` on a session built with the project's
defaults, then shows its rows or saves them. ``--fail-on-block`` runs the
quality gate or the staged publish in the form that fails the run when a
blocking rule fails.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from litlake import jobs
from litlake.plans import lake_run, named, publish, quality
from litlake.session import build_session, lake_root, new_run_id


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="litlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry), help="job to run")
    parser.add_argument("raw", help="folder holding one <table>.parquet per raw table")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--driver-memory", default=None, help="driver heap, e.g. 8g (local mode runs in it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", default=None, help="save the result as Parquet in this new folder")
    parser.add_argument("--query", default="all",
                        help="for named_query: the saved query to run, or 'all' (default)")
    parser.add_argument("--list", action="store_true", help="for named_query: list the saved queries and exit")
    parser.add_argument("--fail-on-block", action="store_true",
                        help="for silver_quality_gate, silver_staged_publish and lake_run: fail when a blocking rule fails")
    args = parser.parse_args(argv)

    spark = build_session(args.master, driver_memory=args.driver_memory)
    if args.job == "named_query" and (args.list or args.query != "all"):
        if args.list:
            named.list_queries(spark).show(truncate=False)
            return 0
        known = named.saved_queries()
        if args.query not in known:
            print(f"unknown saved query {args.query!r}; known: {', '.join(known)}", file=sys.stderr)
            return 2
        jobs.silver_build(spark, args.raw)
        jobs.query_published(spark, args.query).show(truncate=False)
        return 0
    if args.fail_on_block and args.job == "lake_run":
        try:
            result = lake_run.run_lake(spark, args.raw, lake_root(spark))
        except quality.QualityGateError as err:
            err.rows.show(args.show, truncate=False)
            print(f"blocked: {err}", file=sys.stderr)
            return 2
    elif args.fail_on_block and args.job in ("silver_quality_gate", "silver_staged_publish"):
        bronze = {n: spark.read.parquet(f"{args.raw.rstrip('/')}/{n}.parquet") for n in publish.BRONZE_INPUTS}
        try:
            if args.job == "silver_quality_gate":
                written = publish.written_silver(spark, bronze, f"{lake_root(spark)}/silver_runs/{new_run_id()}")
                result = quality.run_gate(spark, written, bronze,
                                          f"{lake_root(spark)}/reports", raise_on_block=True)
            else:
                result = publish.staged_publish(spark, bronze, lake_root(spark), raise_on_block=True)
        except quality.QualityGateError as err:
            print(f"blocked: {err}", file=sys.stderr)
            return 2
    else:
        result = registry[args.job](spark, args.raw)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
