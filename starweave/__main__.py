"""Command line: list the jobs, or run one over a folder of source tables.

    python -m starweave list
    python -m starweave run JOB SOURCE_FOLDER [--output PATH] [--show N]

With ``--output`` the result is written as Parquet (replacing an earlier
copy); otherwise its first rows are printed.  Under ``spark-submit`` the
session takes the cluster's settings.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from starweave.plans import jobs


def available_jobs() -> dict[str, str]:
    """Job name -> first line of its description."""
    return {
        name: (fn.__doc__ or "").strip().splitlines()[0]
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starweave", description="Sales warehouse and OLAP jobs on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(available_jobs()))
    run.add_argument("sources", help="folder holding <table>.parquet for each source table")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, description in sorted(available_jobs().items()):
            print(f"{name:38s} {description}")
        return
    spark = SparkSession.builder.appName(f"starweave {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.sources)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
