"""Run one named job over a folder of tables and write its result.

    python -m anemo --list
    python -m anemo turbine_message_counts /data/tables --output /data/out/counts
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from anemo.plans.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="anemo", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="where to write the result; printed when absent")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder")
    spark = SparkSession.builder.appName(f"anemo-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
