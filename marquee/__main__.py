"""Command line: run one job over a folder of landed tables.

    python -m marquee list
    python -m marquee run genre_average_rating --tables /data/landed --show 20
    python -m marquee run genre_average_rating --tables /data/landed --json
    python -m marquee run top_hashtag --tables /data/landed --out /data/reports/top_hashtag

``--out`` writes the result as Parquet and ``--json`` prints a small result whole,
one object per line; without either the first rows are shown.
Spark settings come from the environment (``spark-submit`` or
``PYSPARK_SUBMIT_ARGS``); iterative jobs need ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from marquee.jobs import table_jobs
from marquee.sources.sinks import collect_result, write_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the landed Parquet tables")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--json", action="store_true", help="print every row of a small result")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    jobs = table_jobs()
    if args.command == "list":
        print("\n".join(jobs))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"marquee-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    if args.out:
        write_table(result, args.out)
    elif args.json:
        print("\n".join(json.dumps(r.asDict(True), default=str, ensure_ascii=False) for r in collect_result(result)))
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
