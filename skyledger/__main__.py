"""Command line: build the warehouse or run one job.

    python -m skyledger build <source_dir> <target_dir> [--resume] [--load-ts TS]
    python -m skyledger run <job> <source_dir> [--out <folder>] [--show N]

``build`` publishes every layer and the five answers to ``target_dir`` and
prints one line per table. ``run`` executes one job of :mod:`skyledger.jobs`
and either writes its result as Parquet to ``--out`` or prints its first rows.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from skyledger import jobs
from skyledger.plans import builds
from skyledger.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m skyledger")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="publish relational layer, warehouse and answers")
    b.add_argument("source_dir")
    b.add_argument("target_dir")
    b.add_argument("--resume", action="store_true",
                   help="go on with the stopped build of --load-ts: skip the tables it has published")
    b.add_argument("--load-ts", help="load time stamped on every row; default: now")
    r = sub.add_parser("run", help="run one job")
    r.add_argument("job")
    r.add_argument("source_dir")
    r.add_argument("--out", help="write the result as Parquet to this folder")
    r.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    if args.command == "build" and args.resume and not args.load_ts:
        parser.error("--resume needs the --load-ts that the stopped build printed")

    spark = build_session(args.master)
    if args.command == "build":
        load_ts = args.load_ts or dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")
        print(f"load time: {load_ts}", flush=True)
        report = builds.end_to_end_build(spark, args.source_dir, args.target_dir, load_ts, resume=args.resume)
        for row in report.collect():
            print(f"{row.layer}\t{row.table_name}\t{row.rows}")
        return 0
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        print(f"unknown job {args.job}", file=sys.stderr)
        return 2
    df = job(spark, args.source_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
