"""Run one job from the command line.

    python -m clickflow list
    python -m clickflow <job> <tables_dir> [--out PATH] [--show N]

``tables_dir`` holds the Parquet tables ``web_events``, ``session_extract``
and ``page_rules``. With ``--out`` the result is written there as Parquet
(an existing folder is replaced only if it is an earlier written table);
otherwise the first ``--show`` rows are printed. Written intermediate tables
go under the session's ``spark.checkpoint.dir``, which must name a shared
folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clickflow.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m clickflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; jobs: {', '.join(job_names())}")

    from clickflow.session import get_or_create
    from clickflow.sources import sinks

    spark = get_or_create()
    sinks.shared_dir(spark)  # fail early if no shared folder is configured
    job = getattr(jobs, args.job)
    if args.out and "out" in inspect.signature(job).parameters:
        job(spark, args.tables_dir, out=args.out)  # the job publishes straight to --out
        print(f"wrote {args.out}")
    elif args.out:
        sinks.write_mart(job(spark, args.tables_dir), args.out)
        print(f"wrote {args.out}")
    else:
        job(spark, args.tables_dir).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
