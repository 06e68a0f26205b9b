"""Run one job against a data folder from the command line.

    python -m marketlens list
    python -m marketlens run returns_model /data/landed --out /data/out/returns
    python -m marketlens run performance_leaderboard /data/landed --show 20

Without ``--out`` or ``--show`` the result is counted. Layer tables and
checkpoints go under ``spark.checkpoint.dir``, which must name a folder all
nodes can reach.
"""

from __future__ import annotations

import argparse
import sys

from marketlens.plans import backtests, daily_runs, ingest, landing, markets, reporting, transform, versions
from marketlens.session import build_session
from marketlens.streaming import jobs as streaming_jobs

MODULES = [transform, reporting, ingest, markets, backtests, landing, versions, daily_runs, streaming_jobs]


def available_jobs() -> dict:
    """Every ``<name>_job`` function of the job modules, by name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m marketlens list'")
    spark = build_session(app_name=f"marketlens-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    elif args.show:
        result.show(args.show, truncate=False)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
