"""Command line: run one query or job over a folder of tables.

    python -m tidings window_digest /data/tables --show 20
    python -m tidings digest_backfill /data/tables
    python -m tidings small_then_large_alerts /data/tables --out /data/reports/alerts

Queries are looked up by name among the batch queries
(:mod:`tidings.plans.batch`) and the writing jobs and streams
(:mod:`tidings.plans.runs`). Jobs keep their state under
``spark.checkpoint.dir``; ``--checkpoint-root`` supplies it when the session
does not.
"""

from __future__ import annotations

import argparse
import inspect

from tidings.plans import batch, runs
from tidings.session import build_session, use_checkpoint_root_if_unset


def available() -> dict[str, object]:
    """Name -> function(spark, folder) of every runnable query and job."""
    found = {}
    for module in (batch, runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "folder"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    jobs = available()
    parser = argparse.ArgumentParser(prog="tidings", description="Run a tidings query or job.")
    parser.add_argument("query", choices=sorted(jobs), metavar="query", help="one of: " + ", ".join(sorted(jobs)))
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master; omit to use the submitting cluster's, or this machine")
    parser.add_argument("--shuffle-partitions", type=int, default=8, help="initial shuffle partitions; raise with the data")
    parser.add_argument("--checkpoint-root", default=None, help="job state folder when none is configured")
    args = parser.parse_args(argv)

    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    if args.checkpoint_root:
        use_checkpoint_root_if_unset(spark, args.checkpoint_root)
    result = jobs[args.query](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
