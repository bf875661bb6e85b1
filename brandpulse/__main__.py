"""Command line: run a job over a folder of tables, or start the live snapshot job.

    python -m brandpulse list
    python -m brandpulse run top_hashtags_by_company /data/brand --show 20
    python -m brandpulse run hashtag_sentiment_export /data/brand --output /data/out/labels
    python -m brandpulse live /landing/posts /data/brand /data/serving /data/checkpoints/live
"""

from __future__ import annotations

import argparse
import inspect
import sys

from brandpulse.plans import algorithms, feed, graph, mentions, posts, stores, streams
from brandpulse.session import build_session

JOB_MODULES = (posts, mentions, graph, algorithms, feed, stores, streams)


def _jobs() -> dict:
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters) == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="brandpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs that run over a folder of tables")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--output", help="write the result here as Parquet instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    live = sub.add_parser("live", help="start the live snapshot job on a folder of JSON-lines files")
    live.add_argument("source")
    live.add_argument("tables_dir", help="folder holding watchlist.parquet and lexicon.parquet")
    live.add_argument("serving_root")
    live.add_argument("checkpoint")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    spark = build_session()
    if args.command == "run":
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        result = jobs[args.job](spark, args.tables_dir)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=False)
        return 0

    from brandpulse.plans import common
    from brandpulse.streaming.jobs import run_brand_snapshot

    query = run_brand_snapshot(
        spark,
        args.source,
        common.watchlist(spark, args.tables_dir),
        common.lexicon(spark, args.tables_dir),
        serving_root=args.serving_root,
        checkpoint=args.checkpoint,
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
