"""Run one job from the command line and write its result.

    python -m flocklens <job> <root> <out> [--format parquet] [--master local[8]]
    python -m flocklens --list

``<job>`` is a function of ``flocklens.plans`` (for example
``community_topics``); ``<root>`` holds the input tables; the result is
written to ``<out>``.  Set ``spark.checkpoint.dir`` (for example through
``spark-submit --conf``) to a folder every executor can reach.
"""

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from flocklens.plans import collections, feed, graph, network, streams, text
from flocklens.session import build_session

MODULES = (collections, feed, graph, network, streams, text)


def available_jobs() -> dict:
    """Public plan functions taking ``(spark, root)`` and returning a DataFrame."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and sig.return_annotation is DataFrame:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flocklens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.root or not args.out:
        parser.error("need a known job, a root and an output folder (see --list)")
    spark = build_session(args.master)
    jobs[args.job](spark, args.root).write.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
