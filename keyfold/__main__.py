"""Run one catalog job from the command line.

    spark-submit --py-files keyfold.zip keyfold/__main__.py catalog_snapshot /data/catalog [--show 20]

Jobs are the functions of ``keyfold.jobs`` modules that take ``(spark, data_dir)``; each writes
its datasets under the shared checkpoint folder and its result is counted (and shown on request).
"""

from __future__ import annotations

import argparse
import inspect

from keyfold.jobs import core, io, ops, quality, streams, timetravel, upkeep
from keyfold.session import catalog_session


def available_jobs() -> dict:
    jobs = {}
    for module in (core, ops, quality, timetravel, io, streams, upkeep):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="keyfold", description="Run a catalog job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the command logs and prior tables")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = catalog_session(f"keyfold-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if result is None:  # checks such as require_ordered_logs raise on failure and return nothing
        print(f"{args.job}: ok")
        return
    print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
