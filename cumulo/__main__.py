"""Command line: ``python -m cumulo <query> <folder> [<start> <end>] [--rows N]``.

Runs one job from :mod:`cumulo.jobs` and prints its first rows.
"""

from __future__ import annotations

import argparse
import inspect

from cumulo import jobs
from cumulo.session import build_session


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n, f in vars(jobs).items()
                   if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)
    parser = argparse.ArgumentParser(prog="cumulo", description="Run one weather query.")
    parser.add_argument("query", choices=names)
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("period", nargs="*", help="start and end, or first and last day, of queries about a period")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    getattr(jobs, args.query)(spark, args.folder, *args.period).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
