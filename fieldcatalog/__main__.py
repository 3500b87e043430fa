"""Run one job from the command line.

    python -m fieldcatalog <job> <data_dir> [--out PATH] [--show N] [--master M]

``<job>`` is the name of a ``*_job`` function in ``fieldcatalog.plans``
without the suffix, e.g. ``search_catalog`` or ``repair_export``;
``python -m fieldcatalog --list`` prints them. The result is written as
Parquet to ``--out`` (a new folder) or its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys

import fieldcatalog.plans as plans


def available_jobs() -> dict[str, object]:
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"{plans.__name__}.{module.name}")
        for attr in dir(mod):
            if attr.endswith("_job") and callable(getattr(mod, attr)):
                jobs[attr[: -len("_job")]] = getattr(mod, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fieldcatalog")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    from fieldcatalog.session import build_session

    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
