"""Run one job from the command line.

    python -m tidemark JOB ROOT [--out PATH] [--show N] [--master local[*]]

ROOT is a folder of ``<table>.parquet`` inputs.  The result is written to
``--out`` as Parquet, or its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from tidemark.plans import jobs


def available_jobs() -> dict:
    """Every job of ``tidemark.plans.jobs`` taking ``(spark, root)``."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tidemark", description="Run one tidemark job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    args = parser.parse_args(argv)

    from tidemark.session import build_session

    spark = build_session(args.master or "local[*]")
    df = registry[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
