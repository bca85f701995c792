"""Run one job from the command line.

    python -m trigscope --list
    python -m trigscope JOB FOLDER [--out PATH] [--show N]

FOLDER holds the input tables as ``<table>.parquet``.  With ``--out`` the result is
written as Parquet (the path must not exist yet); otherwise its first rows are shown.
The session comes from ``spark-submit`` or the environment, so cluster settings
(``spark.checkpoint.dir`` among them) are passed the usual way.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from .plans import anomalies, events, files, histograms, monitoring, pairs, reruns, saved, scan, selections, store, studies

MODULES = (histograms, events, selections, pairs, saved, scan, files, studies, monitoring, reruns, anomalies, store)


def jobs() -> dict[str, Callable]:
    """Every public function of the plan modules that takes exactly (spark, root)."""
    found = {}
    for module in MODULES:
        for name, f in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(f) or f.__module__ != module.__name__:
                continue
            required = [p.name for p in inspect.signature(f).parameters.values() if p.default is inspect.Parameter.empty]
            if required == ["spark", "root"]:
                found[name] = f
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m trigscope", description="Run one trigscope job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if not args.job or not args.folder:
        parser.error("give a job and a folder, or --list")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"trigscope-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
