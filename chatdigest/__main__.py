"""Run one job from the command line.

    python -m chatdigest JOB FOLDER [--out PATH] [--show N]

JOB is a job name from ``chatdigest.plans`` (for example channel_digest or
weekly_usage_dashboard), FOLDER the folder of input tables.  The result is
written as Parquet to ``--out`` or, without it, printed (``--show`` rows).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import history, requests, service, streams, tracking, usage

MODULES = (history, requests, usage, service, streams, tracking)


def jobs() -> dict:
    """Every job: public plan functions taking (spark, folder) and only optional parameters."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if names[:2] == ["spark", "folder"] and not required:
                found[name] = fn
    return found


def main(argv=None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="python -m chatdigest", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("folder")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"chatdigest-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
