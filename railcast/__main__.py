"""Run one job from the command line.

    python -m railcast <job> <root> [--show N]

``job`` is a function name in :mod:`railcast.plans.jobs` (for example
``weather_layers`` or ``quake_layers``) and ``root`` the folder holding the
landed ``<table>.parquet`` files.  The job runs on the session that
``spark-submit`` or the environment provides; its result is shown, not
collected whole.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from railcast.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="railcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("root", help="folder holding the landed <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"railcast-{args.job}").getOrCreate()
    registry[args.job](spark, args.root).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
