"""Run one job from the command line, for example with spark-submit.

    python -m borderstar top_ports_by_origin /data/arrivals-2016 --show 20
    spark-submit borderstar/__main__.py load_star_schema /data/arrivals-2016 --output /reports/load.parquet

The session comes from the environment (spark-submit settings or a local default). The job's result is shown,
or written to ``--output`` (overwriting it) in the chosen format.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def job_names() -> list[str]:
    from borderstar import jobs

    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    from borderstar import jobs

    parser = argparse.ArgumentParser(prog="borderstar", description="Run one arrival job over a folder of tables.")
    parser.add_argument("job", choices=job_names(), metavar="JOB", help="job name, e.g. top_ports_by_origin")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"], help="output format")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"borderstar-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
