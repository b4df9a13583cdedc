"""Run one job from the command line and write its answer as Parquet.

    spark-submit --py-files orderlens.zip orderlens/__main__.py declined_legit_report /data/landed /data/out/report --year 2025
    python -m orderlens declined_legit_report /data/landed /tmp/report

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever ``spark-submit`` or the
environment configures.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from orderlens import jobs


def job_names() -> list[str]:
    """Names of the jobs in :mod:`orderlens.jobs`."""
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write its answer."""
    parser = argparse.ArgumentParser(prog="orderlens", description="Run an orderlens job and write its result as Parquet.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding the landed tables <name>.parquet")
    parser.add_argument("output", help="Parquet folder for the result (replaced)")
    parser.add_argument("--year", type=int, help="order year for the jobs that take one")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"orderlens-{args.job}").getOrCreate()
    job = getattr(jobs, args.job)
    kwargs = {"year": args.year} if args.year is not None and "year" in inspect.signature(job).parameters else {}
    job(spark, args.folder, **kwargs).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
