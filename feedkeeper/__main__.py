"""Run one ready-made job: ``python -m feedkeeper <job> <tables_dir> [--out PATH] [--show N]``.

The job's result is written as Parquet to ``--out`` (replacing what is there),
or its first rows are printed. Spark settings come from the environment
(``spark-submit`` or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from feedkeeper.plans import cleansing, customers, delivery, feed, records

MODULES = (customers, cleansing, delivery, feed, records)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    return None


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m feedkeeper", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, for example customer_report")
    parser.add_argument("tables_dir", help="folder holding the feed's <name>.parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")
    spark = SparkSession.builder.appName(f"feedkeeper-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
