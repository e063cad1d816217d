"""Physical plans: cleansing stays in the JVM, day filters prune, aggregation pre-aggregates."""

import os
from feedkeeper.plans import customers
from feedkeeper.sources.curated import read_curated_output, write_curated


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_prunes_curated_folders(spark, workdir):
    rows = spark.createDataFrame(
        [("1", "A", None, None, "Male", "Peru", None, "1.1.1.1", d) for d in ("20240301", "20240302")],
        "id string, first_name string, last_name string, email string, gender string, "
        "Country string, Date string, ip_address string, load_day string")
    write_curated(rows, f"{workdir}/curated")
    df = read_curated_output(spark, f"{workdir}/curated", day="20240302")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(load_day" in plan and "20240302" in plan
    assert df.count() == 1


def test_customer_report_hash_aggregates_rows_and_pushes_suffix_filter(spark, sf0001):
    plan = _plan(customers.customer_report(spark, sf0001))
    # The per-row level is a hash aggregation (partial before the shuffle).
    assert plan.count("HashAggregate") >= 2
    assert "StringEndsWith(file_name,.json)" in plan
    assert "ReadSchema: struct<day_dir:string,file_name:string,line_no:bigint,line:string>" in plan


def test_ledger_counts_read_only_needed_columns(spark, sf0001):
    from feedkeeper.plans import delivery

    plan = _plan(delivery.published_count(spark, sf0001))
    assert "ReadSchema: struct<ledger_file:string,line:string>" in plan


def test_command_line_runs_a_job(spark, sf0001, workdir):
    from feedkeeper.__main__ import find_job, main

    assert find_job("customer_report") is not None and find_job("no_such_job") is None
    assert main(["transfer_report", sf0001, "--out", f"{workdir}/out"]) == 0
    assert spark.read.parquet(f"{workdir}/out").count() > 0
