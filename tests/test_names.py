"""Names of files, folders and hosts come back as they were written."""

import json
import os

import pytest
from feedkeeper.sources.curated import curated_lines_from_files
from feedkeeper.sources.ledger import (
    processed_ledger_lines_from_files,
    publish_ledger_lines_from_files,
    read_ledger_store,
    write_ledger,
)

# Made-up names; Spark or the file system encodes every one of these characters somewhere.
NAMES = ["plain", "with space", "ten%", "50%25 off", "a+b", "née Ö", "no#1", "a&b=c;d,e", "7:00"]
# Hadoop's local file system can't open a file with a colon in its name, only folders.
FILE_NAMES = [name for name in NAMES if ":" not in name]


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)


def test_curated_file_names(spark, workdir):
    for name in FILE_NAMES:
        write(f"{workdir}/curated/CustomerData_20240301/{name}.json", name)
    found = curated_lines_from_files(spark, f"{workdir}/curated").collect()
    assert {(r.day_dir, r.file_name, r.line) for r in found} == {("CustomerData_20240301", f"{n}.json", n) for n in FILE_NAMES}


def test_hosts_of_ledger_files(spark, workdir):
    for name in NAMES:
        write(f"{workdir}/published/{name}/20240301_WAL.dat", name)
        write(f"{workdir}/processed/{name}/20240301_Processed.dat", name)
    for read, folder in ((publish_ledger_lines_from_files, "published"), (processed_ledger_lines_from_files, "processed")):
        assert {(r.host, r.line) for r in read(spark, f"{workdir}/{folder}").collect()} == {(n, n) for n in NAMES}


@pytest.mark.parametrize("host", ["node:9092", "node a", "100%"])
def test_one_host_of_the_ledger_store(spark, workdir, host):
    outcomes = spark.createDataFrame([(n, "20240301", f"[id]={n}:SUCCESS:20240301000001") for n in [*NAMES, host]],
                                     "host string, load_day string, ledger_line string")
    write_ledger(outcomes, f"{workdir}/ledger")
    assert {(r.host, r.id) for r in read_ledger_store(spark, f"{workdir}/ledger").collect()} == {(n, n) for n in [*NAMES, host]}
    one = read_ledger_store(spark, f"{workdir}/ledger", host)
    assert [(r.host, r.load_day, r.seq, r.id) for r in one.collect()] == [(host, "20240301", 1, host)]
    # Other hosts' folders are not read, also not to count lines.
    plan = one._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(host") == plan.count("FileScan text")
