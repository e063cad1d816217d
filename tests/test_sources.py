"""Readers and writers: numbered lines, JSON arrays, ledgers, curated folders, extracts."""

import glob
import json
import os

from pyspark.sql import functions as F

from feedkeeper.operators.extracts import consolidate
from feedkeeper.operators.publish import publish_records
from feedkeeper.sources.curated import curated_lines_from_files, read_curated_output, write_curated
from feedkeeper.sources.ledger import (
    ledger_order,
    processed_ledger_lines_from_files,
    read_ledger_store,
    write_ledger,
)
from feedkeeper.sources.messages import read_messages
from feedkeeper.schemas import SOURCE_RECORD


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_ledger_store_replaces_one_day(spark, workdir):
    root = f"{workdir}/ledger"
    old = spark.createDataFrame(
        [("h", "20240301", i, f"[id]={i}:SUCCESS:2024030100000{i}") for i in range(1, 4)]
        + [("h", "20240302", i, f"[id]={i}:FAILURE:2024030200000{i}") for i in range(1, 3)]
        + [("g", "20240302", 1, "[id]=9:SUCCESS:20240302000009")],
        "host string, load_day string, line_no long, ledger_line string")
    write_ledger(ledger_order(old, ["line_no"]), root, replace_days=False)
    records = spark.createDataFrame(
        [("s.json", 0, 1, "A", None, None, None, None, None, None),
         ("s.json", 1, None, "B", None, None, None, None, None, None),
         ("r.json", 0, 3, "C", None, None, None, None, None, None)], SOURCE_RECORD)
    publish_records(spark, records, f"{workdir}/topic", root, "h", day="20240302")
    got = sorted((r.host, r.load_day, r.seq, r.id, r.status)
                 for r in read_ledger_store(spark, root).collect())
    assert got == [("g", "20240302", 1, "9", "SUCCESS"),
                   ("h", "20240301", 1, "1", "SUCCESS"), ("h", "20240301", 2, "2", "SUCCESS"),
                   ("h", "20240301", 3, "3", "SUCCESS"),
                   ("h", "20240302", 1, "3", "SUCCESS"), ("h", "20240302", 2, "1", "SUCCESS"),
                   ("h", "20240302", 3, None, "FAILURE")]
    sent = spark.read.parquet(f"{workdir}/topic")
    assert sent.count() == 3 and sent.where(F.col("key").isNotNull()).count() == 0
    # An empty run leaves the day in place.
    publish_records(spark, records.limit(0), f"{workdir}/topic", root, "h", day="20240302")
    assert read_ledger_store(spark, root, "h").where("load_day = '20240302'").count() == 3


def test_missing_processed_ledger_reads_empty(spark, workdir):
    assert processed_ledger_lines_from_files(spark, f"{workdir}/nothing-here").count() == 0


def test_curated_write_and_read(spark, workdir):
    rows = spark.createDataFrame(
        [("1", "A", None, None, "Male", "Peru", "2018-03-23", "192.0.2.1", "20240301"),
         ("2", "B", None, None, "Female", None, None, "000.00.00.000", "20240302")],
        "id string, first_name string, last_name string, email string, gender string, "
        "Country string, Date string, ip_address string, load_day string")
    write_curated(rows, f"{workdir}/curated")
    back = read_curated_output(spark, f"{workdir}/curated", day="20240301").collect()
    assert [(r.id, r.Country, r.load_day) for r in back] == [("1", "Peru", "20240301")]
    lines = curated_lines_from_files(spark, f"{workdir}/curated").collect()
    assert {r.day_dir for r in lines} == {"load_day=20240301", "load_day=20240302"}


def test_consolidate_replaces_only_rerun_days(spark, workdir):
    schema = "load_day string, file_name string, line_no long, line string"
    first = spark.createDataFrame([("d1", "a.json", 1, "x"), ("d1", "a.json", 2, "x"),
                                   ("d2", "b.json", 1, "y")], schema)
    consolidate(spark, first, f"{workdir}/out")
    consolidate(spark, spark.createDataFrame([("d1", "c.json", 1, "z")], schema), f"{workdir}/out")
    got = {(r.load_day, r.value) for r in spark.read.text(f"{workdir}/out").collect()}
    assert got == {("d1", "z"), ("d2", "y")}
    assert spark.read.text(f"{workdir}/out/load_day=d2").count() == 1
    # The other days' extracts are not read back: one that can't be read does no harm.
    for name in glob.glob(f"{workdir}/out/load_day=d2/.part-*.crc"):
        with open(name, "wb") as out:
            out.write(b"crc\0\0\0\x02\0" + b"wrong" * 4)
    again = consolidate(spark, spark.createDataFrame([("d1", "c.json", 1, "new")], schema), f"{workdir}/out")
    assert [(r.load_day, r.line) for r in again.collect()] == [("d1", "new")]


def test_consolidate_returns_what_the_extracts_hold(spark, workdir):
    rows = [(f"2024030{i % 3}" if i % 7 else "20240301", f"{i % 5}.json", i, f"line {i}") for i in range(300)]
    frame = spark.createDataFrame(rows, "load_day string, file_name string, line_no long, line string").repartition(6)
    back = consolidate(spark, frame, f"{workdir}/out")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    day = "".join(open(path).read() for path in sorted(glob.glob(f"{workdir}/out/load_day=20240301/part-*")))
    assert day.splitlines() == [r[3] for r in sorted(rows) if r[0] == "20240301"]
    # Damage one extract on purpose: the result shows it.
    damaged = glob.glob(f"{workdir}/out/load_day=20240302/part-*")[0]
    text = open(damaged).read()
    os.remove(os.path.join(os.path.dirname(damaged), f".{os.path.basename(damaged)}.crc"))
    with open(damaged, "w") as out:
        out.write(text.replace("line", "LINE", 1))
    assert back.where("line like 'LINE%'").count() == 1


def test_read_messages_from_files(spark, workdir):
    # Made-up landed lines: a trailing comma, two glued objects, junk and a blank line.
    _write(f"{workdir}/landing/spool-1.txt",
           '{"id":1,"country":"peru","ref":7},\n{"id":"2"}{"id":3}\nnot json\n\n{"Country":"X"}\n')
    rows = read_messages(spark, f"{workdir}/landing").collect()
    assert sorted((r.id, r.country) for r in rows if r.id) == [("1", "peru"), ("2", None)]
    assert len(rows) == 4


def test_ledger_files_from_disk(spark, workdir):
    from feedkeeper.operators import delivery
    from feedkeeper.sources.ledger import parse_publish_ledger, processed_lines, publish_ledger_lines_from_files

    # Made-up ledgers: Windows line endings, an id holding ':', a line cut off mid-write.
    _write(f"{workdir}/ledgers/producer-a/20191111_WAL.dat",
           "[id]=1:SUCCESS:20191111212643\r\n[id]=x:y:FAILURE:20191111212647\r\n\r\n[id]=3:SUCC")
    _write(f"{workdir}/ledgers/producer-b/20191111_WAL.dat", "[id]=None:SUCCESS:20191111212650\n")
    _write(f"{workdir}/processed/cleanse-a/20191111_Processed.dat", "ID:STATUS:TIMESTAMP\n1:PROCESSED:20191111212700\n")
    lines = publish_ledger_lines_from_files(spark, f"{workdir}/ledgers")
    parsed = parse_publish_ledger(lines)
    got = sorted((r.host, r.seq, r.id, r.status) for r in parsed.collect())
    assert got == [("producer-a", 1, "1", "SUCCESS"), ("producer-a", 2, "x:y", "FAILURE"),
                   ("producer-a", 4, None, None), ("producer-b", 1, None, "SUCCESS")]
    processed = processed_lines(processed_ledger_lines_from_files(spark, f"{workdir}/processed"))
    r = delivery.transfer_report(parsed, processed).first()
    assert (r.load_day, r.published, r.succeeded, r.failed, r.latest_stamp, r.processed) == \
        ("20191111", 2, 2, 1, "20191111212650", 1)


def test_publish_then_read_topic_round_trip(spark, workdir):
    from feedkeeper.sources.messages import (
        decode_messages,
        encode_messages,
        land_values,
        publish_messages,
        read_topic,
    )
    from feedkeeper.streaming.common import drain

    records = spark.createDataFrame(
        [("s.json", 0, 7, "Ada", None, None, "Female", None, "23/03/2018", "peru"),
         ("s.json", 1, None, "B", None, None, None, None, None, None)], SOURCE_RECORD)
    publish_messages(encode_messages(records), f"{workdir}/topic")
    publish_messages(encode_messages(records.limit(1)), f"{workdir}/topic", topic="other")
    batch = decode_messages(read_topic(spark, f"{workdir}/topic")).collect()
    assert sorted(json.loads(r.value)["first_name"] for r in batch) == ["Ada", "B"]
    assert {r.key for r in batch} == {None} and {r.topic for r in batch} == {"customer-records"}
    assert len({(r.partition, r.offset) for r in batch}) == 2
    assert len(decode_messages(read_topic(spark, f"{workdir}/topic", topic=None)).collect()) == 3
    stream = read_topic(spark, f"{workdir}/topic", stream=True)
    drain(land_values(stream).writeStream.format("parquet").option("path", f"{workdir}/landed")
          .option("checkpointLocation", f"{workdir}/ck").trigger(availableNow=True).start())
    assert sorted(r.value for r in spark.read.parquet(f"{workdir}/landed").collect()) == \
        sorted(r.value for r in batch)


def test_curated_one_file_per_day_and_day_listing(spark, workdir):
    rows = spark.createDataFrame(
        [(str(i), "A", None, None, "Male", "Peru", None, "1.1.1.1", "2024030" + str(1 + i % 2))
         for i in range(40)],
        "id string, first_name string, last_name string, email string, gender string, "
        "Country string, Date string, ip_address string, load_day string").repartition(8)
    write_curated(rows, f"{workdir}/curated", files_per_day=1)
    for day in ("20240301", "20240302"):
        files = [f for f in os.listdir(f"{workdir}/curated/load_day={day}") if f.endswith(".json")]
        assert len(files) == 1
    one = curated_lines_from_files(spark, f"{workdir}/curated", day="20240302").collect()
    assert len(one) == 20 and {r.day_dir for r in one} == {"load_day=20240302"}
    assert sorted(r.line_no for r in one) == list(range(1, 21))
