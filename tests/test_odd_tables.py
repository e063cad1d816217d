"""Tables as they are stored and filled in practice: part files, missing ledgers, blank lines, reruns."""

import os

import pytest

from feedkeeper import session
from feedkeeper.operators.extracts import extract_checksums
from feedkeeper.operators.publish import publish_records
from feedkeeper.plans import delivery, feed
from feedkeeper.schemas import TOPIC_MESSAGE
from feedkeeper.streaming.ingest import read_landed

LEDGER = "host string, ledger_file string, line_no long, line string"
STREAMS = {
    "ingest_topic_to_landing": feed.ingest_topic_to_landing, "cleanse_landed_records": feed.cleanse_landed_records,
    "cleanse_topic_records": feed.cleanse_topic_records, "stream_transfer_report": feed.stream_transfer_report,
    "stream_customer_report": feed.stream_customer_report,
}


def write(frame, folder, name):
    frame.write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def part_files(spark, sf0001, tmp_path_factory):
    """The streamed tables, each stored as a folder of several part files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("topic_messages", "landed_lines", "publish_ledger", "processed_ledger", "curated_lines"):
        write(spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(3), folder, name)
    return folder


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_folders_of_part_files(spark, sf0001, part_files, name):
    single, parts = (STREAMS[name](spark, folder) for folder in (sf0001, part_files))
    assert single.count() > 0
    assert sorted(map(str, parts.collect())) == sorted(map(str, single.collect()))


def test_liveness_reads_folders_of_part_files(spark, sf0001, part_files):
    rows = [{(r.host, r.latest_at) for r in feed.stream_feed_liveness(spark, d).collect()} for d in (sf0001, part_files)]
    assert rows[0] == rows[1] and rows[0]


def test_landed_values_keep_their_line_breaks(spark, workdir):
    """Made-up messages with line breaks and escape characters, each of which must land as one line."""
    values = ["{}", "", "a\nb", "\n", "\x1bn\n\x1be", "\r\n", None]
    rows = [(None, None if v is None else v.encode(), "customer-records", 0, i, None, 0) for i, v in enumerate(values)]
    write(spark.createDataFrame(rows, TOPIC_MESSAGE).repartition(3), workdir, "topic_messages")
    landed = feed.ingest_topic_to_landing(spark, workdir, out_dir=f"{workdir}/out")
    assert {r.offset: r.value for r in landed.collect()} == {i: v for i, v in enumerate(values) if v is not None}
    lines = spark.read.option("lineSep", "\n").text(f"{workdir}/out/landing")
    assert lines.count() == 6
    spark.createDataFrame([("changed",)] * 6, "value string").coalesce(1).write.mode("overwrite").text(f"{workdir}/out/landing/batch=000000000000")
    spark.catalog.clearCache()
    again = read_landed(spark, f"{workdir}/out/landing", f"{workdir}/out/positions")
    assert {r.value for r in again.collect()} <= {"changed"}


def test_missing_processed_ledger_reads_as_empty(spark, workdir):
    write(spark.createDataFrame([("h", "20240301_WAL.dat", 1, "[id]=1:SUCCESS:20240301000000")], LEDGER), workdir, "publish_ledger")
    assert delivery.read_processed_ledger(spark, workdir).collect() == []
    assert [(r.published, r.processed) for r in delivery.transfer_report(spark, workdir).collect()] == [(1, 0)]


def test_hosts_and_days_without_records_are_seen(spark, workdir):
    write(spark.createDataFrame([("on", "20240301_WAL.dat", 1, "[id]=1:SUCCESS:20240301000000"),
                                 ("blank", "20240302_WAL.dat", 1, "\r")], LEDGER), workdir, "publish_ledger")
    write(spark.createDataFrame([("h", "20240303_Processed.dat", 1, "ID:STATUS:TIMESTAMP")],
                                delivery.PROCESSED_LEDGER), workdir, "processed_ledger")
    write(spark.createDataFrame([("CustomerData_20240304", "note.txt", 1, "x")],
                                "day_dir string, file_name string, line_no long, line string"), workdir, "curated_lines")
    assert {r.host: r.status for r in delivery.feed_liveness_as_of(spark, workdir).collect()} == {
        "on": "Streaming Now", "blank": "Not Streaming Now"}
    assert {r.host: r.ready for r in delivery.etl_readiness_gate(spark, workdir).collect()} == {"on": True, "blank": True}
    assert {r.load_day for r in delivery.monitor_day_dashboard(spark, workdir).collect()} == {
        "20240301", "20240302", "20240303", "20240304"}
    assert {r.load_day for r in delivery.transfer_report(spark, workdir).collect()} == {"20240301"}


def test_positions_go_on_when_publishing_again(spark, sf0001, workdir):
    records = spark.read.parquet(os.path.join(sf0001, "source_records.parquet"))
    for _ in range(2):
        rows = publish_records(spark, records, f"{workdir}/topic", f"{workdir}/ledger", "h").collect()
    topic = spark.read.parquet(f"{workdir}/topic")
    assert topic.count() == 2 * records.count() == topic.select("topic", "partition", "offset").distinct().count()
    assert {r.payload for r in rows} == {bytes(r.value).decode() for r in topic.collect()}
    assert all((r.status == "SUCCESS") == (r.id is not None) for r in rows)


def test_checksums_tell_extracts_apart(spark):
    def hashes(*lines):
        frame = spark.createDataFrame([("d", line) for line in lines], "load_day string, line string")
        return extract_checksums(frame.repartition(3)).first().content_hash

    assert hashes("a", "b", "") == hashes("", "b", "a")
    assert len({hashes(*x) for x in (["a"], ["a", "a"], ["a", "a", "a"], ["A"], ["a "], ["a", ""], ["b"])}) == 7


def test_a_session_without_shared_folder_is_refused():
    class Bare:
        conf = type("Conf", (), {"get": staticmethod(lambda key, default=None: default)})
        sparkContext = type("Context", (), {"getCheckpointDir": staticmethod(lambda: None)})

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Bare)
