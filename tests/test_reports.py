"""Report operators on small rows built here, including the recorded report examples."""

import datetime as dt

from pyspark.sql import functions as F

from feedkeeper.operators import delivery, liveness
from feedkeeper.sources.ledger import parse_publish_ledger, processed_lines

CURATED = "load_day string, file_name string, line_no long, id string, country string, gender string"
LEDGER = "host string, ledger_file string, line_no long, line string"


def _ledger(spark, lines, host="h", day="20191111"):
    return parse_publish_ledger(spark.createDataFrame(
        [(host, f"{day}_WAL.dat", i + 1, line) for i, line in enumerate(lines)], LEDGER))


def test_transfer_report_recorded_example(spark):
    start = dt.datetime(2019, 11, 11, 21, 26, 43)
    lines = [f"[id]={i}:SUCCESS:{(start + dt.timedelta(seconds=4 * i)).strftime('%Y%m%d%H%M%S')}"
             for i in range(100)]
    ledger = _ledger(spark, lines)
    processed = processed_lines(spark.createDataFrame([], "host string, processed_file string, "
                                                          "line_no long, line string"))
    r = delivery.transfer_report(ledger, processed).first()
    assert (r.published, r.succeeded, r.failed, r.latest_stamp, r.processed) == \
        (100, 100, 0, "20191111213319", 0)


def test_transfer_report_empty_without_grouping(spark):
    ledger = _ledger(spark, [])
    processed = processed_lines(spark.createDataFrame([], "host string, processed_file string, "
                                                          "line_no long, line string"))
    r = delivery.transfer_report(ledger, processed, by=()).collect()
    assert [(x.published, x.succeeded, x.failed, x.latest_stamp, x.processed) for x in r] == \
        [(0, 0, 0, None, 0)]


def test_processed_count_header_only_day(spark):
    lines = spark.createDataFrame([("c", "20240301_Processed.dat", 1, "ID:STATUS:TIMESTAMP"),
                                   ("c", "20240302_Processed.dat", 1, "ID:STATUS:TIMESTAMP"),
                                   ("c", "20240302_Processed.dat", 2, "7:PROCESSED:20240302000000"),
                                   ("c", "20240302_Processed.dat", 3, ":PROCESSED:20240302000001"),
                                   ("c", "20240302_Processed.dat", 4, "ID:STATUS:TIMESTAMP")],
                                  "host string, processed_file string, line_no long, line string")
    got = {r.load_day: (r.processed, r.started)
           for r in delivery.processed_count(processed_lines(lines)).collect()}
    assert got == {"20240301": (0, False), "20240302": (1, True)}


def test_latest_publish_prefers_last_line_in_a_second(spark):
    lines = [f"[id]={i}:SUCCESS:20191107101010" for i in range(1, 34)]
    r = delivery.latest_publish(_ledger(spark, lines)).first()
    assert (r.latest_id, r.latest_stamp) == ("33", "20191107101010")


def test_liveness_and_gate_thresholds(spark):
    base = dt.datetime(2024, 3, 1, 12, 0, 0)
    frames = []
    for host, age in [("a", 1), ("b", 2), ("c", 10), ("d", 11)]:
        stamp = (base - dt.timedelta(seconds=age)).strftime("%Y%m%d%H%M%S")
        frames.append(_ledger(spark, [f"[id]=1:SUCCESS:{stamp}"], host=host, day="20240301"))
    frames.append(_ledger(spark, ["[id]=1:SUCCESS:20240301120500"], host="e", day="20240301"))
    ledger = frames[0]
    for f in frames[1:]:
        ledger = ledger.unionByName(f)
    as_of = F.lit("2024-03-01 12:00:00.700").cast("timestamp")
    live = {r.host: (r.age_seconds, r.status) for r in liveness.feed_liveness(ledger, as_of).collect()}
    assert live == {"a": (1, "Streaming Now"), "b": (2, "Streaming Now"), "c": (10, "Streaming Now"),
                    "d": (11, "Not Streaming Now"), "e": (None, "Not Streaming Now")}
    gate = {r.host: r.ready for r in liveness.etl_gate(ledger, as_of).collect()}
    assert gate == {"a": True, "b": False, "c": False, "d": True, "e": True}


def test_stalls_and_gap_buckets(spark):
    stamps = ["20191110120000", "20191110120001", "20191110120005", "20191110120128"]
    ledger = _ledger(spark, [f"[id]={i}:SUCCESS:{s}" for i, s in enumerate(stamps)], day="20191110")
    ages = liveness.record_ages(ledger)
    b = liveness.gap_buckets(ages).first()
    assert (b.under_2s, b.from_2_to_10s, b.over_10s) == (1, 1, 1)
    stall = liveness.stall_periods(ages).first()
    assert stall.gap_seconds == 83
    assert stall.idle_from == dt.datetime(2019, 11, 10, 12, 0, 16)
