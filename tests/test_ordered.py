"""Span-and-stitch operators agree with plain windows, also with one dominant group."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedkeeper.operators.ordered import latest_at_or_before, span_of, with_next


def _events(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One host holds most of the rows; many share a second.
        host = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c"])
        ts = dt.datetime(2024, 3, 1) + dt.timedelta(seconds=rnd.randint(0, 5000))
        rows.append((host, "d1" if rnd.random() < 0.8 else "d2", i, ts))
    return spark.createDataFrame(rows, "host string, day string, seq long, ts timestamp")


def test_with_next_matches_lead(spark):
    df = _events(spark)
    expected = df.select("host", "day", "seq", F.lead("ts").over(
        Window.partitionBy("host", "day").orderBy("ts", "seq")).alias("next_ts"))
    for seconds in (1, 60, 900, 86400):
        got = with_next(df, ["host", "day"], ["ts", "seq"], ["ts"], span_seconds=seconds)
        assert sorted(got.select("host", "day", "seq", "next_ts").collect()) == sorted(expected.collect())


def test_latest_at_or_before_matches_brute_force(spark):
    events = _events(spark, 2000, seed=5)
    rnd = random.Random(9)
    probes_rows = [(i, rnd.choice(["hot", "a", "b", "c", "none"]),
                    dt.datetime(2024, 3, 1) + dt.timedelta(seconds=rnd.randint(-100, 5100)))
                   for i in range(400)]
    probes = spark.createDataFrame(probes_rows, "tick_id long, host string, as_of timestamp")
    ev = events.collect()
    expected = {}
    for tick_id, host, as_of in probes_rows:
        times = [r.ts for r in ev if r.host == host and r.ts <= as_of]
        expected[tick_id] = max(times) if times else None
    for seconds in (7, 900):
        got = latest_at_or_before(probes, events, by="host", probe_time="as_of", event_time="ts", span_seconds=seconds)
        assert {r.tick_id: r.latest_at for r in got.collect()} == expected


def test_spans_split_a_hot_group(spark):
    spans = _events(spark).where("host = 'hot' and day = 'd1'").groupBy(span_of(F.col("ts"), 900)).count().collect()
    assert len(spans) >= 6
    assert max(r["count"] for r in spans) < 0.25 * sum(r["count"] for r in spans)


def test_planning_reads_no_data(spark):
    """Building the plan starts no job, whatever the size of the data."""
    df = _events(spark)
    before = spark.sparkContext.statusTracker().getJobIdsForGroup(None)
    with_next(df, ["host", "day"], ["ts", "seq"], ["ts"])
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(None) == before
