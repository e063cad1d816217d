"""Late messages are found whatever batches they come in; reports can be read while they are replaced."""

import datetime as dt
import random
import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedkeeper.plans import feed
from feedkeeper.schemas import TOPIC_MESSAGE
from feedkeeper.streaming import lateness
from feedkeeper.streaming.common import drain

START = dt.datetime(2024, 3, 1)


def made_up(partition, count, seed):
    """Messages that come in order of offset, some of them up to half an hour late, some exactly on the limit."""
    draw = random.Random(seed)
    times = [START + dt.timedelta(seconds=20 * i - draw.choice([0, 0, 0, 600, 601, 1800])) for i in range(count)]
    return [(None, str(i).encode(), "t", partition, i, at, 0) for i, at in enumerate(times)]


def plain(rows, minutes=10):
    """Each message compared with all lower offsets of its partition."""
    hours, late = Counter(), set()
    for _, _, _, partition, offset, at, _ in rows:
        before = [r[5] for r in rows if r[3] == partition and r[4] < offset]
        is_late = bool(before) and at < max(before) - dt.timedelta(minutes=minutes)
        hours[at.replace(minute=0, second=0), is_late] += 1
        if is_late:
            late.add((partition, offset))
    return {hour: (hours[hour, False], hours[hour, True]) for hour, _ in hours}, late


@pytest.mark.parametrize("cuts", [[300], [40, 41, 200, 300]])
def test_late_messages_equal_a_plain_comparison(spark, workdir, monkeypatch, cuts):
    monkeypatch.setattr(lateness.with_newest_before, "__defaults__", (17,))
    rows = made_up(0, 300, 1) + made_up(1, 150, 2)
    rows.append(rows[100])  # a copy
    before = 0
    for cut in cuts:
        part = [row for row in rows if before <= row[4] < cut]
        spark.createDataFrame(part, TOPIC_MESSAGE).write.mode("append").parquet(f"{workdir}/topic")
        before = cut
        stream = spark.readStream.schema(TOPIC_MESSAGE).parquet(f"{workdir}/topic")
        for _ in range(2):  # the second start finds nothing new
            drain(lateness.stream_late_messages(stream, f"{workdir}/out", f"{workdir}/marks", trigger=None))
    hours, late = plain(rows)
    assert {r.hour: (r.on_time, r.late) for r in lateness.hourly_messages(spark, f"{workdir}/out").collect()} == hours
    aside = spark.read.parquet(f"{workdir}/out/late")
    assert {(r.partition, r.offset) for r in aside.collect()} == late
    assert set(aside.columns) >= set(TOPIC_MESSAGE.fieldNames())


def test_every_message_of_the_topic_counts(spark, sf0001):
    found = feed.late_messages_by_hour(spark, sf0001).agg(F.sum(F.col("on_time") + F.col("late"))).first()[0]
    assert found == spark.read.parquet(f"{sf0001}/topic_messages.parquet").where("topic = 'customer-records'").count()
