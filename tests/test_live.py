"""The live feed's stages run together, and go on after a restart."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedkeeper.plans import feed
from feedkeeper.schemas import TOPIC_MESSAGE
from feedkeeper.sources.messages import DEFAULT_TOPIC
from feedkeeper.streaming.live import country_report, start_live_feed


def expected(spark, tables):
    ids = defaultdict(list)
    for r in feed.cleanse_topic_records(spark, tables).collect():
        ids[r.Country].append(r.id)
    return {c: (len(x), len({i for i in x if i is not None})) for c, x in ids.items()}


def report(frame):
    return {r.Country: (r.records, r.unique_ids) for r in frame.collect()}


def test_live_feed_reports_every_message(spark, sf0001):
    assert report(feed.start_live_feed(spark, sf0001)) == expected(spark, sf0001)


def test_messages_published_later_and_after_a_restart_arrive(spark, sf0001, workdir):
    table = spark.read.parquet(os.path.join(sf0001, "topic_messages.parquet")).where(F.col("topic") == DEFAULT_TOPIC)
    topic = f"{workdir}/topic"
    table.where("offset % 3 = 0").write.parquet(topic)
    for part in (1, 2):
        stages = start_live_feed(spark.readStream.schema(TOPIC_MESSAGE).parquet(topic), f"{workdir}/feed", *["0 seconds"] * 3)
        try:
            stages["ingest"].processAllAvailable()
            assert all(stage.isActive for stage in stages.values())
            table.where(F.col("offset") % 3 == part).write.mode("append").parquet(topic)
            for stage in stages.values():
                stage.processAllAvailable()
        finally:
            for stage in stages.values():
                stage.stop()
    assert report(country_report(spark, f"{workdir}/feed")) == expected(spark, sf0001)
