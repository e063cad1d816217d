"""The feed's moving parts as jobs: publish, ingest, cleanse, live reports, and the whole feed.

Streaming jobs here run until they have consumed what is available
(``availableNow``) and return their final output read back from the sink;
deployed, the same functions in :mod:`feedkeeper.streaming` run on
processing-time triggers. Outputs and checkpoints go to a fresh folder under
the session's checkpoint root unless a folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeeper.operators import delivery, liveness
from feedkeeper.operators.customers import customer_report
from feedkeeper.operators.publish import publish_records
from feedkeeper.plans.delivery import read_processed_ledger
from feedkeeper.schemas import CURATED_FIELDS, TOPIC_MESSAGE
from feedkeeper.session import job_folder
from feedkeeper.sources.ledger import read_ledger_store
from feedkeeper.sources.messages import DEFAULT_TOPIC, read_topic
from feedkeeper.sources.tables import load_table
from feedkeeper.streaming import live
from feedkeeper.streaming.cleanse import (
    curate_landed,
    curate_topic,
    curated_schema,
    stream_curated,
)
from feedkeeper.streaming.common import drain, drain_without_timers, stream_table
from feedkeeper.streaming.ingest import read_landed, stream_ingest
from feedkeeper.streaming.lateness import ALLOWED_DELAY, hourly_messages, stream_late_messages
from feedkeeper.streaming.liveness import current_liveness, host_latest_stream, stream_host_latest
from feedkeeper.streaming.liveness import stream_feed_liveness as _liveness_stream
from feedkeeper.streaming.reports import live_customer_report
from feedkeeper.streaming.reports import stream_customer_report as _customer_stream
from feedkeeper.streaming.reports import stream_transfer_report as _transfer_stream
from feedkeeper.sources.versions import newest

PRODUCER_HOST = "producer-local"


def publish_source_records(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                           day: str | None = None, host: str = PRODUCER_HOST,
                           out_dir: str | None = None) -> DataFrame:
    """Publish every source record and log each attempt, replacing that day's ledger."""
    root = out_dir or job_folder(spark, "publish")
    records = load_table(spark, tables_dir, "source_records")
    return publish_records(spark, records, f"{root}/topic", f"{root}/ledger", host, day=day, topic=topic)


def ingest_topic_to_landing(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                            out_dir: str | None = None) -> DataFrame:
    """Land the topic's messages as text lines; returns the landed text with its positions."""
    root = out_dir or job_folder(spark, "ingest")
    messages = stream_table(spark, tables_dir, "topic_messages", TOPIC_MESSAGE)
    if topic is not None:
        messages = messages.where(F.col("topic") == topic)
    drain(stream_ingest(messages, f"{root}/landing", f"{root}/positions", f"{root}/checkpoint",
                        trigger=None))
    return read_landed(spark, f"{root}/landing", f"{root}/positions")


def cleanse_landed_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleanse the landed spool lines into curated JSON folders by day; returns the curated rows."""
    root = out_dir or job_folder(spark, "cleanse-landed")
    lines = stream_table(spark, tables_dir, "landed_lines")
    drain(stream_curated(curate_landed(lines), f"{root}/curated", f"{root}/checkpoint", trigger=None))
    schema = curated_schema({"spool_file": T.StringType(), "line_no": T.LongType()})
    out = spark.read.schema(schema).json(f"{root}/curated")
    return out.select("spool_file", "line_no", *CURATED_FIELDS, "load_day")


def cleanse_topic_records(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                          out_dir: str | None = None) -> DataFrame:
    """Cleanse topic messages straight into curated JSON folders by day."""
    root = out_dir or job_folder(spark, "cleanse-topic")
    messages = stream_table(spark, tables_dir, "topic_messages", TOPIC_MESSAGE)
    drain(stream_curated(curate_topic(messages, topic), f"{root}/curated", f"{root}/checkpoint",
                         trigger=None))
    schema = curated_schema({"partition": T.IntegerType(), "offset": T.LongType()})
    out = spark.read.schema(schema).json(f"{root}/curated")
    return out.select("partition", "offset", *CURATED_FIELDS, "load_day")


def stream_transfer_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the live transfer report over the ledger stream; returns its final state."""
    root = out_dir or job_folder(spark, "transfer-report")
    ledger_lines = stream_table(spark, tables_dir, "publish_ledger")

    def load_processed() -> DataFrame:
        return read_processed_ledger(spark, tables_dir)

    drain(_transfer_stream(ledger_lines, load_processed, f"{root}/report", f"{root}/checkpoint",
                           trigger=None))
    return newest(spark, f"{root}/report/transfer_report")


def stream_customer_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the live customer report over the curated-line stream; returns its final state."""
    root = out_dir or job_folder(spark, "customer-report")
    lines = stream_table(spark, tables_dir, "curated_lines")
    for stream in _customer_stream(lines, f"{root}/report", f"{root}/checkpoint", trigger=None).values():
        drain(stream)
    return live_customer_report(spark, f"{root}/report")


def stream_feed_liveness(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run live liveness tracking over the ledger stream; returns each host's status now."""
    root = out_dir or job_folder(spark, "liveness")
    ledger_lines = stream_table(spark, tables_dir, "publish_ledger")
    # Stage one keeps a row per host; stage two keeps the
    # per-host state and timers. The timers would keep a drained run going, so
    # it runs without empty batches.
    drain(stream_host_latest(ledger_lines, f"{root}/latest", f"{root}/checkpoints/latest", trigger=None))
    latest = host_latest_stream(spark, f"{root}/latest")
    drain_without_timers(spark, lambda: _liveness_stream(latest, f"{root}/events",
                                                         f"{root}/checkpoints/events", trigger=None))
    return current_liveness(spark.read.parquet(f"{root}/events"))


def late_messages_by_hour(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                          allowed_delay: str = ALLOWED_DELAY, out_dir: str | None = None) -> DataFrame:
    """Count the topic's messages by the hour of their own time, late ones apart."""
    root = out_dir or job_folder(spark, "late-messages")
    messages = stream_table(spark, tables_dir, "topic_messages", TOPIC_MESSAGE).where(F.col("topic") == topic)
    drain(stream_late_messages(messages, root, f"{root}/checkpoint", allowed_delay, trigger=None))
    return hourly_messages(spark, root)


def _let_pass(stages) -> None:
    """Wait until all messages have passed each running stage in turn, and stop the stages."""
    try:
        for stage in stages.values():
            stage.processAllAvailable()
    finally:
        for stage in stages.values():
            stage.stop()


def start_live_feed(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                    out_dir: str | None = None) -> DataFrame:
    """Run all stages together until the topic's messages have passed; returns records and ids per country."""
    root = out_dir or job_folder(spark, "live-feed")
    messages = read_topic(spark, f"{tables_dir.rstrip('/')}/topic_messages.[p]arquet", topic, stream=True)
    stages = live.start_live_feed(messages, root, *["0 seconds"] * 3)
    _let_pass(stages)
    return live.country_report(spark, root)


def run_customer_feed(spark: SparkSession, tables_dir: str, as_of=None, host: str = PRODUCER_HOST,
                      out_dir: str | None = None) -> DataFrame:
    """The whole feed on one topic and shared folders, then the monitor's daily figures.

    Starts the live feed on an empty topic, publishes the source records with
    a ledger while its stages run, and waits until they have passed. Reports per
    day: liveness at ``as_of`` (default now), delivery counts (processed counted
    from the curated records) and customer figures.
    """
    root = out_dir or job_folder(spark, "feed")
    spark.createDataFrame([], TOPIC_MESSAGE).write.mode("ignore").parquet(f"{root}/topic")
    stages = live.start_live_feed(read_topic(spark, f"{root}/topic", stream=True), root, *["0 seconds"] * 3)
    try:
        publish_records(spark, load_table(spark, tables_dir, "source_records"), f"{root}/topic", f"{root}/ledger", host)
    finally:
        _let_pass(stages)

    schema = curated_schema({"partition": T.IntegerType(), "offset": T.LongType()})
    curated_rows = spark.read.schema(schema).json(f"{root}/curated")
    ledger = read_ledger_store(spark, f"{root}/ledger", host)
    at = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    transfer = delivery.transfer_report(ledger, curated_rows.select("load_day", "id"))
    status = liveness.feed_liveness(ledger, at, by=("load_day",)).select("load_day", "status")
    customers = customer_report(curated_rows, order_cols=("partition", "offset"),
                                country_col="Country")
    zero = F.lit(0).cast("long")
    days = transfer.join(status, "load_day", "left").join(customers, "load_day", "full_outer")
    return days.select(
        "load_day", F.coalesce("status", F.lit("Not Streaming Now")).alias("status"),
        *[F.coalesce(c, zero).alias(c) for c in ("published", "succeeded", "failed")],
        "latest_stamp", F.coalesce("processed", zero).alias("processed"),
        *[F.coalesce(c, zero).alias(c) for c in ("unique_ids", "unique_countries")],
        "most_country", "least_country",
        *[F.coalesce(c, zero).alias(c) for c in ("males", "females")])
