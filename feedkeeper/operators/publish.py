"""Publishing customer records to the topic, with a ledger of every attempt."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.functions.text import encode_json
from feedkeeper.schemas import FAILURE, RAW_FIELDS, SUCCESS
from feedkeeper.session import stored
from feedkeeper.sources.ledger import ledger_outcome_lines, read_ledger_store, write_ledger
from feedkeeper.sources.messages import DEFAULT_TOPIC, publish_messages

log = logging.getLogger(__name__)

SEND_ORDER = ("source_file", "pos")


def publish_records(spark: SparkSession, records: DataFrame, topic_target: str, ledger_root: str,
                    host: str, day: str | None = None, topic: str = DEFAULT_TOPIC,
                    fmt: str = "parquet", options: dict | None = None,
                    order_cols=SEND_ORDER) -> DataFrame:
    """Send every record to the topic as keyless JSON, then log one ledger line per attempt.

    Records are sent in ``order_cols`` order. A record is logged ``FAILURE``
    when it has no id or when the write to the topic failed, else
    ``SUCCESS``; the time logged is when the write returned, in whole seconds.
    The ledger of ``host`` for day ``day`` (by default the UTC day of that
    time) is replaced; other days and hosts stay as they were, and a run with
    no records leaves the day in place. Returns the outcomes: ``order_cols``,
    ``id``, ``payload``, ``status``, ``published_at``, ``load_day`` and
    ``ledger_line``.
    """
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored once: the topic, the ledger and the result then hold the same records.
    messages = stored(records.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
                      .select(*order_cols, F.col("id").cast("string").alias("id"),
                              encode_json(*RAW_FIELDS).alias("value")))
    try:
        publish_messages(messages, topic_target, topic=topic, fmt=fmt, options=options)
        sent = True
    except Exception as err:  # the whole write failed: every attempt is logged as failed
        log.error("publishing to %s failed: %s", topic, err)
        sent = False
    returned = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    day = day or returned.strftime("%Y%m%d")
    ok = F.col("id").isNotNull() & F.lit(sent)
    outcomes = messages.select(
        *order_cols, "id", F.col("value").cast("string").alias("payload"),
        F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(FAILURE)).alias("status"),
        F.timestamp_seconds(F.lit(int(returned.timestamp()))).alias("published_at"),
        F.lit(day).alias("load_day"))
    outcomes = ledger_outcome_lines(outcomes)
    # The records are already range-partitioned in send order; a local sort on
    # the (constant) host and day keeps that order through the partitioned write.
    in_order = outcomes.withColumn("host", F.lit(host)).sortWithinPartitions("host", "load_day", *order_cols)
    write_ledger(in_order, ledger_root)
    return outcomes


def republish_day(spark: SparkSession, records: DataFrame, topic_target: str, ledger_root: str,
                  host: str, day: str, **kwargs) -> DataFrame:
    """Publish again for one host and day, replacing only that day's ledger.

    Returns the host's stored ledger afterwards: ``host, load_day, seq, id, status``.
    """
    publish_records(spark, records, topic_target, ledger_root, host, day=day, **kwargs)
    return read_ledger_store(spark, ledger_root, host).select("host", "load_day", "seq", "id", "status")
