"""Live feed liveness: per producer host, whether its feed is streaming right now.

The status must change when a host goes quiet, when no record arrives to
trigger anything. Each host's latest record is kept as streaming state with a
processing-time timeout set to the moment the feed would turn idle; when it
fires, the host's status flips without new input.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.streaming import StreamingQuery

from feedkeeper.functions.ledger import parse_ledger_line, strip_one_cr
from feedkeeper.schemas import NOT_STREAMING, STREAMING
from feedkeeper.sources.versions import VersionedTable, newest
from feedkeeper.streaming.common import REPORT_INTERVAL, with_trigger

IDLE_AFTER = 10

LIVENESS_EVENT = ("host string, latest_epoch long, latest_id string, ledger_file string, "
                  "line_no long, status string, evaluated_epoch double")
LIVENESS_STATE = "latest_epoch long, latest_id string, ledger_file string, line_no long"


HOST_LATEST = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("ledger_file", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("epoch", T.LongType()),
])


def timed_records(ledger_lines: DataFrame) -> DataFrame:
    """Ledger lines with a publish time, as epoch seconds and ledger position."""
    text = strip_one_cr(F.col("line"))
    parsed = parse_ledger_line(text)
    return (ledger_lines.where(text != "")
                        .select("host", "ledger_file", F.col("line_no").cast("long").alias("line_no"),
                                parsed["id"].alias("id"),
                                F.unix_seconds(parsed["published_at"]).alias("epoch"))
                        .where(F.col("epoch").isNotNull()))


def _tracker(idle_after: int):
    def track(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (host,) = key
        now = time.time()
        best = state.get if state.exists else None
        if not state.hasTimedOut:
            for pdf in batches:
                if pdf.empty:
                    continue
                # Latest by time, then ledger file, then line: linear, no sort.
                top = pdf[pdf["epoch"] == pdf["epoch"].max()]
                top = top[top["ledger_file"] == top["ledger_file"].max()]
                top = top.loc[top["line_no"].idxmax()]
                cand = (int(top["epoch"]), top["id"], top["ledger_file"], int(top["line_no"]))
                if best is None or (cand[0], cand[2], cand[3]) > (best[0], best[2], best[3]):
                    best = cand
            if best is None:
                return
        # Written back after a timeout too: only that clears the timer, which would else fire at every trigger.
        state.update(best)
        age = int(now) - best[0]
        status = STREAMING if age <= idle_after else NOT_STREAMING
        if status == STREAMING:
            # Fire again at the first second the feed reads idle.
            state.setTimeoutDuration(max(1, idle_after + 1 - age) * 1000)
        yield pd.DataFrame([{"host": host, "latest_epoch": best[0], "latest_id": best[1],
                             "ledger_file": best[2], "line_no": best[3], "status": status,
                             "evaluated_epoch": now}])

    return track


def latest_per_host(records: DataFrame) -> DataFrame:
    """Each host's latest timed record (by time, then ledger file, then line)."""
    order = F.struct("epoch", "ledger_file", "line_no")
    last = F.max_by(F.struct("epoch", "id", "ledger_file", "line_no"), order)
    return records.groupBy("host").agg(last.alias("_l")).select(
        "host", F.col("_l.ledger_file").alias("ledger_file"), F.col("_l.line_no").alias("line_no"),
        F.col("_l.id").alias("id"), F.col("_l.epoch").alias("epoch"))


def stream_host_latest(ledger_lines: DataFrame, latest_dir: str, checkpoint: str,
                       trigger: str | None = REPORT_INTERVAL) -> StreamingQuery:
    """First stage: keep one row per host, its latest record so far; :func:`host_latest_stream` follows them.

    The reduction is pre-aggregated in every task, so a host holding most of
    a batch costs one row per task. Each version has all hosts, so a follower that
    misses one loses nothing and old ones can go.
    """
    table = VersionedTable(latest_dir)

    def reduce(batch: DataFrame, batch_id: int) -> None:
        before = newest(batch.sparkSession, latest_dir, HOST_LATEST, before=batch_id)
        table.write(latest_per_host(timed_records(batch).unionByName(before)).repartition(1), batch_id)

    writer = ledger_lines.writeStream.foreachBatch(reduce).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def host_latest_stream(spark: SparkSession, latest_dir: str) -> DataFrame:
    """The rows that :func:`stream_host_latest` writes, as a stream."""
    return (spark.readStream.schema(HOST_LATEST).option("ignoreMissingFiles", "true")
            .parquet(f"{latest_dir.rstrip('/')}/version=*"))


def stream_feed_liveness(records: DataFrame, events_dir: str, checkpoint: str,
                         trigger: str | None = REPORT_INTERVAL, idle_after: int = IDLE_AFTER) -> StreamingQuery:
    """Append a status event per host whenever its latest record or its status changes.

    ``records`` is a stream of timed records (``host, ledger_file, line_no,
    id, epoch``): the rows written by :func:`stream_host_latest`, or
    :func:`timed_records` of a ledger-line stream for a small feed. Per-host
    state survives restarts through the checkpoint. Read the current view with
    :func:`current_liveness`.
    """
    events = (records.groupBy("host")
              .applyInPandasWithState(_tracker(idle_after), LIVENESS_EVENT, LIVENESS_STATE,
                                      "append", "ProcessingTimeTimeout"))
    writer = (events.writeStream.format("parquet").option("path", events_dir)
                    .option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, trigger).start()


def current_liveness(events: DataFrame, idle_after: int = IDLE_AFTER) -> DataFrame:
    """Per host: latest record, its id, and the status by the clock now."""
    last = F.max_by(F.struct("latest_epoch", "latest_id"),
                    F.struct("latest_epoch", "ledger_file", "line_no"))
    latest = events.groupBy("host").agg(last.alias("_last"))
    latest_at = F.timestamp_seconds(F.col("_last.latest_epoch"))
    age = F.unix_seconds(F.current_timestamp()) - F.col("_last.latest_epoch")
    return latest.select("host", latest_at.alias("latest_at"), F.col("_last.latest_id").alias("latest_id"),
                         F.when(age <= idle_after, F.lit(STREAMING)).otherwise(F.lit(NOT_STREAMING))
                          .alias("status"))


# The tracker runs inside Python workers: ship this module's functions by
# value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
