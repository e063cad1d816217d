"""Messages by the hour of their own time, with those that come too late counted and set aside.

A message is late if an earlier one of its partition is newer by more than the
allowed delay. Spark's own watermark can't tell this: it follows the newest
message of all partitions and moves only between batches, so the result would
depend on how the messages fall into batches and on other partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedkeeper.streaming.common import REPORT_INTERVAL, with_trigger
from feedkeeper.sources.versions import VersionedTable, newest

ALLOWED_DELAY = "10 minutes"
OFFSETS = 100_000  # Offsets that one task looks at together.

HOURS = "hour timestamp, on_time long, late long"
NEWEST = "topic string, partition int, newest timestamp"


def with_newest_before(messages: DataFrame, known: DataFrame, offsets: int = OFFSETS) -> DataFrame:
    """Add ``newest``: the greatest timestamp at lower offsets of the message's partition, or null.

    ``known`` (topic, partition, newest) tells it for messages that came before all
    of these. A partition is cut into stretches of offsets, so that a busy one is
    spread over many tasks; one row per stretch carries the time on to the next.
    """
    at, of = F.col("timestamp"), ["topic", "partition"]
    cut = messages.withColumn("_stretch", F.floor(F.col("offset") / offsets))
    # By range, not by row: copies of a message at the same offset don't precede each other.
    lower = Window.partitionBy(*of, "_stretch").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*of).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (cut.groupBy(*of, "_stretch").agg(F.max(at).alias("_most")).join(known, of, "left")
               .select(*of, "_stretch", F.greatest(F.max("_most").over(earlier), "newest").alias("_carried")))
    return cut.withColumn("_local", F.max(at).over(lower)).join(carried, [*of, "_stretch"]).select(
        *messages.columns, F.greatest("_local", "_carried").alias("newest"))


def stream_late_messages(messages: DataFrame, root: str, checkpoint: str, allowed_delay: str = ALLOWED_DELAY,
                         trigger: str | None = REPORT_INTERVAL) -> StreamingQuery:
    """Keep :func:`hourly_messages` current under ``root`` and add late messages, whole, to ``<root>/late``.

    ``messages`` is a stream of topic messages that delivers each partition in the
    order of its offsets, as a topic does. What a batch writes depends on the batch
    and on the totals before it, so a batch that is run again after a restart
    neither skips nor repeats a message.
    """
    hours, times = VersionedTable(f"{root}/hours"), VersionedTable(f"{root}/newest")

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = newest(spark, times.path, NEWEST, before=batch_id)
        late = F.coalesce(F.col("timestamp") < F.col("newest") - F.expr(f"INTERVAL {allowed_delay}"), F.lit(False))
        judged = with_newest_before(batch, known).withColumn("late", late).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            judged.where("late").drop("late", "newest").write.mode("overwrite").parquet(f"{root}/late/batch={batch_id}")
            counts = judged.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
                F.count_if(~F.col("late")).alias("on_time"), F.count_if("late").alias("late"))
            both = counts.unionByName(newest(spark, hours.path, HOURS, before=batch_id))
            hours.write(both.groupBy("hour").agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late")).repartition(1), batch_id)
            seen = judged.select("topic", "partition", F.col("timestamp").alias("newest")).unionByName(known)
            times.write(seen.groupBy("topic", "partition").agg(F.max("newest").alias("newest")).repartition(1), batch_id)
        finally:
            judged.unpersist()

    return with_trigger(messages.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint), trigger).start()


def hourly_messages(spark: SparkSession, root: str) -> DataFrame:
    """(hour, on_time, late): messages by the hour of their own time, as far as the stream has come."""
    return newest(spark, f"{root}/hours", HOURS)
