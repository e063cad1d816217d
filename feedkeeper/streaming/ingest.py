"""Ingest: land every topic message, unparsed, as one line of text."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedkeeper.functions.text import as_one_line, from_one_line
from feedkeeper.sources.lines import read_lines
from feedkeeper.streaming.common import INGEST_INTERVAL, with_trigger


def landing_batch(messages: DataFrame) -> DataFrame:
    """Messages with a value, as ``partition, offset, value`` text."""
    return (messages.where(F.col("value").isNotNull())
                    .select("partition", "offset", F.col("value").cast("string").alias("value")))


def stream_ingest(messages: DataFrame, landing_dir: str, positions_dir: str, checkpoint: str,
                  trigger: str | None = INGEST_INTERVAL) -> StreamingQuery:
    """Land a message stream as text lines, one folder per micro-batch.

    Each micro-batch writes its values as text under
    ``<landing_dir>/batch=<id>/``, one line a value (line breaks in it are
    escaped), and the topic position of each line under
    ``<positions_dir>/batch=<id>/``. A batch replayed after a failure
    overwrites its own folders, and the checkpoint records which offsets are
    done, so a restart neither skips nor repeats a message.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        # Two writes read the batch: keep it (spilling to disk if need be).
        place = F.monotonically_increasing_id()  # the task's number, then the row's number in it
        rows = landing_batch(batch).select(
            "partition", "offset", as_one_line("value").alias("value"), F.shiftright(place, 33).alias("part"),
            (place.bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("line_no")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            folder = f"batch={batch_id:012d}"
            rows.select("value").write.mode("overwrite").text(f"{landing_dir.rstrip('/')}/{folder}")
            rows.drop("value").write.mode("overwrite").parquet(f"{positions_dir.rstrip('/')}/{folder}")
        finally:
            rows.unpersist()

    writer = messages.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_landed(spark: SparkSession, landing_dir: str, positions_dir: str) -> DataFrame:
    """The landed text with its topic positions: ``partition, offset, value``."""
    lines = read_lines(spark, f"{landing_dir.rstrip('/')}/batch=*").select(
        F.regexp_extract("file_path", "batch=([0-9]+)", 1).cast("long").alias("batch"),
        F.regexp_extract("file_name", "^part-([0-9]+)", 1).cast("long").alias("part"),
        "line_no", from_one_line("line").alias("value"))
    positions = spark.read.parquet(positions_dir).withColumn("batch", F.col("batch").cast("long"))
    return positions.join(lines, ["batch", "part", "line_no"]).select("partition", "offset", "value")
