"""Shared pieces of the streaming jobs: sources over table folders and triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Intervals of the deployed feed.
INGEST_INTERVAL = "1 second"
CLEANSE_INTERVAL = "20 seconds"
REPORT_INTERVAL = "3 seconds"


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema=None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<name>.parquet``, a file or a folder of part files, as a stream.

    New files are picked up as they land.
    """
    from feedkeeper.sources.tables import use_utc

    use_utc(spark)
    if schema is None:
        schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the path may be a single file too; a plain path must be a folder.
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.[p]arquet")


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``trigger=None`` drains what is available and stops; otherwise a processing-time interval."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for a run started with ``trigger=None`` to finish, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def drain_without_timers(spark: SparkSession, start) -> StreamingQuery:
    """Start a query with ``availableNow`` and no empty batches, and wait for it.

    Queries with processing-time timeouts keep scheduling empty batches to fire
    their timers, so a drained run would never end. ``start`` is called with the
    session set to skip empty batches; the query copies the session settings on
    its own thread, so the previous setting is restored only once it has ended.
    """
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        return drain(start())
    finally:
        spark.conf.set(key, before)


def preview_batches(stream: DataFrame, n: int = 20, trigger: str | None = None) -> StreamingQuery:
    """Print the first ``n`` rows and the schema of every micro-batch to the console."""
    stream.printSchema()
    writer = stream.writeStream.format("console").option("numRows", n).option("truncate", "false")
    return with_trigger(writer, trigger).start()
