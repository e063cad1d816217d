"""The live feed: ingest, cleansing and reporting as streams that run together.

Each stage writes through Spark's streaming file sink, whose log lists the files
of finished batches only, and the next stage follows that log. A message that is
published while the feed runs so reaches the report by itself, and a restart
from the same folder neither skips nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedkeeper.sources.versions import VersionedTable, newest
from feedkeeper.streaming.cleanse import curate_topic, curated_schema, stream_curated
from feedkeeper.streaming.common import CLEANSE_INTERVAL, INGEST_INTERVAL, REPORT_INTERVAL, with_trigger

LANDED = "partition int, offset long, timestamp timestamp, value string"
COUNTS = "Country string, n long"


def _follow(spark: SparkSession, folder: str, schema) -> DataFrame:
    """A stage's output as a stream. The folder is made first, since a stream needs one to start from."""
    spark.createDataFrame([], "value string").write.mode("ignore").text(folder)
    return spark.readStream.schema(schema).json(folder)


def _count_rows(rows: DataFrame, folder: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    """Keep the number of rows per country. A batch that is run again starts from the same totals as before."""
    totals = VersionedTable(folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("Country").agg(F.count("*").alias("n")).unionByName(
            newest(batch.sparkSession, folder, COUNTS, before=batch_id))
        totals.write(counts.groupBy("Country").agg(F.sum("n").alias("n")).repartition(1), batch_id)

    return with_trigger(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger).start()


def start_live_feed(messages: DataFrame, root: str, ingest_every: str = INGEST_INTERVAL,
                    cleanse_every: str = CLEANSE_INTERVAL, report_every: str = REPORT_INTERVAL) -> dict[str, StreamingQuery]:
    """Start all stages on a stream of topic messages; returns each stage's handle, in the order of the flow.

    Raw messages are landed under ``<root>/landing``, one JSON line each whatever
    line breaks they hold, and curated records under ``<root>/curated`` by day.
    :func:`country_report` reads the current report. Starting again with the
    same ``root`` goes on where the last run stopped.
    """
    spark = messages.sparkSession
    landing, curated, marks = f"{root}/landing", f"{root}/curated", f"{root}/checkpoints"
    raw = messages.where("value is not null").select("partition", "offset", "timestamp", F.col("value").cast("string"))
    ingest = with_trigger(raw.writeStream.format("json").option("path", landing)
                          .option("checkpointLocation", f"{marks}/ingest"), ingest_every).start()
    ingest_rows = _follow(spark, landing, LANDED)
    cleanse = stream_curated(curate_topic(ingest_rows, None), curated, f"{marks}/cleanse", cleanse_every)
    records = _follow(spark, curated, curated_schema({"partition": T.IntegerType(), "offset": T.LongType()}))
    # The state has one row per country and id; each batch adds only what is new in it.
    new_ids = records.where("id is not null").select("Country", "id").dropDuplicates(["Country", "id"])
    return {
        "ingest": ingest, "cleanse": cleanse,
        "records": _count_rows(records.select("Country"), f"{root}/report/records", f"{marks}/records", report_every),
        "ids": _count_rows(new_ids, f"{root}/report/ids", f"{marks}/ids", report_every),
    }


def country_report(spark: SparkSession, root: str) -> DataFrame:
    """Curated records and different customer ids per country, as far as the streams have come."""
    counts = [newest(spark, f"{root}/report/{name}", COUNTS).select(
        "Country", *[(F.col("n") if name == own else F.lit(0)).alias(column)
                     for own, column in (("records", "records"), ("ids", "unique_ids"))]) for name in ("records", "ids")]
    return counts[0].unionByName(counts[1]).groupBy("Country").agg(
        F.sum("records").alias("records"), F.sum("unique_ids").alias("unique_ids"))
