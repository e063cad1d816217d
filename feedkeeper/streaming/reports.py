"""Live reports: delivery counts and customer statistics kept current as records stream in.

Both reports are small (a few rows per day), so each refresh writes a new version
of them whole. What grows with the data is kept in Spark's streaming state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedkeeper.functions.ledger import compact_timestamp
from feedkeeper.operators.customers import FEMALE, MALE
from feedkeeper.operators.delivery import processed_count
from feedkeeper.schemas import FAILURE, SUCCESS
from feedkeeper.sources.curated import extract_id_country
from feedkeeper.sources.ledger import parse_publish_ledger
from feedkeeper.streaming.common import REPORT_INTERVAL, with_trigger
from feedkeeper.sources.versions import VersionedTable, newest


def transfer_from_status_counts(per_status: DataFrame, processed: DataFrame) -> DataFrame:
    """The transfer report from per-(day, status) counts and processed-ledger lines."""
    ledger_days = per_status.groupBy("load_day").agg(
        F.sum("published").alias("published"),
        F.sum(F.when(F.col("status") == SUCCESS, F.col("records")).otherwise(0)).alias("succeeded"),
        F.sum(F.when(F.col("status") == FAILURE, F.col("records")).otherwise(0)).alias("failed"),
        F.max("latest_at").alias("latest_at"))
    done = processed_count(processed)
    zero = F.lit(0).cast("long")
    return (ledger_days.join(done, "load_day", "full_outer")
                       .select("load_day",
                               *[F.coalesce(F.col(c).cast("long"), zero).alias(c)
                                 for c in ("published", "succeeded", "failed")],
                               compact_timestamp("latest_at").alias("latest_stamp"),
                               F.coalesce("processed", zero).alias("processed")))


def stream_transfer_report(ledger_lines: DataFrame, load_processed: Callable[[], DataFrame],
                           report_dir: str, checkpoint: str,
                           trigger: str | None = REPORT_INTERVAL) -> StreamingQuery:
    """Keep ``transfer_report`` and ``status_distribution`` current under ``report_dir``; read them with :func:`newest`.

    ``ledger_lines`` is a stream of publish-ledger lines. The streaming state is
    one row per day and status (partially aggregated in every task, so a busy
    day costs no more than a quiet one). ``load_processed`` returns the
    processed-ledger lines; it is read whole at each refresh.
    """
    per_status = parse_publish_ledger(ledger_lines).groupBy("load_day", "status").agg(
        F.count(F.lit(1)).alias("records"), F.count("id").alias("published"),
        F.max("published_at").alias("latest_at"))

    distribution, report = (VersionedTable(f"{report_dir}/{name}") for name in ("status_distribution", "transfer_report"))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Both tables hold one row per day (and status): write each as one file.
            distribution.write(batch.select("load_day", "status", "records").repartition(1), batch_id)
            report.write(transfer_from_status_counts(batch, load_processed()).repartition(1), batch_id)
        finally:
            batch.unpersist()

    writer = (per_status.writeStream.outputMode("complete").foreachBatch(refresh)
                        .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


CUSTOMER_COUNTS = ("load_day string, country string, records long, first_seen struct<file_name: string, line_no: long>, "
                   "males long, females long")
DAY_IDS = "load_day string, unique_ids long"


def stream_customer_report(curated_lines: DataFrame, report_dir: str, checkpoint: str,
                           trigger: str | None = REPORT_INTERVAL) -> dict[str, StreamingQuery]:
    """Keep each day's customer figures current under ``report_dir``; returns the handles of two streams.

    ``countries`` counts rows per day and country. ``ids`` lets each day's id
    pass once and adds up how many are new. Both keep their state in Spark's
    streaming state, spread by country and by id, so a batch costs what is in it.
    :func:`live_customer_report` and :func:`live_country_histogram` read the figures.
    """
    rows = extract_id_country(curated_lines)
    gender = F.col("gender")
    countries = rows.groupBy("load_day", "country").agg(
        F.count("*").alias("records"), F.min(F.struct("file_name", "line_no")).alias("first_seen"),
        F.count_if(gender == MALE).alias("males"), F.count_if(gender == FEMALE).alias("females"))
    new_ids = rows.where("id is not null").select("load_day", "id").dropDuplicates(["load_day", "id"])

    counts, totals = VersionedTable(f"{report_dir}/countries"), VersionedTable(f"{report_dir}/ids")

    def write_countries(batch: DataFrame, batch_id: int) -> None:
        counts.write(batch.repartition(1), batch_id)

    def add_ids(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again starts from the same totals as before.
        before = newest(batch.sparkSession, totals.path, DAY_IDS, before=batch_id)
        added = batch.groupBy("load_day").agg(F.count("*").alias("unique_ids")).unionByName(before)
        totals.write(added.groupBy("load_day").agg(F.sum("unique_ids").alias("unique_ids")).repartition(1), batch_id)

    return {name: with_trigger(stream.writeStream.outputMode(mode).foreachBatch(write)
                               .option("checkpointLocation", f"{checkpoint}/{name}"), trigger).start()
            for name, stream, mode, write in (("countries", countries, "complete", write_countries),
                                              ("ids", new_ids, "append", add_ids))}


def live_country_histogram(spark: SparkSession, report_dir: str) -> DataFrame:
    """Rows per day and country, as far as the stream has come."""
    counts = newest(spark, f"{report_dir}/countries", CUSTOMER_COUNTS)
    return counts.where("country is not null").select("load_day", "country", "records")


def live_customer_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The customer report per day, as far as the streams have come."""
    known = F.col("country").isNotNull()
    days = newest(spark, f"{report_dir}/countries", CUSTOMER_COUNTS).groupBy("load_day").agg(
        F.count("country").alias("unique_countries"),
        F.min_by("country", F.when(known, F.struct(-F.col("records"), "first_seen"))).alias("most_country"),
        F.min_by("country", F.when(known, F.struct("records", "first_seen"))).alias("least_country"),
        F.sum("males").alias("males"), F.sum("females").alias("females"))
    ids = newest(spark, f"{report_dir}/ids", DAY_IDS).withColumnRenamed("load_day", "day")
    return days.join(ids, F.col("load_day").eqNullSafe(F.col("day")), "left").select(
        "load_day", F.coalesce("unique_ids", F.lit(0)).alias("unique_ids"), "unique_countries", "most_country",
        "least_country", "males", "females")
