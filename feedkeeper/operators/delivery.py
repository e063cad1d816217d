"""Delivery counts over the publish and processed ledgers.

Inputs are parsed ledger rows (see :mod:`feedkeeper.sources.ledger`). Reports
group by ``by`` (``["load_day"]`` gives one row per day); ``by=()`` reports
the whole input as one row, zeros included when it is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions.ledger import compact_timestamp, day_key, format_ledger_line, parse_compact
from feedkeeper.schemas import FAILURE, SUCCESS


def filter_status(ledger: DataFrame, status: str = FAILURE) -> DataFrame:
    """Ledger rows whose status equals ``status`` exactly (case matters)."""
    return ledger.where(F.col("status") == F.lit(status))


def published_count(ledger: DataFrame, by=("load_day",)) -> DataFrame:
    """Rows with an id, whatever their status."""
    return ledger.groupBy(*by).agg(F.count("id").alias("published"))


def status_counts(ledger: DataFrame, by=("load_day",)) -> DataFrame:
    """Rows whose status is exactly SUCCESS and exactly FAILURE; 0 when absent."""
    return ledger.groupBy(*by).agg(F.count_if(F.col("status") == SUCCESS).alias("succeeded"),
                                   F.count_if(F.col("status") == FAILURE).alias("failed"))


def status_distribution(ledger: DataFrame, by=("load_day",)) -> DataFrame:
    """Rows per status value (null is its own value): the data behind a status chart."""
    return ledger.groupBy(*by, "status").agg(F.count(F.lit(1)).alias("records"))


def latest_publish(ledger: DataFrame, by=("host", "load_day")) -> DataFrame:
    """The last record per group by publish time, then ledger order, whatever its status."""
    last = F.max_by(F.struct("id", "status", "published_at"), F.struct("published_at", "seq"))
    return (ledger.where(F.col("published_at").isNotNull())
                  .groupBy(*by).agg(last.alias("_last"))
                  .select(*by, F.col("_last.id").alias("latest_id"),
                          F.col("_last.status").alias("latest_status"),
                          F.col("_last.published_at").alias("latest_at"),
                          compact_timestamp("_last.published_at").alias("latest_stamp")))


def processed_count(processed: DataFrame, by=("load_day",)) -> DataFrame:
    """Processed records with an id, and whether cleansing has started.

    ``processed`` may include non-record lines (see
    :func:`feedkeeper.sources.ledger.processed_lines`), so a day whose file
    holds only its header still gets a row of 0 and false.
    """
    return (processed.groupBy(*by).agg(F.count("id").alias("processed"))
                     .withColumn("started", F.col("processed") > 0))


def transfer_report(ledger: DataFrame, processed: DataFrame, by=("load_day",),
                    extra_aggs=()) -> DataFrame:
    """Published, succeeded, failed, latest stamp and processed, per group.

    Both inputs are stacked and counted in a single aggregation instead of
    aggregating each and joining: one shuffle, and a day present in only one
    ledger gets zeros for the other. ``extra_aggs`` are further aggregate
    columns over the ledger rows, computed in the same pass.
    """
    by = list(by)
    stacked = (ledger.select(*by, "id", "status", "published_at",
                             F.lit(None).cast("string").alias("_processed_id"))
                     .unionByName(processed.select(*by, F.lit(None).cast("string").alias("id"),
                                                   F.lit(None).cast("string").alias("status"),
                                                   F.lit(None).cast("timestamp").alias("published_at"),
                                                   F.col("id").alias("_processed_id"))))
    return stacked.groupBy(*by).agg(
        F.count("id").alias("published"),
        F.count_if(F.col("status") == SUCCESS).alias("succeeded"),
        F.count_if(F.col("status") == FAILURE).alias("failed"),
        compact_timestamp(F.max("published_at")).alias("latest_stamp"),
        F.count("_processed_id").alias("processed"),
        *extra_aggs)


def daily_publish_rate(ledger: DataFrame, by=("host", "load_day")) -> DataFrame:
    """Records, first and last time, elapsed seconds and (records - 1) / elapsed."""
    timed = ledger.where(F.col("published_at").isNotNull())
    agg = timed.groupBy(*by).agg(F.count(F.lit(1)).alias("records"),
                                 F.min("published_at").alias("first_at"),
                                 F.max("published_at").alias("last_at"))
    elapsed = F.unix_seconds("last_at") - F.unix_seconds("first_at")
    return agg.select(*by, "records", "first_at", "last_at", elapsed.alias("elapsed_seconds"),
                      F.when(elapsed > 0, (F.col("records") - 1) / elapsed).alias("rate"))


def ledger_day_mismatch(ledger: DataFrame) -> DataFrame:
    """Records stamped on another day than the ledger file they sit in."""
    stamp_day = day_key("published_at")
    return (ledger.where(F.col("published_at").isNotNull() & (stamp_day != F.col("load_day")))
                  .select("host", "load_day", "seq", "id", "published_at", stamp_day.alias("stamp_day")))


def compact_timestamp_keys(ledger: DataFrame) -> DataFrame:
    """Each distinct publish time as stamp and day key, and the stamp parsed back."""
    times = ledger.where(F.col("published_at").isNotNull()).select("published_at").distinct()
    stamp = compact_timestamp("published_at")
    return times.select("published_at", stamp.alias("stamp"), day_key("published_at").alias("day_key"),
                        parse_compact(stamp).alias("round_trip"))


def rewrite_ledger_lines(ledger: DataFrame) -> DataFrame:
    """Parsed rows back to canonical ledger text."""
    return (ledger.where(F.col("status").isNotNull() & F.col("published_at").isNotNull())
                  .select("host", "load_day", "seq",
                          format_ledger_line("id", "status", "published_at").alias("line")))


def hourly_publish_counts(ledger: DataFrame, by=("host", "load_day")) -> DataFrame:
    """Records, successes and failures per group and UTC hour of publish time."""
    hour = F.date_trunc("hour", F.col("published_at"))
    return (ledger.where(F.col("published_at").isNotNull())
                  .groupBy(*by, hour.alias("hour"))
                  .agg(F.count(F.lit(1)).alias("records"),
                       F.count_if(F.col("status") == SUCCESS).alias("succeeded"),
                       F.count_if(F.col("status") == FAILURE).alias("failed")))
