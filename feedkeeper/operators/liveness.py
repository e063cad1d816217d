"""Feed liveness and cleanse readiness from the publish ledger.

A feed is streaming while its latest record is at most ``idle_after`` whole
seconds old. The cleanse step may claim landed data when the feed either just
published (age under ``fresh_below``) or has gone quiet (age over
``idle_after``); in between it waits for the burst to finish.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions.ledger import age_seconds
from feedkeeper.operators.ordered import latest_at_or_before, with_next
from feedkeeper.schemas import NOT_STREAMING, STREAMING

IDLE_AFTER = 10
FRESH_BELOW = 2


def liveness_status(age: Column, idle_after: int = IDLE_AFTER) -> Column:
    """'Streaming Now' when the age is at most ``idle_after``; otherwise, or with no age, not."""
    return F.when(age <= idle_after, F.lit(STREAMING)).otherwise(F.lit(NOT_STREAMING))


def ready_flag(age: Column, fresh_below: int = FRESH_BELOW, idle_after: int = IDLE_AFTER) -> Column:
    """True when the age is under ``fresh_below``, over ``idle_after``, or unknown."""
    return F.coalesce((age < fresh_below) | (age > idle_after), F.lit(True))


def _as_of_col(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


def latest_by_host(ledger: DataFrame, as_of, by=("host",)) -> DataFrame:
    """Per host, the greatest publish time at or before ``as_of`` (null if none).

    Every host in the ledger gets a row, even one with no record before
    ``as_of``. A partial aggregate per task keeps a busy host cheap. With
    ``as_of=None`` the time is the newest publish time of the whole ledger:
    every record is then at or before it, so it is the greatest of the
    per-group latest times.
    """
    if as_of is None:
        latest = ledger.groupBy(*by).agg(F.max("published_at").alias("latest_at"))
        newest = latest.agg(F.max("latest_at")).scalar()
        return latest.withColumn("age_seconds", age_seconds("latest_at", newest))
    at = _as_of_col(as_of)
    latest = F.max(F.when(F.col("published_at") <= at, F.col("published_at")))
    return (ledger.groupBy(*by).agg(latest.alias("latest_at"))
                  .withColumn("age_seconds", age_seconds("latest_at", at)))


def feed_liveness(ledger: DataFrame, as_of, idle_after: int = IDLE_AFTER, by=("host",)) -> DataFrame:
    """Per host: latest record time, its age at ``as_of`` and the streaming status."""
    return (latest_by_host(ledger, as_of, by)
            .withColumn("status", liveness_status(F.col("age_seconds"), idle_after)))


def etl_gate(ledger: DataFrame, as_of, fresh_below: int = FRESH_BELOW,
             idle_after: int = IDLE_AFTER, by=("host",)) -> DataFrame:
    """Per host: latest record time, its age, and whether cleansing may go ahead."""
    return (latest_by_host(ledger, as_of, by)
            .withColumn("ready", ready_flag(F.col("age_seconds"), fresh_below, idle_after)))


def status_at_ticks(ticks: DataFrame, ledger: DataFrame, idle_after: int = IDLE_AFTER,
                    fresh_below: int = FRESH_BELOW) -> DataFrame:
    """For every monitor check: the host's latest record at that moment, status and gate.

    ``ticks`` has ``tick_id, host, as_of``. The lookup is an as-of join that
    stays balanced when one host dominates (see
    :func:`feedkeeper.operators.ordered.latest_at_or_before`).
    """
    events = ledger.where(F.col("published_at").isNotNull()).select("host", "published_at")
    found = latest_at_or_before(ticks.select("tick_id", "host", "as_of"), events, by="host",
                                probe_time="as_of", event_time="published_at")
    age = age_seconds("latest_at", "as_of")
    return found.select("tick_id", "host", "as_of", "latest_at", age.alias("age_seconds"),
                        liveness_status(age, idle_after).alias("status"),
                        ready_flag(age, fresh_below, idle_after).alias("ready"))


def record_ages(ledger: DataFrame) -> DataFrame:
    """Seconds from each record to the next of the same host and day.

    Records are ordered by publish time, then ledger line; the last record of a
    day has no next record.
    """
    timed = ledger.where(F.col("published_at").isNotNull()).select("host", "load_day", "seq", "published_at")
    nxt = with_next(timed, ["host", "load_day"], ["published_at", "seq"], ["published_at"])
    return nxt.select("host", "load_day", "seq", "published_at",
                      F.col("next_published_at").alias("next_at"),
                      age_seconds("published_at", "next_published_at").alias("gap_seconds"))


def gap_buckets(ages: DataFrame, fresh_below: int = FRESH_BELOW, idle_after: int = IDLE_AFTER,
                by=("host", "load_day")) -> DataFrame:
    """Gaps under ``fresh_below``, from it to ``idle_after``, and above, per group."""
    gap = F.col("gap_seconds")
    return ages.groupBy(*by).agg(
        F.count_if(gap < fresh_below).alias("under_2s"),
        F.count_if((gap >= fresh_below) & (gap <= idle_after)).alias("from_2_to_10s"),
        F.count_if(gap > idle_after).alias("over_10s"))


def stall_periods(ages: DataFrame, idle_after: int = IDLE_AFTER) -> DataFrame:
    """Gaps longer than ``idle_after`` and the first second the feed reads idle."""
    return (ages.where(F.col("gap_seconds") > idle_after)
                .select("host", "load_day", F.col("published_at").alias("stall_start"),
                        F.col("next_at").alias("stall_end"), "gap_seconds",
                        F.timestamp_add("SECOND", F.lit(idle_after + 1), F.col("published_at"))
                        .alias("idle_from")))
