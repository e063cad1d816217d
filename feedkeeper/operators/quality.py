"""Data-quality views of the feed: what cleansing could not fix, what never arrived,
and what arrived twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions.cleansing import IP_SENTINEL, normalize_date, sanitize_ipv4, title_case
from feedkeeper.functions.ledger import age_seconds
from feedkeeper.functions.text import OBJECT_START_PATTERN, STRICT_JSON
from feedkeeper.schemas import RAW_FIELDS, SUCCESS


def cleanse_quality_counts(messages: DataFrame, by=("load_day",)) -> DataFrame:
    """Per group: rows, unreadable rows, and rows whose cleansed record lacks an id,
    a country or a valid date, or carries the address sentinel.

    ``messages`` are parsed raw messages (the eight raw fields); a row is
    unreadable when all eight are null, as for a line that is not a JSON object.
    """
    unparsed = F.lit(True)
    for name in RAW_FIELDS:
        unparsed = unparsed & F.col(name).isNull()
    return messages.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(unparsed).alias("unparsed"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_if(title_case("country").isNull()).alias("null_countries"),
        F.count_if(normalize_date("date").isNull()).alias("null_dates"),
        F.count_if(sanitize_ipv4("ip_address") == IP_SENTINEL).alias("sentinel_ips"))


def published_not_curated(ledger: DataFrame, curated: DataFrame) -> DataFrame:
    """Per ledger day, ids published successfully that no curated record carries.

    The ledger side is reduced to one row per day and id before the anti join,
    so an id published a million times is one row, not a hot key.
    """
    attempts = (ledger.where((F.col("status") == SUCCESS) & F.col("id").isNotNull())
                      .groupBy("load_day", "id").agg(F.count(F.lit(1)).alias("attempts")))
    seen = curated.where(F.col("id").isNotNull()).select("id").distinct()
    return attempts.join(seen, "id", "left_anti").select("load_day", "id", "attempts")


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Message values carried by more than one message, compared byte for byte."""
    return (messages.where(F.col("value").isNotNull())
                    .groupBy("value")
                    .agg(F.count(F.lit(1)).alias("copies"),
                         F.min("timestamp").alias("first_at"),
                         F.max("timestamp").alias("last_at"))
                    .where(F.col("copies") > 1)
                    .select(F.col("value").cast("string").alias("value"), "copies", "first_at", "last_at"))


def delivery_lags(ledger: DataFrame, stamps: DataFrame) -> DataFrame:
    """Per day and id: first successful publish, first curated record from then on, and the seconds between.

    ``stamps`` has ``id`` and ``processed_at``. An id that was never curated keeps its row, with nulls.
    """
    sent = (ledger.where((F.col("status") == SUCCESS) & F.col("published_at").isNotNull() & F.col("id").isNotNull())
            .groupBy("load_day", "id").agg(F.min("published_at").alias("published_at")))
    arrived = stamps.where("processed_at is not null").select(F.col("id").alias("curated_id"), "processed_at").distinct()
    later = (F.col("id") == F.col("curated_id")) & (F.col("processed_at") >= F.col("published_at"))
    return (sent.join(arrived, later, "left").groupBy("load_day", "id", "published_at")
            .agg(F.min("processed_at").alias("curated_at"))
            .withColumn("lag_seconds", age_seconds("published_at", "curated_at")))


def id_reconciliation(ledger: DataFrame, curated: DataFrame) -> DataFrame:
    """Per customer id: publish successes and failures, curated records, first and last publish.

    Both sides are reduced to one row per id before they are joined, so a
    dominant id is one row on each side; ids seen on only one side get zeros.
    """
    published = (ledger.where(F.col("id").isNotNull())
                       .groupBy("id").agg(F.count_if(F.col("status") == SUCCESS).alias("succeeded"),
                                          F.count_if(F.col("status") != SUCCESS).alias("not_succeeded"),
                                          F.min("published_at").alias("first_published_at"),
                                          F.max("published_at").alias("last_published_at")))
    landed = (curated.where(F.col("id").isNotNull())
                     .groupBy("id").agg(F.count(F.lit(1)).alias("curated")))
    zero = F.lit(0).cast("long")
    return (published.join(landed, "id", "full_outer")
                     .select("id", F.coalesce("succeeded", zero).alias("succeeded"),
                             F.coalesce("not_succeeded", zero).alias("not_succeeded"),
                             F.coalesce("curated", zero).alias("curated"),
                             "first_published_at", "last_published_at"))


def field_inventory(messages: DataFrame) -> DataFrame:
    """Per topic, key and JSON type of its value: how many messages, and the first and last of them.

    Keys are read from the messages, not from a schema, so new ones appear by
    themselves. Values that are not JSON objects add nothing; a null is a type
    of its own, and a missing key is not a null.
    """
    text = F.col("value").cast("string")
    fields = F.when(text.rlike(OBJECT_START_PATTERN), F.from_json(text, "map<string,variant>", STRICT_JSON))
    kind = F.schema_of_variant("_value")
    named = (F.when(kind.isNull() | (kind == "VOID"), "null").when(kind.startswith("OBJECT"), "object")
             .when(kind.startswith("ARRAY"), "array").when(kind.isin("STRING", "BOOLEAN"), F.lower(kind)).otherwise("number"))
    return (messages.select("topic", "timestamp", F.explode(fields).alias("field", "_value"))
            .groupBy("topic", "field", named.alias("type"))
            .agg(F.count("*").alias("messages"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")))
