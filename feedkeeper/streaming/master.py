"""The customer master: one current record per customer, kept up to date as messages stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedkeeper.operators.history import MESSAGE_ORDER
from feedkeeper.schemas import CURATED_FIELDS
from feedkeeper.streaming.common import CLEANSE_INTERVAL, with_trigger
from feedkeeper.sources.versions import VersionedTable


def newest_records(records: DataFrame) -> DataFrame:
    """Each id's newest record by time, partition and offset, taken whole, and its number of ``messages``."""
    newest = F.max(F.struct(*MESSAGE_ORDER, *CURATED_FIELDS[1:]))
    return (records.where("id is not null").groupBy("id").agg(newest.alias("_newest"), F.count("*").alias("messages"))
            .select("id", *[f"_newest.{name}" for name in CURATED_FIELDS[1:]],
                    F.col("_newest.timestamp").alias("updated_at"), "messages"))


def stream_customer_master(records: DataFrame, table: str, checkpoint: str,
                           trigger: str | None = CLEANSE_INTERVAL) -> StreamingQuery:
    """Keep ``newest_records`` of a stream in ``table``; read it with :func:`feedkeeper.sources.versions.newest`.

    The streaming state holds one row per id, so a late message never replaces
    a newer one. Every refresh writes a new version from that state: one that
    broke off leaves the last version readable, and none counts a message twice.
    Choose the trigger by how long it takes to write all customers.
    """
    writer = newest_records(records).writeStream.outputMode("complete").foreachBatch(VersionedTable(table).write)
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()
