"""How a record changed over time: its versions, and how long each one held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.operators.ordered import SPAN_SECONDS, span_of
from feedkeeper.schemas import CURATED_FIELDS

MESSAGE_ORDER = ("timestamp", "partition", "offset")


def change_history(records: DataFrame, key: str = "id", fields=CURATED_FIELDS[1:], order_cols=MESSAGE_ORDER,
                   span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """One row per version of each ``key``: a run of records that agree in all ``fields``.

    Output: ``key, version`` (from 1), the fields, ``valid_from``, ``valid_to``
    (null for the last version) and ``records``. Null equals null; rows without
    a key are left out. The first of ``order_cols`` is a timestamp without nulls.

    Runs are found within fixed spans of time, so that a key with a large share
    of all records is spread over many tasks. One row per key and span then
    tells how many versions came before, and whether the last one goes on.
    """
    rows = records.where(F.col(key).isNotNull()).select(
        key, F.struct(*order_cols).alias("_at"), F.struct(*fields).alias("_state"),
        span_of(F.col(order_cols[0]), span_seconds).alias("_span"))
    in_span = Window.partitionBy(key, "_span").orderBy("_at")
    changed = ~F.col("_state").eqNullSafe(F.lag("_state").over(in_span))
    runs = (rows.withColumn("_changed", changed.cast("long"))
            .withColumn("_run", F.sum("_changed").over(in_span.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(key, "_span", "_run")
            .agg(F.min("_at").alias("_from"), F.first("_state").alias("_state"), F.count("*").alias("_records")))

    by_span = Window.partitionBy(key).orderBy("_span")
    spans = (runs.groupBy(key, "_span")
             .agg(F.max("_run").alias("_runs"), F.min_by("_state", "_run").alias("_head"), F.max_by("_state", "_run").alias("_tail"))
             .withColumn("_goes_on", F.col("_head").eqNullSafe(F.lag("_tail").over(by_span)).cast("long"))
             .withColumn("_before", F.coalesce(F.sum(F.col("_runs") - F.col("_goes_on")).over(
                 by_span.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("_goes_on"))
             .select(key, "_span", "_goes_on", "_before"))

    # Each run adds to its own version and, if it starts one, ends the version before.
    version = F.col("_before") + F.col("_run")
    starts = (F.col("_run") > 1) | (F.col("_goes_on") == 0)
    own = F.struct(version.alias("version"), "_from", "_state", "_records", F.lit(None).cast("timestamp").alias("_end"))
    previous = F.struct((version - 1).alias("version"), F.lit(None).alias("_from"), F.lit(None).alias("_state"),
                        F.lit(0).cast("long").alias("_records"), F.when(starts, F.col("_from")[order_cols[0]]).alias("_end"))
    return (runs.join(spans, [key, "_span"]).select(key, F.inline(F.array(own, previous))).where("version > 0")
            .groupBy(key, "version")
            .agg(F.first("_state", ignorenulls=True).alias("_state"), F.min("_from").alias("_from"),
                 F.min("_end").alias("valid_to"), F.sum("_records").alias("records"))
            .select(key, "version", "_state.*", F.col("_from")[order_cols[0]].alias("valid_from"), "valid_to", "records"))
