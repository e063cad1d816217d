"""Order-dependent operators that stay balanced when one group is huge.

A window partitioned by producer host and day puts every record of that day in
one task. When one host-day holds a large share of all records, that task is
the whole job. These operators cut time into spans of fixed length instead, so
a hot group is split across many tasks; each task works on its own span, and a
small table with one row per group and span stitches the spans back together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN_SECONDS = 900


def span_of(time: Column, seconds: int = SPAN_SECONDS) -> Column:
    """The number of the time span that ``time`` falls into."""
    return F.floor(F.unix_seconds(time) / seconds)


def with_next(df: DataFrame, group_cols, order_cols, carry_cols, prefix: str = "next_",
              span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Add, for every row, the ``carry_cols`` of the next row of its group.

    Equivalent to ``lead(c).over(Window.partitionBy(group).orderBy(order))`` for
    each carried column; the last row of a group gets nulls. The first of
    ``order_cols`` is a timestamp without nulls, by which the work is split.
    """
    group_cols, order_cols, carry_cols = list(group_cols), list(order_cols), list(carry_cols)
    spans = df.withColumn("_span", span_of(F.col(order_cols[0]), span_seconds))
    in_span = Window.partitionBy(*group_cols, "_span").orderBy(*order_cols)
    local = spans.select("*", F.lead(F.lit(True)).over(in_span).isNull().alias("_last"),
                         *[F.lead(c).over(in_span).alias(prefix + c) for c in carry_cols])

    # The first row of each of the group's next spans, from a grouped aggregate.
    carried = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(carry_cols)])
    heads = spans.groupBy(*group_cols, "_span").agg(F.min_by(carried, F.struct(*order_cols)).alias("_head"))
    following = heads.select(*group_cols, "_span", F.lead("_head").over(
        Window.partitionBy(*group_cols).orderBy("_span")).alias("_following"))
    return local.join(following, [*group_cols, "_span"], "left").select(
        *df.columns,
        *[F.when(F.col("_last"), F.col("_following")[f"_{i}"]).otherwise(F.col(prefix + c)).alias(prefix + c)
          for i, c in enumerate(carry_cols)])


def latest_at_or_before(probes: DataFrame, events: DataFrame, by: str, probe_time: str,
                        event_time: str, out_col: str = "latest_at",
                        span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """As-of lookup: for every probe, the greatest event time at or before it.

    ``probes`` and ``events`` share the key column ``by`` (for example a
    producer host). Probes with no earlier event get null. Returns the probe
    rows with ``out_col`` added.
    """
    # Only different event times matter, so a burst within one second is one row.
    times = events.select(F.col(by).alias("_by"), F.col(event_time).alias("_at")).where("_at is not null").distinct()
    asked = F.struct(*probes.columns)
    rows = times.withColumn("_probe", F.lit(None).cast(probes.select(asked.alias("p")).schema["p"].dataType)).unionByName(
        probes.select(F.col(by).alias("_by"), F.col(probe_time).alias("_at"), asked.alias("_probe")))
    spans = rows.select("*", span_of(F.col("_at"), span_seconds).alias("_span"),
                        F.when(F.col("_probe").isNull(), F.col("_at")).alias("_event"))

    # Without a rows frame, rows of equal time count as one: an event at the probe's instant is included.
    upto = Window.partitionBy("_by", "_span").orderBy("_at")
    local = spans.select("*", F.max("_event").over(upto).alias("_local")).where("_probe is not null")
    earlier = Window.partitionBy("_by").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (spans.groupBy("_by", "_span").agg(F.max("_event").alias("_newest"))
               .select(F.col("_by").alias("_of"), F.col("_span").alias("_in"), F.max("_newest").over(earlier).alias("_carried")))
    same = F.col("_by").eqNullSafe(F.col("_of")) & F.col("_span").eqNullSafe(F.col("_in"))
    return local.join(carried, same, "left").select("_probe.*", F.greatest("_local", "_carried").alias(out_col))
