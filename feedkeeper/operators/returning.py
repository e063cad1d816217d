"""New, returning and lost customers between any two periods, from small daily summaries.

A day's summary is a theta sketch: a fixed number of the day's ids, chosen by
hash. Sketches can be united and compared, so any two periods are compared
without reading a record again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_ENTRIES = 15  # A sketch keeps up to 2**15 ids, 8 bytes each: a standard error of about 0.6 %.


def daily_sketches(rows: DataFrame, log_entries: int = LOG_ENTRIES) -> DataFrame:
    """(load_day, ids): a sketch of each day's different ids. Rows without a day or an id are left out."""
    known = rows.where("id is not null and load_day is not null")
    return known.groupBy("load_day").agg(F.theta_sketch_agg("id", log_entries).alias("ids"))


def period_sketches(daily: DataFrame, period: Column, log_entries: int = LOG_ENTRIES) -> DataFrame:
    """(period, ids): the days' sketches united by ``period``, an expression on ``load_day``."""
    return daily.groupBy(period.alias("period")).agg(F.theta_union_agg("ids", log_entries).alias("ids"))


def week_of(day: str = "load_day") -> Column:
    """The Monday of a ``yyyyMMdd`` day's week."""
    return F.trunc(F.to_date(day, "yyyyMMdd"), "week")


def compare_periods(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Every earlier period with every later one: estimates of new, returning and lost ids.

    Both tables come from :func:`period_sketches`; pairs that are not in the
    order of their periods are left out.
    """
    pairs = earlier.select(F.col("period").alias("earlier"), F.col("ids").alias("before")).join(
        later.select(F.col("period").alias("later"), F.col("ids").alias("after")), F.col("earlier") < F.col("later"))

    def ids(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch)

    return pairs.select("earlier", "later", ids(F.theta_difference("after", "before")).alias("new_customers"),
                        ids(F.theta_intersection("after", "before")).alias("returning"),
                        ids(F.theta_difference("before", "after")).alias("lost"))
