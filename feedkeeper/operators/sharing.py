"""A copy of customer records for analysts, in which nobody can be told from a number of others.

Names, emails and ids are left out. Countries, dates and networks stay as exact as
they can be while at least ``alike`` customers share all that is said of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.session import stored

ALIKE = 10
SHARED = ("gender", "country", "date", "network")

# From exact to coarse: characters of the ISO date, and bytes of the address, that are told. None leaves a field out.
LEVELS = ((10, 3), (7, 3), (7, 2), (4, 2), (7, 1), (4, 1), (4, 0), (0, 0), (0, None), (None, None))


def _told(level: tuple[int | None, int | None]) -> list[Column]:
    characters, size = level
    network = F.concat(F.substring_index("ip_address", ".", size or 0), F.lit(".0" * (4 - (size or 0)) + f"/{8 * (size or 0)}"))
    nothing = F.lit(None).cast("string")
    return [(F.col("gender") if characters is not None else nothing).alias("gender"),
            (F.col("Country") if size is not None else nothing).alias("country"),
            (F.substring("Date", 1, characters) if characters else nothing).alias("date"),
            (network if size else nothing).alias("network")]


def shareable(customers: DataFrame, alike: int = ALIKE) -> DataFrame:
    """(gender, country, date, network, alike): one row per customer, each equal to at least ``alike`` - 1 others.

    Customers are told of at the first level at which enough of those left are
    equal. The few left at the end go with the smallest group there is, of which
    then nothing is told. Fewer customers than ``alike`` can't be shared: no rows.
    ``ip_address`` is null where it isn't known.
    """
    left = stored(customers.select("gender", "Country", "Date", "ip_address"))
    groups = None
    for level in LEVELS:
        told = left.select("*", F.struct(*_told(level)).alias("told"))
        sizes = told.groupBy("told").agg(F.count("*").alias("alike"))
        enough = sizes.where(F.col("alike") >= alike).select("told.*", "alike")
        groups = enough if groups is None else groups.unionByName(enough)
        few = sizes.where(F.col("alike") < alike).select(F.col("told").alias("few"))
        left = stored(told.join(few, F.col("told").eqNullSafe(F.col("few")), "left_semi").drop("told"))
    # One row per group: levels may meet in equal rows, which then are one group.
    groups = stored(groups.groupBy(*SHARED).agg(F.sum("alike").alias("alike")))
    rest = left.count()
    if rest:
        smallest = groups.orderBy("alike", *SHARED).limit(1)
        same = [F.col(f"g.{name}").eqNullSafe(F.col(f"s.{name}")) for name in SHARED]
        others = groups.alias("g").join(smallest.alias("s"), same, "left_anti")
        nothing = [F.lit(None).cast("string").alias(name) for name in SHARED]
        groups = others.unionByName(smallest.select(*nothing, (F.col("alike") + rest).alias("alike"))).groupBy(*SHARED).agg(
            F.sum("alike").alias("alike"))
    return groups.select("*", F.explode(F.sequence(F.lit(1), F.col("alike"))).alias("_copy")).drop("_copy")
