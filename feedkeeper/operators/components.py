"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.session import stored


def components(links: DataFrame) -> DataFrame:
    """From links (a, b) to (node, root): root is the smallest node that can be reached.

    Nodes without a link to another node are left out. Alternates two steps that
    hook nodes to the smallest neighbour (large-star and small-star), until every
    component is a star around its smallest node. A hub's links stay separate
    rows throughout; nothing is gathered per node or in Spark's driver.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct())
    state = _state(stars)
    while state[0]:
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            stars.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
        small = (large.join(lowest, "high").where("low <> lowest")
                 .select(F.col("low").alias("high"), F.col("lowest").alias("low"))
                 .unionByName(lowest.select("high", F.col("lowest").alias("low"))).distinct())
        stars = stored(small)
        before, state = state, _state(stars)
        if state == before:
            break
    nodes = stars.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return nodes.unionByName(stars.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())


def _state(stars: DataFrame) -> tuple:
    """Count and order-free hash of the links, to see whether a step changed any."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
