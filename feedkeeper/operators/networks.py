"""Address ranges that hold an unusual share of customers: the smallest ones, apart from what they lie in."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.session import stored

SHARE = 0.05
HALF = 16  # Bits of an address that the first step works through.
FOUND = "bits int, low long, customers long, own_customers long, rest boolean"


def climb(low: np.ndarray, customers: np.ndarray, own: np.ndarray, from_bits: int, to_bits: int, least: float):
    """Join neighbouring ranges bit by bit, from ranges of ``from_bits`` bits to those of ``to_bits``.

    ``own`` are the customers in no crowded range so far. Returns the crowded
    ranges met (bits, low, customers, own) and what is left: (low, customers, own).
    """
    found = []
    for bits in range(from_bits, to_bits - 1, -1):
        low, inside = np.unique(low >> (32 - bits) << (32 - bits), return_inverse=True)
        customers, own = (np.bincount(inside, x, len(low)).astype(np.int64) for x in (customers, own))
        crowded = own >= least
        found += zip([bits] * int(crowded.sum()), low[crowded], customers[crowded], own[crowded])
        own = np.where(crowded, 0, own)
    return found, (low, customers, own)


def crowded_networks(customers: DataFrame, share: float = SHARE) -> DataFrame:
    """(network, customers, own_customers): ranges that hold at least ``share`` of all rows, small ones first.

    ``customers`` has one row per customer and valid dotted ``ip_address``. Going
    from single addresses to ever larger ranges, only customers in no smaller
    crowded range count, so one crowded office doesn't make all ranges around it
    crowded.

    Customers are first counted by address. The ranges within each 65,536
    neighbouring addresses are then worked out together, and last the ranges
    above, of which there are at most 65,536 too.
    """
    parts = [F.split("ip_address", r"\.")[i].cast("long") * 256 ** (3 - i) for i in range(4)]
    counts = stored(customers.select(sum(parts[1:], parts[0]).alias("low")).groupBy("low").agg(F.count("*").alias("customers")))
    least = share * (counts.agg(F.sum("customers")).first()[0] or 0)

    def step(from_bits: int, to_bits: int):
        def work(ranges: pd.DataFrame) -> pd.DataFrame:
            found, left = climb(*(ranges[c].to_numpy(np.int64) for c in ("low", "customers", "own_customers")), from_bits, to_bits, least)
            crowded = pd.DataFrame(found, columns=["bits", "low", "customers", "own_customers"]).assign(rest=False)
            rest = pd.DataFrame(dict(zip(("low", "customers", "own_customers"), left))).assign(bits=to_bits, rest=True)
            return pd.concat([crowded, rest]) if found else rest
        return work

    lower = stored(counts.withColumn("own_customers", F.col("customers")).groupBy(F.shiftright("low", 32 - HALF))
                   .applyInPandas(step(32, HALF), FOUND))
    upper = lower.where("rest").groupBy().applyInPandas(step(HALF - 1, 0), FOUND)
    dotted = F.concat_ws(".", *[F.shiftright("low", 8 * i).bitwiseAND(F.lit(255)) for i in (3, 2, 1, 0)])
    return lower.unionByName(upper).where("not rest").select(
        F.concat(dotted, F.lit("/"), "bits").alias("network"), "customers", "own_customers")
