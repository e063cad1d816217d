"""Assigning documents to shards by a hierarchical weighted hash tree.

Regions hold racks and racks hold shards. At every level each child draws a
number from a hash of the document's id, scaled by the child's weight, and the
best draw wins. A child's draw depends on nothing but the document, the child
and its weight: when a weight changes, documents move only into or out of that
subtree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.shared import running_total

SHARDS_PER_RACK = 5
RACKS_PER_REGION = 4


def even_tree(shards: int) -> dict[int, dict[int, dict[int, float]]]:
    """Region -> rack -> shard -> weight, filled in order; all shards weigh the same."""
    tree: dict[int, dict[int, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        tree.setdefault(rack // RACKS_PER_REGION, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def _draw(key: Column, level: str, children: dict[int, float]) -> Column:
    """The child with the least -ln(u) / weight, where u is its uniform hash draw."""
    draws = []
    for child, weight in children.items():
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(level), F.lit(child), key), 11)
        uniform = (bits + 1) / F.lit(float(2**53 + 1))
        draws.append(F.struct((-F.ln(uniform) / F.lit(weight)).alias("draw"), F.lit(child).alias("child")))
    return draws[0]["child"] if len(draws) == 1 else F.array_min(F.array(*draws))["child"]


def shard_of(key: Column, tree: dict[int, dict[int, dict[int, float]]]) -> Column:
    """Descend from region to rack to shard. Children of weight 0 are never chosen."""
    def descend(node, levels):
        weighed = {child: _weight(below) for child, below in node.items() if _weight(below) > 0}
        chosen = _draw(key, levels[0], weighed)
        if len(levels) == 1:
            return chosen
        path = None
        for child in weighed:
            below = descend(node[child], levels[1:])
            path = F.when(chosen == child, below) if path is None else path.when(chosen == child, below)
        return path

    return descend(tree, ["region", "rack", "shard"])


def assign(docs: DataFrame, shards: int, grown: int | None = None, order: str | None = None) -> DataFrame:
    """One row per input row: doc_id, size, text_crc32, shard, slot and, if asked for, grown_shard.

    ``size`` is the text's UTF-8 bytes (a null text has none) plus 16 for its
    header. ``slot`` counts a shard's rows from 0 without gaps, in the order of
    the column named by ``order``, or else of a hash. ``grown_shard`` is the
    shard in a tree of ``grown`` shards. Rows of equal id share a shard; rows
    without an id count as one id.
    """
    body = F.encode("text", "UTF-8")
    rows = docs.select(F.col("doc_id").cast("long"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
                       F.crc32(F.coalesce(body, F.lit(b""))).alias("text_crc32"),
                       (F.col(order) if order else F.lit(None)).alias("order"))
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    rows = rows.withColumns({
        "shard": shard_of(key, even_tree(shards)), "one": F.lit(1), "order": F.col("order") if order else F.xxhash64("doc_id", "text_crc32"),
        "grown_shard": shard_of(key, even_tree(grown)) if grown else F.lit(None).cast("int")})
    return (running_total(rows, "shard", ["order", "doc_id", "text_crc32"], "one", "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard"))
