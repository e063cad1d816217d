"""Hard negatives for contrastive training: near texts of another label, by exact integer scores.

Anchors and candidates are dealt into blocks, and every pair of blocks is one
cell of a grid that Spark spreads over its tasks. In a cell, scores are computed
tile by tile with Strassen's multiplication, and each anchor keeps only its best
few in a heap of fixed size. Heaps of different tiles and cells merge into one.
A first pass finds the positives, a second one the negatives whose scores lie in
the window that each positive's score sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.session import stored

POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)  # A negative's score lies between these percentages of the positive's.
SCALE = 256
MOST_NORM = 3.0e9  # Vectors shorter than this have products below 2**63.
ANCHOR_BLOCK = 4096
CANDIDATE_BLOCK = 1 << 16
TILE = 512
LEAF = 32

HEAP = "anchor long, slot int, score long, vec_id long"


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact int64 product of two matrices, by Strassen's seven products of halves.

    Odd sides are padded with a row or column of zeros. Halves with a side under
    ``LEAF`` are multiplied directly. Sums may wrap around on the way; the
    result is right if it fits into 64 bits.
    """
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) < 2 * LEAF:
        return np.einsum("ik,jk->ij", a, np.ascontiguousarray(b.T))
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    a11, a12, a21, a22 = (part for half in np.split(a, 2) for part in np.split(half, 2, 1))
    b11, b12, b21, b22 = (part for half in np.split(b, 2) for part in np.split(half, 2, 1))
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


class Heaps:
    """The best few (score, id) of many slots: higher scores first, then smaller ids."""

    def __init__(self, slots: int, most: int):
        self.most = most
        self.slots = self.scores = self.ids = np.zeros(0, np.int64)
        self.worst = np.full(slots, -2**63)  # Lower scores can't enter; equal ones can, with a smaller id.

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        slots, scores, ids = (np.concatenate(both) for both in (
            (self.slots, slots), (self.scores, scores), (self.ids, ids)))
        order = np.lexsort((ids, -scores, slots))
        slots = slots[order]
        rank = np.arange(len(slots)) - np.searchsorted(slots, slots)
        best = order[rank < self.most]
        self.slots, self.scores, self.ids = slots[rank < self.most], scores[best], ids[best]
        full = rank == self.most - 1
        self.worst[slots[full]] = scores[order[full]]


def quantised(rows: DataFrame) -> DataFrame:
    """(row, vec_id, label, vector) with each component x as the whole number floor(256 * x).

    Rows with a null id, label or vector, or a null, non-finite or huge component
    are left out. Huge is what could make a score overflow 64 bits: with 64
    components, over 1.4 million.
    """
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    most = F.lit(MOST_NORM) / F.sqrt(F.size("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < most, F.lit(False)))
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
    return rows.where(whole).select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"),
                                    F.col("label").cast("long"), values.alias("vector"))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, padded with zeros to ``width``."""
    vectors = vectors.combine_chunks()
    sizes, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _grid(anchors: DataFrame, candidates: DataFrame, cell) -> DataFrame:
    """Apply ``cell`` to every anchor block with every candidate block; both sides have a column ``row``.

    Blocks are dealt by a hash of the row's number, so their sizes hardly vary.
    """
    cores = anchors.sparkSession.sparkContext.defaultParallelism
    across = anchors.count() // ANCHOR_BLOCK + 1
    down = max(candidates.count() // CANDIDATE_BLOCK + 1, 4 * cores // across)

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = anchors.withColumn("across", block(across)).withColumn("down", every(down))
    right = candidates.withColumn("down", block(down)).withColumn("across", every(across))
    # An explicit number of partitions: adaptive execution would join them by their few bytes, not by the work.
    left, right = (side.repartition(across * down, "across", "down").groupBy("across", "down") for side in (left, right))
    return left.cogroup(right).applyInArrow(cell, HEAP)


def _tiles(left: pa.Table, right: pa.Table):
    """Yield (anchor positions, candidate positions, scores) for all tiles of a cell."""
    if not len(left) or not len(right):
        return
    width = max(int(side["vector"].combine_chunks().value_lengths().to_numpy().max()) for side in (left, right))
    a, b = _matrix(left["vector"], width), _matrix(right["vector"], width)
    for i in range(0, len(a), TILE):
        for j in range(0, len(b), TILE):
            yield slice(i, i + TILE), slice(j, j + TILE), multiply(a[i:i + TILE], b[j:j + TILE].T)


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy().astype(np.int64)


def _heap_rows(heaps: Heaps, anchors: np.ndarray, slots: np.ndarray) -> pa.Table:
    return pa.table({"anchor": anchors[heaps.slots], "slot": pa.array(slots[heaps.slots], pa.int32()),
                     "score": heaps.scores, "vec_id": heaps.ids})


def _positives(most: int):
    def cell(left: pa.Table, right: pa.Table) -> pa.Table:
        anchors, labels, rows = _column(left, "row"), _column(left, "label"), _column(right, "row")
        others, ids = _column(right, "label"), _column(right, "vec_id")
        heaps = Heaps(len(left), most)
        for i, j, scores in _tiles(left, right):
            fits = (labels[i, None] == others[j]) & (anchors[i, None] != rows[j]) & (scores >= heaps.worst[i, None])
            who, which = np.nonzero(fits)
            heaps.add(who + i.start, scores[who, which], ids[j][which])
        return _heap_rows(heaps, anchors, np.zeros(len(left), np.int64))
    return cell


def _negatives(most: int, window: tuple[int, int]):
    def cell(left: pa.Table, right: pa.Table) -> pa.Table:
        anchors, labels = _column(left, "row"), _column(left, "label")
        others, ids = _column(right, "label"), _column(right, "vec_id")
        positives = left["positives"].combine_chunks()
        owner = np.repeat(np.arange(len(left)), positives.value_lengths().to_numpy())
        slot = np.arange(len(owner)) - np.searchsorted(owner, owner)
        limits = positives.flatten().to_numpy().astype(np.int64)
        # Whole numbers n with low * p <= 100 * n <= high * p.
        low, high = -(-window[0] * limits // 100), window[1] * limits // 100
        heaps = Heaps(len(owner), most)
        for i, j, scores in _tiles(left, right):
            different = labels[i, None] != others[j]
            first, last = np.searchsorted(owner, (i.start, i.stop))
            for k in range(slot[first:last].max(initial=-1) + 1):
                mine = first + np.flatnonzero(slot[first:last] == k)
                near = scores[owner[mine] - i.start]
                fits = (near <= high[mine, None]) & (near >= np.maximum(low[mine], heaps.worst[mine])[:, None])
                who, which = np.nonzero(fits & different[owner[mine] - i.start])
                heaps.add(mine[who], near[who, which], ids[j][which])
        return _heap_rows(heaps, anchors[owner], slot)
    return cell


def _merged(heaps: DataFrame, most: int, *key: str) -> DataFrame:
    """Heaps of all cells as one for each key, with the rank from 1. Each task first merges what it has."""
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of another label within the window.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on id and label. A score is the inner product of the quantised vectors
    (see :func:`quantised` for rows that take no part); shorter vectors count as
    padded with zeros. An anchor's positives are the ``positives`` best other rows
    of its label. Negatives score between the two percentages of the positive's
    score, so a positive below zero has none. Equal scores go by the smaller
    ``vec_id``. Repeated rows are rows of their own, as anchors too. No anchor
    with a positive and a negative, or an empty table, gives no row.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    vectors = stored(quantised(rows))
    anchors = vectors.where(is_anchor)
    near = stored(_merged(_grid(anchors, vectors, _positives(positives)), positives, "anchor"))
    listed = near.groupBy(F.col("anchor").alias("row")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col("score")))).alias("positives"))
    asked = stored(anchors.join(listed, "row").withColumn("positives", F.col("positives.score")))
    found = _merged(_grid(asked, vectors, _negatives(negatives, window)), negatives, "anchor", "slot")
    pairs = near.join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor").select(
        "anchor", (F.col("rank") - 1).alias("slot"), "anchor_id", F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
