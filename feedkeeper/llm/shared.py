"""Pieces that several corpus operators use: row keys, word hashing, running totals.

Operators first select the columns they need, so extra columns of the input
never clash with their own. ``rows_where`` returns whole input rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeeper.session import stored

# Bytes that stand between words: ASCII white space only, or all of ASCII but letters and digits.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

# Texts are hashed in slices of about this many bytes, to keep working memory small.
SLICE_BYTES = 1 << 20


def load(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_key(text: Column | str = "text") -> Column:
    """Tells rows of equal ``doc_id`` but different texts apart; null for a null text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.when(column.isNotNull(), F.xxhash64(column))


def rows_where(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Whole rows of ``docs`` whose (doc_id, text) is in ``found`` (``left_semi``) or is not (``left_anti``).

    ``found`` has ``doc_id`` and ``text_key``. Nulls match nulls; equal rows stay or go together.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key().alias("key"))
    keys = found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"))
    same = F.col("id").eqNullSafe(F.col("found_id")) & F.col("key").eqNullSafe(F.col("found_key"))
    return rows.join(keys, same, how).select("row.*")


def about(frame: DataFrame, most: int, *key: str) -> DataFrame:
    """About ``most`` rows of ``frame`` at most, chosen by a hash of ``key`` so that reruns agree."""
    share = min(1.0, most / max(1, frame.count()))
    return frame if share == 1 else frame.where(F.pmod(F.xxhash64(*key, F.lit("sample")), F.lit(10**9)) < int(share * 10**9))


def running_total(frame: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the row's group.

    Rows are dealt by range of (group, order), so a group of any size spreads
    over many tasks. A small table, one row per group and task, carries the
    sums from task to task.
    """
    placed = stored(frame.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy(group, "part").agg(F.sum(value).alias("total"))
               .select(F.col(group).alias("carried_group"), F.col("part").alias("carried_part"),
                       F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carried")))
    earlier = Window.partitionBy("part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn(name, F.coalesce(F.sum(value).over(earlier), F.lit(0)))
    same = (F.col("part") == F.col("carried_part")) & F.col(group).eqNullSafe(F.col("carried_group"))
    return local.join(carried, same).select(*frame.columns, (F.col(name) + F.col("carried")).alias(name))


def byte_classes(separators: bytes) -> np.ndarray:
    """For each byte: 0 for a separator, else the byte itself with A-Z lower-cased."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits (MurmurHash3's finaliser)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class WordHasher:
    """64-bit hashes of the words of many texts at once.

    A word's hash is a polynomial of its bytes, read off running sums over the
    whole slice, so no Python code runs per word. Texts are hashed whole;
    working memory is about 40 bytes per byte of a slice or of a longer text.
    """

    BASE = 0x9E3779B97F4A7C15 | 1

    def __init__(self, separators: bytes):
        self.table = byte_classes(separators)
        self.powers = self.inverses = np.ones(0, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = max(size, SLICE_BYTES * 2)
            for name, base in (("powers", self.BASE), ("inverses", pow(self.BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def slices(self, texts: pa.Array):
        """Yield (first row, word hashes, word bounds by row) for runs of rows; null texts have no words."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
            last = min(last, len(texts))
            bounds = offsets[first:last + 1] - offsets[first]
            hashes, starts = self._hashed(self.table[data[offsets[first]:offsets[last]]], bounds)
            yield first, hashes, np.searchsorted(starts, bounds)
            first = last

    def _hashed(self, letters: np.ndarray, bounds: np.ndarray):
        if not len(letters):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._grow(len(letters) + 1)
        inside = letters != 0
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(letters))]  # a word never runs into the next text
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(letters * self.powers[:len(letters)], out=sums[1:])
        return mixed((sums[stops] - sums[starts]) * self.inverses[starts]), starts
