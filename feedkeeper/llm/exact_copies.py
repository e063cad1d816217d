"""Exact copies, found through a minimal perfect hash over the texts already known.

History is kept as an index: its different text digests are spread over buckets,
and each bucket has a minimal perfect hash that gives every digest a slot of its
own, without gaps. A slot holds the full digest and says which document stays.
Since a digest that is not in the index gets some slot too, a lookup compares all
bytes of the digest. New texts that the index knows are repeats; the others form
groups among themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.shared import mixed
from feedkeeper.session import stored

BUCKET_DIGESTS = 1 << 14
ROOM = 2  # Places per digest on each level of the hash: more make it larger and faster.
NO_ID = -2**63  # Stands for a null id where ids are compared: any other one is greater.
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

INDEX = "bucket long, marks binary, digests binary, ids array<long>, places array<long>, copies array<long>"
GROUPS = "digest binary, keep_id long, keep_place long, group_size long"


class PerfectHash:
    """Gives each of n different digests its own number below n.

    On each level the digests left over fall on a row of places. Those alone on
    their place keep it, the others go to the next level. A digest's number is
    how many places are taken before its own, counted over all levels.
    """

    def __init__(self, taken: np.ndarray, size: int):
        """``taken`` tells for every place of all levels whether a digest has it; ``size`` is n."""
        self.taken, self.size = taken, size
        self.before = np.cumsum(taken) - taken

    @classmethod
    def of(cls, digests: np.ndarray) -> PerfectHash:
        levels, left = [], digests
        while len(left):
            places = cls._places(left, len(levels), width := ROOM * len(left))
            alone = np.bincount(places, minlength=width) == 1
            levels.append(alone)
            left = left[~alone[places]]
        return cls(np.concatenate([np.zeros(0, bool), *levels]), len(digests))

    @staticmethod
    def _places(digests: np.ndarray, level: int, width: int) -> np.ndarray:
        words = digests.view(np.uint64)
        return (mixed(words[:, 0] + mixed(words[:, 1] + np.uint64(level))) % np.uint64(width)).astype(np.int64)

    def numbers(self, digests: np.ndarray) -> np.ndarray:
        """Each digest's number. One that the hash was not built for gets any number, or -1."""
        found, asked = np.full(len(digests), -1), np.arange(len(digests))
        level, start, left = 0, 0, self.size
        while left and len(asked):
            places = start + self._places(digests[asked], level, width := ROOM * left)
            here = self.taken[places]
            found[asked[here]] = self.before[places[here]]
            asked = asked[~here]
            left -= int(self.taken[start:start + width].sum())
            level, start = level + 1, start + width
        return found


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    """A column of 32-byte digests as a matrix of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, place, digest) of every row: SHA-256 of its text, with A-Z lower-cased; a null text counts as empty."""
    text = F.translate(F.coalesce("text", F.lit("")), CAPITALS, CAPITALS.lower())
    return docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("place"),
                       F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))


def _groups(rows: DataFrame, buckets: int) -> DataFrame:
    """Different digests with the row that stays: pre-aggregated, so a text of any number of copies is one row a task."""
    place = F.coalesce(F.max_by("place", "doc_id"), F.max("place"))
    return rows.groupBy("digest").agg(F.max("doc_id").alias("id"), place.alias("place"), F.count("*").alias("copies")).select(
        F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket"), "*")


def build_index(history: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket: the hash's places, and its slots in order, for the ``digests`` of known documents."""
    def build(table: pa.Table) -> pa.Table:
        found = _rows(table["digest"])
        function = PerfectHash.of(found)
        order = pa.array(np.argsort(function.numbers(found)))
        slots = table.take(order)
        return pa.table({"bucket": table["bucket"][:1], "marks": [np.packbits(function.taken).tobytes()],
                         "digests": [found[order].tobytes()],
                         **{name: pa.ListArray.from_arrays([0, len(slots)], slots[column].combine_chunks()) for name, column in
                            (("ids", "id"), ("places", "place"), ("copies", "copies"))}})

    return _groups(history, buckets).groupBy("bucket").applyInArrow(build, INDEX)


def _look_up(index: pa.Table, asked: pa.Table) -> pa.Table:
    """The groups of one bucket: those of the index with their new copies, and new ones."""
    columns = {"id": pa.array([], pa.int64()), "place": pa.array([], pa.int64()), "copies": pa.array([], pa.int64())}
    known = np.zeros((0, 32), np.uint8)
    if len(index):
        known = np.frombuffer(index["digests"][0].as_py(), np.uint8).reshape(-1, 32)
        columns = {new: index[name].combine_chunks()[0].values for new, name in
                   (("id", "ids"), ("place", "places"), ("copies", "copies"))}
    new, slots = _rows(asked["digest"]), np.full(len(asked), -1)
    if len(known) and len(new):
        taken = np.unpackbits(np.frombuffer(index["marks"][0].as_py(), np.uint8)).astype(bool)
        slots = PerfectHash(taken, len(known)).numbers(new)
        slots[(known[slots] != new).any(axis=1)] = -1
    repeats = np.full(len(known), -1)
    repeats[slots[slots >= 0]] = np.flatnonzero(slots >= 0)
    more = asked.take(pa.array(repeats, mask=repeats < 0))
    # The greater id stays; among equal ones, the document known before.
    newer = pc.greater(pc.fill_null(more["id"], NO_ID), pc.fill_null(columns["id"], NO_ID))
    copies = pc.add(columns["copies"], pc.fill_null(more["copies"], 0))
    first = pa.table({"digest": pa.array([row.tobytes() for row in known], pa.binary()),
                      "keep_id": pc.if_else(newer, more["id"], columns["id"]),
                      "keep_place": pc.if_else(newer, more["place"], columns["place"]), "group_size": copies})
    other = asked.filter(pa.array(slots < 0)).select(["digest", "id", "place", "copies"])
    return pa.concat_tables([first, other.rename_columns(first.column_names).cast(first.schema)])


def copies(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per row of both tables: (doc_id, digest, keep_id, group_size, kept, arrived).

    Texts are equal if they are identical with A-Z lower-cased; null counts as
    empty. ``keep_id`` is the greatest ``doc_id`` of a group, and exactly one row
    of each group is kept: of repeated rows with that id, any one of history if
    there is one. A null id stays only where the group has no other. Either table
    may be empty; other columns are not read.
    """
    rows = stored(digests(history).withColumn("arrived", F.lit(False)).unionByName(
        digests(arrivals).withColumn("arrived", F.lit(True))).withColumn("place", F.monotonically_increasing_id()))
    buckets = rows.count() // BUCKET_DIGESTS + 1
    index = build_index(rows.where("not arrived"), buckets)
    asked = _groups(rows.where("arrived"), buckets)
    groups = index.groupBy("bucket").cogroup(asked.groupBy("bucket")).applyInArrow(_look_up, GROUPS)
    return rows.join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size",
                                              (F.col("place") == F.col("keep_place")).alias("kept"), "arrived")
