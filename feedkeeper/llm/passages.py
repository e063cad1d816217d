"""Passages that repeat across documents, found by the MinHash of paragraphs at every place.

A paragraph is any run of PARAGRAPH words, wherever it starts. Two are alike if the
Jaccard similarity of their shingles is 0.8 or more; as both have the same number of
words, they then differ in one shingle at most and share COMMON words in a row (text
that repeats itself aside). So every run of COMMON words is looked up in all other
documents. Equal runs have the same MinHash, their least shingle, and those next to each
other mostly share theirs: they are handed on together, and only where another document
has that MinHash too. There they are compared exactly. A passage stays in the first
document that has it and can be removed from the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.llm.shared import NOT_ALPHANUMERIC, WordHasher, mixed

SHINGLE = 5
PARAGRAPH = 20
COMMON = PARAGRAPH - 1
# MinHashes that several documents have are marked in a table of this many bits, whatever the size of the input.
# One that is marked by chance costs time only.
SLOTS = 1 << 28
# The table is put together from pieces of this many bits, the size of Spark's bitmaps.
PIECE = 1 << 15
STEP = np.uint64(0x9E3779B97F4A7C15)


def sliding(values: np.ndarray, width: int, least) -> np.ndarray:
    """``least`` over each run of ``width`` values, by its first; the last runs are shorter."""
    out, covered = values.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        out[:-step] = least(out[:-step], out[step:])
        covered += step
    return out


def paragraph_starts(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Every place where COMMON words fit into a text. ``shingles`` has a hash for each word, ``bounds`` the texts' words."""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(shingles))
    return np.flatnonzero(left >= COMMON)


def paragraphs(docs: DataFrame, slots: np.ndarray | None = None) -> DataFrame:
    """(row, doc_id, first_word, minhash, names): all runs of COMMON words, those in a row with the same MinHash together.

    ``row`` tells the rows of ``docs`` apart. ``first_word`` is the place of the
    first run, ``names`` has a hash of the words of each. Without ``slots`` names are
    empty; with it, only runs whose MinHash is marked there are returned.
    """
    def cut(batches):
        hasher = WordHasher(NOT_ALPHANUMERIC)
        for batch in batches:
            for first, words, bounds in hasher.slices(batch.column("text")):
                places = max(0, len(words) - SHINGLE + 1)
                shingles = np.zeros(len(words), np.uint64)
                for k in range(SHINGLE):
                    shingles[:places] = shingles[:places] * STEP + words[k:k + places]
                shingles = mixed(shingles)
                starts = paragraph_starts(shingles, bounds)
                minhash = sliding(shingles, COMMON - SHINGLE + 1, np.minimum)[starts]
                begins = np.ones(len(starts), bool)
                begins[1:] = (minhash[1:] != minhash[:-1]) | (np.diff(starts) > 1)
                begin = np.flatnonzero(begins)
                size = np.diff(begin, append=len(starts))
                if slots is None:
                    size, names = np.zeros(len(begin), np.int64), np.zeros(0, np.uint64)
                else:
                    slot = minhash[begin] & np.uint64(SLOTS - 1)
                    marked = (slots[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                    chosen = starts[np.repeat(marked, size)]
                    begin, size = begin[marked], size[marked]
                    names = np.zeros(len(chosen), np.uint64)
                    for k in [*range(0, COMMON - SHINGLE, SHINGLE), COMMON - SHINGLE]:  # these shingles have all the words
                        names = names * STEP + shingles[chosen + k]
                at = starts[begin]
                owner = np.searchsorted(bounds, at, "right") - 1
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()),
                                                 pa.array(mixed(names).view(np.int64)))
                rows = pa.array(owner + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(rows), batch.column("doc_id").take(rows), pa.array(at - bounds[owner]),
                     pa.array(minhash[begin].view(np.int64)), lists], ["row", "doc_id", "first_word", "minhash", "names"])

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       F.col("text").cast("binary").alias("text")).mapInArrow(
        cut, "row long, doc_id long, first_word long, minhash long, names array<long>")


def shared_slots(docs: DataFrame) -> np.ndarray:
    """A bit per slot, set if a MinHash that several documents have falls there."""
    seen = paragraphs(docs).groupBy("minhash").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    slot = F.col("minhash").bitwiseAND(F.lit(SLOTS - 1))
    pieces = (seen.where("least < most").select(slot.alias("slot"))
              .groupBy(F.floor(F.col("slot") / PIECE).alias("piece"))
              .agg(F.bitmap_construct_agg(F.col("slot") % PIECE).alias("bits")).toArrow())  # SLOTS bits at most
    table = np.zeros((SLOTS // PIECE, PIECE // 8), np.uint8)
    for piece, bits in zip(pieces.column("piece").to_pylist(), pieces.column("bits")):
        table[piece] = np.frombuffer(bits.as_buffer(), np.uint8)
    return table.ravel()


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per passage of COMMON words or more that other documents have too.

    Returns doc_id, first_word and n_words (its place; words from 0),
    component_id (the smallest doc_id that has it) and removed (false in that
    document, where it stays). Every copy in a document is listed, as long as it
    goes on; where another document is the first to have the words, a new passage
    begins, and the two may overlap. Words are runs of letters, digits and
    non-ASCII characters, A-Z lower-cased. Null, empty and short texts have no
    passages; rows without an id are left out, since nothing could name them.
    """
    known = docs.where("doc_id is not null")
    # Equal runs have equal MinHashes, so dealing by these brings them together.
    runs = paragraphs(known, shared_slots(known)).repartition("minhash").select(
        "row", "doc_id", "first_word", "minhash", F.posexplode("names").alias("k", "name"))
    equal = Window.partitionBy("minhash", "name")
    shared = (runs.select("row", "doc_id", (F.col("first_word") + F.col("k")).alias("place"),
                          F.min("doc_id").over(equal).alias("component_id"), F.max("doc_id").over(equal).alias("other"))
              .where("component_id < other").drop("other"))
    # Places in a row have the same difference to their number.
    number = F.row_number().over(Window.partitionBy("row", "component_id").orderBy("place"))
    return (shared.withColumn("passage", F.col("place") - number).groupBy("row", "doc_id", "component_id", "passage")
            .agg(F.min("place").alias("first_word"), (F.count("*") + COMMON - 1).alias("n_words"))
            .select("doc_id", "first_word", "n_words", "component_id",
                    (F.col("doc_id") != F.col("component_id")).alias("removed")))
