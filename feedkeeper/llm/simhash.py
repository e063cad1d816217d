"""Near-duplicate documents by SimHash, searched through a Gray-ordered hierarchical index.

Two fingerprints that differ in at most n bits are equal in one of n + 1
segments. Different fingerprints are therefore listed once for each segment,
turned so that it comes first, sorted by their rank in the Gray code and dealt
out in ranges. Neighbours then share long bit patterns, and each range is summed
up by the bits that all its fingerprints share. A fingerprint is searched in its
own range, and in others only if it can match their shared bits, which happens
where many fingerprints have the same segment. The search tree's nodes hold the
shared bits of everything below them: a node that differs in too many bits rules
out its whole group.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.operators.components import components
from feedkeeper.llm.shared import rows_where, text_key
from feedkeeper.session import stored

SHINGLE_WORDS = 3
MAX_DIFFERENCES = 2
HASH_SEED = 42
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in more than half of the text's shingle hashes (XXH64, seed 42).

    Words are separated by ASCII white space, with A-Z lower-cased. A text with
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = [words[k:] for k in range(min(shingle_words, len(words)))]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*runs)), repeat(HASH_SEED))
    total, left = np.zeros(64, np.int64), len(runs[-1])
    count = left
    while left:
        some = np.fromiter(hashes, np.uint64, min(left, CHUNK))
        total += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        left -= len(some)
    return int(np.packbits(2 * total > count, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, fingerprint as a long) for every row of ``docs``."""
    def hashed(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"),
                                              pa.array(prints.view(np.int64))], ["doc_id", "text_key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, text_key long, fingerprint long")


def gray_rank(code: Column) -> Column:
    """A long that sorts as the position of the 64-bit ``code`` in the Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-2**63))


class GrayIndex:
    """A tree over Gray-ordered bit patterns; each node has the bits all entries below it share."""

    FAN = 16

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        masks = np.full(len(patterns), 2**64 - 1, np.uint64) if masks is None else masks
        self.levels = [(patterns & masks, masks)]
        while len(patterns) > self.FAN:
            groups = np.arange(0, len(patterns), self.FAN)
            ones, any_one = np.bitwise_and.reduceat(patterns, groups), np.bitwise_or.reduceat(patterns, groups)
            masks = np.bitwise_and.reduceat(masks, groups) & ~(ones ^ any_one)
            patterns = ones & masks
            self.levels.append((patterns, masks))

    def search(self, queries: np.ndarray, most: int, equal: int = 0):
        """Yield (query positions, entry positions) of all pairs that differ in at most ``most`` known bits.

        None of the bits in ``equal`` may differ.
        """
        for start in range(0, len(queries), 4096):
            some = queries[start:start + 4096]
            top = len(self.levels[-1][0])
            who, node = np.repeat(np.arange(len(some)), top), np.tile(np.arange(top), len(some))
            for depth in range(len(self.levels) - 1, -1, -1):
                patterns, masks = self.levels[depth]
                apart = (some[who] ^ patterns[node]) & masks[node]
                near = (np.bitwise_count(apart) <= most) & (apart & np.uint64(equal) == 0)
                who, node = who[near], node[near]
                if depth:
                    who = np.repeat(who, self.FAN)
                    node = (node[:, None] * self.FAN + np.arange(self.FAN)).ravel()
                    real = node < len(self.levels[depth - 1][0])
                    who, node = who[real], node[real]
            yield who + start, node


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same values as ``a``-``b`` do, at most one per value."""
    values, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    roots = np.arange(len(values))
    while True:
        least = np.minimum(roots[left], roots[right])
        new = roots.copy()
        for side in (left, right):
            np.minimum.at(new, side, least)
            np.minimum.at(new, roots[side], least)
        new = new[new]
        if (new == roots).all():
            break
        roots = new
    moved = roots != np.arange(len(values))
    return values[moved], values[roots[moved]]


def turned(code: Column, bits: int) -> Column:
    """``code`` rotated left."""
    return F.shiftleft(code, bits).bitwiseOR(F.shiftrightunsigned(code, 64 - bits)) if bits else code


def fingerprint_links(prints: DataFrame, most: int = MAX_DIFFERENCES) -> DataFrame:
    """Links (a, b) that connect all different fingerprints within ``most`` bits of each other.

    ``prints`` has a column ``fingerprint`` without repeats. Links between
    fingerprints that others already connect may be left out.
    """
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns, segment = most + 1, 64 // (most + 1)
    equal = 2**64 - 2 ** (64 - segment)
    code = F.col("fingerprint")
    listed = prints.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("turn"), turned(code, t * segment).alias("code")) for t in range(turns)])).alias("one"))
    ranked = listed.select("one.*", gray_rank(F.col("one.code")).alias("rank"))
    place = F.spark_partition_id() * turns + F.col("turn")
    placed = stored(ranked.repartitionByRange(parts, "turn", "rank").select(place.alias("range"), "rank", "code"))
    # One row per range: about as many as there are shuffle partitions, whatever the input.
    tops = placed.groupBy("range").agg(F.bit_and("code"), F.bit_or("code")).orderBy("range").collect()
    ranges, ones, any_one = np.array([tuple(row) for row in tops], np.int64).reshape(-1, 3).T.copy()
    shared = (ones.view(np.uint64), ~(ones ^ any_one).view(np.uint64))

    def route(frames):
        index = GrayIndex(*shared)
        for frame in frames:
            codes, own = frame["code"].to_numpy(np.int64), frame["range"].to_numpy(np.int64)
            yield pd.DataFrame({"range": own, "asks": 0, "rank": frame["rank"], "code": codes})
            for who, top in index.search(codes.view(np.uint64), most, equal):
                home, other = own[who], ranges[top]
                # Of two ranges one hosts the search; which one alternates, to share the load.
                hosts = (other < home) == ((home // turns + other // turns) % 2 == 0)
                goes = (home != other) & (home % turns == other % turns) & hosts
                yield pd.DataFrame({"range": other[goes], "asks": 1, "rank": 0, "code": codes[who[goes]]})

    def search(frames):
        place, members, index = None, [], None
        for frame in frames:
            for (here, asks), rows in frame.groupby(["range", "asks"]):
                asked = np.ascontiguousarray(rows["code"].to_numpy(np.int64)).view(np.uint64)
                if here != place:
                    place, members = here, []
                if not asks:
                    members.append(asked)
                    known = np.concatenate(members)
                    index = GrayIndex(known)
                back = np.uint64(here % turns * segment)
                for who, entry in index.search(asked, most, equal):
                    a, b = asked[who], known[entry]
                    ends = spanning_links(a[a != b], b[a != b])
                    a, b = ((x >> back | x << (np.uint64(64) - back) if back else x).view(np.int64) for x in ends)
                    yield pd.DataFrame({"a": a, "b": b})

    routed = placed.mapInPandas(route, "range long, asks int, rank long, code long")
    return (routed.repartition(parts, "range").sortWithinPartitions("range", "asks", "rank")
            .mapInPandas(search, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most: int = MAX_DIFFERENCES) -> DataFrame:
    """One row per input row: (doc_id, text_key, fingerprint, component_id).

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between fingerprints that differ in at most ``most`` bits. Null and empty
    texts have fingerprint zero and link like any other. Null ids take part,
    but name a component only if it has no other id. An empty table gives no rows.
    """
    rows = stored(with_fingerprints(docs, shingle_words))
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    roots = components(fingerprint_links(prints, most)).withColumnRenamed("node", "fingerprint")
    linked = prints.join(roots, "fingerprint")
    least = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = linked.join(least, "root").select("fingerprint", "component_id").unionByName(
        prints.join(roots, "fingerprint", "left_anti").select("fingerprint", F.col("least_id").alias("component_id")))
    return rows.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                            most: int = MAX_DIFFERENCES) -> DataFrame:
    """The rows of ``docs``, one of each component: the one with the smallest ``doc_id``.

    Rows that repeat that id and text stay together. Where a component has no id, its null rows stay.
    """
    found = near_duplicates(docs, shingle_words, most)
    return rows_where(docs, found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))), "left_semi")
