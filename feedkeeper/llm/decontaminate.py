"""Finding benchmark passages in documents by spaced-seed hashing.

A mask marks which of a run of words count and which may differ. The marked
words at every place of a text are hashed once per mask, so an equal hash shows
a common passage even where single words were replaced. It gives a diagonal
(document position less benchmark position), on which the words of document and
item are then compared one by one. The best stretch there is the one with the most
equal words, nearly without gaps; it is reported if they are enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.shared import NOT_ALPHANUMERIC, WordHasher, mixed, rows_where, text_key
from feedkeeper.session import stored

# 1: the word counts; 0: it may differ.
MASKS = ("11101011011", "110111010111", "1111001101011")
# A passage has at least this many equal words, and they are this share of its length.
# An item with fewer words than MIN_WORDS must be found whole; one too short for a mask is not looked for.
MIN_WORDS = 16
MIN_SHARE = 0.8
# Slots of the table that tells which hashes the benchmark has: its size is fixed, however large the benchmark.
FILTER_SLOTS = 1 << 23
# Diagonals whose words are handed on at once.
DIAGONALS = 1024


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the marked words at every place where the mask fits."""
    places = max(0, len(words) - len(mask) + 1)
    total = np.full(places, len(mask), np.uint64)
    for k, mark in enumerate(mask):
        if mark == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + places]
    return mixed(total)


def several_words(words: np.ndarray, length: int) -> np.ndarray:
    """Whether the next ``length`` words are not all the same, for every place where they fit."""
    changes = np.concatenate([[0], np.cumsum(words[1:] != words[:-1])])
    return changes[length - 1:] > changes[:max(0, len(words) - length + 1)]


def seeds(texts: DataFrame, keys: list[str], slots: np.ndarray | None = None) -> DataFrame:
    """(keys, words, seed, mask, place) of the seeds of every ``text``; place counts words from 0.

    Runs of one repeated word have none. ``slots`` leaves out seeds that the benchmark surely lacks.
    """
    schema = pa.schema([*[(k, pa.int64()) for k in keys], ("words", pa.int64()), ("seed", pa.int64()),
                        ("mask", pa.int32()), ("place", pa.int64())])

    def hashed(batches):
        hasher = WordHasher(NOT_ALPHANUMERIC)
        for batch in batches:
            ids = [batch.column(k) for k in keys]
            for first, words, bounds in hasher.slices(batch.column("text")):
                size = np.diff(bounds)
                owner = np.repeat(np.arange(len(size)), size)
                out = []
                for number, mask in enumerate(MASKS):
                    found = seed_hashes(words, mask)
                    keep = owner[:len(found)] == owner[len(mask) - 1:] if len(found) else np.zeros(0, bool)
                    if len(found):
                        keep &= several_words(words, len(mask))
                    if slots is not None:
                        keep &= in_slots(found, slots)
                    place = np.flatnonzero(keep)
                    out.append((owner[place], found[place].view(np.int64), np.full(len(place), number, np.int32),
                                place - bounds[owner[place]]))
                who, seed, mask_no, at = (np.concatenate(x) for x in zip(*out))
                rows = pa.array(who + first)
                yield pa.RecordBatch.from_arrays(
                    [*[column.take(rows) for column in ids], pa.array(size[who]), pa.array(seed), pa.array(mask_no),
                     pa.array(at)], schema=schema)

    columns = ", ".join(f"{k} long" for k in keys)
    return (texts.select(*keys, F.lower("text").cast("binary").alias("text"))
            .mapInArrow(hashed, f"{columns}, words long, seed long, mask int, place long"))


def in_slots(found: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether both of a hash's slots are taken."""
    both = np.ones(len(found), bool)
    for shift in (0, 32):
        slot = (found >> np.uint64(shift)) & np.uint64(FILTER_SLOTS - 1)
        both &= (slots[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return both


def taken_slots(benchmark_seeds: DataFrame) -> np.ndarray:
    """A bit per slot, set if a benchmark seed has it. At most FILTER_SLOTS numbers reach Spark's driver."""
    slots = [F.shiftrightunsigned("seed", s).bitwiseAND(F.lit(FILTER_SLOTS - 1)).cast("int") for s in (0, 32)]
    taken = benchmark_seeds.select(F.explode(F.array(*slots)).alias("slot")).distinct().toArrow().column("slot")
    bits = np.zeros(FILTER_SLOTS, np.uint8)
    bits[taken.to_numpy()] = 1
    return np.packbits(bits, bitorder="little")


def item_words(benchmark: DataFrame) -> DataFrame:
    """(item_id, item: the hashes of its words) of every benchmark text."""
    def hashed(batches):
        hasher = WordHasher(NOT_ALPHANUMERIC)
        for batch in batches:
            for first, words, bounds in hasher.slices(batch.column("text")):
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(words.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("item_id").slice(first, len(lists)), lists], ["item_id", "item"])

    return (benchmark.select(F.col("item_id").cast("long"), F.lower("text").cast("binary").alias("text"))
            .mapInArrow(hashed, "item_id long, item array<long>"))


def facing_words(found: DataFrame) -> DataFrame:
    """(doc_id, text_key, item_id, shift, start, facing): the document's words that face the item's on each diagonal.

    ``found`` has doc_id, text_key, text and diagonals, a list of (item_id,
    shift, item_words). ``start`` is the place of the first such word in the document.
    """
    def cut(batches):
        hasher = WordHasher(NOT_ALPHANUMERIC)
        for batch in batches:
            for first, words, bounds in hasher.slices(batch.column("text")):
                some = batch.column("diagonals").slice(first, len(bounds) - 1)
                item, shift, size = some.flatten().flatten()
                owner = np.repeat(np.arange(len(some)), some.value_lengths().to_numpy())
                begin = np.maximum(shift.to_numpy(), 0)
                end = np.minimum(shift.to_numpy() + size.to_numpy(), np.diff(bounds)[owner])
                for k in range(0, len(owner), DIAGONALS):
                    part = slice(k, k + DIAGONALS)
                    length = end[part] - begin[part]
                    ends = np.concatenate([[0], np.cumsum(length)])
                    at = np.arange(ends[-1]) + np.repeat(bounds[owner[part]] + begin[part] - ends[:-1], length)
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words[at].view(np.int64)))
                    rows = pa.array(owner[part] + first)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(rows), batch.column("text_key").take(rows), item[part], shift[part],
                         pa.array(begin[part]), lists], ["doc_id", "text_key", "item_id", "shift", "start", "facing"])

    return found.select("doc_id", "text_key", "text", "diagonals").mapInArrow(
        cut, "doc_id long, text_key long, item_id long, shift long, start long, facing array<long>")


def best_stretch(equal: np.ndarray) -> tuple[int, int, int]:
    """(first, last, equal words) of the stretch with the most equal words that are MIN_SHARE of its length."""
    count = np.concatenate([[0], np.cumsum(equal)])
    # What a stretch has over the share is the difference of two of these, so it may start wherever one is no larger.
    over = np.round(count - MIN_SHARE * np.arange(len(count)), 6)
    start = np.searchsorted(-np.minimum.accumulate(over), -over)
    stop = int(np.argmax(count - count[start]))
    inside = np.flatnonzero(equal[start[stop]:stop]) + start[stop]
    return (int(inside[0]), int(inside[-1]), len(inside)) if len(inside) else (0, 0, 0)


def stretches(compared: DataFrame) -> DataFrame:
    """Each diagonal's best stretch: first_word, last_word and equal_words in place of start and equal."""
    names = ["doc_id", "text_key", "item_id", "shift", "enough"]

    def found(batches):
        for batch in batches:
            equal, start = batch.column("equal"), batch.column("start").to_numpy()
            best = np.array([best_stretch(e.values.to_numpy(zero_copy_only=False)) for e in equal], np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(k) for k in names], pa.array(start + best[:, 0]), pa.array(start + best[:, 1]),
                 pa.array(best[:, 2])], [*names, "first_word", "last_word", "equal_words"])

    return compared.select(*names, "start", "equal").mapInArrow(
        found, ", ".join(f"{k} long" for k in [*names, "first_word", "last_word", "equal_words"]))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    Returns doc_id, text_key, item_id, first_word and last_word (the passage in
    the document, words from 0), item_word (where it starts in the item) and
    equal_words. Words are runs of letters, digits and non-ASCII characters, in
    lower case. Null and empty texts have no passages, and neither has a text
    that only repeats one word. Equal rows of ``docs`` give one result.
    """
    # A seed that an item repeats counts at its first place only, so the join stays linear in the document's length.
    items = stored(seeds(benchmark.select(F.col("item_id").cast("long"), "text"), ["item_id"])
                   .groupBy("item_id", "seed", "mask")
                   .agg(F.max("words").alias("item_words"), F.min("place").alias("item_place")))
    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    hits = seeds(rows, ["doc_id", "text_key"], taken_slots(items)).join(items, ["seed", "mask"])
    diagonals = hits.groupBy("doc_id", "text_key", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.max("item_words").alias("item_words"))
    listed = diagonals.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).agg(
        F.collect_list(F.struct("item_id", "shift", "item_words")).alias("diagonals"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    texts = rows.select("doc_id", "text_key", F.lower("text").cast("binary").alias("text")).join(listed, same)
    known = item_words(benchmark).withColumnRenamed("item_id", "known_id")
    faced = facing_words(texts).join(known, F.col("item_id").eqNullSafe(F.col("known_id")))
    opposite = F.slice("item", (F.col("start") - F.col("shift") + 1).cast("int"), F.size("facing"))
    equal = F.zip_with("facing", opposite, lambda a, b: F.coalesce(a == b, F.lit(False)))
    enough = F.least(F.lit(MIN_WORDS), F.ceil(MIN_SHARE * F.size("item")))
    compared = faced.select("doc_id", "text_key", "item_id", "shift", "start", equal.alias("equal"), enough.alias("enough"))
    # Few diagonals have enough equal words at all; a stretch is looked for on these.
    hopeful = compared.where(F.size(F.filter("equal", lambda e: e)) >= F.col("enough"))
    passages = stretches(hopeful).where(F.col("equal_words") >= F.col("enough"))
    best = F.max_by(F.struct("first_word", "last_word", (F.col("first_word") - F.col("shift")).alias("item_word"),
                             "equal_words"), F.struct("equal_words", "shift"))
    return (passages.groupBy("doc_id", "text_key", "item_id").agg(best.alias("best"))
            .select("doc_id", "text_key", "item_id", "best.*"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark."""
    found = benchmark_overlaps(docs, benchmark).select("doc_id", "text_key").distinct()
    return rows_where(docs, found, "left_anti")
