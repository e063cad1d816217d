"""Mixing sources to target weights over the course of training.

Every source gets a budget of words in proportion to its weight. A schedule says
how strongly the source is drawn on at each moment of training; its integral is
the source's cumulative demand. A document's place in its source's (hashed)
order, measured in words, is run through the inverse of that demand and gives
the moment at which it is trained on. Schedules of sources of different weight
don't add up to an even flow of words. So time is measured in the words of all
sources together: half of them come before moment 0.5, and at each moment the
sources keep the proportions that their schedules ask for.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.shared import running_total, text_key
from feedkeeper.session import stored

WEIGHTS = (5, 2, 1)
# Weight at the start, middle and end of training, relative to the source's mean, for each entry of WEIGHTS:
# the heavy sources lead, the light ones come to the fore at the end.
SCHEDULES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
SHARE = Fraction(3, 2)
MOST_REPEATS = 2


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    spaced = F.trim(F.regexp_replace(text, "[ \\t-\\r]+", " "))
    return F.when(F.coalesce(F.length(spaced), F.lit(0)) == 0, 0).otherwise(
        F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) + 1).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: Fraction = SHARE, repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, turn, target) from (source, size).

    Sources take the weights in turn, in order of code points, null last. They
    share ``share`` times all words by weight, but none gets over ``repeats``
    times its own; what is over goes to the others, by weight again.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumns({"all": F.lit(0), "one": F.lit(1), "null_last": F.col("source").isNull()})
    ranked = running_total(totals, "all", ["null_last", "source"], "one", "rank")
    turn = (F.col("rank") % len(weights)).cast("int")
    weight = F.array(*[F.lit(w) for w in weights])[turn]
    ranked = stored(ranked.select("source", "source_size", turn.alias("turn"), weight.alias("weight")))
    # The words for each unit of weight: sources that this would overfill get their limit, the rest share anew.
    wanted = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, None
    while True:
        limit = F.col("source_size") * repeats
        over = F.lit(False) if full is None else limit <= F.col("weight") * F.lit(level)
        filled, count, free = ranked.agg(F.sum(F.when(over, limit)), F.count(F.when(over, 1)),
                                         F.sum(F.when(~over, F.col("weight")))).first()
        if count == full or not free:
            break
        level, full = float((wanted - (filled or 0)) / free), count
    target = F.least(limit.cast("double"), F.col("weight") * F.lit(level)) if free else limit.cast("double")
    return ranked.select("source", "source_size", "turn", target.alias("target"))


def moment(share: Column, schedule: Column) -> Column:
    """When (0 to 1) a source has met ``share`` of its demand; ``schedule`` has its weights at even steps.

    Between steps the weight is linear, so demand is a quadratic that can be inverted.
    """
    pieces = F.size(schedule) - 1
    area = F.transform(F.sequence(F.lit(0), pieces - 1), lambda k: (F.get(schedule, k) + F.get(schedule, k + 1)) / 2)
    total = F.aggregate(area, F.lit(0.0), lambda a, b: a + b)
    # Walk the pieces: what is left of the wanted area, and the piece it ends in.
    start = F.struct((share * total).alias("left"), F.lit(0).alias("piece"), F.lit(False).alias("done"))

    def step(state, size):
        stop = state["done"] | (state["left"] <= size) | (state["piece"] == pieces - 1)
        return F.struct(F.when(stop, state["left"]).otherwise(state["left"] - size).alias("left"),
                        F.when(stop, state["piece"]).otherwise(state["piece"] + 1).alias("piece"), stop.alias("done"))

    def solve(state):
        low, high = F.get(schedule, state["piece"]), F.get(schedule, state["piece"] + 1)
        root = F.sqrt(F.greatest(low * low + 2 * (high - low) * state["left"], F.lit(0.0)))
        inside = F.when(low + root > 0, 2 * state["left"] / (low + root)).otherwise(0.0)
        return (state["piece"] + F.least(inside, F.lit(1.0))) / pieces

    return F.aggregate(area, start, step, solve)


def demand(at: Column, schedule) -> Column:
    """The share of its demand that a source has met at moment ``at``: the inverse of :func:`moment`."""
    met = F.lit(0.0)
    for piece, (low, high) in enumerate(zip(schedule, schedule[1:])):
        inside = F.greatest(F.least(at * (len(schedule) - 1) - piece, F.lit(1.0)), F.lit(0.0))
        met = met + inside * low + inside * inside * ((high - low) / 2)
    return met / sum((low + high) / 2 for low, high in zip(schedule, schedule[1:]))


def mix(docs: DataFrame, weights=WEIGHTS, schedules=SCHEDULES, share: Fraction = SHARE,
        repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per input row: what the mix takes of it, and when.

    Returns doc_id, text_key, size (words), source, source_size, target (words
    the source is to give), taken (words taken, repeats counted) and positions
    (the moments of training, 0 to 1, of each time the document is used).

    A source's documents stand in the order of a hash of their id, so reruns
    agree. They are used over and over until the target is met; the last one
    used is the one whose middle word is within the target. A document without
    words takes no share but keeps its place. Rows without a source form one.
    """
    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "source",
                       word_count(F.col("text")).alias("size"))
    rows = stored(rows.withColumn("order", F.xxhash64("doc_id", "text_key")))
    placed = running_total(rows, "source", ["order", "doc_id"], "size", "before")
    targets = source_targets(rows, weights, share, repeats)
    named = targets.select(F.col("source").alias("of"), "source_size", "turn", "target")
    joined = placed.join(named, F.col("source").eqNullSafe(F.col("of")))
    turns = F.sequence(F.lit(0), F.lit(repeats - 1))
    middle = F.transform(turns, lambda k: F.col("before") + F.col("size") / 2 + k * F.col("source_size"))
    used = F.filter(middle, lambda at: at <= F.col("target"))
    schedule = F.array(*[F.array(*[F.lit(float(w)) for w in s]) for s in schedules])[F.col("turn")]
    # At most one row per schedule: the words that its sources give.
    words = {r.turn: r.words for r in targets.groupBy("turn").agg(F.sum("target").alias("words")).collect() if r.words}

    def among_all(at: Column) -> Column:
        met = [demand(at, schedules[turn]) * (n / sum(words.values())) for turn, n in sorted(words.items())]
        return F.least(reduce(add, met, F.lit(0.0)), F.lit(1.0))

    positions = F.transform(used, lambda at: F.when(
        F.col("target") > 0, among_all(moment(at / F.col("target"), schedule))).otherwise(0.0))
    return joined.select("doc_id", "text_key", "size", "source", "source_size", "target",
                         (F.col("size") * F.size(used)).alias("taken"), positions.alias("positions"))


def mixed_documents(docs: DataFrame, moment_column: str | None = None, **settings) -> DataFrame:
    """Whole rows of ``docs`` in training order, each as often as the mix uses it.

    With ``moment_column``, a column of that name has the moment of training (0 to 1) of each use.
    """
    used = (mix(docs, **settings).where("size(positions) > 0")
            .groupBy("doc_id", "text_key").agg(F.first("positions").alias("positions"))
            .select(F.col("doc_id").alias("used_id"), F.col("text_key").alias("used_key"), "positions"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key().alias("key"))
    same = F.col("id").eqNullSafe(F.col("used_id")) & F.col("key").eqNullSafe(F.col("used_key"))
    return (rows.join(used, same).select("row", "id", F.explode("positions").alias("position"))
            .repartitionByRange("position", "id").sortWithinPartitions("position", "id")
            .select("row.*", *([F.col("position").alias(moment_column)] if moment_column else [])))
