"""Quality rules for whole hosts.

Documents are tested one by one; failures are counted by host. A small host's
failure rate says little, so rates are shrunk towards what is usual: a beta
distribution fitted to the rates of all hosts. Where a host's shrunk rate is over
the limit, all its documents are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.session import stored

RUN = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_SYMBOLS = 0.1
MEAN_WORD = (2, 15)
HOST_LIMIT = 0.5
# Documents that the prior may count for: bounds for hosts that are all alike, or all different.
PRIOR_SIZE = (1.0, 1000.0)


def let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in runs of RUN words found more than once in the text."""
    def covered(places: Column) -> Column:
        start = F.struct(F.lit(-RUN).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(places, start, lambda s, at: F.struct(
            at.alias("last"), (s["words"] + F.least(F.lit(RUN), at - s["last"])).alias("words")), lambda s: s["words"])

    def twice(ordered: Column) -> Column:
        def place(run: Column, k: Column) -> Column:
            same = (F.get(ordered, k - 1)["run"] == run["run"]) | (F.get(ordered, k + 1)["run"] == run["run"])
            return F.when(same, run["at"])
        return covered(F.array_sort(F.array_compact(F.transform(ordered, place))))

    def counted(runs: Column) -> Column:
        placed = F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(let(F.array_sort(placed), twice))

    def runs(all_words: Column) -> Column:
        starts = F.slice(all_words, 1, F.greatest(F.size(all_words) - RUN + 1, F.lit(0)))
        return F.transform(starts, lambda word, at: F.xxhash64(word, *[F.get(all_words, at + k) for k in range(1, RUN)]))

    return let(words, lambda all_words: let(runs(all_words), counted))


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, host and the measures that the rules use; zero for a null text."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").alias("host"), text.alias("text"),
                       F.array_remove(F.split(text, "[ \\t-\\r]+"), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return rows.select(
        "doc_id", "host", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda all_lines: F.size(all_lines) - F.size(F.array_distinct(all_lines))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def rules() -> dict[str, Column]:
    """Each rule's failure, from the measures."""
    words = F.col("n_words")
    return {
        "basic": (words < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > words * MOST_REPEATED_PERCENT),
        "symbols": F.col("n_symbols") > MOST_SYMBOLS * words,
        "word_length": ~F.col("word_chars").between(MEAN_WORD[0] * words, MEAN_WORD[1] * words),
    }


def host_rates(measures: DataFrame) -> DataFrame:
    """(host, documents, and for each rule its shrunk failure rate); rows without a host are left out."""
    failed = rules()
    hosts = stored(measures.where("host is not null").groupBy("host").agg(
        F.count("*").alias("documents"), *[F.sum(rule.cast("long")).alias(name) for name, rule in failed.items()]))
    moments = hosts.agg(F.avg(1 / F.col("documents")).alias("noise"), *[
        f(F.col(name) / F.col("documents")).alias(f"{name}_{kind}")
        for name in failed for kind, f in (("mean", F.avg), ("spread", F.var_pop))]).first()
    rates = []
    for name in failed:
        mean, spread = moments[f"{name}_mean"] or 0.0, moments[f"{name}_spread"] or 0.0
        # How far hosts differ beyond what chance explains tells how much the prior counts for.
        chance = mean * (1 - mean)
        # The spread of the rates is real * (1 - noise) + chance * noise.
        noise = moments["noise"] or 0.0
        real = (spread - chance * noise) / (1 - noise) if noise < 1 else chance  # single documents don't show hosts to be alike
        size = min(max(chance / real - 1, PRIOR_SIZE[0]), PRIOR_SIZE[1]) if real > 0 else PRIOR_SIZE[1]
        rates.append(((F.col(name) + mean * size) / (F.col("documents") + size)).alias(f"{name}_rate"))
    return hosts.select("host", "documents", *rates)


def judge(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, host, the measures, base_failed, host_failed and kept.

    A document is kept if it passes the rules itself and its host passes them
    all. Documents without a host are judged on their own. Null and empty texts
    have no words, so they fail.
    """
    measures = stored(text_measures(docs))
    rates = host_rates(measures)
    failed = reduce(lambda a, b: a | b, [F.col(f"{name}_rate") > HOST_LIMIT for name in rules()])
    verdicts = rates.select("host", failed.alias("host_failed"), *[f"{name}_rate" for name in rules()])
    own = rules()
    return measures.join(verdicts, "host", "left").select(
        "doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        own["basic"].alias("base_failed"), F.coalesce("host_failed", F.lit(False)).alias("host_failed"),
        (~reduce(lambda a, b: a | b, own.values()) & ~F.coalesce("host_failed", F.lit(False))).alias("kept"))
