from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedkeeper.llm import mixture


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, repeats=2):
    """Give out shares by weight, fix what is over its limit, and start anew with the rest."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, open_ = {}, share * sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > repeats * sizes[s]}
        if not over:
            return targets | {s: level * weight[s] for s in open_}
        for s in over:
            targets[s] = repeats * sizes[s]
            left -= targets[s]
        open_ -= over
    return targets


@pytest.fixture()
def corpus(documents, prose):
    sources = [("a", 400), ("B", 30), ("é", 60), (None, 90), ("z", 5)]
    rows = [(1000 * k + i, prose(i, 1 + i * 7 % 40), None, s) for k, (s, n) in enumerate(sources) for i in range(n)]
    return documents([*rows, (9001, None, None, "a"), (9002, "", None, "only empty")]).withColumn("order", F.lit("x"))


def test_sources_meet_their_targets(corpus):
    rows = mixture.mix(corpus).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken in (0, r.size, 2 * r.size)
        assert all(0 <= p <= 1 for p in r.positions)
    targets = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 40
    assert sorted(map(str, rows)) == sorted(map(str, mixture.mix(corpus.repartition(5)).collect()))


def test_moment_inverts_the_schedule(spark):
    rows = spark.range(101).select((F.col("id") / 100).alias("share"))
    for weights in [(1.5, 1.0, 0.5), (0.0, 2.0), (1.0, 0.0, 0.0, 1.0), (2.0, 2.0)]:
        schedule = F.array(*[F.lit(w) for w in weights])
        for r in rows.select("share", mixture.moment(F.col("share"), schedule).alias("at")).collect():
            steps, done = 4000, 0.0  # numeric integral of the weights up to the moment found
            at = r["at"] * (len(weights) - 1)
            for k in range(steps):
                x = (k + 0.5) / steps * at
                low = min(int(x), len(weights) - 2)
                done += (weights[low] + (weights[low + 1] - weights[low]) * (x - low)) * at / steps
            total = sum((a + b) / 2 for a, b in zip(weights, weights[1:]))
            assert done / total == pytest.approx(r.share, abs=2e-3)


def test_schedule_shapes_the_order(documents, prose):
    docs = documents([(1000 * k + i, prose(i, 20), None, s) for k, s in enumerate("ab") for i in range(300)])
    ordered = [r.source for r in mixture.mixed_documents(docs, weights=(1, 1), schedules=((1.9, 0.1), (0.1, 1.9))).collect()]
    assert len(ordered) == 900
    assert ordered[:300].count("a") > 200 and ordered[-300:].count("b") > 200


def test_words_flow_evenly(documents, prose):
    """Sources of weight 5, 2 and 1 change places over time, but the words of all are spread evenly."""
    docs = documents([(1000 * k + i, prose(i, 20), None, s) for k, s in enumerate("abc") for i in range(400)])
    rows = mixture.mix(docs, share=1).collect()
    uses = [(p, r.source) for r in rows for p in r.positions]
    for at in (0.1, 0.25, 0.5, 0.75, 0.9):
        assert sum(p <= at for p, _ in uses) / len(uses) == pytest.approx(at, abs=0.01)
    early, late = ([s for p, s in uses if (p < 0.5) == first] for first in (True, False))
    assert early.count("a") / len(early) > late.count("a") / len(late)


def test_whole_rows_and_odd_rows(corpus, documents):
    mixed = mixture.mixed_documents(corpus)
    assert mixed.columns == corpus.columns
    taken = {r.doc_id: len(r.positions) for r in mixture.mix(corpus).collect()}
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({d: n for d, n in taken.items() if n})
    assert mixture.mix(documents([])).collect() == []
    assert mixture.mix(documents([(None, "a b"), (None, "a b"), (None, None)])).count() == 3


def test_word_count(documents):
    texts = [None, "", " \n", "a", " a\t\tb\x0b\x0cc\r\n", "a b \x1c c", "x" * 100000 + " y"]
    rows = documents(list(enumerate(texts))).select("doc_id", mixture.word_count(F.col("text")).alias("n")).collect()
    assert [r.n for r in sorted(rows)] == [len((t or "").encode().split()) for t in texts]
