import numpy as np
from pyspark.sql import functions as F

from feedkeeper.llm import quality


def corpus(documents, prose, count=600):
    """Made-up corpus: prose, with every sixth text shouted, repeated or full of symbols."""
    def text(i):
        good = prose(i, 20 + i % 80)
        junk = (good.upper() + "!!", good.split()[0] + f" {good.split()[0]}" * 50, good.replace(" ", "### "))
        return junk[i // 6 % 3] if i % 6 == 0 else good
    return documents([(i, text(i)) for i in range(count)])


def test_separates_good_from_junk_on_held_out_texts(spark, documents, prose):
    docs = corpus(documents, prose)
    labels = docs.where("doc_id % 6 <> 0 and doc_id % 2 = 1").selectExpr("doc_id", "1 as quality")
    held_out = F.col("doc_id") % 5 == 0
    model = quality.train(docs, labels, held_out)
    assert 0.6 < model.prior < 0.9
    rows = [r for r in quality.score(docs, model, held_out).collect() if r.held_out]
    right = np.mean([(r.score >= 0.3) == (r.doc_id % 6 != 0) for r in rows])
    assert len(rows) == 120 and right > 0.95


def test_odd_texts_get_a_score(spark, documents, prose):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    docs = documents([(1, prose(1, 50)), (2, None), (3, ""), (None, "\n"), (4, "word " * 60000)]).withColumn("features", F.lit(1))
    model = quality.train(docs, labels, F.lit(False))
    scores = [r.score for r in quality.score(docs, model, F.lit(False)).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert quality.train(docs, labels.where("false"), F.lit(False)) is None
    assert quality.score(docs, None, F.lit(False)).first().score == 0.5


def test_prior_from_mixed_scores():
    draw = np.random.default_rng(1)
    good, bad = draw.normal(2, 1, 20000), draw.normal(-2, 1, 3000)
    assert abs(quality.class_prior(good[:8000], np.concatenate([good[8000:], bad])) - 0.8) < 0.03
