import numpy as np
from pyspark.sql import functions as F

from feedkeeper.llm import toxicity

# Made-up insults: none is a real word.
INSULTS = ["zorgwit", "blarfnik", "quimpel"]


def text(prose, i):
    words = prose(i, 30 + i % 40)
    return f"{words} {' '.join(INSULTS[:1 + i // 5 % 3])}" if i % 5 == 0 else words


def test_grades_held_out_texts(documents, prose):
    docs = documents([(i, text(prose, i)) for i in range(500)]).withColumns({"toxic": F.lit("x"), "n": F.lit(1)})
    labels = docs.where("doc_id < 350").selectExpr("doc_id", "cast(doc_id % 5 = 0 as int) as toxic")
    found = {r.doc_id: r for r in toxicity.severity(docs, toxicity.train(docs, labels)).collect()}
    assert all(found[i].toxic == (i % 5 == 0) for i in range(350, 500))
    grades = [np.mean([found[i].severity for i in range(350, 500) if i % 5 == 0 and i // 5 % 3 == k]) for k in range(3)]
    assert grades == sorted(grades) and grades[2] > grades[0] + 0.5


def test_fit_recovers_ordered_thresholds():
    draw = np.random.default_rng(2)
    x = draw.integers(0, 2, (6000, 3)).astype(float)
    cuts = np.array([1.0, 2.0, 3.5])
    grades = (x @ [2.0, 1.0, -1.0] + draw.logistic(size=6000) > cuts[:, None]).sum(0)
    weights, thresholds = toxicity.fit(x, grades)
    assert np.allclose(weights, [2, 1, -1], atol=0.25) and np.allclose(thresholds, cuts, atol=0.25)


def test_odd_rows(spark, documents, prose):
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    docs = documents([(1, prose(1, 20)), (2, None), (None, ""), (3, "word " * 50000)])
    assert toxicity.train(docs, labels) is None
    assert {r.severity for r in toxicity.severity(docs, None).collect()} == {0.0}
    assert toxicity.severity(documents([]), None).collect() == []
