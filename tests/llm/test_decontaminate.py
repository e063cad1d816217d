import numpy as np
from pyspark.sql import functions as F

from feedkeeper.llm import decontaminate


def changed(text, *places):
    words = text.split()
    for place in places:
        words[place] = "other"
    return " ".join(words)


def test_finds_passages_with_replaced_words(spark, documents, prose):
    item, short = prose(1, 45), prose(2, 12)
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "of the"), (5, prose(3, 400))],
                                      "item_id long, text string")
    host = prose(4, 120)
    rows = [(1, f"{host} {item.upper()}, {host}"), (2, f"{host}\n{changed(item, 8, 20, 31)}\n{host}"), (3, host),
            (4, f"{host} {short}."), (5, " ".join(item.split()[:10])), (6, None), (7, ""), (8, f"{host} of the {host}"),
            (None, item), (9, " ".join(item.split()[20:40]) + " " + host), (9, " ".join(item.split()[20:40]) + " " + host)]
    docs = documents(rows).withColumns({"seed": F.lit("x"), "item_id": F.lit(7), "place": F.lit(0)})
    found = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_overlaps(docs, benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1), (4, 2), (None, 1), (9, 1)}
    whole = found[1, 1]
    assert (whole.first_word, whole.last_word, whole.item_word, whole.equal_words) == (120, 164, 0, 45)
    assert found[2, 1].equal_words >= 38
    kept = decontaminate.without_benchmark_passages(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 5, 6, 7, 8]


def test_each_part_of_a_rewritten_item_counts(spark, documents, prose):
    item, host = prose(1, 105), prose(4, 50)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents([(1, f"{host} {changed(item, *range(40, 65))} {host}"), (2, changed(item, *range(12, 105)))])
    (found,) = decontaminate.benchmark_overlaps(docs, benchmark).collect()
    assert (found.doc_id, found.first_word, found.last_word, found.item_word, found.equal_words) == (1, 50, 89, 0, 40)


def test_equal_words_count_wherever_they_stand(spark, documents, prose):
    items = [prose(i, 20) for i in range(100)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents([(i, changed(item, i % 19, (i * 7 + 3) % 20)) for i, item in enumerate(items)])
    found = {r.doc_id: r for r in decontaminate.benchmark_overlaps(docs, benchmark).collect()}
    assert set(found) == set(range(100))
    assert all(r.item_id == d and r.equal_words == 20 - len({d % 19, (d * 7 + 3) % 20}) for d, r in found.items())


def test_best_stretch_follows_the_definition():
    draw = np.random.default_rng(5)
    for share in (0.3, 0.7, 0.8, 0.95) * 20:
        equal = draw.random(40) < share
        most = max((int(equal[a:b].sum()) for a in range(40) for b in range(a + 1, 41)
                    if 5 * equal[a:b].sum() >= 4 * (b - a)), default=0)
        first, last, words = decontaminate.best_stretch(equal)
        assert words == most == equal[first:last + 1].sum() or most == 0 == words
        assert 5 * words >= 4 * (last - first + 1) or not words


def test_case_does_not_matter(spark, documents, prose):
    item = " ".join(word + "éà" for word in prose(1, 30).split())
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert decontaminate.benchmark_overlaps(documents([(1, item.upper())]), benchmark).first().equal_words == 30


def test_repeated_words_do_not_multiply(spark, documents):
    benchmark = spark.createDataFrame([(1, "the " * 500)], "item_id long, text string")
    assert decontaminate.benchmark_overlaps(documents([(1, "the " * 20000)]), benchmark).count() == 0


def test_empty_tables(spark, documents, prose):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.benchmark_overlaps(documents([]), empty).collect() == []
    assert decontaminate.without_benchmark_passages(documents([(1, prose(1, 50))]), empty).count() == 1
