import numpy as np
from pyspark.sql import functions as F

from feedkeeper.llm import language


def labelled(documents, prose, count=60, first=0):
    return documents([(i, prose(i, 5 + i % 90, lang), lang, "s") for i in range(first, first + count) for lang in ("aa", "bb")])


def test_learns_made_up_languages(documents, prose):
    network = language.train(labelled(documents, prose))
    tests = labelled(documents, prose, 40, 500)
    rows = language.identify(tests, network).join(tests.select("doc_id", "text", "lang"), "doc_id").where(
        F.col("text_key") == F.xxhash64("text")).collect()
    assert len(rows) == 80
    assert sum(r.lang_pred == r.lang for r in rows) >= 76
    assert all(0 <= r.score <= 1 for r in rows)


def test_whole_text_counts(documents, prose):
    network = language.train(labelled(documents, prose))
    text = prose(1, 60, "aa") + " " + prose(2, 900, "bb")
    assert language.identify(documents([(1, text)]), network).first().lang_pred == "bb"


def test_texts_without_letters_are_unknown(documents, prose):
    rows = documents([(1, None), (2, ""), (3, "12 - 34"), (None, prose(3, 30))])
    found = {r.doc_id: (r.lang_pred, r.score > 0) for r in language.identify(rows, language.train(labelled(documents, prose))).collect()}
    assert found == {1: ("und", False), 2: ("und", False), 3: ("und", False), None: ("aa", True)}
    assert language.train(documents([(1, "text")])) is None
    assert language.identify(rows, None).where("lang_pred <> 'und'").count() == 0


def test_stage_keeps_whole_rows(documents, prose):
    docs = labelled(documents, prose, 10).unionByName(documents([(900, "..."), (901, None)])).withColumn("id", F.lit("x"))
    kept = language.with_known_language(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(10)] * 2)


def test_windows_cover_every_byte():
    texts = [b"", b"a", b"b" * language.WINDOW, b"c" * (2 * language.WINDOW + 7)]
    windows, owner, sizes = language.windows_of(texts)
    assert np.bincount(owner, sizes, 4).tolist() == [len(t) for t in texts]
    assert b"".join(w.tobytes() for w in windows).replace(b"\0", b"") == b"".join(texts)
