import re
from collections import Counter

from pyspark.sql import functions as F

from feedkeeper.llm import host_rules


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if counts[run] > 1:
            covered.update(range(i, i + 5))
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_count(documents, prose):
    line = prose(1, 9)
    texts = [None, "", "\n \t\n", "a", f"{line}\n{line}\n\n {line}\r\nend", "a a a a a a a", "a b c d e f a b c d e g a b c d e",
             "x### |y| é*", prose(2, 3000) + " " + prose(2, 3000), "same " * 30000, prose(3, 60)]
    docs = documents(list(enumerate(texts))).withColumns({"words": F.lit("x"), "host": F.lit(1)})
    for r in host_rules.judge(docs).collect():
        expected = plain_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])


def test_host_verdicts_reach_clean_documents(documents, prose):
    """Made-up hosts: most are clean, a large one is almost all junk, a tiny one had a single bad page."""
    rows = [(f"good{h}", h * 100 + i, prose(h * 100 + i, 40)) for h in range(12) for i in range(40)]
    rows += [("junk", 9000 + i, "buy" if i % 20 else prose(i, 40)) for i in range(200)]
    rows += [("tiny", 9900, "buy"), ("tiny", 9901, prose(9901, 40)), (None, 9902, prose(9902, 40)), (None, 9903, None)]
    verdict = {r.doc_id: r for r in host_rules.judge(documents([(d, t, None, h) for h, d, t in rows])).collect()}
    assert all(verdict[d].kept for h, d, t in rows if h and h.startswith("good"))
    assert not any(verdict[d].kept for h, d, t in rows if h == "junk")
    assert verdict[9020].host_failed and not verdict[9020].base_failed
    assert [verdict[d].kept for d in (9900, 9901, 9902, 9903)] == [False, True, True, False]


def test_no_python_on_the_way(documents):
    plan = host_rules.text_measures(documents([(1, "a")]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert host_rules.judge(documents([])).collect() == []


def test_many_tiny_hosts_do_not_hide_a_bad_one(spark):
    """Made-up hosts: most have one document; of the large ones a third fail in 60 % of theirs, the others never."""
    hosts = [(f"one{h}", 1, int(h % 5 == 0)) for h in range(900)] + [(f"large{h}", 100, 60 * (h % 3 == 0)) for h in range(99)]
    rows = [(h, 5 if i < failed else 50) for h, n, failed in [*hosts, ("bad", 18, 14)] for i in range(n)]
    measures = spark.createDataFrame(rows, "host string, n_words long").select(
        "*", (F.col("n_words") * 5).alias("word_chars"), F.lit(0).alias("n_symbols"), F.lit(0).alias("n_repeat_words"))
    assert 0.7 < host_rules.host_rates(measures).where("host = 'bad'").first().basic_rate < 0.78
    single = host_rules.host_rates(measures.where("host like 'one%'")).agg(F.min("basic_rate"), F.max("basic_rate")).first()
    assert single[0] < 0.2 and single[1] > 0.5
