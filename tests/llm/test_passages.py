import random

import numpy as np
from pyspark.sql import functions as F

from feedkeeper.llm import passages


def test_finds_passages_wherever_they_stand(documents, prose):
    shared = [prose(900 + k, 55) for k in range(20)]
    rows = [(i, f"{prose(i, 10 + i % 37)} {shared[i % 20]}\n{prose(-i, 30)}") for i in range(60)]
    clean = [(1000 + i, prose(1000 + i, 150) + " Licensed under the Apache License, Version 2.0.") for i in range(40)]
    docs = documents([*rows, *clean, (2000, None), (2001, ""), (None, shared[0]), (2002, "same " * 5000)])
    found = passages.repeated_passages(docs.withColumns({"paragraph": F.lit("x"), "n": F.lit(1)})).collect()
    assert {r.doc_id for r in found} == set(range(60))
    assert {(r.doc_id, r.component_id) for r in found} >= {(i, i % 20) for i in range(60)}
    assert all(r.component_id % 20 == r.doc_id % 20 and r.removed == (r.doc_id != r.component_id) for r in found)


def test_similar_paragraphs_are_linked(documents, prose):
    """Made-up paragraphs with a changed last word are alike; with a changed middle word they aren't."""
    rows = []
    for i in range(60):
        words = prose(i, passages.PARAGRAPH).split()
        rows += [(10 * i, " ".join(words)), (10 * i + 1, " ".join([*words[:-1], "end"])),
                 (10 * i + 2, " ".join([*words[:10], "other", *words[11:]]))]
    found = {r.doc_id: r.component_id for r in passages.repeated_passages(documents(rows)).collect()}
    linked = [found.get(10 * i + 1) == 10 * i for i in range(60)]
    assert np.mean(linked) > 0.95 and not any(d % 10 == 2 for d in found)


def test_starts_follow_the_definition():
    draw = np.random.default_rng(3)
    bounds = np.cumsum([0, 500, 0, 19, 20, 45, 49, 50, 300])
    values = draw.integers(0, 2**63, bounds[-1], np.uint64)
    expected = set()
    for start, stop in zip(bounds[:-1], bounds[1:]):
        expected.update(range(start, stop - passages.COMMON + 1))
    assert passages.paragraph_starts(values, bounds).tolist() == sorted(expected)


def plain_passages(rows):
    """What ``repeated_passages`` returns, from all runs of words by place."""
    texts = [(doc_id, text.lower().split()) for doc_id, text in rows]
    runs = [{p: tuple(words[p:p + passages.COMMON]) for p in range(len(words) - passages.COMMON + 1)} for _, words in texts]
    owners = {}
    for (doc_id, _), places in zip(texts, runs):
        for run in places.values():
            owners.setdefault(run, set()).add(doc_id)
    found = []
    for (doc_id, _), places in zip(texts, runs):
        first = {p: min(owners[run]) for p, run in places.items() if len(owners[run]) > 1}
        for p in first:
            if first.get(p - 1) != first[p]:
                stop = p
                while first.get(stop) == first[p]:
                    stop += 1
                found.append((doc_id, p, stop - p + passages.COMMON - 1, first[p], doc_id != first[p]))
    return sorted(found)


def test_short_passages_are_found_at_every_place(documents, prose):
    """Made-up texts share 17 to 48 words, some of them twice in one text, some only in part."""
    draw = random.Random(5)
    rows = []
    for k in range(32):
        shared = prose(5000 + k, 17 + k).split()
        for copy in range(3):
            part = shared[copy * draw.randrange(k + 1) // 2:]
            again = [*prose(f"between {k}", 3).split(), *shared] if copy == 1 else []
            before, after = (prose(f"{side} {k} {copy}", draw.randrange(40)).split() for side in ("before", "after"))
            rows.append((3 * k + copy, " ".join([*before, *part, *again, *after])))
    rows += [(200, "again and " * 40), (201, "And again " * 30), (3, rows[3][1]), (rows[7][0], rows[90][1])]
    found = sorted(tuple(r) for r in passages.repeated_passages(documents(rows)).collect())
    assert found == plain_passages(rows)
    assert {d for d, *_ in found} >= {3 * k + 1 for k in range(2, 32)}


def test_no_documents(documents):
    assert passages.repeated_passages(documents([])).collect() == []
