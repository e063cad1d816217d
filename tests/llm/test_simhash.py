import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from feedkeeper.llm import simhash
from feedkeeper.operators.components import components


def plain_fingerprint(text):
    """One bit at a time, straight from the definition."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints, most):
    """Smallest index reachable over links of at most ``most`` bits, by brute force."""
    roots = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= most and roots[j] < roots[i]:
                    roots[i], changed = roots[j], True
    return roots


def test_fingerprint_follows_the_definition(prose):
    for text in [None, "", " \n\t", "One", "Two Words", "É É É", prose(1, 3), prose(2, 500), "same " * 70000]:
        assert simhash.fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_index_finds_all_pairs_within_the_limit():
    draw = np.random.default_rng(3)
    codes = draw.integers(0, 2**63, 700, np.uint64)
    near = codes[:300] ^ (np.uint64(1) << draw.integers(0, 64, 300, np.uint64)) ^ (np.uint64(1) << draw.integers(0, 64, 300, np.uint64))
    codes = np.unique(np.concatenate([codes, near]))
    index = simhash.GrayIndex(codes)
    found = {(int(a), int(b)) for who, entry in index.search(codes, 2) for a, b in zip(who, entry)}
    apart = np.bitwise_count(codes[:, None] ^ codes[None, :])
    assert found == set(zip(*map(lambda x: x.tolist(), np.nonzero(apart <= 2))))


def test_links_connect_what_brute_force_connects(spark):
    """A made-up crowd of codes around one centre, chains of single bits, and scattered codes."""
    draw = random.Random(4)
    centre = draw.getrandbits(64)
    codes = {0, 2**64 - 1, centre} | {centre ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(60)}
    codes |= {centre ^ (0xFFFF >> k << 20) for k in range(17)} | {draw.getrandbits(64) for _ in range(120)}
    codes = sorted(codes)
    signed = [c - 2**64 if c >= 2**63 else c for c in codes]
    links = simhash.fingerprint_links(spark.createDataFrame([(c,) for c in signed], "fingerprint long"), 2)
    roots = {r.node: r.root for r in components(links).collect()}
    expected = reachable(codes, 2)
    groups, wanted = {}, {}
    for i, code in enumerate(signed):
        groups.setdefault(roots.get(code, code), set()).add(i)
        wanted.setdefault(expected[i], set()).add(i)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_near_duplicates_of_documents(documents, prose):
    base = prose(7, 900)
    rows = [(10, base), (4, base.upper()), (12, base + " more"), (5, prose(8, 300)), (None, base), (6, None), (7, ""), (9, " \n")]
    docs = documents(rows).withColumns({"component_id": F.lit("x"), "fingerprint": F.lit(1), "row": F.lit(2), "id": F.lit(3)})
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(text) for _, text in rows]
    expected = reachable(prints, 2)
    for i, (doc_id, _) in enumerate(rows):
        assert found[doc_id] == min(d for (d, _), root in zip(rows, expected) if root == expected[i] and d is not None)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))


def test_no_documents(documents):
    assert simhash.near_duplicates(documents([])).collect() == []


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(1000, 1100)] + [(7, 7), (1100, 1099)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 161)}, **{k: 5 for k in [5, *range(1000, 1101)]}}
