import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from feedkeeper.llm import exact_copies

TEXTS = ["One text", "one TEXT", "other", "É", "é", "", None, " ", "long " * 30000]


def normal(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def digests(seed, count):
    return np.frombuffer(b"".join(hashlib.sha256(f"{seed} {i}".encode()).digest() for i in range(count)), np.uint8).reshape(-1, 32)


@pytest.mark.parametrize("count", [1, 2, 100, 20000])
def test_every_known_digest_has_a_slot_of_its_own_without_gaps(count):
    known = digests("known", count)
    function = exact_copies.PerfectHash.of(known)
    assert sorted(function.numbers(known).tolist()) == list(range(count))
    others = function.numbers(digests("others", 1000))
    assert others.min() >= -1 and others.max() < count


@pytest.mark.parametrize("known", [0.0, 0.4, 1.0])
@pytest.mark.parametrize("bucket", [7, 1 << 14])
def test_groups_equal_those_of_plain_comparison(spark, documents, monkeypatch, known, bucket):
    """Made-up rows: a third is one text, ids are null or repeated, and case differs."""
    monkeypatch.setattr(exact_copies, "BUCKET_DIGESTS", bucket)
    draw = random.Random(5)
    texts = TEXTS + [f"text {i}" for i in range(60)]
    rows = [(draw.choice([None, *range(300)]), "Copied" if i % 3 == 0 else draw.choice(texts)) for i in range(400)] + [(None, "no id")] * 2
    split = int(len(rows) * known)
    clash = "doc_id long, text string, digest string, place string"
    found = exact_copies.copies(documents(rows[:split], clash), documents(rows[split:], clash)).collect()

    groups = defaultdict(list)
    for number, text in rows:
        groups[hashlib.sha256(normal(text).encode()).digest()].append(number)
    greatest = {key: max((n for n in ids if n is not None), default=None) for key, ids in groups.items()}
    plain = sorted(((key, n is None, n or 0, greatest[key], len(ids)) for key, ids in groups.items() for n in ids), key=str)
    assert sorted(((bytes(r.digest), r.doc_id is None, r.doc_id or 0, r.keep_id, r.group_size) for r in found), key=str) == plain
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    # Of rows with the same id, a known one stays.
    before = {(hashlib.sha256(normal(t).encode()).digest(), n) for n, t in rows[:split]}
    assert all(r.arrived == ((bytes(r.digest), r.doc_id) not in before) for r in kept)
