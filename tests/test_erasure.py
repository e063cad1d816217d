"""Erasing takes out the given customers' records and nothing else; shared copies tell nobody apart."""

import random
from collections import Counter

import pytest

from feedkeeper.operators import sharing
from feedkeeper.operators.erasure import marked, without_erased
from feedkeeper.schemas import CURATED_LINE, PUBLISH_LEDGER_LINE

# Made-up lines with (left after erasing customer 77, removed, kept); None where nothing is left.
LINES = [
    ('{"id":77,"x":{"id":1}}', None, 1, 0),
    ('{"id":"77"}{"id":78}', '{"id":78}', 1, 1),
    (' {"id":1} , {"id":"77","n":"}{"} , {"x":77} tail 77', ' {"id":1} , {"x":77} tail 77', 1, 2),
    ('{"id":177},', '{"id":177},', 0, 1),
    ('{"id":77},{"id":77},', None, 2, 0),
    ('{"id":77', '{"id":77', 0, 0),
    ("not json 770", "not json 770", 0, 0),
    ("", "", 0, 0),
    ('{"id":77}\r', None, 1, 0),
    ('{"id":null}{"id":77.0}{"id":077}', '{"id":null}{"id":77.0}{"id":077}', 0, 2),
]


def test_only_the_given_customer_s_records_go(spark):
    frame = spark.createDataFrame([("d", "notes.txt", i, line) for i, (line, *_) in enumerate(LINES)], CURATED_LINE)
    lines = marked(frame, "curated_lines", lambda one: one == "77")
    assert {r.position: (r.removed, r.kept) for r in lines.collect()} == {i: counts for i, (_, _, *counts) in enumerate(LINES) for counts in [tuple(counts)]}
    assert {r.line_no: r.line for r in without_erased(lines).collect()} == {i: left for i, (_, left, *_) in enumerate(LINES) if left is not None}
    assert {r.position for r in lines.where("unread is not null").collect()} == {2, 5}


def test_ledger_lines(spark):
    rows = ["[id]=77:SUCCESS:20240301000001", "[id]=a:77:SUCCESS:20240301000001\r", "[id]=7", "", "[id]=77:FAILURE:20240301000009"]
    frame = spark.createDataFrame([("h", "20240301_WAL.dat", i, row) for i, row in enumerate(rows)], PUBLISH_LEDGER_LINE)
    left = without_erased(marked(frame, "publish_ledger", lambda one: one == "77"))
    assert {r.line_no: r.line for r in left.collect()} == {i: rows[i] for i in (1, 2, 3)}


@pytest.mark.parametrize("count", [0, 9, 10, 11, 400])
def test_everybody_is_like_enough_others(spark, count):
    """Made-up customers, most of them in one town, some unlike all others."""
    draw = random.Random(count)
    rows = [(str(i), "secret", f"u{i}@example.com", draw.choice(["Male", "Female", None]), draw.choice(["Peru"] * 9 + ["Chile", "Cuba", None]),
             draw.choice(["2020-05-17", "2020-05-18", "2021-01-01", None]), draw.choice(["192.0.2.1", "192.0.9.9", "10.1.1.1", None])) for i in range(count)]
    frame = spark.createDataFrame(rows, "id string, first_name string, email string, gender string, Country string, Date string, ip_address string")
    shared = sharing.shareable(frame).collect()
    groups = Counter(tuple(r[:4]) for r in shared)
    assert len(shared) == (count if count >= 10 else 0)
    assert all(n >= 10 for n in groups.values()) and all(groups[tuple(r[:4])] == r.alike for r in shared)
    # Whoever is like enough others as they are is shared as they are.
    exact = Counter((r[3], r[4], r[5], r[6] and r[6].rsplit(".", 1)[0] + ".0/24") for r in rows)
    alike = {told: n for told, n in exact.items() if n >= 10}
    assert count < 400 or alike and all(groups[told] >= n for told, n in alike.items())
