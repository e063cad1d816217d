import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedkeeper.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, row string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (64, 64, 64), (65, 67, 129), (200, 64, 130), (130, 300, 1)])
def test_product_is_exact(shape):
    draw = np.random.default_rng(1)
    a, b = draw.integers(-2**28, 2**28, shape[:2]), draw.integers(-2**28, 2**28, shape[1:])
    assert (hard_negatives.multiply(a, b) == np.array(a.astype(object) @ b.astype(object), np.int64)).all()


def plain(rows, anchors):
    """Every anchor compared with every row, straight from the definition."""
    whole = [(i, [math.floor(256 * np.float32(x).item()) for x in vector], label) for i, vector, label in rows
             if vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector)]
    out = []
    for k, (anchor, vector, label) in enumerate(whole):
        if anchor % anchors:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, other)), i, same) for j, (i, other, same) in enumerate(whole) if j != k)
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            near = [(s, i) for s, i, same in scored if same != label and 30 * -score <= 100 * -s <= 90 * -score][:10]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(4096, 1 << 16, 512), (7, 60, 16)])
def test_equals_comparing_all_pairs(spark, monkeypatch, blocks):
    """Made-up vectors: few different values for many ties, repeated rows, unequal lengths, nulls and infinities."""
    for name, value in zip(("ANCHOR_BLOCK", "CANDIDATE_BLOCK", "TILE"), blocks):
        monkeypatch.setattr(hard_negatives, name, value)
    draw = random.Random(2)
    rows = [(i, [draw.choice([-0.5, -0.1, 0.0, 0.3, 0.5, 0.7]) for _ in range(6)], draw.randrange(3)) for i in range(300)]
    rows += [rows[10], rows[11], rows[11]] + [(1000 + i, rows[20][1], 2) for i in range(30)]
    rows += [(2000, None, 1), (2010, [0.1] * 6, None), (2020, [0.1, None], 1), (2030, [math.inf] * 6, 1), (2040, [math.nan], 1), (2050, [], 1)]
    frame = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == plain(rows, 10)


def test_no_rows_without_anchors_or_input(spark):
    frame = spark.createDataFrame([(1, [0.5], 1, "", ""), (2, [0.5], 1, "", "")], SCHEMA)
    assert hard_negatives.hard_negatives(frame, F.col("vec_id") == 5).count() == 0
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") == 5).count() == 0
