"""Mined negatives against a plain search over all pairs."""

import numpy as np
from pyspark.sql import functions as F

from brisa.llm import hard_negatives
from brisa.llm.hard_negatives import Tree, mine_negatives

SCHEMA = "vec_id long, label int, embedding array<long>, score string, region string"


def plain(rows, anchors):
    rows = {i: (label, np.array(v)) for i, label, v in rows if None not in (i, label, v) and None not in v}
    out = set()
    for a in anchors:
        if a not in rows:
            continue
        label, v = rows[a]
        scored = sorted((-int(v @ w), i, other == label) for i, (other, w) in rows.items() if i != a)
        for s, p, _ in [x for x in scored if x[2]][:5]:
            fits = [(i, -t) for t, i, same in scored if not same and 50 * -s <= 100 * -t <= 95 * -s]
            out |= {(a, p, n + 1, i, -s, t) for n, (i, t) in enumerate(fits[:3])}
    return out


def test_equals_search_over_all_pairs(spark, monkeypatch):
    random = np.random.default_rng(3)
    centres = random.integers(-60, 60, (12, 6))
    x = centres[random.integers(0, 12, 1500)] + random.integers(-9, 9, (1500, 6))
    x[200:500] = x[200]  # a very common vector, with all labels
    rows = [(i, int(random.integers(0, 4)), v) for i, v in enumerate(x.tolist())]
    rows += [(5000, None, [1] * 6), (5050, 1, None), (5100, 1, [None] * 6), (5150, 9, [1] * 6), (None, 1, [1] * 6), (5200, 2, [0] * 6)]
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    monkeypatch.setattr(hard_negatives, "BLOCK", 100)
    found = [tuple(r) for r in mine_negatives(df, F.col("vec_id") % 50 == 0).collect()]
    expected = plain(rows, range(0, 5201, 50))
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 100
    assert mine_negatives(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_clustered_vectors_are_skipped():
    random = np.random.default_rng(4)
    x = (random.normal(0, 1, (40, 16))[random.integers(0, 40, 8000)] * 200 + random.normal(0, 3, (8000, 16))).round()
    tree = Tree(x, np.arange(8000), np.zeros(8000), 3, same=True)
    scores = x @ x[:50].T
    best = np.array([np.sort(np.delete(scores[:, i], i))[-1] for i in range(50)])
    tree.search(x[:50], np.arange(50), np.zeros(50), np.arange(50), 0.9 * best, best)
    assert tree.scored < 0.3 * 50 * 8000
