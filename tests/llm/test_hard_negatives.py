"""Hard-negative mining against a plain search over all pairs."""

import math
import random

from pyspark.sql import functions as F

from factsheets.llm import hard_negatives as H

VECTORS = "vec_id long, embedding array<double>, label int, score int"


def plain(rows, step, positives=5, negatives=10):
    usable = {}
    for i, v, label, _ in rows:
        if i is None or label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        usable[i] = min(usable.get(i, (label, [math.inf])), (label, [math.floor(256 * x) for x in v]))
    out = set()
    for a in (i for i in usable if i % step == 0):
        label, v = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, own) for i, (own, w) in usable.items() if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [(-n, i) for n, i, own in scored if own != label and 30 * -p <= 100 * -n <= 90 * -p]
            out |= {(a, positive, rank, i, -p, n) for rank, (n, i) in enumerate(inside[:negatives], 1)}
    return out


def test_equals_a_search_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(H, "ROW_BLOCK", 90)
    monkeypatch.setattr(H, "ANCHOR_BLOCK", 20)
    rng = random.Random(2)
    rows = [(i, [rng.choice([-1.0, 0.0, 0.25, 0.5, 1.0]) for _ in range(4)], rng.randint(0, 2), 0) for i in range(400)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5], i % 3, 0) for i in range(400, 500)]  # copies and ties
    rows += [(500, [0.0] * 4, 1, 0), (501, None, 1, 0), (502, [1.0, None, 0.0, 0.0], 1, 0), (503, [math.nan] * 4, 1, 0), (504, [math.inf] * 4, 1, 0)]
    rows += [(505, [1.0] * 4, None, 0), (510, [1.0, 2.0], 1, 0), (511, [1.0, 1.5], 1, 0), (512, [1.0, 0.2], 2, 0), (0, rows[0][1], rows[0][2], 0), (515, [], 1, 0)]
    frame = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = H.mine_hard_negatives(frame, F.col("vec_id") % 5 == 0).collect()
    assert {tuple(r) for r in got} == plain(rows, 5) and len(got) == len({tuple(r) for r in got}) > 1000
    assert H.mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_large_numbers_stay_exact(spark):
    big = 2.0**21
    rows = [(0, [big, 1.0], 1, 0), (1, [big, 2.0], 1, 0), (2, [big / 2, 1.0], 2, 0), (3, [big / 2, 1 + 1 / 256], 2, 0), (4, [1e300, 0.0], 2, 0)]
    got = H.mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0).collect()
    assert {tuple(r) for r in got} == plain(rows[:4], 10)
