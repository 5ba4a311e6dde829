"""Exact row numbers without one task, against a plain sort (made-up rows)."""

import random

from factsheets.operators.ordering import row_number


def test_row_numbers_match_a_plain_sort(spark):
    rng = random.Random(11)
    # one group holds most rows, as a hot key would
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randrange(20)}", rng.randrange(50), f"id{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, k int, id string").repartition(9)
    got = {(r["grp"], r["id"]): r["row_no"] for r in row_number(df, ["k", "id"], group=["grp"]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((k, i) for gg, k, i in rows if gg == g)
        for n, (_, i) in enumerate(ordered, start=1):
            want[(g, i)] = n
    assert got == want
    overall = {r["id"]: r["row_no"] for r in row_number(df, ["k", "id"]).collect()}
    assert overall == {i: n for n, (_, i) in enumerate(sorted((k, i) for _, k, i in rows), start=1)}
