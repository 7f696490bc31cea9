"""Value quartiles within groups against a row-by-row computation."""

from __future__ import annotations

import math
import random

from engagelens.operators.quantiles import quartile_means


def _brute(rows):
    """Sort each group's rows and place every value by the position of its first row."""
    groups = {}
    for k, x, y in rows:
        if x is not None:
            groups.setdefault(k, []).append((x, y))
    out = {}
    for k, members in groups.items():
        members.sort(key=lambda r: r[0])
        n = len(members)
        for x, y in members:
            before = sum(1 for v, _ in members if v < x)
            q = 1 + (4 * before) // n
            cell = out.setdefault((k, q), {"n": 0, "xs": [], "ys": []})
            cell["n"] += 1
            cell["xs"].append(x)
            if y is not None:
                cell["ys"].append(y)
    return {key: (c["n"], min(c["xs"]), max(c["xs"]), sum(c["ys"]) / len(c["ys"]) if c["ys"] else None)
            for key, c in out.items()}


def test_quartiles_match_row_by_row_placement(spark):
    rng = random.Random(7)
    rows = [("hot", rng.choice([0, 0, 0, 1, 2, 3, 5, 8, 13]), rng.choice([None, 40.0, 55.5, 70.0, 99.0]))
            for _ in range(600)]  # a group with a third of the rows and many ties
    rows += [("spread", i, float(i)) for i in range(17)]  # all values distinct, n not divisible by 4
    rows += [("single", 4, 50.0)]
    rows += [("zeros", 0, 60.0)] * 5 + [("zeros", 9, 80.0)]  # one value covers over a quarter
    rows += [("nulls", None, 10.0), ("nulls", 1, None), ("nulls", 2, 30.0)]
    rows += [(None, 3, 20.0), (None, 1, 40.0)]  # a NULL group key is a group of its own
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, x long, y double").repartition(5)
    got = {(r["k"], r["quartile"]): (r["n"], r["min_x"], r["max_x"], r["mean_y"])
           for r in quartile_means(df, "k", "x", "y").collect()}
    exp = _brute(rows)
    assert set(got) == set(exp)
    for key, (n, lo, hi, mean) in exp.items():
        g = got[key]
        assert g[:3] == (n, lo, hi), key
        assert (g[3] is None) == (mean is None) and (mean is None or math.isclose(g[3], mean)), key
    assert {q for k, q in got if k == "zeros"} == {1, 4}
    assert all(1 <= q <= 4 for _, q in got)
