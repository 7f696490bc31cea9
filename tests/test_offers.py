"""The best items to add to those held, in blocks of candidates and parts of the owners."""

from decimal import Decimal
from itertools import permutations

import numpy as np
import pytest

from engagelens.operators.offers import best_additions

N, K = 40, 5


@pytest.mark.parametrize("pairs, part", [(10**6, 10**6), (100, 30)])
def test_best_additions_equal_a_full_ranking(spark, pairs, part):
    dice = np.random.default_rng(3)
    # Few different values, so that many items are equally close; item 39 is like no other.
    near = {(a, b): Decimal(int(dice.integers(1, 4))) / 7 for a, b in permutations(range(N - 1), 2) if dice.random() < 0.4}
    near = {pair: value.quantize(Decimal(10) ** -15) for pair, value in near.items()}
    owners = [(owner, sorted(dice.choice(N, dice.integers(1, 5), replace=False).tolist())) for owner in range(100)] + [(100, [39])]
    expected = set()
    for owner, items in owners:
        scores = {}
        for (item, other), value in near.items():
            if item in items and other not in items:
                scores[other] = scores.get(other, 0) + value
        ranked = sorted((-float(round(score, 6)), other) for other, score in scores.items())
        expected |= {(owner, rank, other, -loss) for rank, (loss, other) in enumerate(ranked[:K], 1)}
    found = best_additions(
        spark.createDataFrame(owners, "owner BIGINT, items ARRAY<INT>"),
        spark.createDataFrame([(*pair, value) for pair, value in near.items()], "item INT, other INT, similarity DECIMAL(18,15)"),
        N, K, pairs=pairs, part=part).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected
