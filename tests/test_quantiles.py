"""Exact quantiles against NumPy's, on values of very different size."""

import random
from decimal import Decimal

import numpy as np
import pytest

from ordertrail.operators.quantiles import quantile_values, quantiles

PROBS = [0.0, 0.2, 0.25, 0.5, 0.9, 0.999, 1.0]


def test_quantiles_of_groups(spark):
    draw = random.Random(4)
    groups = {
        "cents": [draw.randrange(100_000) / 100 for _ in range(3000)],
        "extremes": [draw.choice([-1, 1]) * 10 ** draw.uniform(-5, 12) for _ in range(2000)],
        "dense": [1e9 + draw.randrange(10**6) / 100 for _ in range(2000)],
        "equal": [7.5] * 50,
        "two": [1.0, 2.0],
        "one": [-3.25],
    }
    rows = [(g, Decimal(f"{v:.6f}")) for g, values in groups.items() for v in values] + [("cents", None), ("none", None)]
    found = quantile_values(spark.createDataFrame(rows, "g string, v decimal(38,6)"), "v", PROBS, group="g")
    assert {g for g, _ in found} == set(groups)
    for g, values in groups.items():
        for p, expected in zip(PROBS, np.quantile([float(f"{v:.6f}") for v in values], PROBS)):
            assert float(found[g, p]) == pytest.approx(expected, rel=1e-12, abs=1e-6)


def test_quantiles_without_values(spark):
    assert quantiles(spark.createDataFrame([(None,)], "v int"), "v", [0.5]) == [None]
