"""Exact quantiles against numpy, whatever the accuracy of the brackets."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from riskforge.operators import quantiles
from riskforge.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("accuracy", [10_000, 1000, 100])
def test_matches_numpy(spark, accuracy):
    rnd = random.Random(11)
    a = [float(rnd.randint(-300, 300)) for _ in range(4000)]  # many ties
    b = [rnd.gauss(0, 1e6) if i % 7 else None for i in range(4000)]
    df = spark.createDataFrame(list(zip(a, b)), "a double, b double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = exact_quantiles(df, ["a", "b"], probs, accuracy=accuracy)
    for col, values in (("a", a), ("b", [v for v in b if v is not None])):
        want = np.quantile(np.array(values), probs, method="linear")
        for g, w in zip(got[col], want):
            assert math.isclose(g, w, rel_tol=1e-12, abs_tol=1e-9), (col, g, w)


def test_empty_column_gives_none(spark):
    df = spark.createDataFrame([(None,), (None,)], "a double")
    assert exact_quantiles(df, ["a"], [0.5]) == {"a": [None]}


def test_one_value_on_half_the_rows_takes_one_round(spark, monkeypatch):
    rounds = []
    inner = quantiles._values_at_ranks
    monkeypatch.setattr(quantiles, "_values_at_ranks", lambda *a: rounds.append(1) or inner(*a))
    values = [7.0] * 3000 + [float(k) for k in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "a double").repartition(4)
    got = exact_quantiles(df, ["a"], [0.01, 0.3, 0.5, 0.9], accuracy=200)["a"]
    assert got == pytest.approx(np.quantile(values, [0.01, 0.3, 0.5, 0.9]).tolist()) and len(rounds) == 1
