"""Correlation, p-values, distance correlation and natural breaks on small inputs built here."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskpanel.operators.breaks import break_cells, natural_breaks
from riskpanel.operators.ranges import exact_quantiles


def _dcor_brute(x, y):
    a = np.abs(x[:, None] - x[None, :])
    b = np.abs(y[:, None] - y[None, :])
    A = a - a.mean(0) - a.mean(1)[:, None] + a.mean()
    B = b - b.mean(0) - b.mean(1)[:, None] + b.mean()
    vxy, vxx, vyy = (A * B).mean(), (A * A).mean(), (B * B).mean()
    return 0.0 if vxx * vyy <= 0 else math.sqrt(vxy / math.sqrt(vxx * vyy))


def test_quantiles_of_a_large_group_match_numpy(spark):
    rng = np.random.default_rng(1)
    probs = [0.0, 0.1, 0.35, 0.5, 0.955, 1.0]
    groups = {"large": np.round(rng.gamma(2.0, size=3000), 2), "zeros": np.r_[np.zeros(400), rng.random(30)], "one": np.array([7.5])}
    rows = [(g, float(v), -float(v)) for g, values in groups.items() for v in values] + [("large", None, 5e6), ("empty", None, None)]
    df = spark.createDataFrame(rows, "g string, v double, w double").repartition(7)
    got = {r.g: r for r in exact_quantiles(df, ["v", "w"], probs, ["g"]).collect()}
    for g, values in groups.items():
        assert got[g]._q_v == pytest.approx(np.quantile(values, probs).tolist(), abs=1e-12)
    assert got["large"]._q_w == pytest.approx(np.quantile(np.r_[-groups["large"], 5e6], probs).tolist(), abs=1e-9)
    assert "empty" not in got


@pytest.mark.parametrize("fallback", [True, False])
def test_natural_breaks_found_in_cells_equal_those_over_all_values(spark, fallback):
    rng = np.random.default_rng(3)
    groups = {"skewed": rng.gamma(0.7, 5.0, 3000), "lumps": np.r_[rng.normal(0, 1, 900), rng.normal(9, 2, 700), rng.normal(40, 1, 50)],
              "outlier": np.r_[-1e4, rng.random(500)], "few": np.array([1.0, 2.0, 2.0, 8.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "timeperiod string, x double").repartition(6)
    in_cells = natural_breaks(df, "x", "c", k_out="k", fallback=fallback, first_cells=24)
    at_once = natural_breaks(df, "x", "c", k_out="k", fallback=fallback, first_cells=4096)
    key = lambda r: (r.timeperiod, r.x, r.c or 0, r.k or 0)
    assert sorted(map(key, in_cells.collect())) == sorted(map(key, at_once.collect()))
    # Fewer cells than values reach a task.
    assert break_cells(df, "x", ["timeperiod"], 5, 24).where("timeperiod = 'skewed'").count() < 2000


def test_natural_break_classes_worked_example(spark):
    values = [0.1, 0.12, 0.3, 0.32, 0.5, 0.52, 0.7, 0.72, 0.98, 1.0]
    df = spark.createDataFrame([("p", v, i) for i, v in enumerate(values)], "timeperiod string, x double, i int")
    out = natural_breaks(df, "x", "c", k=5, k_out="k").orderBy("i").collect()
    assert [r.c for r in out] == [5, 5, 4, 4, 3, 3, 2, 2, 1, 1]
    assert {r.k for r in out} == {5}
