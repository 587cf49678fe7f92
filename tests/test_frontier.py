"""Frontier efficiency on small inputs built here: closed forms, duality and the pruned path."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskpanel.operators import frontier, lp
from riskpanel.operators.frontier import efficiency, score_units
from riskpanel.plans import factors


def _vectors(spark, rows):
    """rows: (timeperiod, object_id, inputs, outputs)."""
    df = spark.createDataFrame(rows, "timeperiod string, object_id string, inputs array<double>, outputs array<double>")
    return df.withColumn("eligible", F.exists("inputs", lambda v: v > 0))


def _scores(df, **kw):
    return {(r.timeperiod, r.object_id): r.efficiency for r in efficiency(df, "object_id", **kw).collect()}


def _random_rows(seed, n, m, s, periods=("p1", "p2")):
    rng = np.random.default_rng(seed)
    rows = []
    for p in periods:
        for i in range(n):
            rows.append((p, f"u{i:03d}", rng.uniform(0.5, 5.0, m).round(3).tolist(), rng.uniform(0.5, 5.0, s).round(3).tolist()))
    return rows


def test_one_input_one_output_is_ratio_over_best_ratio(spark):
    rows = _random_rows(0, 25, 1, 1)
    got = _scores(_vectors(spark, rows))
    for p in ("p1", "p2"):
        ratios = {u: y[0] / x[0] for tp, u, x, y in rows if tp == p}
        best = max(ratios.values())
        for u, r in ratios.items():
            assert got[(p, u)] == pytest.approx(r / best, abs=1e-9)


def test_orientations_agree_under_constant_returns(spark):
    df = _vectors(spark, _random_rows(1, 30, 3, 2))
    a = _scores(df, returns="crs", orientation="input")
    b = _scores(df, returns="crs", orientation="output")
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-7)


def test_variable_returns_at_least_constant_returns(spark):
    df = _vectors(spark, _random_rows(2, 30, 3, 2))
    crs = _scores(df, returns="crs", orientation="input")
    vrs = _scores(df, returns="vrs", orientation="input")
    assert all(vrs[k] >= crs[k] - 1e-9 for k in crs)
    assert all(0.0 <= v <= 1.0 + 1e-12 for v in vrs.values())


@pytest.mark.parametrize("returns", ["crs", "vrs"])
@pytest.mark.parametrize("orientation", ["input", "output"])
def test_blocks_that_exchange_peers_give_the_scores_of_the_whole_group(spark, returns, orientation):
    df = _vectors(spark, _random_rows(3, 60, 3, 2))
    whole = _scores(df, returns=returns, orientation=orientation)
    blocked = _scores(df, returns=returns, orientation=orientation, block_size=5)
    assert whole.keys() == blocked.keys()
    for k in whole:
        assert blocked[k] == pytest.approx(whole[k], abs=1e-7)


def _tied_units(seed, n=120, m=11, s=6):
    """Rounded values with many zeros and ones: nearly every pivot is degenerate."""
    rng = np.random.default_rng(seed)
    X = np.where(rng.random((n, m)) < 0.4, 0.0, rng.random((n, m)).round(1))
    X[X.sum(axis=1) == 0, 0] = 1.0
    return X, np.where(rng.random((n, s)) < 0.5, 1.0, rng.random((n, s)).round(1))


def test_tied_months_end_with_equal_scores_in_every_row_order():
    for seed in range(5):
        X, Y = _tied_units(seed)
        first, prices, _ = score_units(X, Y, np.arange(len(X)), "crs", "input")
        # No peer is worth more than nothing at a unit's prices, and the unit's outputs are worth its score: both prove the optimum.
        assert (prices @ np.concatenate([X, Y], axis=1).T).max() < 1e-8
        assert (prices[:, X.shape[1]:] * Y).sum(axis=1) == pytest.approx(first, abs=1e-8)
        for order in range(8):
            shuffled = np.random.default_rng(order).permutation(len(X))
            again, _, _ = score_units(X[shuffled], Y[shuffled], np.arange(len(X)), "crs", "input")
            assert again == pytest.approx(first[shuffled], abs=1e-9)


@pytest.mark.parametrize("returns", ["crs", "vrs"])
@pytest.mark.parametrize("orientation", ["input", "output"])
def test_programmes_hold_few_peers_and_still_reach_the_optimum(monkeypatch, returns, orientation):
    rng = np.random.default_rng(11)
    # Units of very different sizes.
    size = 10.0 ** rng.uniform(-3, 3, (1500, 1))
    X, Y = rng.uniform(0.1, 1.0, (1500, 3)) * size, rng.uniform(0.1, 1.0, (1500, 2)) * size
    widths, minimise = [], lp.minimise
    monkeypatch.setattr(lp, "minimise", lambda shared, *rest: widths.append(shared.shape[1]) or minimise(shared, *rest))
    score, prices, _ = score_units(X, Y, np.arange(len(X)), returns, orientation)
    assert max(widths) < len(X) / 4
    peers = np.concatenate([X, Y, np.ones((len(X), int(returns == "vrs")))], axis=1)
    assert ((prices @ peers.T) / (np.abs(prices) @ peers.T)).max() < 1e-8
    # Units known to be efficient are the same when the other programmes stop early.
    early, _, _ = score_units(X, Y, np.arange(len(X)), returns, orientation, only_efficient=True)
    assert ((early >= 1 - 1e-9) == (score >= 1 - 1e-9)).all()


@pytest.mark.parametrize("returns", ["crs", "vrs"])
@pytest.mark.parametrize("orientation", ["input", "output"])
def test_programmes_start_near_their_optimum(monkeypatch, returns, orientation):
    rng = np.random.default_rng(12)
    X, Y = rng.uniform(0.1, 1.0, (1500, 6)), rng.uniform(0.1, 1.0, (1500, 4))
    pivots, leaving = [], lp._leaving
    monkeypatch.setattr(lp, "_leaving", lambda ratios, *rest: pivots.append(len(ratios)) or leaving(ratios, *rest))
    score, _, _ = score_units(X, Y, np.arange(len(X)), returns, orientation)
    assert sum(pivots) < 8 * len(X)
    # Without any face to start from, every programme begins at its own unit.
    monkeypatch.setattr(frontier, "_FACES", 0)
    alone, _, _ = score_units(X, Y, np.arange(len(X)), returns, orientation)
    assert score == pytest.approx(alone, abs=1e-9)


@pytest.mark.parametrize("returns", ["crs", "vrs"])
def test_programmes_without_progress_are_solved_in_fractions(monkeypatch, returns):
    X, Y = _tied_units(9, n=30, m=4, s=2)
    usual, _, _ = score_units(X, Y, np.arange(len(X)), returns, "input")
    monkeypatch.setattr(lp, "_PATIENCE", -1)
    exact, _, _ = score_units(X, Y, np.arange(len(X)), returns, "input")
    assert exact == pytest.approx(usual, abs=1e-12)


@pytest.mark.parametrize("returns", ["crs", "vrs"])
def test_peer_mix_is_feasible_for_the_envelopment_programme(spark, returns):
    rows = _random_rows(4, 20, 2, 2, periods=("p1",))
    df = _vectors(spark, rows)
    out = efficiency(df, "object_id", returns=returns, orientation="input", with_peers=True).collect()
    vec = {u: (np.array(x), np.array(y)) for _, u, x, y in rows}
    for r in out:
        t = r.efficiency
        lam = {p.object_id: p.weight for p in r.peers}
        mix_x = sum(w * vec[u][0] for u, w in lam.items())
        mix_y = sum(w * vec[u][1] for u, w in lam.items())
        xo, yo = vec[r.object_id]
        assert (mix_x <= t * xo + 1e-6).all()
        assert (mix_y >= yo - 1e-6).all()
        if returns == "vrs":
            assert sum(lam.values()) == pytest.approx(1.0, abs=1e-6)


def test_units_with_no_positive_input_are_excluded(spark):
    rows = [("p", "a", [0.0, 0.0], [1.0]), ("p", "b", [1.0, 2.0], [1.0]), ("p", "c", [2.0, 1.0], [0.0])]
    out = {r.object_id: (r.efficiency, r.status) for r in efficiency(_vectors(spark, rows), "object_id").collect()}
    assert out["a"] == (None, "excluded")
    assert out["b"] == (1.0, "ok")
    assert out["c"] == (0.0, "ok")


def test_frontier_queries_reduce_the_panel_to_vectors_once(spark, tmp_path):
    columns = factors.DEA_INPUTS + factors.DEA_OUTPUTS
    rows = [(f"18-001-{i}", "2021_05", i, *[float(i + j + 1) for j in range(len(columns))]) for i in range(6)]
    schema = "object_id string, timeperiod string, ingested_at long, " + ", ".join(f"{c} double" for c in columns)
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "flood_panel.parquet"))
    scored = factors.dea_crs_envelopment(spark, str(tmp_path))
    assert not [f for f in scored.inputFiles() if "flood_panel" in f]
    assert scored.where("status = 'ok'").count() == len(rows)
