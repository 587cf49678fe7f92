"""Operators on small inputs built here, checked against pandas, brute force or closed forms."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskpanel.functions.periods import fiscal_year, month_number, short_fiscal_year
from riskpanel.functions.rowwise import round_half_even, row_mean, row_sum
from riskpanel.operators.breaks import _cheapest, natural_break_edges, natural_breaks
from riskpanel.operators.classify import (
    assign_breaks,
    equal_frequency_bins,
    equal_width_bins,
    quantile_bands,
    sigma_bands,
)
from riskpanel.operators.rank import fiscal_cumsum, to_long, to_wide
from riskpanel.operators.ranges import exact_quantiles
from riskpanel.operators.scale import minmax_scale, zscore
from riskpanel.operators.topsis import topsis
from riskpanel.plans import reshape
from riskpanel.plans.district import roll_up_by_dictionary


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_fiscal_year_and_month_names(spark):
    df = _frame(spark, [("2022_03",), ("2022_04",), ("2023_02",), ("2023-02",)], "timeperiod string")
    got = [r[0] for r in df.select(fiscal_year(F.col("timeperiod"))).collect()]
    assert got == ["2021-2022", "2022-2023", "2022-2023", None]
    names = _frame(spark, [(" July",), ("AUG",), ("sept",), ("march ",), (None,)], "m string")
    assert [r[0] for r in names.select(month_number(F.col("m"))).collect()] == [7, 8, None, 3, None]
    years = _frame(spark, [("2019-2020",), ("2019-20",), ("19-20",)], "y string")
    assert [r[0] for r in years.select(short_fiscal_year(F.col("y"))).collect()] == ["2019-20", "2019-20", None]


def test_round_half_even_matches_numpy(spark):
    values = [1.015, 2.675, 0.125, -1.005, 3.14159265, None]
    df = _frame(spark, [(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    want = [None if v is None else float(np.round(v, 2)) for v in values]
    assert got == want


def test_row_sum_and_mean_skip_nulls(spark):
    df = _frame(spark, [(1.0, None, 3.0), (None, None, None)], "a double, b double, c double")
    rows = df.select(row_sum(["a", "b", "c"]).alias("s"), row_mean(["a", "b", "c"]).alias("m")).collect()
    assert (rows[0]["s"], rows[0]["m"]) == (4.0, 2.0)
    assert (rows[1]["s"], rows[1]["m"]) == (0.0, None)


def test_fiscal_cumsum_keeps_null_rows_and_resets_in_april(spark):
    rows = [("u", "2022_04", 1.0), ("u", "2022_05", None), ("u", "2022_06", 2.0), ("u", "2023_03", 4.0), ("u", "2023_04", 5.0)]
    df = _frame(spark, rows, "object_id string, timeperiod string, x double")
    df = df.withColumn("financial_year", fiscal_year(F.col("timeperiod")))
    got = {r["timeperiod"]: r["x_fy_cumsum"] for r in fiscal_cumsum(df, ["x"]).collect()}
    assert got == {"2022_04": 1.0, "2022_05": None, "2022_06": 3.0, "2023_03": 7.0, "2023_04": 5.0}


def test_minmax_and_zscore_degenerate_groups(spark):
    rows = [("p1", 1.0), ("p1", 3.0), ("p1", None), ("p2", 5.0), ("p2", 5.0)]
    df = _frame(spark, rows, "timeperiod string, x double")
    scaled = sorted(minmax_scale(df, ["x"], suffix="_s").select("timeperiod", "x", "x_s").collect(), key=str)
    assert [(r.timeperiod, r.x_s) for r in scaled] == [("p1", 0.0), ("p1", 1.0), ("p1", None), ("p2", 0.0), ("p2", 0.0)]
    z = zscore(df, ["x"], log=False).filter(F.col("timeperiod") == "p2").select("x_z").collect()
    assert [r[0] for r in z] == [None, None]


def _pandas_cut_right(values, edges):
    return pd.cut(pd.Series(values), bins=edges, labels=False, include_lowest=True) + 1


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_quantile_bands_match_pandas(spark, seed):
    rng = np.random.default_rng(seed)
    values = np.round(rng.normal(size=40), 2)
    probs = [0.35, 0.60, 0.80, 0.95]
    df = _frame(spark, [("p", float(v), i) for i, v in enumerate(values)], "timeperiod string, x double, i int")
    got = quantile_bands(df, {"x": "c"}, probs).orderBy("i").select("c").toPandas()["c"].to_numpy()
    cuts = np.quantile(values, probs)
    want = 1 + (cuts[None, :] < values[:, None]).sum(axis=1)
    assert (got == want).all()


def test_sigma_bands_single_row_group_gets_first_class(spark):
    df = _frame(spark, [("a", 1.0), ("b", 1.0), ("b", 2.0), ("b", 10.0)], "timeperiod string, x double")
    got = {(r.timeperiod, r.x): r.c for r in sigma_bands(df, "x", "c").collect()}
    assert got[("a", 1.0)] == 1
    m, s = np.mean([1, 2, 10]), np.std([1, 2, 10], ddof=1)
    assert got[("b", 10.0)] == 1 + sum(m + i * s < 10 for i in range(4))
    rev = {(r.timeperiod, r.x): r.c for r in sigma_bands(df, "x", "c", reverse=True).collect()}
    assert rev[("a", 1.0)] == 5


def test_equal_width_bins_match_pandas_cut(spark):
    values = [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 2.5]
    df = _frame(spark, [("p", v) for v in values] + [("q", 7.0), ("q", 7.0)], "timeperiod string, x double")
    out = equal_width_bins(df, "x", "c").collect()
    got = sorted((r.x, r.c) for r in out if r.timeperiod == "p")
    want = _pandas_cut_right(values, 5)
    assert got == sorted(zip(values, want.tolist()))
    assert {r.c for r in out if r.timeperiod == "q"} == {3}


def test_equal_frequency_bins_drop_repeated_edges(spark):
    # Quantile edges at 0, .2, ..., 1 are 0, 0, 0, q(.6), q(.8), max; the repeats collapse,
    # the interior edges q(.6) and q(.8) are the cut points and the zeros form the first class.
    values = [0.0] * 6 + [math.log(2), math.log(3), math.log(4), math.log(5)]
    df = _frame(spark, [("p", v, i) for i, v in enumerate(values)] + [("q", 1.0, 99), ("q", 1.0, 100)], "timeperiod string, x double, i int")
    out = equal_frequency_bins(df, {"x": "c"}).orderBy("i").collect()
    assert [r.c for r in out if r.timeperiod == "p"] == [1] * 6 + [2, 2, 3, 3]
    assert [r.c for r in out if r.timeperiod == "q"] == [None, None]


def test_equal_frequency_bins_match_pandas_qcut(spark):
    values = [1.0, 1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 5.0, 9.0, 12.0]
    df = _frame(spark, [("p", v, i) for i, v in enumerate(values)], "timeperiod string, x double, i int")
    got = equal_frequency_bins(df, {"x": "c"}).orderBy("i").select("c").toPandas()["c"].tolist()
    want = (pd.qcut(pd.Series(values), 5, labels=False, duplicates="drop") + 1).tolist()
    assert got == want


def test_assign_breaks_caps_at_last_break(spark):
    df = _frame(spark, [(v,) for v in [0.0, 10.0, 10.5, 200.0, 250.0, None]], "x double")
    got = [r.c for r in assign_breaks(df, "x", "c", [10, 25, 50, 100, 200]).collect()]
    assert got == [1, 1, 2, 5, 5, None]


def _brute_force_jenks(values, k):
    """Best split of sorted values into k contiguous classes, by trying every split."""
    values = np.sort(np.asarray(values, dtype=float))
    n = len(values)
    best, best_ends = math.inf, None
    for cuts in itertools.combinations(range(1, n), k - 1):
        bounds = (0, *cuts, n)
        cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(bounds, bounds[1:]))
        if cost < best - 1e-12:
            best, best_ends = cost, [values[b - 1] for b in bounds[1:]]
    return best_ends


@pytest.mark.parametrize("seed", range(6))
def test_natural_break_edges_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    values = np.round(rng.gamma(2.0, 3.0, size=11), 1)
    distinct, counts = np.unique(values, return_counts=True)
    k, maxima = natural_break_edges(distinct, counts.astype(float), 4)
    if k == 4:
        assert maxima == pytest.approx(_brute_force_jenks(values, 4))


def test_cheapest_splits_take_few_steps_over_many_cells():
    n, steps = 500, []
    before = np.random.default_rng(3).random(n).cumsum()

    def cost(i, j):
        steps.append(1)
        return 0.01 * (j - i) ** 2.0

    for itself in (False, True):
        steps.clear()
        least, chosen = _cheapest(before, cost, itself)
        sums = [[before[i] + 0.01 * (j - i) ** 2.0 for i in range(j + itself)] for j in range(n)]
        assert len(steps) <= math.ceil(math.log2(n)) + 1
        assert least.tolist() == [min(s, default=math.inf) for s in sums]
        assert chosen.tolist() == [int(np.argmin(s)) if s else 0 for s in sums]


def test_natural_breaks_fallback_and_reversed_labels(spark):
    # One low outlier forms a class of its own, so the month drops to k - 1 classes.
    values = [0.0, 10.0, 10.1, 10.2, 20.0, 20.1, 30.0, 30.2, 40.0, 40.1]
    df = _frame(spark, [("p", v) for v in values] + [("q", 3.0), ("q", 3.0), ("q", None)], "timeperiod string, x double")
    out = natural_breaks(df, "x", "c", k=5, k_out="k").collect()
    p = sorted((r.x, r.c, r.k) for r in out if r.timeperiod == "p")
    assert p[0][2] < 5
    classes = [c for _, c, _ in p]
    assert classes == sorted(classes, reverse=True)
    q = [(r.x, r.c) for r in out if r.timeperiod == "q"]
    assert sorted(q, key=str) == sorted([(3.0, 1), (3.0, 1), (None, None)], key=str)


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_quantiles_sort_values_alone(spark, capsys):
    rows = [("p", float(v), float(-v)) for v in range(9)] + [("q", 5.0, None)]
    found = exact_quantiles(_frame(spark, rows, "timeperiod string, x double, y double"), ["x", "y"], [0.25, 0.5], ["timeperiod"])
    sorted_inputs = [node for node in _plan(found, capsys).split("\n\n") if ") Window" in node]
    assert sorted_inputs and not any("_wanted" in node for node in sorted_inputs)
    got = {r.timeperiod: (r._q_x, r._q_y) for r in found.collect()}
    assert got == {"p": ([2.0, 4.0], [-6.0, -4.0]), "q": ([5.0, 5.0], None)}


def test_districts_are_rolled_up_before_indicators_become_rows(spark, capsys):
    panel = _frame(spark, [("27-301-2", "2023_01", 3.0), ("27-301-1", "2023_01", None), ("27-301-3", "2023_01", 4.0)], "object_id string, timeperiod string, mean_rain double")
    rules = _frame(spark, [("Mean Rain", "sum"), ("mean-rain", "first")], "indicator_slug string, district_level_aggregation string")
    rolled = roll_up_by_dictionary(panel, rules)
    assert ") Expand" not in _plan(rolled, capsys)
    assert sorted((r.district_id, r.indicator, r.rule, r.value) for r in rolled.collect()) == [
        ("27-301", "mean-rain", "first", 3.0), ("27-301", "mean-rain", "sum", 7.0)]


def test_topsis_known_answer_and_weight_scale(spark):
    rows = [("p", "a", 1.0, 5.0), ("p", "b", 3.0, 1.0), ("p", "c", 2.0, 2.0)]
    df = _frame(spark, rows, "timeperiod string, object_id string, x double, y double")
    crit = [("x", 2.0, True), ("y", 1.0, False)]
    got = {r.object_id: r.topsis_score for r in topsis(df, crit).collect()}
    X = np.array([[1.0, 5.0], [3.0, 1.0], [2.0, 2.0]])
    V = X / np.sqrt((X ** 2).sum(axis=0)) * np.array([2 / 3, 1 / 3])
    best = np.array([V[:, 0].max(), V[:, 1].min()])
    worst = np.array([V[:, 0].min(), V[:, 1].max()])
    db, dw = np.sqrt(((V - best) ** 2).sum(1)), np.sqrt(((V - worst) ** 2).sum(1))
    for i, k in enumerate("abc"):
        assert got[k] == pytest.approx(dw[i] / (dw[i] + db[i]))
    scaled = {r.object_id: r.topsis_score for r in topsis(df, [("x", 20.0, True), ("y", 10.0, False)]).collect()}
    assert scaled == pytest.approx(got)


def test_topsis_identical_rows_give_null(spark):
    df = _frame(spark, [("p", "a", 2.0), ("p", "b", 2.0)], "timeperiod string, object_id string, x double")
    assert [r.topsis_score for r in topsis(df, [("x", 1.0, True)]).collect()] == [None, None]


def test_long_wide_round_trip_and_duplicate_cell(spark):
    df = _frame(spark, [("u1", "p", 1.0, None), ("u2", "p", 3.0, 4.0)], "object_id string, timeperiod string, a double, b double")
    long = to_long(df, ["object_id", "timeperiod"], ["a", "b"])
    assert long.count() == 4
    back = to_wide(long, ["object_id", "timeperiod"], "factor", "score", ["a", "b"])
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    dup = long.unionByName(long.limit(1))
    with pytest.raises(Exception, match="duplicate cell"):
        to_wide(dup, ["object_id", "timeperiod"], "factor", "score", ["a", "b"]).collect()


def test_export_names_fail_on_collision(spark):
    from riskpanel.plans.district import to_export_names

    ok = to_export_names(spark.createDataFrame([(1, 2)], "mean_rain int, `Max Rain` int"))
    assert ok.columns == ["mean-rain", "max-rain"]
    with pytest.raises(ValueError, match="collide"):
        to_export_names(spark.createDataFrame([(1, 2)], "mean_rain int, `mean rain` int"))


def test_every_unit_has_a_column_on_some_sheet(spark):
    rows = [(f"u{u}", f"2023_0{m}", float(10 * u + m)) for u in range(5) for m in (1, 2)]
    wide = reshape.transpose_in_sheets(spark.createDataFrame(rows, "object_id string, timeperiod string, a double"), ["a"], width=2).collect()
    assert len(wide) == 6 and {r.sheet for r in wide} == {1, 2, 3}
    cells = {(u, r.timeperiod, r[f"unit_{i}"]) for r in wide for i, u in enumerate(r.units, 1)}
    assert cells == set(rows)


def test_cells_of_a_sheet_are_shuffled_once(spark, capsys):
    rows = [(f"u{u}", "2023_01", float(u)) for u in range(5)]
    wide = reshape.transpose_in_sheets(spark.createDataFrame(rows, "object_id string, timeperiod string, a double"), ["a"], width=2)
    shuffles = [line for line in _plan(wide, capsys).splitlines() if "hashpartitioning(sheet" in line and "timeperiod" in line]
    assert len(shuffles) == 1
