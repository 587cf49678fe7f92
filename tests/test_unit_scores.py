"""Unit risk is scored with few passes over the panel, and its expressions stay short."""

from pyspark.sql import functions as F

from riskpanel.operators.grouping import with_group_stats, written_stats
from riskpanel.operators.scale import minmax_scale
from riskpanel.operators.topsis import topsis
from riskpanel.plans import risk


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_unit_risk_is_read_without_a_shuffle(spark, sf001):
    """Indicators and scores stand in one written table; reading them joins nothing but monthly statistics."""
    table = risk.unit_risk(risk.load_current_panel(spark, sf001, risk.FACTOR_COLUMNS))
    assert "hashpartitioning" not in _plan(table)
    assert table.where("risk_score IS NOT NULL").count() > 0


def test_written_statistics_are_taken_once(spark):
    df = spark.createDataFrame([("a", "2020_01", 1.0), ("b", "2020_01", 3.0), ("c", "2020_02", 5.0), ("d", "2020_02", None)], "id string, timeperiod string, x double")

    def steps():
        return with_group_stats(minmax_scale(df, ["x"], suffix="_s"), ["timeperiod"], {"m": F.avg("x_s")}).select("id", "x_s", "m")

    with written_stats():
        written = steps()
    assert "Aggregate" not in _plan(written) and "Aggregate" in _plan(steps())
    rows = {r.id: (r.x_s, r.m) for r in written.collect()}
    assert rows == {"a": (0.0, 0.5), "b": (1.0, 0.5), "c": (0.0, 0.0), "d": (None, 0.0)} == {r.id: (r.x_s, r.m) for r in steps().collect()}


def test_the_score_repeats_no_distance(spark):
    """The plan of four criteria stays short, so the code generated for it can be compiled."""
    names = ["a", "b", "c", "d"]
    df = spark.createDataFrame([("2020_01", 1, 2, 3, 4), ("2020_01", 5, 1, 2, 2)], "timeperiod string, a int, b int, c int, d int")
    scored = topsis(df, [(c, 1.0, True) for c in names])
    assert _plan(scored.select("topsis_score")).count("SQRT") <= 40
    assert all(0 < r.topsis_score < 1 for r in scored.collect())
