"""Compounded damage weights against exact arithmetic on a small table."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from riskpanel.plans import factors as fx


def test_weighted_values_equal_exact_arithmetic_where_weights_overflow(spark):
    months, score = [f"{2000 + m // 12}_{m % 12 + 1:02d}" for m in range(900)], {"a": 1.0, "b": 3.5, "c": 7.0, "d": 2.0}
    value = {"a": 0.5, "b": 0.25, "c": 0.0, "d": 0.75}
    rows = [(u, p, score[u], u != "d", value[u]) for p in months for u in score] + [("e", months[0], None, True, 1.0)]
    df = spark.createDataFrame(rows, "object_id string, timeperiod string, landd_score double, damaged boolean, v double")
    out = {(r.object_id, r.timeperiod): r for r in fx.weighted_by_log(fx.compounded_weights(df), ["v"], "log_weight").collect()}
    for number in (1, 2, 40, 900):
        period = months[number - 1]
        exact = {u: Fraction(value[u]) * (Fraction(score[u]) ** (2 * number) if u != "d" else 1) for u in score}
        for u in score:
            got = out[(u, period)]
            assert got.month_number == number
            assert got.log_weight == pytest.approx(0.0 if u == "d" else 2 * number * math.log(score[u]))
            assert got._w_v == pytest.approx(float(exact[u] / max(exact.values())), abs=1e-12)
    assert (out[("e", months[0])].log_weight, out[("e", months[0])]._w_v) == (None, None)


def test_first_month_equals_the_usual_score(spark, sf001):
    compounded = fx.vulnerability_compounded(spark, sf001)
    first = compounded.where("month_number = 1")
    usual = fx.vulnerability_factor(spark, sf001).select("object_id", "timeperiod", F.col("efficiency").alias("e"), F.col("vulnerability").alias("v"))
    both = first.join(usual, ["object_id", "timeperiod"]).collect()
    assert both and all((r.efficiency, r.vulnerability) == (r.e, r.v) for r in both)
    assert compounded.where("isnan(efficiency)").count() == 0
