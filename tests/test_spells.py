"""Spells of high risk on a small hand-worked table."""

from __future__ import annotations

from riskpanel.plans.risk import spells


def test_spells_end_at_gaps_missing_scores_and_lower_classes(spark):
    rows = [("a", "2020_12", 4, 10.0), ("a", "2021_01", 5, None), ("a", "2021_02", 3, 99.0), ("a", "2021_03", 4, 1.0),
            ("b", "2021_01", 5, None), ("b", "2021_03", 5, 2.0), ("b", "2021_04", None, 7.0), ("b", "2021_05", 4, 3.0), ("c", "2021_05", 1, 5.0)]
    df = spark.createDataFrame(rows, "object_id string, timeperiod string, risk_score int, population_affected_total double")
    assert sorted(map(tuple, spells(df).collect())) == [
        ("a", "2020_12", "2021_01", 2, 1, 10.0, False), ("a", "2021_03", "2021_03", 1, 0, 1.0, False),
        ("b", "2021_01", "2021_01", 1, 1, 0.0, False), ("b", "2021_03", "2021_03", 1, 1, 2.0, False), ("b", "2021_05", "2021_05", 1, 0, 3.0, True),
    ]
