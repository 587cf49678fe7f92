"""Damage outlook: what follows each month, what is held out, and rates learned from known months only."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskpanel.plans import outlook as o

SCHEMA = "object_id string, timeperiod string, population_affected_total double, inundation_intensity_sum double"


def scored(rows):
    rates = o.fit_damage_rates(rows)
    return rows.join(rates, list(o.CELL), "left")


def test_outcome_and_held_out_rows(spark):
    rows = [("a", "2020_12", 0.0, 0.0), ("a", "2021_01", 5.0, 1.0), ("a", "2021_02", None, 1.0), ("a", "2021_03", 0.0, None),
            ("a", "2021_05", 1.0, 0.0), ("b", "2020_05", 3.0, 0.0), ("b", "2021_04", 0.0, 0.0)]
    got = {(r.object_id, r.timeperiod): r for r in o.with_outlook_cells(spark.createDataFrame(rows, SCHEMA)).collect()}
    a = {p: (r.next_period, r.damaged, r.held_out) for (u, p), r in got.items() if u == "a"}
    assert a == {
        "2020_12": ("2021_01", True, False), "2021_01": ("2021_02", None, False), "2021_02": ("2021_03", False, False),
        "2021_03": ("2021_04", None, True), "2021_05": ("2021_06", None, True),
    }
    # The month before May 2021 a year ago is May 2020, which had damage; it is also within the last twelve months.
    assert (got[("b", "2021_04")].damage_year_ago, got[("b", "2021_04")].damaged_months) == (2, 1)


def test_rates_lean_on_the_wider_cell(spark):
    rows = [(f"u{i}", p, v, 0.0) for i in range(30) for p, v in (("2020_06", 0.0), ("2020_07", float(i < 12)), ("2021_06", 0.0))]
    cells = o.with_outlook_cells(spark.createDataFrame(rows, SCHEMA))
    out = {(r.object_id, r.timeperiod): r for r in scored(cells).collect()}
    # 30 learning rows, all alike, 12 with damage: every level holds the same share.
    assert out[("u0", "2020_06")].share == pytest.approx(0.4)
    assert out[("u0", "2020_06")].probability == pytest.approx(0.4)
    mixed = cells.withColumn("damaged", F.when(F.col("timeperiod") == "2020_07", F.lit(False)).otherwise(F.col("damaged")))
    out = {(r.object_id, r.timeperiod): r.probability for r in scored(mixed).collect()}
    # 12 of 60 months overall; July's 30 months are all dry, so each level pulls its rate further down.
    july = 0.2
    for months in (30, 18, 18, 18, 18):
        july = 20 * july / (months + 20)
    assert out[("u20", "2020_07")] == pytest.approx(july)


def test_nothing_is_learned_from_held_out_months(spark, sf001):
    rows = o.with_outlook_cells(o.load_current_panel(spark, sf001, [o.DAMAGE, o.WATER])).cache()
    flipped = rows.withColumn("damaged", F.when(F.col("held_out"), ~F.col("damaged")).otherwise(F.col("damaged")))
    assert sorted(o.fit_damage_rates(rows).collect()) == sorted(o.fit_damage_rates(flipped).collect())
    error = o.held_out_error(scored(rows)).first()
    assert error.unit_months > 100 and error.model_error < error.constant_share_error


def test_without_learning_rows_there_is_no_probability(spark):
    one = o.with_outlook_cells(spark.createDataFrame([("a", "2020_06", 1.0, 1.0), ("a", "2020_07", None, None)], SCHEMA))
    assert [r.probability for r in scored(one).collect()] == [None, None]
    assert scored(o.with_outlook_cells(spark.createDataFrame([], SCHEMA))).collect() == []
