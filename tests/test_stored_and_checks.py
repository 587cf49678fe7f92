"""Scoring from stored factors, ranks of large groups, relief efficiency and the publication audit, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskpanel.operators.rank import rank_desc, rank_large_groups
from riskpanel.plans.ledger import AMOUNT, score_relief

UNITS = ["18-001-1", "18-001-2", "18-002-1"]


def test_ranks_across_ranges_equal_the_window(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") % 10 < 8, "large").when(F.col("id") % 10 == 8, "small").alias("g"),
        F.when(F.col("id") % 7 > 0, (F.col("id") % 13).cast("double")).alias("v"), F.format_string("u%05d", "id").alias("u"))
    expected = rank_desc(rows, "v", "u", by=["g"])
    found = rank_large_groups(rows.filter("g is not null"), ["g"], "v", "u")
    assert found.count() == 4500
    assert found.exceptAll(expected).isEmpty()


@pytest.mark.parametrize("rate", [1.0, 83.0])
def test_relief_efficiency_ignores_the_currency(spark, rate):
    approvals = spark.createDataFrame(
        [("18-001", "2021-22", "Immediate Measures", 10.0), ("18-002", "2021-22", "Immediate Measures", 15.0),
         ("18-002", "2021-22", "Immediate Measures", 5.0), ("18-003", "2021-22", "Others", -1.0), ("18-004", "2021-22", "Others", 1.0),
         ("18-005", "2021-22", "others", 3.0)],
        f"district_id string, financial_year string, work_category string, {AMOUNT} double").withColumn(AMOUNT, F.col(AMOUNT) * rate)
    panel = spark.createDataFrame(
        [("18-001-1", "2022_03", 2.0, 0.0, None), ("18-001-2", "2021_04", 2.0, None, None), ("18-002-1", "2021_05", 2.0, 0.0, 0.0),
         ("18-003-1", "2021_05", 1.0, 1.0, 1.0), ("18-005-1", "2021_05", 1.0, 1.0, 1.0), ("18-001-1", "2022_04", 1.0, 0.0, 0.0)],
        "object_id string, timeperiod string, relief_camps double, relief_centers double, relief_inmates double")
    found = {(r.district_id, r.financial_year): r for r in score_relief(panel, approvals).collect()}
    scores = {k: (r.status, r.efficiency and round(r.efficiency, 9)) for k, r in found.items()}
    # District 2 has twice the funds and half the camps of district 1.
    assert scores == {
        ("18-001", "2021-2022"): ("ok", 1.0), ("18-002", "2021-2022"): ("ok", 0.25), ("18-003", "2021-2022"): ("excluded", None),
        ("18-004", "2021-2022"): ("unmatched", None), ("18-005", "2021-2022"): ("excluded", None), ("18-001", "2022-2023"): ("unmatched", None),
    }
    assert found["18-001", "2021-2022"].relief_inmates == 0.0 and found["18-004", "2021-2022"].relief_camps is None
    assert found["18-001", "2022-2023"].immediate_lakhs is None
