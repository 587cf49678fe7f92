"""Release migration and comparison, fund reconciliation and small numeric rules, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskpanel.functions.periods import is_valid_period
from riskpanel.plans.ledger import reconcile_funds
from riskpanel.plans.registry import compare_releases, migrate_release, one_value_per_key


@pytest.fixture(scope="module")
def migrated(spark):
    published = spark.createDataFrame(
        [("18-001-001", "2022_01", "OLDNAME", "hq1", 3, 1.0), ("18-001-002", "2022_01", "ALPHA", "hq2", 2, 2.0),
         ("18-001-009", "2022_01", "ALPHA", "hq3", 1, None), ("7", "2022_01", "OLDNAME", None, 4, 5.0), ("8", "2022_01", "NOWHERE", None, 4, 6.0)],
        "object_id string, timeperiod string, district string, hq string, risk_score int, crop_area double")
    corrections = spark.createDataFrame([("OLDNAME", "ALPHA")], "delivered string, corrected string")
    registry = spark.createDataFrame(
        [("18-001-10001", "18-001-001"), ("18-001-10002", "18-001-002"), ("18-001-10003", "18-001-002"), ("18-001-10004", None)],
        "object_id string, old_object_id string")
    lookup = spark.createDataFrame([("18-001", "ALPHA")], "district_id string, district string")
    return migrate_release(published, corrections, registry, lookup)


def test_migration_maps_clear_ids_and_leaves_the_rest(migrated):
    rows = {r.crop_area: tuple(r) for r in migrated.collect()}
    assert rows[1.0] == ("18-001-10001", "2022_01", "ALPHA", "hq1", 3, 1.0, "18-001")
    assert rows[2.0][0] == "18-001-002" and rows[None][0] == "18-001-009"
    assert rows[5.0][0] == "18-001" and rows[5.0][2] == "ALPHA" and rows[5.0][-1] == "18-001"
    assert rows[6.0][0] == "8" and rows[6.0][-1] is None


def test_comparison_counts_each_unit_month_once(spark):
    schema = "object_id string, timeperiod string, risk_score int"
    old = spark.createDataFrame([("a", "m", 1), ("a", "m", 2), ("b", "m", 1), ("c", "m", 2), ("d", "m", 3), ("e", "m", None), ("f", "m", 5)], schema)
    new = spark.createDataFrame([("a", "m", 1), ("c", "m", 2), ("d", "m", 4), ("e", "m", 1), ("f", "m", 1), ("g", "m", None)], schema)
    found = {r.outcome: r.units for r in compare_releases(old, new).collect()}
    assert found == {"repeated": 1, "only_previous": 1, "same": 1, "raised": 1, "unscored": 1, "lowered": 1, "only_new": 1}


def test_funds_on_one_side_keep_their_row(spark):
    columns = ", ".join(f"{s}_tenders_awarded_value double" for s in ("sdrf", "sopd", "ridf", "ltif", "cidf"))
    panel = spark.createDataFrame([("18-001-1", "2022_03", 5e5, 0.0, None, 1.0, None), ("18-001-2", "2021_04", 5e5, None, None, None, None)],
                                  f"object_id string, timeperiod string, {columns}")
    approvals = spark.createDataFrame([("18-001", "2021-22", "SDRF", 1, 4.0), ("18-001", "2021-22", "OTHER", 1, 2.0)],
                                      "district_id string, financial_year string, scheme string, approvals long, amount_lakhs double")
    found = {r.scheme: tuple(r)[1:] for r in reconcile_funds(panel, approvals).collect()}
    assert found == {"SDRF": ("2021-2022", "SDRF", 1e6, 4e5, 6e5, "both"), "LTIF": ("2021-2022", "LTIF", 1.0, None, 1.0, "tenders_only"),
                     "OTHER": ("2021-2022", "OTHER", None, 2e5, -2e5, "approvals_only")}


def test_a_period_ends_where_it_ends(spark):
    rows = spark.createDataFrame([("2022_07",), ("2022_07\n",), ("2022_13",), (None,)], "p string")
    assert [r[0] for r in rows.select(is_valid_period(F.col("p"))).collect()] == [True, False, False, False]


def test_repeated_spellings_never_multiply_rows(spark):
    table = lambda *rows: spark.createDataFrame(list(rows), "delivered string, corrected string")
    kept = one_value_per_key(table(("Old", "New"), ("Old", "New"), (None, "X"), ("Gone", None)), "delivered", "corrected")
    assert sorted(map(tuple, kept.collect()), key=str) == [("Gone", None), ("Old", "New")]
    with pytest.raises(Exception, match="several values of corrected for Old"):
        one_value_per_key(table(("Old", "New"), ("Old", "Other")), "delivered", "corrected").collect()
