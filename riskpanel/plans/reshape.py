"""Long and wide forms of the panel, and condition-list filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.periods import fiscal_year
from riskpanel.operators.rank import rank_large_groups, to_long, to_wide
from riskpanel.plans.factors import HAZARD_VARS, KEYS, factor_classes
from riskpanel.session import materialize
from riskpanel.sources.panel import load_current_panel, with_district_id


def panel_to_long(spark: SparkSession, root: str) -> DataFrame:
    """The hazard variables of the current panel, one row per unit, month and variable."""
    panel = load_current_panel(spark, root, HAZARD_VARS)
    panel = panel.withColumn("financial_year", fiscal_year(F.col("timeperiod")))
    return to_long(panel, KEYS + ["financial_year"], HAZARD_VARS)


def long_to_wide(spark: SparkSession, root: str) -> DataFrame:
    """The long hazard form pivoted back to one column per variable; a repeated cell fails the job."""
    long = panel_to_long(spark, root)
    return to_wide(long, KEYS, "factor", "score", HAZARD_VARS)


# Most columns a transposed sheet may have, its keys included: the column limit of common spreadsheets.
MAX_SHEET_COLUMNS = 16384


def transpose_units(scores: DataFrame, units: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """One row per month and factor, one column per listed unit.

    The unit list is explicit: a column per unit only works for a bounded
    set of units, so the caller names them.  Each (month, factor, unit)
    cell comes from one current row, so Spark's pivot aggregate (one
    shuffle on month and factor, partially aggregated) takes its only value.
    """
    long = to_long(scores, KEYS, list(value_cols))
    return long.groupBy("timeperiod", "factor").pivot("object_id", list(units)).agg(F.first("score"))


def transpose_in_sheets(scores: DataFrame, value_cols: Sequence[str], width: int = MAX_SHEET_COLUMNS - 3) -> DataFrame:
    """Every unit in a column of a numbered sheet: one row per sheet, month and factor.

    Units take the columns ``unit_1`` to ``unit_<width>`` of sheet 1 in the
    order of their ids, then those of sheet 2, and so on.  ``units`` lists the
    ids that head the columns of the row's sheet.
    """
    units = scores.select("object_id").distinct().withColumn("_all", F.lit(0))
    place = F.col("_rank") - 1
    placed = materialize(rank_large_groups(units, [], "_all", "object_id", "_rank").select(
        "object_id", (F.floor(place / width) + 1).cast("int").alias("sheet"), (place % width + 1).alias("_column")), "sheet-places")
    heads = placed.groupBy("sheet").agg(F.sort_array(F.collect_list(F.struct("_column", "object_id"))).alias("_heads"))
    columns = range(1, (placed.agg(F.max("_column")).first()[0] or 0) + 1)
    # A sheet's row is wide even when few of its cells are filled, so its cells meet in one task before it is built.
    long = to_long(scores, KEYS, list(value_cols)).join(placed, "object_id").repartition("sheet", "timeperiod", "factor")
    wide = long.groupBy("sheet", "timeperiod", "factor").pivot("_column", list(columns)).agg(F.first("score")) if columns else long
    named = [F.col(str(i)).alias(f"unit_{i}") for i in columns]
    return wide.join(heads, "sheet").select("sheet", "timeperiod", "factor", *named, F.col("_heads.object_id").alias("units"))


def unit_transpose(spark: SparkSession, root: str, units: Sequence[str] | None = None) -> DataFrame:
    """Factor scores with one column per unit, for spreadsheet export.

    Without an explicit list, every scored unit gets a column on a numbered sheet.
    """
    cols = sorted(set(HAZARD_VARS) | {"sum_population", "total_hhd", "total_tender_awarded_value", "sdrf_sanctions_awarded_value", "sdrf_tenders_awarded_value"})
    panel = load_current_panel(spark, root, cols)
    scores = factor_classes(panel)
    scores = scores.select(*KEYS, "flood_hazard_float", "exposure_score", "response_score")
    values = ["flood_hazard_float", "exposure_score", "response_score"]
    if units is None:
        return transpose_in_sheets(materialize(scores, "sheet-scores"), values)
    return transpose_units(scores, units, values)


def condition(col: str, op: str, value) -> Column:
    """One filter condition with pandas' null handling: ``!=`` and ``not in`` keep missing values."""
    c = F.col(col)
    if op == "==":
        return c == value
    if op == "!=":
        return (c != value) | c.isNull()
    if op == ">":
        return c > value
    if op == "<":
        return c < value
    if op == ">=":
        return c >= value
    if op == "<=":
        return c <= value
    if op == "in":
        return c.isin(list(value))
    if op == "not in":
        return (~c.isin(list(value))) | c.isNull()
    raise ValueError(f"unknown operator {op}")


def filter_by(df: DataFrame, conditions: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Rows meeting every condition; a comparison that is null counts as failed."""
    keep = F.lit(True)
    for col, op, value in conditions:
        keep = keep & F.coalesce(condition(col, op, value), F.lit(False))
    return df.filter(keep)


# Conditions of the sample unit-month selection.
SAMPLE_CONDITIONS = [
    ("inundation_pct", ">", 0.05),
    ("human_live_lost", "!=", 0),
    ("district_id", "not in", ("27-301", "27-308")),
]


def unit_month_filter(spark: SparkSession, root: str) -> DataFrame:
    """Current unit-months selected by a list of ANDed conditions."""
    panel = with_district_id(load_current_panel(spark, root, ["inundation_pct", "human_live_lost"]))
    return filter_by(panel, SAMPLE_CONDITIONS).select(*KEYS, "inundation_pct", "human_live_lost", "district_id")
