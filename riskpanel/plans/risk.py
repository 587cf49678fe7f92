"""Composite unit risk: monthly TOPSIS on the factor classes, binned into five risk classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpanel.functions.periods import period_month, period_year
from riskpanel.operators.classify import equal_width_bins
from riskpanel.operators.frontier import DEFAULT_BLOCK
from riskpanel.operators.grouping import with_group_stats, written_stats
from riskpanel.operators.rank import rank_large_groups
from riskpanel.operators.topsis import topsis
from riskpanel.plans import factors as fx
from riskpanel.session import materialize
from riskpanel.sources.panel import load_current_panel

KEYS = fx.KEYS

# Criteria of the composite score: (class column, weight, benefit criterion).
RISK_CRITERIA = [
    ("flood_hazard", 4.0, True),
    ("exposure", 1.0, True),
    ("vulnerability", 2.0, True),
    ("government_response", 2.0, True),
]

# Criteria of the three-factor score that needs no frontier analysis.
THREE_FACTOR_CRITERIA = [
    ("flood_hazard", 4.0, True),
    ("exposure", 1.0, True),
    ("government_response", 2.0, True),
]

# Damage totals that district analyses read from the unit risk table.
DAMAGE_TOTALS = [
    "inundation_intensity_sum", "total_animal_affected", "population_affected_total", "crop_area",
    "total_house_fully_damaged", "human_live_lost", "roads", "bridge", "embankment_breached",
]

FACTOR_COLUMNS = sorted(
    set(fx.HAZARD_VARS) | set(fx.EXPOSURE_VARS) | set(fx.CUMSUM_VARS) | set(fx._VULNERABILITY_COLUMNS)
    | set(DAMAGE_TOTALS)
)


def score_risk(df: DataFrame, criteria=RISK_CRITERIA) -> DataFrame:
    """Adds ``topsis_score`` and ``risk_score`` (five equal-width classes of the month's scores)."""
    work = topsis(df, criteria)
    return equal_width_bins(work, "topsis_score", "risk_score")


def unit_scores(panel: DataFrame, block_size: int = DEFAULT_BLOCK, keep: Sequence[str] = ()) -> DataFrame:
    """The four factors, their diagnostics and the composite score of every unit-month, with the panel's columns to ``keep``.

    ``panel`` should be a written table, since every factor reads it.  Hazard,
    exposure and damage need no more than monthly statistics beside a row, so
    they are added to the panel's rows as these are read.  Only running totals
    and efficiency come from other tables, and one write joins all of them.
    The composite score is worked out as that table is read.
    """
    vulnerability = fx.efficiency_classes(fx.written_vectors(fx.vulnerability_inputs_table(panel)), block_size)
    totals = [f"{c}_fy_cumsum" for c in fx.CUMSUM_VARS]
    spend = fx.running_totals(panel.select(*KEYS, *fx.CUMSUM_VARS)).select(*KEYS, "financial_year", *totals)
    with written_stats():
        response = fx.response_scores(materialize(spend, "running_totals"), keep_totals=True)
        # The columns to keep travel as one value, so no step copies them one by one.
        rows = panel.withColumn("_kept", F.struct(*keep)) if keep else panel
        rows = fx.hazard_scores(fx.exposure_scores(fx.damage_scores(fx.with_rates(rows)))).select(
            *KEYS, *["_kept"][:len(keep)], "flood_hazard_float", "flood_hazard", "exposure_score", "exposure", "landd_score")
        factors = rows.join(response, KEYS, "left").join(vulnerability, KEYS, "left")
        factors = factors.select(*KEYS, *[f"_kept.{c}" for c in keep], *[c for c in factors.columns if c not in (*KEYS, "_kept")])
        return score_risk(materialize(factors, "unit_factors", wide=True))


def unit_risk(panel: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """The unit risk table: the written ``panel`` with the scores of ``unit_scores`` beside its indicators."""
    return unit_scores(panel, block_size, [c for c in panel.columns if c not in KEYS])


def unit_risk_table(spark: SparkSession, root: str, all_columns: bool = False) -> DataFrame:
    """Builds the unit risk table from the tables under ``root``.

    By default only the columns the factors need are read; ``all_columns``
    carries every panel indicator through, for publication.
    """
    panel = load_current_panel(spark, root, None if all_columns else FACTOR_COLUMNS)
    return unit_risk(materialize(panel, "current_panel", wide=True))


def composite_risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Four factor classes combined per month by weighted TOPSIS and binned into five risk classes."""
    panel = materialize(load_current_panel(spark, root, FACTOR_COLUMNS), "current_panel", wide=True)
    return unit_scores(panel).select(*KEYS, "topsis_score", "risk_score")


def topsis_three_factor_risk(spark: SparkSession, root: str) -> DataFrame:
    """Monthly TOPSIS on hazard, exposure and response classes, its five classes and the monthly rank."""
    cols = sorted(set(fx.HAZARD_VARS) | set(fx.EXPOSURE_VARS) | set(fx.RESPONSE_VARS))
    panel = materialize(load_current_panel(spark, root, cols), "current_panel")
    hazard = fx.hazard_scores(panel).select(*KEYS, "flood_hazard")
    exposure = fx.exposure_scores(panel).select(*KEYS, "exposure")
    response = fx.response_scores(panel).select(*KEYS, "government_response")
    classes = materialize(hazard.join(exposure, KEYS).join(response, KEYS), "unit_classes")
    work = score_risk(classes, THREE_FACTOR_CRITERIA)
    work = rank_large_groups(work, ["timeperiod"], "topsis_score", "object_id", "risk_rank")
    return work.select(*KEYS, "topsis_score", "risk_score", "risk_rank")


def spells(scored: DataFrame) -> DataFrame:
    """Unbroken runs of calendar months in which a unit is in the two highest risk classes.

    ``scored`` has one row per unit-month with ``risk_score`` and
    ``population_affected_total``.  A missing month or score ends a spell.
    ``ongoing`` spells reach the latest month of any unit.
    """
    month = period_year("timeperiod") * 12 + period_month("timeperiod")
    high = with_group_stats(scored, [], {"latest": F.max("timeperiod")}).where("risk_score >= 4").withColumn("month", month)
    # Within a spell the month and its place among the unit's high months grow together.
    place = F.row_number().over(Window.partitionBy("object_id").orderBy("month"))
    found = high.withColumn("spell", F.col("month") - place).groupBy("object_id", "spell").agg(
        F.min("timeperiod").alias("first_period"), F.max("timeperiod").alias("last_period"), F.count("*").cast("int").alias("months"),
        F.count_if(F.col("risk_score") == 5).cast("int").alias("peak_months"),
        F.coalesce(F.sum("population_affected_total"), F.lit(0.0)).alias("people_affected"),
        (F.max("timeperiod") == F.max("latest")).alias("ongoing"),
    )
    return found.drop("spell")


def high_risk_spells(spark: SparkSession, root: str) -> DataFrame:
    """Where high flood risk persists: each unit's spells in the two highest classes, and the people affected."""
    return spells(unit_risk_table(spark, root).select(*KEYS, "risk_score", "population_affected_total"))
