"""Next month's flood damage: how likely it is for every unit, learned from the months before.

The model is a table of damage rates.  A unit-month falls into a cell by
the season, its damage now, a year ago and over the last year, and its flood water.  A cell's
rate leans on the rate of the wider cell around it, the more so the fewer
months it has seen.  Rates come from counts, so row order changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpanel.functions.periods import fiscal_start_year, period_month, period_year
from riskpanel.operators.grouping import with_group_stats
from riskpanel.plans.factors import KEYS
from riskpanel.session import materialize
from riskpanel.sources.panel import load_current_panel

log = logging.getLogger(__name__)

DAMAGE = "population_affected_total"
WATER = "inundation_intensity_sum"

# What a cell is made of, widest first, with the number of values of each (counted from 0).
CELL = {"season": 12, "damage_now": 3, "damage_year_ago": 3, "damaged_months": 4, "water": 3}

# A cell's own months count in full; the wider cell's rate counts as this many months.
PRIOR_MONTHS = 20.0


def _known_sign(value):
    """0 unknown, 1 none, 2 some."""
    return F.when(value > 0, 2).when(value <= 0, 1).otherwise(0)


def with_outlook_cells(panel: DataFrame) -> DataFrame:
    """Each current row with its cell, the next period, whether damage followed, and whether it is held out.

    A unit has one row per month, so its history fits one window.  The rows
    that look at the latest fiscal year or beyond are held out.
    """
    rows = with_group_stats(panel.select(*KEYS, DAMAGE, WATER), [], {"latest": F.max("timeperiod")})
    rows = rows.withColumn("month", period_year("timeperiod") * 12 + period_month("timeperiod") - 1)
    history = Window.partitionBy("object_id").orderBy("month")
    following = F.max(DAMAGE).over(history.rangeBetween(1, 1))
    next_month = F.col("month") + 1
    next_period = F.format_string("%04d_%02d", F.floor(next_month / 12).cast("int"), next_month % 12 + 1)
    return rows.select(
        *KEYS, next_period.alias("next_period"), (following > 0).alias("damaged"),
        (next_month >= fiscal_start_year("latest") * 12 + 3).alias("held_out"),
        (next_month % 12).alias("season"),
        _known_sign(F.col(DAMAGE)).alias("damage_now"),
        _known_sign(F.max(DAMAGE).over(history.rangeBetween(-11, -11))).alias("damage_year_ago"),
        F.least(F.count_if(F.col(DAMAGE) > 0).over(history.rangeBetween(-11, 0)), F.lit(3)).cast("int").alias("damaged_months"),
        _known_sign(F.col(WATER)).alias("water"),
    )


def fit_damage_rates(rows: DataFrame) -> DataFrame:
    """The damage rate of every possible cell, and ``share``, the rate over all learning rows.

    Learns from the rows that are not held out and whose outcome is known;
    without any, all rates are null.
    """
    seen = rows.where("NOT held_out AND damaged IS NOT NULL").groupBy(*CELL).agg(
        F.count("*").alias("months"), F.count_if("damaged").alias("hits"))
    size, values = 1, {}
    for name, count in CELL.items():
        values[name] = (F.floor(F.col("id") / size) % count).cast("int")
        size *= count
    rates = rows.sparkSession.range(size).select(*[v.alias(name) for name, v in values.items()]).join(seen, list(CELL), "left")
    # The grid has a fixed size, so one task can add up all of it.
    everything = Window.partitionBy(F.lit(0))
    rates = rates.withColumn("share", F.try_divide(F.sum("hits").over(everything), F.sum("months").over(everything)))
    rates = rates.withColumn("probability", F.col("share"))
    for depth in range(1, len(CELL) + 1):
        wider = Window.partitionBy(*list(CELL)[:depth])
        hits, months = (F.coalesce(F.sum(c).over(wider), F.lit(0)) for c in ("hits", "months"))
        rates = rates.withColumn("probability", (hits + PRIOR_MONTHS * F.col("probability")) / (months + PRIOR_MONTHS))
    return rates.select(*CELL, "share", "probability")


def held_out_error(outlook: DataFrame) -> DataFrame:
    """Mean squared error over the held-out rows, beside that of giving every row the learned share."""
    outcome = F.col("damaged").cast("double")
    return outlook.where("held_out AND damaged IS NOT NULL").agg(
        F.count("*").alias("unit_months"),
        F.avg((F.col("probability") - outcome) ** 2).alias("model_error"),
        F.avg((F.col("share") - outcome) ** 2).alias("constant_share_error"),
    )


def damage_outlook(spark: SparkSession, root: str) -> DataFrame:
    """How likely flood damage is next month for every unit; the rates and the held-out error are stored beside it."""
    rows = materialize(with_outlook_cells(load_current_panel(spark, root, [DAMAGE, WATER])), "outlook_cells")
    rates = materialize(fit_damage_rates(rows), "damage_rates")
    outlook = rows.join(F.broadcast(rates), list(CELL), "left")
    error = materialize(held_out_error(outlook), "outlook_error").first()
    log.info("damage outlook, held-out months: %s", error.asDict())
    return outlook.select(*KEYS, "next_period", "damaged", "held_out", "probability")
