"""The four factor classes of the flood-risk model: hazard, exposure, response, vulnerability.

Each ``*_scores`` function takes the current panel and adds its factor's
columns, so the factors of one month compose on one DataFrame without
joins.  Vulnerability is the exception: its frontier-efficiency job
returns a keyed table that is joined back once.  The query functions of
the form ``name(spark, root)`` read the tables under ``root``, write the
factor table to the shared work folder and return it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpanel.functions.rowwise import round_half_even, row_mean, row_sum, safe_divide, strict_sum
from riskpanel.operators.breaks import natural_breaks
from riskpanel.operators.classify import assign_breaks, equal_frequency_bins, quantile_bands, sigma_bands
from riskpanel.operators.frontier import DEFAULT_BLOCK, efficiency
from riskpanel.operators.grouping import attach, with_group_stats
from riskpanel.operators.rank import fiscal_cumsum
from riskpanel.operators.scale import minmax_scale, zscore
from riskpanel.session import fresh_path, materialize
from riskpanel.sources.panel import load_current_panel, with_fiscal_year
from riskpanel.sources.tables import write_table

KEYS = ["object_id", "timeperiod"]

# Hazard variables, each taken as ln(1 + x) and standardised per month.
HAZARD_VARS = [
    "inundation_intensity_mean_nonzero",
    "inundation_intensity_sum",
    "drainage_density",
    "mean_rain",
    "max_rain",
]
# Quantiles of the monthly hazard score that cut it into five classes.
HAZARD_PROBS = [0.35, 0.60, 0.80, 0.95]

# Exposure variables, min-max scaled per month and summed.
EXPOSURE_VARS = ["sum_population", "total_hhd"]

# Spend columns whose fiscal-year running totals measure government response.
RESPONSE_VARS = ["total_tender_awarded_value", "sdrf_sanctions_awarded_value", "sdrf_tenders_awarded_value"]

# Spend columns that get fiscal-year running totals on the unit risk table.
CUMSUM_VARS = [
    "others_tenders_awarded_value",
    "total_tender_awarded_value",
    "sdrf_tenders_awarded_value",
    "preparedness_measures_tenders_awarded_value",
    "immediate_measures_tenders_awarded_value",
    "sdrf_sanctions_awarded_value",
]

# Rates feeding vulnerability: numerator -> denominator.
RATES = {
    "human_live_lost": "sum_population",
    "population_affected_total": "sum_population",
    "total_animal_affected": "sum_population",
    "total_house_fully_damaged": "sum_population",
    "crop_area": "net_sown_area_in_hac",
    "embankments_affected": "rc_area",
    "roads": "rc_area",
    "bridge": "rc_area",
    "schools_count": "rc_area",
    "health_centres_count": "rc_area",
    "rail_length": "rc_area",
    "road_length": "rc_area",
    "sum_aged_population": "rc_area",
    "embankment_breached": "rc_area",
    "net_sown_area_in_hac": "rc_area",
}

# The six damage rates: they form the land-and-damage score and are the DEA outputs.
DAMAGE_RATES = [
    "human_live_lost_rate",
    "population_affected_total_rate",
    "crop_area_rate",
    "embankments_affected_rate",
    "roads_rate",
    "bridge_rate",
]
# Threshold above which a damage rate marks the row as damaged.
DAMAGE_THRESHOLD = 0.0001

# DEA inputs in order, and which are inverted (resilience) or damage-weighted.
VULNERABILITY_INPUTS = [
    "schools_count_rate",
    "health_centres_count_rate",
    "rail_length_rate",
    "road_length_rate",
    "avg_electricity",
    "rc_piped_hhds_pct",
    "rc_nosanitation_hhds_pct",
    "sum_aged_population_rate",
    "embankment_breached_rate",
    "mean_sex_ratio",
    "net_sown_area_in_hac_rate",
]
INVERTED_INPUTS = VULNERABILITY_INPUTS[:6]
WEIGHTED_INPUTS = ["rc_nosanitation_hhds_pct", "sum_aged_population_rate", "embankment_breached_rate"]
VULNERABILITY_OUTPUTS = DAMAGE_RATES


def _write(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return write_table(df, fresh_path(spark, name))


# ---------------------------------------------------------------- hazard


def hazard_scores(panel: DataFrame, approx_accuracy: int | None = None, log: bool = True, standardise: bool = True) -> DataFrame:
    """Adds ``flood_hazard_float`` (mean of the month's z-scores) and ``flood_hazard`` (1-5)."""
    work = zscore(panel, HAZARD_VARS, log=log, standardise=standardise, suffix="_hz")
    work = work.withColumn("flood_hazard_float", row_mean([f"{c}_hz" for c in HAZARD_VARS]))
    work = quantile_bands(work, {"flood_hazard_float": "flood_hazard"}, HAZARD_PROBS, approx_accuracy=approx_accuracy)
    return work.drop(*[f"{c}_hz" for c in HAZARD_VARS])


def hazard_factor(spark: SparkSession, root: str) -> DataFrame:
    """Hazard per unit-month from five logged, standardised variables, in five quantile classes."""
    panel = load_current_panel(spark, root, HAZARD_VARS)
    out = hazard_scores(panel).select(*KEYS, "flood_hazard_float", "flood_hazard")
    return _write(spark, out, "hazard_factor")


def approx_hazard_bands(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Hazard classes with approximate monthly cut points (rank error n / accuracy).

    ``percentile_approx`` keeps a bounded sketch per month instead of every
    value, for months too large for the exact quantile buffer.
    """
    panel = load_current_panel(spark, root, HAZARD_VARS)
    return hazard_scores(panel, approx_accuracy=accuracy).select(*KEYS, "flood_hazard_float", "flood_hazard")


def hazard_quintiles_scores(panel: DataFrame) -> DataFrame:
    work = panel.withColumns({f"_l_{c}": F.when(F.col(c) > -1, F.log1p(c)) for c in HAZARD_VARS})
    work = equal_frequency_bins(work, {f"_l_{c}": f"_v_{c}" for c in HAZARD_VARS})
    work = work.withColumn("hazard_quintile_mean", row_mean([f"_v_{c}" for c in HAZARD_VARS]))
    work = work.withColumn("flood_hazard", F.rint("hazard_quintile_mean").cast("int"))
    return work.drop(*[f"_l_{c}" for c in HAZARD_VARS], *[f"_v_{c}" for c in HAZARD_VARS])


def hazard_quintiles(spark: SparkSession, root: str) -> DataFrame:
    """Archived hazard variant: monthly equal-frequency quintiles of each logged variable, averaged."""
    panel = load_current_panel(spark, root, HAZARD_VARS)
    return hazard_quintiles_scores(panel).select(*KEYS, "hazard_quintile_mean", "flood_hazard")


# Quantiles that level each logged hazard variable in the two-stage variant.
LEVEL_PROBS = [0.50, 0.75, 0.90, 0.98]


def hazard_two_stage(spark: SparkSession, root: str) -> DataFrame:
    """Archived hazard variant: level each logged variable at monthly quantiles, then class the mean level."""
    work = load_current_panel(spark, root, HAZARD_VARS)
    work = work.withColumns({f"_l_{c}": F.when(F.col(c) > -1, F.log1p(c)) for c in HAZARD_VARS})
    work = quantile_bands(work, {f"_l_{c}": f"_v_{c}" for c in HAZARD_VARS}, LEVEL_PROBS, null_class=None)
    work = work.withColumn("hazard_level_mean", row_mean([f"_v_{c}" for c in HAZARD_VARS]))
    work = quantile_bands(work, {"hazard_level_mean": "flood_hazard"}, HAZARD_PROBS)
    return work.select(*KEYS, "hazard_level_mean", "flood_hazard")


# ---------------------------------------------------------------- exposure


def exposure_scores(panel: DataFrame) -> DataFrame:
    """Adds ``exposure_score`` (sum of scaled population and households) and ``exposure`` (1-5)."""
    work = minmax_scale(panel, EXPOSURE_VARS, suffix="_ex")
    work = work.withColumn("exposure_score", row_sum([f"{c}_ex" for c in EXPOSURE_VARS]))
    work = sigma_bands(work, "exposure_score", "exposure")
    return work.drop(*[f"{c}_ex" for c in EXPOSURE_VARS])


def exposure_factor(spark: SparkSession, root: str) -> DataFrame:
    """Exposure per unit-month, cut at mean-plus-sigma bands."""
    panel = load_current_panel(spark, root, EXPOSURE_VARS)
    out = exposure_scores(panel).select(*KEYS, "exposure_score", "exposure")
    return _write(spark, out, "exposure_factor")


# ---------------------------------------------------------------- response


def running_totals(panel: DataFrame, cols=CUMSUM_VARS) -> DataFrame:
    work = panel if "financial_year" in panel.columns else with_fiscal_year(panel)
    return fiscal_cumsum(work, cols)


def response_scores(panel: DataFrame, keep_totals: bool = False) -> DataFrame:
    """Adds ``financial_year``, ``response_score`` and ``government_response`` (5 = least spend).

    Running totals already on the panel are reused, never accumulated twice.
    """
    totals = [f"{c}_fy_cumsum" for c in RESPONSE_VARS]
    missing = [c for c in RESPONSE_VARS if f"{c}_fy_cumsum" not in panel.columns]
    work = running_totals(panel, missing) if missing else panel
    work = minmax_scale(work, totals, suffix="_sc")
    work = work.withColumn("response_score", row_sum([f"{c}_sc" for c in totals]))
    work = sigma_bands(work, "response_score", "government_response", reverse=True)
    work = work.drop(*[f"{c}_sc" for c in totals])
    return work if keep_totals else work.drop(*totals)


def response_factor(spark: SparkSession, root: str) -> DataFrame:
    """Government response per unit-month from fiscal-year running spend, in reversed sigma bands."""
    panel = load_current_panel(spark, root, RESPONSE_VARS)
    out = response_scores(panel).select(*KEYS, "financial_year", "response_score", "government_response")
    return _write(spark, out, "response_factor")


def fiscal_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal-year running totals of six spend columns per unit, resetting each April."""
    panel = load_current_panel(spark, root, CUMSUM_VARS)
    out = running_totals(panel)
    return out.select(*KEYS, "financial_year", *[f"{c}_fy_cumsum" for c in CUMSUM_VARS])


def response_with_totals(spark: SparkSession, root: str) -> DataFrame:
    """Archived response variant: monthly spend kept, six running totals beside the response class."""
    panel = load_current_panel(spark, root, CUMSUM_VARS)
    work = response_scores(running_totals(panel), keep_totals=True)
    return work.select(
        *KEYS,
        *RESPONSE_VARS,
        *[f"{c}_fy_cumsum" for c in CUMSUM_VARS],
        "response_score",
        "government_response",
    )


def factor_classes(panel: DataFrame) -> DataFrame:
    """Keys, ``financial_year`` and the hazard, exposure and response scores and classes.

    Each factor is computed from the panel on its own and the narrow keyed
    results are joined, so no factor's grouped statistics sit on top of
    another's (each "statistics joined back" step reads its input twice).
    """
    hazard = hazard_scores(panel).select(*KEYS, "flood_hazard_float", "flood_hazard")
    exposure = exposure_scores(panel).select(*KEYS, "exposure_score", "exposure")
    response = response_scores(panel).select(*KEYS, "financial_year", "response_score", "government_response")
    return hazard.join(exposure, KEYS).join(response, KEYS)


# ---------------------------------------------------------------- vulnerability


def with_rates(panel: DataFrame) -> DataFrame:
    """Adds ``X_rate`` for every rate; null when a side is null or the denominator is 0."""
    return panel.withColumns({f"{num}_rate": safe_divide(num, den) for num, den in RATES.items()})


def damage_ranges(panel: DataFrame) -> DataFrame:
    """One row: the smallest and largest value of each damage rate over all months, which scale every damage score."""
    bounds = [f(c) for c in DAMAGE_RATES for f in (F.min, F.max)]
    return with_rates(panel).agg(F.array(*bounds).alias("damage_ranges"))


def damage_scores(panel: DataFrame) -> DataFrame:
    """Adds ``landd_score``, ``damaged`` and ``damage_weight`` (rates must be present).

    The six damage rates are scaled over all rows of all months, so adding a
    month can change every score.
    """
    work = minmax_scale(panel, DAMAGE_RATES, by=(), suffix="_gl")
    landd = F.lit(1.0) + strict_sum([f"{c}_gl" for c in DAMAGE_RATES])
    damaged = F.lit(False)
    for c in DAMAGE_RATES:
        damaged = damaged | F.coalesce(F.col(c) > DAMAGE_THRESHOLD, F.lit(False))
    work = work.withColumns({"landd_score": landd, "damaged": damaged})
    work = work.withColumn(
        "damage_weight", F.when(F.col("damaged"), F.col("landd_score") * F.col("landd_score")).otherwise(F.lit(1.0))
    )
    return work.drop(*[f"{c}_gl" for c in DAMAGE_RATES])


def weighted_by_log(panel: DataFrame, cols, log_weight: str) -> DataFrame:
    """Adds each column times its weight as ``_w_<column>``, relative to the month's largest such product.

    The weight is given by its logarithm, and so are the products until they
    are divided, so weights of any size neither overflow nor lose digits.
    """
    size = {c: F.when(F.col(c) != 0, F.log(F.abs(c)) + F.col(log_weight)) for c in cols}
    work = with_group_stats(panel, ["timeperiod"], {f"_top_{c}": F.max(v) for c, v in size.items()})
    scaled = {f"_w_{c}": F.when(F.col(c) == 0, F.when(F.col(log_weight).isNotNull(), 0.0)).otherwise(
        F.signum(c) * F.exp(size[c] - F.col(f"_top_{c}"))) for c in cols}
    return work.withColumns(scaled).drop(*[f"_top_{c}" for c in cols])


def dea_vectors(
    panel: DataFrame, weighted: bool = True, outputs=VULNERABILITY_OUTPUTS, digits: int | None = 8, log_weight: str | None = None
) -> DataFrame:
    """Adds ``inputs``, ``outputs`` and ``complete`` for vulnerability scoring.

    Order: damage weighting, min-max scaling per month, inversion, rounding.
    The weights are ``damage_weight``, or come from the column ``log_weight``.
    """
    outputs = list(outputs)
    cols = VULNERABILITY_INPUTS + outputs
    weighted_cols = [c for c in cols if weighted and c in WEIGHTED_INPUTS + outputs]
    work = panel.withColumns({f"_w_{c}": F.col(c) for c in cols if c not in weighted_cols})
    if log_weight:
        work = weighted_by_log(work, weighted_cols, log_weight)
    else:
        work = work.withColumns({f"_w_{c}": F.col(c) * F.col("damage_weight") for c in weighted_cols})
    work = minmax_scale(work, [f"_w_{c}" for c in cols])
    flipped = set(INVERTED_INPUTS + outputs)
    final = {}
    for c in cols:
        v = F.lit(1.0) - F.col(f"_w_{c}") if c in flipped else F.col(f"_w_{c}")
        final[f"_w_{c}"] = round_half_even(v, digits) if digits is not None else v
    work = work.withColumns(final)
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(f"_w_{c}").isNotNull()
    work = work.withColumns(
        {
            "inputs": F.array(*[F.col(f"_w_{c}") for c in VULNERABILITY_INPUTS]),
            "outputs": F.array(*[F.col(f"_w_{c}") for c in outputs]),
            "complete": complete,
        }
    )
    return work.drop(*[f"_w_{c}" for c in cols])


_VULNERABILITY_COLUMNS = sorted(set(RATES) | set(RATES.values()) | {"avg_electricity", "rc_piped_hhds_pct", "rc_nosanitation_hhds_pct", "mean_sex_ratio"})


def vulnerability_rates(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen per-head, per-sown-area and per-area rates."""
    panel = load_current_panel(spark, root, _VULNERABILITY_COLUMNS)
    return with_rates(panel).select(*KEYS, *[f"{c}_rate" for c in RATES])


def damage_weighting(spark: SparkSession, root: str) -> DataFrame:
    """Land-and-damage score of each unit-month and the weight that amplifies damaged rows."""
    panel = load_current_panel(spark, root, _VULNERABILITY_COLUMNS)
    return damage_scores(with_rates(panel)).select(*KEYS, "landd_score", "damaged", "damage_weight")


def vulnerability_inputs_table(panel: DataFrame) -> DataFrame:
    return dea_vectors(damage_scores(with_rates(panel)))


def vulnerability_dea_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Each unit-month's 11 DEA inputs and 6 outputs: rated, damage-weighted, scaled per month, inverted."""
    panel = load_current_panel(spark, root, _VULNERABILITY_COLUMNS)
    return vulnerability_inputs_table(panel).select(*KEYS, "inputs", "outputs", "complete")


def _some_positive(col: str):
    return F.exists(F.col(col), lambda v: v > 0)


def efficiency_classes(vectors: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Keyed table of the efficiency and vulnerability class of ``inputs``, ``outputs`` and ``eligible``, a written table."""
    scored = efficiency(
        vectors.select(*KEYS, "inputs", "outputs", "eligible"),
        "object_id",
        returns="crs",
        orientation="input",
        block_size=block_size,
        n_inputs=len(VULNERABILITY_INPUTS),
        n_outputs=len(VULNERABILITY_OUTPUTS),
    ).withColumn("efficiency", round_half_even("efficiency", 6))
    return natural_breaks(materialize(scored), "efficiency", "vulnerability").select(*KEYS, "efficiency", "vulnerability")


def written_vectors(vectors: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of ``dea_vectors`` with ``eligible`` and the columns to ``keep``.

    The vectors feed the block sizes, the programmes and the excluded rows;
    writing them once keeps the scaling aggregates from running per branch.
    """
    eligible = (F.col("complete") & _some_positive("inputs")).alias("eligible")
    return materialize(vectors.select(*KEYS, "inputs", "outputs", eligible, *keep), "vectors", wide=True)


def scored_vectors(vectors: DataFrame, keep: list[str], block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Efficiency and vulnerability class of every row of ``dea_vectors``, with the columns to ``keep``."""
    vec = written_vectors(vectors, keep)
    return efficiency_classes(vec, block_size).join(vec.select(*KEYS, *keep), KEYS, "right")


def vulnerability_scores(panel: DataFrame, block_size: int = DEFAULT_BLOCK, months: DataFrame | None = None) -> DataFrame:
    """Keyed table of ``efficiency``, ``landd_score`` and ``vulnerability`` (5 = least efficient).

    ``months`` names the periods to score.  The damage rates are still scaled
    over the whole panel, so these months score as in a full run.
    """
    damage = damage_scores(with_rates(panel))
    if months is not None:
        damage = damage.join(F.broadcast(months), "timeperiod", "left_semi")
    return scored_vectors(dea_vectors(damage), ["landd_score"], block_size)


def compounded_weights(damage: DataFrame) -> DataFrame:
    """Adds ``month_number``, from 1 for the first period, and ``log_weight``, which compounds from month to month.

    A damaged row weighs its land-and-damage score to the power of twice its
    month's number; other rows weigh 1.
    """
    # One row per period, so one task numbers them all.
    numbers = damage.select("timeperiod").distinct().withColumn("month_number", F.row_number().over(Window.orderBy("timeperiod")).cast("int"))
    log_weight = F.when(F.col("damaged"), 2 * F.col("month_number") * F.log("landd_score")).otherwise(0.0)
    return attach(damage, numbers, ["timeperiod"]).withColumn("log_weight", log_weight)


def vulnerability_compounded(spark: SparkSession, root: str) -> DataFrame:
    """Vulnerability with damage weights that compound from month to month, as in results released earlier."""
    panel = materialize(load_current_panel(spark, root, _VULNERABILITY_COLUMNS), "current_panel")
    weighted = compounded_weights(damage_scores(with_rates(panel)))
    out = scored_vectors(dea_vectors(weighted, log_weight="log_weight"), ["month_number", "log_weight"])
    return out.select(*KEYS, "month_number", "log_weight", "efficiency", "vulnerability")


def vulnerability_factor(spark: SparkSession, root: str) -> DataFrame:
    """Vulnerability per unit-month: monthly DEA efficiency, then reversed natural-break classes."""
    panel = load_current_panel(spark, root, _VULNERABILITY_COLUMNS)
    out = vulnerability_scores(panel).select(*KEYS, "efficiency", "landd_score", "vulnerability")
    return _write(spark, out, "vulnerability_factor")


# ---------------------------------------------------------------- single-variable classes

# Break values (mm of rain) for the fixed-break classification of maximum rainfall.
RAIN_BREAKS = [10, 25, 50, 100, 200]


def assign_rain_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Each unit-month's maximum rainfall classed by fixed break values."""
    panel = load_current_panel(spark, root, ["max_rain"])
    return assign_breaks(panel, "max_rain", "rain_break_class", RAIN_BREAKS).select(*KEYS, "rain_break_class")


def natural_break_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each unit-month's mean rainfall classed by monthly natural breaks, low rain = high class."""
    panel = load_current_panel(spark, root, ["mean_rain"])
    return natural_breaks(panel, "mean_rain", "rain_class", k_out="k_used").select(*KEYS, "rain_class", "k_used")


# ---------------------------------------------------------------- frontier queries

# Inputs and outputs of the stand-alone frontier queries.
DEA_INPUTS = ["schools_count", "health_centres_count", "road_length"]
DEA_OUTPUTS = ["sum_population", "total_hhd"]


def dea_vectors_plain(panel: DataFrame, inputs, outputs, require_output: bool = False) -> DataFrame:
    """``inputs``/``outputs`` arrays and eligibility: all values present and non-negative, some input positive."""
    cols = list(inputs) + list(outputs)
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull() & (F.col(c) >= 0)
    some_in = F.lit(False)
    for c in inputs:
        some_in = some_in | F.coalesce(F.col(c) > 0, F.lit(False))
    eligible = ok & some_in
    if require_output:
        some_out = F.lit(False)
        for c in outputs:
            some_out = some_out | F.coalesce(F.col(c) > 0, F.lit(False))
        eligible = eligible & some_out
    return panel.select(
        *KEYS,
        F.array(*[F.col(c).cast("double") for c in inputs]).alias("inputs"),
        F.array(*[F.col(c).cast("double") for c in outputs]).alias("outputs"),
        eligible.alias("eligible"),
    )


def dea_query(spark: SparkSession, root: str, returns: str, orientation: str, with_peers: bool = False) -> DataFrame:
    panel = load_current_panel(spark, root, DEA_INPUTS + DEA_OUTPUTS)
    # Every step of the frontier operator reads the vectors, so the panel is reduced to them once.
    vec = materialize(dea_vectors_plain(panel, DEA_INPUTS, DEA_OUTPUTS, require_output=(returns == "vrs" and orientation == "output")), "vectors")
    out = efficiency(
        vec, "object_id", returns=returns, orientation=orientation, with_peers=with_peers,
        n_inputs=len(DEA_INPUTS), n_outputs=len(DEA_OUTPUTS),
    )
    cols = [*KEYS, "efficiency", "status"] + (["peers"] if with_peers else [])
    return out.select(*cols)


def dea_crs_input(spark: SparkSession, root: str) -> DataFrame:
    """Constant-returns, input-oriented efficiency of every unit-month against its month."""
    return dea_query(spark, root, "crs", "input")


def dea_crs_output(spark: SparkSession, root: str) -> DataFrame:
    """Constant-returns, output-oriented efficiency."""
    return dea_query(spark, root, "crs", "output")


def dea_vrs_input(spark: SparkSession, root: str) -> DataFrame:
    """Variable-returns, input-oriented efficiency."""
    return dea_query(spark, root, "vrs", "input")


def dea_vrs_output(spark: SparkSession, root: str) -> DataFrame:
    """Variable-returns, output-oriented efficiency."""
    return dea_query(spark, root, "vrs", "output")


def dea_crs_envelopment(spark: SparkSession, root: str) -> DataFrame:
    """Constant-returns radial efficiency with the weighted mix of dominating peers."""
    return dea_query(spark, root, "crs", "input", with_peers=True)


def dea_vrs_envelopment(spark: SparkSession, root: str) -> DataFrame:
    """Variable-returns radial efficiency with a convex mix of dominating peers."""
    return dea_query(spark, root, "vrs", "input", with_peers=True)


# ---------------------------------------------------------------- archived variants

# Outputs of the archived unweighted vulnerability variant.
UNWEIGHTED_OUTPUTS = [
    "total_animal_affected_rate",
    "population_affected_total_rate",
    "crop_area_rate",
    "total_house_fully_damaged_rate",
    "embankments_affected_rate",
    "roads_rate",
    "bridge_rate",
]


def vulnerability_unweighted(spark: SparkSession, root: str) -> DataFrame:
    """Archived vulnerability variant: seven outputs, no damage weighting, no rounding, no class fallback."""
    panel = load_current_panel(spark, root, _VULNERABILITY_COLUMNS)
    vec = dea_vectors(with_rates(panel), weighted=False, outputs=UNWEIGHTED_OUTPUTS, digits=None)
    vec = vec.withColumn("eligible", F.col("complete") & _some_positive("inputs"))
    vec = materialize(vec.select(*KEYS, "inputs", "outputs", "eligible"))
    scored = efficiency(vec, "object_id", n_inputs=len(VULNERABILITY_INPUTS), n_outputs=len(UNWEIGHTED_OUTPUTS))
    scored = materialize(scored)
    classed = natural_breaks(scored, "efficiency", "vulnerability", fallback=False)
    return classed.select(*KEYS, "efficiency", "vulnerability")


# Inputs (fiscal-year running totals) and outputs of the archived response-efficiency variant.
SPEND_INPUTS = [
    "total_tender_awarded_value",
    "sopd_tenders_awarded_value",
    "sdrf_tenders_awarded_value",
    "ridf_tenders_awarded_value",
    "ltif_tenders_awarded_value",
    "cidf_tenders_awarded_value",
    "preparedness_measures_tenders_awarded_value",
    "immediate_measures_tenders_awarded_value",
    "others_tenders_awarded_value",
]
DAMAGE_OUTPUTS = [
    "total_animal_affected",
    "population_affected_total",
    "crop_area",
    "total_house_fully_damaged",
    "embankments_affected",
    "roads",
    "bridge",
]
# Value that replaces every exact zero before the programmes, as in the archived variant.
ZERO_REPLACEMENT = 999.0


def response_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Archived response variant: monthly DEA of cumulative spend against damage, zeros as 999.

    A month whose natural-break edges repeat gets class 1 throughout.
    """
    panel = load_current_panel(spark, root, SPEND_INPUTS + DAMAGE_OUTPUTS)
    work = running_totals(panel, SPEND_INPUTS)
    replaced = {
        c: F.when(F.col(src) == 0, F.lit(ZERO_REPLACEMENT)).otherwise(F.col(src))
        for c, src in [(f"_x_{c}", f"{c}_fy_cumsum") for c in SPEND_INPUTS] + [(f"_y_{c}", c) for c in DAMAGE_OUTPUTS]
    }
    work = work.withColumns(replaced)
    xs = [f"_x_{c}" for c in SPEND_INPUTS]
    ys = [f"_y_{c}" for c in DAMAGE_OUTPUTS]
    vec = materialize(dea_vectors_plain(work, xs, ys))
    scored = materialize(efficiency(vec, "object_id", n_inputs=len(xs), n_outputs=len(ys)))
    classed = natural_breaks(scored, "efficiency", "government_response", fallback=False, failed_class=1)
    return classed.select(*KEYS, "efficiency", "government_response")
