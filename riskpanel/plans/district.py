"""District-level views: impact index, fiscal summaries, leaderboards, profiles and roll-ups.

Districts are identified by the first six characters of the unit id, so
misspelt or missing district names never split a district.  Names come
from the district lookup, which is a small dimension that the planner
broadcasts by its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.periods import fiscal_year, is_monsoon
from riskpanel.functions.rowwise import round_half_even, row_sum
from riskpanel.operators.classify import equal_width_bins, equal_width_bins_many
from riskpanel.operators.rank import rank_desc, top_k
from riskpanel.operators.scale import minmax_scale
from riskpanel.plans import factors as fx
from riskpanel.plans.audit import export_name
from riskpanel.plans.risk import unit_risk_table
from riskpanel.session import materialize
from riskpanel.sources.panel import load_current_panel, with_district_id
from riskpanel.sources.tables import read_csv_table, read_lookup

# Inundation and damage totals whose monthly scaled sum is the flood impact index.
IMPACT_VARS = [
    "inundation_intensity_sum",
    "total_animal_affected",
    "population_affected_total",
    "crop_area",
    "total_house_fully_damaged",
    "human_live_lost",
    "roads",
    "bridge",
    "embankment_breached",
]

# Name fragments that mark an indicator as an amount to be summed (others are averaged).
SUM_KEYWORDS = [
    "value", "amount", "total", "sum", "fund", "tender", "expenditure", "damage", "lost",
    "affected", "area", "count", "length", "house", "crop", "inundation", "roads", "bridge", "embankment",
]

# Indicators correlated with district-month sanctions in the sweep (besides the impact index).
SWEEP_INDICATORS = [
    "inundation_intensity_sum", "total_animal_affected", "population_affected_total", "crop_area",
    "total_house_fully_damaged", "human_live_lost", "roads", "bridge", "embankment_breached",
    "total_animal_washed_away", "embankments_affected", "sum_rain", "relief_camps", "relief_centers",
    "relief_inmates", "mean_sex_ratio", "sum_population", "net_sown_area_in_hac", "avg_electricity",
    "avg_tele", "rc_piped_hhds_pct", "rc_nosanitation_hhds_pct", "total_hhd", "distance_from_river",
]


def name_rule(name: str) -> str:
    """``sum`` when the indicator name signals an amount, else ``mean``."""
    return "sum" if any(k in name for k in SUM_KEYWORDS) else "mean"


def rule_aggregate(col: str, rule: str):
    if rule == "sum":
        return F.coalesce(F.sum(col), F.lit(0.0))
    if rule == "mean":
        return F.avg(col)
    if rule == "max":
        return F.max(col)
    if rule == "min":
        return F.min(col)
    if rule == "first":
        return F.first(col, ignorenulls=True)
    raise ValueError(f"unknown roll-up rule {rule}")


def with_district_name(df: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    return df.join(read_lookup(spark, root), "district_id", "left")


# ---------------------------------------------------------------- impact and district-months


def impact_scores(panel: DataFrame) -> DataFrame:
    """Per (district_id, timeperiod): the flood impact index from nine scaled totals."""
    work = with_district_id(panel)
    sums = work.groupBy("district_id", "timeperiod").agg(*[rule_aggregate(c, "sum").alias(c) for c in IMPACT_VARS])
    scaled = minmax_scale(sums, IMPACT_VARS, suffix="_sc")
    return scaled.select(
        "district_id", "timeperiod", row_sum([f"{c}_sc" for c in IMPACT_VARS]).alias("flood_impact_index")
    )


def impact_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly flood impact index per district."""
    panel = load_current_panel(spark, root, IMPACT_VARS)
    out = with_district_name(impact_scores(panel), spark, root)
    return out.select("district_id", "district", "timeperiod", "flood_impact_index")


def district_months(risk: DataFrame) -> DataFrame:
    """Per (district_id, timeperiod): sanctions, tenders, impact and mean unit risk, with the fiscal year.

    Sanctions are a district value repeated on unit rows, so they roll up by maximum.
    """
    work = with_district_id(risk)
    agg = work.groupBy("district_id", "timeperiod").agg(
        F.max("sdrf_sanctions_awarded_value").alias("sanctions"),
        rule_aggregate("total_tender_awarded_value", "sum").alias("tenders"),
        F.avg("topsis_score").alias("risk"),
    )
    impact = impact_scores(risk)
    out = agg.join(impact, ["district_id", "timeperiod"], "left")
    return out.withColumn("financial_year", fiscal_year(F.col("timeperiod")))


def summarise_years(months: DataFrame) -> DataFrame:
    """One row per (financial_year, district_id) of district-month rows."""
    return months.groupBy("financial_year", "district_id").agg(
        rule_aggregate("sanctions", "sum").alias("sanctions_total"),
        rule_aggregate("tenders", "sum").alias("tenders_total"),
        F.avg("flood_impact_index").alias("mean_impact"),
        F.avg("risk").alias("mean_risk"),
        F.avg(F.when(is_monsoon(F.col("timeperiod")), F.col("risk"))).alias("monsoon_risk"),
        F.count(F.lit(1)).alias("months"),
    )


def district_month_table(spark: SparkSession, root: str) -> DataFrame:
    return materialize(district_months(unit_risk_table(spark, root)), "district_months")


def fiscal_summary_table(spark: SparkSession, root: str) -> DataFrame:
    return summarise_years(district_month_table(spark, root))


def fiscal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each district's fiscal year: sanctions and tenders totals, mean impact and risk, monsoon risk, months."""
    return fiscal_summary_table(spark, root).select(
        "financial_year", "district_id", "sanctions_total", "tenders_total", "mean_impact", "mean_risk",
        "monsoon_risk", "months",
    )


def district_risk_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Districts ranked within each fiscal year by mean risk, with sanctions and tenders beside it."""
    years = fiscal_summary_table(spark, root)
    ranked = rank_desc(years, "mean_risk", "district_id", "risk_rank", by=["financial_year"])
    return ranked.select("financial_year", "district_id", "mean_risk", "sanctions_total", "tenders_total", "risk_rank")


# ---------------------------------------------------------------- rankings and profiles


def district_mean_risk(risk: DataFrame) -> DataFrame:
    return with_district_id(risk).groupBy("district_id").agg(F.avg("topsis_score").alias("mean_risk"))


def district_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Districts ranked by mean risk, deaths, crop loss and tender spend over the whole period."""
    risk = unit_risk_table(spark, root)
    metrics = ["mean_risk", "human_live_lost", "crop_area", "total_tender_awarded_value"]
    per = with_district_id(risk).groupBy("district_id").agg(
        F.avg("topsis_score").alias("mean_risk"),
        *[rule_aggregate(c, "sum").alias(c) for c in metrics[1:]],
    )
    long = per.unpivot(["district_id"], metrics, "metric", "value")
    ranked = rank_desc(long, "value", "district_id", "rank", by=["metric"])
    out = with_district_name(ranked, spark, root)
    return out.select("metric", "district_id", "district", "value", "rank")


def ranking_slice(spark: SparkSession, root: str, start: int = 15, count: int = 2) -> DataFrame:
    """Places ``start`` .. ``start + count - 1`` of the district ranking by mean risk."""
    per = district_mean_risk(unit_risk_table(spark, root))
    sliced = top_k(per, "mean_risk", "district_id", count, offset=start - 1)
    return with_district_name(sliced, spark, root).select("place", "district_id", "district", "mean_risk")


def _infrastructure(df: DataFrame):
    return F.coalesce(F.col("embankment_breached"), F.lit(0.0)) + F.coalesce(F.col("roads"), F.lit(0.0)) + F.coalesce(
        F.col("bridge"), F.lit(0.0)
    )


def top_k_profile(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Profile of the ``k`` riskiest districts: sex ratio and damage totals."""
    risk = with_district_id(unit_risk_table(spark, root))
    top = top_k(district_mean_risk(risk), "mean_risk", "district_id", k)
    rows = risk.join(F.broadcast(top.select("district_id")), "district_id", "left_semi")
    prof = rows.groupBy("district_id").agg(
        F.avg("mean_sex_ratio").alias("mean_sex_ratio"),
        *[rule_aggregate(c, "sum").alias(c) for c in ["embankment_breached", "human_live_lost", "crop_area", "roads", "bridge"]],
        F.sum(_infrastructure(rows)).alias("infrastructure_damage"),
    )
    out = with_district_name(top.join(prof, "district_id", "left"), spark, root)
    return out.select(
        "place", "district_id", "district", "mean_risk", "mean_sex_ratio", "embankment_breached", "human_live_lost",
        "crop_area", "roads", "bridge", "infrastructure_damage",
    )


def top_k_profile_by_year(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each fiscal year, its ``k`` riskiest districts with deaths, crop loss and infrastructure damage."""
    risk = with_district_id(unit_risk_table(spark, root)).withColumn("financial_year", fiscal_year(F.col("timeperiod")))
    per = risk.groupBy("financial_year", "district_id").agg(
        F.avg("topsis_score").alias("mean_risk"),
        rule_aggregate("human_live_lost", "sum").alias("human_live_lost"),
        rule_aggregate("crop_area", "sum").alias("crop_area"),
        F.sum(_infrastructure(risk)).alias("infrastructure_damage"),
    )
    ranked = rank_desc(per, "mean_risk", "district_id", "place", by=["financial_year"]).filter(F.col("place") <= k)
    return ranked.select("financial_year", "place", "district_id", "mean_risk", "human_live_lost", "crop_area", "infrastructure_damage")


def seasonal_top_k(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top districts by monsoon-season mean risk, with their monsoon factor-class means."""
    risk = with_district_id(unit_risk_table(spark, root)).filter(is_monsoon(F.col("timeperiod")))
    per = risk.groupBy("district_id").agg(
        F.avg("topsis_score").alias("monsoon_risk"),
        F.avg("flood_hazard").alias("hazard_mean"),
        F.avg("exposure").alias("exposure_mean"),
        F.avg("government_response").alias("response_mean"),
    )
    return top_k(per, "monsoon_risk", "district_id", k).select(
        "place", "district_id", "monsoon_risk", "hazard_mean", "exposure_mean", "response_mean"
    )


def loss_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Districts ranked by summed unit land-and-damage scores, beside their mean risk."""
    risk = with_district_id(unit_risk_table(spark, root))
    per = risk.groupBy("district_id").agg(
        rule_aggregate("landd_score", "sum").alias("landd_total"), F.avg("topsis_score").alias("mean_risk")
    )
    ranked = rank_desc(per, "landd_total", "district_id", "rank")
    return with_district_name(ranked, spark, root).select("district_id", "district", "landd_total", "mean_risk", "rank")


# ---------------------------------------------------------------- roll-ups

# Class columns averaged per district-month and re-binned over all district-months.
CLASS_ROLLUP = [("flood_hazard", "hazard"), ("exposure", "exposure"), ("government_response", "response")]


def class_rollup(units: DataFrame, classes=CLASS_ROLLUP) -> DataFrame:
    work = with_district_id(units)
    means = work.groupBy("district_id", "timeperiod").agg(*[F.avg(c).alias(f"{n}_mean") for c, n in classes])
    return equal_width_bins_many(means, [(f"{n}_mean", f"{n}_class") for _, n in classes], by=())


def district_class_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Unit factor classes averaged per district-month and re-binned over all district-months."""
    cols = sorted(set(fx.HAZARD_VARS) | set(fx.EXPOSURE_VARS) | set(fx.RESPONSE_VARS))
    panel = load_current_panel(spark, root, cols)
    units = fx.factor_classes(panel)
    out = with_district_name(class_rollup(units), spark, root)
    return out.select(
        "district_id", "district", "timeperiod", "hazard_mean", "exposure_mean", "response_mean",
        "hazard_class", "exposure_class", "response_class",
    )


def aggregate_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Every indicator per district and fiscal year: summed when its name signals an amount, else averaged.

    The panel is unpivoted to (indicator, value) and grouped by district,
    year and indicator, so the aggregate stays a few expressions wide
    whatever the number of indicators.
    """
    panel = with_district_id(load_current_panel(spark, root))
    panel = panel.withColumn("financial_year", fiscal_year(F.col("timeperiod")))
    doubles = [f.name for f in panel.schema.fields if f.dataType.typeName() == "double"]
    rules = F.create_map(*[x for c in doubles for x in (F.lit(c), F.lit(name_rule(c)))])
    long = panel.unpivot(["district_id", "financial_year"], doubles, "indicator", "v")
    agg = long.groupBy("district_id", "financial_year", "indicator").agg(
        F.coalesce(F.sum("v"), F.lit(0.0)).alias("_sum"), F.avg("v").alias("_mean")
    )
    rule = rules[F.col("indicator")]
    value = F.when(rule == "sum", F.col("_sum")).otherwise(F.col("_mean"))
    return agg.select("district_id", "financial_year", "indicator", rule.alias("rule"), value.cast("double").alias("value"))


# Roll-up rules from unit rows to district-month rows; names as on the unit risk table.
ROLLUP_SUM = [
    "total_tender_awarded_value", "sopd_tenders_awarded_value", "sdrf_tenders_awarded_value",
    "ridf_tenders_awarded_value", "ltif_tenders_awarded_value", "cidf_tenders_awarded_value",
    "preparedness_measures_tenders_awarded_value", "immediate_measures_tenders_awarded_value",
    "others_tenders_awarded_value", "others_tenders_awarded_value_fy_cumsum",
    "total_tender_awarded_value_fy_cumsum", "sdrf_tenders_awarded_value_fy_cumsum",
    "preparedness_measures_tenders_awarded_value_fy_cumsum", "immediate_measures_tenders_awarded_value_fy_cumsum",
    "total_expenditure_value", "immediate_measures_expenditure_value", "others_expenditure_value",
    "sdrf_expenditure_value", "repair_and_restoration_expenditure_value", "total_animal_washed_away",
    "total_animal_affected", "total_house_fully_damaged", "embankments_affected", "roads", "bridge",
    "embankment_breached", "sum_population", "inundation_intensity_sum", "total_hhd", "human_live_lost",
    "sum_aged_population", "schools_count", "health_centres_count", "road_length", "rail_length", "sum_rain",
    "rc_area", "sum_young_population", "net_sown_area_in_hac", "rail_count", "population_affected_total",
    "crop_area", "relief_camps", "relief_centers", "relief_inmates",
]
ROLLUP_MEAN = [
    "rc_nosanitation_hhds_pct", "drainage_density", "inundation_pct", "inundation_intensity_mean_nonzero",
    "inundation_intensity_mean", "avg_electricity", "rc_piped_hhds_pct", "mean_sex_ratio", "mean_rain",
    "elevation_mean", "mean_ndvi", "mean_ndbi", "riverlevel_mean", "mean_cn", "slope_mean", "avg_tele",
    "distance_from_river", "water", "trees", "rangeland", "crops", "flooded_vegetation", "built_area",
    "bare_ground", "clouds", "efficiency", "topsis_score",
]
ROLLUP_FIRST = ["sdrf_sanctions_awarded_value", "sdrf_sanctions_awarded_value_fy_cumsum", "financial_year"]
ROLLUP_MAX = ["max_rain", "riverlevel_max"]
ROLLUP_MIN = ["riverlevel_min"]

# Rounding after roll-up: digits -> columns (half to even).
ROUNDING = {
    0: ["sum_aged_population", "sum_young_population", "sum_population", "rail_length", "road_length",
        "elevation_mean", "slope_mean", "crop_area"],
    1: ["avg_tele", "avg_electricity"],
    2: ["mean_sex_ratio", "inundation_intensity_mean_nonzero", "rc_piped_hhds_pct", "rc_nosanitation_hhds_pct",
        "inundation_intensity_sum", "max_rain", "mean_rain", "sum_rain"],
}


def rollup_rules() -> dict[str, str]:
    rules = {}
    for rule, cols in (("sum", ROLLUP_SUM), ("mean", ROLLUP_MEAN), ("first", ROLLUP_FIRST), ("max", ROLLUP_MAX), ("min", ROLLUP_MIN)):
        for c in cols:
            rules[c] = rule
    return rules


def rollup_indicators(units: DataFrame) -> DataFrame:
    """District-month rows by the per-column rules; ``first`` takes the first non-null in score order.

    Within a district-month the unit rows are ordered by descending score,
    then unit id, so "first" is the value of the highest-scoring unit that
    has one: ``min_by`` over that order, computed as an aggregate.
    """
    work = with_district_id(units)
    if "financial_year" not in work.columns:
        work = work.withColumn("financial_year", fiscal_year(F.col("timeperiod")))
    order = F.struct(-F.coalesce(F.col("topsis_score"), F.lit(float("-inf"))), F.col("object_id"))
    missing = sorted(set(rollup_rules()) - set(work.columns))
    if missing:
        raise ValueError(f"the roll-up needs these indicators: {', '.join(missing)}")
    aggs = []
    for c, rule in rollup_rules().items():
        if rule == "first":
            aggs.append(F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c))
        else:
            aggs.append(rule_aggregate(c, rule).alias(c))
    return work.groupBy("district_id", "timeperiod").agg(*aggs)


def round_by_rules(df: DataFrame, rules=ROUNDING) -> DataFrame:
    present = set(df.columns)
    return df.withColumns(
        {c: round_half_even(c, d) for d, cols in rules.items() for c in cols if c in present}
    )


def district_indicator_rollup(spark: SparkSession, root: str) -> DataFrame:
    """78 indicators rolled up to district-month by per-column rules, then rounded."""
    risk = unit_risk_table(spark, root, all_columns=True)
    out = round_by_rules(rollup_indicators(risk))
    return with_district_name(out, spark, root)


# Classes re-binned over all district-months on the published district rows.
PUBLISHED_CLASSES = [
    ("flood_hazard", "flood_hazard"), ("exposure", "exposure"), ("vulnerability", "vulnerability"),
    ("government_response", "government_response"), ("risk_score", "risk_score"),
]


# Published under another name than the panel's.
EXPORT_RENAMES = {"preparedness-measures-tenders-awarded-value": "restoration-measures-tenders-awarded-value"}


def to_export_names(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Kebab-case names for export; a collision between two names is an error."""
    renames = renames or {}
    new = [renames.get(export_name(c), export_name(c)) for c in df.columns]
    if len(set(new)) != len(new):
        dup = sorted({n for n in new if new.count(n) > 1})
        raise ValueError(f"export names collide: {dup}")
    return df.toDF(*new)


def publication(units: DataFrame, lookup: DataFrame) -> DataFrame:
    """Unit rows plus district-month rows in one table, told apart by ``level``."""
    districts = rollup_indicators(units)
    classes = with_district_id(units).groupBy("district_id", "timeperiod").agg(
        *[F.avg(c).alias(f"_{n}_mean") for c, n in PUBLISHED_CLASSES]
    )
    classes = equal_width_bins_many(classes, [(f"_{n}_mean", n) for _, n in PUBLISHED_CLASSES], by=())
    classes = classes.drop(*[f"_{n}_mean" for _, n in PUBLISHED_CLASSES])
    districts = districts.join(classes, ["district_id", "timeperiod"], "left").join(lookup, "district_id", "left")
    districts = districts.withColumn("level", F.lit("district")).withColumnRenamed("district_id", "object_id")
    unit_rows = units.withColumn("level", F.lit("unit"))
    both = unit_rows.unionByName(districts, allowMissingColumns=True)
    both = round_by_rules(both)
    derived = {}
    if "inundation_pct" in both.columns:
        derived["inundation_pct"] = F.col("inundation_pct") * 100.0
    if {"total_house_fully_damaged", "roads", "bridge"} <= set(both.columns):
        derived["total_infrastructure_damage"] = F.col("total_house_fully_damaged") + F.col("roads") + F.col("bridge")
    return both.withColumns(derived)


def district_publication(spark: SparkSession, root: str) -> DataFrame:
    """Unit risk rows plus district-month rows, rounded, with derived columns and kebab-case names."""
    units = unit_risk_table(spark, root, all_columns=True)
    out = publication(units, read_lookup(spark, root))
    drop = [c for c in out.columns if c in ("inputs", "outputs", "eligible", "ingested_at")]
    return to_export_names(out.drop(*drop), EXPORT_RENAMES)


def class_publication_rows(units: DataFrame, lookup: DataFrame) -> DataFrame:
    """Unit rows as scored, and district-month rows that carry nothing but the five classes.

    A district's class is the mean of its units' classes, cut into five
    equal-width classes over all district-months.
    """
    districts = class_rollup(units, PUBLISHED_CLASSES).join(lookup, "district_id", "left").select(
        F.col("district_id").alias("object_id"), "timeperiod", "district", F.lit("district").alias("level"),
        *[F.col(f"{n}_class").alias(n) for _, n in PUBLISHED_CLASSES],
    )
    return units.withColumn("level", F.lit("unit")).unionByName(districts, allowMissingColumns=True)


def class_publication(spark: SparkSession, root: str) -> DataFrame:
    """The short publication: unit risk rows, and districts with their five classes only."""
    units = unit_risk_table(spark, root, all_columns=True).drop("inputs", "outputs", "eligible", "ingested_at")
    return to_export_names(class_publication_rows(units, read_lookup(spark, root)), EXPORT_RENAMES)


def roll_up_by_dictionary(panel: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every indicator per district and month, by the rule that the indicator dictionary states for it.

    Slugs are matched to column names whatever their case and separators.
    ``first`` takes the value of the first unit, by id, that has one.  An
    indicator listed with two rules gets a row for each; one without a rule or
    with an unknown one gets a null value.
    """
    doubles = [f.name for f in panel.schema.fields if f.dataType.typeName() == "double"]
    # "Mean Rain", "mean_rain" and "mean-rain" are one name.
    slug = F.regexp_replace(F.lower(F.trim("indicator_slug")), "[ _]", "-")
    rules = dictionary.select(slug.alias("indicator"), F.lower(F.trim("district_level_aggregation")).alias("rule")).distinct()
    # Rows are rolled up before each indicator gets a row of its own, so no task sorts a row for every value.
    rolled = with_district_id(panel).groupBy("district_id", "timeperiod").agg(*[F.struct(
        F.lit(export_name(c)).alias("indicator"), rule_aggregate(c, "sum").alias("sum"), F.avg(c).alias("mean"), F.max(c).alias("max"),
        F.min(c).alias("min"), F.min_by(c, F.when(F.col(c).isNotNull(), F.col("object_id"))).alias("first")).alias(c) for c in doubles])
    stats = rolled.select("district_id", "timeperiod", F.inline(F.array(*doubles)))
    value = F.coalesce(*[F.when(F.col("rule") == r, F.col(r)) for r in ("sum", "mean", "max", "min", "first")])
    return stats.join(rules, "indicator").select("district_id", "timeperiod", "indicator", "rule", value.alias("value"))


def rollup_by_dictionary_file(spark: SparkSession, dictionary: str, root: str) -> DataFrame:
    """District-month indicators by the rules of a dictionary kept as a CSV file."""
    return roll_up_by_dictionary(load_current_panel(spark, root), read_csv_table(spark, dictionary))
