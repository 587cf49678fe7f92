"""Data audits of the raw deliveries and the current panel, and descriptive statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskpanel.functions.periods import fiscal_year, is_monsoon, is_valid_period, period_month, period_year
from riskpanel.operators.ranges import exact_quantiles
from riskpanel.plans.factors import KEYS, hazard_scores, HAZARD_VARS
from riskpanel.session import materialize
from riskpanel.sources.panel import (
    double_columns,
    load_current_panel,
    panel_rejects as rejects_of,
    read_raw_panel,
)
from riskpanel.sources.tables import DICTIONARY, read_table

# Days after the end of its month from which a delivery counts as late.
LATE_DAYS = 60

# Indicators summarised as histograms, and the number of equal-width bins.
HISTOGRAM_INDICATORS = ["mean_rain", "max_rain", "inundation_intensity_sum"]
HISTOGRAM_BINS = 30


def _unpivot_structs(agg: DataFrame, n: int, keys=()) -> DataFrame:
    return agg.select(*keys, F.explode(F.array(*[F.col(f"_s{i}") for i in range(n)])).alias("_s")).select(*keys, "_s.*")


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Null and NaN counts per column over every delivered row (NaN is not counted as null)."""
    raw = read_raw_panel(spark, root)
    doubles = set(double_columns(raw))
    aggs = []
    for i, c in enumerate(raw.columns):
        nans = F.count_if(F.isnan(c)) if c in doubles else F.lit(0)
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(c).isNull()).alias("nulls"),
                nans.cast("long").alias("nans"),
            ).alias(f"_s{i}")
        )
    return _unpivot_structs(raw.agg(*aggs), len(aggs))


def panel_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows rejected at load because their period is malformed."""
    return rejects_of(read_raw_panel(spark, root))


def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct units and districts reporting in each month of the current panel."""
    panel = load_current_panel(spark, root, [])
    return panel.groupBy("timeperiod").agg(
        F.count_distinct("object_id").alias("units"),
        F.count_distinct(F.substring("object_id", 1, 6)).alias("districts"),
    )


def approx_unit_counts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting units per month and district (HyperLogLog, relative error ``rsd``)."""
    panel = load_current_panel(spark, root, [])
    return panel.groupBy("timeperiod", F.substring("object_id", 1, 6).alias("district_id")).agg(
        F.approx_count_distinct("object_id", rsd).alias("units_approx")
    )


def panel_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per month: delivered rows, keys, exact repeats, restated keys and late rows."""
    raw = read_raw_panel(spark, root).select("object_id", "timeperiod", "ingested_at")
    raw = raw.filter(is_valid_period(F.col("timeperiod")))
    y, m = period_year("timeperiod"), period_month("timeperiod")
    next_start = F.make_timestamp(
        F.when(m == 12, y + 1).otherwise(y), F.when(m == 12, F.lit(1)).otherwise(m + 1), F.lit(1),
        F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"),
    )
    late = F.unix_seconds(F.col("ingested_at")) >= F.unix_seconds(next_start) + F.lit(LATE_DAYS * 86400)
    per_key = raw.groupBy("timeperiod", "object_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("ingested_at").alias("_versions"),
        F.count_if(late).alias("_late"),
    )
    return per_key.groupBy("timeperiod").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        (F.sum("_rows") - F.sum("_versions")).cast("long").alias("repeated_rows"),
        F.count_if(F.col("_versions") >= 2).alias("restated_keys"),
        F.sum("_late").cast("long").alias("late_rows"),
    )


def period_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid periods with their fiscal year, calendar month and monsoon flag."""
    raw = read_raw_panel(spark, root).select("timeperiod").filter(is_valid_period(F.col("timeperiod"))).distinct()
    return raw.select(
        "timeperiod",
        fiscal_year(F.col("timeperiod")).alias("financial_year"),
        period_month("timeperiod").alias("month_number"),
        is_monsoon(F.col("timeperiod")).alias("monsoon"),
    )


def export_name(name: str) -> str:
    """Export spelling of a column name: lower case, ``_`` and space turned into ``-``."""
    return name.lower().replace("_", "-").replace(" ", "-")


def export_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Kebab-case export names of the panel columns, flagging names that collide."""
    cols = read_raw_panel(spark, root).columns
    names = spark.createDataFrame(
        [(i + 1, c, export_name(c)) for i, c in enumerate(cols)], "position int, column_name string, export_name string"
    )
    counts = names.groupBy("export_name").agg(F.count(F.lit(1)).alias("_n"))
    out = names.join(counts, "export_name").withColumn("collides", F.col("_n") > 1)
    return out.select("position", "column_name", "export_name", "collides")


def dictionary_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Panel column names and dictionary slugs found on one side only."""
    cols = read_raw_panel(spark, root).columns
    panel = spark.createDataFrame([(c.lower().replace("_", "-"),) for c in cols], "name string").distinct()
    slugs = read_table(spark, root, DICTIONARY).select(F.col("indicator_slug").alias("name")).distinct()
    only_panel = panel.join(slugs, "name", "left_anti").withColumn("side", F.lit("panel_only"))
    only_dict = slugs.join(panel, "name", "left_anti").withColumn("side", F.lit("dictionary_only"))
    return only_panel.unionByName(only_dict)


def describe_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, max and adjusted skew of every numeric indicator.

    The panel is unpivoted to (indicator, value) and grouped by indicator:
    a handful of aggregates that aggregate partially to one row per
    indicator per task, instead of one very wide aggregate over every column.
    """
    panel = load_current_panel(spark, root)
    doubles = [f.name for f in panel.schema.fields if isinstance(f.dataType, DoubleType)]
    long = panel.unpivot(KEYS, doubles, "indicator", "value")
    stats = long.groupBy("indicator").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.skewness("value").alias("_g1"),
    )
    n = F.col("n").cast("double")  # products of counts would overflow a long
    adj = F.sqrt(n * (n - 1)) / (n - 2)
    skew = (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.col("min") == F.col("max"), F.lit(0.0))
        .otherwise(F.col("_g1") * F.when(n >= 3, adj))
    )
    return stats.select("indicator", n.cast("long").alias("n"), "mean", "stddev", "min", "max", skew.alias("skew"))


def indicator_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histograms (30 bins, empty bins included) and the median per indicator."""
    panel = load_current_panel(spark, root, HISTOGRAM_INDICATORS)
    k = HISTOGRAM_BINS
    long = panel.unpivot(KEYS, HISTOGRAM_INDICATORS, "indicator", "value").filter(F.col("value").isNotNull())
    quantiles = exact_quantiles(long, ["value"], [0.0, 0.5, 1.0], ["indicator"])
    stats = quantiles.select("indicator", *[F.col("_q_value")[i].alias(n) for i, n in enumerate(("_mn", "median", "_mx"))])
    width = (F.col("_mx") - F.col("_mn")) / F.lit(float(k))

    def lower(b):
        return F.col("_mn") + (b - F.lit(1)).cast("double") * width

    def upper(b):
        return F.col("_mn") + b.cast("double") * width

    work = long.join(F.broadcast(stats), "indicator")
    guess = F.least(F.greatest(F.floor((F.col("value") - F.col("_mn")) / width) + 1, F.lit(1)), F.lit(k)).cast("int")
    b0 = F.when(F.col("_mx") == F.col("_mn"), F.lit(1)).otherwise(guess)
    work = work.withColumn("_b", b0)
    # Settle values that floating-point division put next to their true bin.
    work = work.withColumn(
        "_b",
        F.when((F.col("_mx") != F.col("_mn")) & (F.col("_b") > 1) & (F.col("value") < lower(F.col("_b"))), F.col("_b") - 1)
        .when((F.col("_mx") != F.col("_mn")) & (F.col("_b") < k) & (F.col("value") >= upper(F.col("_b"))), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    )
    counts = work.groupBy("indicator", "_b").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("_b"))
    out = grid.join(counts, ["indicator", "_b"], "left")
    const = F.col("_mx") == F.col("_mn")
    return out.select(
        "indicator",
        F.col("_b").cast("int").alias("bin"),
        F.when(const, F.col("_mn")).otherwise(lower(F.col("_b"))).alias("lower"),
        F.when(const, F.col("_mn")).otherwise(upper(F.col("_b"))).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "median",
    )


# ---------------------------------------------------------------- hazard class checks


def _hazard(spark: SparkSession, root: str) -> DataFrame:
    return hazard_scores(load_current_panel(spark, root, HAZARD_VARS))


def class_distribution(spark: SparkSession, root: str, classes=(1, 2, 3, 4, 5)) -> DataFrame:
    """Rows and share of each hazard class over the whole scored panel, empty classes included."""
    scored = _hazard(spark, root)
    counts = scored.groupBy("flood_hazard").agg(F.count(F.lit(1)).alias("rows"))
    total = scored.agg(F.count(F.lit(1)).alias("_total"))
    grid = spark.createDataFrame([(c,) for c in classes], "flood_hazard int")
    out = grid.join(counts, "flood_hazard", "left").withColumn("_g", F.lit(0)).join(F.broadcast(total.withColumn("_g", F.lit(0))), "_g")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return out.select("flood_hazard", rows.alias("rows"), (F.lit(100.0) * rows / F.col("_total")).alias("pct"))


def validate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Per month: all five classes present, all within 1-5, lowest class more common than highest, none missing."""
    scored = _hazard(spark, root)
    per = scored.groupBy("timeperiod", "flood_hazard").agg(F.count(F.lit(1)).alias("_n"))
    present = per.filter(F.col("flood_hazard").isNotNull())
    checks = present.groupBy("timeperiod").agg(
        F.count_distinct(F.when(F.col("flood_hazard").between(1, 5), F.col("flood_hazard"))).alias("_k"),
        F.bool_and(F.col("flood_hazard").between(1, 5)).alias("in_range"),
        F.min_by("_n", "flood_hazard").alias("_low"),
        F.max_by("_n", "flood_hazard").alias("_high"),
        F.count(F.lit(1)).alias("_classes"),
    )
    missing = per.groupBy("timeperiod").agg(F.count_if(F.col("flood_hazard").isNull()).alias("_missing"))
    out = missing.join(checks, "timeperiod", "left")
    return out.select(
        "timeperiod",
        F.coalesce(F.col("_k") == 5, F.lit(False)).alias("all_present"),
        F.coalesce(F.col("in_range"), F.lit(True)).alias("in_range"),
        F.coalesce((F.col("_classes") > 1) & (F.col("_low") > F.col("_high")), F.lit(False)).alias("lowest_larger"),
        (F.col("_missing") == 0).alias("none_missing"),
    )


def class_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of the hazard score per hazard class: quartiles, whiskers, outliers."""
    scored = _hazard(spark, root).filter(F.col("flood_hazard_float").isNotNull())
    scored = materialize(scored.select("flood_hazard", "flood_hazard_float"), "scored_hazard")
    quartiles = exact_quantiles(scored, ["flood_hazard_float"], [0.25, 0.5, 0.75], ["flood_hazard"])
    q = quartiles.select("flood_hazard", *[F.col("_q_flood_hazard_float")[i].alias(n) for i, n in enumerate(("q1", "median", "q3"))])
    # One row per class.
    work = scored.join(F.broadcast(q), "flood_hazard")
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col("flood_hazard_float")
    box = work.groupBy("flood_hazard").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.count_if((v < lo) | (v > hi)).alias("outliers"),
    )
    out = q.join(box, "flood_hazard")
    return out.select(
        F.col("flood_hazard").cast("int").alias("flood_hazard"), F.col("n").cast("long").alias("n"), "q1", "median", "q3",
        "whisker_low", "whisker_high", F.col("outliers").cast("long").alias("outliers"),
    )
