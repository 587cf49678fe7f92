"""Unit registry: id crosswalks between releases, lookup refresh and release migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.periods import strip_spaces
from riskpanel.plans.risk import composite_risk_score
from riskpanel.session import fresh_path
from riskpanel.sources.tables import CORRECTIONS, REGISTRY, RELEASE, read_feature_attributes, read_lookup, read_table, write_table

OK = "ok"
AMBIGUOUS = "ambiguous"


def crosswalk(registry: DataFrame) -> DataFrame:
    """One row per previous-release id: its current id, or null when it maps to several units."""
    rows = registry.filter(F.col("old_object_id").isNotNull())
    agg = rows.groupBy("old_object_id").agg(
        F.count_distinct("object_id").alias("candidates"), F.min("object_id").alias("_only")
    )
    return agg.select(
        "old_object_id",
        F.when(F.col("candidates") == 1, F.col("_only")).alias("object_id"),
        F.col("candidates").cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.lit(OK)).otherwise(F.lit(AMBIGUOUS)).alias("status"),
    )


def unit_id_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Previous-release unit ids mapped to current ids; ids shared by several units are flagged."""
    return crosswalk(read_table(spark, root, REGISTRY))


def refreshed_lookup(registry: DataFrame, lookup: DataFrame) -> DataFrame:
    """Districts named by the boundary attributes: the lookup name, else the most common spelling."""
    work = registry.withColumn("district_id", F.substring("object_id", 1, 6)).withColumn("_name", strip_spaces(F.col("dtname")))
    units = work.groupBy("district_id").agg(F.count(F.lit(1)).alias("units"))
    spell = work.filter(F.col("_name").isNotNull()).groupBy("district_id", "_name").agg(F.count(F.lit(1)).alias("_n"))
    top = spell.groupBy("district_id").agg(F.max("_n").alias("_top"))
    common = spell.join(top, "district_id").filter(F.col("_n") == F.col("_top")).groupBy("district_id").agg(
        F.min("_name").alias("_common")
    )
    known = lookup.select("district_id", F.col("district").alias("_known"), F.lit(True).alias("_in"))
    out = units.join(common, "district_id", "left").join(known, "district_id", "left")
    return out.select(
        "district_id",
        F.coalesce(F.col("_known"), F.col("_common")).alias("district"),
        F.col("units").cast("long").alias("units"),
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_lookup"),
    )


def lookup_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The district lookup rebuilt from the unit boundary attributes."""
    return refreshed_lookup(read_table(spark, root, REGISTRY), read_lookup(spark, root))


def one_value_per_key(table: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and ``value`` without repeated rows; two values for one key are an error, since a join would multiply rows."""
    grouped = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias("_least"), F.max(value).alias("_most"))
    clash = F.raise_error(F.concat(F.lit(f"several values of {value} for "), F.col(key))).cast("string")
    return grouped.select(key, F.when(F.col("_least") == F.col("_most"), F.col("_least")).when(F.col("_least").isNotNull(), clash).alias(value))


def migrate_release(published: DataFrame, corrections: DataFrame, registry: DataFrame, lookup: DataFrame) -> DataFrame:
    """Moves a release with unit and district rows to current ids and spellings.

    Listed old spellings of districts are corrected.  Unit rows, which have a
    headquarters name, take the current id of their old one; ids that map to
    several units or to none stay as they are.  District rows, numbered in the
    release, take the id of their district in the lookup.  ``district_code`` is
    the district part of the id, filled in by name where the id has none.
    Every row and indicator of the release is kept, once; a spelling with two
    corrections or a name with two districts is an error.
    """
    fixed = one_value_per_key(corrections, "delivered", "corrected").withColumnRenamed("delivered", "_old")
    names = one_value_per_key(lookup, "district", "district_id").select(F.col("district_id").alias("_district_id"), F.col("district").alias("_name"))
    walk = crosswalk(registry).where(F.col("status") == OK).select(F.col("old_object_id").alias("_old_id"), F.col("object_id").alias("_new_id"))
    work = published.join(fixed, F.col("district") == F.col("_old"), "left").withColumn("district", F.coalesce("corrected", "district"))
    work = work.join(names, F.col("district") == F.col("_name"), "left")
    is_unit = F.col("hq").isNotNull()
    work = work.join(walk, is_unit & (F.col("object_id") == F.col("_old_id")), "left")
    work = work.withColumn("object_id", F.coalesce(F.when(is_unit, F.col("_new_id")).otherwise(F.col("_district_id")), "object_id"))
    code = F.when(F.col("object_id").rlike(r"^[^-]+-[^-]+"), F.substring("object_id", 1, 6)).otherwise(F.col("_district_id"))
    return work.select(*published.columns, code.alias("district_code"))


def release_migration(spark: SparkSession, root: str) -> DataFrame:
    """The previous published release under current unit and district ids and spellings."""
    return migrate_release(
        read_table(spark, root, RELEASE), read_table(spark, root, CORRECTIONS), read_table(spark, root, REGISTRY), read_lookup(spark, root)
    )


def compare_releases(previous: DataFrame, new: DataFrame) -> DataFrame:
    """Units per month by what became of their risk class between two releases.

    Both have ``object_id``, ``timeperiod`` and ``risk_score``.  A unit-month
    counts once: as repeated in the previous release, found in one release
    only, unscored in one of them, or with the same, a higher or a lower class.
    """
    keys = ["object_id", "timeperiod"]
    old = previous.groupBy(*keys).agg(F.count("*").alias("n"), F.min("risk_score").alias("old"))
    both = old.join(new.select(*keys, F.col("risk_score").alias("new"), F.lit(True).alias("found")), keys, "full")
    outcome = (
        F.when(F.col("n") > 1, "repeated")
        .when(F.col("found").isNull(), "only_previous")
        .when(F.col("n").isNull(), "only_new")
        .when(F.col("old").isNull() | F.col("new").isNull(), "unscored")
        .when(F.col("new") == F.col("old"), "same")
        .when(F.col("new") > F.col("old"), "raised")
        .otherwise("lowered")
    )
    return both.groupBy("timeperiod", outcome.alias("outcome")).agg(F.count("*").alias("units"))


def release_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per month, how many units changed risk class, appeared or vanished since the previous release."""
    return compare_releases(release_migration(spark, root).where("hq is not null"), composite_risk_score(spark, root))


# Attributes that the lookup needs of each feature of a unit boundary file.
BOUNDARY_ATTRIBUTES = "object_id string, dtname string"
