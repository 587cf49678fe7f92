"""Readers and writers for the model's tables.

Every table is one Parquet dataset under a root folder, named after the
table: ``flood_panel``, ``district_lookup``, ``unit_registry``,
``expense_ledger``, ``indicator_dictionary``, ``published_release`` and
``district_corrections``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.periods import strip_spaces

PANEL = "flood_panel"
LOOKUP = "district_lookup"
REGISTRY = "unit_registry"
LEDGER = "expense_ledger"
DICTIONARY = "indicator_dictionary"
RELEASE = "published_release"
CORRECTIONS = "district_corrections"

KEYS = ("object_id", "timeperiod")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_lookup(spark: SparkSession, root: str) -> DataFrame:
    """District lookup as (district_id, district); a fixed-size dimension."""
    return read_table(spark, root, LOOKUP).select(
        F.col("object_id").alias("district_id"), F.col("district")
    )


def read_csv_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Reads a CSV with a header; quoted fields may span lines and double their quotes."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_feature_attributes(spark: SparkSession, path: str, attributes: str) -> DataFrame:
    """The attribute table of a GeoJSON feature collection: one row per feature.

    ``attributes`` names the wanted properties with their types, such as
    ``"object_id string, hq string"``.  The file is split at its
    ``"properties"`` members, on whatever lines they stand, so several tasks
    read one large file.  A feature whose properties cannot be read is an error.
    """
    pieces = spark.read.option("lineSep", '"properties"').text(path)
    # Everything up to the first member is the collection's own head.
    members = pieces.select(F.regexp_extract("value", r"(?s)^\s*:\s*(.*)$", 1).alias("json")).where("json <> ''")
    return members.select(F.from_json("json", attributes, {"mode": "FAILFAST"}).alias("f")).select("f.*")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Writes a table that no other run owns and reads it back, cutting the lineage."""
    spark = df.sparkSession
    if fmt == "csv":
        df.write.mode("errorifexists").option("header", True).csv(path)
        return spark.read.option("header", True).csv(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_lines(df: DataFrame, path: str) -> None:
    """Writes one line per row of a single string column."""
    df.write.mode("errorifexists").text(path)


def canonical_name(c):
    """District name for matching: outer spaces (including U+00A0) trimmed, lower case."""
    return F.lower(strip_spaces(c))
