"""The master panel: raw deliveries, rejects and the current rows.

Deliveries repeat rows, restate keys later and arrive late.  The current
panel keeps one row per (object_id, timeperiod): the latest delivery of
the key, with NaN read as null.  Rows whose period is not ``YYYY_MM`` are
rejected with a reason instead of being silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskpanel.functions.periods import fiscal_year, is_valid_period
from riskpanel.functions.rowwise import nan_to_null
from riskpanel.sources.tables import PANEL, read_table

REJECT_BAD_PERIOD = "bad_timeperiod"


def read_raw_panel(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PANEL)


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]


def latest_per_key(raw: DataFrame, keys=("object_id", "timeperiod"), order_col: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Written as an aggregate, not a window, so repeated copies of a hot key
    collapse in the map-side partial aggregation before the shuffle.
    Rows equal in the key and ``order_col`` are copies, so any one may win.
    """
    keys = list(keys)
    rest = [c for c in raw.columns if c not in keys]
    latest = raw.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order_col)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*raw.columns)


def current_panel(raw: DataFrame) -> DataFrame:
    """Valid periods only, latest delivery per key, NaN as null."""
    valid = raw.filter(is_valid_period(F.col("timeperiod")))
    latest = latest_per_key(valid)
    doubles = set(double_columns(raw))
    return latest.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in raw.columns])


def load_current_panel(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """The current panel, optionally narrowed to some columns before the dedup shuffle.

    The projection sits below the aggregate, so the Parquet scan reads only
    the key, ``ingested_at`` and the requested columns.
    """
    raw = read_raw_panel(spark, root)
    if columns is not None:
        keep = ["object_id", "timeperiod", "ingested_at"] + [c for c in columns if c not in ("object_id", "timeperiod", "ingested_at")]
        raw = raw.select(*keep)
    return current_panel(raw)


def with_district_id(df: DataFrame) -> DataFrame:
    """district_id is the first 6 characters of the unit id."""
    return df.withColumn("district_id", F.substring("object_id", 1, 6))


def with_fiscal_year(df: DataFrame, name: str = "financial_year") -> DataFrame:
    return df.withColumn(name, fiscal_year(F.col("timeperiod")))


def panel_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows whose period is malformed, repeats kept, with the reason."""
    return raw.filter(~is_valid_period(F.col("timeperiod"))).select(
        "object_id", "timeperiod", "ingested_at", F.lit(REJECT_BAD_PERIOD).alias("reason")
    )
