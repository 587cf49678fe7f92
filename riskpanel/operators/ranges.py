"""Sorted work on groups too large for one task: positions, running sums and exact quantiles.

The rows are written once in ranges of (group, order), so a large group is
sorted by many tasks.  One small aggregate per group and range then tells what
lies before each range, and a window inside the range supplies the rest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.operators.grouping import attach
from riskpanel.session import materialize


def in_ranges(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "ranges") -> DataFrame:
    """``df`` written in ranges of (``by``, ``order``), with the range of each row as ``_range``.

    Ranges are numbered in sort order; rows equal in all keys share one.
    """
    return materialize(df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()), name)


def sums_before(ranged: DataFrame, by: Sequence[str], order: Sequence[Column], sums: Mapping[str, Column]) -> DataFrame:
    """Adds, for each entry of ``sums``, its sum over the rows of the group that come earlier in ``order``.

    Rows that tie come earlier or later in any order.
    """
    by = list(by)
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*by, "_range").agg(*[F.sum(c).alias(f"_t_{n}") for n, c in sums.items()])
    carried = totals.select(*by, "_range", *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_c_{n}") for n in sums])
    inside = Window.partitionBy(*by, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumns({n: F.coalesce(F.sum(c).over(inside), F.lit(0)) for n, c in sums.items()})
    added = within.join(carried, [*by, "_range"]).withColumns({n: F.col(n) + F.col(f"_c_{n}") for n in sums})
    return added.drop("_range", *[f"_c_{n}" for n in sums])


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], by: Sequence[str]) -> DataFrame:
    """``by`` and, for each column, the array ``_q_<column>`` of its linearly interpolated quantiles at ``probs``.

    Nulls are left out; a group without values has no array.  The distinct
    values and their counts are written in sorted ranges.  The counts of whole
    ranges bracket each wanted position, so only the ranges that hold one are
    looked at value by value.
    """
    by, group = list(by), [*by, "_column"]
    # Columns go by position, since their names would take up most of each value's row.
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("_column"), F.col(c).cast("double").alias("_v")) for i, c in enumerate(columns)]))
    values = df.select(*by, cells.alias("_cell")).select(*by, "_cell.*").where("_v IS NOT NULL")
    counted = values.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_w"))
    ranged = in_ranges(counted, group, [F.col("_v")], "quantile_ranges")

    so_far = Window.partitionBy(*group).orderBy("_range")
    whole = Window.partitionBy(*group)
    totals = ranged.groupBy(*group, "_range").agg(F.sum("_w").alias("_in"))
    totals = totals.select(*group, "_range", "_in", (F.sum("_in").over(so_far) - F.col("_in")).alias("_before"), F.sum("_in").over(whole).alias("_n"))
    place = lambda p: F.lit(float(p)) * (F.col("_n") - 1)
    wanted = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(high).alias("_high"), (F.ceil if high else F.floor)(place(p)).alias("_at"),
                                (place(p) - F.floor(place(p))).alias("_part")) for i, p in enumerate(probs) for high in (False, True)])
    inside = F.filter(wanted, lambda w: (w["_at"] >= F.col("_before")) & (w["_at"] < F.col("_before") + F.col("_in")))
    brackets = totals.withColumn("_wanted", inside).where(F.size("_wanted") > 0).select(*group, "_range", "_before", "_wanted")
    brackets = materialize(brackets, "quantile_places")

    upto = Window.partitionBy(*group, "_range").orderBy("_v")
    # The wanted positions join after the sort, which would otherwise hold them once for every value.
    opened = ranged.join(brackets, [*group, "_range"], "left_semi").withColumn("_upto", F.sum("_w").over(upto))
    opened = opened.join(brackets, [*group, "_range"]).withColumn("_stop", F.col("_before") + F.col("_upto"))
    here = F.filter("_wanted", lambda w: (w["_at"] < F.col("_stop")) & (w["_at"] >= F.col("_stop") - F.col("_w")))
    found = opened.select(*group, "_v", F.explode(here).alias("_q")).select(*group, "_v", "_q.*")
    side = lambda high: F.max(F.when(F.col("_high") == high, F.col("_v")))
    between = side(False) + F.max("_part") * (side(True) - side(False))
    each = found.groupBy(*group, "_i").agg(F.when(F.max("_part") > 0, between).otherwise(side(False)).alias("_v"))
    ordered = lambda i: F.transform(F.sort_array(F.collect_list(F.when(F.col("_column") == i, F.struct("_i", "_v")))), lambda q: q["_v"])
    quantiles = [F.when(F.count_if(F.col("_column") == i) > 0, ordered(i)).alias(f"_q_{c}") for i, c in enumerate(columns)]
    return each.groupBy(*by).agg(*quantiles)


def with_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """``df`` with the arrays of :func:`exact_quantiles` on every row."""
    if by:
        return attach(df, exact_quantiles(df, columns, probs, by), by)
    whole = df.withColumn("_all", F.lit(0))
    return attach(whole, exact_quantiles(whole, columns, probs, ["_all"]), ["_all"], broadcast=True).drop("_all")
