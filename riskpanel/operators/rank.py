"""Rankings, top-k slices, fiscal running totals and reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.session import materialize


def rank_desc(df: DataFrame, value: str, tie: str, out: str = "rank", by: Sequence[str] = ()) -> DataFrame:
    """Position by ``value`` descending, nulls last, ties by ``tie`` ascending, within ``by``.

    A window without ``by`` runs in one task, so use it only on tables
    whose size is bounded, such as one row per district.
    """
    w = Window.orderBy(F.col(value).desc_nulls_last(), F.col(tie).asc())
    if by:
        w = Window.partitionBy(*by).orderBy(F.col(value).desc_nulls_last(), F.col(tie).asc())
    return df.withColumn(out, F.row_number().over(w).cast("int"))


def top_k(df: DataFrame, value: str, tie: str, k: int, offset: int = 0, out: str = "place") -> DataFrame:
    """Places ``offset + 1 .. offset + k`` of the ranking by ``value``."""
    ranked = rank_desc(df, value, tie, out)
    return ranked.filter((F.col(out) > offset) & (F.col(out) <= offset + k))


def rank_large_groups(df: DataFrame, by: Sequence[str], value: str, tie: str, out: str = "rank") -> DataFrame:
    """``rank_desc`` within ``by`` for groups too large to be sorted in one task.

    The rows are written in ranges of (group, value, tie).  A row's position
    is its place within its range plus the group's rows in earlier ranges,
    which come from one count per group and range.
    """
    by = list(by)
    order = [F.col(value).desc_nulls_last(), F.col(tie).asc()]
    ranges = materialize(df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()), "rank_ranges")
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(*by, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*by, "_range").orderBy(*order))
    placed = ranges.withColumn("_place", place).join(before, [*by, "_range"])
    return placed.withColumn(out, (F.col("_before") + F.col("_place")).cast("int")).select(*df.columns, out)


def fiscal_cumsum(
    df: DataFrame,
    cols: Sequence[str],
    unit: str = "object_id",
    year: str = "financial_year",
    order: str = "timeperiod",
    suffix: str = "_fy_cumsum",
) -> DataFrame:
    """Running total per unit and fiscal year in period order.

    Nulls add 0, but a row whose own value is null gets a null total, as a
    pandas cumulative sum does.  Each window holds at most twelve rows.
    """
    w = Window.partitionBy(unit, year).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {f"{c}{suffix}": F.when(F.col(c).isNotNull(), F.sum(F.coalesce(F.col(c), F.lit(0.0))).over(w)) for c in cols}
    )


def to_long(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "factor", value: str = "score") -> DataFrame:
    """One row per id and value column; nulls are kept."""
    return df.unpivot(list(ids), list(values), name, value)


def to_wide(df: DataFrame, index: Sequence[str], column: str, value: str, columns: Sequence[str]) -> DataFrame:
    """Pivots to one column per listed value of ``column``.

    A repeated (index, column) cell raises instead of silently picking one:
    the duplicate check is part of the same aggregate, so it costs no extra
    pass.
    """
    index = list(index)
    cells = [F.count(F.when(F.col(column) == c, F.lit(1))).alias(f"_n_{i}") for i, c in enumerate(columns)]
    vals = [F.first(F.when(F.col(column) == c, F.col(value)), ignorenulls=True).alias(c) for c in columns]
    wide = df.groupBy(*index).agg(*vals, *cells)
    worst = F.greatest(*[F.col(f"_n_{i}") for i in range(len(columns))]) if len(columns) > 1 else F.col("_n_0")
    checked = wide.withColumn(
        "_dup",
        F.when(worst > 1, F.raise_error(F.lit("duplicate cell in pivot input"))).otherwise(F.lit(0)),
    )
    return checked.filter(F.col("_dup") == 0).select(*index, *columns)
