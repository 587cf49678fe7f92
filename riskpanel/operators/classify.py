"""Banding a score into classes within a peer group.

All bands are right-closed: ``class = 1 + number of cut points strictly
below the value``.  Reversed labels are ``k + 1 - class``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.rowwise import count_below
from riskpanel.operators.grouping import with_group_stats
from riskpanel.operators.ranges import with_quantiles


def sigma_bands(
    df: DataFrame, col: str, out: str, by: Sequence[str] = ("timeperiod",), reverse: bool = False, k: int = 5
) -> DataFrame:
    """Cut at ``mean + i * sd`` for ``i`` in ``0 .. k - 2`` (sample deviation).

    A one-row group has no deviation; its null cut points are ignored, so the
    row still meets ``x <= mean`` and takes the first label.
    """
    work = with_group_stats(df, by, {"_m": F.avg(col), "_s": F.stddev_samp(col)})
    cuts = [F.col("_m") + F.lit(float(i)) * F.col("_s") for i in range(k - 1)]
    cls = F.lit(1) + count_below(F.col(col), cuts)
    if reverse:
        cls = F.lit(k + 1) - cls
    return work.withColumn(out, cls.cast("int")).drop("_m", "_s")


def quantile_bands(
    df: DataFrame,
    columns: Mapping[str, str],
    probs: Sequence[float],
    by: Sequence[str] = ("timeperiod",),
    null_class: int | None = 1,
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Cuts each column at its group's quantiles; repeated cut points are kept, so classes may be skipped.

    ``columns`` maps each column to the name of its class.
    ``approx_accuracy`` takes one sketch per group instead of the sorted
    values: its cut points lie within ``n / accuracy`` ranks of the exact ones.
    """
    if approx_accuracy:
        cuts = F.array(*[F.lit(float(p)) for p in probs])
        work = with_group_stats(df, by, {f"_q_{c}": F.percentile_approx(c, cuts, approx_accuracy) for c in columns})
    else:
        work = with_quantiles(df, list(columns), probs, by)
    bands = {}
    for col, out in columns.items():
        band = F.lit(1) + count_below(F.col(col), [F.col(f"_q_{col}")[i] for i in range(len(probs))])
        bands[out] = F.when(F.col(col).isNull(), F.lit(null_class)).otherwise(band).cast("int")
    return work.withColumns(bands).drop(*[f"_q_{c}" for c in columns])


def equal_width_bins(df: DataFrame, col: str, out: str, by: Sequence[str] = ("timeperiod",), k: int = 5) -> DataFrame:
    """``k`` right-closed bins over the observed range, edges ``min + i * ((max - min) / k)``.

    A constant group gets the middle class; a null value gets null.
    """
    return equal_width_bins_many(df, [(col, out)], by, k)


def equal_width_bins_many(
    df: DataFrame, columns: Sequence[tuple[str, str]], by: Sequence[str] = ("timeperiod",), k: int = 5
) -> DataFrame:
    """``equal_width_bins`` for several ``(column, out)`` pairs with one grouped aggregate for all of them."""
    aggs = {}
    for i, (col, _) in enumerate(columns):
        aggs[f"_mn{i}"] = F.min(col)
        aggs[f"_mx{i}"] = F.max(col)
    work = with_group_stats(df, by, aggs)
    classes = {}
    for i, (col, out) in enumerate(columns):
        mn, mx = F.col(f"_mn{i}"), F.col(f"_mx{i}")
        step = (mx - mn) / F.lit(float(k))
        cuts = [F.lit(float(j)) * step + mn for j in range(1, k)]
        cls = F.lit(1) + count_below(F.col(col), cuts)
        classes[out] = (
            F.when(F.col(col).isNull(), F.lit(None)).when(mx == mn, F.lit((k + 1) // 2)).otherwise(cls).cast("int")
        )
    return work.withColumns(classes).drop(*aggs.keys())


def equal_frequency_bins(df: DataFrame, columns: Mapping[str, str], by: Sequence[str] = ("timeperiod",), k: int = 5) -> DataFrame:
    """Quantile classes with repeated edges dropped, as an equal-frequency cut does.

    ``columns`` maps each column to the name of its class.  Edges are the
    distinct quantiles at ``0, 1/k, ..., 1``; the cut points are the interior
    edges (the minimum belongs to the first class, the maximum to the last).
    Null values and constant groups give null.
    """
    work = with_quantiles(df, list(columns), [i / k for i in range(k + 1)], by)
    bins = {}
    for col, out in columns.items():
        edges = F.array_distinct(f"_q_{col}")
        inner = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
        value = F.col(col)
        below = F.size(F.filter(inner, lambda e: e < value))
        bins[out] = F.when(F.col(col).isNotNull() & (F.size(edges) >= 2), F.lit(1) + below).cast("int")
    return work.withColumns(bins).drop(*[f"_q_{c}" for c in columns])


def assign_breaks(df: DataFrame, col: str, out: str, breaks: Sequence[float]) -> DataFrame:
    """Position of the first break at or above the value, capped at the last break."""
    if list(breaks) != sorted(breaks):
        raise ValueError("breaks must be ascending")
    n = len(breaks)
    below = count_below(F.col(col), [F.lit(float(b)) for b in breaks])
    cls = F.when(F.col(col).isNull(), F.lit(None)).otherwise(F.least(F.lit(1) + below, F.lit(n)))
    return df.withColumn(out, cls.cast("int"))
