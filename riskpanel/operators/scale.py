"""Scaling within a peer group: min-max, z-score and L2 normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.operators.grouping import with_group_stats


def minmax_scale(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ("timeperiod",), suffix: str = "") -> DataFrame:
    """``(x - min) / (max - min)`` over the group's non-null values.

    A constant group scales to 0 and a null stays null.  With ``suffix`` the
    scaled values are new columns; otherwise they replace the inputs.
    ``by=()`` scales over the whole table.
    """
    aggs = {}
    for c in cols:
        aggs[f"_mn_{c}"] = F.min(c)
        aggs[f"_mx_{c}"] = F.max(c)
    out = with_group_stats(df, by, aggs)
    scaled = {}
    for c in cols:
        mn, mx = F.col(f"_mn_{c}"), F.col(f"_mx_{c}")
        scaled[f"{c}{suffix}"] = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(
            mx == mn, F.lit(0.0)
        ).otherwise((F.col(c) - mn) / (mx - mn))
    return out.withColumns(scaled).drop(*aggs.keys())


def zscore(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = ("timeperiod",),
    log: bool = True,
    standardise: bool = True,
    suffix: str = "_z",
) -> DataFrame:
    """Standardises ``ln(1 + x)`` (or ``x``) with the group's sample deviation.

    ``ln(1 + x)`` is null at or below -1.  The z-score is null when the group
    has fewer than two values or all are equal, so rounding noise on a
    constant column never becomes a score.
    """
    work = df.withColumns({f"_t_{c}": (F.when(F.col(c) > -1, F.log1p(c)) if log else F.col(c)) for c in cols})
    if not standardise:
        return work.withColumnsRenamed({f"_t_{c}": f"{c}{suffix}" for c in cols})
    aggs = {}
    for c in cols:
        t = F.col(f"_t_{c}")
        aggs[f"_mean_{c}"] = F.avg(t)
        aggs[f"_sd_{c}"] = F.stddev_samp(t)
        aggs[f"_mn_{c}"] = F.min(t)
        aggs[f"_mx_{c}"] = F.max(t)
        aggs[f"_n_{c}"] = F.count(t)
    work = with_group_stats(work, by, aggs)
    zs = {}
    for c in cols:
        t = F.col(f"_t_{c}")
        degenerate = (F.col(f"_n_{c}") < 2) | (F.col(f"_mn_{c}") == F.col(f"_mx_{c}"))
        zs[f"{c}{suffix}"] = F.when(degenerate | t.isNull(), F.lit(None).cast("double")).otherwise(
            (t - F.col(f"_mean_{c}")) / F.col(f"_sd_{c}")
        )
    work = work.withColumns(zs)
    return work.drop(*aggs.keys(), *[f"_t_{c}" for c in cols])
