"""TOPSIS: ranking alternatives by closeness to the ideal point, per peer group.

Per group, ``v = (w / sum(w)) * x / sqrt(sum(x^2))``.  The best point takes
each benefit criterion's maximum and each cost criterion's minimum; the
worst point the opposite.  The score is ``d_worst / (d_worst + d_best)``
with Euclidean distances, so 1 is closest to the best point.  Only rows
with every criterion present take part; a column that is all zero, or a
group of identical rows, gives a null score.

Everything is built-in expressions: one grouped aggregate for the norms
and extremes, joined back, then column arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.operators.grouping import with_group_stats


def with_closeness(
    df: DataFrame, criteria: Sequence[tuple[Column, Column, Column, Column, Column, bool]], out: str = "topsis_score"
) -> DataFrame:
    """Adds the distance to the worst point as a share of the distances to both.

    Each criterion is ``(share of the weights, value, norm, maximum, minimum,
    is_benefit)``.  Null when a norm is zero or the two points coincide.

    Every intermediate result is a column, so each is worked out once a row.
    As one expression the score repeats the distances so often that the code
    generated for it is too long for the JVM to compile.
    """
    points, to_best, to_worst = {}, F.lit(0.0), F.lit(0.0)
    for i, (share, x, norm, top, bottom, benefit) in enumerate(criteria):
        safe = F.when(norm > 0, norm)
        best, worst = (top, bottom) if benefit else (bottom, top)
        points |= {f"_v{i}": share * x / safe, f"_best{i}": share * best / safe, f"_worst{i}": share * worst / safe}
        from_best, from_worst = F.col(f"_v{i}") - F.col(f"_best{i}"), F.col(f"_v{i}") - F.col(f"_worst{i}")
        to_best, to_worst = to_best + from_best * from_best, to_worst + from_worst * from_worst
    work = df.withColumns(points).withColumns({"_to_best": F.sqrt(to_best), "_to_worst": F.sqrt(to_worst)})
    both = F.col("_to_best") + F.col("_to_worst")
    # A norm of zero leaves its criterion, and so both distances, null.
    return work.withColumn(out, F.when(both > 0, F.col("_to_worst") / both)).drop(*points, "_to_best", "_to_worst")


def topsis(
    df: DataFrame,
    criteria: Sequence[tuple[str, float, bool]],
    by: Sequence[str] = ("timeperiod",),
    out: str = "topsis_score",
) -> DataFrame:
    """``criteria`` lists ``(column, weight, is_benefit)``."""
    total = float(sum(w for _, w, _ in criteria))
    complete = None
    for c, _, _ in criteria:
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    aggs = {}
    for c, _, _ in criteria:
        x = F.when(complete, F.col(c).cast("double"))
        aggs[f"_ss_{c}"] = F.sum(x * x)
        aggs[f"_mx_{c}"] = F.max(x)
        aggs[f"_mn_{c}"] = F.min(x)
    work = with_group_stats(df, by, aggs)
    return with_closeness(work, [
        (F.lit(w / total), F.when(complete, F.col(c).cast("double")), F.sqrt(F.col(f"_ss_{c}")), F.col(f"_mx_{c}"), F.col(f"_mn_{c}"), benefit)
        for c, w, benefit in criteria
    ], out).drop(*aggs.keys())
