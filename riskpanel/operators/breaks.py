"""Fisher-Jenks natural breaks per peer group.

Spark reduces each group to its distinct values with counts and numbers them
in order.  The optimal split of the sorted values into ``k`` classes (least
total within-class squared deviation, every row counted) is then found on
cells of neighbouring values, each summarised by its count, sum and sum of
squares:

1. Cutting only between cells gives a split, and so an upper bound.
2. A lower bound for a cut inside a cell leaves the cell's own values out.
   Where it exceeds the upper bound, no optimal split cuts the cell.
3. Only the other cells are split into finer ones, until a cell that may be cut
   holds one value.

The result is exact, and the values a task sees grow with about the square root
of the group.  Rows are classed with built-in expressions.

Fallback: when the lowest class holds only the minimum value, the edges
repeat and the split is retried with ``k - 1`` classes.  Labels run from
``k`` (lowest values) down to 1, so low values get the highest class.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpanel.operators.grouping import attach
from riskpanel.operators.ranges import in_ranges, sums_before
from riskpanel.session import materialize

#: Cells of a group in the first pass, and the bits by which an open cell is split in each later one.
CELLS, FINER = 1024, 4


def _segment_cost(P1, P2, W, i, j):
    """Within-class squared deviation of distinct values i..j (inclusive, arrays allowed)."""
    w = W[j + 1] - W[i]
    s1 = P1[j + 1] - P1[i]
    s2 = P2[j + 1] - P2[i]
    return np.maximum(s2 - s1 * s1 / w, 0.0)


def _cheapest(before: np.ndarray, cost, itself: bool) -> tuple[np.ndarray, np.ndarray]:
    """For every j the least ``before[i] + cost(i, j)`` over i < j, or i <= j with ``itself``, and that i.

    The best i never falls as j grows, so halving the range of j takes O(n log n).
    All ranges of one size are halved together.
    """
    n = len(before)
    least, chosen = np.full(n, np.inf), np.zeros(n, dtype=np.int64)
    low, high, first, last = (np.array([v]) for v in (0, n - 1, 0, n - 1))
    while low.size:
        middle = (low + high) // 2
        count = np.minimum(last, middle - (not itself)) - first + 1
        some = np.nonzero(count > 0)[0]
        best = first.copy()
        upto = last.copy()
        if some.size:
            sizes = count[some]
            begins = np.cumsum(sizes) - sizes
            i = np.arange(sizes.sum()) + np.repeat(first[some] - begins, sizes)
            sums = before[i] + cost(i, np.repeat(middle[some], sizes))
            lowest = np.minimum.reduceat(sums, begins)
            # Of equal sums the first counts; a sum that is no number is the least, as for argmin.
            hits = np.nonzero((sums == np.repeat(lowest, sizes)) | np.isnan(sums))[0]
            best[some] = upto[some] = i[hits[np.searchsorted(hits, begins)]]
            least[middle[some]], chosen[middle[some]] = lowest, best[some]
        low, high = np.concatenate([low, middle + 1]), np.concatenate([middle - 1, high])
        first, last = np.concatenate([first, best]), np.concatenate([upto, last])
        left = low <= high
        low, high, first, last = low[left], high[left], first[left], last[left]
    return least, chosen


def _sums(cells: pd.DataFrame) -> list[np.ndarray]:
    """Running sums of the cells' sums, sums of squares and counts, from 0."""
    return [np.concatenate([[0.0], np.cumsum(cells[c].to_numpy(dtype=float))]) for c in ("_s1", "_s2", "_w")]


def _class_ends(P1, P2, W, k: int) -> list[list[int]]:
    """Last cell of each class of the best split between cells into 1, 2 and so on up to ``k`` classes."""
    n = len(W) - 1
    least, layers = _segment_cost(P1, P2, W, np.zeros(n, dtype=np.int64), np.arange(n)), []
    for _ in range(k - 1):
        least, chosen = _cheapest(least, lambda i, j: _segment_cost(P1, P2, W, i + 1, j), False)
        layers.append(chosen)
    splits = []
    for classes in range(k):
        # Walk back from the last cell to recover the class ends.
        ends = [n - 1]
        for chosen in reversed(layers[:classes]):
            ends.append(int(chosen[ends[-1]]))
        splits.append(ends[::-1])
    return splits


def _edges(cells: pd.DataFrame, k: int, fallback: bool) -> tuple[int, list[float]] | tuple[None, None]:
    """Number of classes used and the class maxima, applying the repeated-edge fallback.

    Without ``fallback`` a group whose edges repeat (or that has fewer than
    ``k`` distinct values) has no classes and ``(None, None)`` is returned.
    """
    tops, least = cells["_top"].to_numpy(dtype=float), cells["_low"].iloc[0]
    if not fallback and len(cells) < k:
        return None, None
    splits = _class_ends(*_sums(cells), min(k, len(cells)))
    for classes in range(len(splits), 1, -1):
        maxima = [float(tops[e]) for e in splits[classes - 1]]
        if maxima[0] > least:
            return classes, maxima
        if not fallback:
            return None, None
    return 1, [float(tops[-1])]


def natural_break_edges(values: np.ndarray, weights: np.ndarray, k: int = 5, fallback: bool = True):
    """``_edges`` of one group given as distinct values with their counts."""
    if len(values) == 0:
        return (0, []) if fallback else (None, None)
    order = np.argsort(values, kind="stable")
    v, w = np.asarray(values, float)[order], np.asarray(weights, float)[order]
    off = v - v.mean()
    return _edges(pd.DataFrame({"_low": v, "_top": v, "_w": w, "_s1": w * off, "_s2": w * off * off}), k, fallback)


def _may_hold_cut(cells: pd.DataFrame, k: int) -> np.ndarray:
    """True for those open cells in which a class of the best split into 2 to ``k`` classes may end."""
    P1, P2, W = _sums(cells)
    n, at = len(cells), np.nonzero(cells["_open"].to_numpy())[0]

    def between(i, j):
        """Cost of the cells after i and before j, which a class with its ends in i and j holds at least."""
        some = j - i > 1
        return np.where(some, _segment_cost(P1, P2, W, np.where(some, i + 1, 0), np.where(some, j - 1, 0)), 0.0)

    # The least cost of the classes up to, and from, an end in each cell; the right side runs backwards.
    back = at[::-1]
    left, right = [between(-1, at)], [between(back, n)]
    for _ in range(k - 2):
        left.append(_cheapest(left[-1], lambda i, j: between(at[i], at[j]), True)[0])
        right.append(_cheapest(right[-1], lambda i, j: between(back[j], back[i]), True)[0])
    hold = np.full(len(at), n < k)
    for classes, ends in enumerate(_class_ends(P1, P2, W, min(k, n))[1:], 2):
        best = sum(float(_segment_cost(P1, P2, W, a + 1, b)) for a, b in zip([-1, *ends], ends))
        for cut in range(1, classes):
            hold |= left[cut - 1] + right[classes - cut - 1][::-1] <= best + 1e-9 * P2[-1]
    out = np.zeros(n, bool)
    out[at[hold]] = True
    return out


def _group_cells(values: DataFrame, by: Sequence[str], bits: int) -> DataFrame:
    """Summaries of every ``2 ** bits`` neighbouring values."""
    off = F.col("_v") - F.col("_middle")
    return values.groupBy(*by, F.shiftright("_i", bits).alias("_cell")).agg(
        F.min("_i").alias("_from"), F.min("_v").alias("_low"), F.max("_v").alias("_top"), F.sum("_w").cast("double").alias("_w"),
        F.sum(F.col("_w") * off).alias("_s1"), F.sum(F.col("_w") * off * off).alias("_s2"), F.lit(True).alias("_open"),
    ).drop("_cell")


def break_cells(df: DataFrame, col: str, by: Sequence[str], k: int, first_cells: int = CELLS) -> DataFrame:
    """Cells of each group's sorted values between which its best splits into up to ``k`` classes lie."""
    by = list(by)
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, F.col(col).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_w"))
    ranged = in_ranges(counts, by, [F.col("_v")], "break_values")
    groups = ranged.groupBy(*by).agg(F.avg("_v").alias("_middle"), F.count(F.lit(1)).alias("_distinct"))
    values = attach(sums_before(ranged, by, [F.col("_v")], {"_i": F.lit(1)}), groups, by)
    most = groups.agg(F.max("_distinct")).first()[0] or 1
    bits = max(0, math.ceil(math.log2(most / first_cells)))
    if bits:
        values = materialize(values, "numbered_values")
    cells = _group_cells(values, by, bits)
    schema = cells.schema

    def judge(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_from", ignore_index=True)
        opened = _may_hold_cut(pdf, k)
        # Neighbours that no split cuts are taken together.
        run = np.cumsum(opened | np.concatenate([[True], opened[:-1]]))
        rules = dict.fromkeys(by, "first") | {"_from": "first", "_low": "first", "_top": "last", "_w": "sum", "_s1": "sum", "_s2": "sum", "_open": "first"}
        return pdf.assign(_open=opened).groupby(run).agg(rules)[schema.names]

    while bits:
        judged = materialize(cells.groupBy(*by).applyInPandas(judge, schema), "break_cells")
        opened = judged.where("_open").select(*by, F.shiftright("_from", bits).alias("_cell"))
        inside = values.withColumn("_cell", F.shiftright("_i", bits)).join(opened, [*by, "_cell"], "left_semi")
        bits = max(0, bits - FINER)
        cells = judged.where("NOT _open").unionByName(_group_cells(inside, by, bits))
    return cells


def natural_breaks(
    df: DataFrame,
    col: str,
    out: str,
    by: Sequence[str] = ("timeperiod",),
    k: int = 5,
    k_out: str | None = None,
    fallback: bool = True,
    failed_class: int | None = None,
    first_cells: int = CELLS,
) -> DataFrame:
    """Classes ``k .. 1`` by natural breaks of ``col`` within each group; null stays null.

    A constant group gets class 1.  With ``fallback=False`` a group whose
    edges repeat gets ``failed_class`` on every non-null row instead.
    """
    by = list(by)
    schema = T.StructType(
        [df.schema[b] for b in by]
        + [T.StructField("_k", T.IntegerType()), T.StructField("_edges", T.ArrayType(T.DoubleType()))]
    )

    def edges(pdf: pd.DataFrame) -> pd.DataFrame:
        classes, maxima = _edges(pdf.sort_values("_from"), k, fallback)
        return pd.DataFrame([{b: pdf[b].iloc[0] for b in by} | {"_k": classes, "_edges": maxima}], columns=schema.names)

    edge_table = break_cells(df, col, by, k, first_cells).groupBy(*by).applyInPandas(edges, schema)
    work = attach(df, edge_table, by)
    # Class index g = 1 + number of class maxima (all but the last) strictly below the value.
    inner = F.slice(F.col("_edges"), 1, F.col("_k") - 1)
    g = F.lit(1) + F.size(F.filter(inner, lambda e: e < F.col(col)))
    failed = F.lit(failed_class) if failed_class is not None else F.lit(None)
    cls = (
        F.when(F.col(col).isNull(), F.lit(None))
        .when(F.col("_k").isNull(), failed)
        .otherwise(F.col("_k") + 1 - g)
    )
    work = work.withColumn(out, cls.cast("int"))
    if k_out:
        work = work.withColumn(k_out, F.when(F.col(col).isNull(), F.lit(None)).otherwise(F.col("_k")).cast("int"))
    return work.drop("_k", "_edges")
