"""Row-wise numeric expressions with explicit null rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null, so it neither sorts above every number nor poisons sums."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def safe_divide(num, den) -> Column:
    """Null when either side is null or the denominator is 0; never infinite."""
    num, den = _col(num), _col(den)
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num / den)


def row_sum(cols: Sequence) -> Column:
    """Sum across columns, skipping nulls; 0 when all are null."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(_col(c), F.lit(0.0))
    return total


def row_count(cols: Sequence) -> Column:
    n = F.lit(0)
    for c in cols:
        n = n + F.when(_col(c).isNotNull(), 1).otherwise(0)
    return n


def row_mean(cols: Sequence) -> Column:
    """Mean across columns, skipping nulls; null when all are null."""
    n = row_count(cols)
    return F.when(n == 0, F.lit(None).cast("double")).otherwise(row_sum(cols) / n)


def strict_sum(cols: Sequence) -> Column:
    """Sum across columns in which a null propagates."""
    total = None
    for c in cols:
        total = _col(c) if total is None else total + _col(c)
    return total


def round_half_even(c, digits: int) -> Column:
    """Round half to even on the binary value, as NumPy and pandas do.

    ``1.015`` is stored just below 1.015, so this gives 1.01 where Spark's
    ``bround`` (which rounds the decimal expansion) gives 1.02.
    """
    c = _col(c)
    scale = float(10 ** digits)
    return F.rint(c * scale) / scale


def count_below(value, cuts: Sequence) -> Column:
    """Number of cut points strictly below the value; null cut points are ignored."""
    value = _col(value)
    n = F.lit(0)
    for cut in cuts:
        n = n + F.when(_col(cut) < value, 1).otherwise(0)
    return n
