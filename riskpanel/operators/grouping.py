"""Group statistics attached back to rows.

A peer group (usually a month) is summarised with ``groupBy().agg()``,
which aggregates partially on the map side, and the small summary is
joined back.  A window over the month would instead put a whole month
into one task, which fails when one month holds a large share of rows.

Statistics keyed by period alone are broadcast: a period is ``YYYY_MM``,
so there are at most 120,000 of them, whatever the data size.  Other keys
are joined normally and adaptive execution broadcasts them at run time
when their measured size allows.

A step that builds on such columns takes its own statistics from a plan that
takes the earlier ones again, so the work grows with each step.  Inside
``written_stats()`` bounded summaries are written as soon as they are asked
for, and every later step reads the few rows instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.session import materialize

PERIOD_KEYS = ("timeperiod",)

_write_stats = ContextVar("write_stats", default=False)

_ALL = "_all_rows"


def _is_bounded(by: Sequence[str]) -> bool:
    return len(by) == 0 or tuple(by) == PERIOD_KEYS


@contextmanager
def written_stats() -> Iterator[None]:
    """Writes every bounded summary at once; for steps that build on each other over a written table."""
    before = _write_stats.set(True)
    try:
        yield
    finally:
        _write_stats.reset(before)


def _small(stats: DataFrame) -> DataFrame:
    """A bounded summary, marked for broadcast."""
    return F.broadcast(materialize(stats.coalesce(1), "group_stats") if _write_stats.get() else stats)


def group_summary(df: DataFrame, by: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    by = list(by)
    if not by:
        return df.agg(*[c.alias(n) for n, c in aggs.items()])
    return df.groupBy(*by).agg(*[c.alias(n) for n, c in aggs.items()])


def with_group_stats(
    df: DataFrame,
    by: Sequence[str],
    aggs: Mapping[str, Column],
    broadcast: bool | None = None,
) -> DataFrame:
    """Adds one column per aggregate, computed over the row's group.

    ``by=()`` computes the aggregates over the whole table.
    """
    by = list(by)
    if broadcast is None:
        broadcast = _is_bounded(by)
    if not by:
        left = df.withColumn(_ALL, F.lit(0))
        stats = left.groupBy(_ALL).agg(*[c.alias(n) for n, c in aggs.items()])
        return left.join(_small(stats), [_ALL], "left").drop(_ALL)
    stats = df.groupBy(*by).agg(*[c.alias(n) for n, c in aggs.items()])
    right = _small(stats) if broadcast else stats
    return df.join(right, by, "left")


def attach(df: DataFrame, small: DataFrame, on: Sequence[str], how: str = "left", broadcast: bool | None = None) -> DataFrame:
    """Joins a summary keyed by ``on``; broadcast when the key set is bounded."""
    on = list(on)
    if broadcast is None:
        broadcast = _is_bounded(on)
    return df.join(_small(small) if broadcast else small, on, how)
