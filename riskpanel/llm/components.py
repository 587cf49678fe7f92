"""Connected components of a link table, by alternating star contractions.

Every round hangs the neighbours of a node on their smallest member, first
among larger and then among smaller neighbours.  The number of links never
grows and the rounds needed are logarithmic in the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.session import materialize


def _hang(links: DataFrame, centre: str) -> DataFrame:
    """Links (a, b) to (b, smallest of a and all its b), grouped by ``a``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(smallest.withColumn("least", F.least("a", "least")), "a")
    if centre == "large":
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        smallest.select("a", F.col("least").alias("b"))
    )


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Maps every linked node to the smallest node of its component.

    ``links`` has two columns of one orderable type, ``a`` and ``b``; self
    links, nulls, repeats and either direction are accepted.  Returns (node,
    root) for nodes with at least one link to another node, roots included;
    an empty table gives an empty result.  Each round is written to the
    shared work folder, so a lost executor costs one round at most.
    """
    current = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = _state(current)
    while before[0]:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both, "large").where("a <> b").distinct()
        small = _hang(large, "small").where("a <> b").distinct()
        current = materialize(small, "links")
        after = _state(current)
        if after == before:
            break
        before = after
    members = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.union(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
