"""Mixing of sources to target weights by hash thresholds.

Each source gets a target number of words.  Every document of a source is
taken as often as the target covers the whole source, and the documents whose
hash lies below the source's threshold once more.  Thresholds come from
histograms of words by source and hash range: the range that holds the budget
is refined, level by level, so nothing is ever sorted by document and the
choice depends on the id alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskpanel.llm.text import word_count
from riskpanel.session import materialize

#: Bits of the hash in use, and bits resolved by each level of histograms.
HASH_BITS, LEVEL_BITS = 36, 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """One row per source: source, source_size, target.

    Sources in code-point order, null last, take the weights in turn and share
    the whole corpus by weight.  No target exceeds ``most`` times its source;
    what is over goes to the other sources by weight, until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, map(float, weights)))
    weighted = totals.withColumn("weight", F.get(turn, ((F.row_number().over(order) - 1) % len(weights)).cast("int")))
    weighted = weighted.withColumn("cap", most * F.col("source_size").cast("double"))
    # Sources fill up in the order of cap to weight.  The water level is that of the first one that does not.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    whole, before = Window.partitionBy(), filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / open_weight).withColumn("place", F.row_number().over(filling))
    first = F.min(F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.struct("place", "level"))).over(whole)
    return levels.withColumn("level", first["level"]).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")
    )


def hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds to each source ``copies``, taken of every document, and ``threshold``: hashes below it are taken once more."""
    size, copies = F.col("source_size"), F.floor(F.col("target") / F.col("source_size"))
    cuts = targets.withColumn("copies", F.when(size > 0, copies).otherwise(0)).select(
        "*", (F.col("target") - F.col("copies") * size).alias("budget"), F.lit(0).cast("bigint").alias("threshold")
    )
    keys = cuts.columns
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        held = F.shiftright("hash", shift + LEVEL_BITS) == F.shiftright("threshold", shift + LEVEL_BITS)
        inside = sizes.select(F.col("source").alias("s"), "size", "hash").join(cuts, F.col("s").eqNullSafe(F.col("source"))).where(held)
        ranges = inside.groupBy(*keys, F.shiftright("hash", shift).alias("range")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
        reached = ranges.withColumn("before", upto - F.col("words")).where(F.col("before") <= F.col("budget"))
        last = reached.groupBy(*keys).agg(F.max(F.struct("range", "before", "words")).alias("last"))
        # The last level takes the boundary documents if that comes closer to the target than leaving them.
        over = (F.col("last.before") + F.col("last.words") / 2 <= F.col("budget")).cast("bigint") if shift == 0 else F.lit(0)
        cuts = materialize(
            last.select(
                *[c for c in keys if c not in ("budget", "threshold")],
                (F.col("budget") - F.col("last.before")).alias("budget"),
                F.shiftleft(F.col("last.range") + over, shift).alias("threshold"),
            ).select(*keys), "mix-thresholds",
        )
    return cuts.drop("budget")


def _hash(doc_id: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 64 - HASH_BITS)


def measure(docs: DataFrame, seed: int = 42) -> DataFrame:
    """doc_id, source, size in words and hash of each document, written once without texts."""
    size = word_count(F.col("text")).alias("size")
    return materialize(docs.select("doc_id", "source", size, _hash("doc_id", seed).alias("hash")), "mix-sizes")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 42) -> DataFrame:
    """How often the mix takes each document.

    Reads ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns one row per input row: doc_id, size, source_size, target, taken
    (words taken, repeats counted) and copies.  A null text has size 0.  Rows
    that share a doc_id share a hash and are taken together, as are all rows
    with a null one.  Reruns give the same mix.
    """
    sizes = measure(docs, seed)
    cuts = hash_thresholds(sizes, source_targets(sizes, weights, most)).withColumnRenamed("source", "of")
    copies = F.col("copies") + (F.col("hash") < F.col("threshold")).cast("bigint")
    return sizes.join(cuts, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies")
    )


def take_mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 42) -> DataFrame:
    """The documents of the mix, each as many times as it is taken, with their own columns.

    Only the thresholds, one row per source, meet the texts: each document is
    judged where it lies.
    """
    sizes = measure(docs, seed)
    cuts = hash_thresholds(sizes, source_targets(sizes, weights, most))
    cuts = cuts.select(F.struct("source", "copies", "threshold").alias("__cut"))
    copies = F.col("__cut.copies") + (_hash("doc_id", seed) < F.col("__cut.threshold")).cast("bigint")
    joined = docs.join(cuts, docs["source"].eqNullSafe(F.col("__cut.source")))
    repeats = F.explode(F.array_repeat(F.lit(True), copies.cast("int")))
    return joined.select(*docs.columns, repeats.alias("__copy")).select(*docs.columns)
