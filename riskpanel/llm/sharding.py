"""Sharding by longest-processing-time scheduling: equal texts stay together and shards get near equal bytes.

Groups of equal texts, largest first, go to the least-loaded shard.  A group
larger than one ``parcels``-th of all bytes is scheduled by itself, so there
are fewer than ``parcels`` of those.  All others travel in ``parcels`` parcels
by their hash.  The schedule on the driver thus never has more than twice
``parcels`` items, whatever the corpus holds.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskpanel.session import materialize

#: Rows numbered together within a shard.
ROWS_PER_RANGE = 50_000


def schedule(items: list[tuple[int, str]], shards: int) -> dict[str, int]:
    """Shard of each (size, name), largest first, ties by name."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, name in sorted(items, key=lambda item: (-item[0], item[1])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed[name] = shard
    return placed


def assign_shards(docs: DataFrame, shards: int = 8, parcels: int = 4096) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A document's
    size is its text's UTF-8 bytes plus one; a null text counts as empty and
    goes with the empty ones.  ``slot`` numbers the rows of a shard without
    gaps from 0.  The shards follow the law of equal ``bytes``, under which
    one more shard would move documents anywhere, so ``grown_shard`` is null.
    """
    body = F.coalesce("text", F.lit(""))
    sized = materialize(
        docs.select("doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
                    F.substring(F.sha2(body, 256), 1, 32).alias("same")), "shard-sizes",
    )
    parcel = F.conv(F.substring("same", 1, 8), 16, 10).cast("long") % parcels
    groups = sized.groupBy("same").agg(F.sum("size").alias("bytes"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    named = F.when(F.col("bytes") * parcels > total, F.col("same")).otherwise(parcel.cast("string"))
    items = groups.groupBy(named.alias("item")).agg(F.sum("bytes").alias("bytes")).collect()
    placed = schedule([(row.bytes, row.item) for row in items], shards)
    schema = T.StructType([T.StructField("item", T.StringType()), T.StructField("shard", T.IntegerType())])
    plan = F.broadcast(docs.sparkSession.createDataFrame(list(placed.items()), schema))
    alone = plan.select(F.col("item").alias("same"), F.col("shard").alias("own"))
    shared = plan.select(F.col("item").alias("parcel"), "shard")
    dealt = (
        sized.withColumn("parcel", parcel.cast("string")).join(alone, "same", "left").join(shared, "parcel", "left")
        .withColumn("shard", F.coalesce("own", "shard"))
    )
    return _numbered(materialize(dealt.select("doc_id", "size", "text_crc32", "shard"), "sharded")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds ``slot``: rows of a shard fall into ranges by hash, each numbered by itself after those before it."""
    ranges = 1 + rows.count() // ROWS_PER_RANGE
    ranged = rows.withColumn("range", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(ranges)))
    counts = ranged.groupBy("shard", "range").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy("shard", "range").orderBy("doc_id", "text_crc32"))
    offsets = counts.select("shard", "range", before.alias("offset"))
    return ranged.withColumn("place", place).join(offsets, ["shard", "range"]).withColumn("slot", (F.col("offset") + F.col("place") - 1).cast("long"))
