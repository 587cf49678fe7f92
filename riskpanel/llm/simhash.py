"""SimHash near-duplicates, found through covering locality-sensitive hashing.

A document's fingerprint holds one bit for each bit position of its shingle
hashes: 1 where over half of them have a 1.  Documents whose fingerprints
differ in at most ``radius`` bits are linked.

Candidate pairs come from ``2 ** (radius + 1) - 1`` tables.  Every bit
position carries a non-zero vector of ``radius + 1`` bits, and table ``v``
compares the positions whose vector has an odd overlap with ``v``.  For any
``radius`` differing positions some non-zero ``v`` is orthogonal to all their
vectors, so that table ignores the differences: no pair is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskpanel.llm.components import connected_components
from riskpanel.llm.text import send_texts_in_small_batches
from riskpanel.session import materialize

BITS = 64
SEED = 42

#: Fingerprints compared in one task at a time; larger buckets are dealt over pairs of tiles.
TILE = 4096


def fingerprint_of(text: str, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased; a text with fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest, votes, total = xxhash.xxh64_digest, np.zeros(BITS, np.int64), 0
    last = max(1, len(words) - shingle_words + 1)
    for start in range(0, last, 100_000):
        stop = min(last, start + 100_000)
        runs = zip(*(words[start + k : stop + k] for k in range(shingle_words)), strict=False)
        shingles = runs if len(words) >= shingle_words else [words]
        hashes = b"".join([digest(b" ".join(run), SEED) for run in shingles])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
        total += len(bits)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column over word shingles, repeats included; 0 for null."""

    @F.pandas_udf(T.LongType())
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([0 if t is None else fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return compute(text)


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """One mask per table, as signed numbers."""
    top = 2 ** (radius + 1)
    vectors = [1 + i % (top - 1) for i in range(bits)]
    masks = [sum(1 << i for i, v in enumerate(vectors) if (v & table).bit_count() % 2) for table in range(1, top)]
    return [m - (1 << bits) if m >> (bits - 1) else m for m in masks]


def _forest(values: np.ndarray, radius: int) -> list[dict]:
    """Links that connect all values within ``radius`` bits of each other, one fewer than each group has members."""
    left, links = np.unique(np.asarray(values, np.int64)), []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            near = np.bitwise_count((left ^ node).view(np.uint64)) <= radius
            if near.any():
                found, left = left[near], left[~near]
                links += [{"a": int(node), "b": int(other)} for other in found]
                queue.extend(found)
    return links


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints within ``radius`` bits.

    ``prints`` has one column, ``print``, without repeats.  The links span
    every group; pairs already connected through others are not repeated, so
    their number stays below tables times fingerprints however large a group is.
    """
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.col("print").bitwiseAND(F.lit(m)).alias("key"))
                       for i, m in enumerate(covering_masks(radius))])
    dealt = prints.select("print", F.explode(tables).alias("bucket")).select("print", "bucket.t", "bucket.key")
    sized = dealt.withColumn("n", F.count("*").over(Window.partitionBy("t", "key"))).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda x: (x != F.col("own")) | (F.col("tiles") == 1))
    cells = (
        sized.withColumn("tiles", tiles).withColumn("own", own).withColumn("other", F.explode(others))
        .groupBy("t", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("print").alias("prints"))
    )

    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def connect(buckets: pd.Series) -> pd.Series:
        return pd.Series([_forest(b, radius) for b in buckets])

    return cells.select(F.explode(connect("prints")).alias("link")).select("link.a", "link.b").distinct()


def linked_prints(prints: DataFrame, radius: int) -> DataFrame:
    """Each distinct value of ``print`` with the smallest one linked to it, directly or through others, as ``root``."""
    distinct = materialize(prints.select("print").distinct(), "distinct-prints")
    groups = connected_components(fingerprint_links(distinct, radius))
    return distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").select("print", F.coalesce("root", "print").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Groups documents whose fingerprints are linked, directly or through others.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id of the group.  Null and empty texts share fingerprint
    zero and so form one group.  Rows with a null doc_id keep their row and
    take part in linking; a group of only such rows has a null component_id.
    """
    send_texts_in_small_batches(docs.sparkSession)
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "prints")
    rooted = linked_prints(prints, radius)
    least = prints.groupBy("print").agg(F.min("doc_id").alias("least")).join(rooted, "print")
    named = least.groupBy("root").agg(F.min("least").alias("component_id"))
    resolved = rooted.join(named, "root").select("print", "component_id")
    return prints.join(resolved, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row of each group of near-duplicates: that of the smallest doc_id, null last.

    Rows are told apart by a key of their own, written with them, so a repeated
    or null doc_id neither keeps copies nor costs another text.
    """
    send_texts_in_small_batches(docs.sparkSession)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.monotonically_increasing_id().alias("key"))
    rows = materialize(packed.withColumn("print", fingerprint(F.col("row.text"), shingle_words)), "printed-documents")
    order = F.struct(F.col("row.doc_id").isNull().alias("last"), F.col("row.doc_id").alias("doc_id"), "key")
    best = rows.groupBy("print").agg(F.min(order).alias("best")).join(linked_prints(rows, radius), "print")
    kept = best.groupBy("root").agg(F.min("best").alias("best")).select(F.col("best.key").alias("key"))
    return rows.join(kept, "key", "left_semi").select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
