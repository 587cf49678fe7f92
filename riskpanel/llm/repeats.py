"""Passages that repeat across documents, found by relative Lempel-Ziv parsing.

A document is parsed into factors, each a stretch that also stands in an
earlier document.  A factor as long as a window is a repeat.

The reference is an index over all documents, dealt to Spark's tasks in blocks
by hash.  It holds seeds: of the runs of ``seed`` words that start within a
window, the one with the least hash.  A seed is about half a window long, so
the seeds of a text leave no gap between them, and equal windows hold the same
seed at the same place.  Every seed points to its first place in the corpus.
Neighbouring seeds whose pointers run on in one document form a factor, so a
factor of any length is compared without its text.

Where a factor ends, a window may still go on in some other document.  The
windows that hold a repeated seed but lie in no long factor are therefore
looked up one by one.  The first document with a window never has it inside a
factor, so this check is exact.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.text import send_texts_in_small_batches
from riskpanel.operators.ranges import in_ranges, sums_before
from riskpanel.session import materialize

#: Odd multipliers that tell the places of a run of words apart; the second half gives an independent hash.
FACTORS = np.random.default_rng(13).integers(1, 2**63, (2, 256), dtype=np.uint64) | np.uint64(1)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, starts: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """Hash of the ``length`` words from each start."""
    out = np.zeros(len(starts), np.uint64)
    for k in range(length):
        out += hashes[starts + k] * FACTORS[which, k]
    # The low bits of such a sum depend on low bits alone; mixing makes every bit count in comparisons.
    out ^= out >> np.uint64(32)
    return out * np.uint64(0x9E3779B97F4A7C15)


def window_seeds(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Place of the seed of every window, and the hashes of the runs at all places."""
    size = (window + 1) // 2
    runs = run_hashes(hashes, np.arange(len(hashes) - size + 1), size)
    least = np.lib.stride_tricks.sliding_window_view(runs, window - size + 1).argmin(axis=1)
    return least + np.arange(len(least)), runs


def seeds_of(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the seeds; none for fewer words than a window."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    of_windows, runs = window_seeds(word_hashes(words), window)
    places = np.unique(of_windows)
    return places, runs[places]


def factors_of(places: np.ndarray, pointers: np.ndarray, window: int) -> np.ndarray:
    """Stretches (start, end) of at least a window on which the seeds' pointers run on together."""
    size = (window + 1) // 2
    if not len(places):
        return np.zeros((0, 2), np.int64)
    breaks = (np.diff(places) > size) | (np.diff(pointers - places) != 0)
    first = np.concatenate([[0], np.nonzero(breaks)[0] + 1])
    last = np.concatenate([first[1:], [len(places)]]) - 1
    spans = np.stack([places[first], places[last] + size], axis=1)
    return spans[spans[:, 1] - spans[:, 0] >= window]


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each of ``n`` places lies in some [start, end)."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def numbered(docs: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id`` and ``text`` with a number ``_row`` for each row, in doc_id order, and ``_low``, the first row of its doc_id.

    The second result is the number of bits that hold any place in a text.
    Unique doc_ids serve as numbers themselves, so the texts need not be
    written again; null or repeated ones are numbered in sorted ranges.
    """
    docs, ids = docs.select("doc_id", "text"), F.col("doc_id").cast("long")
    size = docs.agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids"), F.min(ids).alias("least"), F.max(ids).alias("most"),
                    F.max(F.octet_length("text")).alias("longest")).first()
    # A text of n bytes has fewer than n + 1 words.
    bits = max(1, (size.longest or 0).bit_length())
    if size.rows == size.ids and (size.rows == 0 or (size.most - size.least).bit_length() + bits < 63):
        number = ids - F.lit(size.least or 0)
        return docs.select("doc_id", "text", number.alias("_row"), number.alias("_low")), bits
    order = [F.col("doc_id").asc_nulls_first(), F.col("_tie")]
    ranged = in_ranges(docs.select("*", F.lit(0).alias("_all"), F.monotonically_increasing_id().alias("_tie")), ["_all"], order, "ranged-documents")
    rows = materialize(sums_before(ranged, ["_all"], order, {"_row": F.lit(1)}).select("doc_id", "text", "_row"), "numbered-documents")
    lows = rows.groupBy(F.col("doc_id").alias("_id")).agg(F.min("_row").alias("_low"))
    return rows.join(lows, F.col("doc_id").eqNullSafe(F.col("_id"))).select("doc_id", "text", "_row", "_low"), bits


def find_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """One row per document: doc_id, text, and the word places ``starts`` to ``ends`` of what an earlier document has too.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A word is a run
    of characters other than ASCII white space.  A stretch of ``window`` words
    repeats if it also stands in a document with a smaller doc_id; null counts
    as the smallest, and rows that share a doc_id do not repeat each other.
    Null and short texts hold no window.  Repeated rows keep their own result.
    """
    if not 2 <= window <= 256:
        raise ValueError("a window has 2 to 256 words")
    send_texts_in_small_batches(docs.sparkSession)
    # A pointer is one number: the row, and the place in its text.
    rows, bits = numbered(docs)

    def seeds(batches):
        for batch in batches:
            found = [seeds_of(t.encode("utf-8", "surrogatepass").split(), window) for t in batch["text"]]
            counts = [len(places) for places, _ in found]
            if sum(counts):
                places = np.concatenate([p for p, _ in found])
                yield pd.DataFrame({
                    "seed": np.concatenate([h for _, h in found]).view(np.int64), "here": (np.repeat(batch["_row"].to_numpy(), counts) << bits) + places})

    all_seeds = rows.where("text IS NOT NULL").select("_row", "text").mapInPandas(seeds, "seed long, here long")
    index = all_seeds.groupBy("seed").agg(F.min("here").alias("first"), F.max("here").alias("last"))
    # Written, so that the join can split the occurrences of a frequent seed over tasks.
    repeated = materialize(index.where(F.shiftright("first", bits) != F.shiftright("last", bits)).select("seed", "first"), "repeated-seeds")
    pointed = all_seeds.join(repeated, "seed").groupBy(F.shiftright("here", bits).alias("_row")).agg(F.sort_array(F.collect_list(F.struct("here", "first"))).alias("_s"))
    pointed = pointed.select("_row", F.col("_s.here").alias("here"), F.col("_s.first").alias("first"))

    def parse(batches):
        for batch in batches:
            out = []
            for row, low, text, here, first in zip(batch["_row"], batch["_low"], batch["text"], batch["here"], batch["first"]):
                words, places = text.encode("utf-8", "surrogatepass").split(), here - (row << bits)
                earlier = first >> bits < low
                spans = factors_of(places[earlier], first[earlier], window)
                # Windows whose seed repeats, without those inside a factor.
                hashes, repeats = word_hashes(words), np.zeros(len(words), bool)
                repeats[places] = True
                near = repeats[window_seeds(hashes, window)[0]]
                near &= ~covered(len(near), spans[:, 0], spans[:, 1] - window + 1)
                starts = np.nonzero(near)[0]
                keys = [run_hashes(hashes, starts, window, which).view(np.int64) for which in (0, 1)]
                out.append((row, low, spans[:, 0], spans[:, 1], starts, *keys))
            yield pd.DataFrame(out, columns=["_row", "_low", "starts", "ends", "at", "a", "b"])

    arrays = "starts array<long>, ends array<long>, at array<long>, a array<long>, b array<long>"
    parsed = materialize(rows.join(pointed, "_row").select("_row", "_low", "text", "here", "first").mapInPandas(parse, f"_row long, _low long, {arrays}"), "factors")
    windows = parsed.select("_row", "_low", F.explode(F.arrays_zip("at", "a", "b")).alias("w")).select("_row", "_low", "w.*")
    known = windows.groupBy("a", "b").agg(F.min("_low").alias("first"), F.max("_low").alias("last")).where("first < last").select("a", "b", "first")
    known = materialize(known, "repeated-windows")
    again = windows.join(known, ["a", "b"]).where("first < _low").groupBy("_row").agg(F.collect_list("at").alias("at"))
    none = F.array().cast("array<long>")
    moved = F.transform("at", lambda place: place + window)
    spans = parsed.select("_row", "starts", "ends").join(again, "_row", "left").select(
        "_row", F.concat("starts", F.coalesce("at", none)).alias("starts"), F.concat("ends", F.coalesce(moved, none)).alias("ends"))
    return rows.join(spans.where(F.size("starts") > 0), "_row", "left").select(
        "doc_id", "text", F.coalesce("starts", none).alias("starts"), F.coalesce("ends", none).alias("ends"))


def kept_words(text: str | None, starts: np.ndarray, ends: np.ndarray) -> tuple[int, list[bytes]]:
    """Number of words, and those outside the spans."""
    words = [] if text is None else text.encode("utf-8", "surrogatepass").split()
    if not len(starts):
        return len(words), words
    gone = covered(len(words), starts, ends)
    return len(words), [w for w, g in zip(words, gone) if not g]


def drop_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """doc_id and text of every document, its kept words joined by one space; texts without repeats stay as they are."""

    @F.pandas_udf("string")
    def rest(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([t if not len(s) else b" ".join(kept_words(t, s, e)[1]).decode("utf-8", "surrogatepass") for t, s, e in zip(text, starts, ends)], dtype=object)

    return find_repeats(docs, window).select("doc_id", rest("text", "starts", "ends").alias("text"))


def repeat_digests(docs: DataFrame, window: int = 13) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, and the SHA-256 of the kept words joined by one space."""

    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string")
    def digest(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for t, s, e in zip(text, starts, ends):
            n, kept = kept_words(t, s, e)
            out.append((n, n - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_sha256"])

    return find_repeats(docs, window).select("doc_id", digest("text", "starts", "ends").alias("d")).select("doc_id", "d.*")
