"""Ranked lexical search: the best documents for each item of a query set, with exact scores.

The terms of the items and the documents span a grid whose points carry
impacts, the share of a score that a term gives a document.  Each block of
documents becomes a treap on that grid: a quadtree whose cells hold the largest
impact below them.  For an item, the paths to the rows of its terms descend
together.  The sum of their cells bounds every score in a range of documents,
and the range with the highest bound is opened first, until no range can reach
the items' best scores any more.  Ranges of ``LEAF`` documents are scored in
full.

Scores follow the usual weighting by term frequency, document length and rarity,
in whole numbers, so they do not depend on the order of additions.
"""

from __future__ import annotations

import heapq
import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskpanel.llm.text import send_texts_in_small_batches
from riskpanel.session import materialize

#: Documents of a treap and of its smallest ranges, as powers of two, and items searched in one pass.
BLOCK_BITS, LEAF_BITS = 12, 6
ITEMS = 2000

#: ASCII letters and digits and everything outside ASCII belong to terms; only A-Z are lower-cased.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(text: str | None) -> list[bytes]:
    return [] if text is None else text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


class Treap:
    """Largest impacts of a block: ``levels[k]`` has a cell for every 2 ** k terms and 2 ** k documents."""

    def __init__(self, terms: np.ndarray, impacts: np.ndarray, offsets: np.ndarray, rows: int):
        self.terms, self.impacts, self.offsets = terms, impacts, offsets
        docs = len(offsets) - 1
        side = max(rows, docs, 1 << LEAF_BITS)
        column = np.repeat(np.arange(docs), np.diff(offsets))
        cells = np.zeros(((rows >> LEAF_BITS) + 1, (docs >> LEAF_BITS) + 1), np.int64)
        np.maximum.at(cells, (terms >> LEAF_BITS, column >> LEAF_BITS), impacts)
        self.levels = {LEAF_BITS: cells}
        for level in range(LEAF_BITS + 1, side.bit_length() + 1):
            cells = np.pad(cells, [(0, n % 2) for n in cells.shape])
            cells = np.maximum(np.maximum(cells[::2, ::2], cells[1::2, ::2]), np.maximum(cells[::2, 1::2], cells[1::2, 1::2]))
            self.levels[level] = cells

    def search(self, wanted: np.ndarray, mask: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The ``k`` best (-score, doc_id) of ``best`` and the block; ``mask`` is 1 for the terms of ``wanted``."""
        top = max(self.levels)
        bound = lambda level, at: int(self.levels[level][wanted >> level, at].sum())
        queue = [(-bound(top, 0), top, 0)]
        while queue:
            most, level, at = heapq.heappop(queue)
            # A score equal to the last one can still win by its doc_id.
            if most == 0 or (len(best) == k and most > best[-1][0]):
                break
            if level > LEAF_BITS:
                for child in (2 * at, 2 * at + 1):
                    if child < self.levels[level - 1].shape[1]:
                        heapq.heappush(queue, (-bound(level - 1, child), level - 1, child))
                continue
            first, last = at << LEAF_BITS, min((at + 1) << LEAF_BITS, len(ids))
            begin, end = self.offsets[first], self.offsets[last]
            sums = np.concatenate([[0], np.cumsum(self.impacts[begin:end] * mask[self.terms[begin:end]])])
            scores = np.diff(sums[self.offsets[first:last + 1] - begin])
            least = -best[-1][0] if len(best) == k else 1
            found = np.nonzero(scores >= least)[0]
            if len(found):
                best = heapq.nsmallest(k, itertools.chain(best, zip((-scores[found]).tolist(), ids[first + found].tolist())))
        return best


def _search_chunk(docs: DataFrame, items: list, k: int, item_type: T.DataType) -> DataFrame:
    """Results for items given as (item_id, text)."""
    listed = [(item, sorted(set(terms_of(text)))) for item, text in items]
    place = {t: i for i, t in enumerate(sorted({t for _, terms in listed for t in terms}))}

    def post(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = terms_of(text)
                found = [at for at in map(place.get, words) if at is not None]
                terms, counts = np.unique(np.array(found, np.int32), return_counts=True)
                rows.append((doc_id, len(words), terms, counts))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "tf"])

    # The smallest number stands for a null doc_id, so that ids stay whole numbers in Python.
    null_id = -(2**63)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(null_id)).alias("doc_id"), "text")
    postings = materialize(texts.mapInPandas(post, "doc_id long, n long, terms array<int>, tf array<long>"), "postings")
    size = postings.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    counted = postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(place), np.int64)
    for row in counted:
        weights[row.term] = math.floor(1000 * math.log((2 * size.docs + 2) / (2 * row["count"] + 1)))
    wanted = [np.array([place[t] for t in terms], np.int64) for _, terms in listed]

    def search(batches):
        best: list[list[tuple[int, int]]] = [[] for _ in wanted]
        masks = {}
        kept, held = [], 0

        def scan(block: pd.DataFrame) -> None:
            counts = block["terms"].map(len).to_numpy()
            terms, tf = np.concatenate(block["terms"].to_list()).astype(np.int64), np.concatenate(block["tf"].to_list()).astype(np.int64)
            length = np.repeat(50 + 50 * block["n"].to_numpy() * size.docs // max(size.words, 1), counts)
            impacts = weights[terms] * (10**9 * tf // (1000 * tf + 20 * length))
            treap = Treap(terms, impacts, np.concatenate([[0], np.cumsum(counts)]), len(place))
            ids = block["doc_id"].to_numpy()
            for i, rows in enumerate(wanted):
                if len(rows):
                    mask = masks.setdefault(i, np.bincount(rows, minlength=len(place)))
                    best[i] = treap.search(rows, mask, ids, best[i], k)

        for batch in batches:
            kept.append(batch)
            held += len(batch)
            if held >= 1 << BLOCK_BITS:
                scan(pd.concat(kept, ignore_index=True))
                kept, held = [], 0
        if held:
            scan(pd.concat(kept, ignore_index=True))
        rows = [(i, doc_id, -score) for i, found in enumerate(best) for score, doc_id in found]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"])

    found = postings.mapInPandas(search, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(listed)], T.StructType([T.StructField("item", T.IntegerType()), T.StructField("item_id", item_type)]))
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", F.when(F.col("doc_id") != null_id, F.col("doc_id")).alias("doc_id"), "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of each item: item_id, rank from 1, doc_id and score.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of
    the items; other columns are ignored.  Equal scores rank by doc_id, null
    first.  Documents that share no term with an item are left out, and so are
    items without terms.  Rows that repeat an id are ranked on their own.  The
    items come to the driver in chunks of ``ITEMS``; each chunk is one search
    over all documents.
    """
    send_texts_in_small_batches(docs.sparkSession)
    item_type = items.schema["item_id"].dataType
    rows = items.select("item_id", "text").toLocalIterator()
    results = []
    while chunk := [tuple(r) for r in itertools.islice(rows, ITEMS)]:
        results.append(materialize(_search_chunk(docs, chunk, k, item_type), "ranked-documents"))
    if not results:
        results = [_search_chunk(docs.limit(0), [], k, item_type)]
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
