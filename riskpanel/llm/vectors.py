"""Near-duplicate embeddings: exact cosine joins within a label, with most pairs ruled out early.

The vectors of a label are dealt into tiles around pivots, and a pair of tiles
is one task's work.  A vector goes only to tiles that can hold a partner: two
linked vectors with different nearest pivots both lie close to the plane
halfway between these.  Vectors are turned onto the principal axes of the whole
table, so that the leading dimensions carry most of every product.  After each slice
of dimensions the rest of a product is at most the product of the two
remaining norms; pairs that cannot reach the threshold any more are dropped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.llm.components import connected_components
from riskpanel.session import materialize

#: Vectors in a tile, dimensions after which pairs are ruled out, and pairs finished at a time.
TILE, SLICES, PAIRS = 1024, (8, 24), 50_000
#: Most pivots that the vectors of a label are dealt around; fuller tiles are split, so any number gives the same links.
PIVOTS = 256


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Axes by decreasing energy for each dimension count, from sums of products over all unit vectors."""

    def products(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for dim, rows in batch.groupby("dim"):
                x = np.stack(rows["v"])
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                sums[dim] = sums.get(dim, 0) + x.T @ x
        for dim, total in sums.items():
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"dim": dim, "i": i.ravel(), "j": j.ravel(), "s": total.ravel()})

    summed = vectors.select("dim", "v").mapInPandas(products, "dim int, i int, j int, s double")
    rows = summed.groupBy("dim", "i", "j").agg(F.sum("s").alias("s")).collect()
    moments: dict[int, np.ndarray] = {}
    for r in rows:
        moments.setdefault(r.dim, np.zeros((r.dim, r.dim)))[r.i, r.j] = r.s
    return {dim: np.linalg.eigh((m + m.T) / 2)[1][:, ::-1] for dim, m in moments.items()}


def choose_pivots(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Up to ``PIVOTS`` unit vectors for each dimension count: those first by hash."""
    first = F.row_number().over(Window.partitionBy("dim").orderBy(F.xxhash64("id"), "id"))
    rows = vectors.select("dim", "id", "v").withColumn("place", first).where(F.col("place") <= PIVOTS).orderBy("dim", "place").collect()
    pivots: dict[int, list[np.ndarray]] = {}
    for r in rows:
        pivots.setdefault(r.dim, []).append(np.array(r.v) / np.linalg.norm(r.v))
    return {dim: np.stack(p) for dim, p in pivots.items()}


def tiles_in_reach(x: np.ndarray, pivots: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Nearest pivot of each unit vector, and which pivots' vectors it may be linked with.

    Let x be nearest to p, and y to q.  Then x(p - q) = (x - y)(p - q) + y(p - q),
    whose last term is not above 0.  So it is at most |x - y| |p - q|.
    """
    products = x @ pivots.T
    home = products.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    lead = products[np.arange(len(x)), home][:, None] - products
    return home, lead <= np.sqrt(max(2 - 2 * threshold, 0)) * apart[home] + 1e-6


def similar_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows i of ``x`` and j of ``y`` whose cosine reaches the threshold."""
    nx, ny = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    u, w = (x / nx[:, None]) @ axes, (y / ny[:, None]) @ axes
    ends = [e for e in SLICES if e < x.shape[1]] or [x.shape[1]]
    rest = lambda a: [np.sqrt(np.maximum((a[:, e:] ** 2).sum(axis=1), 0)) for e in ends]
    ru, rw, least, found = rest(u), rest(w), threshold - 1e-9, []
    for start in range(0, len(x), 256):
        part = slice(start, start + 256)
        first = u[part, : ends[0]] @ w[:, : ends[0]].T
        left_i, left_j = np.nonzero(first + ru[0][part, None] * rw[0] >= least)
        sums = first[left_i, left_j]
        left_i = left_i + start
        for at in range(0, len(left_i), PAIRS):
            i, j, s = left_i[at : at + PAIRS], left_j[at : at + PAIRS], sums[at : at + PAIRS]
            for k in range(1, len(ends)):
                s = s + np.einsum("pd,pd->p", u[i, ends[k - 1] : ends[k]], w[j, ends[k - 1] : ends[k]])
                open_ = s + ru[k][i] * rw[k][j] >= least
                i, j, s = i[open_], j[open_], s[open_]
            close = np.einsum("pd,pd->p", x[i], y[j]) / (nx[i] * ny[j]) >= threshold
            found.append((i[close], j[close]))
    return tuple(np.concatenate([f[side] for f in found]) if found else np.zeros(0, int) for side in (0, 1))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of the component of each of ``n`` nodes."""
    root = np.arange(n)
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        np.minimum.at(lower, b, root[a])
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def link_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Reads ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Vectors of one label, with equally many dimensions, are linked if their
    cosine in double precision is at least ``threshold``.  Vectors that are
    null, zero or hold a null or non-finite number, and rows with a null label
    or vec_id, link with nothing.  ``kept`` is true for the smallest vec_id of
    each component.  Equal vectors are compared once and counted in full.
    """
    v = F.col("embedding").cast("array<double>")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & v.isNotNull() & ~odd & F.exists(v, lambda x: x != 0)
    keyed = materialize(
        vectors.select("vec_id", "label", v.alias("v"), F.size(v).alias("dim"), F.coalesce(usable, F.lit(False)).alias("usable"))
        .withColumn("same", F.struct("label", F.xxhash64("v").alias("h"), F.xxhash64(F.lit(1), "v").alias("g"))), "vectors",
    )
    distinct = materialize(
        keyed.where("usable").groupBy("same").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
            F.first("dim").alias("dim"), F.first("v").alias("v")), "distinct-vectors",
    )
    axes, pivots = principal_axes(distinct), choose_pivots(distinct)

    @F.pandas_udf("home int, near array<int>")
    def reach(v: pd.Series, tiles: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"home": 0, "near": None}, index=v.index)
        for (dim, count), rows in v.groupby([v.map(len), tiles]):
            x = np.stack(rows)
            home, near = tiles_in_reach(x / np.linalg.norm(x, axis=1, keepdims=True), pivots[dim][:count], threshold)
            out.loc[rows.index, "home"] = home
            out.loc[rows.index, "near"] = pd.Series([np.flatnonzero(n) for n in near], index=rows.index)
        return out

    tiles = distinct.groupBy("label", "dim").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    placed = distinct.join(tiles, ["label", "dim"]).withColumn("reach", reach("v", "tiles"))
    # A pivot with many vectors has several tiles; a label has at most PIVOTS entries.
    parts = placed.groupBy("label", "dim", "reach.home").agg(F.ceil(F.count("*") / (2 * TILE)).cast("int").alias("parts"))
    parts = parts.groupBy("label", "dim").agg(F.map_from_entries(F.collect_list(F.struct("home", "parts"))).alias("parts"))
    tile = lambda pivot, part: pivot.cast("long") * 2**32 + part
    count = lambda pivot: F.coalesce(F.try_element_at("parts", pivot), F.lit(1))
    home = F.col("reach.home")
    others = F.flatten(F.transform("reach.near", lambda q: F.transform(F.sequence(F.lit(0), count(q) - 1), lambda part: tile(q, part))))
    dealt = placed.join(parts, ["label", "dim"]).select(
        "label", "dim", "id", "copies", "v", tile(home, F.pmod(F.xxhash64("id"), count(home))).alias("own"), F.explode(others).alias("other")
    )

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        one = cell["own"] == cell["low"]
        a = cell[one]
        b = a if cell["low"].iloc[0] == cell["high"].iloc[0] else cell[~one]
        if not len(a) or not len(b):
            return pd.DataFrame({"id": [], "n": [], "root": []})
        i, j = similar_pairs(np.stack(a["v"]), np.stack(b["v"]), axes[int(cell["dim"].iloc[0])], threshold)
        ids = np.unique(np.concatenate([a["id"], b["id"]]))
        left, right = a["id"].to_numpy()[i], b["id"].to_numpy()[j]
        other = left != right
        left, right, i, j = left[other], right[other], i[other], j[other]
        p, q = np.searchsorted(ids, left), np.searchsorted(ids, right)
        n = np.bincount(p, b["copies"].to_numpy()[j], len(ids))
        if b is not a:
            n += np.bincount(q, a["copies"].to_numpy()[i], len(ids))
        linked = n > 0
        return pd.DataFrame({"id": ids[linked], "n": n[linked].astype(np.int64), "root": ids[_roots(len(ids), p, q)][linked]})

    cells = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    found = materialize(cells.groupBy("label", "dim", "low", "high").applyInPandas(compare, "id long, n long, root long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    resolved = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        F.col("same").alias("key"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("root"))
    component = F.coalesce("root", "vec_id")
    return keyed.join(resolved, F.col("usable") & (F.col("same") == F.col("key")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
