"""Whitening of embeddings: the leading principal components, each scaled to variance one.

The components are found without the covariance matrix.  A block of directions
is multiplied with it in passes over the distributed vectors; a Chebyshev
polynomial of such products damps all but the leading part of the spectrum.  QR
and a Rayleigh-Ritz step then turn the block towards the components.  This
repeats until the residuals certify them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.session import materialize

#: Directions beyond the wanted ones, which speed up convergence, and products in one polynomial.
GUARD, DEGREE = 8, 8

#: Steps per unit when numbers are rounded down, which makes sums exact.
STEPS = 64


def _summed(rows: DataFrame, partial, kind: str) -> dict[tuple[int, int], float]:
    """Sum over all tasks of the matrices that ``partial`` makes of a stack of vectors."""

    def add(batches):
        total = 0
        for batch in batches:
            total = total + partial(np.stack(batch["x"]))
        if not np.isscalar(total):
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "s": total.ravel()})

    sums = rows.mapInPandas(add, f"i int, j int, s {kind}").groupBy("i", "j").agg(F.sum("s").alias("s")).collect()
    out = np.zeros((1 + max(r.i for r in sums), 1 + max(r.j for r in sums)), np.int64 if kind == "long" else float)
    for r in sums:
        out[r.i, r.j] = r.s
    return out


def leading_components(multiply, dim: int, wanted: int, exactness: float = 1e-14) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors, largest first, of a covariance matrix known by its products.

    ``multiply(q)`` returns the matrix times ``q``.  The result is certified
    when every residual is below ``exactness`` of the largest eigenvalue, or
    when rounding keeps the residuals from falling further.
    """
    block = min(dim, wanted + GUARD)
    q = np.eye(dim) if block == dim else np.linalg.qr(np.random.default_rng(0).normal(size=(dim, block)))[0]
    before = np.inf
    while True:
        product = multiply(q)
        inner = q.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        residual = np.linalg.norm(product - q * values, axis=0)[:wanted].max()
        settled = residual > before / 2 and residual <= 1e-11 * values[0]
        if block == dim or values[0] <= 0 or residual <= exactness * values[0] or settled:
            return np.maximum(values[:wanted], 0.0), q[:, :wanted]
        before = residual
        # Chebyshev polynomial on [0, least value of the block], scaled to 1 at the largest value.
        middle = max(values[-1], 1e-14 * values[0]) / 2
        scale = middle / (values[0] - middle)
        step, older, newer = scale, q, (product - middle * q) * scale / middle
        for _ in range(DEGREE - 1):
            following = 1 / (2 / scale - step)
            older, newer = newer, 2 * (multiply(newer) - middle * newer) * following / middle - step * following * older
            step = following
        q = np.linalg.qr(newer)[0]


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """One row per vector and component, with the vector's whitened coordinate.

    Reads ``vec_id`` and ``embedding``; other columns are ignored.  Vectors that
    are null, empty or hold a null or non-finite number are dropped, and so are
    those of another length than most (of the longer one where lengths tie).
    Numbers are rounded down to steps of 1/64.  The components are fitted on the
    distinct rounded vectors, ``n`` in number, so copies weigh nothing.

    Returns vec_id; component, from 1; n; deviation, the squared distance to the
    mean times n squared; whitened; explained, the component's share of the
    total variance; and identity_error, the largest entry by which the whitened
    covariance differs from the identity.  Directions without variance are no
    components, so equal vectors give no rows.
    """
    v = F.col("embedding").cast("array<double>")
    usable = v.isNotNull() & ~F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    steps = F.transform(v, lambda c: F.floor(STEPS * c) + 1_000_000)
    rows = materialize(vectors.where(usable & (F.size(v) > 0)).select("vec_id", steps.alias("x")), "rounded-vectors")
    empty = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = rows.groupBy(F.size("x").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], empty.format(vectors.schema["vec_id"].dataType.simpleString()))
    dim = lengths.dim
    rows = rows.where(F.size("x") == dim)
    distinct = materialize(rows.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    sums = _summed(distinct, lambda x: x.sum(axis=0, dtype=np.int64)[None], "long")[0]
    mean = sums / n

    def multiply(q: np.ndarray) -> np.ndarray:
        return _summed(distinct, lambda x: (x - mean).T @ ((x - mean) @ q), "double") / n

    values, axes = leading_components(multiply, dim, min(components, dim))
    total = _summed(distinct, lambda x: np.array([[((x - mean) ** 2).sum()]]), "double")[0, 0] / n
    found = values > 1e-12 * max(total, 1e-300)
    values, axes = values[found], axes[:, found]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], empty.format(vectors.schema["vec_id"].dataType.simpleString()))
    turn = axes / np.sqrt(values)
    error = float(np.abs(turn.T @ multiply(turn) - np.eye(len(values))).max())

    @F.pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(x) - mean) @ turn)) if len(x) else pd.Series([], dtype=object)

    listed = F.array(*[F.lit(int(s)) for s in sums]).cast("array<long>")
    off = F.zip_with("x", listed, lambda a, s: (a * n - s) * (a * n - s))
    shares = F.array(*[F.lit(float(e / total)) for e in values])
    spread = rows.select("vec_id", F.aggregate(off, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"), project("x").alias("w"))
    return spread.select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
