"""Data envelopment analysis: relative efficiency of every unit within its peer group.

For unit ``o`` with inputs ``x_o`` and outputs ``y_o`` and the group's
eligible units as peers (itself included), the envelopment programmes are

    input orientation:   min t   s.t. sum(l x) <= t x_o, sum(l y) >= y_o, l >= 0
    output orientation:  max p   s.t. sum(l y) >= p y_o, sum(l x) <= x_o, l >= 0

with ``sum(l) = 1`` added under variable returns.  The input score is
``t`` and the output score ``1 / p``.  By linear-programming duality they
equal the multiplier forms (max ``u.y_o`` with ``v.x_o = 1`` and
``u.y_k <= v.x_k``, and the output and free-intercept variants), so one
solver serves all six forms, and the peer weights ``l`` come with it.

A unit inefficient within some part of its group is dominated by a mix of others,
and any programme can swap it for that mix, so only efficient units matter as
peers.  A group of up to ``block_size`` units is scored in one task.  For larger
ones no task needs all units:

1. Units are dealt to blocks, and each block keeps its efficient ones.  Those left
   are dealt anew while their number falls and they do not fit one block.
2. Every block of the group is scored against the efficient units, or the first
   part of them where there are too many for one task.  The programme's prices
   ``(v, u)`` come with the score.
3. The prices are checked against the other parts.  A peer whose outputs are worth
   more than its inputs at these prices is violated: it could lower the score.
   The most violated peers join the block's working set and the units that found
   them are scored anew, until none is left.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpanel.operators import lp
from riskpanel.operators.grouping import attach
from riskpanel.session import materialize

OK = "ok"
EXCLUDED = "excluded"

_PEER_MIN = 1e-9
#: Worth above zero, at prices where the unit's own inputs or outputs are worth 1, that makes a peer violated.
_VIOLATED = 1e-9

#: How far below 1 the score of an inefficient unit is, and how far it must be for a programme to stop early.
_INEFFICIENT, _SURELY_INEFFICIENT = 1e-9, 1e-6

#: Units scored together in one task, and efficient units that every block of a group gets as its first peers.
DEFAULT_BLOCK = 8192
#: Programmes solved in one batch, and products of prices and peers held at once.
_BATCH, _WORTHS = 1024, 1 << 20
#: Programmes of the first batch, and faces of the frontier after which no more are kept as starts for others.
_FIRST_BATCH, _FACES = 256, 2048
#: Dealing the efficient units anew goes on while it leaves at most this share of them.
_WORTHWHILE = 0.8

PEER_TYPE = T.ArrayType(
    T.StructType([T.StructField("object_id", T.StringType()), T.StructField("weight", T.DoubleType())])
)


def _but_largest(values: np.ndarray, drop: bool) -> np.ndarray:
    """Column positions for every row of ``values``, without that of the row's largest value if ``drop``."""
    if not drop:
        return np.tile(np.arange(values.shape[1]), (len(values), 1))
    places = np.arange(values.shape[1] - 1)
    return places + (places >= values.argmax(axis=1)[:, None])


def _start_bases(x: np.ndarray, y: np.ndarray, vrs: bool, orientation: str) -> np.ndarray:
    """A feasible basis for each unit: itself as its own peer with score 1, and slacks.

    The shared columns are the input slacks, the output surpluses and then the
    peers.  With the unit's own weight and the radial factor at 1 every slack is 0.
    """
    slacks = lp.SHARED + _but_largest(x, orientation == "input" or not vrs)
    surpluses = lp.SHARED + x.shape[1] + _but_largest(y, not (vrs and orientation == "input"))
    return np.concatenate([np.tile([lp.OWN, lp.RADIAL], (len(x), 1)), slacks, surpluses], axis=1)


def _borrowed_bases(shared, radial, cost: float, b, basis, faces: np.ndarray, bases: np.ndarray) -> np.ndarray:
    """The start ``basis`` of each programme, or a better one from a face of the frontier found before.

    ``faces`` are the prices of solved programmes and ``bases`` their bases.
    At any of these prices no peer is worth more than nothing, so each bounds
    the score of every other unit.  The face with the tightest bound is mostly
    the unit's own or a neighbour of it.
    """
    size = cost * (radial @ faces.T)
    bound = np.divide(b @ faces.T, size, out=np.full(size.shape, -np.inf), where=size > _PEER_MIN)
    best = bound.argmax(axis=1)
    some = np.nonzero(np.isfinite(bound[np.arange(len(b)), best]))[0]
    reached, found = lp.make_feasible(shared, radial[some], cost, b[some], bases[best[some]])
    basis[some[found]] = reached[found]
    return basis


def score_units(
    X: np.ndarray, Y: np.ndarray, wanted: np.ndarray, returns: str, orientation: str,
    among: np.ndarray | None = None, only_efficient: bool = False, with_mixes: bool = True,
):
    """Scores the units at positions ``wanted`` against all rows of ``X`` (n x m) and ``Y`` (n x s).

    With ``among``, only the rows at these positions and the unit itself are
    peers.  With ``only_efficient``, a programme stops as soon as the unit is
    known to be inefficient, so scores below 1 are upper bounds.

    Returns their efficiencies, the prices of inputs, outputs and, under
    variable returns, the intercept, and one mapping of positions to peer
    weights for each, empty without ``with_mixes``.

    The programmes hold only the peers that some unit has asked for.  The prices
    of each solution are checked against all peers, the most violated ones join,
    and the programmes that found them go on from where they stopped.  After the
    first batch, programmes start from the faces of the frontier found so far.
    """
    n, m, s, vrs = len(X), X.shape[1], Y.shape[1], returns == "vrs"
    scale = np.concatenate([X.max(axis=0), Y.max(axis=0)])
    # Column scaling changes no score and keeps the bases well conditioned.
    scale = np.concatenate([np.where(scale > 0, scale, 1.0), np.ones(int(vrs))])
    peers = np.concatenate([X, Y, np.ones((n, int(vrs)))], axis=1) / scale
    # Under constant returns a unit of any size is the same peer, so all count with equal size.
    size = np.ones(n) if vrs else peers.max(axis=1)
    peers = peers / size[:, None]
    slacks = np.concatenate([np.eye(len(scale))[:m], -np.eye(len(scale))[m:m + s]])
    among = np.arange(n) if among is None else among
    offered, asked, place, may_join = peers[among], np.zeros(0, int), np.full(n, -1), np.zeros(n, bool)
    may_join[among] = True
    cost = 1.0 if orientation == "input" else -1.0
    enough = cost - _SURELY_INEFFICIENT if only_efficient else -np.inf
    score, prices, mixes = np.zeros(len(wanted)), np.zeros((len(wanted), len(scale))), [{} for _ in wanted]
    # Without outputs any factor is feasible: the score is 0, but for inputs shrunk under variable returns.
    free = ~(Y[wanted] > 0).any(axis=1) & ((orientation == "output") | (not vrs))
    for at in np.nonzero(free)[0] if vrs else ():
        mixes[at][int(wanted[at])] = 1.0
    solve, first = np.nonzero(~free)[0], lp.SHARED + m + s
    faces, bases = np.zeros((0, len(scale))), np.zeros((0, len(scale)), int)

    def join(joining: np.ndarray) -> np.ndarray:
        joining = np.unique(joining[place[joining] < 0])
        place[joining] = len(asked) + np.arange(len(joining))
        return np.concatenate([asked, joining])

    for part in np.split(solve, np.arange(_FIRST_BATCH, len(solve), _BATCH)):
        units = peers[wanted[part]]
        radial, b = -units, units.copy()
        if orientation == "input":
            radial[:, m:], b[:, :m] = 0.0, 0.0
        else:
            radial[:, :m], b[:, m:m + s] = 0.0, 0.0
            radial[:, m + s:] = 0.0
        basis = _start_bases(units[:, :m], units[:, m:m + s], vrs, orientation)
        values, price, going = np.zeros(b.shape), np.zeros(b.shape), np.arange(len(part))
        if len(faces):
            basis = _borrowed_bases(np.concatenate([slacks, peers[asked]]).T, radial, cost, b, basis, faces, bases)
        while going.size:
            shared = np.concatenate([slacks, peers[asked]]).T
            basis[going], values[going], price[going] = lp.minimise(
                shared, radial[going], cost, b[going], basis[going], enough)
            going = going[cost * (values[going] * (basis[going] == lp.RADIAL)).sum(axis=1) >= enough]
            rows, best = _violations(price[going], offered)
            best = among[best]
            going, asked = going[rows[place[best] < 0]], join(best)
        factor = np.where(basis == lp.RADIAL, values, 0.0).sum(axis=1)
        score[part] = factor if orientation == "input" else 1.0 / factor
        prices[part] = price / scale / size[wanted[part], None]
        for row, at in zip(*np.nonzero(with_mixes & (values > _PEER_MIN) & ((basis == lp.OWN) | (basis >= first)))):
            p, c = part[row], basis[row, at]
            peer = int(wanted[p] if c == lp.OWN else asked[c - first])
            mixes[p][peer] = mixes[p].get(peer, 0.0) + float(values[row, at] * size[wanted[p]] / size[peer])
        if len(faces) < _FACES:
            # A unit that is its own peer joins the others, so that its face serves any programme.
            own = (basis == lp.OWN).any(axis=1)
            solved = (cost * factor >= enough) & (~own | may_join[wanted[part]]) & (basis == lp.RADIAL).any(axis=1)
            asked = join(wanted[part[own & solved]])
            basis = np.where(basis == lp.OWN, first + place[wanted[part], None], basis)
            faces, bases = np.concatenate([faces, price[solved]]), np.concatenate([bases, basis[solved]])
    return np.clip(score, 0.0, 1.0), prices, mixes


def _matrix(series: pd.Series, width: int) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=float) for v in series]) if len(series) else np.zeros((0, width))


def _named(mix: dict[int, float], names: np.ndarray) -> list[dict]:
    """Peer weights by id in id order; units that share an id are taken together."""
    weights: dict[str, float] = {}
    for at, weight in mix.items():
        weights[names[at]] = weights.get(names[at], 0.0) + weight
    return [{"object_id": k, "weight": w} for k, w in sorted(weights.items())]


def _violations(prices: np.ndarray, peers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``prices`` at which some peer is worth more than nothing, and the peer worth most for each."""
    rows, best = [np.zeros(0, int)], [np.zeros(0, int)]
    step = max(1, _WORTHS // max(1, len(peers)))
    for begin in range(0, len(prices) if len(peers) else 0, step):
        worth = prices[begin:begin + step] @ peers.T
        most = worth.argmax(axis=1)
        hit = np.nonzero(worth[np.arange(len(most)), most] > _VIOLATED)[0]
        rows.append(hit + begin)
        best.append(most[hit])
    return np.concatenate(rows), np.concatenate(best)


def _solver_partitions(keys: int) -> int:
    """Partitions for ``keys`` heavy (group, block) tasks: so many that few tasks get several of them.

    An empty task still takes some 50 ms, so they are not many more than the keys.
    """
    return max(1, keys + min(keys, 1000))


def _dealt(df: DataFrame, id_col: str, by: list[str], sizes: DataFrame, salt: int = 0) -> DataFrame:
    """``df`` with its ``_block``, one of the group's ``_blocks`` in ``sizes``."""
    place = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit(salt)), F.col("_blocks"))
    return attach(df, sizes, by, "inner").withColumn("_block", place)


def efficiency(
    df: DataFrame,
    id_col: str,
    by: Sequence[str] = ("timeperiod",),
    returns: str = "crs",
    orientation: str = "input",
    with_peers: bool = False,
    block_size: int = DEFAULT_BLOCK,
    n_inputs: int | None = None,
    n_outputs: int | None = None,
) -> DataFrame:
    """Scores rows of ``df`` (``by``, ``id_col``, ``inputs``, ``outputs``, ``eligible``).

    ``inputs`` and ``outputs`` are ``array<double>`` columns.  Rows whose
    ``eligible`` is false get null efficiency and status ``excluded`` and
    are nobody's peer.  The result has ``by``, ``id_col``, ``efficiency``,
    ``status`` and, with ``with_peers``, ``peers``.
    """
    if returns not in ("crs", "vrs") or orientation not in ("input", "output"):
        raise ValueError("returns must be crs or vrs and orientation input or output")
    by = list(by)
    if n_inputs is None or n_outputs is None:
        first = df.select(F.size("inputs").alias("a"), F.size("outputs").alias("b")).filter("a >= 0").first()
        n_inputs, n_outputs = (int(first["a"]), int(first["b"])) if first else (0, 0)
    vector, vrs = T.ArrayType(T.DoubleType()), returns == "vrs"
    keys = [df.schema[c] for c in by] + [T.StructField("_block", T.LongType())]
    unit = [df.schema[id_col], T.StructField("inputs", vector), T.StructField("outputs", vector)]
    result = [T.StructField("efficiency", T.DoubleType()), T.StructField("prices", vector), T.StructField("peers", PEER_TYPE)]
    solved_schema, member_schema = T.StructType(keys + unit + result), T.StructType(keys + unit)

    def sizes_of(units: DataFrame):
        """Blocks of each group, and one row with the number of units and blocks and the most blocks of a group."""
        sizes = units.groupBy(*by).agg(F.count(F.lit(1)).alias("_units"))
        sizes = sizes.select(*by, "_units", F.ceil(F.col("_units") / F.lit(float(block_size))).cast("long").alias("_blocks"))
        return sizes.drop("_units"), sizes.agg(F.sum("_units").alias("units"), F.sum("_blocks").alias("blocks"), F.max("_blocks").alias("most")).first()

    def solve(units: pd.DataFrame, members: pd.DataFrame | None) -> pd.DataFrame:
        """Scores the ``units`` of a block against the ``members`` of its working set, or against each other."""
        if units.empty:
            return pd.DataFrame(columns=solved_schema.names, dtype=object)
        rows = units if members is None else pd.concat([units[unit_columns], members[unit_columns]])
        among = None if members is None else np.arange(len(units), len(rows))
        score, prices, mixes = score_units(
            _matrix(rows["inputs"], n_inputs), _matrix(rows["outputs"], n_outputs), np.arange(len(units)), returns, orientation, among,
            with_mixes=with_peers)
        out = units[member_schema.names].copy()
        out["efficiency"], out["prices"], out["peers"] = score, list(prices), None
        if with_peers:
            names = rows[id_col].astype(str).to_numpy()
            out["peers"] = [_named(mix, names) for mix in mixes]
        return out[solved_schema.names]

    def keep_efficient(units: pd.DataFrame) -> pd.DataFrame:
        """The efficient units of a block, one of each set of equal ones."""
        X, Y = _matrix(units["inputs"], n_inputs), _matrix(units["outputs"], n_outputs)
        single = np.unique(np.concatenate([X, Y], axis=1), axis=0, return_index=True)[1]
        X, Y, units = X[single], Y[single], units.iloc[single]
        score, _, _ = score_units(X, Y, np.arange(len(X)), returns, orientation, only_efficient=True, with_mixes=False)
        # Under variable returns a unit without outputs can still be part of a mix, for its small inputs.
        return units[(score >= 1 - _INEFFICIENT) | (vrs & ~(Y > 0).any(axis=1))][member_schema.names]

    unit_columns = [id_col, "inputs", "outputs"]
    elig = df.filter(F.col("eligible")).select(*by, *unit_columns)
    sizes, counts = sizes_of(elig)
    tasks = _solver_partitions(int(counts["blocks"] or 0))
    # The programmes are CPU-bound Python work on little data, so the blocks are spread over an explicit
    # number of partitions; adaptive execution would otherwise coalesce the small shuffle into a single task.
    blocks = _dealt(elig, id_col, by, sizes).select(*member_schema.names).repartition(tasks, *by, "_block")
    if (counts["most"] or 0) <= 1:
        solved = blocks.groupBy(*by, "_block").applyInPandas(lambda units: solve(units, None), solved_schema)
    else:
        frame = materialize(blocks.groupBy(*by, "_block").applyInPandas(keep_efficient, member_schema), "efficient_units")
        parts, left = sizes_of(frame)
        before, salt = counts, 0
        while left["most"] > 1 and left["units"] <= _WORTHWHILE * before["units"]:
            before, salt = left, salt + 1
            again = _dealt(frame.drop("_block"), id_col, by, parts, salt).select(*member_schema.names)
            again = again.repartition(_solver_partitions(int(left["blocks"])), *by, "_block")
            frame = materialize(again.groupBy(*by, "_block").applyInPandas(keep_efficient, member_schema), "efficient_units")
            parts, left = sizes_of(frame)
        frame = _dealt(frame.drop("_block"), id_col, by, parts, salt + 1).withColumnRenamed("_block", "_part")
        solved = _score_in_blocks(blocks, frame, solve, id_col, by, sizes, parts, left["most"] > 1, solved_schema, member_schema, vrs, tasks)

    scored = solved.select(*by, id_col, "efficiency", F.lit(OK).alias("status"), "peers")
    excluded = df.filter(~F.col("eligible")).select(
        *by, id_col, F.lit(None).cast("double").alias("efficiency"), F.lit(EXCLUDED).alias("status"), F.lit(None).cast(PEER_TYPE).alias("peers")
    )
    out = scored.unionByName(excluded)
    return out if with_peers else out.drop("peers")


def _score_in_blocks(units, frame, solve, id_col, by, sizes, parts, several, solved_schema, member_schema, vrs, tasks) -> DataFrame:
    """Scores every block against the first part of its group's ``frame``, then lets violated peers of other parts join."""
    place, columns = [*by, "_block"], [id_col, "inputs", "outputs"]
    blocks = sizes.select(*by, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_block"))
    members = attach(frame.where("_part = 0").select(*by, *columns), blocks, by, "inner").select(*member_schema.names)

    def score(some: DataFrame, members: DataFrame) -> DataFrame:
        sides = [side.repartition(tasks, *place).groupBy(*place) for side in (some, members)]
        return sides[0].cogroup(sides[1]).applyInPandas(solve, solved_schema)

    solved = score(units, members)
    if not several:
        return solved
    found_schema = T.StructType([f for f in member_schema.fields] + [T.StructField("_unit", member_schema[id_col].dataType)])

    def check(asking: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or offered.empty:
            return pd.DataFrame(columns=found_schema.names, dtype=object)
        peers = np.concatenate([np.vstack(offered["inputs"]), np.vstack(offered["outputs"]), np.ones((len(offered), int(vrs)))], axis=1)
        prices = np.vstack(asking["prices"])
        if not vrs:
            # Units of any size count alike, so columns, peers and prices are compared by their largest entries.
            scale = np.where(peers.max(axis=0) > 0, peers.max(axis=0), 1.0)
            peers, prices = peers / scale, prices * scale
            peers = peers / peers.max(axis=1, keepdims=True)
            prices = prices / np.maximum(np.abs(prices).max(axis=1, keepdims=True), 1e-300)
        rows, best = _violations(prices, peers)
        out = offered.iloc[best][columns].reset_index(drop=True)
        for name in place:
            out[name] = asking[name].to_numpy()[rows]
        out["_unit"] = asking[id_col].to_numpy()[rows]
        return out[found_schema.names]

    tiles = parts.select(*by, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_part"))
    offered = attach(frame.select(*by, *columns, "_part"), blocks, by, "inner").groupBy(*place, "_part")
    members, open_units, final = materialize(members, "working_sets"), materialize(solved, "block_scores"), []
    while True:
        # The prices of every block meet every part of the efficient units, each pair in a task of its own.
        asking = attach(open_units.select(*place, id_col, "prices"), tiles, by, "inner").groupBy(*place, "_part")
        found = asking.cogroup(offered).applyInPandas(check, found_schema)
        found = materialize(found.join(members.select(*place, id_col), [*place, id_col], "left_anti"), "violated_peers")
        if found.isEmpty():
            return reduce(DataFrame.unionByName, final, open_units)
        members = materialize(members.unionByName(found.dropDuplicates([*place, id_col]).select(*member_schema.names)), "working_sets")
        again = found.select(*place, F.col("_unit").alias(id_col)).distinct()
        final.append(open_units.join(again, [*place, id_col], "left_anti").select(*solved_schema.names))
        some = open_units.join(again, [*place, id_col], "left_semi").select(*member_schema.names)
        open_units = materialize(score(some, members.join(again.select(*place).distinct(), place, "left_semi")), "block_scores")
