"""Radial programmes of frontier analysis, solved in batches by the revised simplex method.

All programmes of a batch share their columns but two, the radial factor ``t`` and the unit's own weight ``w``:

    minimise cost * t   subject to   shared @ z + radial * t + (b - radial) * w = b,   z >= 0, t >= 0, w >= 0

so ``t = w = 1`` is always a feasible start.  Columns are numbered with these two first.

Scaled data has many exact zeros and ties, so most pivots are degenerate.  The
leaving column is therefore chosen by the lexicographic ratio test, which never
returns to an earlier basis.  Only the inverse of the small basis is kept; it
is rebuilt from the basis every few pivots and before a result is accepted, so
rounding errors do not pile up.  A programme that loses its way starts again and
rebuilds the inverse at every pivot.  One that still makes no progress is solved
in exact fractions with Bland's rule, which always ends.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

_TOL = 1e-10
#: Least entry to pivot on; smaller ones make a basis nearly singular.
_PIVOT = 1e-7
#: Pivots after which the inverse is rebuilt from the basis.
_REBUILD = 16
#: Pivots without a better objective after which a programme is solved in fractions.
_PATIENCE = 400
#: Pivots after which a programme gives up a borrowed basis.
_BORROWED = 64


#: Column numbers of the radial factor and of the unit's own weight; shared columns follow.
RADIAL, OWN, SHARED = 0, 1, 2


def _columns(shared: np.ndarray, radial: np.ndarray, b: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The columns with these numbers, one row of numbers for each programme."""
    rows = shared.T[np.maximum(numbers - SHARED, 0)]
    for number, own in ((RADIAL, radial), (OWN, b - radial)):
        k, at = np.nonzero(numbers == number)
        rows[k, at] = own[k]
    return rows


def _basis_columns(shared: np.ndarray, radial: np.ndarray, b: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The basis matrix of each programme."""
    return _columns(shared, radial, b, basis).transpose(0, 2, 1)


def _inverses(matrices: np.ndarray) -> np.ndarray:
    """Inverse of each matrix, NaN where it has none."""
    try:
        return np.linalg.inv(matrices)
    except np.linalg.LinAlgError:
        out = np.full(matrices.shape, np.nan)
        for i, matrix in enumerate(matrices):
            try:
                out[i] = np.linalg.inv(matrix)
            except np.linalg.LinAlgError:
                pass
        return out


def _leaving(ratios: np.ndarray, column: np.ndarray, inverse: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Row that leaves each basis: least ratio, ties by the least row of the inverse relative to the first basis."""
    least = ratios.min(axis=1, keepdims=True)
    tied = ratios <= least + _TOL * np.maximum(1.0, np.abs(least))
    several = np.nonzero(tied.sum(axis=1) > 1)[0]
    if several.size:
        left = tied[several]
        rows, first, size = inverse[several], start[several], np.where(left, column[several], 1.0)
        for place in range(first.shape[2]):
            key = np.where(left, (rows @ first[:, :, place, None])[:, :, 0] / size, np.inf)
            left &= key <= key.min(axis=1, keepdims=True) + _TOL
            unsettled = left.sum(axis=1) > 1
            if not unsettled.any():
                break
            if 2 * unsettled.sum() < len(left):
                tied[several] = left
                several, left, rows, first, size = (v[unsettled] for v in (several, left, rows, first, size))
        tied[several] = left
    return tied.argmax(axis=1)


def minimise(shared: np.ndarray, radial: np.ndarray, cost: float, b: np.ndarray, basis: np.ndarray, enough: float = -np.inf):
    """Solves ``k`` programmes with ``r`` rows, each from a feasible basis of its own.

    ``shared`` is (r, n), ``radial`` and ``b`` are (k, r), and ``basis`` (k, r)
    lists column numbers.  Returns the optimal basis, the values of its
    columns, and the prices of the rows, at which no column has a negative
    reduced cost.  A programme whose objective falls below ``enough`` stops there.
    """
    count = len(b)
    out_basis, out_values, out_prices = basis.copy(), np.zeros(b.shape), np.zeros(b.shape)
    ids, basis = np.arange(count), basis.copy()
    start = _basis_columns(shared, radial, b, basis)
    inverse = _inverses(start)
    age, idle, careful = np.zeros(count, int), np.zeros(count, int), np.zeros(count, bool)
    all_radial, all_b, first = radial, b, basis.copy()
    exact: list[int] = []
    while ids.size:
        every, is_radial = np.arange(ids.size), basis == RADIAL
        prices = np.where(is_radial.any(axis=1), cost, 0.0)[:, None] * inverse[every, is_radial.argmax(axis=1)]
        reduced = np.empty((ids.size, SHARED + shared.shape[1]))
        np.matmul(-prices, shared, out=reduced[:, SHARED:])
        worth = (prices * radial).sum(axis=1)
        reduced[:, RADIAL], reduced[:, OWN] = cost - worth, worth - (prices * b).sum(axis=1)
        np.put_along_axis(reduced, basis, 0.0, axis=1)
        enter = reduced.argmin(axis=1)
        values = (inverse @ b[:, :, None])[:, :, 0]
        # Values below zero by rounding alone may not prove that an objective is low enough.
        low = (cost * (values * is_radial).sum(axis=1) < enough) & (values > -1e-12).all(axis=1)
        ready = (reduced[every, enter] >= -_TOL) | low
        column = (inverse @ _columns(shared, radial, b, enter[:, None]).transpose(0, 2, 1))[:, :, 0]
        usable = column > _PIVOT
        broken = ~np.isfinite(values).all(axis=1) | (values < -1e-7).any(axis=1) | (idle > _PATIENCE) | (~ready & ~usable.any(axis=1))
        accepted = ready & ~broken & (age == 0)
        out_basis[ids[accepted]], out_values[ids[accepted]] = basis[accepted], np.maximum(values[accepted], 0.0)
        out_prices[ids[accepted]] = prices[accepted]
        exact += ids[broken & careful].tolist()

        pivots = ~ready & ~broken
        if pivots.any():
            p = np.nonzero(pivots)[0]
            ratios = np.where(usable[p], np.maximum(values[p], 0.0) / np.where(usable[p], column[p], 1.0), np.inf)
            row = _leaving(ratios, column[p], inverse[p], start[p])
            line = inverse[p, row] / column[p, row][:, None]
            factor = column[p].copy()
            factor[np.arange(p.size), row] = 0.0
            inverse[p] -= factor[:, :, None] * line[:, None, :]
            inverse[p, row] = line
            basis[p, row] = enter[p]
            moved = ratios[np.arange(p.size), row] * -reduced[p, enter[p]] > _TOL
            idle[p] = np.where(moved, 0, idle[p] + 1)
            age[p] += 1
        stale = ~broken & ((ready & (age > 0)) | (age >= np.where(careful, 1, _REBUILD)))
        if stale.any():
            inverse[stale] = _inverses(_basis_columns(shared, radial[stale], b[stale], basis[stale]))
            age[stale] = 0
        again = np.nonzero(broken & ~careful)[0]
        if again.size:
            basis[again], inverse[again] = first[ids[again]], _inverses(start[again])
            age[again], idle[again], careful[again] = 0, 0, True
        left = ~(accepted | broken)
        left[again] = True
        if not left.all():
            ids, basis, inverse, start = ids[left], basis[left], inverse[left], start[left]
            radial, b, age, idle, careful = radial[left], b[left], age[left], idle[left], careful[left]
    for i in exact:
        out_basis[i], out_values[i], out_prices[i] = minimise_exactly(shared, all_radial[i], cost, all_b[i], first[i])
    return out_basis, out_values, out_prices


def make_feasible(shared: np.ndarray, radial: np.ndarray, cost: float, b: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Turns bases that are optimal but for values below zero into feasible ones, by the dual simplex method.

    At the prices of each given basis no column of ``shared`` may have a
    negative reduced cost.  Returns the bases, optimal over ``shared``, and
    whether each programme reached one; the others need another start.
    """
    out, found = basis.copy(), np.zeros(len(b), bool)
    ids, basis, all_radial, all_b = np.arange(len(b)), basis.copy(), radial, b
    inverse = _inverses(_basis_columns(shared, radial, b, basis))
    for _ in range(_BORROWED):
        values, every = (inverse @ b[:, :, None])[:, :, 0], np.arange(ids.size)
        row = values.argmin(axis=1)
        done = values[every, row] >= -_TOL
        out[ids[done]], found[ids[done]] = basis[done], True
        line = inverse[every, row]
        along = line @ shared
        reduced = np.maximum((-cost * inverse[every, (basis == RADIAL).argmax(axis=1)]) @ shared, 0.0)
        ratios = np.divide(reduced, -along, out=np.full(along.shape, np.inf), where=along < -_PIVOT)
        enter = ratios.argmin(axis=1)
        # The radial factor never leaves, and a row without a usable entry has no feasible basis.
        going = ~done & np.isfinite(values).all(axis=1) & np.isfinite(ratios[every, enter]) & (basis[every, row] != RADIAL)
        if not going.any():
            break
        ids, basis, inverse, radial, b, row, enter, line, along = (
            v[going] for v in (ids, basis, inverse, radial, b, row, enter, line, along))
        every = np.arange(ids.size)
        column = (inverse @ shared.T[enter][:, :, None])[:, :, 0]
        line = line / along[every, enter][:, None]
        column[every, row] = 0.0
        inverse -= column[:, :, None] * line[:, None, :]
        inverse[every, row] = line
        basis[every, row] = enter + SHARED
    at = np.nonzero(found)[0]
    values = (_inverses(_basis_columns(shared, all_radial[at], all_b[at], out[at])) @ all_b[at][:, :, None])[:, :, 0]
    found[at] = (values >= -10 * _TOL).all(axis=1)
    return out, found


def _whole(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Floats as whole numbers over one common power of two."""
    ratios = [float(v).as_integer_ratio() for v in values.ravel()]
    common = max(d for _, d in ratios)
    return np.array([n * (common // d) for n, d in ratios], dtype=object).reshape(values.shape), common


def minimise_exactly(shared: np.ndarray, radial: np.ndarray, cost: float, b: np.ndarray, basis: np.ndarray):
    """One programme of ``minimise`` in exact fractions, by Bland's rule."""
    columns, common = _whole(np.column_stack([radial, b - radial, shared]))
    size = len(b)
    basis = [int(c) for c in basis]
    table = [[Fraction(int(columns[i, c]), common) for c in basis] + [Fraction(int(i == j)) for j in range(size)] for i in range(size)]
    for c in range(size):
        pivot = next(i for i in range(c, size) if table[i][c] != 0)
        table[c], table[pivot] = table[pivot], table[c]
        table[c] = [v / table[c][c] for v in table[c]]
        for i in range(size):
            if i != c and table[i][c] != 0:
                table[i] = [v - table[i][c] * w for v, w in zip(table[i], table[c])]
    inverse = [row[size:] for row in table]
    right = [Fraction(float(v)) for v in b]
    values = [sum(v * w for v, w in zip(row, right)) for row in inverse]
    while True:
        prices = [Fraction(cost) * v for v in inverse[basis.index(RADIAL)]] if RADIAL in basis else [Fraction(0)] * size
        scale = math.lcm(*[v.denominator for v in prices])
        reduced = -(np.array([int(v * scale) for v in prices], dtype=object) @ columns)
        reduced[RADIAL] += int(cost) * scale * common
        enter = next((c for c in range(len(reduced)) if reduced[c] < 0 and c not in basis), None)
        if enter is None:
            return np.array(basis), np.array([float(v) for v in values]), np.array([float(v) for v in prices])
        column = [sum(v * int(w) for v, w in zip(row, columns[:, enter])) / common for row in inverse]
        row = min((i for i in range(size) if column[i] > 0), key=lambda i: (values[i] / column[i], basis[i]))
        line, step = [v / column[row] for v in inverse[row]], values[row] / column[row]
        for i in range(size):
            if i != row and column[i] != 0:
                inverse[i] = [v - column[i] * w for v, w in zip(inverse[i], line)]
                values[i] -= column[i] * step
        inverse[row], values[row], basis[row] = line, step, enter
