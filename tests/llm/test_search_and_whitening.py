"""Ranked search against scores of every document, and whitening against a dense decomposition."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskpanel.llm import lexical
from riskpanel.llm.lexical import rank_documents
from riskpanel.llm.whitening import leading_components, whiten

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _all_scores(docs, items, k):
    """The ranking from the score of every document for every item."""
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    df = Counter(t for _, c in counts for t in c)
    N, L = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    out = defaultdict(list)
    for item, text in items:
        scored = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * N // L
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(_terms(text)) if c[t])
            if score > 0:
                scored.append((-score, -1 if doc_id is None else doc_id))
        out[item] = [(i + 1, None if d == -1 else d, -s) for i, (s, d) in enumerate(sorted(scored)[:k])]
    return {item: rows for item, rows in out.items() if rows}


@pytest.mark.parametrize("bits", [(12, 6), (6, 2)])
def test_ranking_matches_scores_of_all_documents(spark, monkeypatch, bits):
    monkeypatch.setattr(lexical, "BLOCK_BITS", bits[0])
    monkeypatch.setattr(lexical, "LEAF_BITS", bits[1])
    rng = random.Random(4)
    words = [f"T{i}" for i in range(60)] + ["Ärger", "ärger", "Ünd", "a_b", "x-1", "—", "don't"]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i * 7 % 1000, text(rng.randrange(1, 60))) for i in range(400)]
    docs += [(2000 + i, docs[5][1]) for i in range(30)] + [(None, docs[6][1]), (3000, None), (3001, ""), (3002, "?! ..."), (7, docs[1][1])]
    items = [("one", text(8)), ("two", text(25)), ("rare", "T59 t58"), ("none", "unseen"), ("empty", ""), ("null", None), ("copies", docs[5][1])]
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3).selectExpr("*", "1 AS score", "'x' AS item_id"),
                           spark.createDataFrame(items, "item_id string, text string"), 20)
    got = defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: (r.item_id, r.rank)):
        got[r.item_id].append((r.rank, r.doc_id, r.score))
    assert dict(got) == _all_scores(docs, items, 20)


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("i", "a")], "item_id string, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def _vectors(seed, n, dim):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n, dim)) * np.linspace(3, 0.3, dim) @ np.linalg.qr(rng.normal(size=(dim, dim)))[0]


@pytest.mark.parametrize("dim", [5, 48])
def test_whitening_matches_a_dense_decomposition(spark, dim):
    x = _vectors(1, 400, dim).astype(np.float32)
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(x)] + [(1000 + i, x[0].tolist(), 1) for i in range(50)]
    odd = [(2000, None, 1), (2001, [None] * dim, 1), (2002, [float("nan")] * dim, 1), (2003, [float("inf")] * dim, 1), (2004, [], 1), (2005, [1.0], 1), (None, x[3].tolist(), 1)]
    got = whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n int").repartition(4)).collect()

    steps = np.floor(64 * x.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(steps, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    expected = (steps - sums / n) @ axes / np.sqrt(values)
    assert len(got) == (len(rows) + 1) * min(16, dim)
    by_component = defaultdict(dict)
    for r in got:
        by_component[r.component][r.vec_id] = r
    for component, found in by_component.items():
        column = expected[:, component - 1]
        sign = np.sign(column[0] * found[0].whitened)
        assert [found[i].whitened * sign for i in range(400)] == pytest.approx(column.tolist(), abs=1e-8)
        assert found[1007].whitened == found[0].whitened
        assert found[0].explained == pytest.approx(values[component - 1] / np.cov(fit.T, bias=True).trace(), rel=1e-9)
    assert {(r.n, r.identity_error < 1e-9) for r in got} == {(n, True)}
    assert all(by_component[1][i].deviation == int(((n * steps[i] - sums) ** 2).sum()) for i in range(400))


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert whiten(same).count() == 0
    assert whiten(same.limit(0)).count() == 0


def test_components_of_a_flat_spectrum():
    values = np.r_[np.full(20, 5.0), np.linspace(4.9, 0.1, 60)]
    axes = np.linalg.qr(np.random.default_rng(2).normal(size=(80, 80)))[0]
    matrix = axes * values @ axes.T
    found, q = leading_components(lambda x: matrix @ x, 80, 16)
    assert found == pytest.approx(np.full(16, 5.0))
    assert np.abs(matrix @ q - 5 * q).max() < 1e-10
