"""License scan, shard schedule and language mixture against exhaustive search, on small rows made up for the tests."""

from __future__ import annotations

import collections
import itertools
import random

import numpy as np
import pytest

from riskpanel.llm import langid, licenses, sharding


def made_up_words(rng, n):
    return ["".join(rng.choice("aeioubdgklmnrst") for _ in range(rng.randint(3, 8))) for _ in range(n)]


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_license_matches_equal_a_search_of_every_window():
    rng = random.Random(11)
    templates = [(f"made-up-{n}", " ".join(made_up_words(rng, n))) for n in (5, 23, 60, 150)]
    texts, expected = [], []
    for _ in range(400):
        name, text = rng.choice(templates)
        edited = text.split()
        for at in rng.sample(range(len(edited)), rng.randint(0, len(edited) // 15)):
            edited[at] = "edited"
        words = made_up_words(rng, rng.randint(0, 300)) + edited + made_up_words(rng, rng.randint(0, 300))
        texts.append(" ".join(words))
        best = {}
        for other, body in templates:
            wanted, size = shingles(body.split()), len(body.split())
            best[other] = max((len(wanted & shingles(words[i : i + size])) / len(wanted) for i in range(len(words) - size + 1)), default=0)
        expected.append({n: share for n, share in best.items() if share >= 0.8})
    found = licenses.LicenseFinder(templates).find(texts)
    assert [{m["license"]: pytest.approx(m["share"]) for m in f} for f in found] == expected
    assert 100 < sum(map(bool, expected)) < 400


def test_schedule_is_near_the_best_of_all_schedules():
    rng = random.Random(2)
    for _ in range(20):
        sizes = [rng.randint(1, 40) for _ in range(8)]
        best = min(max(sum(s for s, p in zip(sizes, places) if p == k) for k in range(3)) for places in itertools.product(range(3), repeat=8))
        placed = sharding.schedule([(s, str(i)) for i, s in enumerate(sizes)], 3)
        loads = collections.Counter()
        for i, s in enumerate(sizes):
            loads[placed[str(i)]] += s
        # Longest first is never worse than 4/3 - 1/(3 shards) of the best.
        assert max(loads.values()) <= (4 / 3 - 1 / 9) * best


def test_shard_loads_differ_by_less_than_the_largest_group(spark):
    rng = random.Random(3)
    texts = [" ".join(made_up_words(rng, rng.choice([1, 5, 200]))) for _ in range(300)]
    texts += [texts[0] * 40] * 9 + [None, "", ""]
    rows = sharding.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    loads, groups = collections.Counter({s: 0 for s in range(8)}), collections.Counter()
    for r in rows:
        loads[r.shard] += r["size"]
        groups[texts[r.doc_id] or ""] += r["size"]
    assert len(rows) == len(texts) and max(loads.values()) - min(loads.values()) <= max(groups.values())


def test_mixture_equals_a_search_of_all_shares():
    """Two of three languages: the likeliest shares on a fine grid, and the set with the best penalised likelihood."""
    rng = np.random.default_rng(4)
    likelihood = rng.dirichlet(np.full(60, 0.3), 3) + 1e-6
    model = langid.LanguageModel(["a", "b", "c"], np.full(3, 1 / 3), np.arange(60), likelihood)
    truth = np.array([[1, 0, 0], [0.5, 0.5, 0], [0, 0.3, 0.7], [0.2, 0.4, 0.4], [0, 0, 1]])
    counts = np.stack([rng.multinomial(3000, t @ likelihood / (t @ likelihood).sum()) for t in truth]).astype(float)
    grid = np.array([(i, j, 100 - i - j) for i in range(101) for j in range(101 - i)]) / 100
    value = counts @ np.log(grid @ likelihood).T / 3 - 3.0 * np.log(counts.sum(axis=1) + 1)[:, None] * ((grid > 0).sum(axis=1) - 1)
    best = grid[value.argmax(axis=1)]
    found = langid.mixture(counts, model, rounds=200)
    assert ((found > 0) == (best > 0)).all()
    assert np.abs(found - best).max() < 0.011
