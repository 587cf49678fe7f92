"""Embedding links and chat repair against brute force, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import re

import numpy as np
from pyspark.sql import functions as F

from riskpanel.llm import chat, vectors
from riskpanel.llm.components import connected_components


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 40)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 48))
    x = np.concatenate([centres[rng.integers(0, 12, 240)] + rng.normal(size=(240, 48)) * rng.choice([0.02, 0.13, 0.2], (240, 1)), centres[:3], centres[:3]])
    labels = rng.integers(0, 3, len(x))
    rows = [(i, [float(f) for f in v], int(k), 1, 2) for i, (v, k) in enumerate(zip(x.astype(np.float32), labels, strict=True))]
    odd = [(900, None, 1, 1, 2), (901, [0.0] * 48, 1, 1, 2), (902, [None] + [1.0] * 47, 1, 1, 2), (903, [float("nan")] * 48, 1, 1, 2),
           (904, rows[0][1], None, 1, 2), (905, [], 1, 1, 2), (906, [1.0, 2.0], 1, 1, 2), (907, [2.0, 4.0], 1, 1, 2)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, n long, id long")
    found = {r.vec_id: r for r in vectors.link_vectors(table).collect()}
    y = x.astype(np.float32).astype(float)
    y = y / np.linalg.norm(y, axis=1)[:, None]
    linked = (y @ y.T >= 0.98) & (labels[:, None] == labels)
    root = np.arange(len(y))
    for _ in range(len(y)):
        root = np.where(linked, root[None], len(y)).min(axis=1)
    assert linked.sum() > 2 * len(y)
    assert [found[i].n_links for i in range(len(y))] == list(linked.sum(axis=1) - 1)
    assert [found[i].component_id for i in range(len(y))] == list(root)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 906))
    assert found[906].n_links == found[907].n_links == 1 and found[907].component_id == 906
    assert vectors.link_vectors(table.limit(0)).count() == 0


def test_vectors_reach_every_tile_with_a_partner_and_few_others():
    rng = np.random.default_rng(1)
    unit = lambda a: a / np.linalg.norm(a, axis=1, keepdims=True)
    x = unit(rng.normal(size=(3000, 64)))
    y = unit(x + rng.normal(size=x.shape) * 0.0245)
    pivots = np.concatenate([x[:200], x[:1], y[:1]])
    (p, from_x), (q, from_y) = vectors.tiles_in_reach(x, pivots, 0.98), vectors.tiles_in_reach(y, pivots, 0.98)
    linked = np.flatnonzero((x * y).sum(axis=1) >= 0.98)
    assert len(linked) > 1000 and (p[linked] != q[linked]).sum() > 100
    assert from_x[linked, q[linked]].all() and from_y[linked, p[linked]].all()
    assert from_x.mean() < 0.4


LEGAL = re.compile(r"(s)?(ua)*u?")


def cheapest(roles, costs):
    """Least price over all labels, merges and insertions of one empty turn, by trying everything."""
    best = float("inf")
    for new in itertools.product("sua", repeat=len(roles)):
        price = sum(0 if r == n else costs.label if r == "?" else costs.relabel for r, n in zip(roles, new, strict=True))
        for joints in itertools.product(["", "+", "s", "u", "a"], repeat=len(roles)):
            text, extra, ok = "", 0, True
            for n, joint in zip(new, joints, strict=True):
                if joint == "+":
                    ok &= text[-1:] == n
                    extra += costs.merge
                else:
                    text += joint + n
                    extra += costs.insert * len(joint)
            for end in ("", "u"):
                if ok and LEGAL.fullmatch(text + end) and text + end != "s":
                    best = min(best, price + extra + costs.insert * len(end))
    return best


def test_repairs_are_cheapest_and_blocks_change_nothing(spark, monkeypatch):
    names = {"s": "system", "u": "user", "a": "assistant", "?": "tool"}
    chats = [c for n in (1, 2, 3) for c in itertools.product("sua?", repeat=n)]
    rows = [(i, t, names[r], f"{i}.{t}", "x") for i, c in enumerate(chats) for t, r in enumerate(c)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string")
    costs = chat.Costs()
    results = []
    for block in (2048, 2):
        monkeypatch.setattr(chat, "BLOCK", block)
        formatted = chat.format_chats(table).collect()
        spent, text = {}, {}
        for r in sorted(formatted, key=lambda r: (r.conv_id, r.place)):
            price = 0 if r.role == r.new_role else costs.label if r.role == "tool" else costs.relabel
            spent[r.conv_id] = spent.get(r.conv_id, 0) + price + costs.merge * r.merged + costs.insert * (r.inserted is not None)
            text[r.conv_id] = text.get(r.conv_id, "") + r.rendered
        for i, c in enumerate(chats):
            order = "".join(x[0] for x in re.findall(r"<\|im_start\|>(\w+)\n", text[i]))
            assert LEGAL.fullmatch(order) and order != "s" and text[i].count("<|im_end|>\n") == len(order)
            spent[i] += costs.insert * (order == "su" and len(c) == 1 and c[0] == "s")
        results.append(spent)
        for i, c in enumerate(chats):
            assert spent[i] <= cheapest(c, costs) + 1e-9
    assert results[0] == results[1]


def test_turns_without_numbers_or_chat_are_parted_too(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK", 50)
    rows = [(None, i % 2, "user", "same") for i in range(600)] + [(1, None, "user", f"{i:03}") for i in range(400)]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert len(found) == 1000 and max(r.place.i for r in found) < 50
    one = "".join(r.rendered for r in sorted((r for r in found if r.conv_id == 1), key=lambda r: r.place))
    assert re.findall(r"^\d+", one, re.M) == [f"{i:03}" for i in range(400)]


def test_odd_turns(spark):
    rows = [(None, None, None, None), (None, None, None, None), (1, 0, "User ", "a"), (1, 0, "User ", "a"), (1, None, "assistant", None)]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert found.count() == 5
    one = sorted(found.where("conv_id = 1").collect(), key=lambda r: r.place)
    assert "".join(r.rendered for r in one) == "<|im_start|>user\na\na<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert found.where(F.lit(False)).count() == 0
