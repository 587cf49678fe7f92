"""Repeated passages against a brute-force search over all windows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from riskpanel.llm.repeats import drop_repeats, find_repeats, repeat_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _brute(rows, window):
    """doc_id -> (words, removed, digest) by looking every window up in all documents of smaller id."""
    first, out = {}, []
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, 10**18), -1 if doc_id is None else doc_id)
    for doc_id, text in rows:
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < (-1 if doc_id is None else doc_id):
                gone.update(range(i, i + window))
        kept = [w for i, w in enumerate(words) if i not in gone]
        out.append((doc_id, len(words), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest()))
    return out


def _corpus(seed):
    """Texts that share passages, overlap them, repeat themselves and copy each other with changes."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["ä", "b", "Ω", "d"]) if rng.random() < 0.3 else f"w{rng.randrange(400)}"
    passages = [[word() for _ in range(rng.randrange(5, 40))] for _ in range(12)]
    rows = []
    for doc_id in range(60):
        words = []
        for _ in range(rng.randrange(0, 6)):
            part = rng.choice(passages)
            cut = rng.randrange(len(part))
            words += part[cut:] if rng.random() < 0.4 else part
            words += [word() for _ in range(rng.randrange(0, 9))]
        rows.append((doc_id * 3, rng.choice([" ", "\n", "\t ", "\x0b"]).join(words)))
    copy = rows[7][1].split()
    rows += [(500, " ".join(copy)), (501, " ".join(copy[:20] + ["new"] + copy[20:])), (502, " ".join(["x"] * 50)), (503, " ".join(["x"] * 30))]
    rows += [(None, rows[9][1]), (504, None), (505, ""), (506, "  a b"), (12, rows[20][1]), (12, rows[20][1])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,window,unique", [(0, 13, False), (1, 13, True), (2, 4, True), (3, 2, False)])
def test_removed_words_match_brute_force(spark, seed, window, unique):
    rows = _corpus(seed)
    if unique:
        rows = [(doc_id, text) for doc_id, text in dict(rows).items() if doc_id is not None]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = [tuple(r) for r in repeat_digests(docs.selectExpr("*", "1 AS starts", "2 AS _row", "3 AS seed"), window).collect()]
    assert sorted(got, key=str) == sorted(_brute(rows, window), key=str)


def test_kept_texts_and_empty_tables(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"a  b {passage}"), (2, f"{passage} end"), (3, "short\ntext")], "doc_id int, text string")
    assert {r.doc_id: r.text for r in drop_repeats(docs).collect()} == {1: f"a  b {passage}", 2: "end", 3: "short\ntext"}
    assert find_repeats(docs.limit(0)).count() == 0
