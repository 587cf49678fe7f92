"""Filtering stages on repeated rows, null ids and columns whose names could clash.

All documents, ids and credentials here are made up for the test.
"""

from __future__ import annotations

import time

from riskpanel.llm.secret_scan import find_secrets, mask_secrets
from riskpanel.llm.simhash import drop_near_duplicates

X, Y = " ".join(f"x{i}" for i in range(40)), " ".join(f"y{i}" for i in range(40))


def test_one_row_of_each_group_stays(spark):
    rows = [(1, X, "a"), (2, X, "b"), (2, Y, "c"), (None, Y, "d"), (None, "only this text here", "e"), (None, "only this text here", "e"), (3, None, "f"), (4, "", "g")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, `key` string")).collect()
    assert sorted((r.doc_id or 0, r.text, r.key) for r in kept if r.text) == [(0, "only this text here", "e"), (1, X, "a"), (2, Y, "c")]
    assert [(r.doc_id, r.key) for r in kept if not r.text] == [(3, "f")]


def test_masking_leaves_other_columns_alone(spark):
    names = ["tokens", "body", "known", "spans", "row", "masked", "a.b"]
    docs = spark.createDataFrame([(1, "my password = hunter2hunter2 ok", 31, *names), (2, None, 0, *names)], ["doc_id", "text", "n_chars", *names])
    out = {r.doc_id: r for r in mask_secrets(docs).collect()}
    assert out[1].text == "my [SECRET] ok" and out[1].n_chars == 14 and out[2].text is None
    assert all(list(r)[3:] == names for r in out.values())


def test_texts_with_many_secrets_take_little_time(spark):
    n = 20_000
    text = "".join(f"token=abcdefgh{i % 10} é\n" for i in range(n))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    find_secrets(docs.limit(0)).collect()
    start = time.time()
    found = find_secrets(docs).first()
    assert found.n_assign == n
    assert found.spans.split(",")[-1] == f"assign:{len(text) - 18}:{len(text) - 3}"
    assert time.time() - start < 15
