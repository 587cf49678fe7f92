"""Restartable jobs: a second run over the same output folders adds nothing and changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riskpanel.plans.ledger import clean_ledger_job
from riskpanel.session import fresh_path
from riskpanel.sources.panel import current_panel, read_raw_panel
from riskpanel.sources.tables import PANEL, table_path
from riskpanel.streaming.upsert import STREAM_VALUES, run_upsert_stream, streamed_current_panel


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_upsert_equals_batch_and_survives_a_rerun(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    base = fresh_path(spark, "stream-test")
    run_upsert_stream(spark, table_path(root, PANEL), f"{base}/log", f"{base}/checkpoint")
    first = _rows(streamed_current_panel(spark, f"{base}/log"))
    # A restart with the same checkpoint finds no new files and must leave the result as it was.
    run_upsert_stream(spark, table_path(root, PANEL), f"{base}/log", f"{base}/checkpoint")
    second = _rows(streamed_current_panel(spark, f"{base}/log"))
    assert first == second
    raw = read_raw_panel(spark, root)
    batch = current_panel(raw.select("object_id", "timeperiod", "ingested_at", *STREAM_VALUES))
    counts = raw.groupBy("object_id", "timeperiod").agg(F.count_distinct("ingested_at").alias("deliveries"))
    want = batch.join(counts, ["object_id", "timeperiod"]).select(
        "object_id", "timeperiod", "ingested_at", F.col("deliveries").cast("long"), *STREAM_VALUES
    )
    assert first == _rows(want)


def test_ledger_cleaning_rerun_reads_the_finished_tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    out = fresh_path(spark, "ledger-test")
    clean1, rejects1 = clean_ledger_job(spark, root, out)
    rows1, rej1 = _rows(clean1), _rows(rejects1)
    clean2, rejects2 = clean_ledger_job(spark, root, out)
    assert _rows(clean2) == rows1 and _rows(rejects2) == rej1
    ids = [r[0] for r in rows1]
    assert len(ids) == len(set(ids))
    assert all(r[-1] is not None for r in rej1)
