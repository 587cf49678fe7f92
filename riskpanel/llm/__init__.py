"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; the
queries in :mod:`riskpanel.llm.queries` apply them to whole tables.
"""
