"""The text operators applied to whole tables: functions of (spark, root), where root is the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.llm import chat, langid, lexical, licenses, mixing, pieces, quality_rules, repeats, secret_scan, sharding, simhash, vectors, whitening
from riskpanel.sources.tables import read_table


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and places of known forms and of random tokens."""
    return secret_scan.find_secrets(read_table(spark, root, "documents"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Subword ids of every document, checked by decoding."""
    return pieces.encode_documents(read_table(spark, root, "documents"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 in turn takes."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    return langid.predict_languages(docs, langid.train_on_documents(docs))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict on every document, by fixed checks and rules learned from the labelled ones."""
    return quality_rules.judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def assign_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of near equal bytes that keep equal texts together."""
    return sharding.assign_shards(read_table(spark, root, "documents"))


def link_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.98 or more, and their components."""
    return vectors.link_vectors(read_table(spark, root, "embeddings"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License statements in every document."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def format_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation with legal roles, rendered turn by turn."""
    return chat.format_chats(read_table(spark, root, "conversations"))


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier one has too, as a digest."""
    return repeats.repeat_digests(read_table(spark, root, "documents"))


def whiten_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on its 16 leading principal components, each scaled to variance one."""
    return whitening.whiten(read_table(spark, root, "embeddings"))


def rank_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
