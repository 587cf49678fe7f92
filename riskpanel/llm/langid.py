"""Language identification for documents that may mix several languages.

Each language is a distribution over letter trigrams, counted on labelled
documents.  A document is a mixture of languages: expectation-maximisation
estimates the share of each from the trigram likelihoods, and the set of
languages is the one with the best likelihood after a penalty for each
further language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.text import send_texts_in_small_batches

UNKNOWN = "und"

#: Bytes are folded into 64 classes: 0 for ASCII other than letters, 1-26 for
#: letters, 27-58 for continuation bytes and 59-63 for lead bytes of UTF-8.
CLASSES = 64
GRAMS = CLASSES**3

#: Bytes of text whose trigrams are held in memory at a time.
SLICE = 1_000_000


def _byte_classes() -> np.ndarray:
    table = np.zeros(256, np.int32)
    for i in range(26):
        table[ord("a") + i] = table[ord("A") + i] = i + 1
    table[0x80:0xC0] = 27 + np.arange(64) % 32
    table[0xC0:] = 59 + np.arange(64) % 5
    return table


def trigram_codes(data: bytes) -> np.ndarray:
    """The trigram code at each position of a text."""
    folded = _byte_classes()[np.frombuffer(data, np.uint8)]
    return folded[:-2] * CLASSES**2 + folded[1:-1] * CLASSES + folded[2:]


def _slices(texts):
    """Groups of (row, piece of text) of bounded size; pieces of a long text overlap by two bytes."""
    held, size = [], 0
    for row, text in enumerate(texts):
        data = b" " + ("" if text is None else text).encode("utf-8", "surrogatepass") + b" "
        for start in range(0, max(1, len(data) - 2), SLICE):
            piece = data[start : start + SLICE + 2]
            if held and size + len(piece) > SLICE:
                yield held
                held, size = [], 0
            held.append((row, piece))
            size += len(piece)
    if held:
        yield held


def _joined_codes(pieces) -> np.ndarray:
    """Trigram codes of the pieces in a row; those across a seam are 0, the code that is never counted."""
    codes = trigram_codes(b"".join(p for _, p in pieces))
    ends = np.cumsum([len(p) for _, p in pieces])[:-1]
    codes[ends - 1] = codes[ends - 2] = 0
    return codes


def _counts(texts, columns: np.ndarray, width: int) -> np.ndarray:
    """Counts by row of the trigrams that ``columns`` maps to 1..width (0: not counted)."""
    out = np.zeros((len(texts), width + 1))
    for pieces in _slices(texts):
        first, rows = pieces[0][0], pieces[-1][0] - pieces[0][0] + 1
        kept = columns[_joined_codes(pieces)]
        at = np.repeat([(r - first) * (width + 1) for r, _ in pieces], [len(p) for _, p in pieces])[: len(kept)]
        out[first : first + rows] += np.bincount(at + kept, minlength=rows * (width + 1)).reshape(rows, width + 1)
    return out[:, 1:]


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, their prior, and the likelihood of each kept trigram (languages x trigrams)."""

    languages: list[str]
    prior: np.ndarray
    grams: np.ndarray
    likelihood: np.ndarray


def train(labelled: DataFrame, grams: int = 2048) -> LanguageModel:
    """Counts trigrams by language over all labelled rows and keeps the ``grams`` most telling ones.

    Reads ``text`` and ``lang``; rows where either is null are left out.
    Only sums by language and trigram reach the driver, at most 262,144 per
    language.  An empty table gives a model without languages.
    """

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                total = totals.setdefault(lang, np.zeros(GRAMS, np.int64))
                for pieces in _slices(rows["text"]):
                    total += np.bincount(_joined_codes(pieces), minlength=GRAMS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total[1:]) + 1
            yield pd.DataFrame({"lang": lang, "gram": seen, "n": total[seen]})

    send_texts_in_small_batches(labelled.sparkSession)
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    sums = known.mapInPandas(count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = sums.collect()
    languages = sorted({r.lang for r in rows})
    table = np.zeros((len(languages), GRAMS))
    place = {lang: i for i, lang in enumerate(languages)}
    for r in rows:
        table[place[r.lang], r.gram] = r.n
    prior = table.sum(axis=1) / max(1.0, table.sum())
    share = (table + 0.5) / (table.sum(axis=1, keepdims=True) + 0.5 * GRAMS) if languages else table
    mean = share.mean(axis=0) if languages else np.zeros(GRAMS)
    telling = (share * np.abs(np.log(share / mean))).sum(axis=0) if languages else mean
    kept = np.argsort(-telling, kind="stable")[:grams]
    return LanguageModel(languages, prior, kept, share[:, kept])


def _fit(counts: np.ndarray, likelihood: np.ndarray, start: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of all rows at once: shares by language, and the log-likelihood."""
    shares, total = start, np.maximum(counts.sum(axis=1, keepdims=True), 1)
    for _ in range(rounds):
        shares = shares * ((counts / np.maximum(shares @ likelihood, 1e-300)) @ likelihood.T) / total
        shares = shares / np.maximum(shares.sum(axis=1, keepdims=True), 1e-300)
    return shares, (counts * np.log(np.maximum(shares @ likelihood, 1e-300))).sum(axis=1)


def mixture(counts: np.ndarray, model: LanguageModel, penalty: float = 3.0, rounds: int = 12) -> np.ndarray:
    """Shares of the languages in each row; languages outside the chosen set have 0.

    Languages enter in the order of their share in a fit of all languages.
    Neighbouring trigrams share letters, so the log-likelihood counts a third.
    Each further language costs ``penalty`` times the logarithm of the length.
    """
    n, m = len(counts), len(model.languages)
    prior = np.tile(np.maximum(model.prior, 1e-6), (n, 1))
    empty = counts.sum(axis=1) == 0
    full, _ = _fit(counts, model.likelihood, np.full((n, m), 1 / m), rounds)
    order = np.argsort(-np.where(empty[:, None], prior, full), axis=1, kind="stable")
    rank = np.argsort(order, axis=1)
    shares = (rank == 0).astype(float)
    best = _fit(counts, model.likelihood, shares, 0)[1] / 3
    open_rows = np.flatnonzero(~empty)
    for size in range(2, m + 1):
        open_rows = open_rows[full[open_rows, order[open_rows, size - 1]] > 0.005]
        if not len(open_rows):
            break
        start = np.where(rank[open_rows] < size, np.maximum(full[open_rows], 1e-3), 0)
        wider, value = _fit(counts[open_rows], model.likelihood, start / start.sum(axis=1, keepdims=True), rounds)
        gain = value / 3 - best[open_rows] - penalty * np.log(counts[open_rows].sum(axis=1) + 1)
        won = gain > 0
        shares[open_rows[won]], best[open_rows[won]] = wider[won], value[won] / 3
        open_rows = open_rows[won]
    return shares


def identify(text: Column, model: LanguageModel, penalty: float = 3.0) -> Column:
    """Struct of ``lang``, ``score`` (its share of the text) and ``languages`` (all found, largest first).

    ``und`` with score 0 stands for a text that is null or has no letter, and
    for every text if the model knows no language.
    """
    columns = np.zeros(GRAMS, np.int64)
    columns[model.grams] = np.arange(1, len(model.grams) + 1)

    @F.pandas_udf("lang string, score double, languages array<string>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for start in range(0, len(texts), 256):
            part = texts.iloc[start : start + 256].tolist()
            lettered = [t is not None and any(map(str.isalpha, t)) for t in part]
            if not model.languages or not any(lettered):
                out += [(UNKNOWN, 0.0, [])] * len(part)
                continue
            shares = mixture(_counts(part, columns, len(model.grams)), model, penalty)
            top = shares.argmax(axis=1)
            for ok, row, best in zip(lettered, shares, top, strict=True):
                found = [model.languages[i] for i in np.argsort(-row, kind="stable") if row[i] > 0]
                out.append((model.languages[best], float(min(1.0, row[best])), found) if ok else (UNKNOWN, 0.0, []))
        return pd.DataFrame(out, columns=["lang", "score", "languages"])

    # Not deterministic for the planner, which would else run it once for a filter and again for the result.
    return predict.asNondeterministic()(text)


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """True for the documents kept out of training: one remainder of the CRC-32 of the id written as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def train_on_documents(docs: DataFrame) -> LanguageModel:
    return train(docs.where(~held_out(F.col("doc_id"))))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score, languages.  Only the text decides."""
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"), "p.languages"
    )


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language can be told; a missing ``lang`` is filled in."""
    told = docs.withColumn("__told", identify(F.col("text"), model)).where(F.col("__told.lang") != UNKNOWN)
    return told.withColumn("lang", F.coalesce("lang", "__told.lang")).select(*docs.columns)
