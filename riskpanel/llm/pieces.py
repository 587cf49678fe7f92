"""Encoding of texts as subword pieces by a streaming Viterbi search, and decoding.

The vocabulary comes from a SentencePiece model file.  A piece costs the
logarithm of its rank in the vocabulary, as word frequencies fall with rank; a
merge-based vocabulary stores ranks in place of likelihoods.  The search
keeps only the positions that the longest piece can still reach.  Wherever all
surviving paths pass through one boundary, the ids before it are final.

Blanks are part of the pieces, and a text starts with a blank that decoding
takes off.  Characters without a piece are spelled in bytes, so every text
comes back exactly.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.llm.text import send_texts_in_small_batches

BLANK = "▁"

#: Stretches that end where no piece of the vocabulary reaches across: at line ends, before blanks and after letters.
LETTER, OTHER = r"[^\W\d_²³¹]", r"[^\w \n]|[\d_²³¹]"
STRETCH = re.compile(rf" *{LETTER}+|\n| *(?:{OTHER})+{LETTER}*| +")

#: A worker remembers the encoding of stretches up to this length; at this number it starts afresh and keeps one older set.
LONGEST, REMEMBERED = 40, 100_000


class PieceCodec:
    """Encoder and decoder of one vocabulary, given as (piece, score, is a byte, is text) in the order of the ids."""

    def __init__(self, vocabulary: list[tuple[str, float, bool, bool]]):
        ranked = sorted((i for i, v in enumerate(vocabulary) if v[3]), key=lambda i: -vocabulary[i][1])
        texts = {i: vocabulary[i][0].replace(BLANK, " ") for i in ranked}
        #: A tree of the pieces: character to (further characters, cost, id); beginnings that are no piece have no id.
        self.tree: dict = {}
        for rank, i in enumerate(ranked):
            node = self.tree
            for character in texts[i][:-1]:
                node = node.setdefault(character, ({}, math.inf, None))[0]
            further = node[texts[i][-1]][0] if texts[i][-1] in node else {}
            node[texts[i][-1]] = (further, math.log(rank + 2), i)
        self.spelling = {int(v[0][3:5], 16): i for i, v in enumerate(vocabulary) if v[2]}
        self.byte_cost = math.log(len(vocabulary) + 2) + 10
        self.longest = max(map(len, texts.values()), default=1)
        self.splits = all(map(STRETCH.fullmatch, texts.values()))
        self.bytes = [b""] * len(vocabulary)
        for i, piece in texts.items():
            self.bytes[i] = piece.encode("utf-8", "surrogatepass")
        for value, i in self.spelling.items():
            self.bytes[i] = bytes([value])
        self.memory: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def stream(self, text: str) -> Iterator[list[int]]:
        """Ids of a text in lists, each handed out as soon as no later character can change it."""
        tree, longest, window, never = self.tree, self.longest, 4 * self.longest, math.inf
        # By boundary since the last final one: cost of the best path, the boundary before, and the ids between.
        room = min(len(text), window) + 1
        costs, before, steps, base = [0.0] + [never] * room, [0] * (room + 1), [None] * (room + 1), 0
        for at in range(len(text)):
            here = at - base
            if here >= window and here % longest == 0 and (shared := self._shared(costs, before, here)):
                yield self._ids(before, steps, shared)
                costs, steps = costs[shared:], steps[shared:]
                before = [max(0, b - shared) for b in before[shared:]]
                base, here = base + shared, here - shared
            if len(costs) <= here + longest and len(costs) + base <= len(text):
                costs += [never] * window
                before += [0] * window
                steps += [None] * window
            further, there, cost = tree, here, costs[here]
            for character in text[at : at + longest]:
                if character not in further:
                    break
                further, price, piece = further[character]
                there += 1
                if cost + price < costs[there]:
                    costs[there], before[there], steps[there] = cost + price, here, piece
            if costs[here + 1] == never:
                spelled = [self.spelling[b] for b in text[at].encode("utf-8", "surrogatepass")]
                costs[here + 1], before[here + 1], steps[here + 1] = cost + self.byte_cost * len(spelled), here, spelled
        yield self._ids(before, steps, len(text) - base)

    @staticmethod
    def _shared(costs: list[float], before: list[int], here: int) -> int:
        """The last boundary that the best paths to all open boundaries pass through."""
        alive = {i for i in range(here, len(costs)) if costs[i] < math.inf}
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(before[last])
        return alive.pop()

    @staticmethod
    def _ids(before: list[int], steps: list, end: int) -> list[int]:
        taken = []
        while end:
            taken.append(steps[end])
            end = before[end]
        return [i for step in reversed(taken) for i in (step if isinstance(step, list) else (step,))]

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        if not text:
            return out
        memory = self.memory
        for stretch in STRETCH.findall(" " + text) if self.splits else [" " + text]:
            ids = memory.get(stretch)
            if ids is None:
                ids = self.older.get(stretch) or tuple(i for part in self.stream(stretch) for i in part)
                if len(stretch) <= LONGEST:
                    if len(memory) >= REMEMBERED:
                        self.older, self.memory = memory, {}
                        memory = self.memory
                    memory[stretch] = ids
            out += ids
        return out

    def decode(self, ids) -> str:
        known = self.bytes
        return b"".join([known[i] for i in ids])[1:].decode("utf-8", "surrogatepass")


def read_vocabulary(path: str) -> list[tuple[str, float, bool, bool]]:
    """The pieces of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
    return [(model.id_to_piece(i), model.get_score(i), model.is_byte(i), not special(i)) for i in range(model.get_piece_size())]


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


_codecs: dict[str, PieceCodec] = {}


def _codec(name: str, vocabulary) -> PieceCodec:
    """One codec per worker process and vocabulary, so that remembered stretches serve later batches."""
    if name not in _codecs:
        _codecs.clear()
        _codecs[name] = PieceCodec(vocabulary.value)
    return _codecs[name]


class PieceColumns:
    """Column functions for one model; the vocabulary is read once and sent to the executors."""

    def __init__(self, spark: SparkSession, model_file: str | None = None):
        send_texts_in_small_batches(spark)
        pieces = read_vocabulary(model_file or default_model())
        self.name = hashlib.sha256(repr(pieces).encode("utf-8")).hexdigest()
        self.vocabulary = spark.sparkContext.broadcast(pieces)

    def encode(self, text: Column) -> Column:
        """Struct of ``ids``, the pieces of a text, and ``exact``, whether decoding them gives it back.

        Null has null ids and is exact; the empty text has no ids.
        """
        name, vocabulary = self.name, self.vocabulary

        @F.pandas_udf("ids array<int>, exact boolean")
        def pieces(texts: pd.Series) -> pd.DataFrame:
            codec = _codec(name, vocabulary)
            ids = [None if t is None else np.array(codec.encode(t), np.int32) for t in texts]
            exact = [i is None or codec.decode(i.tolist()) == t for i, t in zip(ids, texts, strict=True)]
            return pd.DataFrame({"ids": pd.Series(ids, dtype=object), "exact": exact})

        return pieces(text)

    def decode(self, ids: Column) -> Column:
        """The text of piece ids; null for null."""
        name, vocabulary = self.name, self.vocabulary

        @F.pandas_udf("string")
        def text(rows: pd.Series) -> pd.Series:
            codec = _codec(name, vocabulary)
            return pd.Series([None if r is None else codec.decode(r.tolist()) for r in rows], dtype=object)

        return text(ids)


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encodes every text, and decodes it again as a check.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id,
    ids, n_ids and ``exact``: whether decoding gives the text back.  A null
    text has null ids, n_ids 0 and is exact.
    """
    pieces = PieceColumns(docs.sparkSession, model_file).encode(F.col("text"))
    n_ids = F.greatest(F.size("pieces.ids"), F.lit(0)).cast("long")
    return docs.select("doc_id", pieces.alias("pieces")).select("doc_id", "pieces.ids", n_ids.alias("n_ids"), "pieces.exact")
