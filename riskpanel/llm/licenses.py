"""License scan: MinHash over overlapping windows finds license texts, shingle containment confirms them.

Texts are lower-cased and freed of punctuation.  For each template, windows as
long as the template slide over the document in steps of an eighth of it.  A
window and a template that share one of their smallest hashes are compared by
the share of the template's five-word shingles found there.  Related licenses
share much of their wording, so each place goes to the template it holds most of.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.text import send_texts_in_small_batches

SHINGLE = 5

#: License statements and grants as they are commonly written, by identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-or-later", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                         "the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-or-later", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                         "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by "
                "the Free Software Foundation."),
    ("AGPL-3.0-or-later", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
                          "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
                          "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
                          "by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-2.0-or-later", "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published "
                          "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    # Sentences that only the full text of a license has.
    ("Apache-2.0", "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, "
                   "non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, "
                   "publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form."),
    ("GPL-2.0", "the GNU General Public License is intended to guarantee your freedom to share and change free software--to make sure the "
                "software is free for all its users."),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works."),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically "
                 "designed to ensure cooperation with the community in the case of network server software."),
    ("LGPL-2.1", "This license, the Lesser General Public License, applies to some specially designated software packages--typically "
                 "libraries--of the Free Software Foundation and other authors who decide to use it."),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU "
                 "General Public License, supplemented by the additional permissions listed below."),
    ("CC0-1.0", "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of "
                "Affirmer's Copyright and Related Rights"),
)

MARKS = string.punctuation.encode()
SHINGLES_PER_SLICE = 500_000


def hashes_needed(containment: float, offset: float, chance: float = 0.999) -> int:
    """Single-row bands needed so that a match collides in one of them with at least ``chance``.

    A window that is off by the share ``offset`` still holds ``containment -
    offset`` of the template, which fixes the least Jaccard similarity.
    """
    held = containment - offset
    return math.ceil(math.log(1 - chance) / math.log(1 - held / (2 - held)))


def word_hashes(text: str) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.array([digest(w) for w in text.encode("utf-8", "surrogatepass").lower().translate(None, MARKS).split()], np.uint64)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for each run of five words; none for fewer words."""
    out = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE if len(out) else 0):
        out = (out ^ words[k : k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def best_by_place(matches) -> list[dict]:
    """The matches in order, without those that lie mostly where a template with a higher share was found."""
    taken: set[int] = set()
    kept = []
    for m in sorted(matches, key=lambda m: (-m["share"], -m["words"], m["word"], m["license"])):
        place = range(m["word"], m["word"] + m["words"])
        if 2 * sum(w in taken for w in place) <= len(place):
            kept.append(m)
            taken.update(place)
    return sorted(kept, key=lambda m: m["word"])


class LicenseFinder:
    def __init__(self, templates=TEMPLATES, containment: float = 0.8):
        self.containment = containment
        self.templates = [(name, shingle_hashes(word_hashes(text))) for name, text in templates]
        rows = np.random.default_rng(7).integers(1, 2**63, hashes_needed(containment, 1 / 16), dtype=np.uint64) | np.uint64(1)
        self.factors = [np.uint64(f) for f in rows]

    def _candidates(self, shingles: np.ndarray):
        """(template, start) of the windows that share a smallest hash with their template."""
        starts: dict[int, list[np.ndarray]] = {}
        for factor in self.factors:
            least = {1: shingles * factor}  # by power of two: the smallest hash of that many shingles from each place
            for t, (_, template) in enumerate(self.templates):
                size = len(template)
                if size > len(shingles):
                    continue
                width = 1 << (size.bit_length() - 1)
                for have in (1 << k for k in range(width.bit_length() - 1)):
                    if 2 * have not in least:
                        least[2 * have] = np.minimum(least[have][:-have], least[have][have:])
                at = np.arange(0, len(shingles) - size + 1, max(1, size // 8))
                window = np.minimum(least[width][at], least[width][at + size - width])
                starts.setdefault(t, []).append(at[window == (template * factor).min()])
        return {t: np.unique(np.concatenate(found)) for t, found in starts.items()}

    def find(self, texts) -> list[list[dict]]:
        """Matches of each text in order: license, first word, words, and the share of the template's shingles found.

        The texts are searched end to end; only shingles of one text count for a match.
        """
        each = [shingle_hashes(word_hashes(t or "")) for t in texts]
        ends = np.cumsum([len(s) for s in each])
        room = 2 * max(len(t) for _, t in self.templates)
        everything = np.concatenate([*each, np.zeros(room, np.uint64)])
        found: list[dict] = [{} for _ in each]
        for offset in range(0, len(everything) - room, SHINGLES_PER_SLICE):
            for t, starts in self._candidates(everything[offset : offset + SHINGLES_PER_SLICE + room]).items():
                for start in starts:
                    self._confirm(t, offset + int(start), everything, ends, found)
        return [best_by_place(f.values()) for f in found]

    def _confirm(self, t: int, start: int, shingles: np.ndarray, ends: np.ndarray, found: list[dict]) -> None:
        name, template = self.templates[t]
        distinct, slack = np.unique(template), len(template) // 8
        first, stop = max(0, start - slack), min(int(ends[-1]), start + len(template) + slack)
        row = int(np.searchsorted(ends, first, side="right"))
        while first < stop:
            begin, end = int(ends[row - 1]) if row else 0, min(stop, int(ends[row]))
            near = shingles[first:end]
            share = float(np.isin(distinct, near).mean())
            if share >= self.containment:
                where = np.flatnonzero(np.isin(near, distinct))
                word = first + int(where[0]) - begin
                found[row][word, name] = {"license": name, "word": word, "words": int(where[-1] - where[0]) + SHINGLE, "share": share}
            first, row = end, row + 1


def license_matches(text: Column, templates=TEMPLATES, containment: float = 0.8) -> Column:
    @F.pandas_udf("array<struct<license:string,word:bigint,words:bigint,share:double>>")
    def find(texts: pd.Series) -> pd.Series:
        finder = LicenseFinder(templates, containment)
        return pd.Series(finder.find(texts), dtype=object)

    return find(text)


def scan_licenses(docs: DataFrame, templates=TEMPLATES, containment: float = 0.8) -> DataFrame:
    """One row per document: doc_id, licenses (distinct identifiers in order) and matches (license, place, share).

    Reads ``doc_id`` and ``text``; other columns are ignored.  A null text, or
    one of fewer than five words, has no match.  Windows cover whole texts.
    """
    send_texts_in_small_batches(docs.sparkSession)
    found = docs.select("doc_id", license_matches(F.col("text"), templates, containment).alias("matches"))
    return found.select("doc_id", F.array_sort(F.array_distinct("matches.license")).alias("licenses"), "matches")
