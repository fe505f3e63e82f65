"""Licence scans: a word n-gram classifier names the licence of each paragraph, and its wording confirms it.

A logistic regression over sparse word n-grams learns the licence families
from notices, parts of licence texts and short declarations, against notices of other licences and ordinary
text about software, law and publishing.  Its probability of *no licence* is calibrated on held-out ones.
Within a paragraph, the stretches that read like a notice are classified each
by itself, however much other text stands around them.  A prediction counts only
if enough of the stretch's wording also occurs in the family's own notices, and if it names the family or holds wording that no
other licence has.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.llm.common import python_ready
from paysentry.sources.tables import read_table

#: Licence families and the notices that works under them carry.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 "
        "through 9 of this document. \"Licensor\" shall mean the copyright owner or entity authorized by the copyright owner "
        "that is granting the License.",
        "\"Legal Entity\" shall mean the union of the acting entity and all other entities that control, are controlled by, "
        "or are under common control with that entity.",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, "
        "non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, "
        "publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or "
        "Object form.",
        "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
        "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
        "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
        "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
        "Released under the MIT License.", "Licensed under the MIT license.", "SPDX-License-Identifier: MIT"),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
        "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
        "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
        "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES",
        "Use of this source code is governed by a BSD-style license.", "Released under the BSD License.",
        "SPDX-License-Identifier: BSD-3-Clause"),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "This work is licensed under the GNU General Public License, version 3.", "Released under the GPL, version 2.",
        "SPDX-License-Identifier: GPL-3.0-or-later"),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU Lesser General Public License, version 2.1.", "SPDX-License-Identifier: LGPL-2.1-only"),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0"),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.", "Published under the Creative Commons Attribution License, CC BY 3.0."),
    "CC-BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.", "Text is available under the Creative Commons Attribution-ShareAlike License."),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.", "For non-commercial use only, under the Creative Commons CC BY-NC License."),
    "CC0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.", "Dedicated to the public domain under CC0 1.0 Universal."),
}
#: What short declarations call each family, and what they call licences outside the families.
CALLED = {
    "Apache-2.0": ("Apache 2.0", "Apache"), "MIT": ("MIT",), "BSD": ("BSD 3-Clause", "BSD"), "GPL": ("GPLv3", "GNU GPL"),
    "LGPL": ("LGPL",), "MPL": ("MPL 2.0",), "CC-BY": ("CC BY 4.0",), "CC-BY-SA": ("CC BY-SA 4.0",),
    "CC-BY-NC": ("CC BY-NC 4.0",), "CC0": ("CC0",),
}
CALLED_OTHERS = ("AGPLv3", "ISC", "EPL 2.0", "EUPL", "CDDL", "Boost", "Artistic", "zlib", "CC BY-ND 4.0", "CC BY-NC-SA 4.0",
                 "proprietary", "commercial")
#: Short declarations of a licence.
DECLARATIONS = ("License: {}", "{} License", "This project uses the {} license.", "The code is available under the {} license.",
                "Released under the {} license, see the LICENSE file.", "All of it is {} licensed.")
#: How a notice names its family, in lower-case words without punctuation.
NAMES = {family: re.compile(name) for family, name in {
    "Apache-2.0": r"\bapache (?:software )?(?:licen[sc]es?|2|v2|org licenses)\b(?!(?: version)? 1\.)|\blicen[sc]e apache\b(?! 1\.)",
    "MIT": r"\bmit (?:style )?licen[sc]ed?\b|\b(?:identifier|licen[sc]e) mit\b",
    "BSD": r"\bbsd (?:style |\d clause )?licen[sc]ed?\b|\b(?:identifier|licen[sc]e) bsd\b",
    "GPL": r"\bgnu (?:general public|gpl)\b|\bgpl",
    "LGPL": r"\b(?:lesser|library) general public\b|\blgpl",
    "MPL": r"\bmozilla public\b|\bmpl\b",
    "CC-BY": r"\b(?:cc by|commons attribution)\b(?! (?:sa|nc|nd|share ?alike|non ?commercial|no ?deriv\w*)\b)",
    "CC-BY-SA": r"\b(?:cc by sa|commons attribution share ?alike)\b",
    "CC-BY-NC": r"\b(?:cc by nc|commons attribution non ?commercial)\b(?! (?:sa|nd|share ?alike|no ?deriv\w*)\b)",
    "CC0": r"\bcc0\b",
}.items()}
#: Notices of licences outside the families, many of which differ from a family's only by the name.
OTHER_NOTICES = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
    "any later version.",
    "Licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0-or-later",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Released under the ISC License.", "SPDX-License-Identifier: ISC",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
    "Licensed under the Eclipse Public License, version 2.0.", "SPDX-License-Identifier: EPL-2.0",
    "Licensed under the European Union Public Licence, version 1.2.", "SPDX-License-Identifier: EUPL-1.2",
    "The contents of this file are subject to the terms of the Common Development and Distribution License.",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications.",
    "Distributed under the Boost Software License, Version 1.0.", "SPDX-License-Identifier: BSL-1.0",
    "Released under the Artistic License, version 2.0.", "SPDX-License-Identifier: Zlib",
    "This is free and unencumbered software released into the public domain.", "SPDX-License-Identifier: Unlicense",
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
    "Documentation License.",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "Licensed under CC BY-ND 4.0.", "Licensed under CC BY-NC-SA 4.0.", "Licensed under CC BY-NC-ND 4.0.",
)
#: Ordinary text that shares words with the notices.
OTHER_TEXT = (
    "The driver must carry a valid license at all times and show it to the officer on request.",
    "The general public was free to use the new library and the software on its computers.",
    "Version 2.0 of the program adds a copy command and fixes the following conditions in the file list.",
    "The foundation published the terms of the agreement in a later version of the report.",
    "This work is based on the source code that the students obtained at the university.",
    "She may not use the kitchen without permission from any person in charge of the house.",
    "The apache helicopter was distributed to the public in two versions under the new law.",
    "Researchers at MIT released a study under the title of free speech and the law.",
    "He licensed the song to a film studio and kept the rights to the recording of the work.",
    "Creative work in the commons needs attribution and an international audience to share alike.",
    "The restaurant lost its liquor license, version of events one, and was sold without warranty.",
    "Copyright law gives authors the right to copy, publish and sell copies of their own work.",
    "The following is a list of the source files and binary forms that the library can modify.",
    "In any case you can obtain one of the forms at the public office, free of charge.",
)
WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
#: Words per scored window of a long stretch, and how far the windows are apart.
WINDOW, HOP = 60, 30
#: Share of held-out other text that may pass as a licence, and of a stretch's wording that notices must hold.
FALSE_ALARMS, CONFIRM_FROM = 0.002, 0.4
#: Word pairs of notices that a stretch inside other text has at least.
LEAST_PAIRS = 3
#: Word pairs found in no other notice that confirm a family whose name is missing, and words around a stretch that may name it.
OWN_PAIRS, NAME_WITHIN = 5, 2

_FOUND = T.ArrayType(T.StructType([
    T.StructField("family", T.StringType()), T.StructField("paragraph", T.IntegerType()),
    T.StructField("probability", T.DoubleType()), T.StructField("wording", T.DoubleType())]))


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def ngrams(words: list[str]) -> set[str]:
    """The distinct words, word pairs and word triples."""
    return {*words, *map(" ".join, zip(words, words[1:])), *map(" ".join, zip(words, words[1:], words[2:]))}


def dense_stretches(hits: list[bool]) -> list[tuple[int, int]]:
    """Start and end of the longest separate stretches of which more than CONFIRM_FROM are hits, in one pass.

    These are all maximal scoring subsequences (Ruzzo and Tompa) with a miss weighted so that a stretch scores
    above zero exactly if it is dense enough.
    """
    miss, total, found = CONFIRM_FROM / (1 - CONFIRM_FROM), 0.0, []
    for at, hit in enumerate(hits):
        if not hit:
            total -= miss
            continue
        start, end, before, total = at, at + 1, total, total + 1
        lower = len(found) - 1
        while True:
            # Each stretch knows the last one that began at a lower total, so those between are never looked at again.
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            start, _, before, _, next_lower = found[lower]
            del found[lower:]
            lower = next_lower
        found.append((start, end, before, total, lower))
    return [(start, end) for start, end, *_ in found]


class LicenseModel:
    """Multinomial logistic regression over the n-grams of the notices; class 0 is *no licence*."""

    def __init__(self, seed: int = 9, variants: int = 30, steps: int = 150) -> None:
        rng = np.random.default_rng(seed)
        declared = {family: [form.format(name) for form in DECLARATIONS for name in CALLED[family]] for family in NOTICES}
        by_family = [[*texts, *declared[family]] for family, texts in NOTICES.items()]
        notices = [(label, words_of(text)) for label, texts in enumerate(by_family, 1) for text in texts]
        self.families = ["", *NOTICES]
        self.wording = [set(), *[set().union(*[set(zip(w := words_of(text), w[1:])) for text in texts])
                                 for texts in by_family]]
        self.all_wording = set().union(*self.wording)
        others = [words_of(text) for text in [*OTHER_NOTICES, *[form.format(n) for form in DECLARATIONS for n in CALLED_OTHERS]]]
        elsewhere = Counter(pair for wording in self.wording for pair in wording)
        elsewhere.update(pair for words in [*others, *map(words_of, OTHER_TEXT)] for pair in zip(words, words[1:]))
        self.own_wording = [{pair for pair in wording if elsewhere[pair] == 1} for wording in self.wording]
        self.terms = {term: i for i, term in enumerate(sorted(set().union(*map(ngrams, [*others, *[w for _, w in notices]]))))}
        common = sorted({w for _, words in notices for w in words} | {w for t in OTHER_TEXT for w in words_of(t)})
        common, plain = np.array(common), np.array(sorted({w for text in OTHER_TEXT for w in words_of(text)} - {"apache", "mit"}))

        def part(words: list[str], least: int) -> list[str]:
            size = rng.integers(min(least, len(words)), len(words) + 1)
            start = rng.integers(0, len(words) - size + 1)
            return [w if rng.random() > 0.05 else rng.choice(common) for w in words[start:start + size]]

        texts = [(label, part(words, max(5, len(words) // 3))) for label, words in notices for _ in range(variants)]
        texts += [(label, words) for label, words in notices for _ in range(5)]
        # Short declarations often hold one more word: "the permissive ... license".
        short = [(label, words_of(text)) for label, family in enumerate(NOTICES, 1) for text in declared[family]]
        for label, words in short * (variants // 3):
            at = rng.integers(0, len(words) + 1)
            texts.append((label, [*words[:at], str(rng.choice(plain)), *words[at:]]))
        some = lambda: list(rng.choice(plain, rng.integers(0, 3)))
        texts += [(0, some() + words + some()) for words in others for _ in range(variants // 2)]
        for text in OTHER_TEXT:
            texts += [(0, part(words_of(text), 4)) for _ in range(variants)]
        texts += [(0, list(rng.choice(common, rng.integers(1, 60)))) for _ in range(variants * len(OTHER_TEXT))]
        order = rng.permutation(len(texts))
        x = np.zeros((len(texts), len(self.terms)), np.float32)
        for row, at in enumerate(order):
            found = self._found(ngrams(texts[at][1]))
            x[row, found] = 1 / np.sqrt(max(1, len(found)))
        y = np.array([texts[at][0] for at in order])
        self.weights, self.bias = (
            np.zeros((len(self.terms), len(self.families)), np.float32), np.zeros(len(self.families), np.float32))
        held = len(texts) // 5
        target, speed = np.eye(len(self.families), dtype=np.float32)[y[held:]], 0.0
        for _ in range(steps):
            error = (self._chances(x[held:]) - target) / np.float32(len(target))
            speed = 0.9 * speed + x[held:].T @ error + np.float32(1e-6) * self.weights
            self.weights -= 20 * speed
            self.bias -= 5 * error.sum(0)
        # Of the other texts, those that name the family they are taken for decide how sure a prediction must be.
        other = np.flatnonzero(y[:held] == 0)
        chances = self._chances(x[other])
        named = [bool(NAMES[self.families[1 + best]].search(" ".join(texts[order[row]][1])))
                 for row, best in zip(other, chances[:, 1:].argmax(axis=1))]
        ordinary = np.where(named, 1 - chances[:, 0], 0)
        self.licence_from = max(0.5, float(np.quantile(ordinary, 1 - FALSE_ALARMS)))

    def _found(self, grams: set[str]) -> list[int]:
        return [self.terms[gram] for gram in grams & self.terms.keys()]

    def _chances(self, x: np.ndarray) -> np.ndarray:
        scores = x @ self.weights + self.bias
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        return chances / chances.sum(axis=1, keepdims=True)

    def classify(self, words: list[str], around: list[str]) -> tuple[str, float, float] | None:
        """(family, probability, share of the wording found in its notices), or None; ``around`` may hold the name."""
        pairs = set(zip(words, words[1:]))
        if not pairs or len(pairs & self.all_wording) < CONFIRM_FROM * len(pairs):  # no family could be confirmed
            return None
        found = self._found(ngrams(words))
        scores = self.weights[found].sum(0) / np.sqrt(len(found)) + self.bias
        chances = np.exp(scores - scores.max())
        chances /= chances.sum()
        best = 1 + int(chances[1:].argmax())
        if 1 - chances[0] < self.licence_from:
            return None
        wording = len(pairs & self.wording[best]) / len(pairs)
        told_apart = NAMES[self.families[best]].search(" ".join(around)) or len(pairs & self.own_wording[best]) >= OWN_PAIRS
        return (self.families[best], float(chances[best]), wording) if wording >= CONFIRM_FROM and told_apart else None

    def scan(self, text: str | None) -> list[tuple[str, int, float, float]]:
        """(family, paragraph, probability, wording) of every licence paragraph of the whole text."""
        found = []
        for at, paragraph in enumerate((text or "").split("\n")):
            words, best = words_of(paragraph), {}
            hits = [pair in self.all_wording for pair in zip(words, words[1:])]
            for first, last in dense_stretches(hits):
                if sum(hits[first:last]) < min(LEAST_PAIRS, CONFIRM_FROM * len(hits)):
                    continue
                for start in range(first, max(first + 1, last + 1 - WINDOW + HOP), HOP):
                    end = min(start + WINDOW, last + 1)
                    if hit := self.classify(words[start:end], words[max(0, start - NAME_WITHIN):end + NAME_WITHIN]):
                        best[hit[0]] = max(best.get(hit[0], (0.0, 0.0)), hit[1:])
            found += [(family, at, *scores) for family, scores in sorted(best.items())]
        return found


@lru_cache(maxsize=1)
def license_model() -> LicenseModel:
    """The model, trained once per process in a few seconds; the same everywhere, as its sampling is seeded."""
    return LicenseModel()


@F.arrow_udf(_FOUND)
def _licenses(texts: pa.Array) -> pa.Array:
    model = license_model()
    kind = pa.list_(pa.struct([("family", pa.string()), ("paragraph", pa.int32()), ("probability", pa.float64()),
                               ("wording", pa.float64())]))
    return pa.array([[dict(zip(("family", "paragraph", "probability", "wording"), hit)) for hit in model.scan(text.as_py())]
                     for text in texts], kind)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id and ``licenses``: family, paragraph (line, from 0), probability and confirmed wording of each notice.

    Null and empty texts have none, repeated rows are scanned alike, an empty table gives no rows, and other
    input columns are ignored.
    """
    python_ready(docs.sparkSession)
    return docs.select("doc_id", _licenses("text").alias("licenses"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence families that every document's paragraphs declare, with each notice found."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.array_sort(F.array_distinct("licenses.family")).alias("families"),
                        F.size("licenses").alias("n_notices"), "licenses")
