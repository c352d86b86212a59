"""Licence notices in documents, by their likeness to templates.

Texts and templates are reduced to lower-case words.  A run of words anywhere in
a text matches a template when the Dice coefficient of their word bigrams is high
enough; a template that shares too few bigrams with the text is not looked for.
"""

from __future__ import annotations

import pkgutil
import re
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmill.llm.batches import map_batches

THRESHOLD = 0.8



def _texts() -> list[tuple[str, str]]:
    """Longer notices and full texts; in the file, each follows a line with its identifier."""
    parts = re.split(r"^=== (.+)\n", pkgutil.get_data(__package__, "licenses.txt").decode(), flags=re.M)
    return list(zip(parts[1::2], parts[2::2]))


#: Wording of common licences and their notices, by SPDX identifier where there is one.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. "
     "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
     "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
     "specific language governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
     "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
     "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
     "this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "
     "\"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
     "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS "
     "BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
     "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
     "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
     "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
     "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("all-rights-reserved", "All rights reserved."),
    *_texts(),
)
_WORD = re.compile(r"\w+")


def bigrams(text: str) -> set[tuple[str, str]]:
    """Pairs of neighbouring words of a text in lower case, punctuation aside."""
    words = _WORD.findall(text.lower())
    return set(zip(words, words[1:]))


class Templates:
    """Templates with their numbers of bigrams."""

    def __init__(self, templates=TEMPLATES, threshold: float = THRESHOLD):
        self.threshold = threshold
        texts = sorted(((len(b := bigrams(t)), name, b, len(_WORD.findall(t.lower())) - 1) for name, t in templates), key=lambda x: x[:2])
        self.known = [x[:3] for x in texts]
        self.lengths = [x[3] for x in texts]
        #: Fewest shared bigrams, reached if the run has no others.
        self.least = np.array([n * threshold / (2 - threshold) - 1e-9 for n, *_ in texts])
        pairs = set().union(*(b for *_, b in self.known))
        self.words = {w: i for i, w in enumerate(sorted({w for pair in pairs for w in pair}), 1)}
        code = {self.words[a] * (len(self.words) + 1) + self.words[b]: (a, b) for a, b in pairs}
        self.codes = np.array(sorted(code), np.int64)
        #: Which template has which bigram; the last row is for all others.
        self.has = np.array([[code[c] in b for *_, b in self.known] for c in self.codes.tolist()] + [[False] * len(texts)])

    def match(self, passage: str) -> tuple[float, str] | None:
        """The best template and its coefficient, if that is high enough."""
        return max(self.scan(passage), default=None)

    def scan(self, text: str) -> list[tuple[float, str]]:
        """The best match of each template, unless a better one of another covers most of it."""
        words = _WORD.findall(text.lower())
        if len(words) < 2 or not self.known:
            return []
        number = np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))
        code = number[:-1] * (len(self.words) + 1) + number[1:]
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        at = np.where(self.codes[at] == code, at, len(self.codes))
        likely = np.flatnonzero(self.has[np.unique(at)].sum(0) >= self.least)
        if not len(likely):
            return []
        run = Bigrams(words)
        found = [(*run.best(self.has[at, t], self.known[t][0], self.lengths[t]), self.known[t][1]) for t in likely]
        kept: list[tuple[float, int, int, str]] = []
        for score, start, end, name in sorted((f for f in found if f[0] >= self.threshold), key=lambda f: (f[0], f[2] - f[1], f[3]), reverse=True):
            if all(other == name or 2 * (min(end, b) - max(start, a)) <= end - start for _, a, b, other in kept):
                kept.append((score, start, end, name))
        return [(score, name) for score, _, _, name in kept]


class Bigrams:
    """The bigrams of a text in order, with the places where each occurs before and after."""

    def __init__(self, words: list[str]):
        seen: dict[tuple[str, str], int] = {}
        ids = np.array([seen.setdefault(pair, len(seen)) for pair in zip(words, words[1:])])
        order = np.argsort(ids, kind="stable")
        same = ids[order[1:]] == ids[order[:-1]]
        self.before, self.after = np.full(len(ids), -1), np.full(len(ids), len(ids))
        self.before[order[1:][same]] = order[:-1][same]
        self.after[order[:-1][same]] = order[1:][same]

    def best(self, shared: np.ndarray, count: int, length: int) -> tuple[float, int, int]:
        """Coefficient, start and end of the run most like a template of ``count`` bigrams, ``length`` with repeats.

        Windows of three sizes slide over the text; the best of each is then
        fitted at both ends.
        """
        return max(self._fit(self._slide(shared, count, size), shared, count, 2 * length)
                   for size in (max(1, 2 * length // 3), length, 3 * length // 2))

    def _slide(self, shared: np.ndarray, count: int, size: int) -> int:
        """Start of the best window.  A bigram counts where it is the first of its kind in the window."""
        place, whole = np.arange(len(shared)), len(shared) + 1
        first = np.maximum(self.before + 1, place - size + 1)
        kinds = lambda which: np.cumsum(np.bincount(first[which], minlength=whole) - np.bincount(place[which] + 1, minlength=whole))[:-1]
        return int(np.argmax(kinds(shared) / (kinds(slice(None)) + count)))

    def _fit(self, start: int, shared: np.ndarray, count: int, reach: int) -> tuple[float, int, int]:
        """Move the end, then the start, to where the coefficient is highest, until it no longer rises."""
        def highest(new, hit):
            scores = 2 * np.cumsum(new & hit) / (np.cumsum(new) + count)
            return float(scores[at := int(np.argmax(scores))]), at + 1

        score = -1.0
        while True:
            part = slice(start, start + reach)
            _, size = highest(self.before[part] < start, shared[part])
            end = start + size
            part = slice(max(0, end - reach), end)
            now, size = highest((self.after[part] >= end)[::-1], shared[part][::-1])
            start = end - size
            if now <= score:
                return now, start, end
            score = now


def scan_licenses(docs: DataFrame, templates=TEMPLATES, threshold: float = THRESHOLD, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``license`` and ``score`` of every row.

    ``licenses`` lists all that match some run of words, in alphabetical order;
    ``license`` is the one with the highest coefficient, ``score``, and of
    equals the last in the alphabet.  Without a match, as for null and empty
    texts, the list is empty, ``license`` null and ``score`` 0.  Repeated rows
    are judged alike, and other columns of ``docs`` are not read.
    """
    def run(batches):
        known = Templates(templates, threshold)
        for batch in batches:
            found = [known.scan(t or "") for t in batch.column(1).to_pylist()]
            best = [max(f, default=(0.0, None)) for f in found]
            yield {"doc_id": batch.column(0), "licenses": [",".join(sorted({name for _, name in f})) for f in found],
                   "license": [b[1] for b in best], "score": [b[0] for b in best]}

    rows = map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), run,
                       {"doc_id": "long", "licenses": "string", "license": "string", "score": "double"})
    return rows.withColumn("licenses", F.filter(F.split("licenses", ","), lambda x: x != ""))
