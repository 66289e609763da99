"""Licence notices in documents, found by patience alignment with known wordings.

Words that occur once in both a template and a stretch of text anchor the
alignment.  The longest run of anchors in the same order is kept, and the gaps
between them are aligned in the same way.  Coverage is the share of the
template's words that found their place.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED
"AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF
ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""
# Name, version and the date that the licence's own text begins with.
_GNU = [("GPL", "General", "1", "February 1989"), ("GPL", "General", "2", "June 1991"), ("GPL", "General", "3", "29 June 2007"),
        ("LGPL", "Library General", "2", "June 1991"), ("LGPL", "Lesser General", "2.1", "February 1999"),
        ("LGPL", "Lesser General", "3", "29 June 2007"), ("AGPL", "Affero General", "3", "19 November 2007")]


def _gnu_wordings(short: str, name: str, version: str, date: str) -> list[tuple[str, str]]:
    """How works name a GNU licence: in a sentence, in the standard header, and by the licence's own text."""
    licence = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
    terms = (f"is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public License as "
             "published by the Free Software Foundation")
    return [(licence, wording) for wording in (
        f"This work is licensed under the GNU {name} Public License, version {version}.",
        f"{terms}; either version {version} of the License, or (at your option) any later version.",
        f"{terms}; version {version} of the License.",
        f"GNU {name} Public License Version {version}, {date}")]


# Elements of Creative Commons licences, short and in full, and the editions of each version.
_CC = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
       ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
_CC_EDITIONS = [("3.0", "Unported"), ("4.0", "International")]


def _cc_wordings(short: str, name: str, version: str, edition: str) -> list[tuple[str, str]]:
    """How works name a Creative Commons licence: in short, in full and by its address."""
    return [(f"CC-{short}-{version}", wording) for wording in (
        f"Licensed under CC {short} {version}.",
        f"Creative Commons {name} {version} {edition} License",
        f"creativecommons.org/licenses/{short}/{version}")]


# Licences that source files name by identifier; those of GNU also say whether later versions may be used.
_IDENTIFIERS = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "EPL-2.0", "ISC", "MIT", "MPL-2.0", "Unlicense"]
_GNU_IDENTIFIERS = ["AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0"]

# Public licence names and their notices.  Licences of many pages are known by the title of their text.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "Licensed under the Apache 2.0 License."),
    ("BSD", "Released under the BSD License."),
    ("BSD-2-Clause", f"{_BSD_2} {_BSD_END}"),
    ("BSD-3-Clause", f"{_BSD_2} {_BSD_3} {_BSD_END}"),
    ("BSD", "Licensed under the BSD License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License v2.0"),
    ("ISC", "Released under the ISC License."),
    ("ISC", _ISC),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."),
    ("MIT", _MIT),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((name, f"SPDX-License-Identifier: {name}") for name in _IDENTIFIERS + _GNU_IDENTIFIERS),
    *((name, f"SPDX-License-Identifier: {name}-{use}") for name in _GNU_IDENTIFIERS for use in ("only", "or-later")),
    *(wording for licence in _CC for edition in _CC_EDITIONS for wording in _cc_wordings(*licence, *edition)),
    *(wording for licence in _GNU for wording in _gnu_wordings(*licence)),
]
WORD = re.compile(r"\w+(?:[.-]\w+)*")


class Wording(NamedTuple):
    """A template's words, and hints: words of which any text that covers enough of it holds one in place."""

    licence: str
    words: list[str]
    hints: set[str]


def prepared(licence: str, text: str, min_coverage: float) -> Wording:
    """Split a template.  Its hints are its longest words, one more than a text may lack."""
    words = [w.lower() for w in WORD.findall(text)]
    spare, hints, counts = len(words) - math.ceil(min_coverage * len(words) - 1e-9), set(), Counter(words)
    for word in sorted(counts, key=lambda w: (-len(w), w)):
        if spare < 0:
            break
        hints.add(word)
        spare -= counts[word]
    return Wording(licence, words, hints)


def matched_words(a: list[str], b: list[str]) -> int:
    """How many words patience alignment pairs between two texts."""
    pairs, todo = 0, [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {word: j for j, word in enumerate(b[b0:b1], b0) if in_b[word] == 1}
        anchors = _increasing([(i, place[word]) for i, word in enumerate(a[a0:a1], a0) if in_a[word] == 1 and word in place])
        if not anchors:
            continue
        pairs += len(anchors)
        for (i, j), (k, m) in zip([(a0 - 1, b0 - 1), *anchors], [*anchors, (a1, b1)]):
            if k - i > 1 and m - j > 1:
                todo.append((i + 1, k, j + 1, m))
    return pairs


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second places increase too."""
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for n, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before[n] = ends[pile - 1] if pile else -1
        tops[pile:pile + 1], ends[pile:pile + 1] = [j], [n]
    chain, n = [], ends[-1] if ends else -1
    while n >= 0:
        chain.append(pairs[n])
        n = before[n]
    return chain[::-1]


def notices(text: str, templates: list[Wording], min_coverage: float) -> dict[str, tuple[float, int]]:
    """Per licence, the best coverage of its wordings and the word where that place begins.

    Where wordings of several licences fit the same place, the one with the
    most words in place counts.
    """
    words = [w.lower() for w in WORD.findall(text)]
    said, places = set(words), {}
    fits: list[tuple[int, float, int, int, str]] = []
    for licence, wording, hints in templates:
        size = len(wording)
        enough = min_coverage * size - 1e-9
        if said.isdisjoint(hints) or sum(w in said for w in wording) < enough:
            continue
        if not places:
            for n, word in enumerate(words):
                places.setdefault(word, []).append(n)
        slack = max(1, size // 5)
        for start in {p - k for k, w in enumerate(wording) if w in hints for p in places.get(w, ())}:
            window = words[max(0, start - slack):max(0, start + size + slack)]
            here = set(window)
            if sum(w in here for w in wording) >= enough and (matched := matched_words(wording, window)) >= enough:
                fits.append((-matched, -matched / size, max(0, start), start + size, licence))
    taken, kept = bytearray(len(words)), []
    for _, coverage, start, end, licence in sorted(fits):
        if 2 * sum(taken[start:end]) <= end - start:
            taken[start:end] = b"\1" * len(taken[start:end])
            kept.append((start, -coverage, licence))
    found: dict[str, tuple[float, int]] = {}
    for start, coverage, licence in sorted(kept):
        if coverage > found.get(licence, (0.0, 0))[0]:
            found[licence] = (coverage, start)
    return found


def find_licences(docs: DataFrame, *, templates: list[tuple[str, str]] = TEMPLATES,
                  min_coverage: float = 0.9) -> DataFrame:
    """Licence notices in whole texts: doc_id, licence, coverage and first_word.

    A document has one row for each licence found in it and none without a
    notice, as for an empty or NULL text.  Rows that repeat a doc_id are
    scanned each on its own.
    """
    wordings = [prepared(name, text, min_coverage) for name, text in templates]
    hint = r"(?i)\b(?:" + "|".join(sorted(re.escape(h) for h in set().union(*(w.hints for w in wordings)))) + r")\b"
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, name, coverage, start) for i, text in enumerate(batch.column("text"))
                    for name, (coverage, start) in sorted(notices(text.as_py(), wordings, min_coverage).items())]
            row, name, coverage, start = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(name, pa.string()),
                 pa.array(coverage, pa.float64()), pa.array(start, pa.int64())],
                ["doc_id", "licence", "coverage", "first_word"])

    return (docs.select("doc_id", "text").where(F.col("text").rlike(hint))
            .mapInArrow(scan, f"doc_id {kind}, licence string, coverage double, first_word long"))
