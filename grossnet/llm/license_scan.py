"""License notices in texts, found by patience alignment with known notices.

Words that are unique in both a notice and a stretch of text are anchors. The
longest run of anchors in the same order is kept, and the gaps between them are
aligned in the same way. The share of the notice's words that find their place is
its coverage, so notices are found despite changed, added or missing words.

Only the wording around a license's name may vary. The name itself, in braces in
the notices below, must be there in full, and no word that tells other licenses
apart may stand inside it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Identifiers of licenses and the names by which texts call them.
NAMES: tuple[tuple[str, str], ...] = (
    ("Apache-1.1", "Apache Software License, Version 1.1"),
    ("Apache-1.1", "Apache License, Version 1.1"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache 2.0"),
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("Zlib", "zlib License"),
    ("BSD", "BSD License"),
    ("BSD-2-Clause", "BSD 2 Clause License"),
    ("BSD-3-Clause", "BSD 3 Clause License"),
    ("GPL", "GNU General Public License"),
    ("GPL-2.0", "GNU General Public License version 2"),
    ("GPL-3.0", "GNU General Public License version 3"),
    ("GPL-2.0", "GPL v2"),
    ("GPL-3.0", "GPL v3"),
    ("LGPL", "GNU Lesser General Public License"),
    ("LGPL-2.1", "GNU Lesser General Public License version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License version 3"),
    ("AGPL", "GNU Affero General Public License"),
    ("AGPL-3.0", "GNU Affero General Public License version 3"),
    ("MPL-1.1", "Mozilla Public License version 1.1"),
    ("MPL-2.0", "Mozilla Public License version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("EPL-1.0", "Eclipse Public License 1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("BSL-1.0", "Boost Software License 1.0"),
)
#: The conditions that Creative Commons licenses combine: in identifiers, and in full.
CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution ShareAlike"),
    ("BY-ND", "Attribution NoDerivatives"),
    ("BY-NC", "Attribution NonCommercial"),
    ("BY-NC-SA", "Attribution NonCommercial ShareAlike"),
    ("BY-NC-ND", "Attribution NonCommercial NoDerivatives"),
)
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
)
_BSD_SOURCE = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
_BSD_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation"
    " and/or other materials provided with the distribution."
)
_BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote products} derived from this software"
#: Passages of license texts and file headers.
PASSAGES: tuple[tuple[str, str], ...] = (
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an"
        ' "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    (
        "MIT",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"),'
        " to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,"
        " sublicense, and/or sell copies of the Software",
    ),
    *(
        (name, f"you can redistribute it and/or modify it under the terms of the {{GNU {kind}General Public License}} as published by the Free Software Foundation")
        for name, kind in (("GPL", ""), ("LGPL", "Lesser "), ("AGPL", "Affero "))
    ),
    ("BSD", _BSD_START),
    ("BSD-2-Clause", f"{_BSD_START}: {_BSD_SOURCE} {_BSD_BINARY}"),
    ("BSD-3-Clause", f"{_BSD_START}: {_BSD_SOURCE} {_BSD_BINARY} {_BSD_NAMES}"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
COVERAGE = 0.85


def known_notices() -> tuple[tuple[str, str], ...]:
    """Every license with its notices: by name, by SPDX line, and by passages of its text."""
    names = list(NAMES)
    for version in CREATIVE_COMMONS_VERSIONS:
        for short, full in CREATIVE_COMMONS:
            names += [(f"CC-{short}-{version}", f"CC {short} {version}"), (f"CC-{short}-{version}", f"Creative Commons {full} {version}")]
    by_name = [(license, f"licensed under {{{name}}}") for license, name in names]
    lines = [(license, f"{{SPDX License Identifier {license}}}") for license in dict(names)]
    return (*by_name, *lines, *PASSAGES)


_WORD = re.compile(r"[^\W_]+(?:\.[^\W_]+)*")
_TOKEN = re.compile(rf"[{{}}]|{_WORD.pattern}")
_VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)*")
#: Words that notices use for each other.
_SAME = {w: "licensed" for w in ("released", "distributed", "published", "available", "licenced", "provided")} | {"licence": "license"}
#: Words of names that tell no licenses apart.
_COMMON = frozenset("license version v software the spdx identifier or".split())


@lru_cache(maxsize=1 << 16)
def _plain(word: str) -> str:
    """A word as it is compared: in lower case, versions without v and closing zeros."""
    word = word.lower()
    version = _VERSION.fullmatch(word)
    return version[1] if version else _SAME.get(word, word)


def _words(text: str) -> list[str]:
    return [_plain(w) for w in _WORD.findall(text)]


def _longest_run(values: list[int]) -> list[int]:
    """Places of the longest increasing subsequence."""
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for i, value in enumerate(values):
        at = bisect_left(ends, value)
        before.append(last[at - 1] if at else -1)
        if at == len(ends):
            ends.append(value)
            last.append(i)
        else:
            ends[at], last[at] = value, i
    out, i = [], last[-1] if last else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of places at which ``a`` and ``b`` have the same word, in order in both."""
    pairs: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            pairs.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {w: y for y, w in enumerate(b[j:j_end], j) if in_b[w] == 1}
        common = [(x, place[w]) for x, w in enumerate(a[i:i_end], i) if in_a[w] == 1 and w in place]
        anchors = [common[k] for k in _longest_run([y for _, y in common])]
        if not anchors:
            continue
        pairs += anchors
        edges = [(i - 1, j - 1), *anchors, (i_end, j_end)]
        todo += [(x + 1, x2, y + 1, y2) for (x, y), (x2, y2) in zip(edges, edges[1:]) if x2 > x + 1 and y2 > y + 1]
    return sorted(pairs)


def longest_common(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """The most pairs of places that ``align`` could find; it misses some where words repeat, but is much faster."""
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i] == b[j] else max(best[i + 1][j], best[i][j + 1])
    pairs, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            i += 1
        else:
            j += 1
    return pairs


class Notice:
    """A notice's words, those unique in it, those of the license's name, and some that no text it covers can lack altogether."""

    def __init__(self, license: str, text: str, coverage: float):
        self.license, self.words, self.name = license, [], set()
        inside = False
        for token in _TOKEN.findall(text):
            if token in "{}":
                inside = token == "{"
                continue
            if inside:
                self.name.add(len(self.words))
            self.words.append(_plain(token))
        counts = Counter(self.words)
        self.unique = {w: i for i, w in enumerate(self.words) if counts[w] == 1}
        self.all_of = {self.words[i] for i in self.name}
        self.one_of: set[str] = set()
        for word in sorted(counts, key=lambda w: (-len(w), w)):
            self.one_of.add(word)
            if sum(counts[w] for w in self.one_of) > (1 - coverage) * len(self.words):
                break

    def able(self, places: dict[str, list[int]]) -> bool:
        return all(w in places for w in self.all_of) and any(w in places for w in self.one_of)

    def names(self, pairs: list[tuple[int, int]], words: list[str], telling: frozenset[str]) -> bool:
        """Whether the aligned words hold the whole name, and no other telling word stands inside it."""
        own = [x for x, y in pairs if y in self.name]
        return len(own) == len(self.name) and (not own or telling.isdisjoint(words[x] for x in set(range(own[0], own[-1])) - set(own)))

    def find(self, words: list[str], places: dict[str, list[int]], coverage: float, telling: frozenset[str]) -> Iterator[tuple[int, int, int]]:
        """Number of aligned words, and word limits, of each stretch of text that covers this notice.

        Each unique word votes for where the notice would begin; only beginnings with enough votes are aligned.
        Verbatim notices are taken first, so that one never hides another next to it.
        """
        size = len(self.words)
        absent = int((1 - coverage) * size + 1e-9)
        slack = max(4, size // 5) + absent
        voters = self.unique.items() if len(self.unique) > absent else [(w, j) for j, w in enumerate(self.words)]
        votes = max(1, min(len(voters) // 2, len(voters) - absent))
        begins = sorted(i - j for w, j in voters for i in places.get(w, ()))
        verbatim, free = [], 0
        for begin in sorted(set(begins)):
            if begin >= free and words[begin : begin + size] == self.words and self.names([(begin + k, k) for k in range(size)], words, telling):
                verbatim.append(begin)
                free = begin + size
                yield size, begin, free
        left, stop = 0, -1
        for right, begin in enumerate(begins):
            while begins[left] < begin - slack:
                left += 1
            if right - left + 1 < votes or begin <= stop:
                continue
            at = bisect_left(verbatim, begin + 1)
            if at and begin < verbatim[at - 1] + size:
                continue
            start = max(0, begins[left] - slack, stop + 1, verbatim[at - 1] + size if at else 0)
            end = min(begin + size + slack, verbatim[at] if at < len(verbatim) else len(words))
            stretch = words[start:end]
            pairs = self.covered(stretch, coverage, telling)
            if pairs:
                first, last = start + pairs[0][0], start + pairs[-1][0]
                stop = last
                yield len(pairs), first, last + 1

    def covered(self, stretch: list[str], coverage: float, telling: frozenset[str]) -> list[tuple[int, int]]:
        """The aligned places if the stretch covers this notice, else none."""
        least = coverage * len(self.words)
        if (Counter(stretch) & Counter(self.words)).total() < least or not self.all_of.issubset(stretch):
            return []
        for method in (align, longest_common):
            pairs = method(stretch, self.words)
            if len(pairs) >= least and self.names(pairs, stretch, telling):
                return pairs
        return []


def scan_text(text: str, notices: list[Notice], coverage: float) -> list[tuple[str, float, int, int]]:
    """License, coverage and character limits of the notices in a text; of overlapping ones that with most words."""
    telling = _telling(tuple(notices))
    spans = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    words = [_plain(text[a:b]) for a, b in spans]
    places = defaultdict(list)
    for i, word in enumerate(words):
        places[word].append(i)
    able = [n for n in notices if n.able(places)]
    found = [(-size, end - start, n.license, start, end, size / len(n.words)) for n in able for size, start, end in n.find(words, places, coverage, telling)]
    kept: list[tuple[str, float, int, int]] = []
    for _, _, license, start, end, share in sorted(found):
        a, b = spans[start][0], spans[end - 1][1]
        if all(b <= x or a >= y for _, _, x, y in kept):
            kept.append((license, share, a, b))
    return sorted(kept, key=lambda k: k[2])


@lru_cache(maxsize=4)
def _telling(notices: tuple[Notice, ...]) -> frozenset[str]:
    """Words that tell licenses apart."""
    return frozenset(w for n in notices for w in n.all_of) - _COMMON


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """One row per notice found: doc_id, license, coverage, start, length (in characters) and the text itself.

    Whole texts are scanned and every occurrence is reported. Null and empty texts have none, and an empty table gives
    an empty result; rows that repeat are scanned each, and other columns are ignored. ``notices`` are pairs of an
    identifier and a text with the name of the license in braces; by default all known ones.
    """
    notices = notices or known_notices()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Notice(license, text, coverage) for license, text in notices]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                if whole := text.as_py():
                    rows += [(doc_id.as_py(), name, c, a, b - a, whole[a:b]) for name, c, a, b in scan_text(whole, known, coverage)]
            columns = list(zip(*rows)) or [[]] * 6
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string())
            names = ["doc_id", "license", "coverage", "start", "length", "notice"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, license string, coverage double, start long, length long, notice string")
