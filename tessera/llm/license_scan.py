"""Find license notices in documents.

An inverted index of all runs of neighbouring words in the notices picks the
places to look at; a banded alignment of words then tells how much of the notice is
there and where.  Runs are short enough that one stays whole when a fifth of a
notice's words are changed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import ASCII_MARKS, Words, shingle_keys, word_keys

# Words in a run: fewer for notices of up to SHORT words, where words added in between part them sooner.
SHORT_RUN, RUN = 2, 3
SHORT = 12
# Words that may be added or left out between the start of a notice and its end.
BAND = 8

_BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                "following conditions are met")
_BSD_CLAUSES = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
                "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                "the following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_ADVERTISING = ("All advertising materials mentioning features or use of this software must display the following "
                    "acknowledgement: This product includes software developed by")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission.")
# License, kind and version of the GNU licenses, and the date below the title of their texts.
_GNU = [("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June 2007"),
        ("LGPL-2.0", "Library General", "2", "June 1991"), ("LGPL-2.0", "Lesser General", "2", "June 1991"),
        ("LGPL-2.1", "Lesser General", "2.1", "February 1999"), ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
        ("AGPL-3.0", "Affero General", "3", "19 November 2007")]
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

# Common notices by license: short mentions and the openings or texts that licenses ask to include.
# Numbers of list items are left out, as copies often have other marks.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    *((name, text) for name, kind, version, date in _GNU for text in (
        f"licensed under the GNU {kind} Public License, version {version}",
        f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the "
        f"Free Software Foundation, either version {version} of the License, or (at your option) any later version",
        f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License version {version} as "
        "published by the Free Software Foundation",
        f"GNU {kind} Public License Version {version}, {date}")),
    *((f"CC-{kind}-{version}", text) for kind, title in _CREATIVE_COMMONS.items() for version, area in _CC_VERSIONS.items() for text in (
        f"Licensed under CC {kind} {version}",
        f"licensed under a Creative Commons {title if version == '4.0' else title.replace('NoDerivatives', 'NoDerivs')} "
        f"{version} {area} License")),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("Unlicense", "Released under the Unlicense"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
                  "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
                  "purpose, commercial or non-commercial, and by any means"),
    ("BSD", _BSD_OPENING),
    ("BSD", "Licensed under the BSD License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", f"{_BSD_OPENING}: {_BSD_CLAUSES}"),
    ("BSD-3-Clause", f"{_BSD_OPENING}: {_BSD_CLAUSES} {_BSD_NAMES}"),
    ("BSD-4-Clause", f"{_BSD_OPENING}: {_BSD_CLAUSES} {_BSD_ADVERTISING} the organization. {_BSD_NAMES}"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *((f"EPL-{version}", text) for version in ("1.0", "2.0") for text in (
        f"This program and the accompanying materials are made available under the terms of the Eclipse Public License {version}",
        f"This program and the accompanying materials are made available under the terms of the Eclipse Public License v{version}",
        f"Licensed under the Eclipse Public License {version}",
        f"Eclipse Public License - v {version}")),
    ("all-rights-reserved", "All rights reserved"),
]


class Match(NamedTuple):
    matched: int    # words of the notice found, in order
    first: int      # first and last word of the text that matched
    last: int


def align(notice: list[int], text: list[int], shift: int, begin: int, end: int, band: int = BAND) -> Match:
    """Best local alignment of ``notice`` with words ``begin`` to ``end`` (exclusive) of ``text`` around place ``shift``.

    Word i of the notice is only compared with text words within ``band`` of
    ``shift + i``.  A match counts 1; a changed, added or missing word costs 1/2."""
    none = (0.0, 0, -1, -1)
    best, above = none, {}
    for i, word in enumerate(notice):
        row: dict[int, tuple] = {}
        for j in range(max(begin, shift + i - band), min(end, shift + i + band + 1)):
            score, matched, first, last = above.get(j - 1, none)
            if text[j] == word:
                cell = (score + 1, matched + 1, j if first < 0 else first, j)
            else:
                cell = (score - 0.5, matched, first, last)
            for score, matched, first, last in (above.get(j, none), row.get(j - 1, none)):
                if score - 0.5 > cell[0]:
                    cell = (score - 0.5, matched, first, last)
            row[j] = cell if cell[0] > 0 else none
            if row[j][0] > best[0]:
                best = row[j]
        above = row
    return Match(*best[1:])


class NoticeIndex:
    """Fingerprints of all notices, with the notices and places they come from."""

    def __init__(self, notices: list[tuple[str, str]]):
        texts = pa.array([text for _, text in notices], pa.string())
        self.names = [name for name, _ in notices]
        self.words = [next(iter(word_keys(texts.slice(i, 1), ASCII_MARKS))).key for i in range(len(texts))]
        if any(len(w) < 3 for w in self.words):
            raise ValueError("a notice needs at least 3 words")
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for n, words in enumerate(self.words):
            for at, run in enumerate(shingle_keys(words, SHORT_RUN if len(words) <= SHORT else RUN).tolist()):
                self.places[run].append((n, at))
        self.words = [w.tolist() for w in self.words]
        self.known = np.array(sorted(self.places), np.uint64)
        # What tells a license from its neighbours: the words of its name, such as MIT, 2 or v2.
        parts = [re.findall(r"\w+", name) for name in self.names]
        names = pa.array([" ".join([*p, *("v" + w for w in p)]) for p in parts], pa.string())
        self.telling = [set(next(iter(word_keys(names.slice(i, 1), ASCII_MARKS))).key.tolist()) & set(words)
                        for i, words in enumerate(self.words)]

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and key of every run in ``words`` that some notice has, in order."""
        places, found = [], []
        for size in (SHORT_RUN, RUN):
            runs = shingle_keys(words.key, size)
            known = self.known[np.minimum(np.searchsorted(self.known, runs), len(self.known) - 1)] == runs
            places.append(np.flatnonzero(known & (words.row[:len(runs)] == words.row[size - 1:])) if len(runs) else np.zeros(0, np.int64))
            found.append(runs[places[-1]])
        order = np.argsort(np.concatenate(places), kind="stable")
        return np.concatenate(places)[order], np.concatenate(found)[order]

    def _around(self, notice: int, text: list[int], shift: int, known: list[Match], coverage: float) -> list[Match]:
        """All places of a notice near ``shift`` besides the ``known`` ones: what lies
        before and after each find is searched again, as notices may follow each other closely."""
        words, telling, new = self.words[notice], self.telling[notice], []
        parts = [(max(0, shift - BAND), min(len(text), shift + len(words) + BAND))]
        while parts:
            begin, end = parts.pop()
            match = next((m for m in known + new if m.first < end and begin <= m.last), None)
            if match is None:
                around = set(text[begin:end])
                if not telling <= around or sum(w in around for w in words) < coverage * len(words):
                    continue
                match = align(words, text, shift, begin, end)
                if match.matched < coverage * len(words):
                    continue
                if telling <= set(text[match.first:match.last + 1]):
                    new.append(match)
            parts += [(begin, match.first), (match.last + 1, end)]
        return new

    def matches(self, keys: np.ndarray, hits: list[tuple[int, int]], coverage: float) -> list[tuple[int, float, Match]]:
        """Notices in one document, from its (place, run key) hits; of overlapping
        finds the one with the most matched words."""
        starts = defaultdict(set)
        for place, run in hits:
            for notice, at in self.places[run]:
                starts[notice].add(place - at)
        text = keys.tolist()
        found = []
        for notice, shifts in starts.items():
            own: list[Match] = []
            for shift in sorted(shifts):
                # Only finds that reach this place matter to it and to later ones.
                own = [m for m in own if m.last >= shift - BAND]
                if not any(m.first <= shift <= m.last for m in own):
                    new = self._around(notice, text, shift, own, coverage)
                    found += [(notice, m.matched / len(self.words[notice]), m) for m in new]
                    own += new
        kept: list[tuple[int, float, Match]] = []
        covered = bytearray(len(text))
        for notice, share, match in sorted(found, key=lambda f: (-f[2].matched, -f[1], f[2].first, f[0])):
            if covered.find(1, match.first, match.last + 1) < 0:
                covered[match.first:match.last + 1] = bytes([1]) * (match.last + 1 - match.first)
                kept.append((notice, share, match))
        return sorted(kept, key=lambda f: (f[2].first, f[0]))


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None, id_column: str = "doc_id",
                    text_column: str = "text", coverage: float = 0.8) -> DataFrame:
    """License notices in whole texts: one row per notice found.

    Returns the id, ``license``, ``coverage`` (share of the notice's words found),
    ``n_words`` matched, and the characters ``first_char`` to ``end_char`` (exclusive) of the
    text that match.  Case and punctuation do not matter.  Words of the license's name
    that a notice has, such as its version, must be there.  Null texts have no
    notices, repeated rows each report theirs, an empty table gives an empty result.
    """
    index = NoticeIndex(NOTICES if notices is None else notices)
    names = ["id", "license", "coverage", "n_words", "first_char", "end_char"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_keys(batch.column(1), ASCII_MARKS):
                hits, runs = index.hits(words)
                rows, out = words.row[hits], []
                for row in np.unique(rows).tolist():
                    begin, end = np.searchsorted(words.row, [row, row + 1]).tolist()
                    own = slice(*np.searchsorted(rows, [row, row + 1]).tolist())
                    text = None
                    for notice, share, match in index.matches(words.key[begin:end], list(zip((hits[own] - begin).tolist(), runs[own].tolist())), coverage):
                        text = text or batch.column(1)[words.first_row + row].as_py().encode()
                        first, last = words.start[begin + match.first], words.end[begin + match.last]
                        out.append((words.first_row + row, index.names[notice], share, match.matched,
                                    len(text[:first].decode()), len(text[:last].decode())))
                if out:
                    at, *rest = zip(*out)
                    kinds = [pa.string(), pa.float64(), pa.int32(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at))] + [pa.array(c, k) for c, k in zip(rest, kinds)], names=names)

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text_column)).mapInArrow(
        run, f"id {kind}, license string, coverage double, n_words int, first_char bigint, end_char bigint").withColumnRenamed("id", id_column)
