"""License notices in texts, found by patience alignment with known wordings.

An alignment is anchored on the words that occur once in the wording and once in the
text.  The longest run of anchors in rising order is kept, and the gaps between
them are aligned the same way.  The share of the wording's words that find a
place is its coverage, so small changes to a notice don't hide it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.sources.tables import read_table

WORD = re.compile(r"[0-9a-z]+(?:[.-][0-9a-z]+)*")
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
# Words too common to point at a notice when two of them stand together.
COMMON = set("a an and any are as at be by for from in is it not of on or that the this to with you".split())
# Words that tell licenses apart, besides version numbers.  They must all match, with no other such word among them.
NAMES = set("affero apache bsd by by-nc by-nc-nd by-nc-sa by-nd by-sa cc cc0 eclipse general gnu isc lesser library mit mozilla".split())
# A short notice that names some license.  Where no known wording fits, the license is ``UNKNOWN``.
NAMED = re.compile(r"\b(?:distributed|licensed|released) under (?:the )?(?:[\w.+-]+,? ){1,8}?(?:public )?licen[cs]e\b", re.IGNORECASE)
UNKNOWN = "unknown"

# Opening or characteristic sentences of widely used licenses and of short notices that name them.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at",
    "Apache-2.0 (named)": "Licensed under the Apache License, Version 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "BSL-1.0": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
               "software and accompanying documentation covered by this license (the Software) to use, reproduce, "
               "display, distribute, execute, and transmit the Software",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
               "to this work.",
    "CC0-1.0 (named)": "Licensed under CC0 1.0.",
    "EPL-1.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
               "License v1.0 which accompanies this distribution, and is available at",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
               "License 2.0 which is available at",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the Software), to deal in the Software without restriction, including "
           "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
           "copies of the Software",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may "
               "not use this file except in compliance with the License. You may obtain a copy of the License at",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
               "was not distributed with this file, You can obtain one at",
    "MPL-2.0 (named)": "Licensed under the Mozilla Public License, version 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
                 "modify, publish, use, compile, sell, or distribute this software",
    "Zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
            "and to alter it and redistribute it freely, subject to the following restrictions",
    "all rights reserved": "All rights reserved.",
}
NOTICES |= {f"{name} (named)": f"Released under the {name} License." for name in ("BSD", "ISC", "MIT")}
NOTICES |= {f"CC-{kind}-{version} (named)": f"Licensed under CC {kind} {version}."
            for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
            for version in ("1.0", "2.0", "2.5", "3.0", "4.0")}
# These differ in a word or two, so all versions are needed to name the right one.  What the notice calls the
# work (program, library, file) is left out, as it doesn't tell the licenses apart.
for name, title, version in (("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
                             ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
                             ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")):
    NOTICES[name] = (f"This is free software: you can redistribute it and/or modify it under the terms of the GNU {title} "
                     f"Public License as published by the Free Software Foundation, either version {version} of the "
                     "License, or (at your option) any later version.")
    NOTICES[f"{name} (named)"] = f"This work is licensed under the GNU {title} Public License, version {version}."


def _names(word: str) -> bool:
    return word in NAMES or any(c.isdigit() for c in word)


def patience(left: Sequence[str], right: Sequence[str]) -> list[tuple[int, int]]:
    """Positions of words aligned between two sequences, rising on both sides."""
    found, todo = [], [(0, len(left), 0, len(right))]
    while todo:
        a, b, c, d = todo.pop()
        ours, theirs = Counter(left[a:b]), Counter(right[c:d])
        place = {w: j for j, w in enumerate(right[c:d], c) if theirs[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(left[a:b], a) if ours[w] == 1 and w in place]
        # Longest rising run: each anchor goes on the leftmost pile whose top isn't smaller.
        tops: list[int] = []
        piles: list[int] = []
        back: list[int] = []
        for k, (_, j) in enumerate(anchors):
            at = bisect_left(tops, j)
            back.append(piles[at - 1] if at else -1)
            tops[at:at + 1], piles[at:at + 1] = [j], [k]
        run, k = [], piles[-1] if piles else -1
        while k >= 0:
            run.append(anchors[k])
            k = back[k]
        if run:
            found += run
            edges = [(a - 1, c - 1), *reversed(run), (b, d)]
            todo += [(i + 1, m, j + 1, n) for (i, j), (m, n) in zip(edges, edges[1:], strict=False)
                     if m - i > 1 and n - j > 1]
    return sorted(found)


class Wordings:
    """Known wordings, with the neighbouring words that point at a place in one of them."""

    def __init__(self, notices: Mapping[str, str], coverage: float):
        self.words = {name: WORD.findall(text.lower()) for name, text in notices.items()}
        self.coverage, self.pairs = coverage, defaultdict(list)
        for name, words in self.words.items():
            for k, pair in enumerate(zip(words, words[1:], strict=False)):
                if not COMMON.issuperset(pair):
                    self.pairs[pair].append((name, k))

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """Notices in a text as (name, coverage, start, end), in characters.  Of overlapping ones the fullest stays."""
        # Only A-Z are lower-cased, which keeps all positions.
        found = list(WORD.finditer(text.translate(LOWER)))
        words = [m[0] for m in found]
        begins = defaultdict(set)
        for at, pair in enumerate(zip(words, words[1:], strict=False)):
            if pair in self.pairs:
                for name, k in self.pairs[pair]:
                    begins[name].add(at - k)
        hits = []
        for name, starts in begins.items():
            known = self.words[name]
            slack = max(1, len(known) // 4)
            last = None
            for start in sorted(starts):
                if last is not None and start - last <= slack:
                    continue
                last = start
                first = max(0, start - slack)
                pairs = patience(known, words[first:start + len(known) + 2 * slack])
                if len(pairs) >= self.coverage * len(known) and self._same_name(known, words, first, pairs):
                    hits.append((len(pairs), len(pairs) / len(known), name, first + pairs[0][1], first + pairs[-1][1]))
        kept: list[tuple] = []
        for hit in sorted(hits, key=lambda h: (-h[0], -h[1], h[2], h[3])):
            if all(hit[4] < other[3] or hit[3] > other[4] for other in kept):
                kept.append(hit)
        named = [(name, share, found[a].start(), found[b].end()) for _, share, name, a, b in kept]
        other = [(UNKNOWN, 0.0, *m.span()) for m in NAMED.finditer(text)]
        named += [u for u in other if all(u[3] <= start or u[2] >= end for _, _, start, end in named)]
        return sorted(named, key=lambda n: n[2:])

    @staticmethod
    def _same_name(known: list[str], words: list[str], first: int, pairs: list[tuple[int, int]]) -> bool:
        """Whether the words that name the license stand in the text too, and no others between them."""
        wanted = [k for k, word in enumerate(known) if _names(word)]
        at = dict(pairs)
        if not wanted:
            return True
        if not all(k in at for k in wanted):
            return False
        between = words[first + at[wanted[0]]:first + at[wanted[-1]] + 1]
        return sum(map(_names, between)) == len(wanted)


def find_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES, coverage: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice found: id, ``license``, ``coverage``, ``start`` and ``end``.

    A notice needs ``coverage`` of its wording's words in order, two of them side by side, and exactly the
    words that name the license and its version.  A short notice that names any other license
    is ``unknown``, with coverage 0.
    Null and empty texts have none; a text with several notices has several rows.
    Positions count characters of the text.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    wordings = Wordings(notices, coverage)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, *hit) for key, text in zip(batch["id"], batch["text"], strict=True) if text
                    for hit in wordings.find(text)]
            yield pd.DataFrame(rows, columns=["id", "license", "coverage", "start", "end"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(scan, f"id {id_type}, license string, coverage double, start long, end long")
            .withColumnRenamed("id", id_col))


def licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the stored documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
