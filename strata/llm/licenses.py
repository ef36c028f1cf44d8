"""License notices in documents, found by winnowed fingerprints and aligned."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from strata.llm.decontamination import words_of
from strata.llm.tables import map_text

GRAM = 3
WINNOW = 4
BAND = 8
COVERAGE = 0.8

# Names of licenses by SPDX identifier, as notices spell them.
NAMES = {
    "AFL-3.0": ["Academic Free License version 3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL version 3", "AGPLv3"],
    "Apache-1.1": ["Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache Software License 2.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC-BY-3.0": ["CC BY 3.0", "Creative Commons Attribution 3.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-SA-3.0": ["CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 3.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CDDL-1.0": ["Common Development and Distribution License 1.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "EUPL-1.2": ["European Union Public Licence 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL version 3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL version 3", "LGPLv3"],
    "MIT": ["MIT License", "Expat License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL"],
    "Zlib": ["zlib License"],
}

# Passages that stand for a license. What is in square brackets must be in the
# text word for word, as it tells the license from its relatives.
_GNU_HEADER = (
    "you can redistribute it and/or modify it under the terms of the [GNU {}General Public License] as published by "
    "the Free Software Foundation; either [version {}] of the License, or (at your option) any later version"
)
PASSAGES = {
    "AGPL-3.0": [_GNU_HEADER.format("Affero ", "3")],
    "Apache-2.0": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at [apache.org/licenses/LICENSE-2.0]"],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    ],
    "BSD-3-Clause": ["[Neither the name of] the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"],
    "GPL-2.0": [_GNU_HEADER.format("", "2")],
    "GPL-3.0": [_GNU_HEADER.format("", "3")],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL-2.1": [_GNU_HEADER.format("Lesser ", "2.1")],
    "LGPL-3.0": [_GNU_HEADER.format("Lesser ", "3")],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction'
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"],
}


def notices() -> dict[str, list[str]]:
    """The notices of each license: its passages, its tag and its names after
    the words that put a work under it."""
    found = {}
    for license, names in NAMES.items():
        found[license] = [*PASSAGES.get(license, []), f"SPDX-License-Identifier: [{license}]"]
        for name in names:
            own = name.removesuffix(" License")
            name = f"[{own}]{name.removeprefix(own)}"
            found[license] += [f"licensed under the {name}", f"licensed under {name}", f"released under the {name}"]
    return found


def gram_hashes(ids: np.ndarray, gram: int) -> np.ndarray:
    """A hash for each run of ``gram`` word numbers; 0 if one of them is 0."""
    if len(ids) < gram:
        return np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(ids, gram)
    mixed = np.zeros(len(runs), np.int64)
    for column in range(gram):
        mixed = mixed * 1_000_003 + runs[:, column]
    return np.where((runs > 0).all(axis=1), mixed, 0)


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash in every window. Word runs that hold no
    notice word hash to 0 and count as the largest."""
    order = np.where(hashes > 0, hashes * 0x5851F42D4C957F2D & 0x7FFFFFFFFFFFFFFF, 0x7FFFFFFFFFFFFFFF)
    if len(order) <= window:
        return np.arange(len(order))
    least = np.lib.stride_tricks.sliding_window_view(order, window).argmin(axis=1)
    return np.unique(least + np.arange(len(least)))


def align(notice: np.ndarray, words: np.ndarray, shift: int, band: int, low: int, high: int) -> tuple[int, int, int]:
    """(matched words, first, end) of the best alignment near ``shift``.

    Word ``i`` of the notice may match words ``i + shift - band`` to
    ``i + shift + band`` of the text, in order, with gaps on either side. Only
    words from ``low`` to before ``high`` count. Of equally good alignments the
    one that ends first is taken, and of those the shortest.
    """
    nothing = (0, 0, 0)
    last = {}
    for i, word in enumerate(notice):
        row, left = {}, nothing
        for j in range(max(low, i + shift - band), min(high, i + shift + band + 1)):
            best = max(left, last.get(j, nothing), key=lambda m: m[:2])
            if words[j] == word:
                matched, first, _ = last.get(j - 1, nothing)
                best = max(best, (matched + 1, first if matched else j, j + 1), key=lambda m: m[:2])
            row[j] = left = best
        last = row
    return max(last.values(), default=nothing, key=lambda m: (m[0], -m[2]))


def holds(words: np.ndarray, part: np.ndarray) -> bool:
    """Whether ``part`` stands in ``words`` without gaps."""
    if len(part) > len(words):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(words, len(part)) == part).all(axis=1).any())


def find_notices(
    docs: DataFrame, known: dict[str, list[str]] | None = None, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``notices``: what license notices each text holds, and where.

    ``known`` has the notices of each license, by default those of
    :func:`notices`. Their word runs are winnowed into an index. Wherever a run
    of the text is in it, the text is aligned with the notice around that
    place, so notices with changed, missing or added words are found too, and
    repeated ones each time. Words in square brackets must be there unchanged,
    so that a license isn't taken for a relative of its. Each find has the
    license, its first and end word in the text, the matched words, at least
    half of those in between, and their share of the notice, at least 0.8. Longer finds come first, and one that
    overlaps a longer one is left out.

    Null and empty texts hold none. ``keep`` names the columns to carry
    through, all by default; one named ``notices`` is replaced.
    """
    listed = [(name, text) for name, texts in sorted((known or notices()).items()) for text in texts]
    texts = [(name, words_of(text.encode()), [words_of(p.encode()) for p in re.findall(r"\[(.*?)\]", text)]) for name, text in listed]

    def make():
        numbers = {w: n for n, w in enumerate(sorted({w for _, words, _ in texts for w in words}), 1)}

        def numbered(words: list[bytes]) -> np.ndarray:
            return np.fromiter((numbers.get(w, 0) for w in words), np.int64, len(words))

        entries_of = [(name, numbered(words), [numbered(p) for p in parts]) for name, words, parts in texts]
        index = defaultdict(list)
        for number, (_, ids, _) in enumerate(entries_of):
            hashes = gram_hashes(ids, GRAM)
            for at in winnow(hashes, WINNOW).tolist():
                index[int(hashes[at])].append((number, at))
        entries = np.array(sorted(index), np.int64)

        def search(text: bytes) -> list[dict]:
            ids = numbered(words_of(text))
            hashes = gram_hashes(ids, GRAM)
            hits = np.flatnonzero(np.isin(hashes, entries)).tolist()
            found, tried, places = set(), set(), defaultdict(list)
            for at in hits:
                for number, own in index[int(hashes[at])]:
                    name, notice, parts = entries_of[number]
                    while not any(first <= at < end for first, end in places[number]):
                        low = max((end for _, end in places[number] if end <= at), default=0)
                        high = min((first for first, _ in places[number] if first > at), default=len(ids))
                        if (number, at - own, low, high) in tried:
                            break
                        tried.add((number, at - own, low, high))
                        band = BAND + len(notice) // 4
                        near = ids[max(low, at - own - band) : min(high, at - own + len(notice) + band)]
                        if not all(holds(near, p) for p in parts):
                            break
                        matched, first, end = align(notice, ids, at - own, band, low, high)
                        whole = matched >= COVERAGE * len(notice) and 2 * matched >= end - first
                        if not whole or not all(holds(ids[first:end], p) for p in parts):
                            break
                        places[number].append((first, end))
                        found.add((matched, first, end, name, len(notice)))
            chosen: list[tuple] = []
            for find in sorted(found, key=lambda f: (-f[0], f[1:])):
                if not any(find[1] < c[2] and c[1] < find[2] for c in chosen):
                    chosen.append(find)
            return [
                {"license": n, "first_word": a, "end_word": b, "matched": m, "coverage": m / length}
                for m, a, b, n, length in chosen
            ]

        return lambda batch: [[search(t) for t in batch]]

    schema = "notices array<struct<license:string,first_word:int,end_word:int,matched:int,coverage:double>>"
    return map_text(docs, text_col, make, schema, keep)
