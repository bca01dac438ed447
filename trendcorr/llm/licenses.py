"""Find license notices in documents.

The words of all texts are hashed into shingles.  Overlapping windows over them
get MinHash values, and a window that shares one with a license template is a
candidate.  Windows are twice as long as the templates of their class and start
at every half, so that each notice lies wholly in one of them, and there are
enough values to find it almost surely.  An exact count of the template's shingles
in the window decides.  Where templates share most of their wording, as versions of one
license do, the one that the text matches best wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcorr.llm.common import documents

# Wording of common license notices.  Names that end in -line, -name, -short, -url or -spdx stand for short forms.
TEMPLATES = {
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0-line": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at "
                  "http://www.apache.org/licenses/LICENSE-2.0",
    "mit-line": "Released under the MIT License.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
           "the Software",
    "gpl-3.0-line": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
               "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
               "(at your option) any later version.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "gpl-2.0-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                    "General Public License version 2 as published by the Free Software Foundation.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
               "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "epl-1.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
               "License v1.0 which accompanies this distribution, and is available at",
    "epl-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
               "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES",
    "bsd-3-clause": "may be used to endorse or promote products derived from this software without specific prior written "
                    "permission",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                 "publish, use, compile, sell, or distribute this software",
    "cc0-1.0": "has waived all copyright and related or neighboring rights to this work",
    "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
            "held liable for any damages arising from the use of this software.",
    "bsl-1.0-line": "under the Boost Software License, Version 1.0",
    "mit-name": "the MIT License",
    "mit-adjective": "MIT licensed",
    "mit-short": "MIT License Copyright",
    "apache-2.0-name": "Apache License, Version 2.0",
    "apache-2.0-short": "under the Apache License 2.0",
    "bsd-line": "under the BSD License",
    "bsd-2-clause-name": "under the BSD 2-Clause License",
    "bsd-3-clause-name": "under the BSD 3-Clause License",
    "isc-name": "under the ISC License",
    "mpl-2.0-name": "Mozilla Public License 2.0",
    "mpl-2.0-line": "Mozilla Public License Version 2.0",
    "epl-1.0-name": "Eclipse Public License 1.0",
    "epl-2.0-name": "Eclipse Public License 2.0",
    "epl-2.0-line": "Eclipse Public License Version 2.0",
    "cc0-1.0-name": "CC0 1.0 Universal",
    "cc0-1.0-url": "creativecommons.org/publicdomain/zero/1.0",
    "unlicense-name": "under the Unlicense",
}
# The GNU licenses have one notice, with a name and a version to fill in.
GNU = {"gpl-2.0": ("", "2"), "lgpl-2.0": ("Library ", "2"), "lgpl-2.1": ("Lesser ", "2.1"), "lgpl-3.0": ("Lesser ", "3"),
       "agpl-3.0": ("Affero ", "3"), "gpl-3.0": ("", "3")}
for _name, (_kind, _version) in GNU.items():
    _license = f"GNU {_kind}General Public License"
    TEMPLATES.setdefault(_name, f"This program is free software: you can redistribute it and/or modify it under the terms of the "
                                f"{_license} as published by the Free Software Foundation, either version {_version} of the "
                                "License, or (at your option) any later version.")
    TEMPLATES[f"{_name}-name"] = f"{_license} version {_version}"
    TEMPLATES[f"{_name}-short"] = f"{_license} v{_version}"
    if _name != "lgpl-2.0":     # "LGPL v2" is also how "LGPL v2.1" begins
        TEMPLATES[f"{_name}-letters"] = f"GNU {_name.split('-')[0]} v{_version}"
CREATIVE_COMMONS = {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nc": "Attribution-NonCommercial",
                    "by-nd": "Attribution-NoDerivatives", "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
                    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}
for _kind, _license in CREATIVE_COMMONS.items():
    for _version in ("3.0", "4.0"):
        _wording = _license.replace("Derivatives", "Derivs") if _version == "3.0" else _license
        TEMPLATES[f"cc-{_kind}-{_version}-name"] = f"Creative Commons {_wording} {_version}"
        TEMPLATES[f"cc-{_kind}-{_version}-short"] = f"CC {_kind} {_version}"
        TEMPLATES[f"cc-{_kind}-{_version}-url"] = f"creativecommons.org/licenses/{_kind}/{_version}"
for _name in ("MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "MPL-2.0", "BSD-2-Clause",
              "BSD-3-Clause", "ISC", "EPL-2.0", "CC0-1.0", "Unlicense"):
    TEMPLATES[f"{_name.lower()}-spdx"] = f"SPDX-License-Identifier: {_name}"
SHINGLE = 5
SIMILARITY = 0.8        # share of a template's shingles that a notice must hold
ALIKE = 0.5             # share of a template's shingles in another one from which on the better match wins
MISSED = 1e-3           # highest probability that no MinHash value of a notice's window agrees
CACHED_WORDS = 300_000

# Capitals become small letters and ASCII punctuation blanks; other bytes stay.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        self[word] = value = xxh64_intdigest(word)
        return value

    def of(self, text: str | None) -> list[int]:
        if len(self) > CACHED_WORDS:
            self.clear()
        return list(map(self.__getitem__, (text or "").encode().translate(PLAIN).split()))


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Scramble 64-bit ``values``, in another way for each seed."""
    out = (values ^ np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    return (out ^ (out >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        out = mixed(out ^ words[k:k + len(out)], k + 1)
    return out


def window_values(agreement: float) -> int:
    """MinHash values needed so that windows of that Jaccard similarity share one almost surely."""
    return 1 if agreement >= 1 else ceil(log(MISSED) / log(1 - agreement))


class Scanner:
    """Templates by shingle size and window class, ready for search."""

    def __init__(self, templates: dict[str, str], shingle: int, similarity: float):
        self.similarity, self.words = similarity, WordHashes()
        self.classes = defaultdict(list)   # (shingle size, window step) -> [(name, shingles)]
        for name, text in templates.items():
            words = np.array(self.words.of(text), np.uint64)
            size = min(shingle, len(words))
            if size:
                grams = np.unique(shingles(words, size))
                self.classes[size, 1 << (len(grams) - 1).bit_length()].append((name, grams))
        known = [(size, name, grams) for (size, _), listed in self.classes.items() for name, grams in listed]
        self.rivals = {name: [other for n, other, theirs in known if n == size and other != name
                              and np.isin(grams, theirs).mean() >= ALIKE] for size, name, grams in known}

    def matches(self, texts: list[str | None]) -> list[tuple[int, str, float]]:
        """Row number, template and held share of its shingles for each notice found."""
        lists = [self.words.of(t) for t in texts]
        doc = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        words = np.fromiter((w for x in lists for w in x), np.uint64, len(doc))
        best: dict[tuple[int, str], float] = {}
        for size in {size for size, _ in self.classes}:
            grams = shingles(words, size)
            at = doc[:len(grams)]
            inside = at == doc[size - 1:]
            grams, at = grams[inside], at[inside]
            found = defaultdict(list)   # (row, name) -> [(first place, end, held share)]
            for step in sorted(step for s, step in self.classes if s == size):
                for where, name, known in self.candidates(grams, size, step):
                    part = slice(where * step, where * step + (2 * step if step > 1 else 1))
                    hit = np.isin(grams[part], known)
                    for row in np.unique(at[part][hit]):
                        held = len(np.unique(grams[part][hit & (at[part] == row)])) / len(known)
                        if held >= self.similarity:
                            found[int(row), name].append((part.start, part.stop, held))
            best |= self.winners(found)
        return [(row, name, held) for (row, name), held in sorted(best.items())]

    def winners(self, found: dict) -> dict[tuple[int, str], float]:
        """Highest share of each row and template, without places that a similar template matches better."""
        best = {}
        for (row, name), places in found.items():
            others = [place for other in self.rivals[name] for place in found.get((row, other), ())]
            if others:
                first, end, held = np.array(others).T
                places = [p for p in places if not ((first < p[1]) & (end > p[0]) & (held > p[2])).any()]
            if places:
                best[row, name] = max(p[2] for p in places)
        return best

    def candidates(self, grams: np.ndarray, size: int, step: int) -> set:
        """Windows that share a MinHash value with a template, as (window, name, shingles)."""
        templates, found = self.classes[size, step], {}
        fewest = min(len(known) for _, known in templates)
        agreement = 1.0 if step == 1 else self.similarity * fewest / (2 * step + (1 - self.similarity) * fewest)
        for seed in range(window_values(agreement)):
            values = mixed(grams, seed)
            if step > 1:
                values = np.minimum.reduceat(values, np.arange(0, len(values), step)) if len(values) else values
                values = np.minimum(values, np.append(values[1:], values[-1:]))
            for number, (_, known) in enumerate(templates):
                for where in np.flatnonzero(values == mixed(known, seed).min()):
                    found[int(where), number] = True
        return [(where, *templates[number]) for where, number in found]


def license_notices(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """License notices in each row of ``docs(doc_id, text)``.

    Returns ``doc_id, licenses, shares``: the names of the templates of which the text
    holds at least SIMILARITY of the five-word shingles close together, and the shares held.  A template
    of under five words must occur as a whole.  Case and punctuation don't matter.  NULL
    and empty texts hold no notice and get empty lists; repeated rows are all returned.
    """
    templates = TEMPLATES if templates is None else templates

    def scan(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(templates, SHINGLE, SIMILARITY)
        for texts in frames:
            names, shares = [[] for _ in texts], [[] for _ in texts]
            for first in range(0, len(texts), 1000):
                for row, name, held in scanner.matches(texts.iloc[first:first + 1000].tolist()):
                    names[first + row].append(name)
                    shares[first + row].append(held)
            yield pd.DataFrame({"licenses": names, "shares": shares})

    found = F.pandas_udf(scan, "licenses array<string>, shares array<double>")("text")
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(documents(spark, root))
