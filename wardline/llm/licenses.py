"""Find license notices in texts by conditional compression.

Around every word that hints at a license, a stretch as long as each license
template is compressed by itself and once more with the template as a raw zstandard
dictionary.  The more of it the template contains, the smaller it gets.  The
templates that save most are then compared with the text word by word, best first,
and the first whose wording stands there names the license.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# How public licenses are named in notices.  A name that ends in a version is of that version only.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD": ["the BSD License", "the BSD 2-Clause License", "the BSD 3-Clause License"],
    "GPL": ["the GNU General Public License"],
    "LGPL": ["the GNU Lesser General Public License"],
    "AGPL": ["the GNU Affero General Public License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License, v. 2.0"],
    "CC-BY": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND": ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA": ["CC BY-NC-SA 4.0", "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND": ["CC BY-NC-ND 4.0", "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
}
PHRASES = ["licensed under {}", "released under {}", "distributed under {}", "under the terms of {}"]
# Identifiers in source files, where they differ from the keys above.
IDENTIFIERS = {"BSD": ["BSD-2-Clause", "BSD-3-Clause"], "GPL": ["GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"],
               "LGPL": ["LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"],
               "AGPL": ["AGPL-3.0-only", "AGPL-3.0-or-later"], "CC-BY": ["CC-BY-4.0"], "CC-BY-SA": ["CC-BY-SA-4.0"]}
# Passages of the licenses themselves.
PASSAGES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version."],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
TEMPLATES = {name: [*[phrase.format(n) for n in names for phrase in PHRASES],
                    *[f"SPDX-License-Identifier: {i}" for i in IDENTIFIERS.get(name, [name])], *PASSAGES.get(name, [])]
             for name, names in NAMES.items()}

CUE = re.compile(r"licen[sc]e|permission (?:is|to)|redistribution|free software|creative commons|\bcc by\b", re.IGNORECASE)
_WORD = re.compile(r"[A-Za-z0-9]+(?:[.\-+][A-Za-z0-9]+)*")
LEVEL = 3
LARGEST_DIFFERENCE = 0.1  # words added or missing, as a share of the template's
CONFIRMED = 4  # templates that are compared word by word: those that save most
# Words that make another license of it, or none.
TELLING = frozenset("gnu lesser library affero apache mozilla mit bsd isc eclipse attribution noncommercial sharealike noderivatives "
                    "attribution-sharealike attribution-noncommercial attribution-noderivatives not never".split())
DENIALS = frozenset("not never isn aren nor".split())

FOUND = "array<struct<license: string, block: string, gain: double, missing: array<string>, added: array<string>>>"


@dataclass(frozen=True)
class Notice:
    license: str
    block: str
    gain: float
    missing: list[str]
    added: list[str]


@dataclass(frozen=True)
class _Template:
    license: str
    words: list[str]
    counts: Counter
    cues: list[int]  # the words in which its cues begin
    slack: int  # words that may differ
    versioned: bool
    compressor: zstandard.ZstdCompressor


def _plain(word: str, versioned: bool) -> str:
    """In lower case; unless the license is of one version, all version numbers are one word."""
    word = word.lower()
    number = word.removeprefix("v").removesuffix(".0")
    return word if not number.replace(".", "").isdigit() else number if versioned else "#"


@lru_cache(maxsize=1)
def _templates() -> list[_Template]:
    found = []
    for name, texts in TEMPLATES.items():
        versioned = name[-1].isdigit()
        for text in texts:
            raw = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            spans = list(_WORD.finditer(text))
            words = [_plain(w[0], versioned) for w in spans]
            cues = sorted({next(i for i, w in enumerate(spans) if w.end() > cue.start()) for cue in CUE.finditer(text)})
            found.append(_Template(name, words, Counter(words), cues, int(LARGEST_DIFFERENCE * len(words)), versioned,
                                   zstandard.ZstdCompressor(level=LEVEL, dict_data=raw)))
    return found


@lru_cache(maxsize=1)
def _reach() -> tuple[int, int]:
    """Most words that a template has before a cue and from it on, with those that may be added."""
    return (max(t.cues[-1] + t.slack for t in _templates()),
            max(len(t.words) - t.cues[0] + t.slack for t in _templates()))


def _words_around(text: str, at: int) -> tuple[list[tuple[int, int]], int]:
    """Bounds of the words around a place, as many as a template can need, and which of them is there."""
    before, after = _reach()
    size = 16 * (before + 2)
    while True:
        first = max(0, at - size)
        earlier = [m.span() for m in _WORD.finditer(text, first, at)]
        if not first or len(earlier) > before + 1:  # the first one may be cut
            break
        size *= 2
    if earlier and _WORD.match(text, earlier[-1][0]).end() > at:
        at = earlier.pop()[0]  # the cue stands inside a word
    earlier = earlier[-before:]
    return earlier + [m.span() for m in islice(_WORD.finditer(text, at), after)], len(earlier)


def _differences(template: _Template, words: list[str]) -> tuple[int, int, list[str], list[str]] | None:
    """Where the template stands among the words, and what is missing and added there; None if too much is.

    Words before its first and after its last word found are no difference.
    """
    if not template.slack:
        return (0, len(words), [], []) if words == template.words else None
    if (template.counts - Counter(words)).total() > template.slack:
        return None
    missing, added, wanted = [], [], template.words
    same = [m for m in SequenceMatcher(None, wanted, words, autojunk=False).get_matching_blocks() if m.size]
    in_template, in_words = 0, same[0].b
    for match in same:
        missing += wanted[in_template:match.a]
        added += words[in_words:match.b]
        in_template, in_words = match.a + match.size, match.b + match.size
    missing += wanted[in_template:]
    other = TELLING.intersection(missing + added) or template.versioned and any(w[0].isdigit() for w in missing + added)
    return (same[0].b, in_words, missing, added) if len(missing) + len(added) <= template.slack and not other else None


@lru_cache(maxsize=1)
def _alone() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL)


@lru_cache(maxsize=1 << 16)
def _gain(placed: int, stretch: str) -> float:
    """How much smaller a template makes a stretch, as a share."""
    data = stretch.encode("utf-8", "replace")
    return 1 - len(_placed()[placed].compressor.compress(data)) / len(_alone().compress(data))


@lru_cache(maxsize=1)
def _placed() -> list[_Template]:
    """Every template once for each of its cues."""
    return [t for t in _templates() for _ in t.cues]


def notice_at(text: str, cue: int) -> Notice | None:
    """The notice around a license cue: of the templates that compress their stretch best, the first whose wording stands there."""
    spans, at = _words_around(text, cue)
    starts = [at - place for t in _templates() for place in t.cues]
    stretches = []
    for template, start in zip(_placed(), starts, strict=True):
        some = spans[max(0, start):start + len(template.words)]
        stretches.append(" ".join(text[some[0][0]:some[-1][1]].lower().split()))
    gains = [_gain(i, stretch) for i, stretch in enumerate(stretches)]
    words = {versioned: [_plain(text[a:b], versioned) for a, b in spans] for versioned in (True, False)}
    for i in sorted(range(len(gains)), key=lambda i: -gains[i])[:CONFIRMED]:
        template, first = _placed()[i], max(0, starts[i] - _placed()[i].slack)
        found = _differences(template, words[template.versioned][first:max(0, starts[i] + len(template.words) + template.slack)])
        if found:
            begin, end, missing, added = found
            if DENIALS.intersection(words[False][max(0, first + begin - 2):first + begin]):
                return None
            block = " ".join(text[spans[first + begin][0]:spans[first + end - 1][1]].split())
            return Notice(template.license, block, gains[i], missing, added)
    return None


def notices(text: str | None) -> list[Notice]:
    """Every notice of a text in order, each license once; none for a null text."""
    found: dict[str, Notice] = {}
    for cue in CUE.finditer(text or ""):
        notice = notice_at(text, cue.start())
        if notice:
            found.setdefault(notice.license, notice)
    return list(found.values())


def _notices(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("license", pa.string()), ("block", pa.string()), ("gain", pa.float64()),
                               ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))]))
    return pa.array([[vars(n) for n in notices(t.as_py())] for t in texts], kind)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and license found in it.

    Columns: ``doc_id, license, block`` (the notice), ``gain`` (how much smaller
    the template makes it, as a share), and the template's words that are
    ``missing`` and those ``added``.  Documents without a notice, null and empty
    texts give no row; a repeated row gives its notices again.  Of templates that
    save equally much the first in ``TEMPLATES`` is tried first.
    """
    return (docs.select(F.col(id_col).alias("doc_id"), F.explode(arrow_udf(_notices, FOUND)(F.col(text_col))).alias("notice"))
            .select("doc_id", "notice.*"))
