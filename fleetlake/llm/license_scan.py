"""Licence notices in documents, by winnowed fingerprints and banded alignment.

Each template is cut into runs of ``GRAM`` words, of which the smallest hash in
every ``WINDOW`` neighbours is a fingerprint. A run of ``GRAM + WINDOW - 1``
words that a document shares with a template has a fingerprint in common, which
an inverted index leads back to its place in the template. Document and
template are then aligned word by word in a band around that place; the
alignment tells how much of the template is there and where.

Templates are notices and full texts. Words in braces tell licences and
versions apart: a notice counts only if they stand in it as they are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

GRAM, WINDOW = 3, 3
BAND = 6
MIN_COVERAGE = 0.8

_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:")

# Notices by SPDX identifier, in the words that their licences recommend or that authors commonly use.
TEMPLATES = {
    "MIT": ["Released under the {MIT} License.", "Licensed under the {MIT} License.", _MIT,
            f"{_MIT} The above copyright notice and this permission notice shall be included in all copies or substantial "
            f"portions of the Software. {_WARRANTY}"],
    "Apache-2.0": ["Licensed under the {Apache} License, Version {2.0}."],
    "BSD": [_BSD],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}."],
    "MPL-1.1": ["The contents of this file are subject to the {Mozilla} Public License Version {1.1}"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the {Eclipse} Public "
                "License {2.0}", "made available under the terms of the {Eclipse} Public License v. {2.0}"],
    "Unlicense": ["This is free and unencumbered software released into the public domain.",
                  "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in "
                  "source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software."],
    "BSL-1.0": ["Distributed under the {Boost} Software License, Version {1.0}."],
    "CC0-1.0": ["Licensed under {CC0} {1.0}.", "This work is licensed under {CC0} {1.0} Universal.",
                "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work."],
}
for _id, _name, _versions in (("GPL", "GNU General", "1 2 3"), ("LGPL", "GNU Lesser General", "2.1 3"),
                              ("LGPL", "GNU Library General", "2"), ("AGPL", "GNU Affero General", "3")):
    for _version in _versions.split():
        TEMPLATES[f"{_id}-{_version}" if "." in _version else f"{_id}-{_version}.0"] = [
            f"This work is licensed under the {{{_name}}} Public License, {{version {_version}}}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {{{_name}}} "
            f"Public License as published by the Free Software Foundation, either {{version {_version} of}} the License, or "
            "(at your option) any later version."]
for _id, _name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                   ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                   ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version, _scope in (("4.0", "International"), ("3.0", "Unported")):
        TEMPLATES[f"CC-{_id}-{_version}"] = [
            f"This work is licensed under a Creative Commons {{{_name} {_version}}} {_scope} License.",
            f"Licensed under {{CC {_id} {_version}}}."]

_WORD = re.compile(r"[^\W_]+")


def all_templates() -> dict[str, list[str]]:
    """``TEMPLATES`` and the full licence texts that come with this package."""
    full = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (files(__package__) / "licenses").iterdir()}
    names = [*TEMPLATES, *sorted(full.keys() - TEMPLATES)]
    return {name: [*TEMPLATES.get(name, []), *([full[name]] if name in full else [])] for name in names}


def winnow(words: np.ndarray) -> np.ndarray:
    """Places of the fingerprints of a text given as word numbers; -1 stands for words of no template."""
    n = len(words) - GRAM + 1
    if n < 1:
        return np.zeros(0, int)
    hashes = gram_hashes(words)
    if n < WINDOW:
        return np.flatnonzero(hashes == hashes.min())
    smallest = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW).min(1)
    chosen = np.zeros(n, bool)
    for i in range(WINDOW):
        chosen[i:i + len(smallest)] |= hashes[i:i + len(smallest)] == smallest
    return np.flatnonzero(chosen)


def gram_hashes(words: np.ndarray) -> np.ndarray:
    n = len(words) - GRAM + 1
    value = np.zeros(n, np.uint64)
    for i in range(GRAM):
        value = (value ^ words[i:i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value


def align(template: list[int], text: list[int], shift: int) -> tuple[int, int, int]:
    """Best local alignment within ``BAND`` words of ``text[i + shift]`` for ``template[i]``.

    Returns the number of equal words and the first and last aligned word of
    the text. A match scores 2, a changed, missing or added word -1.
    """
    best = (0, 0, 0, -1)  # score, matches, first, last
    above: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(i + shift - BAND, 0), min(i + shift + BAND + 1, len(text))):
            score, matches, first = above.get(j - 1, (0, 0, j))
            cell = (score + 2, matches + 1, first) if text[j] == word else (score - 1, matches, first)
            for near in (above.get(j), row.get(j - 1)):
                if near and near[0] - 1 > cell[0]:
                    cell = (near[0] - 1, near[1], near[2])
            if cell[0] > 0:
                row[j] = cell
                if cell[0] > best[0]:
                    best = (*cell, j)
        above = row
    return best[1:]


class LicenseIndex:
    """Inverted index from fingerprints to places in the templates."""

    def __init__(self, templates: dict[str, list[str]] | None = None):
        texts = [(name, [w.lower() for w in _WORD.findall(t)], [_WORD.findall(p.lower()) for p in re.findall(r"\{(.*?)\}", t)])
                 for name, ts in (templates or all_templates()).items() for t in ts]
        self.numbers: dict[str, int] = {}
        self.templates = [(name, [self.numbers.setdefault(w, len(self.numbers)) for w in words]) for name, words, _ in texts]
        self.required = [[self._joined([self.numbers[w] for w in phrase]) for phrase in phrases] for _, _, phrases in texts]
        self.counts = [np.bincount(words, minlength=len(self.numbers)) for _, words in self.templates]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for t, (_, words) in enumerate(self.templates):
            hashes = gram_hashes(np.array(words))
            for at in winnow(np.array(words)).tolist():
                self.places.setdefault(int(hashes[at]), []).append((t, at))
        self.hashes = np.array(sorted(self.places), np.uint64)

    @staticmethod
    def _joined(words: list[int]) -> str:
        return f" {' '.join(map(str, words))} "

    def notices(self, text: str, min_coverage: float = MIN_COVERAGE) -> list[tuple[str, float, int, int]]:
        """``(licence, coverage, start, end)`` of the notices in ``text``; of overlapping ones the one with most words."""
        spans = [m.span() for m in _WORD.finditer(text)]
        get = self.numbers.get
        words = np.fromiter((get(text[a:b].lower(), -1) for a, b in spans), np.int64, len(spans))
        places = winnow(words)
        if not len(places):
            return []
        hashes = gram_hashes(words)[places]
        shared = self.hashes[np.searchsorted(self.hashes[:-1], hashes)] == hashes
        shifts = defaultdict(list)
        for at, h in zip(places[shared].tolist(), hashes[shared].tolist()):
            for t, place in self.places[h]:
                shifts[t].append(at - place)
        starts = []
        for t, found_at in shifts.items():  # long templates need more than a stray fingerprint in the band
            at = np.sort(found_at)
            near = np.searchsorted(at, at + BAND, "right") - np.searchsorted(at, at - BAND)
            starts += [(t, shift) for shift in np.unique(at[near >= len(self.templates[t][1]) // 40]).tolist()]
        found, done = [], {}
        for t, shift in sorted(starts):
            if t in done and shift - done[t] <= BAND // 2:
                continue  # the same notice, already aligned in this band
            done[t] = shift
            name, template = self.templates[t]
            low = max(shift - BAND, 0)
            part = words[low:max(shift + len(template) + BAND + 1, 0)]
            there = np.bincount(part[part >= 0], minlength=len(self.numbers))
            if np.minimum(there, self.counts[t]).sum() < min_coverage * len(template):
                continue  # too few of its words, in whatever order
            part = part.tolist()
            matches, first, last = align(template, part, shift - low)
            aligned = self._joined(part[first:last + 1])
            if matches >= min_coverage * len(template) and all(phrase in aligned for phrase in self.required[t]):
                found.append((-matches, spans[low + first][0], spans[low + last][1], name, matches / len(template)))
        kept: list[tuple[str, float, int, int]] = []
        for _, start, end, name, coverage in sorted(found):
            if all(end <= s or start >= e for _, _, s, e in kept):
                kept.append((name, coverage, start, end))
        return sorted(kept, key=lambda k: k[2])


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """``doc_id, license, coverage, start, end`` of each licence notice in ``docs`` (``doc_id, text``).

    ``coverage`` is the share of the template's words that are there; ``start``
    and ``end`` count code points. Null texts and texts without words have no
    notices; repeated rows are reported each.
    """
    templates = templates or all_templates()  # travel with the tasks: executors need no files

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = LicenseIndex(templates)
        for batch in batches:
            rows = [(doc_id, *notice) for doc_id, text in zip(batch["doc_id"], batch["text"]) if text
                    for notice in index.notices(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "start", "end"])

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id bigint, license string, coverage double, start bigint, end bigint")
