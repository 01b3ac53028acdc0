"""License notices in texts: fingerprints pick candidates, alignment confirms them.

Templates are cut into word k-grams, of which winnowing keeps some for an
inverted index from hash to template and position.  A text's k-grams are looked
up there.  Hits of one template on nearly the same diagonal (place in the text
less place in the template) are a candidate, which is aligned with the template
word by word within a band around that diagonal.  The alignment gives the share
of the template's words that the text has, in order, and where they are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerscore.llm.common import small_batches, text_bytes
from ledgerscore.llm.rolling import SpanHashes, least_in_windows

def _full_texts() -> dict[str, str]:
    """Whole license texts by SPDX identifier."""
    folder = resources.files(__package__) / "license_texts"
    found = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    # The Affero license is the GPL under another name with a section 13 of its own.
    gpl = found["GPL-3.0"]
    before, after = gpl[: gpl.index("  13. Use with")], gpl[gpl.index("  14. Revised") :]
    affero = lambda text: re.sub(r"GNU\s+General", "GNU Affero General", text, flags=re.IGNORECASE)
    found["AGPL-3.0"] = affero(before) + _AFFERO_SECTION + affero(after)
    return found


_AFFERO_SECTION = """
13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently
offer all users interacting with it remotely through a computer network (if your version supports such interaction) an
opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a
network server at no charge, through some standard or customary means of facilitating copying of software.  This
Corresponding Source shall include the Corresponding Source for any work covered by version 3 of the GNU General Public
License that is incorporated pursuant to the following paragraph.
Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a work
licensed under version 3 of the GNU General Public License into a single combined work, and to convey the resulting work.
The terms of this License will continue to apply to the part which is the covered work, but the work with which it is
combined will remain governed by version 3 of the GNU General Public License.
"""


def _gnu(name: str, version: str) -> list[str]:
    """Notices of a license of the GNU family."""
    return [
        f"This work is licensed under the *GNU {name}*, version *{version}*",
        f"you can redistribute it and/or modify it under the terms of the *GNU {name}* as published by the Free Software Foundation, either version *{version}* of the License",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the *GNU {name}* as published by the Free Software Foundation, either version *{version}* of the License",
    ]


def _creative_commons() -> dict[str, list[str]]:
    """Notices of the six Creative Commons licenses in their versions."""
    names = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial"}
    names |= {"BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    return {
        f"CC-{short}-{version}": [f"Licensed under *CC {short} {version}*", f"This work is licensed under a *Creative Commons {name} {version}* {area} License"]
        for short, name in names.items()
        for version, area in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
    }


#: Usual notices by SPDX identifier.  Words between asterisks tell a license from its neighbours: a text must have them all.
NOTICES: dict[str, Sequence[str]] = {
    "Apache-2.0": ["Licensed under the *Apache* License, Version *2.0*"],
    "MIT": [
        "Released under the *MIT* License",
        "Licensed under the *MIT* License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "BSD": [
        "Released under the *BSD* License",
        "Licensed under the *BSD* License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "BSD-2-Clause": ["Licensed under the *BSD 2-Clause* License"],
    "BSD-3-Clause": ["Licensed under the *BSD 3-Clause* License"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the *Mozilla* Public License, v. *2.0*"],
    "CC0-1.0": ["Licensed under *CC0 1.0*", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "LicenseRef-Proprietary": ["*All rights reserved*"],
} | _creative_commons()
for _name, _text in _full_texts().items():
    # Other Creative Commons licenses share most of the text, but not this license element.
    _marked = re.sub(r"(Attribution\s+and\s+)ShareAlike", r"\1*ShareAlike*", _text.replace("*", " "))
    NOTICES[_name] = [*NOTICES.get(_name, ()), _marked]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Letters, digits and all bytes of characters beyond ASCII.
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def word_codes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every word, lower-cased in A-Z, and where the words begin and end."""
    codes = _LOWER[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], _IN_WORD[codes], [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    return SpanHashes(codes).at(starts, ends - starts), starts, ends


#: An alignment in one number, so that the greatest is the best: score, matched words, matched telling words, first word.
_SCORE, _MATCHED, _TELLING = 1 << 44, 1 << 27, 1 << 19


def align(text: np.ndarray, template: np.ndarray, telling: np.ndarray, diagonal: int, band: int) -> tuple[int, int, int, int, int]:
    """Best local alignment near a diagonal: score, matched words, matched telling words, first and last word in the text.

    A match scores 2; a word of either side that has no partner costs 1.
    """
    width, low = 2 * band + 1, diagonal - band
    # Words before the text's begin and after its end match nothing.
    at = np.arange(low, low + len(template) + width)
    inside = (at >= 0) & (at < len(text))
    words, places = text[np.clip(at, 0, len(text) - 1)], np.arange(width)
    costs = places * _SCORE
    before, best = places.copy(), (-1, 0)
    for i, word in enumerate(template):
        row = places + (i + 1)
        same = (words[i : i + width] == word) & inside[i : i + width]
        row = np.where(same, before + (2 * _SCORE + _MATCHED + _TELLING * int(telling[i])), row)
        row[:-1] = np.maximum(row[:-1], before[1:] - _SCORE)
        before = np.maximum.accumulate(row + costs) - costs
        top = int(before.argmax())
        if before[top] // _SCORE > best[0] // _SCORE:
            best = (int(before[top]), i + top)
    value, end = best
    return value // _SCORE, value % _SCORE // _MATCHED, value % _MATCHED // _TELLING, value % _TELLING + low, end + low


def parse_template(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Word codes of a template, and which of them stood between asterisks."""
    words, starts, _ = word_codes(text.encode())
    stars = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == ord("*"))
    return words, np.searchsorted(stars, starts) % 2 == 1


class NoticeIndex:
    """Inverted index over the k-grams of templates; its size is that of the templates."""

    def __init__(self, notices: Mapping[str, Sequence[str]], gram: int = 3, window: int = 3, band: int = 4) -> None:
        self.gram, self.band = gram, band
        self.templates = [(name, *parse_template(text)) for name, texts in notices.items() for text in texts]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, words, _) in enumerate(self.templates):
            hashes = SpanHashes(words).all(min(gram, len(words)))
            for position in np.unique(least_in_windows(hashes, min(window, len(hashes)))[0]).tolist():
                self.places[int(hashes[position])].append((number, position))
        # Most k-grams of a text are in no template: a table of 20 bits of the hash rules nearly all of them out.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[np.array(list(self.places), np.uint64) & np.uint64(0xFFFFF)] = True

    def candidates(self, hits: list[tuple[int, int]], length: int) -> Iterator[tuple[int, int]]:
        """Diagonals with a band around each, from hits (diagonal, place in the text) of a template of ``length`` words.

        A long template has a wider band, and needs a hit for every 16 words:
        common phrases of a license are in other texts too.
        """
        band, hits = max(self.band, length // 32), np.array(sorted(hits))
        while len(hits):
            ends = np.searchsorted(hits[:, 0], hits[:, 0] + band, "right")
            counts = ends - np.arange(len(hits))
            most = int(counts.argmax())
            if counts[most] < length // 16 - 1:
                return
            diagonal = int(hits[most, 0])
            yield diagonal, band
            hits = hits[(hits[:, 0] < diagonal - band) | (hits[:, 0] > diagonal + band)]

    def scan(self, text: bytes, least_coverage: float) -> list[tuple[str, float, int, int]]:
        """License, coverage, and first and last byte (exclusive) of the notices in a text; the best aligned where they overlap."""
        words, starts, ends = word_codes(text)
        if len(words) < self.gram:
            return []
        hashes = SpanHashes(words).all(self.gram)
        hits = defaultdict(list)
        for at in np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFFF)]).tolist():
            for number, position in self.places.get(int(hashes[at]), ()):
                hits[number].append((at - position, at))
        found = []
        for number, places in hits.items():
            name, template, telling = self.templates[number]
            for diagonal, band in self.candidates(places, len(template)):
                score, matched, told, first, end = align(words, template, telling, diagonal, band)
                if matched >= least_coverage * len(template) and told == telling.sum():
                    found.append((score, matched / len(template), name, int(starts[first]), int(ends[end])))
        chosen: list[tuple[str, float, int, int]] = []
        for _, coverage, name, start, end in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
            if all(end <= a or start >= b for *_, a, b in chosen):
                chosen.append((name, coverage, start, end))
        return sorted(chosen, key=lambda f: f[2])


def find_licenses(
    docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, least_coverage: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per notice in a text: doc_id, license, coverage, start and end (characters).

    Texts without a notice, null and empty ones have no row; repeated rows have
    theirs each.
    """
    source = text_bytes(docs, id_col, text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices)
        for batch in small_batches(batches):
            rows = []
            for i, text in enumerate(batch.column("text")):
                text = text.as_py()
                for name, coverage, start, end in index.scan(text, least_coverage):
                    before = len(text[:start].decode())
                    rows.append((i, name, coverage, before, before + len(text[start:end].decode())))
            at, *columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([],) * 5, (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(at), *columns], ["doc_id", "license", "coverage", "start", "end"])

    return source.mapInArrow(scan, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, license string, coverage double, start long, end long")
