"""Licence notices in documents, also when embedded in other text or slightly changed.

A window of as many shingles as a template has slides over each text.  MinHash
bands retrieve the templates that resemble it, and the exact share of the
template's shingles that the window holds decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwatch.llm.texts import Words, buffers, map_texts, split_words

SHINGLE = 5
#: A window that holds 0.8 of a template of its size has a Jaccard similarity of 0.8 / 1.2 = 2/3 to it.
#: With 20 bands of 2 it is retrieved with probability 1 - (1 - (2/3)^2)^20 > 0.99999.
BANDS, BAND_ROWS = 20, 2
SIMILARITY = 0.8

_BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_CONDITIONS = (
    f"{_BSD_OPENING}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
_FREE = "is free software: you can redistribute it and/or modify it under the terms of the GNU"
_PUBLISHED = "as published by the Free Software Foundation"
_LATER = "of the License, or (at your option) any later version"

#: Notices by which files commonly state their licence, by SPDX identifier.
NOTICES = [
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0-or-later", f"This program {_FREE} Affero General Public License {_PUBLISHED}, either version 3 {_LATER}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} This software is provided by the copyright holders and contributors"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"),
    ("BSD-3-Clause", _BSD_OPENING),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-or-later", f"This program {_FREE} General Public License {_PUBLISHED}; either version 2 {_LATER}"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", f"This program {_FREE} General Public License {_PUBLISHED}, either version 3 {_LATER}"),
    ("GPL-3.0-or-later", f"This program {_FREE} General Public License {_PUBLISHED}"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1-or-later", f"This library {_FREE} Lesser General Public License {_PUBLISHED}; either version 2.1 {_LATER}"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0-or-later", f"This program {_FREE} Lesser General Public License {_PUBLISHED}, either version 3 {_LATER}"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

_random = np.random.default_rng(11)
_PLACE = _random.integers(1, 1 << 63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)
_TURN = _random.integers(1, 1 << 63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(hashes: np.ndarray, length: int = SHINGLE) -> np.ndarray:
    """One hash for each run of ``length`` words, five at most."""
    total = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for k in range(length):
        total += hashes[k : k + len(total)] * _PLACE[k]
    return total ^ (total >> np.uint64(31))


def padded_shingles(words: Words, padding: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The five-word shingles of each text, those of a text followed by ``padding`` empty places.

    Returns the shingles, which places hold one, and each text's first place (and the end).
    """
    counts = np.maximum(np.diff(words.firsts) - SHINGLE + 1, 0)
    paddings = np.where(counts > 0, padding, 0)
    filled = np.repeat(np.tile([True, False], len(counts)), np.column_stack([counts, paddings]).ravel())
    before = np.cumsum(counts) - counts
    values = np.zeros(len(filled), np.uint64)
    values[filled] = shingles(words.hashes)[np.arange(counts.sum()) + np.repeat(words.firsts[:-1] - before, counts)]
    return values, filled, np.append(0, np.cumsum(counts + paddings))


def band_keys(values: np.ndarray, sizes: list[int], filled: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
    """Band, size and the band's keys of all windows of that size, for ascending ``sizes``.

    A band joins the smallest values of its hash functions in the window, over
    the places that are ``filled`` (all by default).
    """
    empty = np.zeros(0, np.int64) if filled is None else np.flatnonzero(~filled)
    for band in range(BANDS):
        least = [(mixed := values * turn) ^ (mixed >> np.uint64(32)) for turn in _TURN[band * BAND_ROWS : (band + 1) * BAND_ROWS]]
        for x in least:
            x[empty] = np.iinfo(np.uint64).max
        width = 1
        for size in sizes:
            if size > len(values):
                break
            while width < size:  # the minimum of a wider window from two that overlap
                step = min(width, size - width)
                least, width = [np.minimum(x[: len(x) - step], x[step:]) for x in least], width + step
            keys = least[0]
            for more in least[1:]:
                keys = keys * np.uint64(0x9E3779B97F4A7C15) + more
            yield band, size, keys


class Template(NamedTuple):
    name: str
    shingles: np.ndarray
    bands: list[int]


def templates(notices: list[tuple[str, str]]) -> dict[int, list[Template]]:
    """Templates by their number of shingles, ascending, of the notices of at least five words."""
    found: dict[int, list[Template]] = {}
    for name, text in notices:
        values = shingles(split_words(*buffers(pa.array([text]))).hashes)
        if len(values):
            found.setdefault(len(values), []).append(Template(name, np.unique(values), [keys[0] for _, _, keys in band_keys(values, [len(values)])]))
    return dict(sorted(found.items()))


def short_notices(notices: list[tuple[str, str]]) -> list[tuple[str, int, np.uint64]]:
    """Name, number of words and the one shingle of each notice of fewer than five words."""
    found = [(name, split_words(*buffers(pa.array([text]))).hashes) for name, text in notices]
    return [(name, len(words), shingles(words, len(words))[0]) for name, words in found if 0 < len(words) < SHINGLE]


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``doc_id, licenses``: the sorted names of all notices that stand in each whole text (null: none).

    A notice counts if one window holds at least 0.8 of its five-word shingles.
    Where notices of several names resemble the same words, the one that shares
    most with them counts.  A notice of fewer than five words must stand there
    unchanged.
    """
    by_size, short = templates(notices), short_notices(notices)
    # A window that reaches further beyond its text than this holds too little of it to count.
    padding = int(max(by_size, default=0) * (1 - SIMILARITY)) + 1

    def scanned(part: pa.RecordBatch) -> dict:
        words = split_words(*buffers(part.column("text")))
        counts = np.diff(words.firsts)
        found: list[set[str]] = [set() for _ in counts]
        for length in {length for _, length, _ in short}:
            runs = shingles(words.hashes, length)
            for name in {name for name, n, _ in short if n == length}:
                at = np.flatnonzero(np.isin(runs, [value for other, n, value in short if (other, n) == (name, length)]))
                owners = np.searchsorted(words.firsts, at, "right") - 1
                for owner in np.unique(owners[at + length <= words.firsts[owners + 1]]).tolist():
                    found[owner].add(name)
        values, filled, firsts = padded_shingles(words, padding)
        retrieved = set()
        for band, size, keys in band_keys(values, list(by_size), filled):
            for number, template in enumerate(by_size[size]):
                retrieved |= {(at, size, number) for at in np.flatnonzero(keys == template.bands[band]).tolist()}
        matches = []
        for at, size, number in retrieved:
            owner = int(np.searchsorted(firsts, at, "right")) - 1
            template = by_size[size][number]
            window = values[at : min(at + size, firsts[owner + 1] - padding)]
            shared = int(np.isin(template.shingles, window).sum())
            if shared / len(template.shingles) >= SIMILARITY:
                places = at + np.flatnonzero(np.isin(window, template.shingles))
                matches.append((-shared, len(template.shingles), at, template.name, owner, places))
        taken = np.zeros(len(values), np.int32)
        numbers = {name: k for k, name in enumerate(sorted({m[3] for m in matches}), 1)}
        for _, _, _, name, owner, places in sorted(matches, key=lambda m: m[:4]):
            others = (taken[places] != 0) & (taken[places] != numbers[name])
            if 2 * others.sum() < len(places):
                taken[places[~others]] = numbers[name]
                found[owner].add(name)
        return {"licenses": pa.array([sorted(f) for f in found], pa.list_(pa.string()))}

    return map_texts(docs, scanned, "licenses array<string>")
