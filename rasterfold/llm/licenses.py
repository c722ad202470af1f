"""License notices in texts, found by MinHash over overlapping windows.

The shingles of a text are read in overlapping windows. Each window gets a
MinHash signature, and one agreeing band of it retrieves a template. All
windows of a template, at every offset, are in the index, so an unchanged
notice holds at least one window that is a template's to the last shingle and
is found for certain; a window with a similarity of 0.8 to a template's is
found with probability 1 - (1 - 0.8 ** 2) ** 8 = 0.9997. What is retrieved is
then verified: the share of the template's shingles in the text around the
window must reach the threshold.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rasterfold.llm.shingles import mixed, shingles, slices, word_hashes

#: Wording of common license notices, by SPDX identifier.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "GPL-3.0": (
        "licensed under the GNU General Public License, version 3",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    "GPL-2.0": (
        "licensed under the GNU General Public License, version 2",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or "
        "(at your option) any later version.",
    ),
    "LGPL-3.0": (
        "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version.",
    ),
    "LGPL-2.1": (
        "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, "
        "or (at your option) any later version.",
    ),
    "AGPL-3.0": (
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    # The BSD licenses open alike; only further clauses tell them apart.
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
}
#: Further licenses that are found by their SPDX line only.
SPDX_ONLY = ("BSD-2-Clause", "BSL-1.0", "CC0-1.0", "EUPL-1.2")
for _name in (*(n for n in TEMPLATES if n != "BSD"), *SPDX_ONLY):
    TEMPLATES[_name] = (*TEMPLATES.get(_name, ()), f"SPDX-License-Identifier: {_name}")
WIDTH, CONTAINED = 3, 0.8
BANDS, BAND_ROWS = 8, 2
#: Windows (shingles, step) and the template length from which each is used.
WINDOWS = ((12, 6, 17), (6, 3, 8), (1, 1, 1))
#: Letters are read as small ones and ASCII punctuation as white space.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[ord(c) for c in string.punctuation]] = 32
_FACTORS = mixed(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _keys(found: np.ndarray, size: int, step: int) -> np.ndarray:
    """Band keys (bands x windows) of the windows of `size` shingles at every `step`."""
    starts = np.arange(0, max(0, len(found) - size + 1), step)
    keys = np.zeros((BANDS, len(starts)), np.uint64)
    if not len(starts):
        return keys
    for k, factor in enumerate(_FACTORS):
        hashed = found * factor
        least, reach = hashed, 1
        while reach < size:  # least[i] covers `reach` shingles from i on
            more = min(reach, size - reach)
            least, reach = np.minimum(least[: len(least) - more], least[more:]), reach + more
        keys[k // BAND_ROWS] = keys[k // BAND_ROWS] * _FACTORS[0] + least[starts]
    return keys + np.arange(BANDS, dtype=np.uint64)[:, None]


class LicenseIndex:
    """Templates as shingle sets, and their windows by band key."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]] = TEMPLATES):
        self.items: list[tuple[str, np.ndarray]] = []
        keys: dict[int, list[tuple[int, int, int]]] = {size: [] for size, _, _ in WINDOWS}
        for name, texts in templates.items():
            for text in texts:
                found, _ = shingles(*word_hashes(pa.array([text]), _PLAIN), WIDTH)
                size = next(s for s, _, least in WINDOWS if len(found) >= least)
                for band in _keys(found, size, 1):
                    keys[size] += [(int(key), len(self.items), at) for at, key in enumerate(band)]
                self.items.append((name, found))
        self.windows = []
        for size, step, _ in WINDOWS:
            by_key: dict[int, set[tuple[int, int]]] = {}
            for key, item, at in keys[size]:
                by_key.setdefault(key, set()).add((item, at))
            # One bit for the upper bits of each key sorts out nearly all windows.
            maybe = np.zeros(1 << 16, bool)
            maybe[[key >> 48 for key in by_key]] = True
            self.windows.append((size, step, by_key, maybe))

    def find(self, texts: pa.Array) -> list[tuple[int, str, float, int]]:
        """(row, license, share of the template found, its first word) for the texts' notices."""
        words, rows = word_hashes(texts, _PLAIN)
        found, row = shingles(words, rows, WIDTH)
        row_start = np.searchsorted(row, np.arange(len(texts) + 1))
        notices = []
        for size, step, by_key, maybe in self.windows:
            if not by_key:
                continue
            keys = _keys(found, size, step)
            tried = set()
            for band, window in zip(*np.nonzero(maybe[keys >> np.uint64(48)])):
                for item, at in by_key.get(int(keys[band, window]), ()):
                    start = int(window) * step - at
                    if (item, start) not in tried:
                        tried.add((item, start))
                        name, template = self.items[item]
                        r = int(row[int(window) * step])
                        # Inserted words may push the rest of a notice along by a few.
                        first = max(start - 2, int(row_start[r]))
                        near = found[first : min(start + len(template) + 2, int(row_start[r + 1]))]
                        inside = np.isin(template, near)
                        share = float(inside.mean())
                        if share >= CONTAINED:
                            word = first + int(np.isin(near, template).argmax()) - int(row_start[r])
                            notices.append((r, -share, -len(template), word, name))
        # Templates resemble each other; of notices in one place the most complete is meant.
        best: dict[tuple[int, str], tuple[float, int]] = {}
        taken: dict[int, list[tuple[int, int]]] = {}
        for r, share, size, word, name in sorted(notices):
            if all(word - size <= a or b <= word for a, b in taken.get(r, ())):
                taken.setdefault(r, []).append((word, word - size))
                best.setdefault((r, name), (-share, word))
        return [(r, name, share, word) for (r, name), (share, word) in sorted(best.items())]


def license_notices(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """doc_id, license, contained and first_word for each license noticed in a row of `docs` (doc_id, text).

    A license has one row per document, for its most complete, then first
    notice. `contained` is the share of the template's shingles that is there;
    `first_word` counts words, parted by white space or punctuation, from 0.
    Null and blank texts have no notices; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch], index: LicenseIndex) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = index.find(part["text"])
                rows = pa.array([f[0] for f in found], pa.int64())
                columns = [pa.array([f[k] for f in found], kind) for k, kind in ((1, pa.string()), (2, pa.float64()), (3, pa.int64()))]
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(rows), *columns], ["doc_id", "license", "contained", "first_word"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, license string, contained double, first_word long"
    return docs.select("doc_id", "text").mapInArrow(partial(run, index=LicenseIndex(templates)), schema)
