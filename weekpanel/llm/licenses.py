"""Licence notices in whole texts: MinHash bands find candidates, exact shingles decide.

Every run of words as long as a template is a window, so windows overlap at each word. A window and
a template are sets of five-word shingles. Each of ``BANDS`` bands is one minwise hash; a window that
holds ``CONTAINMENT`` of a template has a Jaccard similarity of at least 0.6 with it, so at least one
band agrees with probability 1 - 0.4^12, above 0.99998. Windows with an agreeing band are compared
with the template's shingles exactly. Notices of two versions differ in little more than a number, so
a window must also hold a shingle of the template with its number.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from weekpanel.llm.text import IS_ALPHANUMERIC, Texts, Words, mix, slices, window_hashes, words

SHINGLE_WORDS = 5
CONTAINMENT = 0.75
BANDS = 12

# Usual notices, and passages that tell full licence texts apart, with their SPDX names.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    # All BSD licences open like this; a document's more exact name replaces it.
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    # Without a third clause, the disclaimer follows the second one.
    "BSD-2-Clause": [
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES"
    ],
    "BSD-3-Clause": ["may be used to endorse or promote products derived from this software without specific prior written permission"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
    ],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-2.1-only": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0-only": ["This work is licensed under the GNU Lesser General Public License, version 3", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "AGPL-3.0-only": ["This work is licensed under the GNU Affero General Public License, version 3", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0 1. Definitions"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0", "Eclipse Public License - v 2.0"],
    "BSL-1.0": ["Boost Software License - Version 1.0", "Distributed under the Boost Software License, Version 1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to", "Creative Commons CC0 1.0 Universal"],
}
for _short, _kind, _version in [("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3")]:
    _terms = f"free software: you can redistribute it and/or modify it under the terms of the GNU {_kind}General Public License as published by the Free Software Foundation"
    _name = f"{_short}-{_version if '.' in _version else _version + '.0'}"
    NOTICES.setdefault(f"{_name}-only", []).extend(
        [
            f"{_terms}, version {_version} of the License",
            f"{_terms}, either version {_version} of the License",
            f"under the terms of the GNU {_kind}General Public License version {_version} as published by the Free Software Foundation",
        ]
    )
    NOTICES[f"{_name}-or-later"] = [f"{_terms}, either version {_version} of the License, or (at your option) any later version"]
for _short, _kind in [("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"), ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")]:
    NOTICES[f"CC-{_short}-4.0"] = [
        f"Licensed under CC {_short} 4.0",
        f"Creative Commons Attribution{_kind} 4.0 International License",
        f"Creative Commons Attribution{_kind} 4.0 International Public License",
    ]
    NOTICES[f"CC-{_short}-3.0"] = [f"Licensed under CC {_short} 3.0", f"Creative Commons Attribution{_kind.replace('Derivatives', 'Derivs')} 3.0 Unported License"]

_FACTOR = np.random.default_rng(3).integers(1, 2**62, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _bands(shingles: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix(shingles[None, :] * _FACTOR[:, None])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` columns, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:, :-step], values[:, step:])
        done += step
    return values


def _numbered(part: Texts, found: Words) -> np.ndarray:
    """Whether the shingle from each word on has a word with a digit."""
    digits = np.concatenate([[0], np.cumsum((part.data >= ord("0")) & (part.data <= ord("9")))])
    has = np.concatenate([digits[found.ends] > digits[found.starts], np.zeros(SHINGLE_WORDS - 1, bool)])
    return np.lib.stride_tricks.sliding_window_view(has, SHINGLE_WORDS).any(axis=1)


def _templates(notices: Mapping[str, list[str]]) -> dict[int, list[tuple[str, np.ndarray, np.ndarray, np.ndarray]]]:
    """By length in words: name, shingles, those of them with a number, and bands of each template."""
    out: dict[int, list] = {}
    for name, texts in notices.items():
        for part in slices(pa.array(texts)):
            found = words(part, True, IS_ALPHANUMERIC)
            hashes, whole = window_hashes(found, SHINGLE_WORDS)
            numbered = whole & _numbered(part, found)
            for a, b in zip(found.of_row[:-1], found.of_row[1:], strict=True):
                if b - a < SHINGLE_WORDS:
                    raise ValueError(f"a notice of {name} has fewer than {SHINGLE_WORDS} words")
                own = hashes[a:b][whole[a:b]]
                out.setdefault(int(b - a), []).append((name, np.unique(own), hashes[a:b][numbered[a:b]], _bands(own).min(axis=1)))
    return out


def scan_licenses(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES) -> DataFrame:
    """Licence notices of every row of ``docs`` (doc_id, text).

    ``licenses`` lists the names found, sorted; ``notices`` gives each notice's name, first and last
    byte in the UTF-8 text, and the share of the template's shingles that it holds. Where notices
    overlap, the fullest match stays, the longer one if equal. A name that another one of the document
    makes more exact (BSD, BSD-2-Clause) is left out of ``licenses``. Case and punctuation do not matter.
    NULL and empty texts have none. Other columns are ignored.
    """
    templates = _templates(notices)
    known = np.unique(np.concatenate([np.zeros(1, np.uint64), *(own for group in templates.values() for _, own, _, _ in group)]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                found = words(texts, True, IS_ALPHANUMERIC)
                shingles, whole = window_hashes(found, SHINGLE_WORDS)
                row_of = np.repeat(np.arange(texts.rows), found.per_row)
                # Only rows that share a shingle with a template can hold one.
                at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                hopeful = np.zeros(texts.rows, bool)
                hopeful[row_of[whole & (known[at] == shingles)]] = True
                kept = hopeful[row_of]
                starts, ends, shingles, whole, row_of = (x[kept] for x in (found.starts, found.ends, shingles, whole, row_of))
                row_ends, banded = np.cumsum(np.where(hopeful, found.per_row, 0)), _bands(shingles)
                matches: list[list[tuple]] = [[] for _ in range(texts.rows)]
                for length, group in templates.items():
                    n = length - SHINGLE_WORDS + 1
                    if len(shingles) < n:
                        continue
                    low = _lowest(banded, n)
                    for name, own, numbered, bands in group:
                        for at in np.flatnonzero((low == bands[:, None]).any(axis=0)):
                            row = row_of[at]
                            window = shingles[at : at + n][whole[at : at + n] & (row_of[at : at + n] == row)]
                            share = len(np.intersect1d(own, window)) / len(own)
                            if share >= CONTAINMENT and (not len(numbered) or np.isin(numbered, window).any()):
                                last = min(at + length, row_ends[row]) - 1
                                matches[row].append((-share, -length, int(starts[at]), int(ends[last]), name))
                notices_of = []
                for row, own in enumerate(matches):
                    taken: list[dict] = []
                    for share, _, start, end, name in sorted(own):
                        start, end = start - int(texts.offsets[row]), end - int(texts.offsets[row])
                        if all(end <= t["first"] or start >= t["last"] for t in taken):
                            taken.append({"license": name, "first": start, "last": end, "share": -share})
                    notices_of.append(sorted(taken, key=lambda t: t["first"]))
                names = [sorted({t["license"] for t in own}) for own in notices_of]
                names = [[name for name in own if not any(other.startswith(f"{name}-") for other in own)] for own in names]
                kind = pa.list_(pa.struct([("license", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("share", pa.float64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, texts.rows), pa.array(names, pa.list_(pa.string())), pa.array(notices_of, kind)], ["doc_id", "licenses", "notices"]
                )

    shape = "doc_id long, licenses array<string>, notices array<struct<license: string, first: long, last: long, share: double>>"
    return docs.select("doc_id", "text").mapInArrow(scan, shape)


def documents_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
