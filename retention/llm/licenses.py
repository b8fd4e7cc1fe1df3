"""Licence notices in documents."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.arrays import NOT_ALPHANUMERIC, flat_utf8, gram_hashes, words_of

#: Least Dice coefficient of a match.
DICE = 0.8

class Template(NamedTuple):
    """A notice's wording.  A text only matches if it also holds all pairs of
    neighbouring words in the phrases of ``told_by``, which tell the licence
    from its kin."""

    license: str
    text: str
    told_by: tuple[str, ...] = ()


#: Licences by SPDX identifier, and how short notices name them.
NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("EPL-2.0", "the Eclipse Public License, version 2.0"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    *((f"CC-{short}-{version}", name)
      for version, kind in (("4.0", "International"), ("3.0", "Unported"))
      for short, long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                          ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for name in (f"CC {short} {version}", f"a Creative Commons {long} {version} {kind} License")),
)
#: How short notices begin.
OPENINGS = ("Licensed under", "Released under", "Distributed under", "This work is licensed under", "This project is licensed under")

_GNU = ("This program is free software{stop} you can redistribute it and/or modify it under the terms of the {name} as published by "
        "the Free Software Foundation{stop} either version {version} of the License, or (at your option) any later version.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this "
        "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")

#: Licence notices as their publishers word them.
TEMPLATES = (
    *(Template(spdx, f"{opening} {name}", (name.removeprefix("the ").removeprefix("a "),)) for spdx, name in NAMES for opening in OPENINGS),
    *(Template(spdx, _GNU.format(stop=";", name=name, version=version), (f"{name} as", f"version {version} of"))
      for spdx, name, version in (
          ("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
          ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
          ("AGPL-3.0", "GNU Affero General Public License", "3"))),
    Template("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
             "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", ("Version 2.0",)),
    Template("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights '
             "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to "
             "whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this "
             "permission notice shall be included in all copies or substantial portions of the Software."),
    Template("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
             "provided that the above copyright notice and this permission notice appear in all copies."),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
             "or promote products derived from this software without specific prior written permission.", ("endorse or promote products",)),
    Template("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
             "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.", ("v. 2.0",)),
)
#: Pairs of words that turn a notice into its opposite ("t" as in "isn't"), and
#: how many words before it they may begin.
DENIALS = tuple(f"{no} {word}" for no in ("not", "t", "never")
                for word in ("licensed", "released", "distributed", "available", "under", "free", "subject", "hereby"))
REACH = 3


class _Bigrams(NamedTuple):
    codes: np.ndarray
    offsets: np.ndarray


def _bigrams(text: pa.Array) -> _Bigrams:
    """Hashed pairs of neighbouring words of normalised texts: lower case,
    without punctuation.  Pairs across texts are set to 0."""
    words = words_of(*flat_utf8(pc.utf8_lower(text)), NOT_ALPHANUMERIC)
    codes = np.append(gram_hashes(words.codes, 2), np.zeros(min(1, len(words.codes)), np.uint64))
    last = words.offsets[1:][np.diff(words.offsets) > 0] - 1
    codes[last] = 0
    return _Bigrams(codes, words.offsets)


def _dice(one: np.ndarray, other: np.ndarray) -> float:
    """Dice coefficient of two bags of bigrams."""
    (a, n), (b, m) = np.unique(one, return_counts=True), np.unique(other, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    return 2 * np.minimum(n[i], m[j]).sum() / max(1, len(one) + len(other))


class _Known(NamedTuple):
    """A template as hashes: its bigrams, and those that a text must hold."""

    license: str
    template: np.ndarray
    needed: frozenset[int]


def _pairs(phrases: tuple[str, ...]) -> np.ndarray:
    codes = _bigrams(pa.array(phrases, pa.string())).codes
    return codes[codes != 0]


@functools.lru_cache(maxsize=4)
def _known(templates: tuple[Template, ...]) -> tuple[list[_Known], np.ndarray]:
    """Templates and denials, hashed once for all tasks of a Python worker."""
    return [_Known(t.license, _pairs((t.text,)), frozenset(_pairs(t.told_by).tolist())) for t in templates], _pairs(DENIALS)


def find_notices(codes: np.ndarray, known: np.ndarray, templates: list[_Known], denials: np.ndarray,
                 least: float) -> list[tuple[str, int, int, float]]:
    """Notices in one text: licence, first word, words and coefficient.

    A template of n bigrams can only match where at least ``least`` n of its
    bigrams stand within n places, and n is the size at which the coefficient
    is judged; all other templates and places are passed over.
    """
    found = []
    present = set(codes[known].tolist())
    for name, template, needed in templates:
        if not needed <= present:
            continue
        size = len(template)
        hits = known[np.isin(codes[known], template)]
        while len(hits) >= least * size:
            within = np.searchsorted(hits, hits + size) - np.arange(len(hits))
            place = np.flatnonzero(within >= least * size)
            if not len(place):
                break
            scores = [(_dice(codes[hits[p]:hits[p] + size], template), -p) for p in place[within[place] == within[place].max()]]
            score, at = max(scores)
            start = int(hits[-at])
            if score >= least:
                notice = codes[max(0, start - REACH):start + size]
                if needed <= set(notice.tolist()) and not np.isin(notice, denials).any():
                    found.append((name, start, size + 1, float(score)))
                hits = hits[(hits < start) | (hits >= start + size)]
            else:
                hits = np.delete(hits, -at)
    # Of overlapping notices the one with most in common, less what differs, stays.
    best: list[tuple[str, int, int, float]] = []
    for notice in sorted(found, key=lambda x: ((1 - 2 * x[3]) * (x[2] - 1), -x[3], x[1])):
        if all(notice[1] >= b[1] + b[2] or b[1] >= notice[1] + notice[2] for b in best):
            best.append(notice)
    return sorted(best, key=lambda x: x[1])


def scan_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES, least: float = DICE,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence notices in every whole text.

    Returns for each row ``doc_id`` and ``notices``: licence, first word, number
    of words and Dice coefficient over word bigrams, in text order.  A notice that
    is denied ("not released under") doesn't count.  Null and empty texts have none.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, denials = _known(templates)
        low = np.zeros(1 << 16, bool)  # the last bits of the templates' bigrams
        wanted = np.unique(np.concatenate([t.template for t in own]))
        low[(wanted & np.uint64(0xFFFF)).astype(np.int64)] = True
        fewest = min(least * len(t.template) for t in own)
        kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("words", pa.int64()), ("dice", pa.float64())]))
        for batch in (batch.slice(low, 1000) for batch in batches for low in range(0, batch.num_rows, 1000)):
            codes, offsets = _bigrams(batch.column(1))
            hits = np.flatnonzero(low[(codes & np.uint64(0xFFFF)).astype(np.int64)])
            hits = hits[np.isin(codes[hits], wanted)]
            cuts = np.searchsorted(hits, offsets)
            notices: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for i in np.flatnonzero(np.diff(cuts) >= fewest):
                found = find_notices(codes[offsets[i]:offsets[i + 1]], hits[cuts[i]:cuts[i + 1]] - offsets[i], own, denials, least)
                notices[i] = [dict(zip(("license", "start", "words", "dice"), x)) for x in found]
            yield pa.record_batch([batch.column(0), pa.array(notices, kind)], ["doc_id", "notices"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit(""))).mapInArrow(
        scan, "doc_id long, notices array<struct<license: string, start: long, words: long, dice: double>>")
