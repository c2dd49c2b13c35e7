"""Find licence notices in texts by patience alignment with known notices.

A text is searched around every occurrence of the notice's scarcest word.  There, words that stand once in both the
stretch and the notice are anchors; the longest increasing run of them is fixed, and each gap between two anchors is
aligned in the same way.  The share of the notice's words found in order is its coverage, so notices with changed,
missing or added words are still found.  The words that tell a notice from those of other licences, such as the name
and the version, must be among the words found.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.llm.tables import documents
from carecohort.llm.words import PUNCTUATION, char_offsets, split_words, text_chunks

# What licences are called, by SPDX identifier; a notice that names no version has the identifier without one.  Words in
# braces must stand in the text.
NAMES: dict[str, tuple[str, ...]] = {
    "0BSD": ("the {Zero Clause BSD} License", "the {0BSD} License"),
    "AGPL": ("the {GNU Affero General Public} License", "the {AGPL}"),
    "AGPL-3.0": ("the {GNU Affero General Public} License, version {3}", "the {AGPL} version {3}", "the {AGPLv3}", "the {AGPL v3}"),
    "Apache": ("the {Apache} License",),
    "Apache-1.1": ("the {Apache} License, Version {1.1}",),
    "Apache-2.0": ("the {Apache} License, Version {2.0}", "the {Apache 2.0} License"),
    "Artistic-2.0": ("the {Artistic} License {2.0}",),
    "BSD": ("the {BSD} License",),
    "BSD-2-Clause": ("the {BSD 2-Clause} License", "the {2-Clause BSD} License", "the {Simplified BSD} License"),
    "BSD-3-Clause": ("the {BSD 3-Clause} License", "the {3-Clause BSD} License", "the {New BSD} License", "the {Modified BSD} License"),
    "BSL-1.0": ("the {Boost Software} License, Version {1.0}",),
    "CC0-1.0": ("{CC0 1.0}", "{CC0}"),
    "EPL-1.0": ("the {Eclipse Public} License, version {1.0}",),
    "EPL-2.0": ("the {Eclipse Public} License, version {2.0}",),
    "EUPL-1.2": ("the {European Union Public} Licence, version {1.2}", "the {EUPL 1.2}"),
    "GPL": ("the {GNU General Public} License", "the {GPL}"),
    "GPL-2.0": ("the {GNU General Public} License, version {2}", "the {GPL} version {2}", "the {GPLv2}", "the {GPL v2}"),
    "GPL-3.0": ("the {GNU General Public} License, version {3}", "the {GPL} version {3}", "the {GPLv3}", "the {GPL v3}"),
    "ISC": ("the {ISC} License",),
    "LGPL": ("the {GNU Lesser General Public} License", "the {LGPL}"),
    "LGPL-2.1": ("the {GNU Lesser General Public} License, version {2.1}", "the {LGPL} version {2.1}", "the {LGPLv2.1}", "the {LGPL v2.1}"),
    "LGPL-3.0": ("the {GNU Lesser General Public} License, version {3}", "the {LGPL} version {3}", "the {LGPLv3}", "the {LGPL v3}"),
    "MIT": ("the {MIT} License",),
    "MPL": ("the {Mozilla Public} License",),
    "MPL-1.1": ("the {Mozilla Public} License, version {1.1}",),
    "MPL-2.0": ("the {Mozilla Public} License, version {2.0}",),
    "Unlicense": ("the {Unlicense}",),
    "Zlib": ("the {zlib} License",),
}
for _kind, _long in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    NAMES[f"CC-{_kind}"] = (f"{{CC {_kind}}}", f"a {{Creative Commons {_long}}} License")
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_kind}-{_version}"] = (f"{{CC {_kind} {_version}}}", f"a {{Creative Commons {_long} {_version}}} License")

_GNU = (
    "This {what} is free software: you can redistribute it and/or modify it under the terms of the {{GNU {name}}} License as "
    "published by the Free Software Foundation, either version {{{version}}} of the License, or (at your option) any later version."
)
_BSD = (
    "{Redistribution} and use in source and binary forms, with or without modification, are permitted provided that the "
    "following {conditions} are met:"
)
_BSD_2 = (
    " Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_3 = (
    " {Neither} the name of the copyright holder nor the names of its contributors may be used to {endorse} or {promote} "
    "products derived from this software without specific prior written permission."
)
_ISC = "{Permission} to {use}, copy, modify, and/or distribute this software for any purpose with or without {fee} is hereby granted"

# Longer notices, as authors put them into files.
TEXTS: dict[str, tuple[str, ...]] = {
    "0BSD": (_ISC + ".",),
    "AGPL-3.0": (_GNU.format(what="program", name="Affero General Public", version="3"),),
    "Apache-2.0": (
        "Licensed under the {Apache} License, Version {2.0} (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD-2-Clause": (_BSD, _BSD + _BSD_2),
    "BSD-3-Clause": (_BSD + _BSD_2 + _BSD_3,),
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or {organization} obtaining a copy of the software and "
        "accompanying documentation covered by this license",
    ),
    "GPL-2.0": (_GNU.format(what="program", name="General Public", version="2"),),
    "GPL-3.0": (_GNU.format(what="program", name="General Public", version="3"),),
    "ISC": (_ISC + ", {provided} that the above copyright notice and this permission notice {appear} in all copies.",),
    "LGPL-2.1": (_GNU.format(what="library", name="Lesser General Public", version="2.1"),),
    "LGPL-3.0": (_GNU.format(what="library", name="Lesser General Public", version="3"),),
    "MIT": (
        "Permission is hereby granted, free of charge, to any {person} obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to {deal} in the Software without restriction",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the {Mozilla Public} License, v. {2.0}. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
    ),
    "Unlicense": ("This is free and {unencumbered} software released into the {public domain}.",),
    "Zlib": (
        "This software is provided '{as-is}', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. {Permission} is granted to anyone to use this software "
        "for any purpose, including commercial applications, and to {alter} it and redistribute it freely",
    ),
}

NOTICES: dict[str, tuple[str, ...]] = {
    licence: (
        *(f"{opening} under {name}." for name in names for opening in ("Licensed", "Released", "This work is licensed")),
        *([f"SPDX-License-Identifier: {{{licence}}}"] if any(c.isdigit() for c in licence) or licence in ("ISC", "MIT", "Unlicense", "Zlib") else []),
        *TEXTS.get(licence, ()),
    )
    for licence, names in NAMES.items()
}

RESULT = "doc_id long, license string, coverage double, start int, length int"


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, given in order of their first place, whose second places rise."""
    tops: list[int] = []
    piles: list[int] = []
    back: list[int] = []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        back.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(j)
            piles.append(k)
        else:
            tops[pile], piles[pile] = j, k
    run, k = [], piles[-1] if piles else -1
    while k >= 0:
        run.append(pairs[k])
        k = back[k]
    return run[::-1]


def align(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of places that hold the same word in ``a`` and ``b``, rising in both."""
    found: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        places = {w: k for k, w in enumerate(b[j:j_end], j) if in_b[w] == 1}
        anchors = _rising([(k, places[w]) for k, w in enumerate(a[i:i_end], i) if in_a[w] == 1 and w in places])
        found += anchors
        if anchors:
            edges = [(i - 1, j - 1), *anchors, (i_end, j_end)]
            todo += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:]) if r > p + 1 and s > q + 1]
    return sorted(found)


def read_notice(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a notice's words, and the places of those in braces."""
    parts = text.replace("}", "{").split("{")
    words = [split_words(pa.array([part]), lower=True, between=PUNCTUATION).hashes for part in parts]
    inside = np.repeat(np.arange(len(parts)) % 2 == 1, [len(w) for w in words])
    return np.concatenate(words), np.flatnonzero(inside)


def find_notice(text: np.ndarray, notice: np.ndarray, needed: np.ndarray, least: float) -> list[tuple[int, int, int]]:
    """(words found, first word, last word) of each stretch of the text that holds at least that share of the notice.

    The notice's words at the places ``needed`` must all be found.
    """
    places = {w: np.flatnonzero(text == w) for w in set(notice.tolist())}
    present = sum(len(places[w]) > 0 for w in notice.tolist())
    if present < least * len(notice) or any(not len(places[w]) for w in notice[needed].tolist()):
        return []
    # At most (1 - least) of the notice may be missing, so of its scarcest words one more than that must occur.
    missing = int((1 - least) * len(notice) + 1e-9)
    scarce = sorted(range(len(notice)), key=lambda k: len(places[notice[k]]))[: missing + 1]
    if len(needed):
        scarce = [min(needed.tolist(), key=lambda k: len(places[notice[k]]))]
    slack = missing + 2
    starts = np.unique(np.concatenate([places[notice[k]] - k for k in scarce]).clip(0))
    found: list[tuple[int, int, int]] = []
    words, must, after = notice.tolist(), set(needed.tolist()), -1
    for start in starts.tolist():
        if start + slack <= after:
            continue
        low = max(0, start - slack, after + 1)
        near = text[low : start + len(notice) + slack].tolist()
        pairs = align(near, words)
        for k in range(len(pairs) - 2, -1, -1):  # of a word that stands twice, take the one next to the words after it
            (i, j), (next_i, next_j) = pairs[k], pairs[k + 1]
            if next_i - next_j + j > i and near[next_i - next_j + j] == words[j]:
                pairs[k] = (next_i - next_j + j, j)
        if len(pairs) >= least * len(notice) and must <= {j for _, j in pairs}:
            found.append((len(pairs), low + pairs[0][0], low + pairs[-1][0]))
            after = low + pairs[-1][0]
    return found


def scan_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, least: float = 0.75) -> DataFrame:
    """Every licence notice in every whole text: doc_id, license, coverage, and the characters it takes.

    Letters A-Z match in either case, and punctuation only parts words.  Where notices overlap, the one that covers most
    words, less those missing or added, stays; ties go to the larger coverage and then to the first identifier.  Texts that
    are null, empty or without a notice give no row; a repeated row repeats its notices.
    """
    known = []
    for name in sorted(notices):
        for text in notices[name]:
            known.append((name, *read_notice(text)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for _, words, _ in known)]))
        sizes = np.array([len(words) for _, words, _ in known])
        uses = np.array([np.bincount(np.searchsorted(vocabulary, words), minlength=len(vocabulary)) for _, words, _ in known], np.float32)
        musts = np.array([np.isin(vocabulary, words[needed]) for _, words, needed in known], np.float32)
        for batch in batches:
            rows: list[tuple] = []
            for chunk in text_chunks(batch, "text"):
                words = split_words(chunk.column("text"), lower=True, between=PUNCTUATION)
                if not len(words.hashes) or not len(vocabulary):
                    continue
                ids = chunk.column("doc_id").to_pylist()
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                hit = np.flatnonzero(vocabulary[at] == words.hashes)
                owner = words.owner[hit]
                has = np.zeros((chunk.num_rows, len(vocabulary)), np.float32)
                has[owner, at[hit]] = 1
                enough = (has @ uses.T >= least * sizes) & (has @ musts.T == musts.sum(1))
                if not enough.any():
                    continue
                whole = split_words(chunk.column("text"))  # with the punctuation around words
                for doc in np.flatnonzero(enough.any(1)):
                    first = int(words.first[doc])
                    own = words.hashes[first : first + int(words.counts[doc])]
                    likely = [known[k] for k in np.flatnonzero(enough[doc])]
                    hits = [(3 * n - len(w) - (last - start + 1), n / len(w), name, start, last) for name, w, needed in likely for n, start, last in find_notice(own, w, needed, least)]
                    taken: list[tuple[int, int]] = []
                    for _, share, name, start, last in sorted(hits, key=lambda h: (-h[0], -h[1], h[2], h[3])):
                        if all(last < a or start > b for a, b in taken):
                            taken.append((start, last))
                            run = np.searchsorted(whole.starts, words.starts[[first + start, first + last]], side="right") - 1
                            a, b = char_offsets(words, np.array([whole.starts[run[0]], whole.ends[run[1]] - 1]))
                            rows.append((ids[doc], name, share, int(a), int(b - a + 1)))
            columns = list(zip(*rows)) if rows else [()] * 5
            kinds_out = (pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds_out)], ["doc_id", "license", "coverage", "start", "length"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, RESULT)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return scan_licenses(documents(spark, data_dir))
