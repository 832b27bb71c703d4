"""License notices and full license texts in documents: winnowed fingerprints pick candidates, alignment confirms them.

Words are runs of letters and digits, so comment marks and punctuation do not
count. Three-word shingles are winnowed: of each window of ``WINDOW`` hashes the
least is kept. An inverted index leads from fingerprints to templates. Notices
are short, and winnowing could discard all that a text shares with them, so they
are looked up by every shingle. Where a text has as many fingerprints of a
template as a match must have, the two are aligned; coverage is the share of
matched words among those of the template and the unmatched ones between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import blocks, shingle_hashes, slices, word_hashes

WIDTH, WINDOW = 3, 2
#: Templates of fewer words are notices: every shingle is looked up, and all numbers must match.
NOTICE = 64
WORD = re.compile(r"[^ \t-\r]+")
MARKS = re.compile(r"[^\w\s]*")
#: Words that make another license of a Creative Commons one.
ELEMENTS = "nc nd sa noncommercial noderivatives noderivs sharealike"
#: One score point of an alignment; lower bits hold the words matched and the first one's place.
POINT, MATCHED = 1 << 42, 1 << 21

#: Short notices of common licenses.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "licensed under the GNU General Public License, version 2.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "all-rights-reserved": "All rights reserved.",
}
#: Further wordings and licenses.
MORE_NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD", "Licensed under the BSD License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
]
GNU = {"GPL": ("", "1 2 3"), "LGPL": ("Lesser ", "2 2.1 3"), "AGPL": ("Affero ", "3")}
CREATIVE_COMMONS = {"BY": "", "BY-SA": "-ShareAlike", "BY-NC": "-NonCommercial", "BY-ND": "-NoDerivatives", "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}


def notices(spark: SparkSession) -> DataFrame:
    """The short notices as templates: (license, text)."""
    rows = [*NOTICES.items(), *MORE_NOTICES]
    for short, (name, versions) in GNU.items():
        for v in versions.split():
            license = f"{short}-{v if '.' in v else v + '.0'}"
            for kind in (name, "Library ") if license == "LGPL-2.0" else (name,):
                rows += [
                    (license, f"licensed under the GNU {kind}General Public License, version {v}."),
                    (license, f"redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, either version {v} of the License, or (at your option) any later version."),
                    (license, f"redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, version {v} of the License."),
                ]
    for short, name in CREATIVE_COMMONS.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            rows += [(f"CC-{short}-{v}", f"Licensed under CC {short} {v}."), (f"CC-{short}-{v}", f"licensed under a Creative Commons Attribution{name} {v}")]
    return spark.createDataFrame(sorted(set(rows)), "license string, text string")


def templates(spark: SparkSession) -> DataFrame:
    """The short notices and the full texts of common licenses: (license, text)."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in (files("tessera.llm") / "license_texts").iterdir() if f.name.endswith(".txt")]
    return notices(spark).union(spark.createDataFrame(texts, "license string, text string"))


def spaced(texts: pa.Array) -> pa.Array:
    """The texts with a space for each sign that is no letter, mark or digit, so places stay the same."""
    return pc.replace_substring_regex(texts, r"[^\p{L}\p{M}\p{N}]", " ")


def winnow(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places of the least hash in each window of each text (in all of a text with fewer)."""
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    size = np.repeat(np.diff(offsets), np.diff(offsets))
    place = np.arange(len(hashes))
    best = place.copy()
    for k in range(1, WINDOW):
        other = np.minimum(place + k, len(hashes) - 1)
        best = np.where((left > k) & (hashes[other] < hashes[best]), other, best)
    return np.unique(best[(left >= WINDOW) | (size < WINDOW)])


def align(template: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Words matched where the template aligns best with a part of the text, and the first and last text word matched.

    Matches count 2, gaps and differences -1; the template may begin and end anywhere.
    """
    places = np.arange(len(text))
    steps = places * POINT
    row, best, last = np.zeros(len(text), np.int64), 0, 0
    for word in template:
        before = np.concatenate(([0], row[:-1]))
        row = np.maximum(row, before) - POINT
        same = np.flatnonzero(text == word)
        if len(same):
            row[same] = ends = np.where(before[same] >= POINT, before[same], same) + 2 * POINT + MATCHED
            at = int(ends.argmax())
            if ends[at] > best:
                best, last = int(ends[at]), int(same[at])
        row = np.maximum.accumulate(row + steps) - steps
        row[row < POINT] = 0
    return best % POINT // MATCHED, best % MATCHED, last


class Index:
    """Fingerprints of templates with the templates they come from, for matches of at least ``coverage``."""

    def __init__(self, templates: list[tuple[str, str | None]], coverage: float):
        self.names, self.coverage = [name for name, _ in templates], coverage
        texts = spaced(pa.array([text for _, text in templates], pa.string()))
        words, ends = word_hashes(texts)
        self.words = [words[a:b] for a, b in zip(ends, ends[1:])]
        self.elements = word_hashes(pa.array([ELEMENTS]))[0]
        digits = [[w for w in (text or "").split() if w.isdigit()] if len(own) < NOTICE else [] for text, own in zip(texts.to_pylist(), self.words)]
        self.numbers = [word_hashes(pa.array([" ".join(d)]))[0] for d in digits]
        hashes, offsets = shingle_hashes(words, ends, WIDTH)
        # Every fingerprint of a template is indexed, so a text's winnowed ones find it whatever surrounds them.
        owner = np.repeat(np.arange(len(templates)), np.diff(offsets))
        order = np.lexsort((owner, hashes))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        self.hashes, self.owner = hashes[new], owner[new]
        size = np.diff(ends)
        self.short = size < NOTICE
        # An edit destroys up to three shingles, and as a cut between runs it can cost winnowing half a fingerprint more.
        edits = (1 - coverage) * size
        every = size - WIDTH + 1 - max(3, 2 / coverage) * edits
        kept = (size - WIDTH - max(4, 3 / coverage) * edits) / 2
        self.least = np.maximum(1, np.ceil(np.where(self.short, every, kept) - 1e-9)).astype(int)

    def passages(self, t: int, text: np.ndarray, hits: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Words matched, first and last word of each match of one template, given the places of its fingerprints."""
        own = self.words[t]
        span = int(len(own) / self.coverage) + 1
        dense = hits[np.searchsorted(hits, hits + span) - np.arange(len(hits)) >= self.least[t]]
        todo = [(0, len(text), 0)]
        while todo:
            low, high, after = todo.pop()
            k = np.searchsorted(dense, max(low, after))
            if k == len(dense) or dense[k] >= high:
                continue
            start = max(low, int(dense[k]) - span)
            part = text[start : min(high, int(dense[k]) + 2 * span)]
            matched, first, last = align(own, part)
            passage = part[first : last + 1]
            if (
                matched >= self.coverage * (len(own) + len(passage) - matched)
                and np.isin(self.numbers[t], passage).all()
                and (np.isin(self.elements, passage) == np.isin(self.elements, own)).all()
            ):
                yield matched, start + first, start + last
                todo += [(start + last + 1, high, after), (low, start + first, after)]
            else:
                todo.append((low, high, int(dense[k]) + span))

    def search(self, text: np.ndarray, places: np.ndarray, hashes: np.ndarray, winnowed: np.ndarray) -> list[tuple[int, float, int, int]]:
        """Template, coverage, first and last word of each passage in one text, given its fingerprints that occur in templates."""
        low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        source = np.repeat(np.arange(len(hashes)), high - low)
        owner = self.owner[np.arange(len(source)) - np.repeat(np.cumsum(high - low) - high, high - low)]
        usable = self.short[owner] | winnowed[source]
        source, owner = source[usable], owner[usable]
        found = []
        for t in np.flatnonzero(np.bincount(owner, minlength=len(self.names)) >= self.least).tolist():
            for matched, first, last in self.passages(t, text, places[source[owner == t]]):
                missed = len(self.words[t]) + last - first + 1 - 2 * matched
                found.append((missed - matched, t, matched / (matched + missed), first, last))
        free, kept = np.ones(len(text), bool), []
        for _, t, share, first, last in sorted(found):
            if free[first : last + 1].all():
                free[first : last + 1] = False
                kept.append((t, share, first, last))
        return sorted(kept, key=lambda x: x[2])


def scan(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text", coverage: float = 0.8) -> DataFrame:
    """(id, license, coverage, start, end) of each passage that covers enough of a template (license, text).

    ``start`` and ``end`` are code points, the end excluded. Null and empty
    texts or templates match nothing; repeated rows give repeated results.
    Of templates that match the same words, the one with the most matched words
    counts, less those unmatched on either side.
    """
    found = [scan_block(docs, block, id_col, text_col, coverage) for block in blocks(templates.select("license", "text"))]
    return reduce(DataFrame.union, found)


def scan_block(docs: DataFrame, templates: list[Row], id_col: str, text_col: str, coverage: float) -> DataFrame:
    """``scan`` for as many templates as one task can hold."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast([(r["license"], r["text"]) for r in templates])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(shared.value, coverage)
        for b in slices(batches, "text"):
            texts = spaced(b.column("text"))
            words, ends = word_hashes(texts)
            hashes, offsets = shingle_hashes(words, ends, WIDTH)
            winnowed = np.zeros(len(hashes), bool)
            winnowed[winnow(hashes, offsets)] = True
            at = np.minimum(np.searchsorted(index.hashes, hashes), max(len(index.hashes) - 1, 0))
            picked = np.flatnonzero(index.hashes[at] == hashes) if len(index.hashes) else np.zeros(0, np.int64)
            owners = np.searchsorted(offsets, picked, "right") - 1
            found = []
            for i in np.unique(owners).tolist():
                own = picked[owners == i]
                passages = index.search(words[ends[i] : ends[i + 1]], own - offsets[i], hashes[own], winnowed[own])
                places = [m.span() for m in WORD.finditer(texts[i].as_py())] if passages else []
                text = b.column("text")[i].as_py() if passages else ""
                found += [(i, index.names[t], share, places[first][0], MARKS.match(text, places[last][1]).end()) for t, share, first, last in passages]
            where, *columns = zip(*found) if found else [()] * 5
            kinds = [pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([b.column("id").take(pa.array(where, pa.int64())), *map(pa.array, columns, kinds)], ["id", "license", "coverage", "start", "end"])

    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, license string, coverage double, start long, end long").withColumnRenamed("id", id_col)
