"""Detection of licence notices by their words.

Licence templates, short notices and full texts, are compared by the Dice coefficient of word bigrams with every line, every whole
document and every window of the template's own size, across line breaks. Case, punctuation and spacing don't count. A template
is looked at only where the numbers of bigrams allow the wanted likeness. Where several licences fit the same words, the one that
explains most of them counts.
"""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paysentry.llm.storage import map_arrow
from paysentry.llm.words import WordBlock, word_blocks

#: Full licence texts, each in a file named by its SPDX identifier.
TEXTS = Path(__file__).with_name("licence_texts")
#: Notices by SPDX identifier: the short forms that projects put at the head of their files.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
        "specific language governing permissions and limitations under the License."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "GPL-3.0-only": [
        "This work is licensed under the GNU General Public License, version 3."],
    "GPL-3.0-or-later": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version."],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
}


def all_templates() -> dict[str, list[str]]:
    """The short notices and the full texts."""
    templates = {name: list(texts) for name, texts in TEMPLATES.items()}
    for file in sorted(TEXTS.glob("*.txt")):
        templates.setdefault(file.stem, []).append(file.read_text(encoding="utf-8"))
    return templates


def _bigrams(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    return block.windows(2)


class _Templates:
    """Bigrams of all templates: sorted hashes, with the template and the count of each."""

    def __init__(self, templates: dict[str, list[str]]):
        self.names = [name for name, texts in templates.items() for _ in texts]
        found = []
        self.sizes = np.zeros(len(self.names), np.int64)
        for block in word_blocks(pa.array([t for ts in templates.values() for t in ts]), lower=True, punctuation=False):
            at, hashes = _bigrams(block)
            owner = np.searchsorted(block.first, at, side="right") - 1 + block.rows.start
            self.sizes += np.bincount(owner, minlength=len(self.sizes))
            found.append((hashes, owner))
        hashes, owner = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((owner, hashes))
        self.hashes, self.owner = hashes[order], owner[order]
        self.keys, key = np.unique(self.hashes, return_inverse=True)
        #: How often each template has each bigram.
        self.times = np.zeros((len(self.names), len(self.keys)), np.int64)
        np.add.at(self.times, (self.owner, key), 1)


def _best(unit: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, templates: _Templates, least: float):
    """Of each unit (a line or a text), the most alike template and its likeness; unit: of each bigram, in order."""
    n_units, n_templates = len(sizes), len(templates.names)
    inside = np.isin(hashes, templates.hashes)
    unit, hashes = unit[inside], hashes[inside]
    # A bigram counts as often as both have it: the i-th one of a unit meets the i-th one of a template.
    order = np.lexsort((hashes, unit))
    unit, hashes = unit[order], hashes[order]
    new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (unit[1:] != unit[:-1]))) if len(unit) else inside[:0]
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(unit)))
    unit, hashes = unit[starts], hashes[starts]
    keys = np.searchsorted(templates.keys, hashes)
    score, best = np.zeros(n_units), np.full(n_units, -1)
    for t in range(n_templates):
        size = templates.sizes[t]
        fits = np.flatnonzero((2 * np.minimum(sizes, size) >= least * (sizes + size))[unit])
        common = np.bincount(unit[fits], np.minimum(counts[fits], templates.times[t][keys[fits]]), n_units)
        dice = 2 * common / np.maximum(1, sizes + size)
        better = (dice >= least) & (dice > score)
        score[better], best[better] = dice[better], t
    return score, best


def _windows(doc: np.ndarray, place: np.ndarray, keys: np.ndarray, templates: _Templates, least: float):
    """The best of neighbouring windows that are alike enough: template, first and last bigram (exclusive), common bigrams.

    doc: of each bigram, in order; place and keys: of the bigrams that any template has."""
    for t, size in enumerate(templates.sizes.tolist()):
        need = max(1, int(np.ceil(least * size - 1e-9)))
        known = templates.times[t][keys] > 0
        x, key = place[known], keys[known]
        if len(x) < need:
            continue
        # Enough of the template's bigrams within its size, repeated ones included: no window is alike without that.
        first, last = x[: len(x) - need + 1], x[need - 1:]
        near = (last - first < size) & (doc[first] == doc[last])
        if not near.any():
            continue
        hopeful = np.isin(doc[x], doc[first[near]])
        x, key = x[hopeful], key[hopeful]
        # A bigram counts as often as the template has it: the one so many places before must lie outside the window.
        order = np.lexsort((x, key, doc[x]))
        x, key = x[order], key[order]
        earlier = np.arange(len(x)) - templates.times[t][key]
        same = (earlier >= 0) & (key[earlier] == key) & (doc[x[earlier]] == doc[x])
        start = np.searchsorted(doc, doc[x])
        low = np.maximum(np.maximum(np.where(same, x[earlier], -1), x - size) + 1, start)
        high = np.minimum(x, np.searchsorted(doc, doc[x], side="right") - size)
        low, high = low[low <= high], high[low <= high]
        common = np.cumsum(np.bincount(low, minlength=len(doc) + 1) - np.bincount(high + 1, minlength=len(doc) + 1))
        alike = np.flatnonzero(common >= need)
        if len(alike):
            for run in np.split(alike, np.flatnonzero((np.diff(alike) > 1) | (np.diff(doc[alike]) > 0)) + 1):
                at = int(run[np.argmax(common[run])])
                yield t, at, at + size, int(common[at])


def _strongest(hits: list, keys: np.ndarray, templates: _Templates) -> list:
    """Hits without those whose words are mostly explained by a stronger one of another licence.

    hits: (template, first, last, common, likeness); keys: of each bigram, -1 if no template has it."""
    kept: list = []
    for hit in sorted(hits, key=lambda h: (-h[3], -h[4], h[0])):
        t, first, last = hit[:3]
        for other, start, end, *_ in kept:
            inside = keys[max(first, start): min(last, end)]
            if templates.names[other] != templates.names[t] and 2 * np.count_nonzero(
                    templates.times[other][inside[inside >= 0]]) > last - first:
                break
        else:
            kept.append(hit)
    return kept


def _scan(templates: dict[str, list[str]], least: float):
    def run(batches):
        known = _Templates(templates)
        for batch in batches:
            score = np.zeros(batch.num_rows)
            found: list[set[str]] = [set() for _ in range(batch.num_rows)]
            for block in word_blocks(batch.column("text"), lower=True, punctuation=False):
                at, hashes = _bigrams(block)
                if not len(at):
                    continue
                doc = np.searchsorted(block.first, at, side="right") - 1
                keys = np.minimum(np.searchsorted(known.keys, hashes), len(known.keys) - 1)
                keys[known.keys[keys] != hashes] = -1
                hits: dict[int, list] = {}
                place = np.flatnonzero(keys >= 0)
                for t, first, last, common in _windows(doc, place, keys[place], known, least):
                    hits.setdefault(int(doc[first]), []).append((t, first, last, common, common / int(known.sizes[t])))
                # Lines of different documents differ too; a bigram across a line break belongs to none.
                line = np.searchsorted(np.flatnonzero(block.data == ord("\n")), block.starts)
                start = np.zeros(len(line), bool)
                start[1:] = line[1:] != line[:-1]
                start[block.first[:-1][block.first[:-1] < len(line)]] = True
                unit = np.cumsum(start)
                within = np.flatnonzero(unit[at] == unit[at + 1])
                for units, own in ((unit[at][within], within), (doc, np.arange(len(doc)))):
                    if not len(units):
                        continue
                    _, begin, units, sizes = np.unique(units, return_index=True, return_inverse=True, return_counts=True)
                    likeness, best = _best(units, hashes[own], sizes, known, least)
                    for u in np.flatnonzero(best >= 0).tolist():
                        t, first, size = int(best[u]), int(own[begin[u]]), int(sizes[u])
                        common = round(likeness[u] * (size + int(known.sizes[t])) / 2)
                        hits.setdefault(int(doc[first]), []).append((t, first, first + size, common, likeness[u]))
                for d, of_doc in hits.items():
                    row = block.rows.start + d
                    for t, *_, likeness in _strongest(of_doc, keys, known):
                        found[row].add(known.names[t])
                        score[row] = max(score[row], likeness)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([sorted(x) for x in found], pa.list_(pa.string())), pa.array(score)],
                names=["doc_id", "licences", "likeness"])

    return run


def find_licences(docs: DataFrame, templates: dict[str, list[str]] | None = None, id_col: str = "doc_id",
                  text_col: str = "text", least: float = 0.8) -> DataFrame:
    """Licences whose notice or text stands anywhere in the document: doc_id, licences (sorted) and likeness.

    likeness is the highest Dice coefficient found, 0 where no notice reaches ``least``. templates: texts by licence, by default
    short notices and full texts. Of templates that are equally alike, the first listed counts. A null text has none. Every row gives one row, repeated ones too; other columns are
    ignored; no documents give no rows.
    """
    templates = all_templates() if templates is None else templates
    if not templates or any(len(re.findall(r"\w+", t)) < 2 for ts in templates.values() for t in ts):
        raise ValueError("templates need two or more words each")
    return map_arrow(docs.selectExpr(f"`{id_col}` as doc_id", f"`{text_col}` as text"), _scan(templates, least),
                     "doc_id long, licences array<string>, likeness double")


def licensed_documents(spark, tables_dir: str) -> DataFrame:
    """Licence notices in every row of the ``documents`` table."""
    return find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
