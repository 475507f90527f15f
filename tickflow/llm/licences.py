"""Finding licences in texts through their rare words.

Licence notices are indexed by position: for each of a notice's rarest words, where it
stands.  A text looks up the licence words it holds, rarest first, and a notice is
present where several of them stand at the same distances as in the notice.  Names and
years filled into a notice shift the words after them, so distances may drift a little.
A place counts only if the notice's key phrases stand there word for word.

Names of licences are notices without room: all words must stand at their distances.
How rare a word is comes from the texts themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import tokens
from tickflow.llm.shared import fresh


class Notice(NamedTuple):
    """A licence's own words, and the phrases that must be among them."""

    label: str
    text: str
    keys: tuple[str, ...]


#: Common notices, in the words their licences ask to be used.
NOTICES = (
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the"
        " Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright"
        " notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        ("permission is hereby granted free of charge", "substantial portions of the software"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above"
        " copyright notice and this permission notice appear in all copies.",
        ("with or without fee is hereby granted",),
    ),
    Notice(
        "bsd-2-clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
        " Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in"
        " binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other"
        " materials provided with the distribution.",
        ("redistributions of source code must retain", "redistributions in binary form must reproduce"),
    ),
    Notice(
        "bsd-3-clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission.",
        ("endorse or promote products derived from this software",),
    ),
    Notice(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. You may obtain a copy of the License"
        " at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is"
        " distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        ("not use this file except in compliance with the license",),
    ),
    Notice("apache-2.0", "Apache License, Version 2.0", ("apache license version 2 0",)),
    Notice(
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version.",
        ("under the terms of the gnu general public license",),
    ),
    Notice("gpl-2.0", "GNU General Public License, version 2", ("gnu general public license version 2",)),
    Notice("gpl-3.0", "GNU General Public License, version 3", ("gnu general public license version 3",)),
    Notice("lgpl", "GNU Lesser General Public License", ("gnu lesser general public license",)),
    Notice("agpl", "GNU Affero General Public License", ("gnu affero general public license",)),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can"
        " obtain one at http://mozilla.org/MPL/2.0/.",
        ("mozilla public license v 2 0",),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute"
        " this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        ("free and unencumbered software released into the public domain",),
    ),
    Notice("cc-by", "licensed under a Creative Commons Attribution International License", ("creative commons attribution",)),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike", ("creative commons attribution sharealike",)),
    Notice("cc-by-sa", "CC BY-SA", ("cc by sa",)),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial", ("creative commons attribution noncommercial",)),
    Notice("cc-by-nc", "CC BY-NC", ("cc by nc",)),
    Notice("cc-by-nd", "CC BY-ND", ("cc by nd",)),
    Notice("cc0-1.0", "CC0 1.0 Universal", ("cc0 1 0",)),
)

#: Names that stand for a licence wherever their words follow each other.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Rarest words of a notice that are looked up.
RAREST = 12
#: Share of them that must stand at their distances.
LEAST_SHARE = 0.6
#: Words that filled-in names and years may shift the rest of a notice by.
DRIFT = 16

FOUND = "struct<n_words: long, names: array<struct<label: string, word: long>>, notices: array<struct<label: string, word: long, share: double>>>"


def split(text: str) -> list[str]:
    """Lower-cased words of a phrase, by the rule that texts are split by."""
    low = "".join(c.lower() if c.isascii() else c for c in text)
    return "".join(c if c.isalnum() or not c.isascii() else " " for c in low).split()


def _hashes(words: list[str]) -> np.ndarray:
    return tokens.words(pa.array([" ".join(words)]), tokens.SIGNS).hashes


class Index:
    """Where the words of names and notices stand, and which of a notice's words are rarest."""

    def __init__(self, notices: tuple[Notice, ...], names: dict[str, str], seen: dict[str, int] | None = None):
        self.notices = [(n, split(n.text)) for n in notices]
        self.names = [(label, tuple(split(phrase))) for phrase, label in names.items()]
        phrases = {tuple(split(k)) for n in notices for k in n.keys} | {words for _, words in self.names}
        self.words = sorted({w for _, words in self.notices for w in words} | {w for p in phrases for w in p})
        number = {w: i for i, w in enumerate(self.words)}
        hashes = _hashes(self.words)
        self.order = np.argsort(hashes)
        self.sorted = hashes[self.order]
        # A word is the rarer the fewer texts hold it; words as rare as each other go by length.
        common = lambda w: ((seen or {}).get(w, 0), -len(w), w)
        self.phrases = {p: (min(range(len(p)), key=lambda i: common(p[i])), [number[w] for w in p]) for p in phrases}
        self.postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.looked_up = []
        for i, (_, words) in enumerate(self.notices):
            rarest = sorted(set(words), key=common)[:RAREST]
            self.looked_up.append(len(rarest))
            for place, word in enumerate(words):
                if word in rarest:
                    self.postings[number[word]].append((i, place))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each licence word, -1 for other words."""
        at = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        return np.where(self.sorted[at] == hashes, self.order[at], -1)

    def places(self, phrase: tuple[str, ...], numbers: np.ndarray, where: dict[int, np.ndarray], text: np.ndarray) -> np.ndarray:
        """Where a phrase starts: at its rarest word's places, if the others stand at their distances in the same text."""
        rarest, words = self.phrases[phrase]
        starts = where.get(words[rarest], np.zeros(0, np.int64)) - rarest
        starts = starts[(starts >= 0) & (starts + len(words) <= len(numbers))]
        starts = starts[text[starts] == text[starts + len(words) - 1]]
        for distance, word in enumerate(words):
            starts = starts[numbers[starts + distance] == word]
        return starts

    def find(self, column: pa.Array) -> tuple[np.ndarray, list, list]:
        """Words per text, and (text, label, word, share) of all names and notices."""
        found = tokens.words(column, tokens.SIGNS)
        numbers, text = self.numbers(found.hashes), np.repeat(np.arange(len(column)), np.diff(found.first))
        held = np.flatnonzero(numbers >= 0)
        held = held[np.argsort(numbers[held], kind="stable")]
        kinds, begins = np.unique(numbers[held], return_index=True)
        where = dict(zip(kinds.tolist(), np.split(held, begins[1:])))
        phrases = {p: self.places(p, numbers, where, text) for p in self.phrases}
        first = found.first
        names = [(int(text[s]), label, int(s - first[text[s]])) for label, words in self.names for s in phrases[words]]

        votes: dict[int, list[np.ndarray]] = defaultdict(list)
        for word, at in where.items():
            for notice, place in self.postings.get(word, ()):
                votes[notice].append(np.stack((text[at], at - first[text[at]] - place, np.full(len(at), word))))
        best: dict[tuple[int, str, int], float] = {}
        for notice, parts in votes.items():
            entry, words = self.notices[notice]
            keys = [phrases[tuple(split(k))] for k in entry.keys]
            if not all(map(len, keys)):
                continue
            of, start, word = np.concatenate(parts, axis=1)
            # Starts within ``DRIFT`` of each other share one of two overlapping ranges.
            ranges = np.concatenate((start // (2 * DRIFT) * 2, (start + DRIFT) // (2 * DRIFT) * 2 + 1))
            distinct = np.unique(np.stack((np.tile(of, 2), ranges, np.tile(word, 2))), axis=1)
            (of, ranges), rare = np.unique(distinct[:2], axis=1, return_counts=True)
            share = rare / self.looked_up[notice]
            enough = share >= LEAST_SHARE
            of, ranges, share = of[enough], ranges[enough], share[enough]
            begin = first[of] + ranges // 2 * 2 * DRIFT - DRIFT * (ranges % 2)
            end = np.minimum(begin + 3 * DRIFT + len(words), first[of + 1])
            # The first place of every key phrase within the range, or the range's end if it has none.
            at = np.stack([np.append(k, first[-1])[np.searchsorted(k, np.maximum(begin, first[of]))] for k in keys])
            here = (at < end).all(axis=0)
            for i, place, s in zip(of[here].tolist(), (at.min(axis=0) - first[of])[here].tolist(), share[here].tolist()):
                key = (i, entry.label, place)
                best[key] = max(s, best.get(key, 0.0))
        notices = [(*key, s) for key, s in best.items()]
        return np.diff(first), names, notices


def texts_with_word(docs: DataFrame, text_column: str, notices: tuple[Notice, ...], names: dict[str, str]) -> dict[str, int]:
    """How many texts hold each licence word: one row per licence word reaches the driver."""
    index = Index(notices, names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.words), np.int64)
        for batch in batches:
            for part in tokens.parts(batch, text_column):
                found = tokens.words(part.column(text_column), tokens.SIGNS)
                numbers, text = index.numbers(found.hashes), np.repeat(np.arange(part.num_rows), np.diff(found.first))
                pairs = np.unique(text[numbers >= 0] * len(total) + numbers[numbers >= 0])
                total += np.bincount(pairs % len(total), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(index.words), pa.array(total)], ["word", "n"])

    sums = docs.select(text_column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in sums.collect()}


def with_licences(docs: DataFrame, text_column: str = "text", found_column: str = "licences", notices: tuple[Notice, ...] = NOTICES, names: dict[str, str] = NAMES) -> DataFrame:
    """Add a struct of what each whole text holds: ``n_words``, ``names`` and ``notices``.

    ``names`` lists every place of a licence name (label, number of its first word), and
    ``notices`` every notice (label, first word of its first key phrase, share of its
    rarest words that stand at their distances).  A null, empty or wordless text has empty
    lists.  An existing column named
    ``found_column`` is replaced.
    """
    docs = docs.drop(found_column)
    index = Index(notices, names, texts_with_word(docs, text_column, notices, names))
    kind = pa.struct([("n_words", pa.int64()), ("names", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))), ("notices", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("share", pa.float64())])))])

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for part in tokens.parts(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            n_words, names, notices = index.find(part.column("text"))
            found = [{"n_words": n, "names": [], "notices": []} for n in n_words.tolist()]
            for i, label, word in names:
                found[i]["names"].append({"label": label, "word": word})
            for i, label, word, share in notices:
                found[i]["notices"].append({"label": label, "word": word, "share": share})
            rows += found
        return pa.array(rows, kind)

    return docs.withColumn(found_column, find(F.col(text_column)))


#: Score of a text that only names a licence.
NAME_SCORE = 0.5


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices of every document; the score is the best notice's share, or less for a bare name."""
    found = fresh("found", ["doc_id", "text"])
    docs = with_licences(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), found_column=found)
    names, notices = F.col(f"{found}.names"), F.col(f"{found}.notices")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return docs.select(
        "doc_id",
        F.col(f"{found}.n_words"),
        F.size(names).cast("long").alias("n_base"),
        F.array_min(names["word"]).alias("first_word"),
        F.array_max(names["word"]).alias("last_word"),
        joined(names["label"]).alias("base_labels"),
        joined(F.concat(names["label"], notices["label"])).alias("labels"),
        F.greatest(F.when(F.size(names) > 0, NAME_SCORE).otherwise(0.0), F.coalesce(F.array_max(notices["share"]), F.lit(0.0))).alias("score"),
    )
