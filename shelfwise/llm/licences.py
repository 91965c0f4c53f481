"""Finds the licence of every file in a tree: its own, or that of the nearest directory above it.

A file that names its licence by an SPDX header has that one. Otherwise templates
are laid over the text at every word, each over as many words as it has itself, and
compared by the cosine of TF-IDF weights. So a statement is found wherever it stands
in a whole licence text or a long line. A file without a statement of its own
takes over the licence of the closest directory that has a licence file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

#: Usual statements, headings and opening words of licences: SPDX identifier, text, and the words that no match may lack.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004", "apache 2"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 terms and conditions for use, reproduction, and distribution", "apache 2"),
    ("MIT", "Released under the MIT License", "mit"),
    ("MIT", "MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission granted person"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3", "gnu general 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007", "gnu general 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007. Everyone is permitted to copy and distribute verbatim copies", "gnu general 3"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991", "gnu general 2"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999", "gnu lesser 2 1"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007", "gnu lesser 3"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007", "gnu affero 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license", "bsd-style"),
    ("BSD-2-Clause", "and/or other materials provided with the distribution. This software is provided by the copyright holders and contributors",
     "materials distribution software holders"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla 2"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0", "cc by 4"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License", "creative attribution 4"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License", "creative attribution 4"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0", "cc by-nc 4"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License", "creative attribution-noncommercial 4"),
]

#: Lines that hold one of these are compared, with the lines beside them, as statements are often wrapped.
STATEMENT = "licen[cs]e|copyright|permission|redistribution"
STATEMENT_LINES = rf"(?im)^(?:[^\n]*+\n)?[^\n]*(?:{STATEMENT})[^\n]*+(?:\n[^\n]*+)?"

#: A file is compared as a whole if its name begins with one of these.
LICENCE_FILE = "(?i)^(licen[cs]e|copying)([^a-z]|$)"

#: A header with a licence identifier, or several joined by operators.
_IDENTIFIER = r"\(*[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?\)*"
SPDX = re.compile(rf"spdx-license-identifier:[ \t]*({_IDENTIFIER}(?:[ \t]+(?:and|or|with)[ \t]+{_IDENTIFIER})*)", re.IGNORECASE)

#: Least cosine of a match.
LEAST = 0.6

#: Words compared at once, and places at once for the exact cosine; they bound memory.
WORDS, PLACES = 1 << 18, 1 << 12


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}-]+"), lambda w: w != "")


def _word_list(text: str) -> list[str]:
    return re.findall(r"(?:[^\W_]|-)+", text.lower())


class Matcher:
    """Templates with TF-IDF weights.

    A word outside the templates has no known frequency and counts as one that no file holds.
    """

    def __init__(self, files: dict[str, int], total: int):
        self.templates = [(name, _word_list(text), needed.split()) for name, text, needed in TEMPLATES]
        known = sorted({word for _, words, _ in self.templates for word in words})
        self.numbers = {word: i for i, word in enumerate(known)}
        self.squares = (np.log((1 + total) / (1 + np.array([files.get(word, 0) for word in known]))) + 1) ** 2
        self.unknown = (np.log(1 + total) + 1) ** 2
        self.longest = max(len(words) for _, words, _ in self.templates)

    def best(self, texts: list[str]) -> list[tuple[float, int, str] | None]:
        """Per text the most similar template: cosine, number of words and licence."""
        numbers = dict(self.numbers)
        ids, starts = [], []
        for text in texts:
            starts.append(len(ids))
            ids += [numbers.setdefault(word, len(numbers)) for word in _word_list(text)]
            ids += [-1] * self.longest  # no word: a template may reach over the end
        ids, starts = np.array(ids, dtype=np.int64), np.array(starts)
        squares = np.concatenate((self.squares, np.full(len(numbers) - len(self.squares), self.unknown), [0.0]))  # the last is for -1
        norms = np.concatenate(([0.0], np.cumsum(squares[ids])))
        out: list[tuple[float, int, str] | None] = [None] * len(texts)
        for licence, words, needed in self.templates:
            n, expected = len(words), np.zeros(len(squares))
            np.add.at(expected, [numbers[word] for word in words], 1)
            length = np.sqrt((expected ** 2 * squares).sum())
            common = np.concatenate(([0.0], np.cumsum((expected * squares)[ids])))
            # a repeated word only adds to the length of a passage, so this bounds the cosine
            bound = (common[n:] - common[:-n]) / length / np.sqrt(np.maximum(norms[n:] - norms[:-n], 1))
            places = np.flatnonzero((bound >= LEAST - 1e-6) & (ids[:len(bound)] >= 0))  # none begins between texts
            for lo in range(0, len(places), PLACES):
                at = places[lo:lo + PLACES]
                passage = ids[at[:, None] + np.arange(n)]
                same = (passage[:, :, None] == passage[:, None, :]).sum(axis=2)
                cosine = (expected * squares)[passage].sum(axis=1) / length / np.sqrt((same * squares[passage]).sum(axis=1))
                cosine[~np.all([(passage == numbers[word]).any(axis=1) for word in needed], axis=0)] = 0
                good = np.flatnonzero(cosine >= LEAST)
                for text, value in zip((np.searchsorted(starts, at[good], side="right") - 1).tolist(), cosine[good].tolist()):
                    found = (round(min(value, 1.0), 9), n, licence)
                    if out[text] is None or found > out[text]:
                        out[text] = found
        return out

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (path, is_file, text) to rows (path, is_file, similarity, words, licence) of those with a statement."""
        def matched(rows: list[tuple]) -> pa.RecordBatch:
            found = [(path, is_file, 1.0, self.longest + 1, max(named)) for path, is_file, text in rows if (named := SPDX.findall(text))]
            rest = [row for row in rows if not SPDX.search(row[2])]
            found += [(*row[:2], *best) for row, best in zip(rest, self.best([row[2] for row in rest])) if best] if rest else []
            return pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in found], kind) for i, kind in enumerate(
                    (pa.string(), pa.bool_(), pa.float64(), pa.int64(), pa.string()))],
                names=["path", "is_file", "similarity", "words", "licence"])

        for batch in batches:
            rows, size = [], 0
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append(row)
                size += len(row[2]) // 5 + self.longest
                if size >= WORDS:
                    yield matched(rows)
                    rows, size = [], 0
            if rows:
                yield matched(rows)


def matched_licences(files: DataFrame) -> DataFrame:
    """Per path with a licence statement: licence, similarity and whether the file is a licence file."""
    known = sorted({word for _, text, _ in TEMPLATES for word in _word_list(text)})
    is_file = F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE)
    read = reliable_checkpoint(files.where("path is not null").select(
        "path", is_file.alias("is_file"), F.array_intersect(_words(F.col("text")), F.lit(known)).alias("known"),
        F.when(is_file, F.col("text")).otherwise(
            F.array_join(F.regexp_extract_all("text", F.lit(STATEMENT_LINES), F.lit(0)), "\n")).alias("text")))
    frequencies = read.select(F.explode("known").alias("word")).groupBy("word").count()  # one row a word of the templates
    matcher = Matcher(dict(frequencies.collect()), read.count())
    return read.where("text <> ''").select("path", "is_file", "text").mapInArrow(
        matcher.run, "path string, is_file boolean, similarity double, words long, licence string").groupBy("path").agg(
        F.max(F.struct("similarity", "words", "licence", "is_file")).alias("best")).select("path", "best.*")


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def find_licences(files: DataFrame) -> DataFrame:
    """Rows (path, licence, similarity, source) for all distinct paths of ``files`` (``path``, ``text``).

    ``source`` is the path itself, or the directory whose licence file applies;
    licence, similarity and source are null where none does. Null paths are left
    out. Of several statements the most similar counts, then the longest, then the last by name.
    """
    matched = reliable_checkpoint(matched_licences(files))
    directories = matched.where("is_file").groupBy(_directory(F.col("path")).alias("source")).agg(
        F.max(F.struct("similarity", "words", "licence")).alias("above"))
    paths = files.where("path is not null").select("path").distinct().withColumn("directory", _directory(F.col("path")))
    parts = F.split("directory", "/")
    ancestors = paths.select("directory").distinct().withColumn("source", F.explode(F.concat(F.array(F.lit("")), F.transform(
        parts, lambda _, i: F.array_join(F.slice(parts, 1, i + 1), "/"))))).distinct()
    nearest = ancestors.join(directories, "source").groupBy("directory").agg(
        F.max_by(F.struct("source", "above"), F.length("source")).alias("near"))
    found = paths.join(matched, "path", "left").join(nearest, "directory", "left")
    own = F.col("licence").isNotNull()
    return found.select(
        "path", F.coalesce("licence", "near.above.licence").alias("licence"),
        F.coalesce("similarity", "near.above.similarity").alias("similarity"),
        F.when(own, F.col("path")).otherwise(F.col("near.source")).alias("source"))
