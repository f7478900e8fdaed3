"""Scans documents for licence notices by comparing their passages with templates.

A passage is a line, a paragraph, the whole text, or a window: as many words as a
template has, from any word pair on that the template has too.  So a notice is also
found inside a longer line, and in a comment block that wraps it.

Passages and templates are normalised to lower-cased words, and compared by the Dice
coefficient of their sets of word pairs: twice the number of shared pairs over the sum
of both sizes.  To reach a limit, a passage must share a certain number of pairs with
the template, and thus at least one of any choice of pairs that leaves out fewer than
that.  The longest pairs are chosen, which are rare, so most documents are done after
one look.  The others are compared with the templates of which they have enough pairs.

All work is done by Spark's own functions, within one pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .sketches import once
from .tables import read_corpus

MIN_SIMILARITY = 0.8

#: Versions of the Creative Commons licences with the word that follows the number.
CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}
CC_TERMS = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}


def creative_commons() -> Iterator[tuple[str, str]]:
    """The notices of every variant, and the sentence or heading by which its full text names itself."""
    for code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version, kind in CC_VERSIONS.items():
            name = "-".join(CC_TERMS[term] for term in code.split("-"))
            if version != "4.0":
                name = name.replace("NoDerivatives", "NoDerivs")
            if version == "1.0":
                name = name.replace("NonCommercial-NoDerivs", "NoDerivs-NonCommercial")
            texts = [f"Licensed under CC {code} {version}.",
                     f"This work is licensed under a Creative Commons {name} {version} {kind} License.",
                     f"Creative Commons {name} {version} {kind} License",
                     f"Creative Commons {name} {version} License"]
            if version == "4.0":
                texts.append("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
                             f"conditions of this Creative Commons {name} 4.0 International Public License (\"Public License\").")
            else:
                texts.append(f"Creative Commons Legal Code {name} {version}{' Unported' if version == '3.0' else ''}")
            yield from ((f"CC-{code}-{version}", text) for text in texts)


def gnu_header(work: str, name: str, version: str) -> str:
    """What the GNU licences ask to put at the beginning of each source file."""
    return (f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
            f"the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")


#: Notices as they are put on a work, by SPDX identifier where there is one.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met:"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-2.0", gnu_header("program", "General Public License", "2")),
    ("GPL-3.0", gnu_header("program", "General Public License", "3")),
    ("LGPL-2.0", gnu_header("library", "Library General Public License", "2")),
    ("LGPL-2.1", gnu_header("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", gnu_header("library", "Lesser General Public License", "3")),
    ("AGPL-3.0", gnu_header("program", "Affero General Public License", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    *creative_commons(),
    ("all rights reserved", "All rights reserved."),
]


def licence_texts() -> list[tuple[str, str]]:
    """The full texts of licences, by SPDX identifier."""
    return [(path.name.removesuffix(".txt"), path.read_text()) for path in sorted(Path(__file__).with_name("licence_texts").glob("*.txt"))]


def word_array(text: Column) -> Column:
    """Lower-cased words: runs of letters and digits."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), "")


def pair_hashes(words: Column) -> Column:
    """A hash for each two neighbouring words, in order; a single word is a pair of its own."""
    return F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, 2))))


def word_hashes(words: Column) -> Column:
    """The hash that each word has as a pair of its own."""
    return F.transform(words, lambda word: F.xxhash64(F.array(word)))


def constant(hashes: list[int]) -> Column:
    """A constant array, made from one string, as thousands of single constants would slow down planning."""
    return F.split(F.lit(",".join(map(str, hashes))), ",").cast("array<bigint>")


def template_arrays(spark: SparkSession, templates: list[tuple[str, str]], smallest_share: float) -> tuple[Column, Column, bool]:
    """The templates as one constant array, pairs of which any document with a notice has one, and whether a template is a single word.

    Each template has its ``licence``, its distinct ``pairs``, its number of ``words``, and
    how many pairs a passage must share with it at ``least``.
    """
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "i int, licence string, text string")
    rows = rows.select("i", "licence", word_array(F.col("text")).alias("words")).select("*", pair_hashes(F.col("words")).alias("hashes"))
    known, telling = [], set()
    rows = [row for row in sorted(rows.collect()) if row.words]
    for row in rows:
        length = {h: len("".join(row.words[i:i + 2])) for i, h in enumerate(row.hashes)}
        least = max(1, math.ceil(smallest_share * len(length) - 1e-9))
        telling.update(sorted(length, key=lambda h: (-length[h], h))[:len(length) - least + 1])
        known.append(F.struct(F.lit(row.licence).alias("licence"), constant(list(length)).alias("pairs"),
                              F.lit(len(row.words)).alias("words"), F.lit(least).alias("least")))
    return F.array(*known), constant(sorted(telling)), any(len(row.words) == 1 for row in rows)


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id`` and ``licences``: per licence found, its name and the best similarity of any passage, by name.

    Each line, paragraph and text counts for the template it resembles most, and for all
    of them in a tie; so do the windows that begin at the same word.  A text that is NULL
    or has no words has no licences.  Repeated rows are each reported.  ``templates``
    become a constant of the query; without them, all notices and full texts are looked
    for.  ``min_similarity`` is above 0.
    """
    smallest_share = min_similarity / (2 - min_similarity)  # of the larger set, for the limit to be within reach
    known, telling, single = template_arrays(
        docs.sparkSession, TEMPLATES + licence_texts() if templates is None else templates, smallest_share)
    nothing = F.array().cast("array<struct<similarity:double,licence:string>>")

    def best(candidates: Column, passage: Callable[[Column], Column]) -> Column:
        """The templates that come closest to their passage, if that is close enough."""
        scored = F.transform(candidates, lambda t: once(passage(t), lambda pairs: F.struct(
            (2 * F.size(F.array_intersect(pairs, t.pairs)) / (F.size(pairs) + F.size(t.pairs))).alias("similarity"), t.licence.alias("licence"))))
        good = F.filter(scored, lambda s: s.similarity >= min_similarity)
        return once(good, lambda g: F.filter(g, lambda s: s.similarity == F.array_max(g).similarity))

    def in_passage(text: Column, near: Column) -> Column:
        def compare(pairs: Column) -> Column:
            n = F.size(pairs)
            return best(F.filter(near, lambda t: (n >= t.least) & (F.size(t.pairs) >= smallest_share * n - 1e-9)), lambda t: pairs)
        return once(word_array(text), lambda words: once(F.array_distinct(pair_hashes(words)), compare))

    def in_windows(words: Column, hashes: Column, near: Column) -> Column:
        def starts(t: Column) -> Column:
            """Where the template's pairs stand, if enough of them follow within its length."""
            places = F.filter(F.sequence(F.lit(1), F.size(t.hashes)), lambda i: F.array_contains(t.pairs, F.get(t.hashes, i - 1)))
            return once(places, lambda p: F.filter(p, lambda at, i: F.get(p, i + t.least - 1) - at < t.length))

        near = F.transform(near, lambda t: F.struct(
            t.licence.alias("licence"), t.pairs.alias("pairs"), t.least.alias("least"), F.greatest(t.words - 1, F.lit(1)).alias("length"),
            F.when(t.words == 1, word_hashes(words)).otherwise(hashes).alias("hashes")))
        return once(near, lambda n: F.flatten(F.transform(F.array_distinct(F.flatten(F.transform(n, starts))), lambda at: best(
            F.filter(n, lambda t: F.array_contains(t.pairs, F.get(t.hashes, at - 1))),
            lambda t: F.array_distinct(F.slice(t.hashes, at, t.length))))))

    def search(text: Column, words: Column, hashes: Column, present: Column) -> Column:
        passages = F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, r"\n\s*\n"), F.array(text)))
        near = F.filter(known, lambda t: (F.size(present) >= t.least) & (F.size(F.array_intersect(present, t.pairs)) >= t.least))
        return once(near, lambda n: F.when(F.size(n) == 0, nothing).otherwise(
            F.concat(F.flatten(F.transform(passages, lambda p: in_passage(p, n))), in_windows(words, hashes, n))))

    def scan(words: Column, hashes: Column) -> Column:
        present = F.array_distinct(F.concat(hashes, word_hashes(words)) if single else hashes)
        return once(present, lambda p: F.when(F.arrays_overlap(p, telling), search(text, words, hashes, p)).otherwise(nothing))

    text = F.coalesce("text", F.lit(""))
    found = once(word_array(text), lambda words: once(pair_hashes(words), lambda hashes: scan(words, hashes)))
    closest = F.transform(F.array_sort(F.array_distinct(F.transform(F.col("found"), lambda f: f.licence))), lambda name: F.struct(
        name.alias("licence"), F.array_max(F.filter("found", lambda f: f.licence == name)).similarity.alias("similarity")))
    return docs.select("doc_id", found.alias("found")).select("doc_id", closest.alias("licences"))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices found in each document, and how close they come to their templates."""
    found = find_licenses(read_corpus(spark, root, "documents"))
    return found.select("doc_id", F.size("licences").cast("long").alias("n_licences"), "licences")
