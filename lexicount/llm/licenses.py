"""License notices in documents, found by conditional compression.

A block of text that repeats a known notice shrinks to almost nothing when the
compressor already holds that notice.  Around each word that licenses use, a block as
long as each template is compressed with the template as a raw dictionary.  Those that
save most are compared word by word, and the closest one names the license.  Only
words count, so line breaks and comment marks inside a notice make no difference.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.sources.tables import read_table

_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_CREATIVE_COMMONS = {
    "CC BY": "Attribution",
    "CC BY-SA": "Attribution-ShareAlike",
    "CC BY-NC": "Attribution-NonCommercial",
    "CC BY-ND": "Attribution-NoDerivatives",
    "CC BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "CC BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Customary wordings of common licenses; <n> stands for any version number.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version <n>.",
        "SPDX-License-Identifier: Apache-<n>",
    ],
    "MIT": [
        "Released under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "BSD": [
        "Released under the BSD License.",
        "SPDX-License-Identifier: BSD-<n>-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ],
    "ISC": [
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL": [
        "This work is subject to the terms of the Mozilla Public License, version <n>.",
        "SPDX-License-Identifier: MPL-<n>",
    ],
    "CC0": ["Dedicated to the public domain under CC0 <n>.", "SPDX-License-Identifier: CC0-<n>"],
    "Unlicense": ["This is free and unencumbered software released into the public domain.", "SPDX-License-Identifier: Unlicense"],
    **{
        name: [
            f"This work is licensed under the GNU {kind} Public License, version <n>.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public "
            "License as published by the Free Software Foundation, either version <n> of the License, or (at your option) any "
            "later version.",
            f"SPDX-License-Identifier: {name}-<n>-or-later",
        ]
        for name, kind in _GNU.items()
    },
    **{
        name: [
            f"Licensed under {name} <n>.",
            f"This work is licensed under a Creative Commons {kind} <n> International License.",
            f"SPDX-License-Identifier: {name.replace(' ', '-')}-<n>",
        ]
        for name, kind in _CREATIVE_COMMONS.items()
    },
}
CUE = r"(?i)licen[cs]|copyright|public domain|all rights reserved|warrant(y|ies)|permission|redistribut|free software"
WORD = re.compile(r"<n>|v?\d+(?:\.\d+)*(?!\w)|[^\W\d_]\w*(?:-[^\W\d_]\w*)*")
VERSION = re.compile(r"v?\d+(\.\d+)*")
LINE_BREAK = re.compile(r"\r\n|\r|\n")
SENTENCE_END = re.compile(r"[.!?](?=\s)|(?:\r\n|\r|\n)[ \t]*(?=[\r\n])")
# Words that may differ, and words ahead of a notice that deny it.
FILLER = {"a", "an", "the", "is", "are", "this", "work", "file", "text", "document", "released", "licensed", "distributed",
          "available", "under", "of", "terms", "subject", "to", "license", "licence", "version", "v", "<n>", "and", "or", "later",
          "or-later", "only", "clause", "international", "unported", "program", "library", "software"}
DENIALS = {"not", "never", "neither", "nor", "no", "isn", "aren", "wasn", "without"}
# One word in so many may differ in long notices, whatever it is.
WORDS_PER_CHANGE = 35


def words(text: str) -> list[str]:
    """Lower-case words of a notice, with version numbers as ``<n>``."""
    return ["<n>" if VERSION.fullmatch(w) else w for w in WORD.findall(text.lower())]


class Match(NamedTuple):
    """Where a template matches a block, and the words that differ."""

    start: int
    end: int
    differing: list[str]


def compare(block: Sequence[str], template: Sequence[str]) -> Match:
    """Word-by-word comparison; what the block has around the template does not count."""
    steps = SequenceMatcher(None, template, block, autojunk=False).get_opcodes()
    same = [(c, d) for kind, _, _, c, d in steps if kind == "equal"]
    if not same:
        return Match(0, 0, list(template))
    start, end = same[0][0], same[-1][1]
    differing = [w for kind, a, b, _, _ in steps if kind in ("delete", "replace") for w in template[a:b]]
    return Match(start, end, differing + [w for kind, _, _, c, d in steps if kind != "equal" for w in block[max(c, start) : min(d, end)]])


class NoticeFinder:
    """Finds the notices that known wordings describe."""

    def __init__(self, templates: Mapping[str, str | Sequence[str]]):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.templates = []
        for name, wordings in templates.items():
            for wording in [wordings] if isinstance(wordings, str) else wordings:
                template = words(wording)
                data = " ".join(template).encode()
                known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                primed = zstandard.ZstdCompressor(level=3, dict_data=known)
                self.templates.append((name, template, primed, len(self.plain.compress(data)) - len(primed.compress(data))))

    def find(self, text_words: Sequence[str], cue: int) -> tuple[str, float, Match] | None:
        """License, share of the possible saving, and match of the notice around word ``cue``."""
        ranked = []
        for i, (name, template, primed, possible) in enumerate(self.templates):
            first = max(0, cue - len(template))
            block = text_words[first : cue + len(template)]
            data = " ".join(block).encode()
            saved = len(self.plain.compress(data)) - len(primed.compress(data))
            if 2 * saved >= possible:
                ranked.append((-saved, i, first, block))
        matches = []
        for saved, i, first, block in sorted(ranked)[:8]:
            name, template, _, possible = self.templates[i]
            match = compare(block, template)
            changes = sum(w not in FILLER for w in match.differing)
            if changes <= len(template) // WORDS_PER_CHANGE and match.start <= cue - first < match.end:
                matches.append((changes, saved, name, -saved / possible, match._replace(start=match.start + first, end=match.end + first)))
        return min(matches)[2:] if matches else None


def notices(text: str, finder: NoticeFinder) -> Iterator[tuple[int, str, tuple[str, float, list[str]]]]:
    """Line number, wording and (license, saving, differing words) of each notice in a text."""
    places = [m.span() for m in WORD.finditer(text)]
    text_words = ["<n>" if VERSION.fullmatch(w) else w for w in (text[a:b].lower() for a, b in places)]
    starts, line_starts = [a for a, _ in places], [0, *(b.end() for b in LINE_BREAK.finditer(text))]
    done = 0
    for cue in re.finditer(CUE, text):
        at = bisect_right(starts, cue.start()) - 1
        if at < done or not (found := finder.find(text_words, at)):
            continue
        license_, saving, match = found
        done = match.end
        start, end = places[match.start][0], places[match.end - 1][1]
        ahead = text[places[max(0, match.start - 4)][0] : start]
        if DENIALS.isdisjoint(words(SENTENCE_END.split(ahead)[-1])):
            yield bisect_right(line_starts, start) - 1, text[start:end], (license_, saving, match.differing)


def find_licenses(
    docs: DataFrame, templates: Mapping[str, str | Sequence[str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """License notices of all texts: ``doc_id, line_no, license, saving, differing, notice``.

    One row per notice; ``line_no`` is the line it starts on.  ``templates`` has
    one or more wordings for each license.  A notice that its sentence denies is
    left out.  NULL and empty texts and texts without a notice give no rows;
    repeated rows give repeated results.
    """
    finder_templates = dict(templates)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(finder_templates)
        for batch in batches:
            found = [
                (doc_id, line, *hit, notice)
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                for line, notice, hit in notices(text, finder)
            ]
            if found:
                yield pd.DataFrame(found, columns=["doc_id", "line_no", "license", "saving", "differing", "notice"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, line_no int, license string, saving double, differing array<string>, notice string"
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.where(F.col("text").rlike(CUE)).mapInPandas(match, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
