"""License notices by conditional compression.

Around every word that hints at a license, the stretch closest to each template is
looked up.  A template is confirmed by the words that tell licenses apart, so that near
names (BY and BY-NC, GPL and LGPL) do not mix, while at most a third of its words may
be others.  Among the confirmed ones the likeliest license is that of the template
which saves most when the stretch is compressed with it as raw zstandard dictionary.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Licenses that notices refer to by name; ``#`` stands for any number.
NAMES = [
    ("MIT", "the MIT License"),
    ("Apache", "the Apache License, Version #"),
    ("GPL", "the GNU General Public License, version #"),
    ("LGPL", "the GNU Lesser General Public License, version #"),
    ("AGPL", "the GNU Affero General Public License, version #"),
    ("BSD", "the BSD License"),
    ("MPL", "the Mozilla Public License, v. #"),
    *((f"CC-{code}", f"CC {code} #") for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")),
    ("CC-BY", "a Creative Commons Attribution # International License"),
    ("CC-BY-SA", "a Creative Commons Attribution-ShareAlike # International License"),
    ("CC-BY-ND", "a Creative Commons Attribution-NoDerivatives # International License"),
    ("CC-BY-NC", "a Creative Commons Attribution-NonCommercial # International License"),
    ("CC-BY-NC-SA", "a Creative Commons Attribution-NonCommercial-ShareAlike # International License"),
    ("CC-BY-NC-ND", "a Creative Commons Attribution-NonCommercial-NoDerivatives # International License"),
]

_FREE = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License "
         "as published by the Free Software Foundation, either version # of the License")

#: Wording of common notices, by SPDX identifier or family.
TEMPLATES = [
    *((license, f"under {name}") for license, name in NAMES),
    *((license, f"under the terms of {name}") for license, name in NAMES),
    *((license, f"or {name}") for license, name in NAMES),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("Apache", "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-#"),
    ("GPL", _FREE.format("program", "General Public")),
    ("LGPL", _FREE.format("library", "Lesser General Public")),
    ("AGPL", _FREE.format("program", "Affero General Public")),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. #."),
    ("CC0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("proprietary", "Copyright # All rights reserved."),
    ("proprietary", "All rights reserved."),
]

#: Words that make a variant of a license, also right after the rest of its name.
VARIANTS = {"lesser", "affero", "nc", "nd", "sa", "noncommercial", "noderivatives", "sharealike"}

#: Words that tell licenses apart: a notice has exactly those of its template.
TELLING = VARIANTS | {"mit", "apache", "gnu", "bsd", "mozilla", "cc", "creative"}

#: Words that a notice must have if its template does.
NAMING = TELLING | {"under", "or", "attribution", "all", "rights", "reserved"}

#: Hints at a license, each a single word, because a notice may be wrapped anywhere.
CUES = r"(?i)licen[sc]e|copyright|\(c\)|©|reserved|hereby|redistribution|\bcc\b"

NOTICE = "struct<license:string,notice:string,version:string,start:long,saved:int,different_words:int>"

WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")


def _plain(word: str) -> str:
    return "#" if word[0].isdigit() else word.lower().replace("licence", "license")


@cache
def _templates() -> list[tuple[str, list[str], set[str]]]:
    """Of every template: license, words, and those that its notices must have."""
    split = [(license, [_plain(w) for w in WORD.findall(text.replace("#", "0"))]) for license, text in TEMPLATES]
    return [(license, words, NAMING.intersection(words)) for license, words in split]


@cache
def _compressor(template: int | None) -> zstandard.ZstdCompressor:
    """With a template as dictionary, or with none."""
    options = {"level": 19, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if template is not None:
        content = " ".join(_templates()[template][1]).encode().rjust(8)
        options["dict_data"] = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(**options)


def closest_stretch(template: list[str], words: list[str], at: int) -> tuple[int, int, int]:
    """(different words, start, end) of the stretch of ``words`` over position ``at`` that
    takes the fewest words to add, drop or change to become the template."""
    before = [(0, -j) for j in range(len(words) + 1)]
    for i, x in enumerate(template, 1):
        row = [(i, 0)]
        for j, y in enumerate(words, 1):
            (d, s), (up, t), (left, u) = before[j - 1], before[j], row[-1]
            row.append(min((d + (x != y), s), (up + 1, t), (left + 1, u)))
        before = row
    return min(((d, -s, j) for j, (d, s) in enumerate(before) if -s <= at < j), default=(len(template), at, at))


def match_at(words: list[str], at: int, begin: int = 0) -> tuple[str, int, int, int, int] | None:
    """(license, bytes saved, different words, start, end) of the notice over word ``at``
    that starts at ``begin`` or later, or None where no template is confirmed."""
    confirmed = []
    around = set(words[max(begin, at - 64) : at + 64])  # no notice is longer
    for i, (_, wanted, naming) in enumerate(_templates()):
        allowed = len(wanted) // 3
        if not naming <= around or sum(w not in around for w in wanted) > allowed:
            continue
        left = max(begin, at - len(wanted) - allowed)
        different, start, end = closest_stretch(wanted, words[left : at + len(wanted) + allowed], at - left)
        start, end = start + left, end + left
        variant = end
        while variant < len(words) and words[variant] in VARIANTS:
            variant += 1
        if different <= allowed and naming <= set(words[start:end]) and TELLING.intersection(words[start:variant]) <= naming:
            confirmed.append((i, different, start, end))
    if not confirmed:
        return None
    block = " ".join(words[min(c[2] for c in confirmed) : max(c[3] for c in confirmed)]).encode()
    alone = len(_compressor(None).compress(block))
    saved, different, i, start, end = min(
        (len(_compressor(i).compress(block)) - alone, different, i, start, end) for i, different, start, end in confirmed)
    return _templates()[i][0], -saved, different, start, end


def find_notices(text: str) -> list[dict]:
    """The license notices of a whole text, in order.

    A notice may be wrapped over lines and sentences, with comment marks between its
    words.  It is returned from the start of its first line or sentence to the end of its
    last; the full stop inside a version number ends none.
    """
    found = []
    spans = [(m.start(), m.end()) for m in WORD.finditer(text)]
    words = [_plain(text[a:b]) for a, b in spans]
    edges = [0, *(m.end() for m in re.finditer(r"\n|[.!?](?=\s+[^\Wa-z\d_])", text)), len(text)]
    after = 0
    for cue in re.finditer(CUES, text):
        at = bisect_right(spans, (cue.end(), 0)) - 1
        if at < after or not (match := match_at(words, at, after)):
            continue
        license, saved, different, start, after = match
        version = next((text[a:b] for a, b in spans[start:after] if text[a].isdigit()), None)
        begin = edges[bisect_right(edges, spans[start][0]) - 1]
        notice = text[begin : edges[bisect_left(edges, spans[after - 1][1])]]
        found.append({"license": license, "notice": notice.strip(), "version": version,
                      "start": begin + len(notice) - len(notice.lstrip()), "saved": saved, "different_words": different})
    return found


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per notice found in ``docs`` (doc_id, text): ``doc_id``, ``license``,
    ``notice`` (its text), ``version``, ``start`` (character offset), ``saved`` (bytes)
    and ``different_words``.  Null and empty texts have none; repeated rows repeat theirs."""

    @F.arrow_udf(f"array<{NOTICE}>")
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("notice", pa.string()), ("version", pa.string()),
                                   ("start", pa.int64()), ("saved", pa.int32()), ("different_words", pa.int32())]))
        for column in columns:
            cued = pc.match_substring_regex(column, CUES).fill_null(False)
            yield pa.array([find_notices(t.as_py()) if cue.as_py() else [] for t, cue in zip(column, cued, strict=True)], kind)

    return docs.select("doc_id", F.explode(scan("text")).alias("n")).select("doc_id", "n.*")
