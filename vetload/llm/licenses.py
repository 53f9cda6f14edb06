"""License notices in texts, found by compressing candidate blocks with each template.

A block that contains a notice shrinks more when the notice's wording is the compressor's
dictionary. Templates that save bytes are placed in the block word by word. Where several
fit the same words, the one that shrinks them most is reported, with its differences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor

#: Usual wordings of public license notices.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                      "and associated documentation files, to deal in the Software without restriction.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met:",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "all-rights-reserved": "All rights reserved.",
}
for _code, _kind in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    TEMPLATES[f"CC-{_code}-4.0"] = f"This work is licensed under a Creative Commons {_kind} 4.0 International License."
    TEMPLATES[f"CC-{_code}-4.0-short"] = f"Licensed under CC {_code} 4.0."
MAX_DIFFERENT = 0.2  # share of the template's words that may be worded otherwise
WORD = re.compile(r"(\w+(?:\.\w+)*)[^\w\s]*")  # a word and the punctuation after it


def marks(template: str) -> list[str]:
    """The longest words of a template, one more than may be worded otherwise: a notice has one of them."""
    words = WORD.findall(template.lower())
    return sorted(set(words), key=lambda w: (-len(w), w))[: int(MAX_DIFFERENT * len(words)) + 1]


def candidate_blocks(words: list[str], marked: set[str], reach: int) -> list[tuple[int, int]]:
    """Ranges of words that hold each mark with ``reach`` words before and after it."""
    blocks: list[tuple[int, int]] = []
    for at, word in enumerate(words):
        if word in marked and (not blocks or at + reach >= blocks[-1][1]):
            blocks.append((max(0, at - reach), at + 3 * reach))
    return blocks


def nearest_wording(own: list[str], found: list[str]) -> list[tuple[int, int, int]]:
    """For each end in ``found``: the fewest changed words of a notice that ends there, its first word, its end.

    Words before and after the notice don't count. A notice starts as early as it can.
    """
    column = [(i, 0) for i in range(len(own) + 1)]
    ends = []
    for end, word in enumerate(found, 1):
        before, column = column, [(0, end)]
        for i, wanted in enumerate(own):
            changed, first = before[i]
            column.append(min((changed + (word != wanted), first), (before[i + 1][0] + 1, before[i + 1][1]),
                              (column[i][0] + 1, column[i][1])))
        ends.append((*column[-1], end))
    return ends


def wording_differences(template: str, notice: str) -> list[str]:
    """The changes from template to notice, ignoring case and punctuation around words."""
    own, found = list(WORD.finditer(template.lower())), list(WORD.finditer(notice.lower()))
    steps = SequenceMatcher(None, [w[1] for w in own], [w[1] for w in found], autojunk=False).get_opcodes()
    return [f"{' '.join(w[0] for w in own[a:b])} -> {' '.join(w[0] for w in found[c:d])}" for kind, a, b, c, d in steps if kind != "equal"]


class _Template:
    """A template with its compressor; both sides are compressed as plain lower-case words."""

    plain = ZstdCompressor(level=3)

    def __init__(self, name: str, text: str):
        self.name, self.text = name, text
        self.words = WORD.findall(text.lower())
        self.marked = set(marks(text))
        self.most = int(MAX_DIFFERENT * len(self.words))
        self.primed = ZstdCompressor(level=3, dict_data=ZstdCompressionDict(" ".join(self.words).encode(), dict_type=DICT_TYPE_RAWCONTENT))

    def saved(self, words: list[str]) -> int:
        """By how many bytes the template shrinks the words."""
        raw = " ".join(words).encode()
        return len(self.plain.compress(raw)) - len(self.primed.compress(raw))

    def places(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """Changed words, end (negative) and first word of all that may be a notice; they may overlap."""
        for start, end in candidate_blocks(words, self.marked, len(self.words) + self.most):
            block = words[start:end]
            there = set(block)
            if sum(w in there for w in self.words) >= len(self.words) - self.most and self.saved(block) > 0:
                for changed, first, last in nearest_wording(self.words, block):
                    if changed <= self.most:
                        yield changed, -start - last, start + first


def _apart(ranked: list[tuple]) -> Iterator[tuple]:
    """Those that share no word with an earlier one; each ends with its end (negative), first word and template."""
    taken: set[int] = set()
    for one in ranked:
        end, first, _ = one[-3:]
        if taken.isdisjoint(range(first, -end)):
            taken.update(range(first, -end))
            yield one


def notices_in(text: str, templates: list[_Template]) -> list[tuple[int, str, int, list[str]]]:
    """Position, license, saved bytes and differences of each notice, in order.

    Where several templates fit the same words, the one that saves most bytes counts, then
    the one with fewest changed words.
    """
    found = list(WORD.finditer(text))
    words = [w[1].lower() for w in found]
    fitting = [(-t.saved(words[first:-end]), changed, t.name, end, first, t)
               for t in templates for changed, end, first, _ in _apart([(*place, t) for place in sorted(set(t.places(words)))])]
    out = []
    for saved, _, name, end, first, template in _apart(sorted(fitting, key=lambda x: x[:5])):
        notice = text[found[first].start() : found[-end - 1].end()]
        out.append((found[first].start(), name, -saved, wording_differences(template.text, notice)))
    return sorted(out)


def license_notices(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """One row per notice: the id, ``position`` (characters before it), ``license``,
    ``saved_bytes`` and ``differences`` (changes of wording, ignoring case).

    Texts without a notice, NULL and empty ones among them, have no rows; a repeated row
    has its notices repeated.
    """
    templates = dict(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [_Template(name, t) for name, t in templates.items()]
        a_mark = re.compile(rf"\b(?:{'|'.join(sorted(re.escape(m) for t in known for m in t.marked))})\b")
        for batch in batches:
            out = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if text and a_mark.search(text.lower()):
                    out += [(key, *notice) for notice in notices_in(text, known)]
            columns = list(zip(*out)) or [[]] * 5
            kinds = (batch.schema[0].type, pa.int64(), pa.string(), pa.int64(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             [id_col, "position", "license", "saved_bytes", "differences"])

    rows = df.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, position long, license string, "
                                "saved_bytes long, differences array<string>")
