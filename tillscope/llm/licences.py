"""Licence recognition by known sentences.

Each text is cut into sentences, the sentences are normalised and looked up in
a table of known licence sentences, and the resulting identifier sequence is
matched against ordered rules.  The tables are small parameters; a document is
judged inside its own row, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscope.llm.texts import DOCUMENTS, scan_texts
from tillscope.sources.tables import read_table

# Known sentences (as published with each licence) and their identifiers.
SENTENCES = {
    "Released under the MIT License": "mit-notice",
    "Licensed under the MIT License": "mit-notice",
    "This project is licensed under the MIT License": "mit-notice",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions": "mit-grant",
    "The above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software": "mit-notice-kept",
    "Licensed under the Apache License, Version 2.0": "apache2-notice",
    "Licensed under the Apache License, Version 2.0 (the \"License\")": "apache2-notice",
    "you may not use this file except in compliance with the License": "apache2-compliance",
    "You may obtain a copy of the License at": "apache2-copy",
    "This work is licensed under the GNU General Public License, version 3": "gpl3-notice",
    "Licensed under the GNU General Public License, version 3": "gpl3-notice",
    "This program is free software": "gnu-free",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
    "the Free Software Foundation, either version 3 of the License, or (at your option) any later version":
        "gpl3-later",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
    "the Free Software Foundation, either version 2 of the License, or (at your option) any later version":
        "gpl2-later",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
    "the Free Software Foundation": "gnu-terms",
    "either version 3 of the License, or (at your option) any later version": "gpl3-either",
    "either version 2 of the License, or (at your option) any later version": "gpl2-either",
    "Licensed under CC BY-NC 4.0": "ccbync4-notice",
    "This work is licensed under CC BY-NC 4.0": "ccbync4-notice",
    "Licensed under CC BY 4.0": "ccby4-notice",
    "This work is licensed under CC BY 4.0": "ccby4-notice",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met": "bsd-grant",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer": "bsd-source",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution":
        "bsd-binary",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission": "bsd-endorse",
}

# Licence and the identifiers that must follow one another; longer rules win over their beginnings.
RULES = (
    ("MIT", ("mit-grant", "mit-notice-kept")),
    ("MIT", ("mit-notice",)),
    ("Apache-2.0", ("apache2-notice", "apache2-compliance", "apache2-copy")),
    ("Apache-2.0", ("apache2-notice",)),
    ("GPL-3.0-or-later", ("gnu-free", "gpl3-later")),
    ("GPL-2.0-or-later", ("gnu-free", "gpl2-later")),
    ("GPL-3.0-or-later", ("gnu-free", "gnu-terms", "gpl3-either")),
    ("GPL-2.0-or-later", ("gnu-free", "gnu-terms", "gpl2-either")),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("CC-BY-NC-4.0", ("ccbync4-notice",)),
    ("CC-BY-4.0", ("ccby4-notice",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
)
UNKNOWN = "unrecognised"

# A sentence ends at a full stop or blank line; a line that begins with a list or comment mark only may begin one.
_SENTENCE_END = re.compile(r"[.;:!?](?=\s|$)|\n(?=\s*\n)|(?P<line>\n)(?=\s*[-*\d#/;%])")
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
_LETTER = re.compile(r"[^\W\d_]")
# Licence texts name their own holder here.
_HOLDER = re.compile(r"^neither the name of .+? nor the names of (?:its )?contributors")
RESULT = "licence string, first_sentence int, last_sentence int, start int, end int, sentence_ids array<string>"


def normalised(sentence: str) -> str:
    """Lower-case words and numbers joined by single blanks; wrapping, punctuation and the holder's name don't count."""
    return _HOLDER.sub("neither the name of the copyright holder nor the names of its contributors",
                       " ".join(_WORD.findall(sentence.lower())))


def known_sentences(text: str, known: Mapping[str, str], longest: int) -> list[tuple[int, int, int, str]]:
    """(sentence number, start, end, identifier) of each known sentence of a text.

    A notice may follow a heading on the line above without a full stop, so each
    line of a sentence can also begin one.  Its own lines may begin with marks or
    numbers, as in a comment block, so it can run on over such lines.  Blank
    lines, list marks and comment marks alone are no sentences.
    """
    beginnings = {sentence.partition(" ")[0] for sentence in known}
    # Each end, and whether a known sentence can run on behind it.
    ends, start = [], 0
    for m in _SENTENCE_END.finditer(text):
        ends.append((m.end(), m["line"] is not None or not _WORD.search(text, start, m.end())))
        start = m.end()
    ends.append((len(text), False))

    def sentence_at(at: int, first: int) -> tuple[int, str] | None:
        for last in range(first, len(ends)):
            end, runs_on = ends[last]
            if end - at > longest:
                return None
            if name := known.get(normalised(text[at:end])):
                return last, name
            if not runs_on:
                return None
        return None

    found, start, number, piece = [], 0, 0, 0
    while piece < len(ends):
        end = ends[piece][0]
        if _LETTER.search(text, start, end):
            at = start
            while at < end:
                word = _WORD.search(text, at, end)
                if word and word[0].lower() in beginnings and (match := sentence_at(at, piece)):
                    piece, name = match
                    end = ends[piece][0]
                    found.append((number, at, end, name))
                    break
                if (newline := text.find("\n", at, end)) < 0:
                    break
                at = newline + 1
            number += 1
        start = end
        piece += 1
    return found


def match_rules(found: Sequence[tuple[int, int, int, str]],
                rules: Sequence[tuple[str, Sequence[str]]]) -> Iterator[tuple]:
    """Longest rule at each known sentence; a known sentence that begins no rule is reported as unrecognised."""
    at = 0
    while at < len(found):
        run = [found[at][3]]
        while at + len(run) < len(found) and found[at + len(run)][0] - found[at + len(run) - 1][0] == 1:
            run.append(found[at + len(run)][3])
        fits = [(len(ids), name) for name, ids in rules if tuple(run[:len(ids)]) == tuple(ids)]
        size, name = max(fits, default=(1, UNKNOWN), key=lambda fit: fit[0])
        part = found[at:at + size]
        yield name, part[0][0], part[-1][0], part[0][1], part[-1][2], [p[3] for p in part]
        at += size


def find_licences(docs: DataFrame, sentences: Mapping[str, str] = SENTENCES,
                  rules: Sequence[tuple[str, Sequence[str]]] = RULES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per licence mention: its name, sentence numbers, character span and sentence identifiers.

    Null and empty texts mention none.  Repeated rows are each reported; null
    ids stay null; an empty table gives an empty result.
    """
    known = {normalised(s): name for s, name in sentences.items()}
    longest = 2 * max(map(len, sentences), default=0)

    def scan(batches: Iterator[tuple[list, list]]) -> Iterator[list[tuple]]:
        for ids, texts in batches:
            yield [(doc_id, *mention) for doc_id, text in zip(ids, texts) if text
                   for mention in match_rules(known_sentences(text, known, longest), rules)]

    return scan_texts(docs, scan, RESULT, id_col, text_col)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence mention in the documents."""
    return find_licences(read_table(spark, data_dir, DOCUMENTS))
