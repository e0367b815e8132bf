"""Recognition of licences by their sentences.

Each sentence of a text is normalised and looked up among known licence
sentences. What remains of the text is the sequence of their identifiers, with a
gap wherever another sentence stands. Ordered rules, longest first, then turn
parts of that sequence into licences. Everything is one projection over the
documents, without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known licence sentences by identifier, as their licences write them.
SENTENCES = {
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "mit-notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ),
    "mit-as-is": (
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."
    ),
    "mit-liability": (
        "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
        "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE."
    ),
    "mit-name": "Released under the MIT License.",
    "mit-named": "Licensed under the MIT License.",
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "bsd-conditions": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-endorse": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission."
    ),
    "apache-name": "Licensed under the Apache License, Version 2.0.",
    "apache-file": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-use": "you may not use this file except in compliance with the License.",
    "gpl3-name": "This work is licensed under the GNU General Public License, version 3.",
    "gpl3-free": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "gpl2-free": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    ),
    "mpl2-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by-nd": "Licensed under CC BY-ND 4.0.",
    "cc-zero": "To the extent possible under law, the author has dedicated all copyright to this work to the public domain.",
}

#: Ordered sentences, by identifier, that make up a licence.
RULES = [
    (("mit-grant", "mit-notice", "mit-as-is", "mit-liability"), "MIT"),
    (("mit-name",), "MIT"),
    (("mit-named",), "MIT"),
    (("isc-grant",), "ISC"),
    (("bsd-conditions", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-conditions", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("apache-file", "apache-use"), "Apache-2.0"),
    (("apache-name",), "Apache-2.0"),
    (("gpl3-free",), "GPL-3.0-or-later"),
    (("gpl3-name",), "GPL-3.0-only"),
    (("gpl2-free",), "GPL-2.0-or-later"),
    (("mpl2-form",), "MPL-2.0"),
    (("cc-by",), "CC-BY-4.0"),
    (("cc-by-sa",), "CC-BY-SA-4.0"),
    (("cc-by-nc",), "CC-BY-NC-4.0"),
    (("cc-by-nd",), "CC-BY-ND-4.0"),
    (("cc-zero",), "CC0-1.0"),
]

#: The holder's name in the endorsement sentence, which may itself hold marks and line breaks.
_HOLDER = r"(?i)(\bneither[\s#*/]+the[\s#*/]+names?[\s#*/]+of[\s#*/]+)(?:(?!\bnor\b)[\s\S]){1,300}?([\s#*/]+nor[\s#*/]+the[\s#*/]+names[\s#*/]+of\b)"

# a sentence ends at a mark before white space, unless the mark belongs to an abbreviated version
_MARK = r"(?<=[.!?:;])(?<!\bv\.)\s+"


def _ends(sentences: dict[str, str]) -> str:
    """Where sentences end: at a mark, at an empty line, and before a line that begins as a known one does.

    Any other line break is taken as wrapped text.
    """
    begins = sorted({" ".join(text.split(" ")[:3]) for text in sentences.values()})
    return rf"{_MARK}|\n\s*\n|\n(?=[\s#*/]*(?:{'|'.join(map(re.escape, begins))}))"


def _split(text: Column, ends: str) -> Column:
    plain = F.transform(F.split(text, ends), lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^a-z0-9]+", " ")))
    # list numbers and empty pieces are no sentences
    return F.filter(plain, lambda s: s.rlike("[a-z]"))


def normalised(sentence: str) -> str:
    """A sentence as it is looked up: lower-case letters and digits, words apart by one space."""
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def _pieces(sentence: str) -> list[str]:
    """A known sentence as the splitting of a text leaves it."""
    sentence = re.sub(_HOLDER, r"\1the copyright holder\2", sentence)
    return [p for p in map(normalised, re.split(_MARK, sentence)) if re.search("[a-z]", p)]


def scan_licences(
    docs: DataFrame, sentences: dict[str, str] | None = None, rules: list | None = None, text_col: str = "text"
) -> DataFrame:
    """``docs`` with the licences that each whole text states.

    Adds ``licences`` (distinct, sorted), ``licence_sentences`` (identifiers of
    all known sentences, in order) and ``unruled_sentences`` (those in no
    matching rule, which point at a shortened or altered licence), replacing
    columns of those names. The endorsement sentence is known with any holder's name. ``sentences`` and ``rules`` replace the built-in
    tables. Null and empty texts have no sentences; rows are read one by one.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    # a sentence with a mark inside falls into several pieces, which share its identifier with a number
    pieces = {key: _pieces(text) for key, text in sentences.items()}
    names = {key: [key if i == 0 else f"{key}+{i}" for i in range(len(p))] for key, p in pieces.items()}
    known = {text: name for key, own in pieces.items() for text, name in zip(own, names[key], strict=True)}
    lookup = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    text = F.regexp_replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), _HOLDER, "$1the copyright holder$2")
    found = F.transform(_split(text, _ends(sentences)), lambda s: F.coalesce(F.try_element_at(lookup, s), F.lit("|")))
    licence_of = {" ".join(n for key in rule for n in names[key]): licence for rule, licence in rules}
    longest_first = sorted(licence_of, key=lambda r: (-r.count(" "), -len(r), r))
    pattern = "(?<= )(" + "|".join(map(re.escape, longest_first)) + ")(?= )"
    licences = F.create_map(*[F.lit(x) for pair in licence_of.items() for x in pair])
    sequence = F.concat(F.lit(" "), F.array_join(found, " "), F.lit(" "))
    matched = F.regexp_extract_all(sequence, F.lit(pattern), F.lit(1))
    rest = F.filter(F.split(F.regexp_replace(sequence, pattern, "|"), " "), lambda s: (s != "") & (s != "|"))
    names_kept = [c for c in docs.columns if c not in ("licences", "licence_sentences", "unruled_sentences")]
    return docs.select(
        *names_kept,
        F.array_sort(F.array_distinct(F.transform(matched, lambda m: licences[m]))).alias("licences"),
        F.filter(found, lambda s: s != "|").alias("licence_sentences"),
        rest.alias("unruled_sentences"),
    )
