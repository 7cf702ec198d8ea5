"""Licence notices matched by templates with optional and replaceable regions.

A template is its mandatory wording in plain words, with ``[optional words]`` and ``{n}`` for up to
``n`` words of any kind (names, years, addresses).  Templates are compiled into automata over
words; a text carries the licence where an automaton accepts, so that the mandatory wording
must match exactly.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import words as wd

# Names that count wherever their words stand next to each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_MIT = """permission is hereby granted free of charge to any person obtaining a copy of {6} and associated documentation files
[the software] to deal in {6} without restriction including without limitation the rights to use copy modify merge publish distribute
sublicense and or sell copies of {6} and to permit persons to whom {6} is furnished to do so subject to the following conditions
[1] the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or substantial portions of {6}
[2] {6} is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
fitness for a particular purpose and noninfringement in no event shall {12} be liable for any claim damages or other liability
whether in an action of contract tort or otherwise arising from out of or in connection with {6} or the use or other dealings in"""

_ISC_GRANT = "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted"
_ISC_NOTICE = "provided that the above copyright notice and this permission notice appear in all copies"
_ISC_END = """the software is provided as is and {12} [disclaims] [disclaim] all warranties with regard to this software including all implied
warranties of merchantability and fitness in no event shall {12} be liable for any special direct indirect or consequential damages
or any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious action
arising out of or in connection with the use or performance of this software"""

_BSD = """redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
[1] [a] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
[2] [b] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
in the documentation and or other materials provided with the distribution"""
_BSD_ADVERTISING = """[3] [c] all advertising materials mentioning features or use of this software must display the following acknowledgement
this product includes software developed by {20}"""
_BSD_NAMES = """[3] [4] [c] [d] neither the name of {12} [nor the names of its contributors] may be used to endorse or promote products
derived from this software without specific prior written permission"""
_BSD_END = """this software is provided by {12} as is and any express or implied warranties including but not limited to the implied warranties
of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be liable for any direct indirect incidental
special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits
or business interruption however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise
arising in any way out of the use of this software even if advised of the possibility of such damage"""

_CC_VERSION = "[1] [2] [3] [4] [0] [5] [generic] [unported] [international] license"

# Notices and whole texts of common licences; each begins with two mandatory words.
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license [version] 2 [0]"),
    ("apache-2.0", "you may not use this [file] [software] [work] except in compliance with the license you may obtain a copy of the license at"),
    ("mit", "released under the [terms of the] mit license"),
    ("mit", "licensed under the [terms of the] mit license"),
    ("mit", _MIT),
    ("isc", f"{_ISC_GRANT} {_ISC_NOTICE} {_ISC_END}"),
    ("0bsd", f"{_ISC_GRANT} {_ISC_END}"),
    ("bsd", f"{_BSD} {_BSD_END}"),
    ("bsd", f"{_BSD} {_BSD_NAMES} {_BSD_END}"),
    ("bsd", f"{_BSD} {_BSD_ADVERTISING} {_BSD_NAMES} {_BSD_END}"),
    ("gpl", "licensed under the [terms of the] gnu general public license"),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under [a] [the] cc by nc"),
    ("cc-by-nc", f"licensed under [a] [the] creative commons attribution noncommercial {_CC_VERSION}"),
    ("cc-by", f"licensed under [a] [the] creative commons attribution {_CC_VERSION}"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
)


class Automaton(NamedTuple):
    """States 0..n; ``word[i]`` leads from state i to i + 1 (None: any word); ``skip[i]`` are free moves."""

    label: str
    word: tuple[int | None, ...]
    skip: tuple[tuple[int, ...], ...]

    def accepts(self, words: list[int]) -> int:
        """How many words of the beginning of ``words`` the shortest match takes; 0 if there is none."""
        states = self._free({0})
        for n, word in enumerate(words, 1):
            states = self._free({s + 1 for s in states if s < len(self.word) and self.word[s] in (None, word)})
            if len(self.word) in states:
                return n
            if not states:
                break
        return 0

    def _free(self, states: set[int]) -> set[int]:
        found, left = set(states), list(states)
        while left:
            for s in self.skip[left.pop()]:
                if s not in found:
                    found.add(s)
                    left.append(s)
        return found


def compile_template(label: str, template: str) -> Automaton:
    word: list[int | None] = []
    skip: dict[int, list[int]] = {}
    for part in re.findall(r"\[[^\]]*\]|\{\d+\}|[^\s\[\]{}]+", template):
        begin = len(word)
        if part[0] == "{":
            word += [None] * int(part[1:-1])
            for s in range(begin, len(word)):
                skip.setdefault(s, []).append(len(word))
        else:
            word += wd.hash_phrase(part.strip("[]")).tolist()
            if part[0] == "[":
                skip.setdefault(begin, []).append(len(word))
    if len(word) < 2 or None in word[:2] or skip.keys() & {0, 1}:
        raise ValueError(f"a template begins with two mandatory words: {template!r}")
    return Automaton(label, tuple(word), tuple(tuple(skip.get(i, ())) for i in range(len(word) + 1)))


MATCHES = "array<struct<label:string,word:long,n_words:long,notice:boolean>>"


def find_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: tuple = TEMPLATES) -> DataFrame:
    """Per row: doc_id, n_words and ``matches`` (label, first word, words, whether a whole notice matched).

    Words are runs of letters, digits and non-ASCII characters, A-Z read as a-z.  Every place is
    reported, in order.  Null and empty texts have no words and no matches; only doc_id and text are read.
    """
    automata = [compile_template(*t) for t in templates]
    names = [(label, wd.hash_phrase(p)) for p, label in phrases.items()]
    longest = max((len(a.word) for a in automata), default=0)
    kind = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("n_words", pa.int64()), ("notice", pa.bool_())]))

    def search(batches):
        for batch in wd.slices(batches):
            w = wd.scan(batch["text"], wd.ALPHANUMERIC)
            owner = np.repeat(np.arange(batch.num_rows), w.counts())
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]

            def places(phrase: np.ndarray) -> np.ndarray:
                n = max(len(w.hash) - len(phrase) + 1, 0)
                same = owner[:n] == owner[len(w.hash) - n :]
                for j, h in enumerate(phrase):
                    same &= w.hash[j : j + n] == h
                return np.flatnonzero(same)

            def add(at: int, label: str, n: int, notice: bool) -> None:
                text = owner[at]
                found[text].append({"label": label, "word": int(at - w.first[text]), "n_words": n, "notice": notice})

            for label, phrase in names:
                for at in places(phrase):
                    add(at, label, len(phrase), False)
            for a in automata:
                for at in places(np.array(a.word[:2], np.uint64)):
                    if n := a.accepts(w.hash[at : min(at + longest, w.first[owner[at] + 1])].tolist()):
                        add(at, a.label, n, True)
            for own in found:
                own.sort(key=lambda m: (m["word"], m["notice"], m["label"]))
            yield pa.record_batch([batch["doc_id"], pa.array(w.counts(), pa.int64()), pa.array(found, kind)], ["doc_id", "n_words", "matches"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, f"doc_id long, n_words long, matches {MATCHES}")
