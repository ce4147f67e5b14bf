"""License notices found by matching templates with optional and replaceable regions.

A template is the wording of a notice. Words in ``[...]`` may be missing, and
``{n}`` stands for up to ``n`` words of any kind, such as a holder's name. Each
template becomes an automaton over words; a place in a text matches if the
automaton accepts the words from there on.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketflow.llm.words import ALPHANUMERIC, Words, slices

#: Short notices whose every occurrence is counted.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
_BSD_TERMS = """
redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
[1] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
[2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
in the documentation and or other materials provided with the distribution
"""
_BSD_NAMES = """
[3] neither the name of {12} nor the names of its contributors may be used to endorse or promote products derived from this software
without specific prior written permission
"""
_BSD_DISCLAIMER = """
this software is provided by {12} as is and any express or implied warranties including but not limited to the implied warranties of
merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be liable for any direct indirect incidental
special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or
profits or business interruption however caused and on any theory of liability whether in contract strict liability or tort including
negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage
"""
_ISC_GRANT = "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted"
_ISC_NOTICE = "provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """
the software is provided as is and {12} disclaims all warranties with regard to this software including all implied warranties of
merchantability and fitness in no event shall {12} be liable for any special direct indirect or consequential damages or any damages
whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious action arising out
of or in connection with the use or performance of this software
"""
#: Longer or variable notices. Licenses that share their opening are told apart by their whole text.
TEMPLATES = (
    ("bsd-2-clause", _BSD_TERMS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_TERMS + _BSD_NAMES + _BSD_DISCLAIMER),
    ("isc", f"{_ISC_GRANT} {_ISC_NOTICE} {_ISC_DISCLAIMER}"),
    ("0bsd", f"{_ISC_GRANT} {_ISC_DISCLAIMER}"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software {8} to deal in the software without restriction"),
    ("apache-2", "licensed under the apache [software] license [version] 2"),
    ("gpl-2", "gnu general public license [as published by the free software foundation] [either] version 2"),
    ("gpl-3", "gnu general public license [as published by the free software foundation] [either] version 3"),
    ("lgpl", "gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2", "mozilla public license [v] {1} 2 0"),
    ("cc-by-nc", "creative commons attribution [-] noncommercial"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc0", "cc0 1 0 universal"),
    ("all-rights-reserved", "all rights reserved"),
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {upper: upper + 32 for upper in range(65, 91)}
_ANY = ""


def split_words(text: str) -> list[str]:
    """The words of a text: runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return _WORD.findall(text.translate(_LOWER))


class TemplateAutomaton:
    """Accepts word sequences that begin with a template's wording."""

    def __init__(self, label: str, template: str):
        self.label = label
        #: For each state: the states that a word leads to, and those reached without one.
        self.steps: list[dict[str, int]] = [{}]
        self.skips: list[list[int]] = [[]]
        opened, first, self.mandatory = None, [], [0]
        for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
            here = len(self.steps) - 1
            if part == "[":
                opened = here
            elif part == "]":
                self.skips[opened].append(here)
                opened = None
            elif part[0] == "{":
                count = int(part[1:-1])
                for i in range(count):
                    self.skips[here + i].append(here + count)
                    self._add(_ANY, 0)
            else:
                for word in split_words(part):
                    first.append(word)
                    self._add(word, opened is None)
        self.opening = tuple(first[:2])
        if len(self.opening) < 2 or self.mandatory[2] != 2:
            raise ValueError(f"a template must begin with two mandatory words: {template!r}")

    def _add(self, word: str, mandatory: int) -> None:
        self.steps[-1][word] = len(self.steps)
        self.steps.append({})
        self.skips.append([])
        self.mandatory.append(self.mandatory[-1] + mandatory)

    def _reach(self, states: Iterable[int]) -> set[int]:
        found, new = set(), list(states)
        while new:
            state = new.pop()
            if state not in found:
                found.add(state)
                new += self.skips[state]
        return found

    def match(self, words: list[str], start: int) -> float:
        """The share of the mandatory wording found from ``start`` on; 1 if the automaton accepts."""
        states, deepest, end = self._reach([0]), 0, len(self.steps) - 1
        for word in words[start : start + end]:
            states = self._reach(self.steps[s][w] for s in states for w in (word, _ANY) if w in self.steps[s])
            if end in states:
                return 1.0
            if not states:
                break
            deepest = max(deepest, *(self.mandatory[s] for s in states))
        return deepest / (self.mandatory[-1] + 1)


SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(
    docs: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
    phrases: tuple[tuple[str, str], ...] = PHRASES,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
) -> DataFrame:
    """Find license notices in whole texts.

    ``phrases`` and ``templates`` are pairs of a label and a template. Returns, for
    each row of ``docs``: its id; ``n_words``; ``n_base``, the places where a phrase
    stands; ``first_word`` and ``last_word``, the first and last of these places
    (words from 0, null without one); ``base_labels`` and ``labels``, the labels of
    the phrases and of all matches (distinct, sorted, joined by commas); and
    ``score``, 1 if anything matches, else the largest share of a template's
    mandatory wording found from its start. Null and empty texts have no words
    and score 0. Other columns are ignored.
    """
    base = [TemplateAutomaton(*p) for p in phrases]
    every = base + [TemplateAutomaton(*t) for t in templates]
    opening = Words.of(pa.array([" ".join(a.opening) for a in every]), ALPHANUMERIC).hashes.reshape(-1, 2)
    source = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text" if id_column != "text" else "text_"))
    schema = T.StructType([source.schema[0], *T.StructType.fromDDL(SCHEMA)])
    text_name = source.columns[1]

    def scan(text: str, starts: list[int]) -> tuple:
        words, places, labels, named, score = split_words(text), [], set(), set(), 0.0
        for start in starts:
            for i, automaton in enumerate(every):
                if tuple(words[start : start + 2]) == automaton.opening:
                    share = automaton.match(words, start)
                    score = max(score, share)
                    if share == 1.0:
                        labels.add(automaton.label)
                        if i < len(base):
                            named.add(automaton.label)
                            places.append(start)
        return len(places), min(places, default=None), max(places, default=None), ",".join(sorted(named)), ",".join(sorted(labels)), score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_name):
            texts = batch.column(text_name)
            words = Words.of(texts, ALPHANUMERIC)
            one, two = words.hashes[:-1], words.hashes[1:]
            at = np.flatnonzero(np.isin(one, opening[:, 0]))
            at = at[np.isin(two[at], opening[:, 1])]
            row = np.searchsorted(words.first, at, "right") - 1
            starts: dict[int, list[int]] = {}
            for r, start in zip(row.tolist(), (at - words.first[row]).tolist()):
                starts.setdefault(r, []).append(start)
            found = [scan(texts[r].as_py(), starts[r]) if r in starts else (0, None, None, "", "", 0.0) for r in range(len(batch))]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words.counts, pa.int64()), *columns], names=schema.names)

    return source.mapInArrow(run, schema)
