"""Licence texts in documents, found with a suffix automaton of licence words.

The automaton holds every run of words that occurs in any template.  A text is streamed through
it once, which gives at each word the longest run that ends there and occurs in a template
(the matching statistics).  Long runs that follow each other closely, and in the order of one
template, are chained; the share of the template that its best chain covers is its score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import words

#: Phrases that name a licence wherever their words stand together, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices that licences ask to be put into files, and their labels.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, "
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Released under the MIT License": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License": "apache",
    "Licensed under the Apache License, Version 2.0": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or any later version": "gpl",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY 4.0": "cc-by",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
}

#: Whole texts of short licences, which source files often carry, and their labels.
TEXTS = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
    "this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "
    "\"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT "
    "HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING "
    "FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.": "mit",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "
    "\"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL "
    "DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
    "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.": "isc",
}

#: A run counts for a notice from this many words; a notice is found if runs cover this share of it.
RUN, COVERED = 3, 0.8

#: Words that may stand between two runs of one notice.
BETWEEN = 20


#: Where a notice stands in a text.
SPAN = pa.struct({"label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64(), "share": pa.float64()})


def _tokens(text: str) -> list[int]:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return words.hashed(data, np.array([0, len(data)]), words.ALPHANUMERIC)[0].tolist()


class LicenceAutomaton:
    """Suffix automaton of several token sequences.

    ``places[state]`` gives every place (notice, words up to there) where a notice holds the end of
    the state's runs, with the length of the longest one there, and ``ends[state]`` the phrases that
    end wherever those runs do.
    """

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.labels = [*phrases.values(), *notices.values()]
        self.templates = [_tokens(t) for t in (*phrases, *notices)]
        self.n_phrases = len(phrases)
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        self.places: list[dict[tuple[int, int], int]] = [{}]
        whole = {}
        for number, tokens in enumerate(self.templates):
            state = 0
            for at, token in enumerate(tokens):
                state = self._extend(state, token)
                if number >= self.n_phrases:
                    self.places[state][number, at + 1] = self.length[state]
            whole[number] = state
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(by_length):
            for place in self.places[state]:
                self.places[self.link[state]][place] = self.length[self.link[state]]
        for state in by_length:
            longer = {place: length for place, length in self.places[self.link[state]].items() if length >= RUN}
            self.places[state] = longer | self.places[state]
        self.ends: list[list[int]] = [[] for _ in self.next]
        for number in range(self.n_phrases):
            self.ends[whole[number]].append(number)
        for state in by_length:
            self.ends[state] += self.ends[self.link[state]]
        self.vocabulary = np.unique(np.array([t for tokens in self.templates for t in tokens], dtype=np.uint64))
        place = {int(t): k for k, t in enumerate(self.vocabulary)}
        self.pairs = np.zeros((len(place) + 1, len(place) + 1), dtype=bool)
        for tokens in self.templates:
            for a, b in zip(tokens, tokens[1:]):
                self.pairs[place[a], place[b]] = True

    def _new(self, length: int, copy: int | None = None) -> int:
        self.next.append(dict(self.next[copy]) if copy is not None else {})
        self.length.append(length)
        self.link.append(self.link[copy] if copy is not None else 0)
        self.places.append({})
        return len(self.next) - 1

    def _extend(self, last: int, token: int) -> int:
        """The state of the sequence at ``last`` with one more token."""
        known = self.next[last].get(token)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        state = self._new(self.length[last] + 1) if known is None else None
        at = last
        while state is not None and at != -1 and token not in self.next[at]:
            self.next[at][token] = state
            at = self.link[at]
        if at == -1:
            return state
        target = self.next[at][token]
        if self.length[target] != self.length[at] + 1:
            split = self._new(self.length[at] + 1, target)
            self.link[target] = split
            while at != -1 and self.next[at].get(token) == target:
                self.next[at][token] = split
                at = self.link[at]
            target = split
        if state is None:
            return target
        self.link[state] = target
        return state

    def matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Matching statistics: each place, its state, and the length of the longest run ending there."""
        state = length = 0
        for at, token in enumerate(tokens):
            while state and token not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            following = self.next[state].get(token)
            state, length = (following, length + 1) if following is not None else (0, 0)
            yield at, state, length

    def scan(self, tokens: np.ndarray) -> tuple[list[tuple[int, str]], dict[str, float]]:
        """Phrases found (first word, label), and for each notice's label the share covered."""
        return self.scan_spans(tokens)[:2]

    def scan_spans(self, tokens: np.ndarray) -> tuple[list[tuple[int, str]], dict[str, float], list[tuple[str, int, int, float]]]:
        """What ``scan`` finds, and each place of a notice: label, first and last word, share covered."""
        phrases, shares, spans = [], {}, {}
        # per notice: word of the text, words of the notice, those covered, and where the chain begins
        chains: dict[int, list[tuple[int, int, int, int]]] = {}
        known = np.searchsorted(self.vocabulary, tokens)
        known[known == len(self.vocabulary)] = 0
        known = np.where(self.vocabulary[known] == tokens, known, len(self.vocabulary))
        joined = np.flatnonzero(self.pairs[known[:-1], known[1:]]) if len(tokens) > 1 else []
        if not len(joined):
            return phrases, shares, []
        # only stretches in which all neighbours are neighbours in a template can hold a run of two
        cuts = np.flatnonzero(np.diff(joined) > 1) + 1
        for stretch in np.split(joined, cuts):
            begin, end = int(stretch[0]), int(stretch[-1]) + 2
            found = list(self.matches(tokens[begin:end].tolist()))
            for at, state, length in found:
                phrases += [(begin + at + 1 - len(self.templates[n]), self.labels[n]) for n in self.ends[state] if length >= len(self.templates[n])]
                if length < RUN:
                    continue
                here = begin + at
                for (number, done), longest in self.places[state].items():
                    if min(length, longest) < RUN:
                        continue
                    # the best chain that ends here: this run alone, or after one that ends earlier in both texts
                    near = [c for c in chains.get(number, ()) if here - c[0] <= RUN + BETWEEN]
                    longer = ((c + min(RUN, here - a, done - b), first) for a, b, c, first in near if a < here and b < done)
                    total, first = max([(RUN, here - RUN + 1), *longer])
                    chains[number] = [*near, (here, done, total, first)]
                    label = self.labels[number]
                    share = total / len(self.templates[number])
                    shares[label] = max(shares.get(label, 0.0), share)
                    if share >= COVERED:
                        # chains end in the order of the text; one that overlaps the last place widens it
                        of = spans.setdefault(label, [])
                        while of and of[-1][1] >= first:
                            begun, _, before = of.pop()
                            first, share = min(first, begun), max(share, before)
                        of.append((first, here, share))
        return phrases, shares, sorted(((label, *span) for label, of in spans.items() for span in of), key=lambda s: (s[1], s[0]))


def _scan(phrases: dict[str, str], notices: dict[str, str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LicenceAutomaton(phrases, notices)
        for batch in batches:
            for a, b, data, offsets in words.pieces(batch["text"]):
                hashes, first = words.hashed(data, offsets, words.ALPHANUMERIC)
                rows = []
                for i, j in zip(first[:-1].tolist(), first[1:].tolist()):
                    places, shares, spans = automaton.scan_spans(hashes[i:j])
                    base = {label for _, label in places}
                    labels = base | {label for label, share in shares.items() if share >= COVERED}
                    starts = [at for at, _ in places]
                    score = 1.0 if base else max(shares.values(), default=0.0)
                    rows.append((
                        j - i, len(places), min(starts, default=None), max(starts, default=None),
                        ",".join(sorted(base)), ",".join(sorted(labels)), score, [dict(zip(SPAN.names, s)) for s in spans],
                    ))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), pa.list_(SPAN)]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(a, b - a), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                    ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"],
                )

    return run


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES | TEXTS) -> DataFrame:
    """Licence phrases and notices in every text.

    Words are runs of digits, letters and non-ASCII characters, ASCII letters lowered.  Returns
    for every row the id, ``n_words``, ``n_base`` (places where a phrase stands), ``first_word`` and
    ``last_word`` (their smallest and largest first word from 0, null if none), ``base_labels``,
    ``labels`` (those of notices as well), ``score`` (1 with a phrase, else the largest share of
    a notice that the text covers) and ``spans``: every place of a notice or whole licence text, with
    its label, first and last word and the share covered.  A null text counts as empty.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    columns = "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    columns += "spans array<struct<label: string, first_word: long, last_word: long, share: double>>"
    return texts.mapInArrow(_scan(phrases, notices), columns).withColumnRenamed("id", id_column)
