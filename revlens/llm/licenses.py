"""Licence texts inside documents, by a generalised suffix automaton of their words.

All templates together make one automaton that accepts every run of words of any
of them. A document is streamed through it once. The length of the longest match
that ends at each word (the matching statistics) gives the runs that the document
shares with the templates; long runs that follow each other in both, with small
gaps, are chained into the span that covers a template. Short phrases are found by
the same walk, at every place where all their words stand in a row.

Only words and word pairs of the templates can take part in a match of two words
or more, so array lookups leave the walk just a small part of each text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.textblocks import Block, blocks, byte_weights, words

# Words are runs of ASCII letters, digits and all bytes outside ASCII.
WEIGHTS = byte_weights(bytes([*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]), fold_case=True)
# Shortest run that counts towards a template, and the words that may lie between two runs.
MIN_RUN, MAX_GAP = 4, 12
# Share of a template's words that a chain must cover.
COVERED = 0.8

SPANS = "array<struct<label:string,first_word:bigint,last_word:bigint,covered:double>>"

# Label and phrase: found wherever the words stand in a row.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

# Label and text: notices by which files state common licences.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied.",
    ),
    ("bsd", "Released under the BSD License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer.",
    ),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
]


class TemplateAutomaton:
    """A suffix automaton of several word sequences, each of two words or more."""

    def __init__(self, phrases: list[tuple[str, str]], templates: list[tuple[str, str]]):
        self.labels = [label for label, _ in phrases + templates]
        found = words(next(blocks(pa.array([text for _, text in phrases + templates]))), WEIGHTS)
        self.sizes = found.counts().tolist()
        if min(self.sizes) < 2:
            raise ValueError("a template needs at least two words")
        self.vocabulary, ids = np.unique(found.hashes, return_inverse=True)
        sequences = np.split(ids, found.texts[1:-1])
        n = len(self.vocabulary)
        self.pairs, self.openings = np.zeros((2, n + 1, n + 1), bool)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        places: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            self.pairs[sequence[:-1], sequence[1:]] = True
            if number < len(phrases):
                self.openings[sequence[0], sequence[1]] = True
            last = 0
            for place, word in enumerate(sequence.tolist()):
                last = self._extend(last, word, places)
                places[last].add((number, place))
        # A state's words also end wherever the longer runs end that link to it.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            places[self.link[state]] |= places[state]
        self.places = [sorted(p) for p in places]
        # Phrases that end with a state's run, longest link first.
        whole: list[list[int]] = [[] for _ in self.next]
        for number in range(len(phrases)):
            state = 0
            for word in sequences[number].tolist():
                state = self.next[state][word]
            whole[state].append(number)
        self.whole: list[list[int]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.whole[state] = whole[state] + self.whole[self.link[state]]
        self.n_phrases = len(phrases)

    def _state(self, length: int, following: dict[int, int], link: int, places: list) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        places.append(set())
        return len(self.next) - 1

    def _split(self, before: int, word: int, after: int, places: list) -> int:
        """A state for exactly the run of ``before`` and ``word``, taken out of ``after``."""
        made = self._state(self.length[before] + 1, dict(self.next[after]), self.link[after], places)
        self.link[after] = made
        while before != -1 and self.next[before].get(word) == after:
            self.next[before][word] = made
            before = self.link[before]
        return made

    def _extend(self, last: int, word: int, places: list) -> int:
        after = self.next[last].get(word)
        if after is not None:
            fits = self.length[after] == self.length[last] + 1
            return after if fits else self._split(last, word, after, places)
        new = self._state(self.length[last] + 1, {}, 0, places)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            after = self.next[last][word]
            fits = self.length[after] == self.length[last] + 1
            self.link[new] = after if fits else self._split(last, word, after, places)
        return new

    def walk(self, sequence: list[int], start: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Places of phrases, as (phrase, first word), and runs, as (first word, length, state)."""
        phrases, runs = [], []
        state = size = 0
        for place, word in enumerate(sequence, start):
            if word not in self.next[state]:
                if size >= MIN_RUN:
                    runs.append((place - size, size, state))
                while state and word not in self.next[state]:
                    state = self.link[state]
                    size = self.length[state]
            state = self.next[state].get(word, 0)
            size = size + 1 if state else 0
            for number in self.whole[state]:
                if self.sizes[number] <= size:
                    phrases.append((number, place - self.sizes[number] + 1))
        if size >= MIN_RUN:
            runs.append((start + len(sequence) - size, size, state))
        return phrases, runs

    def spans(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chains of runs that cover enough of a template: label, first and last word, share."""
        by_template = defaultdict(list)
        for first, size, state in runs:
            for number, end in self.places[state]:
                if number >= self.n_phrases:
                    by_template[number].append((first, end - size + 1, size))
        found = []
        for number, matches in by_template.items():
            # Each match continues the open chain that it extends best.
            chains: list[list[int]] = []  # first word, next word, next template word, words covered
            ended: list[list[int]] = []
            for first, at, size in sorted(matches):
                # No later match can continue a chain that ends too far ahead of this one.
                ended += [c for c in chains if first - c[1] > MAX_GAP]
                chains = [c for c in chains if first - c[1] <= MAX_GAP]
                best = None
                for chain in chains:
                    skip = max(chain[1] - first, chain[2] - at, 0)
                    if skip < size and first + skip - chain[1] <= MAX_GAP and at + skip - chain[2] <= MAX_GAP:
                        if best is None or chain[3] - skip > best[0][3] - best[1]:
                            best = (chain, skip)
                if best:
                    chain, skip = best
                    chain[1:] = [first + size, at + size, chain[3] + size - skip]
                else:
                    chains.append([first, first + size, at + size, size])
            for first, after, _, covered in ended + chains:
                if covered >= COVERED * self.sizes[number]:
                    found.append((self.labels[number], first, after - 1, covered / self.sizes[number]))
        return sorted(found, key=lambda x: (x[1], x[2], x[0]))

    def scan(self, block: Block) -> tuple[np.ndarray, dict[int, list], dict[int, list]]:
        """Words of every text, and by text the places of phrases and the runs, both from word 0."""
        found = words(block, WEIGHTS)
        counts = found.counts()
        if len(found.hashes) < 2:
            return counts, {}, {}
        none = len(self.vocabulary)
        near = np.minimum(np.searchsorted(self.vocabulary, found.hashes), none - 1)
        ids = np.where(self.vocabulary[near] == found.hashes, near, none)
        linked = self.pairs[ids[:-1], ids[1:]]
        ends = found.texts[1:-1]
        linked[ends[(ends > 0) & (ends < len(ids))] - 1] = False
        edge = np.flatnonzero(np.diff(linked, prepend=False, append=False))
        low, high = edge[::2], edge[1::2] + 1
        opening = np.concatenate([[0], np.cumsum(linked & self.openings[ids[:-1], ids[1:]])])
        worth = (high - low >= MIN_RUN) | (opening[high - 1] > opening[low])
        low, high = low[worth], high[worth]
        text = np.searchsorted(found.texts, low, "right") - 1
        phrases, runs = defaultdict(list), defaultdict(list)
        for t, a, b in zip(text.tolist(), low.tolist(), high.tolist(), strict=True):
            whole, long = self.walk(ids[a:b].tolist(), a - int(found.texts[t]))
            if whole:
                phrases[t] += whole
            if long:
                runs[t] += long
        return counts, phrases, runs


def license_spans(
    documents: DataFrame, phrases: list[tuple[str, str]] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """``(doc_id, n_words, phrases, templates)``: where each text holds licence words.

    ``phrases`` has a span for every place of a phrase, ``templates`` one for every
    chain that covers at least ``COVERED`` of a template; ``covered`` is that share.
    Words count from 0, and both lists are in text order and may be empty. A null
    text has no words. Repeated rows stay, other columns are not read.
    """
    automaton = TemplateAutomaton(phrases, templates)
    schema = f"doc_id bigint, n_words bigint, phrases {SPANS}, templates {SPANS}"
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("covered", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                counts, places, runs = automaton.scan(block)
                name = lambda n: (automaton.labels[n], automaton.sizes[n])
                whole = [[(name(n)[0], at, at + name(n)[1] - 1, 1.0) for n, at in places.get(t, ())] for t in range(block.n)]
                covered = [automaton.spans(runs[t]) if t in runs else [] for t in range(block.n)]
                to_spans = lambda rows: pa.array([[dict(zip(span.names, s, strict=True)) for s in r] for r in rows], pa.list_(span))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.n), pa.array(counts), to_spans(whole), to_spans(covered)],
                    names=["doc_id", "n_words", "phrases", "templates"],
                )

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, schema)
