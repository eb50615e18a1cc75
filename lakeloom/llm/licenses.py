"""Licence scans with a suffix automaton over licence texts.

The automaton accepts every run of words that occurs in any of the templates. A
document's words are streamed through it once, which gives for each word the
longest run ending there that some licence contains. Long runs are chained per
template, in the order of the template's words, into the spans that it covers.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator, Mapping, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words: runs of ASCII digits, lower-case letters and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Short phrases that count wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Passages by which licences are recognized, in lower case.
TEMPLATES = {
    "apache-2.0": (
        "licensed under the apache license version 2.0",
        "you may not use this file except in compliance with the license",
        "distributed on an as is basis without warranties or conditions of any kind either express or implied",
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistributions of source code must retain the above copyright notice",
    ),
    "cc-by-nc": ("licensed under cc by nc 4.0", "licensed under a creative commons attribution noncommercial 4.0 international license"),
    "cc-by-sa": ("licensed under cc by sa 4.0", "licensed under a creative commons attribution sharealike 4.0 international license"),
    "gpl-notice": (
        "this work is licensed under the gnu general public license version 3",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    ),
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
        "released under the mit license",
        "licensed under the mit license",
    ),
    "mpl-2.0": ("this source code form is subject to the terms of the mozilla public license v 2.0",),
    "lgpl-notice": (
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    ),
    "agpl-notice": (
        "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation",
    ),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",),
    "unlicense": (
        "this is free and unencumbered software released into the public domain",
        "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary",
    ),
    "cc0-1.0": ("to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",),
    "epl-2.0": ("this program and the accompanying materials are made available under the terms of the eclipse public license 2.0",),
}
#: Words a run needs to be chained, words that may lie between two chained runs, and the share of a passage that must be covered.
MIN_RUN, MAX_GAP, MIN_COVERED = 3, 4, 0.6

_RESULT = "doc_id long, n_words long, places array<struct<label:string,word:bigint,n_words:int>>, spans array<struct<label:string,first_word:bigint,last_word:bigint,covered:double>>"
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class SuffixAutomaton:
    """Generalized suffix automaton over several word sequences."""

    def __init__(self, passages: Sequence[Sequence[str]]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: (passage, position of the last word) of every occurrence of a state's words.
        self.ends: list[set[tuple[int, int]]] = [set()]
        for p, words in enumerate(passages):
            last = 0
            for i, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].add((p, i))
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] |= self.ends[state]

    def _new(self, length: int, link: int, follow: dict[str, int]) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, parent: int, word: str, child: int) -> int:
        """Give the runs that reach ``child`` by way of ``parent`` a state of their own."""
        clone = self._new(self.length[parent] + 1, self.link[child], dict(self.next[child]))
        self.link[child] = clone
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = clone
            parent = self.link[parent]
        return clone

    def _extend(self, last: int, word: str) -> int:
        known = self.next[last].get(word)
        if known is not None:  # an earlier passage has this run already
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            child = self.next[last][word]
            self.link[state] = child if self.length[child] == self.length[last] + 1 else self._split(last, word, child)
        return state

    def step(self, state: int, length: int, word: str) -> tuple[int, int]:
        """Matching statistics: the state and length of the longest known run that ends with ``word``."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        follow = self.next[state].get(word)
        return (0, 0) if follow is None else (follow, length + 1)


class LicenseScanner:
    """Finds phrases and licence passages in texts."""

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, Sequence[str]]):
        find = re.compile(WORD).findall
        self.passages = [find(p) for p in phrases] + [find(p) for texts in templates.values() for p in texts]
        self.labels = [*phrases.values(), *(label for label, texts in templates.items() for _ in texts)]
        self.phrases = len(phrases)
        self.automaton = SuffixAutomaton(self.passages)
        #: Phrases that end where a state's run ends: (phrase, its number of words).
        whole = {(p, len(self.passages[p]) - 1): p for p in range(self.phrases)}
        # A state's own run must hold the phrase; a longer phrase can end where a shorter run does.
        longest = self.automaton.length
        self.closing = [[(whole[e], e[1] + 1) for e in sorted(ends & whole.keys()) if e[1] < longest[s]] for s, ends in enumerate(self.automaton.ends)]
        self.closing[0] = []  # the empty run
        for state in sorted(range(1, len(self.closing)), key=self.automaton.length.__getitem__):
            # Phrases may also end a run's shorter endings, which occur in more places.
            self.closing[state] = sorted({*self.closing[state], *self.closing[self.automaton.link[state]]})
        self.find = re.compile(WORD).findall
        self.known = self.automaton.next[0].keys()

    def scan(self, text: str | None) -> dict:
        """Number of words, places of phrases, and spans covered by licence passages."""
        words = self.find((text or "").translate(_LOWER))
        places: list[dict] = []
        runs: dict[int, list[tuple[int, int, int]]] = {}
        state = length = 0
        before = -1
        for i in [k for k, w in enumerate(words) if w in self.known]:  # other words end every run
            if i != before + 1 and length:
                self._keep(runs, before, state, length)
                state = length = 0
            follow, longer = self.automaton.step(state, length, words[i])
            if longer <= length:
                self._keep(runs, before, state, length)
            state, length, before = follow, longer, i
            for phrase, size in self.closing[state]:
                if size <= length:
                    places.append({"label": self.labels[phrase], "word": i - size + 1, "n_words": size})
        self._keep(runs, before, state, length)
        return {"n_words": len(words), "places": places, "spans": self._chain(runs)}

    def _keep(self, runs: dict[int, list[tuple[int, int, int]]], end: int, state: int, length: int) -> None:
        """Note a run that could not be continued under every passage that has it: (start in text, in passage, length)."""
        if length >= MIN_RUN:
            for passage, last in sorted(self.automaton.ends[state]):
                if passage >= self.phrases:
                    runs.setdefault(passage, []).append((end - length + 1, last - length + 1, length))

    def _chain(self, runs: dict[int, list[tuple[int, int, int]]]) -> list[dict]:
        """Join runs that follow each other in text and passage; chains that cover enough of it are spans."""
        spans = []
        for passage, found in runs.items():
            chains: list[list[int]] = []  # first word, end in text, end in passage, words covered
            for start, at, length in sorted(found):
                last = chains[-1] if chains else None
                if last and 0 <= start - last[1] <= MAX_GAP and 0 <= at - last[2] <= MAX_GAP:
                    last[1:] = start + length, at + length, last[3] + length
                elif last is None or length > last[3] or start >= last[1]:
                    chains.append([start, start + length, at + length, length])
            size = len(self.passages[passage])
            for first, end, _, covered in chains:
                if covered >= MIN_COVERED * size:
                    spans.append({"label": self.labels[passage], "first_word": first, "last_word": end - 1, "covered": covered / size})
        # Notices of related licences differ in a word or two: where their spans overlap, the best covered one stays.
        kept: list[dict] = []
        for s in sorted(spans, key=lambda s: (-s["covered"], s["first_word"] - s["last_word"], s["first_word"], s["label"])):
            at = bisect(kept, s["first_word"], key=itemgetter("first_word"))
            if (not at or kept[at - 1]["last_word"] < s["first_word"]) and (at == len(kept) or s["last_word"] < kept[at]["first_word"]):
                kept.insert(at, s)
        return kept


def _scan(batches: Iterator[pa.RecordBatch], phrases: Mapping[str, str], templates: Mapping[str, Sequence[str]]) -> Iterator[pa.RecordBatch]:
    scanner = LicenseScanner(phrases, templates)
    place = pa.struct([("label", pa.string()), ("word", pa.int64()), ("n_words", pa.int32())])
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("covered", pa.float64())])
    for batch in batches:
        found = [scanner.scan(t.as_py()) for t in batch.column(1)]
        columns = [
            batch.column(0),
            pa.array([f["n_words"] for f in found], pa.int64()),
            pa.array([f["places"] for f in found], pa.list_(place)),
            pa.array([f["spans"] for f in found], pa.list_(span)),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "places", "spans"])


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, Sequence[str]] = TEMPLATES) -> DataFrame:
    """Licence phrases and passages in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, n_words, places, spans``. ``places`` has every place where
    a phrase's words stand consecutively, ``spans`` the stretches that cover most
    of a passage, with the share covered. Words count from 0 and ASCII letters
    match in either case. NULL and texts without words have no places or spans.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(lambda batches: _scan(batches, phrases, templates), _RESULT)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, with the places of the short phrases and the best cover as score."""
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base, n_base = F.col("places.label"), F.size("places").cast("bigint")
    return found.select(
        "doc_id",
        "n_words",
        n_base.alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.col("spans.label"))).alias("labels"),
        F.greatest(F.when(n_base > 0, 0.5).otherwise(0.0), F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"),
        "spans",
    )
