"""Finding licence statements by an exact set-similarity join with templates.

A text is cut into overlapping blocks of words. A block matches a template if it
has the needed share of the template's different words (containment). Template
words are ranked from rare to frequent over the whole corpus; a block that
matches must have one of the template's few rarest words, so only those are
looked up. What follows is ruled out by length and by rank position where it can
be, and counted exactly where it can't.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names of licences: their words must stand together, in this order.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}
# Statements and openings of well-known licence texts: nearly all their words stand near each other.
STATEMENTS = {
    "apache-2.0": "licensed under the apache license version 2.0",
    "gpl-2.0": "licensed under the gnu general public license version 2",
    "gpl-3.0": "licensed under the gnu general public license version 3",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the "
                  "gnu general public license as published by the free software foundation",
    "cc-by-4.0": "licensed under a creative commons attribution 4.0 international license",
    "cc-by-nc-4.0": "licensed under cc by nc 4.0",
    "cc-by-sa-4.0": "licensed under cc by sa 4.0",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files to deal in the software without restriction",
    "mit-release": "released under the mit license",
    "bsd-notice": "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
CONTAINMENT = 0.9
# A block starts every STRIDE words and has twice as many, so it holds every phrase that starts in its first half.
STRIDE = 32

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MATCH = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()),
                   ("words", pa.int64()), ("containment", pa.float64())])


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return WORD.findall((text or b"").lower())


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    phrase: bool
    needed: int  # of its different words


def templates(phrases: dict[str, str] = PHRASES, statements: dict[str, str] = STATEMENTS,
              containment: float = CONTAINMENT) -> list[Template]:
    """Phrases must have all their words in a block, statements the given share of them."""
    made = []
    for texts, phrase in ((phrases, True), (statements, False)):
        for label, text in texts.items():
            words = tuple(words_of(text.encode()))
            different = len(set(words))
            made.append(Template(label, words, phrase, different if phrase else math.ceil(containment * different)))
            if not 0 < len(words) <= STRIDE + 1:
                raise ValueError(f"the template {label!r} must have 1 to {STRIDE + 1} words")
    return made


def word_ranks(docs: DataFrame, wanted: list[Template]) -> dict[bytes, int]:
    """The templates' words, numbered from the rarest to the one in most documents."""
    vocabulary = {w for t in wanted for w in t.words}

    def counted(batches):
        for batch in batches:
            counts = Counter(w for text in batch.column("text") for w in vocabulary.intersection(words_of(text.as_py())))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                             ["word", "n"])

    rows = (docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(counted, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())  # one row per template word at most
    seen = {bytes(r.word): r.n for r in rows}
    return {w: k for k, w in enumerate(sorted(vocabulary, key=lambda w: (seen.get(w, 0), w)))}


class Matcher:
    """The join's index: for each rare word, the templates it can lead to and its position there."""

    def __init__(self, wanted: list[Template], ranks: dict[bytes, int]):
        self.ranks = ranks
        self.leads = defaultdict(list)
        for template in wanted:
            ordered = sorted(set(template.words), key=ranks.get)
            for position, word in enumerate(ordered[:len(ordered) - template.needed + 1]):
                self.leads[word].append((template, position, frozenset(ordered)))
        self.rare = frozenset(self.leads)

    def matches(self, words: list[bytes]):
        """Yield (template, block start, containment, places); a phrase's places are its starts in the block's first half."""
        if self.rare.isdisjoint(words):
            return
        blocks = defaultdict(set)
        leading = set()
        for place, word in enumerate(words):
            if word in self.ranks:
                home = place // STRIDE
                owners = (home, home - 1) if home else (home,)
                for block in owners:
                    blocks[block].add(word)
                if word in self.rare:
                    leading.update(owners)
        for block in sorted(leading):
            ordered, tried = sorted(blocks[block], key=self.ranks.get), set()
            for at, word in enumerate(ordered):
                for template, position, different in self.leads.get(word, ()):
                    # The first shared word: only it and words ranked after it, on both sides, can be shared.
                    possible = min(len(different) - position, len(ordered) - at)
                    if template in tried or len(ordered) < template.needed:
                        continue
                    tried.add(template)
                    if possible < template.needed:
                        continue
                    shared = len(different & blocks[block])
                    if shared < template.needed:
                        continue
                    start, size = block * STRIDE, len(template.words)
                    places = [p for p in range(start, min(start + STRIDE, len(words) - size + 1))
                              if tuple(words[p:p + size]) == template.words] if template.phrase else [start]
                    if places:
                        yield template, start, shared / len(different), places


def license_matches(docs: DataFrame, wanted: list[Template] | None = None) -> DataFrame:
    """One row per input row: doc_id, n_words and matches.

    A match has label, phrase (whether it is a phrase's exact place), first_word
    (of the place, or of the block; words from 0), words (their number) and
    containment. Null and empty texts have no words and no matches.
    """
    wanted = wanted or templates()
    matcher = Matcher(wanted, word_ranks(docs, wanted))

    def scanned(batches):
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                counts.append(len(words))
                found.append([(t.label, t.phrase, place, len(t.words) if t.phrase else min(2 * STRIDE, len(words) - start), share)
                              for t, start, share, places in matcher.matches(words) for place in places])
            rows = [[dict(zip(MATCH.names, match)) for match in matches] for matches in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(rows, pa.list_(MATCH))],
                                             ["doc_id", "n_words", "matches"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        scanned, "doc_id long, n_words long, matches array<struct<label: string, phrase: boolean, first_word: long, "
                 "words: long, containment: double>>")
