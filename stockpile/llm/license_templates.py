"""License scans: license wording found by token automata compiled from marked-up templates.

A template is plain wording with two kinds of markup. ``[[...]]`` encloses an
optional region, which may be missing, and ``{n}`` stands for a replaceable
region of up to n words, such as a holder's name. All other wording is
mandatory. A template compiles into an automaton over words, and a text
carries the license if the automaton accepts a run of its words: the
mandatory wording then matches word for word.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased, so punctuation and line breaks never matter.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from stockpile.llm.license_texts import LICENSE_TEXTS
from stockpile.llm.texts import per_text, read_documents

#: Short phrases that hint at a license or a reservation, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Wording of short license notices with its optional and replaceable regions.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license [[version]] 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted"
    " [[provided that the following conditions are met]]",
    "cc-by-4.0": "licensed under [[a]] [[creative commons]] cc by 4 0",
    "cc-by-nc-4.0": "licensed under [[a]] [[creative commons]] cc by nc 4 0",
    "copyright": "copyright [[c]] {6} all rights reserved",
    "gpl-3.0": "licensed under the [[gnu]] general public license [[as published by the free software foundation]]"
    " [[either]] version 3",
    "mit": "[[released]] under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this {3} and"
    " associated documentation files [[the software]] to deal in the {3} without restriction",
}

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_WORDS = bytes.maketrans(
    _SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz"
)


def to_words(text: str) -> list[str]:
    return text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).decode("utf-8", "surrogatepass").split()


class TokenAutomaton:
    """A nondeterministic automaton over words, compiled from one template."""

    def __init__(self, template: str):
        self.moves: list[dict[str, int]] = [{}]
        self.free: dict[int, int] = {}
        self.skips: dict[int, list[int]] = defaultdict(list)
        literal, runs, open_at = [], [[]], None
        marks = re.findall(r"\[\[|\]\]|\{\d+\}|[^\[\]{}]+", template)
        for token in (t for mark in marks for t in ([mark] if mark[0] in "[]{" else to_words(mark))):
            state = len(self.moves) - 1
            if token == "[[":
                open_at = state
            elif token == "]]":
                self.skips[open_at].append(state)
                open_at = None
            elif token[0] == "{":
                for _ in range(int(token[1:-1])):
                    self.free[len(self.moves) - 1] = len(self.moves)
                    self.moves.append({})
                end = len(self.moves) - 1
                for s in range(state, end):
                    self.skips[s].append(end)
            else:
                self.moves[state][token] = state + 1
                self.moves.append({})
            if open_at is None and token[0] not in "[]{":
                runs[-1].append(token)
            else:
                runs.append([])
        self.final = len(self.moves) - 1
        literal = max(runs, key=len)
        #: The longest stretch of mandatory wording; a text without it can't be accepted.
        self.required = (" " + " ".join(literal) + " ").encode()
        self.starts = {w for s in self._closed({0}) for w in self.moves[s]}

    def _closed(self, states: set[int]) -> set[int]:
        """The states together with all that skipping regions leads to."""
        open_, found = list(states), set(states)
        while open_:
            for s in self.skips.get(open_.pop(), ()):
                if s not in found:
                    found.add(s)
                    open_.append(s)
        return found

    def match(self, words: list[str], at: int) -> int | None:
        """The end of the longest accepted run of words that starts at ``at``."""
        states, end = self._closed({0}), None
        while states:
            if self.final in states:
                end = at
            if at == len(words):
                break
            word = words[at]
            states = self._closed(
                {t for s in states for t in (self.moves[s].get(word), self.free.get(s)) if t is not None}
            )
            at += 1
        return end


@lru_cache(maxsize=1)
def _automata() -> dict[str, TokenAutomaton]:
    return {label: TokenAutomaton(template) for label, template in (TEMPLATES | LICENSE_TEXTS).items()}


def _places(padded: bytes, phrase: str) -> list[int]:
    """The word positions at which the phrase's words stand consecutively."""
    sought, found, word, last = f" {phrase} ".encode(), [], 0, 0
    at = padded.find(sought)
    while at >= 0:
        word += padded.count(b" ", last, at)
        found.append(word)
        last, at = at, padded.find(sought, at + 1)
    return found


def scan_text(text: str) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, places of known phrases with the first and last, both label lists, and a score.

    The score is 1 if a template accepts, 0.5 if only phrases were found, else 0.
    """
    plain = b" ".join(text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split())
    padded = b" " + plain + b" "
    places = {label: found for phrase, label in PHRASES.items() if (found := _places(padded, phrase))}
    labels, words = set(places), None
    for label, automaton in _automata().items():
        if automaton.required in padded:
            words = words or plain.decode("utf-8", "surrogatepass").split(" ")
            if any(w in automaton.starts and automaton.match(words, i) is not None for i, w in enumerate(words)):
                labels.add(label)
    every = [p for found in places.values() for p in found]
    return (
        plain.count(b" ") + 1 if plain else 0,
        len(every),
        min(every, default=None),
        max(every, default=None),
        ",".join(sorted(places)),
        ",".join(sorted(labels)),
        1.0 if len(labels) > len(places) else 0.5 if places else 0.0,
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with the license wording its whole text carries.

    A NULL or empty text has no words and no labels; its first and last place
    are NULL. Repeated rows are scanned each; an empty table gives an empty
    result.
    """
    return per_text(
        docs,
        scan_text,
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string,"
        " score double",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License wording in every document of a folder's corpus."""
    return scan_licenses(read_documents(spark, folder))
