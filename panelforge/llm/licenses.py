"""Finds short license notices in texts, a few typing errors included.

A notice may have one wrong, missing or extra character for every twelve.  Cut
into one piece more than it may have errors, at least one piece of every match is
free of them.  So one pass over a text looks for all pieces at once, and only the
places around them are compared with the whole notice.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.storage import table

#: Words consist of digits, letters a to z and everything outside ASCII.
WORD, BETWEEN = re.compile(r"[0-9a-z\x80-\U0010FFFF]+"), re.compile(r"[^0-9a-z\x80-\U0010FFFF]+")
CHARACTERS_PER_ERROR = 12


@dataclass(frozen=True)
class Notice:
    """A license's label and the words, in lower case, that announce it."""

    label: str
    phrase: str

    @property
    def errors(self) -> int:
        return len(self.phrase) // CHARACTERS_PER_ERROR


BASE_NOTICES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)
#: Versions are listed one by one, so that a version's own notice is the closest to it.
NOTICES = BASE_NOTICES + (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("apache-1", "apache license version 1"),
    Notice("gpl-1", "gnu general public license version 1"),
    Notice("gpl-2", "gnu general public license version 2"),
    Notice("gpl-3", "gnu general public license version 3"),
    Notice("lgpl-2", "gnu lesser general public license version 2"),
    Notice("lgpl-3", "gnu lesser general public license version 3"),
    Notice("agpl-3", "gnu affero general public license version 3"),
    Notice("mpl-1", "mozilla public license version 1"),
    Notice("mpl-2", "mozilla public license version 2"),
    Notice("bsd", "under the bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("unlicense", "free and unencumbered software released into the public domain"),
    Notice("cc-by", "creative commons attribution license"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-nd", "creative commons attribution noderivatives"),
)

FOUND = "array<struct<label: string, phrase: string, word: long, start: long, end: long, errors: int>>"


def pieces(notice: Notice) -> list[tuple[int, str]]:
    """(offset, text) of the pieces, one more than the notice may have errors."""
    n, parts = len(notice.phrase), notice.errors + 1
    cuts = [n * i // parts for i in range(parts + 1)]
    return [(a, notice.phrase[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


@functools.lru_cache(maxsize=8)
def _machines(notices: tuple[Notice, ...]):
    """The automaton of all pieces, and the pattern of each notice that allows for its errors."""
    seeds: dict[str, list[tuple[int, int]]] = {}
    for number, notice in enumerate(notices):
        for offset, piece in pieces(notice):
            seeds.setdefault(piece, []).append((number, offset + len(piece) - 1))
    automaton = ahocorasick.Automaton()
    for piece, places in seeds.items():
        automaton.add_word(piece, places)
    if seeds:
        automaton.make_automaton()
    close = [regex.compile(rf"(?b)(?<= )(?:{regex.escape(n.phrase, literal_spaces=True)}){{e<={n.errors}}}(?= )") for n in notices]
    return automaton, close


def find_notices(text: str | None, notices: tuple[Notice, ...] = NOTICES) -> tuple[int, list[tuple]]:
    """Number of words in ``text``, and (label, phrase, word, start, end, errors) of each notice found.

    A notice starts and ends with whole words; what stands between words doesn't
    matter, nor does the case of A to Z.  ``word`` counts words, ``start`` and ``end``
    characters, all from 0.  Places without errors are all listed.  A place with
    errors is left out if another notice fits some of its words with fewer.
    """
    lower = (text or "").encode().lower().decode()
    line = BETWEEN.sub(" ", lower).strip(" ")
    if not line:
        return 0, []
    line = f" {line} "
    automaton, close = _machines(notices)
    starts = {
        (number, end - reach)
        for end, places in (automaton.iter(line) if len(automaton) else ())
        for number, reach in places
    }
    found = set()
    for number, start in starts:
        notice = notices[number]
        if start > 0 and line.startswith(f" {notice.phrase} ", start - 1):
            found.add((start, start + len(notice.phrase), 0, number))
        elif notice.errors:
            slack = notice.errors + 1
            near = close[number].search(line, max(start - slack, 0), start + len(notice.phrase) + slack)
            if near:
                found.add((*near.span(), sum(near.fuzzy_counts), number))
    return line.count(" ") - 1, _closest(lower, line, sorted(found), notices)


def _closest(lower: str, line: str, found: list[tuple[int, int, int, int]], notices: tuple[Notice, ...]) -> list[tuple]:
    """The matches that no better one overlaps, with their places in the text."""
    numbered, word, at = [], 0, 1
    fewest: dict[int, int] = {}
    for start, end, errors, number in found:
        word, at = word + line.count(" ", at, start), start
        covered = range(word, word + line.count(" ", start, end) + 1)
        numbered.append((covered, errors, notices[number]))
        for w in covered:
            fewest[w] = min(errors, fewest.get(w, errors))
    kept = [(c, e, n) for c, e, n in numbered if e <= min(fewest[w] for w in c)]
    edges = {w for c, _, _ in kept for w in (c[0], c[-1])}
    spans = {w: m.span() for w, m in enumerate(WORD.finditer(lower)) if w in edges} if edges else {}
    return [(n.label, n.phrase, c[0], spans[c[0]][0], spans[c[-1]][1], e) for c, e, n in kept]


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``docs(text, ...)`` with n_words and the license notices found in each whole text.

    ``notices`` is an array of label, phrase, word, start, end and errors, by place.
    Every row is kept, repeated ones too, with its other columns; columns named
    n_words or notices are replaced.  A null text counts as empty and has no notices.
    """

    @F.pandas_udf(f"n_words long, notices {FOUND}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ("label", "phrase", "word", "start", "end", "errors")
        for texts in batches:
            results = [find_notices(text, notices) for text in texts]
            yield pd.DataFrame(
                {
                    "n_words": [n for n, _ in results],
                    "notices": [[dict(zip(names, match, strict=True)) for match in found] for _, found in results],
                }
            )

    scanned = docs.drop("n_words", "notices").withColumn("license scan", scan("text"))
    return scanned.select(*[c for c in docs.columns if c not in ("n_words", "notices")], "license scan.*")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document, and where the three most common notices stand word for word.

    ``score`` is the likeness of the closest notice: 1 without errors, 0 if none was found.
    """
    docs = table(spark, root, "documents").select("doc_id", "text")
    exact = [notice.phrase for notice in BASE_NOTICES]
    found = scan_licenses(docs).withColumn(
        "base", F.filter("notices", lambda m: (m["errors"] == 0) & m["phrase"].isin(exact))
    )

    def labels(matches: str) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))))

    likeness = F.transform("notices", lambda m: 1 - m["errors"] / F.length(m["phrase"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda m: m["word"])).alias("first_word"),
        F.array_max(F.transform("base", lambda m: m["word"])).alias("last_word"),
        labels("base").alias("base_labels"),
        labels("notices").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
    )
