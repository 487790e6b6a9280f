"""Licence notices in documents, found with a bounded number of edits.

A notice of up to ``k`` edits, cut into ``k + 1`` pieces, holds at least one piece unchanged.  The
pieces are searched exactly, which is fast; only around a hit is the whole notice matched with
edits allowed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from alertlens.llm.batches import plain_words, slices

# Phrases that are counted where their words stand consecutively, with their labels.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
# Longer notices that name a version or a variant.
NOTICES = (
    ("gnu general public license version 2", "gpl-2.0"),
    ("gnu general public license version 3", "gpl-3.0"),
    ("gnu lesser general public license", "lgpl"),
    ("apache license version 2 0", "apache-2.0"),
    ("cc by nc 4 0", "cc-by-nc-4.0"),
    ("cc by sa 4 0", "cc-by-sa-4.0"),
    ("mozilla public license", "mpl"),
    ("redistribution and use in source and binary forms", "bsd"),
)

_SPACE = re.compile(" ")
_NUMBERS = regex.compile(r"[0-9]+")


class Found(NamedTuple):
    """A notice in a text: its first word, the word after its last, and the edits it needs."""

    first: int
    end: int
    edits: int
    phrase: str
    label: str


class NoticeSearch:
    """Finds phrases in texts of plain words, allowing one edit per ``letters_per_edit`` letters.

    Phrases too short for an edit must match exactly, and so must the numbers of a phrase that names any.
    """

    def __init__(self, phrases: Sequence[tuple[str, str]], letters_per_edit: int = 8):
        self.notices = []
        for phrase, label in phrases:
            edits = sum(c.isalpha() for c in phrase) // letters_per_edit
            cuts = [len(phrase) * i // (edits + 1) for i in range(edits + 2)]
            seeds = [(phrase[a:b], a) for a, b in zip(cuts, cuts[1:])]
            pattern = regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(phrase, literal_spaces=True)}){{e<={edits}}}(?![^ ])")
            self.notices.append((phrase, label, edits, seeds, pattern, _NUMBERS.findall(phrase)))

    def search(self, text: str) -> list[Found]:
        """All notices in ``text``, plain words with one space between them, in order."""
        found = {}
        spaces: list[int] = []
        for phrase, label, edits, seeds, pattern, numbers in self.notices:
            for seed, offset in seeds:
                at = text.find(seed)
                while at >= 0:
                    # One more character on each side shows whether words end there.
                    start = max(0, at - offset - edits - 1)
                    match = pattern.search(text, start, at - offset + len(phrase) + edits + 1)
                    if match and (not numbers or _NUMBERS.findall(match[0]) == numbers):
                        # A match may take in a space at its edge as an edit; the words it covers count.
                        a, b = match.span()
                        spaces = spaces or [space.start() for space in _SPACE.finditer(text)]
                        first = bisect_left(spaces, a + (text[a] == " "))
                        end = first + len(text[a:b].split())
                        key = (label, first, end)
                        found[key] = min(found.get(key, Found(first, end, sum(match.fuzzy_counts), phrase, label)),
                                         Found(first, end, sum(match.fuzzy_counts), phrase, label))
                    at = text.find(seed, at + 1)
        return sorted(found.values())


def scan_licenses(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES,
                  notices: Sequence[tuple[str, str]] = NOTICES, text: str = "text",
                  doc_id: str = "doc_id") -> DataFrame:
    """Licence notices of each whole text.

    Returns per row ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` and
    ``spans``.  Words are runs of ASCII letters, digits and non-ASCII characters, letters A-Z
    lower-cased.  ``n_base`` counts the places where a phrase stands without an edit, ``first_word``
    and ``last_word`` are the first and last of their starts (null without any), ``base_labels`` their
    labels.  ``labels`` adds those of phrases with edits and of ``notices``.  ``score`` is the share of
    letters that the closest notice keeps, 0 without one.  Null and empty texts have no words; repeated
    rows come back repeated; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch([*phrases, *notices])
        base = {phrase for phrase, _ in phrases}
        for batch in slices(batches):
            out = []
            for value in batch.column("text").to_pylist():
                words = plain_words(value)
                found = search.search(b" ".join(words).decode("utf-8", "replace"))
                exact = [f for f in found if f.phrase in base and not f.edits]
                out.append((
                    len(words), len(exact), exact[0].first if exact else None,
                    exact[-1].first if exact else None, ",".join(sorted({f.label for f in exact})),
                    ",".join(sorted({f.label for f in found})),
                    max((1 - f.edits / len(f.phrase) for f in found), default=0.0),
                    [{"label": f.label, "first_word": f.first, "end_word": f.end, "edits": f.edits} for f in found]))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct(
                [("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("edits", pa.int32())]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])

    return docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].alias("text")).mapInArrow(
        run, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
             "base_labels string, labels string, score double, "
             "spans array<struct<label:string,first_word:bigint,end_word:bigint,edits:int>>")
