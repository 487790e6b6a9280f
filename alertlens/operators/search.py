"""Free-text row search: every word or quoted phrase must occur in some cell."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PHRASE = re.compile(r'"([^"]*)"')


def search_terms(query: str) -> list[str]:
    """Double-quoted phrases, then the remaining white-space-separated words.

    A phrase ends the word it touches.  An unmatched quote counts as part of a
    word.  Empty phrases are dropped.
    """
    phrases = _PHRASE.findall(query or "")
    return [p for p in phrases if p] + _PHRASE.sub(" ", query or "").split()


def search_rows(df: DataFrame, query: str, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every term is a case-insensitive substring of one of ``columns``.

    Case is folded with Spark's ``lower`` on both sides; accents and inner
    spaces matter.  An empty query keeps every row.  The predicate is a plain
    filter, so it runs in the scan's code-generated stage.
    """
    terms = search_terms(query)
    if not terms:
        return df
    lowered = [F.lower(F.col(c)) for c in columns]

    def has(term: str):
        needle = F.lower(F.lit(term))
        return reduce(lambda a, b: a | b, [F.coalesce(c.contains(needle), F.lit(False)) for c in lowered])

    return df.where(reduce(lambda a, b: a & b, [has(t) for t in terms]))
