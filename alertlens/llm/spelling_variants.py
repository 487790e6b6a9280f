"""Spelling variants: words of a corpus that differ by one character, hung on the most frequent form.

Words are kept in a trie by letter counts: each level holds the count of one group of letters.  One
inserted, deleted or replaced character changes the counts by one surplus and one deficit at most, so a
search walks down the trie with a budget of one each and compares only the words of the leaves that it
reaches.  Upper levels of the trie are Spark's grouping keys: every word is sent to the subtrees that its
budget allows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm.batches import stored

# Letters by falling frequency in Western European text.
_FREQUENT = "eainstrouldcmpghvbfqyzjxkw"
_LEVELS = 32
_LEAF = 1 << 14


class Words:
    """Words as one array of code points, with their letter counts."""

    def __init__(self, words: Sequence[str]):
        self.sizes = np.array([len(word) for word in words], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        # Letters a-z have a level each; other characters share six.
        plain = (self.points >= 97) & (self.points < 123)
        level = np.where(plain, self.points - 97, 26 + self.points % 6)
        owner = np.repeat(np.arange(len(words)), self.sizes)
        counts = np.bincount(owner * _LEVELS + level, minlength=len(words) * _LEVELS).reshape(-1, _LEVELS)
        # Counts beyond 100 look alike, which can only add candidates.
        self.counts = np.minimum(counts, 100).astype(np.int8)


def _reached(members: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (member, query) whose counts differ by one surplus and one deficit at most.

    Depth first: a node holds the members below it and the queries that reach it, with what they spent.
    """
    levels = np.argsort(-members.var(axis=0), kind="stable")
    members, queries = members[:, levels], queries[:, levels]
    order = np.lexsort(members.T[::-1])
    members = members[order]
    none = np.zeros(len(queries), np.int16)
    nodes = [(0, 0, len(members), np.arange(len(queries)), none, none)]
    while nodes:
        level, first, last, asking, surplus, deficit = nodes.pop()
        if level == _LEVELS or (last - first) * len(asking) <= _LEAF:
            # Members that no level can part can be many, so queries are compared a few at a time.
            step = max(1, _LEAF // (last - first))
            for some in (slice(start, start + step) for start in range(0, len(asking), step)):
                more = members[first:last, None, level:] - queries[asking[some]][None, :, level:]
                near = ((np.maximum(more, 0).sum(axis=2, dtype=np.int16) + surplus[some] <= 1)
                        & (np.maximum(-more, 0).sum(axis=2, dtype=np.int16) + deficit[some] <= 1))
                member, query = np.nonzero(near)
                yield order[first + member], asking[some][query]
            continue
        column = members[first:last, level]
        heads = np.flatnonzero(np.append(True, np.diff(column) != 0))
        for head, end in zip(heads, [*heads[1:], len(column)]):
            more = column[head] - queries[asking, level]
            over, under = surplus + np.maximum(more, 0), deficit + np.maximum(-more, 0)
            can = (over <= 1) & (under <= 1)
            if can.any():
                nodes.append((level + 1, first + head, first + end, asking[can], over[can], under[can]))


def _one_edit(a: Words, b: Words, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs of words ``a[i]``, ``b[j]`` differ by exactly one inserted, deleted or replaced character."""
    result = np.zeros(len(i), bool)
    shorter, longer = np.minimum(a.sizes[i], b.sizes[j]), np.maximum(a.sizes[i], b.sizes[j])
    for size in np.unique(shorter).tolist():
        rows = np.flatnonzero((shorter == size) & (longer <= size + 1))
        step = max(1, (1 << 20) // max(1, size))
        for start in range(0, len(rows), step):
            some = rows[start: start + step]
            at = np.arange(size)
            one, two = i[some], j[some]
            front = a.points[a.starts[one][:, None] + at] == b.points[b.starts[two][:, None] + at]
            back = (a.points[(a.starts + a.sizes)[one][:, None] - 1 - at]
                    == b.points[(b.starts + b.sizes)[two][:, None] - 1 - at])
            same = sum(np.where(x.all(axis=1), size, x.argmin(axis=1)) if size else 0 for x in (front, back))
            equal = (longer[some] == size) & (front.all(axis=1) if size else True)
            result[some] = (same >= longer[some] - 1) & ~equal
    return result


def near_pairs(members: Sequence[str], queries: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all members and queries that differ by exactly one character."""
    if not len(members) or not len(queries):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = Words(members), Words(queries)
    found = [(i[ok], j[ok]) for i, j in _reached(a.counts, b.counts) for ok in [_one_edit(a, b, i, j)]]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def count_words(docs: DataFrame, between: str = r"[^A-Za-z\u00C0-\u00FF]+", min_length: int = 5, min_count: int = 3,
                text: str = "text") -> DataFrame:
    """``word, n``: how often each word of at least ``min_length`` characters occurs in all texts.

    Words are what stands between matches of ``between``, with A-Z in lower case; those seen fewer than
    ``min_count`` times are left out.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = docs.select(F.explode_outer(F.split(F.translate(docs[text], upper, upper.lower()), between)).alias("word"))
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def near_words(words: DataFrame, subtree_words: int = 200_000) -> DataFrame:
    """``word, n, near, near_n``: every pair of words (``word``, ``n``) one character apart, in both directions.

    The more words there are, the more upper levels part them, so that a task holds about
    ``subtree_words`` or fewer.
    """
    count = words.count()
    groups = max(4, math.ceil(math.log2(max(1, count / subtree_words))) + 2)
    letters = [_FREQUENT[g::groups] for g in range(min(groups, len(_FREQUENT)))][:-1]
    held = [F.length("word") - F.length(F.translate("word", group, "")) for group in letters]
    # What is in no group counts as the last one, so the counts add up to the word's length.
    rest = F.length("word")
    for column in held:
        rest = rest - column
    levels = len(letters) + 1

    def step(**changes: int) -> list[int]:
        return [changes.get(f"g{g}", 0) for g in range(levels)]

    # From a word to longer ones, and to ones of its length: each two subtrees meet from one side only.
    steps = [step(**{f"g{g}": 1}) for g in range(levels)]
    steps += [step(**{f"g{g}": 1, f"g{h}": -1}) for g in range(levels) for h in range(g + 1, levels)]
    own = words.select("word", "n", F.array(*held, rest).alias("place"))
    members = own.withColumn("asks", F.lit(False))
    queries = (own.withColumn("step", F.explode(F.lit(steps)))
               .withColumn("place", F.zip_with("place", "step", lambda a, b: a + b))
               .where(F.array_min("place") >= 0).select("word", "n", "place", F.lit(True).alias("asks")))

    def run(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        held, asked = table.filter(pa.array(~asks)), table.filter(pa.array(asks))
        words = held.column("word").to_pylist()
        i, j = near_pairs(words, asked.column("word").to_pylist())
        # Within the subtree each pair is found twice.
        a, b = near_pairs(words, words)
        a, b = a[a < b], b[a < b]
        left = held.take(pa.array(np.concatenate([i, a])))
        right = pa.concat_tables([asked.take(pa.array(j)), held.take(pa.array(b))])
        return pa.table({"word": left.column("word"), "n": left.column("n"),
                         "near": right.column("word"), "near_n": right.column("n")})

    pairs = stored(members.unionByName(queries).groupBy("place").applyInArrow(
        run, "word string, n bigint, near string, near_n bigint"), "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: where a word's forms lead in the end.  Each round doubles the steps taken."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                    F.col("next").isNotNull().alias("moved")), "word-roots")
        reached = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            return reached


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of a table ``word, n``.

    Two words are near if they differ by one inserted, deleted or replaced character.  A word's form is
    its most frequent near word (ties: the first in code point order), if that is at least ``times`` as
    frequent as the word; else it is null.  ``root`` is where the forms lead, the word itself without
    one.  ``words`` holds each word once, without nulls, as ``count_words`` gives them.
    """
    words = stored(words.select("word", "n"), "word-counts")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    known = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= F.col("n") * times, F.struct(
            F.col("best.near").alias("form"), (-F.col("best.less")).alias("n"))).alias("best")), "word-forms")
    roots = _roots(known.where("best is not null").select("word", "best.form"))
    return known.join(roots, "word", "left").select(
        "word", F.col("best.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.col("best.n").alias("form_n"))
