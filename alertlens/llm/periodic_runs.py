"""Periodic runs in texts: stretches in which the same few words come again and again.

In a run of period ``q`` the text from its start agrees with the text ``q`` words later up to the run's
end.  The suffixes of a text are therefore united by decreasing length of their common prefix.  Each
class keeps its positions in order; two positions that become neighbours in a class, no further apart
than their common prefix allows, seed a run.

Few words of ordinary text can lie in a run.  Word n-grams that do not come again nearby are ruled
out first, for many texts at once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alertlens.llm.batches import slices
from alertlens.llm.near_duplicates import ngram_hashes

Run = tuple[int, int, int]

_BLOCK = 1024


class Positions:
    """Positions in order, in blocks, so that adding one moves few others."""

    def __init__(self, first: int):
        self.blocks, self.lasts, self.size = [[first]], [first], 1

    def __iter__(self) -> Iterator[int]:
        for block in self.blocks:
            yield from block

    def add(self, at: int) -> tuple[int | None, int | None]:
        """Add a new position and return its neighbours."""
        k = min(bisect_left(self.lasts, at), len(self.lasts) - 1)
        block = self.blocks[k]
        i = bisect_left(block, at)
        before = block[i - 1] if i else self.lasts[k - 1] if k else None
        after = block[i] if i < len(block) else self.blocks[k + 1][0] if k + 1 < len(self.blocks) else None
        block.insert(i, at)
        self.size += 1
        if len(block) > 2 * _BLOCK:
            self.blocks[k: k + 1] = block[:_BLOCK], block[_BLOCK:]
            self.lasts[k: k + 1] = block[_BLOCK - 1], block[-1]
        else:
            self.lasts[k] = block[-1]
        return before, after


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in sorted order, and the common prefix of each with the next one."""
    n, step = len(codes), 1
    rank = np.unique(codes, return_inverse=True)[1]
    # Ranks by the first 1, 2, 4, ... words; the end of the text ranks lowest.
    ranks = [np.append(rank, -1).astype(np.int32)]
    while rank.max() < n - 1:
        later = np.append(rank[step:], np.full(min(step, n), -1)) + 1
        rank = np.unique(rank * (n + 1) + later, return_inverse=True)[1]
        ranks.append(np.append(rank, -1).astype(np.int32))
        step *= 2
    order = np.argsort(rank)
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        same = np.flatnonzero(ranks[level][a] == ranks[level][b])
        for part in (a, b, common):
            part[same] += 1 << level
    return order, common


def runs_of(codes: np.ndarray, min_words: int = 6, min_periods: int = 4) -> list[Run]:
    """``start, length, period`` of all runs of at least ``min_words`` words and ``min_periods`` periods, in order."""
    least = _least_prefix(min_words, min_periods)
    if len(codes) <= least:
        return []
    order, common = suffix_order(codes)
    edges = np.argsort(-common, kind="stable")
    edges = edges[common[edges] >= least]
    starts, words = order.tolist(), codes.tolist()
    root = list(range(len(starts)))
    classes: dict[int, Positions] = {}
    found = []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for edge, prefix in zip(edges.tolist(), common[edges].tolist()):
        one, two = top(edge), top(edge + 1)
        large = classes.pop(one, None) or Positions(starts[one])
        small = classes.pop(two, None) or Positions(starts[two])
        if large.size < small.size:
            large, small = small, large
        root[two] = one
        classes[one] = large
        moved = list(small)
        for k, at in enumerate(moved):
            before, after = large.add(at)
            pairs = []
            # Neighbours from one class were neighbours before.
            if before is not None and not (k and moved[k - 1] == before):
                pairs.append((before, at))
            if after is not None and not (k + 1 < len(moved) and moved[k + 1] < after):
                pairs.append((at, after))
            for i, j in pairs:
                period = j - i
                if (prefix >= (min_periods - 1) * period and prefix + period >= min_words
                        and (not i or words[i - 1] != words[j - 1])):
                    found.append((i, prefix + period, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _least_prefix(min_words: int, min_periods: int) -> int:
    """Words that the text at a run's start shares at least with the text one period later."""
    return min(max(min_words, min_periods * period) - period for period in range(1, max(2, min_words + 1)))


def text_runs(texts: Sequence[list[bytes]], min_words: int = 6, min_periods: int = 4) -> list[list[Run]]:
    """The runs of each of several texts, given as words.

    Every n-gram of a run, but for those at its end, comes again one period later.  So a run lies in an
    unbroken stretch of repeated n-grams, at least one of which comes again within a quarter of it (for
    four periods).  Only such stretches are searched.
    """
    size = _least_prefix(min_words, min_periods)
    hashes, counts = ngram_hashes([b" ".join(words) for words in texts], size)
    runs: list[list[Run]] = [[] for _ in texts]
    if not len(hashes):
        return runs
    text = np.repeat(np.arange(len(texts)), counts)
    first = np.cumsum(counts) - counts
    mixed = hashes ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    gap = np.full(len(mixed), len(mixed))
    gap[order[:-1][same]] = np.diff(order)[same]
    again = np.zeros(len(mixed), bool)
    again[order[:-1][same]] = again[order[1:][same]] = True
    at = np.flatnonzero(again)
    if not len(at):
        return runs
    heads = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(text[at]) != 0)))
    lengths = np.diff(np.append(heads, len(at))) + size - 1
    hopeful = min_periods * np.minimum.reduceat(gap[at], heads) <= lengths
    for head, length in zip(at[heads[hopeful]].tolist(), lengths[hopeful].tolist()):
        owner = int(text[head])
        start = head - int(first[owner])
        known: dict[bytes, int] = {}
        codes = np.array([known.setdefault(word, len(known)) for word in texts[owner][start: start + length]])
        runs[owner] += [(start + i, n, period) for i, n, period in runs_of(codes, min_words, min_periods)]
    return runs


def collapse(words: list[bytes], runs: Sequence[Run]) -> list[bytes]:
    """``words`` without what each run repeats: its first period stays."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period: start + length] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()]


def find_runs(docs: DataFrame, min_words: int = 6, min_periods: int = 4, text: str = "text",
              doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every document, from its whole text.

    ``runs`` lists ``start, length, period`` in words, by start and period: stretches that repeat with
    that smallest period, no longer ones, of at least ``min_words`` words and ``min_periods`` periods.
    ``collapsed`` is the text without the repeated words, with one space between words.  Words are
    what stands between ASCII white space.

    Null and empty texts have no runs and collapse to the empty text.  Repeated rows come back repeated;
    other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in slices(batches):
            texts = [(value or "").encode().split() for value in batch.column("text").to_pylist()]
            found = text_runs(texts, min_words, min_periods)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(words) for words in texts], pa.int64()),
                 pa.array([[{"start": a, "length": n, "period": q} for a, n, q in runs] for runs in found], kind),
                 pa.array([b" ".join(collapse(*pair)).decode() for pair in zip(texts, found)], pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_words bigint, "
             "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
