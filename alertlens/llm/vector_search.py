"""Exact top-k search by inner product over an impact-ordered index.

Each block of vectors is indexed as postings (vector, dimension, value) in segments by impact, the
size of the value, largest first.  A query adds up scores segment by segment.  What is not yet
processed is bounded by the norm that each vector has left, so after each segment the vectors that
can still reach the top k are known.  Processing stops when they are few; those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.llm.batches import stored

# Doubles hold every integer up to here, so sums below it are exact in any order.
_EXACT = float(1 << 53)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integer arrays, through doubles where these are exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if most < _EXACT:
        return a.astype(np.float64) @ b.astype(np.float64).T
    return a.astype(np.int64) @ b.astype(np.int64).T


class ImpactIndex:
    """Impact-ordered segments of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, segments: int = 4):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        impact = np.abs(self.vectors)
        # Impacts are quantised so that each segment holds an equal part of the postings.
        limits = np.unique(np.quantile(impact, np.linspace(0, 1, segments + 1)[1:-1])) if len(ids) else []
        level = np.searchsorted(limits, impact, side="left")
        self.segments, self.left = [], []
        for k in range(len(limits), -1, -1):
            self.segments.append(np.where(level == k, self.vectors, 0))
            rest = np.where(level < k, self.vectors, 0).astype(np.float64)
            self.left.append(np.sqrt((rest * rest).sum(axis=1)))

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its id and the ids and scores of its best ``k`` vectors with other ids.

        Scores descend, equal scores in ascending order of ids.
        """
        norms = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        scores = np.zeros((len(queries), len(self.ids)))
        open_, own = np.arange(len(queries)), self.ids[None, :] == ids[:, None]
        possible: dict[int, np.ndarray] = {}
        for n, (segment, left) in enumerate(zip(self.segments, self.left), 1):
            scores[open_] += _product(queries[open_], segment)
            # The slack covers rounding in the norms.
            slack = norms[open_, None] * left[None, :] * (1 + 1e-9) + 1e-6
            low = np.where(own[open_], -np.inf, scores[open_] - slack)
            short = low.shape[1] <= k
            least = np.full(len(open_), -np.inf) if short else np.partition(low, -k, axis=1)[:, -k]
            can = (scores[open_] + slack >= least[:, None]) & ~own[open_]
            done = (can.sum(axis=1) <= 4 * k) | (n == len(self.segments))
            possible |= {int(q): np.flatnonzero(row) for q, row in zip(open_[done], can[done])}
            open_ = open_[~done]
            if not len(open_):
                break
        for q, rows in possible.items():
            exact = np.rint(_product(queries[q: q + 1], self.vectors[rows])[0]).astype(np.int64)
            best = np.lexsort((self.ids[rows], -exact))[:k]
            yield int(ids[q]), self.ids[rows][best], exact[best]


def quantised(vectors: DataFrame, scale: int = 64, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Rows with a null id, a null vector or a null or non-finite component are left out.
    """
    value = F.col("embedding")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(vectors[vec_id].cast("bigint").alias("vec_id"), vectors[embedding].alias("embedding"))
            .where(F.col("vec_id").isNotNull() & value.isNotNull() & ~bad)
            .select("vec_id", F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = 8192,
          query_rows: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products, exactly.

    Both inputs have ``vec_id`` and ``vector`` (integers, as ``quantised`` gives them); vectors of
    another length than the query's count as having zeros for what is missing.  A query is not compared
    with rows of its own id.  Equal scores rank by the smaller id.  Of repeated rows one counts.

    Vectors are dealt into blocks of about ``block_rows``; each block's task indexes it, then reads the
    queries as a stream, so memory holds one block and ``query_rows`` queries.  Each query and block
    give ``k`` rows at most to the final ranking.
    """
    rows = stored(vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors")
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    blocks, width = max(1, -(-size.n // block_rows)), size.width or 0
    asked = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(0).alias("asks"), "*")
    to_all = asked.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1))).alias("block"),
                          F.lit(1).alias("asks"), "*")

    def matrix(columns: list) -> np.ndarray:
        out = np.zeros((len(columns), width), np.int64)
        for row, values in zip(out, columns):
            row[: min(width, len(values))] = values[:width]
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, index, ids, values = None, None, [], []
        for batch in batches:
            keys, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy()
            # Runs of one block and kind; queries also end after query_rows.
            turns = np.flatnonzero((np.diff(keys) != 0) | (np.diff(asks) != 0)) + 1
            for a, b in zip([0, *turns], [*turns, len(keys)]):
                part = batch.slice(a, b - a)
                if not asks[a]:
                    if keys[a] != block:
                        block, index, ids, values = keys[a], None, [], []
                    ids.append(part.column("vec_id").to_numpy())
                    values.append(matrix(part.column("vector").to_numpy(zero_copy_only=False)))
                    continue
                if keys[a] != block:
                    continue
                index = index or ImpactIndex(np.concatenate(ids), np.concatenate(values))
                for start in range(0, part.num_rows, query_rows):
                    some = part.slice(start, query_rows)
                    found = list(index.search(some.column("vec_id").to_numpy(),
                                              matrix(some.column("vector").to_numpy(zero_copy_only=False)), k))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]), pa.int64()),
                         pa.array(np.concatenate([i for _, i, _ in found]), pa.int64()),
                         pa.array(np.concatenate([s for _, _, s in found]), pa.int64())],
                        ["query_id", "vec_id", "score"])

    found = (dealt.unionByName(to_all).repartition("block").sortWithinPartitions("block", "asks")
             .mapInArrow(run, "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
