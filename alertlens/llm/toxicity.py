"""Toxicity by compression distance.

Text compresses better with a dictionary of text like it.  One zstandard dictionary is trained on
ordinary text and one on what toxic text has beyond it.  Each window, a word with its edges or a piece
of a long one, is compressed with both; the bytes that the toxic dictionary saves are its distance.  A document's score
comes from its most toxic windows, through thresholds calibrated on labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from alertlens.llm.batches import kept_in_worker, slices

# Bytes that no UTF-8 text holds.  Both dictionaries end with them and they follow each window, since
# the compressor looks for no match in the last bytes of its input.
_TAIL = b"\xff\xfe\xfd\xfc\xfb\xfa\xf9\xf8" * 4
_WINDOW = 24
_STEM = range(6, 11)
# First bytes of characters outside ASCII.
_WIDE = re.compile(rb"[\xc2-\xf4]")


class Model(NamedTuple):
    """Two dictionaries of equal length and the logistic weights of a document's windows."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def window_texts(text: str | None) -> list[bytes]:
    """The windows of a whole text in lower case: its words, and overlapping pieces of the long ones."""
    words = " ".join((text or "").lower().split()).encode("utf-8", "replace").split(b" ")
    if max(map(len, words)) <= _WINDOW:
        return words if words[0] else []
    return [window for word in words for window in (_pieces(word) if len(word) > _WINDOW else (word,))]


def _pieces(word: bytes) -> list[bytes]:
    """A long word with its edges, from end to end in pieces that share half their bytes."""
    framed, size = b" " + word + b" ", _WINDOW + 2
    return [framed[i: i + size] for i in (*range(0, len(framed) - size, size // 2), len(framed) - size)]


def _framed(window: bytes) -> bytes:
    """A word with its edges; pieces of a long word have theirs."""
    return window if len(window) > _WINDOW else b" " + window + b" "


def _stems(window: bytes) -> list[bytes]:
    framed = _framed(window)
    stems = [framed[:n] for n in _STEM if n <= len(framed)]
    if len(window) > _WINDOW:
        # Scripts without spaces: a word can start at any character.
        stems += [framed[m.start(): m.start() + n] for m in _WIDE.finditer(framed) for n in (6, 9)
                  if m.start() + n <= len(framed)]
    return stems


def _trained(samples: list[bytes], size: int, segment: int) -> bytes:
    """Content of a zstandard dictionary; the samples themselves where they are too few to train one."""
    if sum(map(len, samples)) > 4 * size:
        try:
            return zstandard.train_dictionary(size, samples, k=segment, d=6).as_bytes()[-size:]
        except zstandard.ZstdError:
            pass
    return b"".join(dict.fromkeys(samples))[-size:]


class Distance(dict):
    """Bytes that the toxic dictionary saves for a word; known words are kept up to ``max_words``."""

    def __init__(self, ordinary: bytes, toxic: bytes, max_words: int = 400_000):
        super().__init__()
        self.max_words = max_words
        self.plain, self.toxic = self._compressor(ordinary), self._compressor(toxic)

    @staticmethod
    def _compressor(data: bytes) -> zstandard.ZstdCompressor:
        params = zstandard.ZstdCompressionParameters.from_level(
            5, dict_size=len(data), min_match=6, write_content_size=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        content = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(compression_params=params, dict_data=content)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.max_words:
            self.clear()
        window = _framed(word) + _TAIL
        saved = self[word] = len(self.plain.compress(window)) - len(self.toxic.compress(window))
        return saved

    def evidence(self, text: str | None) -> tuple[float, ...]:
        """What a document's windows say: the two largest distances of different words, and its length."""
        words = window_texts(text)
        first, second = sorted([0, 0, *map(self.__getitem__, set(words))])[:-3:-1]
        return 1.0, float(first), float(second), math.log1p(len(words))


def _logistic(x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ ((p - y) * importance) + penalty @ w
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(len(w))
        w = w - np.linalg.solve(curve, slope)
    return w


def fit(texts: Sequence[str | None], labels: Sequence[int], toxic_share: float | None = None,
        ordinary_size: int = 98_304, toxic_size: int = 4096) -> Model:
    """Train both dictionaries and the thresholds on labelled documents (1: toxic).

    Toxic text is mostly ordinary language, so its dictionary is trained on the words whose stems are
    at least 20 times as common in toxic documents.  Words of ordinary documents that it still
    compresses better are then given to the ordinary side.  ``toxic_share`` is the share of toxic
    documents to expect, by default that of the labels.
    """
    y = np.array(labels, float)
    n_toxic, n_plain = int(y.sum()), int(len(y) - y.sum())
    if not n_toxic or not n_plain:
        share = min(max(float(y.mean()) if len(y) else 0.0, 0.01), 0.99)
        return Model(_TAIL, _TAIL, (math.log(share / (1 - share)), 0.0, 0.0, 0.0))

    def stems(text: str | None) -> set[bytes]:
        return {stem for word in set(window_texts(text)) for stem in _stems(word)}

    in_toxic = Counter(stem for text, label in zip(texts, labels) if label for stem in stems(text))
    in_toxic = {stem: n for stem, n in in_toxic.items() if n >= max(3, 0.01 * n_toxic)}
    in_plain = Counter(stem for text, label in zip(texts, labels) if not label
                       for stem in stems(text) & in_toxic.keys())
    marks = {s for s, n in in_toxic.items() if n / n_toxic > 20 * (in_plain[s] + 0.5) / n_plain}
    bare = [mark.strip() for mark in marks]

    def marked(window: bytes) -> bool:
        return (any(s in marks for s in _stems(window))
                or len(window) > _WINDOW and any(mark in window for mark in bare))

    plain, toxic = [], []
    for text, label in zip(texts, labels):
        words = window_texts(text)
        if label:
            toxic += [_framed(w) for w in words if marked(w)]
        else:
            joined = b" ".join(words)
            plain += [joined[i: i + 1024] for i in range(0, len(joined), 1024)]
    beyond = _trained(toxic, toxic_size, 24)
    common = _trained(plain, ordinary_size, 64)

    def sides(hard: list[bytes]) -> tuple[bytes, bytes]:
        shared = common + b"".join(hard)
        # Filler keeps every match at the same distance in both.
        return shared + bytes(len(beyond)) + _TAIL, shared + beyond + _TAIL

    hard: list[bytes] = []
    for _ in range(2):
        distance = Distance(*sides(hard))
        found = Counter(word for text, label in zip(texts, labels) if not label
                        for word in set(window_texts(text))
                        if distance[word] >= 3 and not marked(word))
        hard += [_framed(w) for w, _ in found.most_common(2000)]
    ordinary_side, toxic_side = sides(hard)
    distance = Distance(ordinary_side, toxic_side)
    x = np.array([distance.evidence(text) for text in texts])
    share = toxic_share if toxic_share is not None else n_toxic / len(y)
    importance = np.where(y == 1, share / n_toxic, (1 - share) / n_plain) * len(y)
    return Model(ordinary_side, toxic_side, tuple(_logistic(x, y, importance)))


def distance_for(model: Model) -> Distance:
    """One table of distances per model and Python worker, kept over tasks with the words it knows."""
    return kept_in_worker(("distances", model), lambda: Distance(model.ordinary, model.toxic))


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) to every document, from its whole text.

    Null and empty texts get the score of a document without windows.  Repeated rows come back
    repeated; a column of ``docs`` that is called ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    columns = [c for c in docs.columns if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        distance = distance_for(model)
        for batch in slices(batches, text):
            rows = np.array([distance.evidence(value) for value in batch.column(text).to_pylist()])
            scores = 1 / (1 + np.exp(-np.clip(rows @ np.array(model.weights), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*columns, "score"])

    rows = docs.select(*columns)
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType())]))
