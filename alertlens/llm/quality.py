"""Quality of documents by attention-based multiple-instance learning.

A document is a bag of passages and only the bag is labelled.  Every passage is encoded; a gated
attention learns which passages decide the label, and the weighted passage representation is scored.
One spoiled passage can thus mark a long document, wherever it stands.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from alertlens.llm.batches import kept_in_worker, slices

PASSAGE = 512
_BUCKETS = 256
_WIDTH = 2 * _BUCKETS
_CHUNK = 1024 * PASSAGE

# The class of each byte: letters by case, digits, parts of characters outside ASCII; other bytes are their own.
_SHAPE = np.array([97 if 97 <= b <= 122 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 200 if b >= 128 else b
                   for b in range(256)], np.uint32)


def encode_passages(chunks: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One row per passage of each chunk, and the chunk that it belongs to.

    A passage is ``PASSAGE`` bytes (fewer at a chunk's end; an empty chunk has one).  It is encoded as
    hashed counts of byte pairs and of triples of byte classes, damped and normalised.
    """
    sizes = np.array([len(c) for c in chunks])
    passages = np.maximum(1, -(-sizes // PASSAGE))
    first = np.cumsum(passages) - passages
    data = np.frombuffer(b"".join([c + b"\0\0" for c in chunks]), np.uint8)
    starts = np.cumsum(sizes + 2) - sizes - 2
    at = np.arange(len(data)) - np.repeat(starts, sizes + 2)
    row = (np.repeat(first, sizes + 2) + at // PASSAGE) * _WIDTH
    # What starts in the two bytes of padding would reach into the next chunk.
    inside = (at < np.repeat(sizes, sizes + 2))[:-2]
    raw, shape = data.astype(np.uint32), _SHAPE[data]
    pairs = ((raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA77)) >> np.uint32(24)).astype(np.int64)
    triples = ((shape[:-2] * np.uint32(0xC2B2AE3D) + shape[1:-1] * np.uint32(0x27D4EB2F)
                + shape[2:] * np.uint32(0x165667B1)) >> np.uint32(24)).astype(np.int64)
    cells = int(passages.sum()) * _WIDTH
    counts = np.bincount((row[:-2] + pairs)[inside], minlength=cells)
    counts += np.bincount((row[:-2] + triples + _BUCKETS)[inside], minlength=cells)
    x = np.sqrt(counts.reshape(-1, _WIDTH), dtype=np.float32)
    x /= np.maximum(1, np.linalg.norm(x, axis=1, keepdims=True))
    return x, np.repeat(np.arange(len(chunks)), passages)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention and classifier; all weights are in ``parts``."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts

    @classmethod
    def new(cls, hidden: int = 32, gate: int = 16, seed: int = 7) -> AttentionModel:
        rng = np.random.default_rng(seed)

        def weights(a: int, b: int) -> np.ndarray:
            return rng.normal(0, math.sqrt(1 / a), (a, b)).astype(np.float32)

        return cls({"encode": weights(_WIDTH, hidden) * 4, "shift": np.zeros(hidden, np.float32),
                    "tell": weights(hidden, gate), "gate": weights(hidden, gate),
                    "attend": weights(gate, 1)[:, 0], "judge": weights(hidden, 1)[:, 0],
                    "bias": np.zeros(1, np.float32)})

    def passages(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """Representation of each passage, the two halves of its gate, and its unnormalised attention."""
        p = self.parts
        h = np.tanh(x @ p["encode"] + p["shift"])
        told, gate = np.tanh(h @ p["tell"]), _sigmoid(h @ p["gate"])
        return h, told, gate, np.exp(np.clip((told * gate) @ p["attend"], -30, 30))

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Scores of whole texts.  Long texts are encoded in chunks whose sums are added up."""
        texts = list(texts)
        hidden = len(self.parts["judge"])
        total, weight = np.zeros((len(texts), hidden)), np.zeros(len(texts))
        held, owners, size = [], [], 0

        def add() -> None:
            x, chunk = encode_passages(held)
            h, _, _, a = self.passages(x)
            owner = np.array(owners)[chunk]
            np.add.at(total, owner, h * a[:, None])
            np.add.at(weight, owner, a)
            held.clear()
            owners.clear()

        for n, text in enumerate(texts):
            data = (text or "").encode("utf-8", "replace")
            for start in range(0, max(1, len(data)), _CHUNK):
                held.append(data[start: start + _CHUNK])
                owners.append(n)
                size += len(held[-1]) + PASSAGE
                if size >= _CHUNK:
                    add()
                    size = 0
        if held:
            add()
        return _sigmoid((total / np.maximum(weight, 1e-30)[:, None]) @ self.parts["judge"] + self.parts["bias"][0])

    def _slopes(self, x: np.ndarray, bag: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the log loss of bags: ``bag`` names each passage's document, in order."""
        p, n = self.parts, len(y)
        starts = np.searchsorted(bag, np.arange(n))
        h, told, gate, a = self.passages(x)
        a = a / np.add.reduceat(a, starts)[bag]
        z = np.add.reduceat(h * a[:, None], starts)
        error = (_sigmoid(z @ p["judge"] + p["bias"][0]) - y) / n
        dz = error[:, None] * p["judge"]
        da = (dz[bag] * h).sum(axis=1)
        de = a * (da - np.add.reduceat(a * da, starts)[bag])
        dtold = de[:, None] * gate * p["attend"] * (1 - told**2)
        dgate = de[:, None] * told * p["attend"] * gate * (1 - gate)
        dh = (dz[bag] * a[:, None] + dtold @ p["tell"].T + dgate @ p["gate"].T) * (1 - h**2)
        return {"encode": x.T @ dh, "shift": dh.sum(axis=0), "tell": h.T @ dtold, "gate": h.T @ dgate,
                "attend": (told * gate).T @ de, "judge": z.T @ error, "bias": error.sum(keepdims=True)}


def fit(texts: Sequence[str | None], labels: Sequence[int], share: float | None = None, steps: int = 600,
        batch: int = 64, rate: float = 0.01, seed: int = 7) -> AttentionModel:
    """Learn from labelled documents (1: good) by stochastic gradient descent with momentum and scaling.

    Batches hold both labels alike; the bias is then moved to ``share``, the share of label 1 to expect
    (by default that of the labels).
    """
    model, rng = AttentionModel.new(seed=seed), np.random.default_rng(seed)
    y = np.array(labels, np.float32)
    share = float(min(max(share if share is not None else y.mean() if len(y) else 0.5, 0.01), 0.99))
    good, bad = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    prior = math.log(share / (1 - share))
    if not len(good) or not len(bad):
        model.parts["judge"][:] = 0
        model.parts["bias"][:] = prior
        return model
    # Texts are encoded a few at a time: the hashing takes many times their size.
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    coded = [encode_passages(data[i: i + 32]) for i in range(0, len(data), 32)]
    x = np.concatenate([rows for rows, _ in coded])
    bag = np.concatenate([owner + 32 * i for i, (_, owner) in enumerate(coded)])
    first = np.searchsorted(bag, np.arange(len(y) + 1))
    mean = {k: np.zeros_like(v) for k, v in model.parts.items()}
    square = {k: np.zeros_like(v) for k, v in model.parts.items()}
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(good, batch // 2), rng.choice(bad, batch // 2)])
        rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in chosen])
        bags = np.repeat(np.arange(batch), first[chosen + 1] - first[chosen])
        for name, slope in model._slopes(x[rows], bags, y[chosen]).items():
            slope = slope + 1e-4 * model.parts[name]
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope**2
            change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
            model.parts[name] = (model.parts[name] - rate * (1 - step / (steps + 1)) * change).astype(np.float32)
    model.parts["bias"] = model.parts["bias"] + np.float32(prior)
    return model


def score_quality(docs: DataFrame, model: AttentionModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely good) to every document, from its whole text.

    Null and empty texts get the score of one empty passage.  Repeated rows come back repeated; a
    column of ``docs`` that is called ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.parts)
    columns = [c for c in docs.columns if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_in_worker("quality", dict)
        model = AttentionModel(shared.value)
        for part in slices(batches, text):
            scores = model.score(part.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*columns, "score"])

    rows = docs.select(*columns)
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType())]))
