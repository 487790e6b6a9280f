"""Toxicity and quality scores on held-out made-up documents, and the sample that teaches them."""

from __future__ import annotations

import math
import random

import pytest

from alertlens.llm import quality, toxicity
from alertlens.llm.labelled import labelled_sample


def made_up(n, spoil, seed):
    """Texts of invented words; every third one is spoiled somewhere and labelled 1."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(400)]
    texts, labels = [], []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(30, 300))
        if i % 3 == 0:
            spoil(text, rng)
        texts.append(" ".join(text))
        labels.append(int(i % 3 == 0))
    return texts, labels


def insult(text, rng):
    for _ in range(3):
        # Invented insults.
        text.insert(rng.randrange(len(text)), rng.choice(["blorkface", "grumpwit", "zonkhead", "quagbrain"]))


def shout(text, rng):
    at = rng.randrange(len(text) - 20)
    text[at: at + 20] = [w.upper() + "!!" for w in text[at: at + 20]]


def accuracy(model, texts, labels):
    """Share of texts that the model puts on the right side."""
    distance = toxicity.distance_for(model)
    odds = [sum(w * x for w, x in zip(model.weights, distance.evidence(text))) for text in texts]
    return sum((1 / (1 + math.exp(-o)) >= 0.3) == (label == 1) for o, label in zip(odds, labels)) / len(labels)


def test_toxicity_of_unseen_documents(spark):
    texts, labels = made_up(600, insult, 1)
    model = toxicity.fit(texts[:400], labels[:400])
    rows = spark.createDataFrame(list(zip(texts[400:], labels[400:])), "text string, label int")
    got = toxicity.score_toxicity(rows, model).collect()
    assert sum((r.score >= 0.3) == (r.label == 1) for r in got) >= 0.95 * len(got)


def test_toxicity_inside_long_runs():
    # Invented insults within invented sentences: without spaces, and joined by other signs than spaces.
    rng = random.Random(4)
    signs = [chr(0x4E00 + 7 * i) for i in range(600)]
    insults = ["".join(rng.choices(signs, k=5)) for _ in range(4)]
    texts = ["".join(rng.choices(signs, k=rng.randint(60, 200))) for _ in range(600)]
    labels = [int(i % 3 == 0) for i in range(600)]
    texts = [t[:30] + rng.choice(insults) + t[30:] if label else t for t, label in zip(texts, labels)]
    assert accuracy(toxicity.fit(texts[:400], labels[:400]), texts[400:], labels[400:]) >= 0.95

    texts, labels = made_up(600, insult, 1)
    model = toxicity.fit(texts[:400], labels[:400])
    for sign in "\u00a0", "\u3000", "/", "-":
        assert accuracy(model, [t.replace(" ", sign) for t in texts[400:]], labels[400:]) >= 0.9, sign


def test_quality_of_unseen_documents(spark):
    texts, labels = made_up(600, shout, 2)
    good = [1 - label for label in labels]
    model = quality.fit(texts[:400], good[:400])
    rows = spark.createDataFrame(list(zip(texts[400:], good[400:])), "text string, label int")
    got = quality.score_quality(rows, model).collect()
    assert sum((r.score >= 0.7) == (r.label == 1) for r in got) >= 0.95 * len(got)


@pytest.mark.parametrize("score, fit", [(toxicity.score_toxicity, toxicity.fit), (quality.score_quality, quality.fit)])
def test_odd_rows_and_few_labels(odd_docs, no_docs, score, fit):
    for model in (fit([], []), fit(["a b c"], [1]), fit(["a b c", "d e f"], [1, 0])):
        got = score(odd_docs, model)
        assert got.columns == [*odd_docs.columns, "score"]
        rows = got.collect()
        assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert score(no_docs, model).count() == 0


def test_sample_passes_over_doubtful_labels(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(8)] + [(8, None), (9, "x" * 50)], "doc_id int, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 1), (2, 0), (3, None), (None, 1), (8, 1), (9, 1), (5, 1)],
                                   "doc_id int, toxic int")
    sample = labelled_sample(docs, labels, "toxic", max_chars=20, use=labels.doc_id != 5)
    assert (sample.texts, sample.labels) == (["text 0", "text 1"], [1, 0])
    assert sample.share == 0.75
