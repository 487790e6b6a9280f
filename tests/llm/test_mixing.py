"""Source targets and mixed documents against a plain computation."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from alertlens.llm.mixing import mix_sources, take_mix


def plain_targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2):
    """Share by weight, cut what is above the limit, and share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left = dict.fromkeys(order, 0.0), share * sum(sizes.values())
    while left > 1e-9:
        free = [s for s in order if target[s] < most * sizes[s]]
        total = sum(weight[s] for s in free)
        excess = 0.0
        for s in free:
            new = target[s] + left * weight[s] / total
            target[s] = min(new, most * sizes[s])
            excess += new - target[s]
        left = excess
    return target


def made_up(spark, n=900):
    rows = [(i, "w " * (i * 37 % 101), ["a", "B", "é", "z", None, "hot", "hot", "hot", "tiny"][i % 9 if i % 50 else 8])
            for i in range(n)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


def test_targets_and_budgets(spark):
    docs = made_up(spark)
    got = mix_sources(docs, rows_per_range=40).collect()
    assert len(got) == docs.count()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for row in got:
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
        assert 0 <= row.taken <= 2 * row.size
    want = plain_targets(sizes)
    for source in sizes:
        assert target[source] == pytest.approx(want[source])
        assert taken[source] == round(target[source])
    assert all(row.source_size == sizes[row.source] for row in got)
    assert sorted(map(str, mix_sources(docs.repartition(7), rows_per_range=40).collect())) == sorted(map(str, got))


def test_odd_rows(odd_docs, no_docs):
    got = mix_sources(odd_docs).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert len(got) == odd_docs.count()
    assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])) for r in got)
    assert sum(r.taken for r in got) == pytest.approx(1.5 * sum(r.size for r in got), abs=len(got))
    assert mix_sources(no_docs).count() == 0 and take_mix(no_docs).count() == 0


def test_taken_documents_hold_the_words_of_the_mix(spark):
    docs = made_up(spark, 300)
    mixed = take_mix(docs)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for row in mixed.collect():
        words[row.doc_id] += len(row.text.split())
    assert dict(words) == {r.doc_id: r.taken for r in mix_sources(docs).collect() if r.taken}
