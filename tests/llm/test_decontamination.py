"""Benchmark passages against a plain search for every window at every word; all texts are made up."""

from __future__ import annotations

import random
import re

from alertlens.llm.decontamination import find_contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=10):
    """Words, hit words and item ids of one text."""
    have, hit, ids = words(text), set(), set()
    for item, item_text in items:
        of = words(item_text)
        size = min(window, len(of))
        for a in range(len(of) - size + 1 if of else 0):
            for b in range(len(have) - size + 1):
                if have[b: b + size] == of[a: a + size]:
                    hit.update(range(b, b + size))
                    ids.add(item)
    return len(have), len(hit), sorted(str(i) for i in ids if i is not None)


def test_equals_a_plain_search(spark):
    rng = random.Random(3)
    some = ["the", "a", "Élan", "élan", "of", "x1", "日本", "end", "so", "it"]
    texts = [" ".join(rng.choices(some, k=rng.randint(0, 40))) for _ in range(30)]
    items = [(i, t) for i, t in enumerate(texts[:12])] + [(3, texts[3]), (40, "One. two"), (41, "single"), (42, "..."),
                                                          (None, texts[5]), (43, None), (7, "tail of it")]
    docs = []
    for i in range(80):
        parts = rng.choices(some, k=rng.randint(0, 30)) + words(rng.choice(texts))[rng.randint(0, 3):] + rng.choices(
            ["THE", "single", "one two", "\n", "end"], k=rng.randint(0, 3))
        docs.append((i, rng.choice([" ", ", ", "\t"]).join(parts)))
    docs += [(80, None), (81, ""), (82, texts[4]), (82, texts[4]), (None, texts[6]), (83, "!single"), (84, texts[2] * 200)]
    got = find_contamination(
        spark.createDataFrame([(*d, "w", 1) for d in docs], "doc_id bigint, text string, window string, length int"),
        spark.createDataFrame([(*i, "x") for i in items], "item_id bigint, text string, doc_id string")).collect()
    want = [(i, *brute(t, items)) for i, t in docs]
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.n_words, r.n_hit, r.item_ids)) for r in got)
    assert sum(r.n_hit > 0 for r in got) > 20


def test_odd_rows(spark, odd_docs, no_docs):
    items = odd_docs.selectExpr("doc_id as item_id", "text")
    got = find_contamination(odd_docs, items).collect()
    assert len(got) == odd_docs.count()
    assert all(r.n_hit == r.n_words for r in got)
    none = no_docs.selectExpr("doc_id as item_id", "text")
    assert {(r.n_hit, r.n_items) for r in find_contamination(odd_docs, none).collect()} == {(0, 0)}
    assert find_contamination(no_docs, items).count() == 0
