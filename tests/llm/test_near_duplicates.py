"""Near-duplicate classes and links against a full comparison of word n-gram sets."""

from __future__ import annotations

import random
import re

from alertlens.llm.components import components
from alertlens.llm.near_duplicates import Forest, near_duplicates, ngram_set


def grams(text, n=5):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return tuple(words), {tuple(words[i: i + n]) for i in range(len(words) - n + 1)}


def brute(rows, threshold=0.8):
    """Links per document and class ids, comparing every two texts."""
    known = [(i, *grams(t)) for i, t in rows]
    links, root = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}

    def top(i):
        return i if root[i] == i else top(root[i])

    for n, (i, words, a) in enumerate(known):
        for j, others, b in known[:n]:
            if words == others or (a and b and len(a & b) >= threshold * len(a | b)):
                links[i] += 1
                links[j] += 1
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return {i: (top(i), links[i]) for i, _ in rows}


def made_up(seed=1):
    """Invented texts: a large group around the threshold, small groups, copies and unlike texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(900)]
    rows = []

    def changed(words, edits):
        words = list(words)
        for _ in range(edits):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        return " ".join(words)

    base = rng.choices(vocabulary, k=120)
    rows += [changed(base, rng.randint(0, 3)) for _ in range(150)]
    for _ in range(60):
        other = rng.choices(vocabulary, k=rng.randint(5, 200))
        rows += [changed(other, e) for e in (0, 1, rng.randint(0, 8))]
    rows += ["Same words, here and THERE!"] * 20 + ["same words here and there"] * 3
    return list(enumerate(rows))


def test_equals_a_full_comparison(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    want = brute(rows)
    # Small blocks, so that the large group is dealt into parts.
    got = near_duplicates(docs, Forest(depths=(7, 5, 3), recall=1.0, block_bytes=60_000)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == want


def test_many_close_copies_do_not_hide_pairs_at_the_threshold(spark):
    # Invented words: pairs of similarity 0.80 beside one large group of closer copies.
    rng = random.Random(5)
    texts = []
    for pair in range(400):
        words = [f"p{pair}x{i}" for i in range(50)]
        texts += [" ".join(words), " ".join([*words[:25], "other", *words[26:]])]
    base = [f"g{i}" for i in range(200)]
    for copy in range(150):
        at = rng.randrange(200)
        texts.append(" ".join([*base[:at], f"c{copy}", *base[at + 1:]]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.n_links for r in near_duplicates(docs).collect()}
    assert [i for i in range(800) if got[i] != 1] == []


def test_odd_rows(spark, odd_docs, no_docs):
    got = near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {(r.class_id, r.n_links) for r in got if r.doc_id in (3, 4)} == {(3, 2)}
    assert {(r.class_id, r.n_copies) for r in got if r.doc_id in (5, 6, 7)} == {(5, 2)}
    assert [r.class_id for r in got if r.doc_id is None] == [None]
    assert near_duplicates(no_docs).count() == 0


def test_pieces_of_a_long_text_have_its_ngrams():
    words = [b"%d" % (i * i % 9973) for i in range(400_000)]
    text = b" ".join(words)
    assert len(text) > 1 << 20
    assert len(ngram_set(text, 5)) == len({tuple(words[i: i + 5]) for i in range(len(words) - 4)})


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(110, 130), (200, 200)]
    got = components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {(r.node, r.root) for r in got} == {(i, 0) for i in range(41)} | {(i, 100) for i in [*range(100, 120), 130]}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
