"""Spelling variants against a comparison of every two words; all words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from alertlens.llm.spelling_variants import count_words, near_pairs, near_words, spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@settings(max_examples=200, deadline=None)
@given(*[st.lists(st.text("abcé日", max_size=6), max_size=20)] * 2)
def test_pairs_equal_a_full_comparison(members, queries):
    got = sorted(zip(*(x.tolist() for x in near_pairs(members, queries))))
    assert got == [(i, j) for i, a in enumerate(members) for j, b in enumerate(queries) if one_apart(a, b)]


def made_up(size, seed=2):
    rng = random.Random(seed)
    words = {"".join(rng.choices(["th", "er", "on", "é", "a", "in", "st"], k=rng.randint(2, 6))) for _ in range(size)}
    for word in list(words)[: size // 2]:
        i = rng.randrange(len(word))
        words.add(word[:i] + rng.choice(["", "x", "a"]) + word[i + rng.randint(0, 1):])
    return [(word, rng.choice([3, 4, 5, 9, 20, 20, 50, 300])) for word in sorted(words - {""})]


def brute(rows):
    near = {a: sorted((-m, b) for b, m in rows if one_apart(a, b)) for a, _ in rows}
    form = {a: near[a][0] if near[a] and -near[a][0][0] >= 2 * n else None for a, n in rows}

    def root(a):
        return root(form[a][1]) if form[a] else a

    return {(a, form[a] and form[a][1], root(a), n, len(near[a]), form[a] and -form[a][0]) for a, n in rows}


def test_forms_and_roots_equal_a_full_comparison(spark):
    rows = made_up(900)
    got = spelling_variants(spark.createDataFrame(rows, "word string, n bigint")).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == brute(rows)


def test_more_levels_give_the_same_pairs(spark):
    words = spark.createDataFrame(made_up(300), "word string, n bigint")
    few, many = (sorted(near_words(words, size).collect()) for size in (200_000, 10))
    assert few == many


def test_word_counts(spark, odd_docs, no_docs):
    want = Counter()
    for row in odd_docs.collect():
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), row.text or "")
        want.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lower) if len(w) >= 4)
    got = {r.word: r.n for r in count_words(odd_docs, min_length=4, min_count=2).collect()}
    assert got == {w: n for w, n in want.items() if n >= 2}
    assert spelling_variants(count_words(no_docs)).count() == 0
