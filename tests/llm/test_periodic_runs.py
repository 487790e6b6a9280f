"""Periodic runs against a search of every period at every word; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from alertlens.llm.periodic_runs import collapse, find_runs, runs_of, text_runs


def brute(words, min_words=6, min_periods=4):
    """All runs, from the stretches that agree with themselves at each distance."""
    found = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            inside = words[start: start + length]
            if length >= max(min_words, min_periods * period) and not any(
                    inside[q:] == inside[:-q] for q in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(2, 5), st.integers(2, 8))
def test_runs_equal_a_full_search(codes, min_periods, min_words):
    assert runs_of(np.array(codes, int), min_words, min_periods) == brute(codes, min_words, min_periods)


def repetitive(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = [rng.choice("abcdefgh").encode() for _ in range(rng.randint(1, 9))]
        words += rng.choice([1, 1, 3, 4, 5, 7]) * unit + unit[: rng.randint(0, len(unit))]
    return words


def test_texts_equal_a_full_search():
    rng = random.Random(4)
    texts = [repetitive(rng) for _ in range(600)]
    assert text_runs(texts) == [brute(words) for words in texts]
    assert sum(map(len, text_runs(texts))) > 300


def test_runs_lose_all_but_their_first_period():
    words = b"x a b a b a b a b a y".split()
    assert text_runs([words]) == [[(1, 9, 2)]]
    assert collapse(words, [(1, 9, 2)]) == b"x a b y".split()


def test_long_texts():
    rng = random.Random(6)
    unit = [b"%d" % rng.randrange(50) for _ in range(3001)]
    assert text_runs([[b"w"] * 300_000, unit * 60]) == [[(0, 300_000, 1)], [(0, 3001 * 60, 3001)]]


def test_odd_rows(spark, odd_docs, no_docs):
    got = find_runs(odd_docs).collect()
    assert len(got) == odd_docs.count()
    runs = {r.doc_id: [tuple(x) for x in r.runs] for r in got}
    assert {i for i, found in runs.items() if found} == {9}
    assert runs[9] == [(0, 60_000, 1)]
    assert {r.collapsed for r in got if r.doc_id in (5, 6, 7)} == {""}
    assert [r.collapsed for r in got if r.doc_id == 9] == ["word"]
    assert find_runs(no_docs).count() == 0
