"""Merkle fingerprints: equality, likeness, located edits, and neighbours over ranges."""

from __future__ import annotations

import hashlib

from alertlens.llm.fingerprints import (
    edited_span,
    fingerprint_documents,
    fingerprint_edits,
    likeness,
    merkle_tree,
)

# Made-up sentences.
TEXT = "\n".join(f"Line {i} says {i * i}. It ends with {i + 7}!" for i in range(60))


def test_likeness_follows_shared_branches():
    tree = merkle_tree(TEXT)
    assert likeness(tree, merkle_tree(TEXT)) == 1.0
    assert likeness(tree, merkle_tree("Nothing alike.\nReally.")) == 0.0
    assert likeness(merkle_tree(""), merkle_tree(None)) == 1.0
    half = TEXT[: len(TEXT) // 2]
    assert 0.6 < likeness(tree, merkle_tree(half)) < 0.7
    assert likeness(tree, merkle_tree("A new first line.\n" + TEXT)) > 0.97


def test_differing_branches_locate_an_edit():
    at = TEXT.index("Line 30")
    changed = TEXT[:at] + "Lime" + TEXT[at + 4:]
    start, end = edited_span(merkle_tree(TEXT), merkle_tree(changed))
    assert at - 30 <= start <= at < end <= at + 60
    assert edited_span(merkle_tree(TEXT), merkle_tree(TEXT)) is None


def test_neighbours_and_edits_by_brute_force(odd_docs, no_docs):
    rows = sorted(((r.doc_id, r.text or "") for r in odd_docs.collect()),
                  key=lambda r: (r[0] is None, -(r[0] or 0)))
    want = []
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        want.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(),
                     merkle_tree(text).digest.hex(), merkle_tree(edited).digest.hex(), text == edited, text == after))
    got = fingerprint_edits(odd_docs.repartition(4)).collect()
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256, r.fingerprint, r.edited_fingerprint,
                   r.near_edited == 1.0, r.near_next == 1.0) for r in got if r.doc_id) == sorted(
                       w for w in want if w[0])
    assert len(got) == len(want)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert fingerprint_edits(no_docs).count() == 0


def test_one_document_is_its_own_neighbour(spark):
    row = fingerprint_edits(spark.createDataFrame([(1, "abcd")], "doc_id bigint, text string")).first()
    assert row.edited_sha256 == hashlib.sha256(b"abab").hexdigest() and row.near_next == 1.0


def test_equal_texts_share_a_fingerprint(odd_docs):
    roots = {r.doc_id: r.fingerprint for r in fingerprint_documents(odd_docs).collect()}
    assert roots[3] == roots[4] and roots[5] == roots[6] and roots[3] != roots[7]
