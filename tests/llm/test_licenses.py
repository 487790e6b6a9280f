"""Licence notices: base phrases by brute force, edited notices, spans."""

from __future__ import annotations

import re
import time

from alertlens.llm.licenses import NOTICES, PHRASES, NoticeSearch, scan_licenses

# Made-up notices around invented words.
TEXTS = [
    "MIT License, mit-license; MIT\nLICENSE. permit license",
    "under the GNU General  Public License, version 3. Also Apache Licence 2",
    "submit licenses to the cc, by post: cc by",
    "gnu general publik license and the apach license",
    "CC BY-NC 4.0 cc byx acc by é mit licenseé",
    "nothing here", "", None,
]


def test_base_places_by_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    for row in scan_licenses(docs).collect():
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), TEXTS[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for phrase, label in PHRASES for i in range(len(words))
                  if words[i: i + len(phrase.split())] == phrase.split()]
        assert row.n_words == len(words) and row.n_base == len(places)
        assert row.first_word == min((i for i, _ in places), default=None)
        assert row.last_word == max((i for i, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score == 1.0) if places else row.score < 1


def test_edited_notices_are_found_with_their_spans(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert rows[3].labels == "apache,gpl" and rows[3].n_base == 0 and 0.9 < rows[3].score < 1
    assert [(s.first_word, s.end_word, s.edits) for s in rows[3].spans] == [(0, 4, 1), (6, 8, 1)]
    assert rows[1].labels == "apache,gpl,gpl-3.0"
    assert rows[4].labels == "cc-by,cc-by-nc-4.0,mit" and rows[5].labels == ""


def test_an_edit_anywhere_leaves_a_seed():
    search = NoticeSearch([("gnu general public license", "gpl")])
    phrase = "gnu general public license"
    for i in range(len(phrase)):
        for edited in (phrase[:i] + "#" + phrase[i + 1:], phrase[:i] + phrase[i + 1:]):
            assert search.search(f"some words {edited} more"), edited


def test_notices_with_a_version_allow_edits_but_in_its_numbers():
    search = NoticeSearch(NOTICES)
    for text, labels in [
        ("the gnu general public licence version 3 applies", {"gpl-3.0"}),
        ("gnu general publik license version 2", {"gpl-2.0"}),
        ("apache licence version 2 0", {"apache-2.0"}),
        ("apache licence version 1 0", set()), ("apache license version 20", set()),
        ("gnu general public licence version 1", set()), ("gnu general public license version", set()),
    ]:
        assert {f.label for f in search.search(text)} == labels, text


def test_long_texts_full_of_notices_take_linear_time():
    search, text = NoticeSearch([*PHRASES, *NOTICES]), "cc by mit license " * 20_000
    start = time.process_time()
    short = search.search(text)
    once = time.process_time() - start
    assert len(short) == 40_000 and {f.first % 4 for f in short} == {0, 2}
    start = time.process_time()
    assert len(search.search(text * 4)) == 160_000
    assert time.process_time() - start < 10 * once


def test_odd_rows(odd_docs, no_docs):
    got = scan_licenses(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {r.doc_id: r.labels for r in got}[2] == "apache,apache-2.0"
    assert scan_licenses(no_docs).count() == 0
