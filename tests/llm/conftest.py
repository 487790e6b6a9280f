"""Rows shared by the tests of the corpus operators; all texts are made up."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, part string"


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, ties, repeated rows and extra columns with clashing names."""
    rows = [
        (3, "Same text twice. It is here.\nAnd a second line!", "en", "b", 1, "x", "y"),
        (3, "Same text twice. It is here.\nAnd a second line!", "en", "b", 1, "x", "y"),
        (4, "Same text twice. It is here.\nAnd a second line!", None, "b", 1, None, None),
        (5, None, "en", "a", None, "x", "y"),
        (6, "", "en", None, 0, "x", "y"),
        (7, " \t\n ", "en", None, 0, "x", "y"),
        (None, "a row without an id", "en", "a", 1, "x", "y"),
        (8, "Ünïcödé ñandú 日本語 🙂 <|endoftext|> don't stop", "de", "ä", 1, "x", "y"),
        (9, "word " * 60_000, "en", "a", 1, "x", "y"),
        (10, "x" * 200_000, "en", "c", 1, "x", "y"),
        (2, "Licensed under the Apache License, Version 2.0.", "en", "c", 1, "x", "y"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
