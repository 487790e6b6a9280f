"""The corpus pipeline and its stages on a small folder of tables; all texts and labels are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from alertlens.llm.near_duplicates import one_per_class

SCHEMA = "doc_id bigint, text string, source string, score double, `a.b` string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good prose, shouting, documents with an invented insult, copies, and odd rows."""
    rng = random.Random(8)
    words = ["river", "stone", "morning", "under", "letter", "quiet", "garden", "seven", "walks", "because", "the", "of"]

    def prose(n):
        return " ".join(rng.choice(words) + str(rng.randrange(60)) for _ in range(n)).capitalize() + "."

    rows, labels = [], []
    for i in range(240):
        kind = i % 4
        text = prose(rng.randint(40, 90))
        if kind == 2:
            text = text.replace(" the", " you zorgblat") + " zorgblat zorgblats"
        if kind == 3:
            text = "!!! " + text.upper().replace(" ", " $$ ")
        rows.append((i, text, f"s{i % 3}", 0.77, "x"))
        labels.append((i, int(kind != 3), int(kind == 2)))
    rows += [(1000 + i, rows[4 * i][1], "s0", 0.1, None) for i in range(20)]
    rows += [(2000, None, None, None, None), (2001, "", "s1", 0.5, "x"), (None, rows[0][1], "s1", 0.5, "x"), rows[1], rows[1]]
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_every_stage_works_on_what_the_one_before_kept(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["drop toxic documents"](spark, docs, tables).persist()
    assert clean.schema == docs.schema
    ids = {r.doc_id for r in clean.collect()}
    assert not ids & set(range(2, 240, 4)) and len(ids & set(range(0, 240, 4))) > 55
    assert {r.score for r in clean.where("doc_id < 240").collect()} == {0.77}
    good = stages["keep good documents"](spark, clean, tables).persist()
    assert good.schema == docs.schema
    ids = {r.doc_id for r in good.collect()}
    assert len(ids & set(range(3, 240, 4))) < 5 and len(ids & set(range(0, 240, 4))) > 50
    single = stages["drop near duplicates"](spark, good, tables).persist()
    texts = [r.text for r in single.collect()]
    assert single.schema == docs.schema and len(texts) == len(set(texts))
    assert {r.text for r in good.where("text <> ''").collect()} <= set(texts)
    mixed = stages["mix sources"](spark, single, tables)
    assert mixed.columns == docs.columns and mixed.count() > single.where("text <> ''").count()
    for held in (clean, good, single):
        held.unpersist()


def test_the_pipeline_ends_in_token_ids(spark, tables):
    got = corpus_pipeline.run(spark, tables)
    assert got.columns == ["doc_id", "n_tokens", "ids", "ids_sha256"]
    rows = got.collect()
    assert rows and all(len(r.ids) == r.n_tokens > 0 for r in rows)


def test_one_document_of_each_class_stays(spark):
    rows = [(5, "one two three four five six"), (3, "One two, three four five six!"), (3, "one two three four five six"),
            (None, "one two three four five six"), (9, "something else"), (9, "something else"), (7, None), (8, ""), (None, "alone")]
    got = one_per_class(spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, class_id string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()[:5]) for r in got) == [(0, "alone"), (3, "one t"), (7, ""), (9, "somet")]
