"""Shards: balance, gapless rows, stored map versions, and small moves when the shard count grows."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from alertlens.llm.sharding import Load, assign_slots, read_map, rebalance_slots, shard_documents


def test_bytes_are_near_equal_and_rows_gapless(spark, tmp_path):
    # A tenth of all rows share one text.
    docs = spark.createDataFrame([(i, "same " * 20 if i % 10 == 0 else f"row {i} " * (i % 40)) for i in range(6000)],
                                 "doc_id bigint, text string")
    got = shard_documents(docs, map_folder=str(tmp_path)).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    held, rows = Counter(), defaultdict(list)
    for row in got:
        data = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
        held[row.shard] += row.size
        rows[row.shard].append(row.row_in_shard)
    assert len(got) == 6000 and set(held) == set(range(8))
    assert max(held.values()) < 1.02 * min(held.values())
    assert all(sorted(r) == list(range(len(r))) for r in rows.values())
    assert read_map(spark, str(tmp_path), 1).selectExpr("sum(n_rows)").first()[0] == 6000


def test_equal_texts_share_a_shard(spark):
    docs = spark.createDataFrame([(i, f"text {i // 4}") for i in range(4000)], "doc_id bigint, text string")
    shards = defaultdict(set)
    for row in shard_documents(docs).collect():
        shards[row.text_crc32].add(row.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_a_text_heavier_than_a_shard_stays_whole(spark):
    docs = spark.createDataFrame([(i, "same text" if i % 3 == 0 else f"row {i:05}") for i in range(6000)], "doc_id bigint, text string")
    got = shard_documents(docs).collect()
    common = {r.shard for r in got if r.text_crc32 == zlib.crc32(b"same text")}
    held = Counter(r.shard for r in got)
    assert len(common) == 1 and held.pop(common.pop()) == 2000
    assert len(held) == 7 and max(held.values()) < 1.02 * min(held.values())


def test_a_common_text_is_cut_into_cells_of_one_shard(spark):
    docs = spark.createDataFrame([(i, "common" if i % 20 == 0 else f"text {i}") for i in range(8000)],
                                 "doc_id bigint, text string")
    got = shard_documents(docs).collect()
    assert len({r.shard for r in got if r.text_crc32 == zlib.crc32(b"common")}) == 1
    rows = defaultdict(list)
    for row in got:
        rows[row.shard].append(row.row_in_shard)
    assert all(sorted(r) == list(range(len(r))) for r in rows.values())


def test_growing_moves_cells_only_into_the_new_shard():
    loads = [Load(i, 0, 100 + i * 7 % 50, 3) for i in range(1000)]
    first = assign_slots(loads, 8)
    grown = rebalance_slots(first, loads, 9)
    moved = [k for k in first if first[k] != grown[k]]
    assert all(grown[k] == 8 for k in moved) and len(moved) < 1000 / 8
    held = Counter()
    for load in loads:
        held[grown[load.virtual_slot, load.cell]] += load.bytes
    assert max(held.values()) < 1.03 * min(held.values())
    assert rebalance_slots(grown, loads, 9) == grown


def test_a_rerun_edits_the_stored_map(spark, tmp_path):
    docs = spark.range(6000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    folder = str(tmp_path / "map")
    runs = [shard_documents(docs.where("doc_id < 5000"), 8, map_folder=folder).collect(),
            shard_documents(docs, 8, map_folder=folder).collect(),
            shard_documents(docs, 9, map_folder=folder).collect()]
    assert [{r.map_version for r in run} for run in runs] == [{1}, {2}, {3}]
    at = [{r.doc_id: r.shard for r in run} for run in runs]
    assert sum(at[0][i] != at[1][i] for i in at[0]) < 0.1 * len(at[0])
    moved = [i for i in at[1] if at[1][i] != at[2][i]]
    assert len(moved) < 0.13 * len(at[1]) and {at[2][i] for i in moved} == {8}
    held = Counter(at[2].values())
    assert len(held) == 9 and max(held.values()) < 1.1 * min(held.values())


def test_odd_rows(odd_docs, no_docs):
    got = shard_documents(odd_docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in odd_docs.collect())
    assert {r.size for r in got if r.doc_id in (5, 6)} == {1}
    assert shard_documents(no_docs).count() == 0
