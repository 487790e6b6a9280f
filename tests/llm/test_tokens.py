"""Fragment-wise encoding and the token files against the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from alertlens.llm.bpe import FragmentEncoder, encode_decode, read_tokenizer
from alertlens.llm.token_files import read_token_files, token_positions, write_token_files


def test_fragments_equal_whole_encoding(tokenizer_path):
    spec = read_tokenizer(tokenizer_path)
    encoder, whole = FragmentEncoder(spec, max_chunks=500), Tokenizer.from_str(spec)
    rng = random.Random(5)
    # Made-up strings that mix cases, accents, joining marks, odd white space and special tokens.
    pool = [*"aeé ñ\n\t'sSdmMlL1²½.,!ÀİΣσς́̀\xa0　\x1c\x1f\x85Ł", "<|endoftext|>", "<|startoftext|>", " the ", "ing"]
    for _ in range(3000):
        text = "".join(rng.choices(pool, k=rng.randint(0, 25)))
        want = whole.encode(text, add_special_tokens=False).ids
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert encoder.decode(ids) == whole.decode(want, skip_special_tokens=False), text


def test_encode_decode_odd_rows(odd_docs, no_docs, tokenizer_path):
    whole = Tokenizer.from_file(tokenizer_path)
    want = []
    for row in odd_docs.collect():
        ids = whole.encode(row.text or "", add_special_tokens=False).ids
        decoded = whole.decode(ids, skip_special_tokens=False)
        want.append((row.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(decoded.encode()).hexdigest()))
    got = [tuple(r) for r in encode_decode(odd_docs, tokenizer_path).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert encode_decode(no_docs, tokenizer_path).count() == 0
    full = encode_decode(odd_docs.where("doc_id = 2"), tokenizer_path, with_ids=True).first()
    assert full.ids == whole.encode("Licensed under the Apache License, Version 2.0.").ids
    assert full.decoded.startswith("licensed</w> under</w>")


def test_token_files_round_trip(spark, odd_docs, no_docs, tokenizer_path, tmp_path):
    whole = Tokenizer.from_file(tokenizer_path)
    folder = str(tmp_path / "tokens")
    write_token_files(odd_docs.repartition(5), tokenizer_path, folder)
    files = read_token_files(spark, folder)
    got = sorted(token_positions(files).collect(), key=lambda r: r.start)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert len(got) == odd_docs.count()
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: (i is not None, i or 0))
    start = 0
    for row in got:
        ids = np.array([*whole.encode(texts[row.doc_id], add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    plan = files.where("doc_id = 8")._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,8)]" in plan
    assert files.where("doc_id = 8").count() == 1

    write_token_files(no_docs, tokenizer_path, str(tmp_path / "none"))
    assert token_positions(read_token_files(spark, str(tmp_path / "none"))).count() == 0
