"""Byte-pair encoding of whole texts from independently encoded fragments.

A merge joins two neighbouring pieces only if the result is a vocabulary token, so two bytes that
never stand side by side inside any token are never merged.  The place between them is a certain
cut: the fragments on its two sides can be encoded alone and their ids put one after the other.
White space never stands inside a token of a word vocabulary, which gives the coarse cuts; the
byte pairs inside words give the finer ones.  Few fragments are distinct, so most are looked up.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from alertlens.llm.batches import kept_in_worker, slices

# Characters that normalising leaves whole and that every Unicode version classes alike.
_PLAIN = re.compile(r"[!-~¡-į]*")


def _byte_letters() -> str:
    """The letter that byte-level vocabularies write for each byte: printable bytes stand for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return "".join(chr(b) if b in printable else chr(next(spare)) for b in range(256))


class FragmentEncoder(dict):
    """Encodes texts with a word-level BPE tokenizer file, fragment by fragment.

    The mapping itself holds the ids of text chunks between white space and of the words in them, as
    little-endian unsigned 32-bit integers; it is emptied when ``max_chunks``
    are held.  Results equal ``Tokenizer.encode(text, add_special_tokens=False)``.
    """

    def __init__(self, tokenizer_json: str, max_chunks: int = 800_000):
        super().__init__()
        spec = json.loads(tokenizer_json)
        model, suffix = spec["model"], spec["model"].get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or spec.get("post_processor"):
            raise ValueError("the tokenizer must be a BPE with an end-of-word suffix and no post-processor")
        spec["truncation"] = spec["padding"] = None
        self.whole = Tokenizer.from_str(json.dumps(spec))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens must match literally")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.last = models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=suffix)
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = _byte_letters()
        code = {letter: b for b, letter in enumerate(self.letters)}
        together = set()
        for token in model["vocab"].keys() - self.special.keys():
            data = [code[c] for c in token.removesuffix(suffix)]
            together.update(zip(data, data[1:]))
        self.cuts = {(a, b) for a in range(256) for b in range(256)} - together
        self.names = {i: t for t, i in self.whole.get_vocab(with_added_tokens=True).items()}
        if any((b, sep) in together or (sep, b) in together for b in range(256) for sep in b" \n"):
            raise ValueError("white space must not occur inside tokens")
        self.max_chunks = max_chunks

    def _fragment(self, data: bytes, last: bool) -> bytes:
        found = (self.last if last else self.inner).tokenize("".join([self.letters[b] for b in data]))
        return struct.pack(f"<{len(found)}I", *[t.id for t in found])

    def _word(self, word: str) -> bytes:
        """Ids of one word, encoded in the fragments between its certain cuts."""
        data = word.encode()
        if self.cuts.isdisjoint(zip(data, data[1:])):
            return self._fragment(data, True)
        start, parts = 0, []
        for i, pair in enumerate(zip(data, data[1:]), 1):
            if pair in self.cuts:
                parts.append(self._fragment(data[start:i], False))
                start = i
        return b"".join([*parts, self._fragment(data[start:], True)])

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isascii() and chunk.isalpha() and chunk.islower():
            ids = self._word(chunk)
        elif _PLAIN.fullmatch(chunk):
            words = self.words.findall(chunk.lower())
            ids = self._word(chunk) if words == [chunk] else b"".join(map(self.__getitem__, words))
        else:
            ids = np.array(self.whole.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers; a null text has none."""
        if not text:
            return b""
        if len(self) > self.max_chunks:
            self.clear()
        found = self.specials.search(text)
        if found:
            return (self.encode(text[: found.start()]) + struct.pack("<I", self.special[found[0]])
                    + self.encode_rest(text, found.end()))
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def encode_rest(self, text: str, start: int) -> bytes:
        """Ids of ``text[start:]``, without recursion over the special tokens in it."""
        parts = []
        for found in self.specials.finditer(text, start):
            parts += [self.encode(text[start: found.start()]), struct.pack("<I", self.special[found[0]])]
            start = found.end()
        return b"".join([*parts, self.encode(text[start:])])

    def decode(self, ids: bytes) -> str:
        """The text of ids as the tokenizer gives it, special tokens kept."""
        values = np.frombuffer(ids, "<u4").tolist()
        if self.whole.decoder is not None:
            return self.whole.decode(values, skip_special_tokens=False)
        return " ".join(map(self.names.__getitem__, values))


def encoder_for(tokenizer_json: str) -> FragmentEncoder:
    """One encoder per tokenizer and Python worker, kept over tasks with the chunks it knows."""
    return kept_in_worker(("encoder", hash(tokenizer_json)), lambda: FragmentEncoder(tokenizer_json))


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read once where the job is planned and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_decode(docs: DataFrame, tokenizer_path: str, text: str = "text", doc_id: str = "doc_id",
                  with_ids: bool = False) -> DataFrame:
    """Encode each whole text and decode it again.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every input row, and with
    ``with_ids`` also ``ids`` and ``decoded``.  The digests are of the ids as little-endian
    unsigned 32-bit integers and of the decoded text in UTF-8.  A null or empty text has no ids
    and decodes to the empty text; a null id stays null; repeated rows come back repeated; other
    columns are not read.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(spec.value)
        for batch in slices(batches):
            counts, digests, decoded_digests, all_ids, texts = [], [], [], [], []
            for value in batch.column("text").to_pylist():
                ids = encoder.encode(value)
                decoded = encoder.decode(ids)
                counts.append(len(ids) // 4)
                digests.append(hashlib.sha256(ids).hexdigest())
                decoded_digests.append(hashlib.sha256(decoded.encode()).hexdigest())
                if with_ids:
                    all_ids.append(np.frombuffer(ids, "<i4"))
                    texts.append(decoded)
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                       pa.array(decoded_digests, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns += [pa.array(all_ids, pa.list_(pa.int32())), pa.array(texts, pa.string())]
                names += ["ids", "decoded"]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    rows = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].alias("text"))
    return rows.mapInArrow(run, schema + (", ids array<int>, decoded string" if with_ids else ""))
