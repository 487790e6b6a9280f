"""Merkle-tree fingerprints of documents.

A text is a tree: pieces of sentences, paragraphs, sections, the whole.  Each node's digest covers
its children's, so equal roots mean equal texts, and two trees are compared from the top, going
down only where branches differ.  Sections end where a paragraph's own digest says so, hence an
edit moves no boundary elsewhere.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm.batches import slices, stored

# A sentence, or a stretch of 96 characters of a longer one.
_PIECE = re.compile(r"[^.!?]{1,96}[.!?]*\s*|[.!?]+\s*")
_SECTION_ODDS = 8


class Node(NamedTuple):
    """A node of the tree; ``size`` counts the characters below it, pieces have no children."""

    digest: bytes
    size: int
    children: tuple = ()


def _digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def _parent(children: list[Node]) -> Node:
    return Node(_digest(b"".join([c.digest for c in children])), sum([c.size for c in children]), tuple(children))


def merkle_tree(text: str | None) -> Node:
    """The tree of a whole text; a null text has the tree of the empty text."""
    sections, section = [], []
    for line in (text or "").splitlines(keepends=True):
        paragraph = _parent([Node(_digest(p.encode()), len(p)) for p in _PIECE.findall(line)])
        section.append(paragraph)
        if paragraph.digest[0] % _SECTION_ODDS == 0:
            sections.append(_parent(section))
            section = []
    return _parent([*sections, _parent(section)] if section else sections)


def _shared(a: list[Node], b: list[Node]) -> int:
    """Characters below equal nodes, going down into the ones that differ."""
    if not a or not b:
        return 0
    left, total, rest = Counter([n.digest for n in b]), 0, []
    for node in a:
        if left[node.digest] > 0:
            left[node.digest] -= 1
            total += node.size
        else:
            rest += node.children
    other = []
    for node in reversed(b):
        if left[node.digest] > 0:
            left[node.digest] -= 1
            other += node.children
    return total + _shared(rest, other)


def likeness(a: Node, b: Node) -> float:
    """Share of characters in branches that both trees have: 1 for equal texts, 0 for nothing in common."""
    if a.digest == b.digest:
        return 1.0
    return min(2 * _shared([a], [b]) / max(1, a.size + b.size), 1.0)


def edited_span(a: Node, b: Node) -> tuple[int, int] | None:
    """First and last character (exclusive) of ``a`` under branches that differ from ``b``; None if equal."""
    if a.digest == b.digest:
        return None

    def same(x: tuple, y: tuple) -> int:
        size = 0
        for p, q in zip(x, y):
            if p.digest != q.digest:
                return size + same(p.children[::step], q.children[::step])
            size += p.size
        return size

    step = 1
    start = same((a,), (b,))
    step = -1
    return start, max(start, a.size - same((a,), (b,)))


def _with_next(text: str, tree: Node, after: str, after_tree: Node) -> list:
    """The columns that compare a text with its edited version and with the next document."""
    half = len(text) // 2
    edited = text[: len(text) - half] + after[:half]
    edited_tree = merkle_tree(edited)
    span = edited_span(tree, edited_tree) or (None, None)
    return [len(text), hashlib.sha256(edited.encode()).hexdigest(), tree.digest.hex(), edited_tree.digest.hex(),
            likeness(tree, edited_tree), likeness(tree, after_tree), *span]


_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ("edit_start", pa.int64()), ("edit_end", pa.int64())])
_COLUMNS = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double, edit_start bigint, edit_end bigint")


def fingerprint_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_chars, fingerprint`` of every row: the root of its whole text's tree in hexadecimal.

    Null and empty texts share one fingerprint.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t or "") for t in texts], pa.int64()),
                 pa.array([merkle_tree(t).digest.hex() for t in texts], pa.string())],
                ["doc_id", "n_chars", "fingerprint"])

    return docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].alias("text")).mapInArrow(
        run, "doc_id bigint, n_chars bigint, fingerprint string")


def fingerprint_edits(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Fingerprints of every document and of an edited version that takes text from the next document.

    Documents stand in descending id order (null ids last, equal ids by a hash of their text); after
    the last comes the first.  The edit replaces the last half of a text (rounded down) by as many
    characters from the start of the next one.  ``near_edited`` and ``near_next`` are the
    likeness of the document's tree to the edited text's and to the next document's;
    ``edit_start`` and ``edit_end`` bound the differing branches, null if there are none.

    The texts are shuffled once, by ranges of ids.  Only the two documents at the edges of each range
    are kept for a second step, which joins each range's last document with the next range's first.
    Null texts count as empty; repeated rows come back repeated; other columns are not read.
    """
    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None

        def edge(kind: str, row: tuple) -> pa.RecordBatch:
            empty = [pa.nulls(1, field.type) for field in _RESULT][1:]
            return pa.RecordBatch.from_arrays(
                [pa.array([row[0]], pa.int64()), *empty, pa.array([kind]), pa.array([part], pa.int32()),
                 pa.array([row[1]], pa.string())], [*_RESULT.names, "edge", "part", "text"])

        for batch in slices(batches):
            out = []
            for key, value in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                row = (key, value or "", merkle_tree(value))
                if last is None:
                    yield edge("first", row)
                else:
                    out.append([last[0], *_with_next(last[1], last[2], row[1], row[2])])
                last = row
            columns = list(zip(*out)) or [()] * len(_RESULT)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, f.type) for c, f in zip(columns, _RESULT)), pa.nulls(len(out), pa.string()),
                 pa.nulls(len(out), pa.int32()), pa.nulls(len(out), pa.string())],
                [*_RESULT.names, "edge", "part", "text"])
        if last is not None:
            yield edge("last", last)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[r["doc_id"], *_with_next(r["text"], merkle_tree(r["text"]), r["after"], merkle_tree(r["after"]))]
                    for r in batch.to_pylist()]
            columns = list(zip(*rows)) or [()] * len(_RESULT)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RESULT)], schema=_RESULT)

    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    rows = stored(docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].alias("text"))
                  .repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(within, f"{_COLUMNS}, edge string, part int, text string"), "fingerprints")
    # One number per range that has rows.
    parts = [r.part for r in rows.where("edge = 'first'").select("part").orderBy("part").collect()]
    following = docs.sparkSession.createDataFrame(
        list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    firsts = rows.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("after"))
    lasts = rows.where("edge = 'last'").select("part", "doc_id", "text")
    edges = lasts.join(following, "part").join(firsts, "next_part").select("doc_id", "text", "after")
    return rows.where("edge is null").select(*_RESULT.names).unionByName(edges.mapInArrow(across, _COLUMNS))
