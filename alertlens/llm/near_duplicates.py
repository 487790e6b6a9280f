"""Near-duplicate documents: a Jaccard join on word n-grams over a MinHash LSH forest.

Every text has a signature of minimum hashes, cut into several trees.  In each tree the signatures
form a trie; texts that share a prefix of it meet.  Long prefixes come first.  They are shortened
until a pair just at the threshold meets with the target recall, so that no pair depends on how many
closer ones there are, and the links found, weighed by how likely each was to be found, reach it too.
All texts that meet are compared exactly.

Groups of near copies are never written out as pairs.  Tasks count each text's links and hand on one
edge per text, from which the classes are built.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm.batches import kept_in_worker, plain_words, slices, stored
from alertlens.llm.components import components

_BASE = 0x9E3779B97F4A7C15 | 1
_PIECE = 1 << 20


class Forest(NamedTuple):
    """Parameters of the join; ``depths`` are the prefix lengths to try, longest first."""

    threshold: float = 0.8
    ngram: int = 5
    trees: int = 20
    depths: tuple[int, ...] = (7, 5, 4)
    recall: float = 0.9995
    block_bytes: int = 1 << 20

    def chance(self, similarity: np.ndarray | float, depth: int) -> np.ndarray | float:
        """Probability that two texts of this similarity share a prefix of ``depth`` in some tree."""
        return 1 - (1 - similarity**depth) ** self.trees


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


_power_tables = _powers(_PIECE)


def ngram_hashes(texts: Sequence[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all word n-grams of texts with single spaces, and how many each text has.

    A polynomial over the bytes gives each n-gram's hash as a difference of two sums, so all texts are
    hashed at once.  Texts of fewer words have none.
    """
    global _power_tables
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    if len(data) > len(_power_tables[0]):
        _power_tables = _powers(2 * len(data))
    up, down = _power_tables
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * up[: len(data)], dtype=np.uint64)])
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    # An empty text stands as one word without letters.
    words = np.array([t.count(b" ") + 1 for t in texts])
    counts = np.maximum(0, words - n + 1)
    first = np.repeat(np.cumsum(words) - words, counts)
    at = first + np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = (sums[ends[at + n - 1]] - sums[starts[at]]) * down[starts[at]]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32)), counts


def _pieces(text: bytes, n: int) -> list[bytes]:
    """A long text in pieces that share ``n - 1`` words, so that together they have its n-grams."""
    if len(text) <= _PIECE:
        return [text]
    words = text.split(b" ")
    step = max(n, len(words) * _PIECE // len(text))
    return [b" ".join(words[i: i + step + n - 1]) for i in range(0, max(1, len(words) - n + 1), step)]


def ngram_set(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct n-gram hashes of one text."""
    return np.unique(np.concatenate([ngram_hashes([piece], n)[0] for piece in _pieces(text, n)]))


def signatures(texts: Sequence[bytes], forest: Forest) -> list[np.ndarray | None]:
    """Minimum hashes of each text's n-grams, 32 bits each; None for a text without n-grams."""
    rng = np.random.default_rng(11)
    size = forest.trees * forest.depths[0]
    factors = rng.integers(0, 1 << 31, size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, size, dtype=np.uint32)
    pieces = [(i, piece) for i, text in enumerate(texts) for piece in _pieces(text, forest.ngram)]
    hashes, counts = ngram_hashes([piece for _, piece in pieces], forest.ngram)
    full = np.flatnonzero(counts)
    out: list[np.ndarray | None] = [None] * len(texts)
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.stack([np.minimum.reduceat(low * a + b, starts) for a, b in zip(factors, shifts)], axis=1)
        for row, piece in zip(least, full):
            owner = pieces[piece][0]
            out[owner] = row if out[owner] is None else np.minimum(out[owner], row)
    return [None if row is None else row.view(np.int32) for row in out]


def similarities(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of every two sets of a block."""
    sizes = np.array([len(s) for s in sets])
    values, code, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    # What only one set holds is in no overlap.
    shared = seen > 1
    column = np.cumsum(shared) - 1
    keep = shared[code]
    owner, column = owner[keep], column[code[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        overlap += held @ held.T
        del held
    # In place, as these matrices are most of what a task holds.
    union = np.add.outer(sizes.astype(np.float32), sizes.astype(np.float32))
    union -= overlap
    overlap /= np.maximum(union, 1, out=union)
    return overlap


def _compare(table: pa.Table, forest: Forest, depth: int, longer: int | None) -> dict[str, list]:
    """Links within one block of texts: per linked text their number and one text of its group."""
    keys, parts = table.column("text_key").to_pylist(), table.column("part").to_numpy()
    tree, copies = table.column("tree")[0].as_py(), table.column("copies").to_numpy()
    sign = np.stack(table.column("signature").to_numpy(zero_copy_only=False)).reshape(len(keys), forest.trees, -1)
    likeness = similarities([ngram_set(w, forest.ngram) for w in table.column("words").to_pylist()])
    linked = likeness >= np.float32(forest.threshold)
    np.fill_diagonal(linked, False)
    if table.column("cross")[0].as_py():
        linked &= parts[:, None] != parts[None, :]
    near = linked.copy()

    # A pair counts in the first tree where it meets, unless it met at a longer prefix.
    def met(t: int, size: int) -> np.ndarray:
        _, code = np.unique(sign[:, t, :size], axis=0, return_inverse=True)
        code = code.reshape(-1)
        return code[:, None] == code[None, :]

    for t in range(forest.trees if longer else tree):
        if not linked.any():
            break
        if t < tree:
            linked &= ~met(t, depth)
        elif longer:
            linked &= ~met(t, longer)
    group = np.arange(len(keys))
    while near.any():
        least = np.array([min(own, group[row].min(initial=own)) for own, row in zip(group, near)])
        if (least == group).all():
            break
        group = least
    rows = np.flatnonzero(near.any(axis=1))
    expected = np.array([(1 / forest.chance(np.clip(like[row], 0.5, 1).astype(float), depth)).sum()
                         for like, row in zip(likeness, linked)])
    return {"text_key": [keys[i] for i in rows], "near_key": [keys[group[i]] for i in rows],
            "links": (linked @ copies)[rows].tolist(), "found": linked.sum(axis=1)[rows].tolist(),
            "expected": expected[rows].tolist()}


_LINKS = pa.schema([("text_key", pa.binary()), ("near_key", pa.binary()), ("links", pa.int64()),
                    ("found", pa.int64()), ("expected", pa.float64())])


def _links_at(depth: int, longer: int | None, texts: DataFrame, words: DataFrame, done: DataFrame | None,
              forest: Forest) -> tuple[DataFrame, DataFrame]:
    """Links of texts that share a prefix of ``depth``, and the sets of texts that were compared."""
    places = _places(texts, forest, depth)
    met = (places.groupBy("tree", "prefix")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("weight"),
                F.bit_xor(F.xxhash64("text_key")).alias("mark"), F.bit_xor(F.xxhash64("text_key", F.lit(1))).alias("mark2"))
           .where("n > 1"))
    # Most texts that meet do so in several trees; a set of texts is compared in the first of them.
    sets = (met.groupBy("n", "mark", "mark2")
            .agg(F.min(F.struct("tree", "prefix", F.ceil(F.col("weight") / forest.block_bytes).alias("parts"))).alias("at")))
    if done is not None:
        sets = sets.join(done, ["n", "mark", "mark2"], "left_anti")
    sets = stored(sets.select("n", "mark", "mark2", "at.*"), "near-sets")
    # A large set is dealt into parts, and every two parts meet in a block.
    part = F.pmod(F.xxhash64("text_key", F.lit(2)), F.col("parts"))
    blocks = (places.join(sets.select("tree", "prefix", "parts"), ["tree", "prefix"])
              .withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
              .select("text_key", "tree", "prefix", "part", F.least("part", "other").alias("one"),
                      F.greatest("part", "other").alias("two"), (F.col("part") != F.col("other")).alias("away")))
    members = blocks.join(words, "text_key").withColumn("cross", F.col("one") != F.col("two"))

    def run(table: pa.Table) -> pa.Table:
        if table.num_rows < 2:
            return _LINKS.empty_table()
        return pa.Table.from_pydict(_compare(table, forest, depth, longer), schema=_LINKS)

    found = members.groupBy("tree", "prefix", "one", "two").applyInArrow(
        run, "text_key binary, near_key binary, links bigint, found bigint, expected double")
    return stored(found, "near-links"), sets.select("n", "mark", "mark2")


def _places(texts: DataFrame, forest: Forest, depth: int) -> DataFrame:
    """One row per text and tree with a hash of the signature's first ``depth`` values there."""
    longest = forest.depths[0]
    prefixes = F.array(*[F.xxhash64(F.slice("signature", t * longest + 1, depth)) for t in range(forest.trees)])
    return texts.select("text_key", "weight", F.posexplode(prefixes).alias("tree", "prefix"))


def near_duplicates(docs: DataFrame, forest: Forest = Forest(), text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, class_id, n_links, n_copies, class_key, text_hash`` for every document.

    Two documents are linked if the sets of their word n-grams have a Jaccard similarity of at least
    ``forest.threshold``, or if their words are equal.  ``n_links`` counts a document's links,
    ``n_copies`` those of equal words.  Documents joined by links share a ``class_key`` and a ``class_id``,
    the smallest id among them.  ``text_hash`` is Spark's ``xxhash64`` of the text.  Words are runs of ASCII
    letters and digits and non-ASCII characters in lower case.

    Texts with fewer words than an n-gram are linked to equal ones only; null and empty texts are equal.
    Repeated rows are copies of each other.  A null id keeps its class, whose id is null only if all its
    ids are.  Other columns are not read.
    """
    rows = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].alias("text"))
    hashed = rows.withColumn("text_hash", F.xxhash64("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_in_worker("near-duplicates", dict)
        for batch in slices(batches, max_bytes=1 << 20):
            words = [b" ".join(plain_words(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array([_key(w) for w in words], pa.binary()),
                 pa.array([len(w) + 1000 for w in words], pa.int64()),
                 pa.array(signatures(words, forest), pa.list_(pa.int32()))],
                ["doc_id", "text_hash", "text_key", "weight", "signature"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = [b" ".join(plain_words(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_key(w) for w in words], pa.binary()), pa.array(words, pa.binary())], ["text_key", "words"])

    signed = stored(hashed.mapInArrow(
        sign, "doc_id bigint, text_hash bigint, text_key binary, weight bigint, signature array<int>"), "near-signatures")
    texts = stored(signed.groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("weight").alias("weight"),
        F.first("signature").alias("signature")), "near-texts")
    forested = texts.where("signature is not null")
    # Only texts that share the shortest prefix with another are ever compared.
    shortest = _places(forested, forest, forest.depths[-1])
    meeting = shortest.join(shortest.groupBy("tree", "prefix").count().where("count > 1"), ["tree", "prefix"], "left_semi")
    spelt = rows.mapInArrow(spell, "text_key binary, words binary").groupBy("text_key").agg(F.first("words").alias("words"))
    words = stored(spelt.join(meeting.select("text_key").distinct(), "text_key")
                   .join(forested.select("text_key", "copies", "signature"), "text_key"), "near-words")

    links, done, longer = None, None, None
    for depth in forest.depths:
        found, compared = _links_at(depth, longer, forested, words, done, forest)
        links = found if links is None else links.unionByName(found)
        done = compared if done is None else done.unionByName(compared)
        longer = depth
        # Many close copies would hide the loss of pairs near the threshold in the sums over all links.
        if forest.chance(forest.threshold, depth) < forest.recall:
            continue
        sums = links.agg(F.sum("found").alias("found"), F.sum("expected").alias("expected")).first()
        if sums.found and sums.found >= forest.recall * sums.expected:
            break

    groups = components(links.select(F.col("text_key").alias("a"), F.col("near_key").alias("b")))
    counted = links.groupBy("text_key").agg(F.sum("links").alias("links"))
    classed = (texts.select("text_key", "first_id", "copies")
               .join(groups.select(F.col("node").alias("text_key"), "root"), "text_key", "left")
               .join(counted, "text_key", "left")
               .withColumn("root", F.coalesce("root", "text_key")))
    least = classed.groupBy("root").agg(F.min("first_id").alias("class_id"))
    classes = classed.join(least, "root").select(
        "text_key", "class_id", F.col("root").alias("class_key"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        (F.col("copies") - 1).alias("n_copies"))
    return signed.select("doc_id", "text_hash", "text_key").join(classes, "text_key").select(
        "doc_id", "class_id", "n_links", "n_copies", "class_key", "text_hash")


def one_per_class(docs: DataFrame, forest: Forest = Forest(), text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The document with the smallest id of each near-duplicate class, with the columns of ``docs``.

    Null ids come last; of documents with one id the text's hash decides, and of repeated rows one stays.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    kept = (near_duplicates(docs, forest, text, doc_id).groupBy("class_key").agg(F.min(order).alias("kept"))
            .select("kept.doc_id", "kept.text_hash"))
    # Null ids take part in the join as an id of their own.
    key = [F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("id"), F.col("doc_id").isNull().alias("no_id")]
    rows = docs.select(F.struct("*").alias("doc"), docs[doc_id].alias("doc_id"), F.xxhash64(docs[text]).alias("text_hash"))
    return (rows.select("doc", *key, "text_hash")
            .join(kept.select(*key, "text_hash"), ["id", "no_id", "text_hash"], "left_semi")
            .dropDuplicates(["id", "no_id", "text_hash"]).select("doc.*"))


def _key(words: bytes) -> bytes:
    return hashlib.blake2b(words, digest_size=16).digest()
