"""Benchmark passages in training documents: a prefix-filtered set join on word shingles.

A document holds a window of a benchmark item only if it holds every shingle of that window.  So one
shingle, the window's rarest, is enough to find all candidates.  Where it stands in the window says
where the window would start in the document; there the words themselves are compared.

All steps are DataFrame expressions.  Documents are read as a stream of word positions, which is
filtered by the join before anything is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlens.llm.batches import stored

# Words are runs of ASCII letters and digits and of non-ASCII characters; this matches what is between them.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """The words of a text in order, in their own case; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def _plain(text: Column) -> Column:
    """A text with A-Z in lower case."""
    return F.translate(text, _UPPER, _UPPER.lower())


def _tokens(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """``rows`` with ``at`` and ``token``: a hash of the shingle that starts at each word, for each of ``sizes``.

    Shingles cut off by the end of ``words`` are hashed too, which can only add candidates.
    """
    # The outer form keeps Spark from splitting each text again to test for empty arrays.
    placed = rows.select("*", F.posexplode_outer("words").alias("at", "first")).where("at is not null")
    shingles = [F.xxhash64("first", *[F.get("words", F.col("at") + i) for i in range(1, size)]) for size in sizes]
    token = shingles[0] if len(shingles) == 1 else F.explode_outer(F.array(*shingles))
    return placed.withColumn("token", token).drop("first")


def _parts(rows: DataFrame, column: str, part_bytes: int = 32 << 20) -> list[DataFrame]:
    """``rows`` dealt by a hash of ``column`` into parts small enough to be sent to every task."""
    size = rows.agg(F.sum(F.octet_length(F.col(column).cast("string")) + 64)).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    return [F.broadcast(rows.where(F.pmod(F.xxhash64(column), F.lit(parts)) == part)) for part in range(parts)]


def item_windows(items: DataFrame, window: int, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """``item_id, window, length``: every run of ``window`` words of each item, or all words of a shorter one."""
    words = items.select(items[item_id].alias("item_id"), words_of(_plain(items[text])).alias("words")).where(F.size("words") > 0)
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))))
    return (words.withColumn("start", start)
            .select("item_id", F.array_join(F.slice("words", F.col("start"), F.lit(window)), " ").alias("window"),
                    F.least(F.size("words"), F.lit(window)).alias("length")).distinct())


def find_windows(texts: DataFrame, windows: DataFrame, shingle: int = 3) -> DataFrame:
    """Every place where one of ``windows`` (``window``, ``length``) stands in a text.

    ``texts`` has ``words`` besides columns that name a text; these come back with ``start``, ``length``
    and ``window``.  Tasks read the texts once for each 32 MB of windows, so no text is ever shuffled.
    """
    names = [c for c in texts.columns if c != "words"]
    sizes = [r.size for r in windows.select(F.least("length", F.lit(shingle)).alias("size")).distinct().collect()]
    if not sizes:
        return texts.select(*names, F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit("").alias("window")).limit(0)
    size = F.least("length", F.lit(shingle))
    spelt = _tokens(windows.withColumn("words", F.split("window", " ")), sizes)
    # A shingle of the window's own size lies wholly inside it.
    sized = F.xxhash64(*[F.when(size > i, F.get("words", F.col("at") + i)) for i in range(shingle)])
    inside = stored(spelt.where((F.col("at") + size <= F.col("length")) & (F.col("token") == sized))
                    .select("window", "length", "at", "token").distinct(), "window-shingles")

    tokens = _tokens(texts.select("words"), sizes).select("token")
    known = stored(inside.select("token").distinct(), "window-tokens")
    counts = reduce(DataFrame.unionByName, [tokens.join(part, "token") for part in _parts(known, "token")])
    counts = counts.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    # A shingle that no text holds rules its windows out.
    rarest = stored(inside.join(counts, "token", "left").groupBy("window", "length")
                    .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "at")).alias("key"))
                    .where("key.n > 0")
                    .select("window", "length", F.col("key.token").alias("token"), F.col("key.at").alias("offset")),
                    "window-keys")

    places = _tokens(texts, sizes)
    first = F.col("at") - F.col("offset")
    same = F.array_join(F.slice("words", F.greatest(first, F.lit(0)) + 1, F.col("length")), " ") == F.col("window")
    found = [places.join(part, (places["token"] == part["token"]) & (first >= 0) & same) for part in _parts(rarest, "window")]
    return reduce(DataFrame.unionByName, found).select(*names, first.alias("start"), "length", "window")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 3, text: str = "text",
                       doc_id: str = "doc_id", item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, item_ids`` for every document.

    A document word is hit if it is part of ``window`` consecutive words that also stand in an item; an
    item of fewer words counts as a whole.  ``item_ids`` are the items concerned, as strings in order.
    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z in lower case.

    Null and empty texts have no words, and items without words match nothing.  Repeated rows come back
    repeated, each with the same result.  A null item id hits words but is not listed.  Other columns are
    not read.
    """
    key = ["doc_id", "text_hash"]
    named = docs.select(docs[doc_id].alias("doc_id"), F.xxhash64(docs[text]).alias("text_hash"), docs[text].alias("text"))
    rows = named.select(*key, words_of(_plain(F.col("text"))).alias("words"))
    known = stored(item_windows(items, window, item_text, item_id), "item-windows")
    found = stored(find_windows(rows, known.select("window", "length").distinct(), shingle), "found-windows")

    # Places are walked in order; each adds the words beyond the furthest end so far.
    so_far = Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    hit = (found.groupBy(*key, "start").agg(F.max("length").alias("length"))
           .withColumn("end", F.col("start") + F.col("length"))
           .withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest(
               "start", F.coalesce(F.max("end").over(so_far), F.lit(0)))))
           .groupBy(*key).agg(F.sum("new").alias("n_hit")))
    held = (found.select(*key, "window").distinct().join(known.select("window", "item_id"), "window")
            .groupBy(*key).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))

    counted = named.select(*key, F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"))
    of = hit.join(held, (hit["doc_id"].eqNullSafe(held["doc_id"])) & (hit["text_hash"] == held["text_hash"])).select(
        hit["doc_id"].alias("of_id"), hit["text_hash"].alias("of_hash"), "n_hit", "item_ids")
    return (counted.join(of, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("bigint").alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
