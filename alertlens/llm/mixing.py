"""Mixing sources to target weights: how many words of each document a training mix takes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.llm.batches import stored

# Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: int) -> DataFrame:
    """Target words per source: ``sizes`` has one row per source with ``source`` and ``source_size``.

    Sources in code point order (null last) get the weights in turn and share ``share`` times all
    words by weight.  No target passes ``max_epochs`` times its source's size; what would go beyond
    is shared again by weight among the others.  That leaves one level: each target is the smaller of
    its limit and level times weight.  The windows run over one row per source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limited = (sizes.withColumn("source_rank", rank)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                  (F.col("source_rank") % len(weights) + 1).cast("int")))
               .withColumn("most", (F.col("source_size") * max_epochs).cast("double"))
               .withColumn("full_at", F.col("most") / F.col("weight")))
    by_limit = Window.orderBy("full_at", "source_rank")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (wanted - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (limited.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
            .drop("weight", "most", "full_at", "level"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: int = 2,
                seed: int = 17, rows_per_range: int = 50_000, text: str = "text", doc_id: str = "doc_id",
                source: str = "source") -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every document.

    Each document has a hash-random key.  Within its source, documents are range-sorted by key and a
    distributed prefix sum of words places them one after the other; whole epochs are taken first,
    then documents in key order until the source's budget is spent to the word, so the last document
    may be taken in part.  The same input and seed give the same mix.

    A source is cut into as many key ranges as its rows need, so a source with most of the rows is
    sorted by many tasks.  Null texts have no words; a null source is a source of its own; repeated
    rows are placed one after the other; other columns are not read.
    """
    sized = stored(docs.select(
        docs[doc_id].alias("doc_id"), docs[source].alias("source"),
        F.regexp_count(F.coalesce(docs[text], F.lit("")), F.lit(WORD)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), docs[doc_id], docs[text]).alias("key")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    budget = F.round("target").cast("bigint")
    targets = stored(
        source_targets(totals, weights, share, max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
        .withColumn("ranges", F.ceil(F.col("n_docs") / rows_per_range)), "mix-targets")

    # The key's upper 53 bits as a number from 0 to 1 choose the range.
    at = F.shiftrightunsigned("key", 11) / F.lit(float(1 << 53))
    placed = (sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("range", F.floor(at * F.col("ranges"))))
    in_source = Window.partitionBy("source_rank").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("source_rank", "range").agg(F.sum("size").alias("words"))
               .select("source_rank", "range", F.coalesce(F.sum("words").over(in_source), F.lit(0)).alias("offset")))
    in_range = (Window.partitionBy("source_rank", "range")
                .orderBy(F.shiftrightunsigned("key", 11), "key", "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("offset") + F.coalesce(F.sum("size").over(in_range), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - start))
    return placed.join(offsets, ["source_rank", "range"]).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + part).cast("bigint").alias("taken"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs`` (``doc_id``, ``text``, ``source`` among them).

    A document comes once for each epoch that takes it.  Where the budget ends inside a document,
    that copy holds the words taken, with one space between them.  Documents without words are left
    out.  Rows are matched by id and word count.
    """
    mix = (mix_sources(docs, **options).where("taken > 0")
           .groupBy("doc_id", "size").agg(F.max("taken").alias("taken")).select(F.struct("*").alias("mix")))
    rows = docs.select(F.struct("*").alias("doc")).withColumn(
        "size", F.regexp_count(F.coalesce("doc.text", F.lit("")), F.lit(WORD)).cast("bigint"))
    copies = F.sequence(F.lit(1), F.ceil(F.col("mix.taken") / F.col("size")).cast("int"))
    left = F.col("mix.taken") - (F.col("copy") - 1) * F.col("size")
    words = F.slice(F.regexp_extract_all("doc.text", F.lit(WORD), 0), 1, left.cast("int"))
    text = F.when(left < F.col("size"), F.array_join(words, " ")).otherwise(F.col("doc.text"))
    return (rows.join(mix, F.col("doc.doc_id").eqNullSafe(F.col("mix.doc_id")) & (F.col("size") == F.col("mix.size")))
            .withColumn("copy", F.explode(copies))
            .select(F.col("doc").withField("text", text).alias("doc")).select("doc.*"))
