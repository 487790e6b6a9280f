"""The corpus operators applied to whole stored tables, with the parameters used in production.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  The tokenizer folder is an argument
that defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.llm import (
    bpe,
    decontamination,
    fingerprints,
    licenses,
    mixing,
    near_duplicates,
    periodic_runs,
    quality,
    sharding,
    spelling_variants,
    token_files,
    toxicity,
    vector_search,
)
from alertlens.llm.labelled import labelled_sample
from alertlens.session import run_folder
from alertlens.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level BPE tokenizer file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def write_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids as ORC and return each document's place, read from the files."""
    folder = run_folder(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    token_files.write_token_files(docs, tokenizer_path(tokenizer_dir), folder)
    return token_files.token_positions(token_files.read_token_files(spark, folder))


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of all documents and of edited versions of them."""
    return fingerprints.fingerprint_edits(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from each document, by source weights."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"])
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")


def shard_documents(spark: SparkSession, tables_dir: str, map_folder: str | None = None) -> DataFrame:
    """All documents in eight shards of near equal bytes, by the next version of the map in ``map_folder``."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    rows = sharding.shard_documents(docs, map_folder=map_folder)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                       F.col("row_in_shard").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                       "virtual_slot", "map_version")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def encode_decode(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of all documents' token ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return bpe.encode_decode(docs, tokenizer_path(tokenizer_dir))


def held_out() -> Column:
    """A quarter of all ids, whose labels are kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def with_toxicity(docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with a toxicity ``score``, learned from the labelled ones among them that are not held out."""
    labels = read_table(docs.sparkSession, tables_dir, "labels", ["doc_id", "toxic"])
    sample = labelled_sample(docs, labels, "toxic", use=~held_out())
    return toxicity.score_toxicity(docs, toxicity.fit(*sample))


def with_quality(docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with a quality ``score``, learned from the labelled ones among them that are not held out."""
    labels = read_table(docs.sparkSession, tables_dir, "labels", ["doc_id", "quality"])
    sample = labelled_sample(docs, labels, "quality", use=~held_out())
    return quality.score_quality(docs, quality.fit(*sample))


def classify_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents; from 0.3 on a document counts as toxic."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return with_toxicity(docs, tables_dir).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents; from 0.7 on a document counts as good."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return with_quality(docs, tables_dir).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return near_duplicates.near_duplicates(docs).select("doc_id", "class_id", "n_links", "n_copies")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents that also stand in benchmark items, ten in a row, and the items concerned."""
    found = decontamination.find_contamination(read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
                                               read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def group_spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of at least 5 letters and 3 occurrences in ``docs``, with the form that each is a variant of."""
    return spelling_variants.spelling_variants(spelling_variants.count_words(docs))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """The longest periodic run of each document, and digests of all runs and of the text without repeats."""
    found = periodic_runs.find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.shorter")).alias("period"),
        F.floor(-1000 * F.col("longest.length") / F.col("longest.shorter")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    vectors = vector_search.quantised(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))
    return vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"))
