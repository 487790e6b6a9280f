"""From raw documents to training tokens, in stages that are written out one after the other.

Every stage takes ``(spark, docs, sf_dir)``: the session, the documents that the stage before kept and
the folder of the stored tables.  All but the last return documents with their columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.llm import bpe, jobs, mixing, near_duplicates
from alertlens.llm.batches import stored
from alertlens.sources.tables import read_table


def _scored(score: Callable[[DataFrame, str], DataFrame], docs: DataFrame, sf_dir: str, keep: Column) -> DataFrame:
    """Documents that ``keep`` accepts by their ``score``, whatever their other columns are called."""
    plain = docs.toDF(*[name if name in ("doc_id", "text") else f"column_{i}" for i, name in enumerate(docs.columns)])
    return score(plain, sf_dir).where(keep).drop("score").toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not count as toxic."""
    return _scored(jobs.with_toxicity, docs, sf_dir, F.col("score") < jobs.TOXIC_FROM)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality."""
    return _scored(jobs.with_quality, docs, sf_dir, F.col("score") >= jobs.GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_per_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mixed to the sources' weights, as often as the mix takes them."""
    mixed = mixing.take_mix(docs)
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_decode(docs, jobs.tokenizer_path(), with_ids=True).select("doc_id", "n_tokens", "ids", "ids_sha256")


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep good documents", keep_good),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
