"""Token ids of a corpus in ORC files that stripe-parallel readers can prune.

Documents are range-partitioned and sorted by id, so each file holds one range of ids and the
files' statistics, row indexes and Bloom filters let a reader skip files, stripes and row groups.
ORC stores the integers run-length encoded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertlens.llm.batches import slices
from alertlens.llm.bpe import encoder_for, read_tokenizer

SCHEMA = "doc_id bigint, part int, part_start bigint, n_tokens int, ids array<int>"


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1,
                      text: str = "text", doc_id: str = "doc_id", rows_per_index: int = 1000) -> None:
    """Encode each whole text, append ``end_id`` and write the ids to new ORC files in ``folder``.

    Rows are in ascending id order over the files and within each (null ids first, rows with equal
    ids by a hash of their text).  ``part`` numbers the files, ``part_start`` counts the ids before
    the document in its file.  A null or empty text has the end id alone; repeated rows are kept;
    other columns are not read; an empty table gives no rows.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = encoder_for(spec.value), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            rows = [encoder.encode(value) + end for value in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(row) // 4 for row in rows)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(rows), part, np.int32)),
                 pa.array(start + ends[:-1], pa.int64()), pa.array(np.diff(ends), pa.int32()), ids],
                ["doc_id", "part", "part_start", "n_tokens", "ids"])
            start += int(ends[-1])

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].alias("text"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(run, SCHEMA)
     .write.option("orc.create.index", "true").option("orc.row.index.stride", str(rows_per_index))
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("compression", "zstd").orc(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the token files; a filter on ``doc_id`` skips files, stripes and row groups."""
    return spark.read.schema(SCHEMA).orc(folder)


def token_positions(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each stored document, the position over all files.

    Only the counts are read to place the files one after the other (one row per file), so the ids
    are read once, without a shuffle.  ``ids_crc32`` is the unsigned CRC-32 of the ids as
    little-endian unsigned 32-bit integers.
    """
    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            column = batch.column("ids")
            data, ends = column.values.to_numpy().astype("<i4", copy=False), column.offsets.to_numpy()
            crcs = [zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), batch.column("part_start"),
                 pa.array(np.diff(ends), pa.int64()), pa.array(crcs, pa.int64())],
                ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])

    rows = files.mapInArrow(
        checksums, "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids_crc32 bigint")
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")
