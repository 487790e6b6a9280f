"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from alertlens.session import run_folder

# ASCII letters become lower case; every other ASCII character but a digit becomes a space.  Bytes
# from 0x80 up belong to characters outside ASCII and stay as they are.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)


def plain_words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text: runs of ``0-9``, ``a-z`` and non-ASCII characters, ASCII lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``max_bytes`` in each, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        mean = max(1, batch.column(column).nbytes // batch.num_rows)
        rows = max(1, max_bytes // mean)
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


_kept: dict[Hashable, Any] = {}


def kept_in_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, kept over the tasks of a Python worker until another key is asked for.

    Workers outlive the stages of a job, so only one stage's tables are held at a time.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    Cuts the lineage: a step that is used twice is not computed twice, and a
    lost executor costs no more than the tasks that read the files.
    """
    spark: SparkSession = df.sparkSession
    folder = run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
