"""Snapshot selection: every upload replaces its feed's previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_order_key():
    """Order of a feed's files: upload time, then path, then id for determinism."""
    return F.struct("modified_at", "path", "file_id")


def current_files(files: DataFrame) -> DataFrame:
    """The current file of each feed: latest ``modified_at``, ties to the greatest path.

    One aggregate with partial aggregation; one output row per feed.
    """
    return files.groupBy("feed").agg(
        F.max_by("file_id", snapshot_order_key()).alias("file_id")
    )


def lines_of_current_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of each feed's current file, with the feed attached.

    Lines of files unknown to ``files`` are dropped; a feed whose current file
    is empty contributes nothing.
    """
    return rows.join(current_files(files), "file_id", "inner")
