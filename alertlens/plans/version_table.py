"""The stored table of alerts by reference, into which new snapshots are merged."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.plans.monitoring import alert_versions, merge_alert_versions
from alertlens.sources.tables import read_or_empty

MERGED_SCHEMA = "file_id bigint, turn int, state string"


class VersionTable:
    """Newest line of each alert reference, in a folder that only grows.

    Each merge writes a new state of the table and then the ids of the files in it.  A merge that
    stops in between leaves the former state in force.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _merged(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/merged", MERGED_SCHEMA)

    def _state(self) -> tuple[int, str | None]:
        last = self._merged().agg(F.max(F.struct("turn", "state")).alias("last")).first().last
        return (last.turn, last.state) if last else (0, None)

    def not_merged(self, files: DataFrame) -> DataFrame:
        """The files whose snapshots the table does not hold yet."""
        return files.join(self._merged().select("file_id"), "file_id", "left_anti")

    def merge(self, lines: DataFrame, files: DataFrame) -> None:
        """Merge the lines of ``files``, as ``monitoring.alerts_with_files`` gives them, into the table."""
        turn, state = self._state()
        if state and files.isEmpty():
            return
        merged = merge_alert_versions(self._read(state), lines) if state else alert_versions(lines)
        new = uuid.uuid4().hex
        merged.write.parquet(f"{self.root}/states/{new}")
        (files.select("file_id", F.lit(turn + 1).alias("turn"), F.lit(new).alias("state"))
         .write.mode("append").parquet(f"{self.root}/merged"))

    def _read(self, state: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/states/{state}")

    def read(self) -> DataFrame:
        """The table's current state."""
        return self._read(self._state()[1])
