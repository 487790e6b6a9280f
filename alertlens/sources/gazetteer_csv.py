"""Gazetteer CSV reader: codes stay text, so leading zeros survive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GAZETTEER_CSV_COLUMNS = ("adm3_code", "adm3_name", "adm2_name", "adm2_code", "adm1_name", "adm1_code")


def scan_gazetteer(spark: SparkSession, path: str, columns=GAZETTEER_CSV_COLUMNS,
                   encoding: str = "UTF-8") -> DataFrame:
    """Read gazetteer CSV files with a header row; every column is a string.

    Columns are matched by header name; extra columns are ignored and missing
    ones read as null.  Spaces around names are kept, since a gazetteer may
    spell a district with them.
    """
    raw = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    present = set(raw.columns)
    return raw.select(*[
        (F.col(f"`{c}`") if c in present else F.lit(None)).cast("string").alias(c) for c in columns
    ])
