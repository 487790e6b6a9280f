"""Column type inference over all values of raw text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.functions.numbers import DECIMAL_TEXT
from alertlens.functions.text import clean_cell

BOOLEAN_VALUES = ("TRUE", "FALSE", "true", "false")


def infer_column_types(df: DataFrame, columns: Sequence[str], date_prefix: str = "date") -> DataFrame:
    """One row per column: ``column_name``, ``spark_type``, ``non_null``.

    Cells go through the cell rule first.  Columns whose name starts with
    ``date_prefix`` (ignoring case) are dates.  Otherwise the type is the
    first of boolean, bigint, double, string that every non-null cell fits;
    a column with no value is boolean.  All counts come from a single
    aggregate pass, so the table is read once whatever the column count.
    """
    shapes = []
    for i, c in enumerate(columns):
        v = clean_cell(F.col(c))
        shapes.append(v.alias(f"v{i}"))
    cleaned = df.select(*shapes)
    flags = []
    for i in range(len(columns)):
        v = F.col(f"v{i}")
        dec = v.rlike(DECIMAL_TEXT)
        flags += [
            v.isNotNull().alias(f"n{i}"),
            (v.isNotNull() & ~v.isin(*BOOLEAN_VALUES)).alias(f"b{i}"),
            (v.isNotNull() & ~(dec & ~v.contains(".") & v.try_cast("bigint").isNotNull())).alias(f"i{i}"),
            (v.isNotNull() & ~dec).alias(f"d{i}"),
        ]
    counts = cleaned.select(*flags).agg(
        *[F.count_if(F.col(f"{k}{i}")).alias(f"{k}{i}") for i in range(len(columns)) for k in "nbid"]
    )
    rows = []
    for i, c in enumerate(columns):
        kind = (
            F.when(F.lit(c.lower().startswith(date_prefix.lower())), F.lit("date"))
            .when(F.col(f"b{i}") == 0, F.lit("boolean"))
            .when(F.col(f"i{i}") == 0, F.lit("bigint"))
            .when(F.col(f"d{i}") == 0, F.lit("double"))
            .otherwise(F.lit("string"))
        )
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                kind.alias("spark_type"),
                F.col(f"n{i}").alias("non_null"),
            )
        )
    return counts.select(F.inline(F.array(*rows)))


def infer_cell_types(cells: DataFrame, date_prefix: str = "date") -> DataFrame:
    """``column_name, spark_type`` as by ``infer_column_types``, from one row per cell: ``column_name, value``.

    For tables with many columns of which each row fills a few: the work grows with the cells, not the columns.
    """
    v = F.col("value")
    whole = v.rlike(DECIMAL_TEXT) & ~v.contains(".") & v.try_cast("bigint").isNotNull()
    counts = cells.select("column_name", clean_cell(v).alias("value")).groupBy("column_name").agg(
        F.count_if(~v.isin(*BOOLEAN_VALUES)).alias("b"), F.count_if(v.isNotNull() & ~whole).alias("i"),
        F.count_if(~v.rlike(DECIMAL_TEXT)).alias("d"))
    kind = (F.when(F.lower("column_name").startswith(date_prefix.lower()), "date").when(F.col("b") == 0, "boolean")
            .when(F.col("i") == 0, "bigint").when(F.col("d") == 0, "double").otherwise("string"))
    return counts.select("column_name", kind.alias("spark_type"))


def apply_inferred_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to inferred types with ``try_cast``; dates via the date parser."""
    from alertlens.functions.dates import parse_date

    out = {}
    for c, t in types.items():
        v = clean_cell(F.col(c))
        if t == "date":
            out[c] = parse_date(v)
        elif t == "boolean":
            out[c] = F.lower(v) == "true"
        elif t == "string":
            out[c] = v
        else:
            out[c] = v.try_cast(t)
    return df.withColumns(out)
