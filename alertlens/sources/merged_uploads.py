"""All columns of all uploads in one typed table, whatever each sheet's header row holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.operators.types import apply_inferred_types, infer_cell_types
from alertlens.sources.uploads import header_columns, named_lines

KEYS = ("file_id", "sheet_row")


def column_files(scan: DataFrame) -> DataFrame:
    """``column_name, files``: every clean header name in lower case, and how many workbooks have it."""
    names = header_columns(scan).select("path", F.explode("columns.name").alias("name"))
    return names.groupBy(F.lower("name").alias("column_name")).agg(F.count_distinct("path").alias("files"))


def named_cells(scan: DataFrame) -> DataFrame:
    """``column_name, value`` of every cell under a header, the name in lower case."""
    names = header_columns(scan).select("path", F.inline("columns")).groupBy("path", F.lower("name").alias("column_name")).agg(
        F.min("position").alias("position"))
    cells = scan.where(F.col("kind") == "line").select("path", F.posexplode("cells").alias("pos", "value"))
    return (cells.withColumn("position", F.col("pos") + 1).join(F.broadcast(names), ["path", "position"])
            .select("column_name", "value"))


def write_merged(scan: DataFrame, files: DataFrame, out: str) -> DataFrame:
    """Write the lines of all workbooks as one table to ``out``; returns ``column_name, spark_type, files``.

    Columns whose clean names are equal ignoring case are one column, null for workbooks without it.  Each
    gets the type that all its values fit.  ``files`` gives the ``file_id`` of each ``path``.  A partner's column
    named like one of the key columns gets ``_`` behind its name.  The names of the columns, as many as
    the table has, pass through the driver; lines do not.
    """
    spark = scan.sparkSession
    known = [(r.column_name, r.files) for r in column_files(scan).orderBy("column_name").collect()]
    # Positional names keep any character of a header out of expressions.
    plain = {f"c{i}": name for i, (name, _) in enumerate(known)}
    lines = named_lines(scan, {c: [name] for c, name in plain.items()}, required=(), any_case=True)
    lines = lines.join(files.select("path", "file_id"), "path").select(*KEYS, *plain)
    found = {r.column_name: r.spark_type for r in infer_cell_types(named_cells(scan)).collect()}
    # A column without any cell has the type of one without values.
    types = {c: found.get(name, "date" if name.startswith("date") else "boolean") for c, name in plain.items()}
    stored = [f"{name}_" if name in KEYS else name for name in plain.values()]
    apply_inferred_types(lines, types).toDF(*KEYS, *stored).write.mode("errorifexists").parquet(out)
    rows = [(name, types[c], n) for name, c, (_, n) in zip(stored, plain, known)]
    return spark.createDataFrame(rows, "column_name string, spark_type string, files bigint")


def column_profile(merged: DataFrame, columns: DataFrame) -> DataFrame:
    """``columns`` with ``filled`` and ``distinct_values`` of each in the merged table.

    Values are counted as (column, value) pairs, so one shuffle of partly counted pairs serves all columns.
    """
    values = merged.drop(*KEYS)
    # Adding 0 makes -0.0 and 0.0 one value.
    texts = values.toDF(*[f"c{i}" for i in range(len(values.columns))])
    texts = texts.select(*[(F.col(f.name) + 0.0 if f.dataType.simpleString() == "double" else F.col(f.name))
                           .cast("string").alias(f.name) for f in texts.schema])
    if not texts.columns:
        return columns.select("*", F.lit(0).cast("bigint").alias("filled"), F.lit(0).cast("bigint").alias("distinct_values"))
    pairs = texts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(c).alias("value")) for c, name in zip(texts.columns, values.columns)])))
    counted = pairs.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    per_column = counted.groupBy("column_name").agg(F.sum("n").alias("filled"), F.count("*").alias("distinct_values"))
    return columns.join(per_column, "column_name", "left").na.fill(0, ["filled", "distinct_values"])
