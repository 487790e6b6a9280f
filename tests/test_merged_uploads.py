"""All columns of uploads in one table, and uploads as CSV; all sheets are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from alertlens.operators.types import infer_cell_types, infer_column_types
from alertlens.sources import csv_uploads


def ids(scan):
    """``one.xlsx`` is file 1, ``two.xlsx`` file 2 and so on."""
    names = F.array(*map(F.lit, ("one", "two", "three")))
    stem = F.regexp_extract("path", r"([^/]+)\.xlsx$", 1)
    return scan.select("path").distinct().withColumn("file_id", F.array_position(names, stem))


def test_types_from_single_cells_equal_those_from_columns(spark):
    # Made-up values of some columns.
    values = {"flag": ["TRUE", " false ", None], "whole": ["1", "-20", "RAS"], "real": ["1", "2.50", ""], "text": ["1", "x", None],
              "date_x": ["x", None, None], "huge": ["99999999999999999999", "1", None], "none": [None, "NA", " "]}
    cells = spark.createDataFrame([(c, v) for c, vs in values.items() for v in vs], "column_name string, value string")
    table = spark.createDataFrame(list(zip(*values.values())), ", ".join(f"{c} string" for c in values))
    want = {(r.column_name, r.spark_type) for r in infer_column_types(table, list(values)).collect()}
    assert {tuple(r) for r in infer_cell_types(cells).collect()} == want and len(want) == 7


@pytest.mark.parametrize("separator", [";", ",", "\t"])
@pytest.mark.parametrize("encoding", ["cp1252", "utf-8", "utf-8-sig"])
def test_separator_and_encoding_are_found(separator, encoding):
    text = "\r\n".join(["VEILLE", "", separator.join(["N°", '"Région; ou, pays"', "Fin"]),
                        separator.join(["a", '"deux\nlignes ""dites"""', ""]), separator * 2, "", "é"])
    rows = list(csv_uploads.decode_csv(csv_uploads.decode_text(text.encode(encoding)), header_row=3))
    assert rows == [(3, ["N°", "Région; ou, pays", "Fin"]), (4, ["a", 'deux\nlignes "dites"', None]),
                    (5, [None] * 3), (6, []), (7, ["é"])]
