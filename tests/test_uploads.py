"""Workbooks read by header name; all sheets are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from alertlens.functions.dates import parse_date, parse_dates


def test_dates_of_an_array_are_parsed_like_single_ones(spark):
    # Made-up date cells.
    texts = ["2019-03-05", "201ç-03/05", "2019:03/05", "2019-03-05 07:07:00", "43529.75", "2019-02-30", "05/03/2019", "0", None]
    cells = spark.createDataFrame([(texts,)], "cells array<string>")
    got = cells.select(parse_dates(F.col("cells"))).first()[0]
    assert got == [r[0] for r in cells.select(F.explode("cells").alias("c")).select(parse_date(F.col("c"))).collect()]
    assert got[0] == got[4] == dt.date(2019, 3, 5)
