"""Ordering of report tables with a stable position number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_columns(keys: Sequence[str], ascending: Sequence[bool] | bool = True,
                  tie_break: Sequence[str] = ()) -> list[Column]:
    """Sort expressions: nulls first when ascending, last when descending, then tie-breaks.

    A list of flags must have one for each key."""
    if isinstance(ascending, bool):
        ascending = [ascending] * len(keys)
    cols = [F.col(k).asc_nulls_first() if a else F.col(k).desc_nulls_last()
            for k, a in zip(keys, ascending, strict=True)]
    return cols + [F.col(t).asc_nulls_first() for t in tie_break if t not in keys]


def sort_report(report: DataFrame, keys: Sequence[str] | None = None,
                ascending: Sequence[bool] | bool = True,
                tie_break: Sequence[str] = ("adm2_code", "adm2_name", "adm1_code", "adm1_name")) -> DataFrame:
    """Order a report and number its rows from 1 in that order.

    Ties are broken by district code and name, then region code and name, so
    the numbering is deterministic.  Without keys the order is the code
    order.  A report has at most one row
    per gazetteer district, so numbering it in one window is bounded by the
    size of the gazetteer, not by the number of alerts.
    """
    order = order_columns(keys or [], ascending, tie_break)
    position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return report.withColumn("position", position).select(
        "position", *[c for c in report.columns]
    ).orderBy("position")
