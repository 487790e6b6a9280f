"""Date-range filters and area summaries.

A summary is one ``groupBy().agg()``: Spark aggregates partially on each
partition before the shuffle, so a district holding a large share of the
lines costs one partial row per partition, not a hot reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlens.functions.dates import as_date
from alertlens.functions.numbers import count_rows, sum_skip_nulls

# First day of the default reporting range; the default end is today.
DEFAULT_START = dt.date(2018, 1, 1)


def date_bounds(start=None, end=None) -> tuple[Column, Column]:
    """Inclusive range bounds as date columns; defaults 2018-01-01 to today."""
    lo = as_date(start if start is not None else DEFAULT_START)
    hi = as_date(end) if end is not None else F.current_date()
    return lo, hi


def filter_date_range(df: DataFrame, col: str = "event_date", start=None, end=None) -> DataFrame:
    """Keep rows with ``start <= col <= end``; null dates drop out, a reversed range is empty."""
    lo, hi = date_bounds(start, end)
    d = F.col(col).cast("date")
    return df.where((d >= lo) & (d <= hi))


def in_date_range(col: str = "event_date", start=None, end=None) -> Column:
    """``start <= col <= end`` as a condition; null dates are outside."""
    lo, hi = date_bounds(start, end)
    d = F.col(col).cast("date")
    return (d >= lo) & (d <= hi)


def summarize(df: DataFrame, key: str | list[str], measure: str = "households",
              where: Column | None = None) -> DataFrame:
    """Per-key total of the measure (missing values skipped, 0 if all missing) and row count.

    With ``where``, only rows meeting it count, and keys without such rows
    are left out.  The condition is evaluated inside the aggregate, after any
    joins below it, rather than as a filter that Spark would push under them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if where is None:
        return df.groupBy(*keys).agg(
            sum_skip_nulls(F.col(measure)).alias("total_households"),
            count_rows().alias("alert_count"),
        )
    flagged = df.withColumn("_in", where)
    return (
        flagged.groupBy(*keys)
        .agg(
            sum_skip_nulls(F.when(F.col("_in"), F.col(measure))).alias("total_households"),
            F.count_if(F.col("_in")).alias("alert_count"),
        )
        .where(F.col("alert_count") > 0)
    )


def summary_by_district(alerts: DataFrame, start=None, end=None) -> DataFrame:
    """Households and alerts per district code over an inclusive date range.

    The range is a condition of the aggregate: on raw lines the event date is
    parsed text, and testing it after the snapshot join parses only current
    lines.  For a stored table with a date column, apply
    ``filter_date_range`` first so that the scan skips row groups by date.
    """
    return summarize(alerts, "adm2_code", where=in_date_range("event_date", start, end))


def summary_by_region(alerts: DataFrame, start=None, end=None) -> DataFrame:
    """Households and alerts per region code over an inclusive date range."""
    return summarize(alerts, "adm1_code", where=in_date_range("event_date", start, end))
