"""Numeric column functions: strict parsing of counts and plain-digit text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus, digits, optional decimals: the only accepted count shape.
DECIMAL_TEXT = r"^-?\d+(\.\d+)?$"
# Optional minus and digits: whole numbers.
INTEGER_TEXT = r"^-?\d+$"


def parse_number(c: Column) -> Column:
    """Read ``12``, ``-3`` or ``12.0`` as a double; ``12,5``, ``env. 40``, ``1 200`` give null."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def plain_number(c: Column) -> Column:
    """Print a double as plain digits when whole, else in its shortest decimal form.

    Spark prints ``1200.0`` and ``1.0E7``; reports want ``1200`` and ``10000000``.
    """
    whole = (c.try_cast("decimal(38,0)")).try_cast("string")
    shortest = F.regexp_replace(
        (c.try_cast("decimal(38,18)")).try_cast("string"), r"0+$", ""
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c == F.floor(c), F.coalesce(whole, c.cast("string")))
        .when(F.abs(c) >= 1e-6, F.coalesce(shortest, c.cast("string")))
        .otherwise(c.cast("string"))
    )


def sum_skip_nulls(c: Column) -> Column:
    """Sum that skips missing values and gives 0 for an all-missing group."""
    return F.coalesce(F.sum(F.nanvl(c, F.lit(None).cast("double"))), F.lit(0.0))


def count_rows() -> Column:
    """Count every row of a group, missing measures included."""
    return F.count(F.lit(1))
