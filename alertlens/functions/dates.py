"""Date column functions: typing-slip repair, parsing, French formatting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertlens.functions.text import replace_first

# Spreadsheet day serials count from this day (the 1900 date system as
# spreadsheets implement it, leap-year slip included).
SERIAL_EPOCH = dt.date(1899, 12, 30)
# Largest serial that still lands on a representable date (9999-12-31).
MAX_SERIAL = (dt.date(9999, 12, 31) - SERIAL_EPOCH).days

# French month names, January to December, as printed in map titles.
FRENCH_MONTHS = (
    "janvier", "février", "mars", "avril", "mai", "juin",
    "juillet", "août", "septembre", "octobre", "novembre", "décembre",
)

# Year-first day, '-' or '/' used consistently, optionally a space and a time.  The slip repair turns
# the first ':' of a time into '/'.
YEAR_FIRST = r"^(\d{4})([-/])(\d{2})\2(\d{2})( \d{1,2}([:/]\d{2}){1,2}(\.\d+)?)?$"
# Plain positive number: digits with optional decimals.
SERIAL = r"^\d+(\.\d+)?$"


def repair_date_text(c: Column) -> Column:
    """Fix typing slips: the first ``ç`` becomes ``9``, then the first ``:`` becomes ``/``."""
    return replace_first(replace_first(c, "ç", "9"), ":", "/")


def parse_year_first(c: Column) -> Column:
    """``YYYY-MM-DD`` or ``YYYY/MM/DD`` (optionally followed by a time) to a date.

    One pattern test, then a strict parse of the first ten characters, so
    impossible days such as 2019-02-30 give null.
    """
    day = F.translate(F.substring(c, 1, 10), "/", "-")
    return F.when(c.rlike(YEAR_FIRST), F.try_to_date(day, "yyyy-MM-dd"))


def parse_serial(c: Column, epoch: dt.date = SERIAL_EPOCH) -> Column:
    """Spreadsheet day serial (``43529`` or ``43529.75``) to a date; whole part only.

    Only numbers above zero count; serials past 9999-12-31 give null.
    """
    days = F.floor(c.try_cast("double"))
    ok = c.rlike(SERIAL) & (days >= 0) & (days <= MAX_SERIAL) & (c.try_cast("double") > 0)
    return F.when(ok, F.date_add(F.lit(epoch), days.cast("int")))


def parse_date(c: Column) -> Column:
    """Repair, then parse a hand-typed date cell; anything else is null."""
    fixed = repair_date_text(c)
    return F.coalesce(parse_year_first(fixed), parse_serial(fixed))


def parse_dates(cells: Column) -> Column:
    """``parse_date`` of every text of an array.

    Nothing is shared between the uses of a value inside an array function, so each step that uses its text more
    than once gets a pass of its own; nested, they would repair each text dozens of times.
    """
    cells = F.transform(cells, lambda c: replace_first(c, "ç", "9"))
    cells = F.transform(cells, lambda c: replace_first(c, ":", "/"))
    return F.transform(cells, lambda c: F.coalesce(parse_year_first(c), parse_serial(c)))


def date_form(c: Column) -> Column:
    """Which form a cleaned date cell came in.

    ``null``, ``iso`` (year-first, parsed as typed), ``repaired`` (parsed only
    after the slip repair), ``serial`` or ``invalid``.
    """
    fixed = repair_date_text(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(parse_year_first(c).isNotNull(), F.lit("iso"))
        .when(parse_serial(c).isNotNull(), F.lit("serial"))
        .when(F.coalesce(parse_year_first(fixed), parse_serial(fixed)).isNotNull(), F.lit("repaired"))
        .otherwise(F.lit("invalid"))
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def format_date_fr(d: Column) -> Column:
    """Format a date as two-digit day, French month name, year: ``01 août 2018``."""
    months = F.array(*[F.lit(m) for m in FRENCH_MONTHS])
    return F.concat_ws(
        " ",
        F.date_format(d, "dd"),
        F.element_at(months, F.month(d)),
        F.date_format(d, "yyyy"),
    )


def as_date(value) -> Column:
    """A date literal from a ``datetime.date``, an ISO string or a Column."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(str(value)))
