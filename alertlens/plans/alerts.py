"""Alert cleaning pipelines: raw sheet lines to resolved, typed alerts.

Plan shape: one scan of the raw lines (pruned to the cells used), a
projection that cleans cells, parses dates and counts, then two equi-joins
against small dimensions (aliases and district tuples).  The fact table is
never shuffled; snapshot selection is a join against one row per feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.functions.dates import parse_date
from alertlens.functions.numbers import parse_number
from alertlens.functions.text import clean_cell
from alertlens.operators.places import (
    canonicalize_places,
    distinct_districts,
    drop_unmatched,
    join_place_codes,
)
from alertlens.operators.snapshots import lines_of_current_files

CLEAN_COLUMNS = (
    "file_id", "sheet_row", "alert_ref", "event_date", "place", "households",
    "adm1_name", "adm1_code", "adm2_code",
)
RAW_COLUMNS = ("file_id", "sheet_row", "alert_ref", "date_evenement", "cercle_accueil",
               "effectifs_menages")


def typed_lines(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cell rule on the used cells, then event date, place and household count.

    ``keep`` names further columns to carry through unchanged.
    """
    return rows.select(
        "file_id",
        "sheet_row",
        clean_cell(F.col("alert_ref")).alias("alert_ref"),
        parse_date(clean_cell(F.col("date_evenement"))).alias("event_date"),
        clean_cell(F.col("cercle_accueil")).alias("place"),
        parse_number(clean_cell(F.col("effectifs_menages"))).alias("households"),
        *keep,
    )


def resolve_lines(rows: DataFrame, aliases: DataFrame, gazetteer: DataFrame,
                  how: str = "inner", keep: Sequence[str] = ()) -> DataFrame:
    """Typed lines with canonical places and district codes.

    ``how="left"`` keeps lines whose place matches no district.
    """
    typed = typed_lines(rows, keep)
    canonical = canonicalize_places(typed, aliases, "place")
    resolved = join_place_codes(canonical, distinct_districts(gazetteer), how, "place")
    return resolved.select(*CLEAN_COLUMNS, *keep)


def clean_alerts(rows: DataFrame, aliases: DataFrame, gazetteer: DataFrame,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned alerts: lines whose place resolves to a district, one row per matching tuple."""
    return drop_unmatched(resolve_lines(rows, aliases, gazetteer, "inner", keep))


def join_place_codes_all(rows: DataFrame, aliases: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Cleaned lines with codes attached, unmatched places kept with null codes."""
    return resolve_lines(rows, aliases, gazetteer, "left")


def current_alerts(rows: DataFrame, files: DataFrame, aliases: DataFrame,
                   gazetteer: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned alerts of each feed's current snapshot, with the feed.

    The snapshot filter runs before cleaning, so only current lines are
    parsed and resolved.
    """
    current = lines_of_current_files(rows, files.select("file_id", "feed", "modified_at", "path"))
    cleaned = clean_alerts(current, aliases, gazetteer, keep=("feed", *keep))
    return cleaned.select("feed", *CLEAN_COLUMNS, *keep)
