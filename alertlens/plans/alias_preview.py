"""What a change of the alias table would do to the published district totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.operators.places import canonicalize_places, distinct_districts, drop_unmatched, join_place_codes
from alertlens.operators.summaries import in_date_range, summarize


def with_suggestions(aliases: DataFrame, suggestions: DataFrame) -> DataFrame:
    """The alias table followed by one rule per suggestion (``place``, ``adm2_name``)."""
    last = F.coalesce(aliases.select(F.max("position")).scalar(), F.lit(0))
    rules = suggestions.select((last + 1).cast("int").alias("position"), F.col("place").alias("alias"),
                               F.col("adm2_name").alias("canonical"))
    return aliases.select("position", "alias", "canonical").unionByName(rules)


def preview_aliases(lines: DataFrame, aliases: DataFrame, proposed: DataFrame, gazetteer: DataFrame,
                    start=None, end=None) -> DataFrame:
    """Districts whose households or alerts would change if ``proposed`` replaced ``aliases``.

    ``lines`` are typed lines of current snapshots, places as typed.  They are read and summed per spelling
    once; only those totals are resolved with both tables.  A district changes by the spellings that it gains
    or loses, so the order of additions never shows as a change.
    """
    spelled = summarize(lines, "place", where=in_date_range("event_date", start, end))
    both = spelled.withColumns({"before": F.col("place"), "after": F.col("place")})
    both = canonicalize_places(canonicalize_places(both, aliases, "before"), proposed, "after")
    sides = both.select("place", "total_households", "alert_count", F.inline(F.array(
        F.struct(F.col("before").alias("name"), F.lit(1).alias("old"), F.lit(0).alias("new")),
        F.struct(F.col("after").alias("name"), F.lit(0).alias("old"), F.lit(1).alias("new")))))
    coded = drop_unmatched(join_place_codes(sides, distinct_districts(gazetteer), "inner", "name"))
    # A name under several spellings of its region counts once for each of them, as in the reports.
    counted = coded.groupBy("adm2_code", "place", "total_households", "alert_count").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    moved = F.col("total_households") * (F.col("new") - F.col("old"))
    totals = counted.groupBy("adm2_code").agg(
        F.sum(F.col("total_households") * F.col("old")).alias("households_before"),
        F.sum(F.col("total_households") * F.col("new")).alias("households_after"),
        F.sum(F.col("alert_count") * F.col("old")).alias("alerts_before"),
        F.sum(F.col("alert_count") * F.col("new")).alias("alerts_after"),
        F.sum(moved).alias("change"), F.sum(F.abs(moved)).alias("moved"))
    changed = (F.abs("change") > F.col("moved") * 1e-9) | (F.col("alerts_before") != F.col("alerts_after"))
    return totals.where(changed).select(
        "adm2_code", "households_before", "households_after", "alerts_before", "alerts_after")
