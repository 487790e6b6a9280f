"""Report tables: area summaries with names, ordering, CSV export and captions.

Plan shape of a report: one scan of the raw lines joined to the current
files and the small dimensions, a partial aggregate per district on each
partition (the date range is a condition inside it), one shuffle of at most
(partitions x districts) rows, the final aggregate, then a join of that
small result with the district names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlens.functions.dates import format_date_fr
from alertlens.functions.numbers import parse_number
from alertlens.functions.text import clean_cell
from alertlens.operators.ordering import sort_report as _sort_report
from alertlens.operators.places import distinct_districts, distinct_regions
from alertlens.operators.summaries import date_bounds, in_date_range, summary_by_district, summary_by_region

DISTRICT_REPORT_COLUMNS = ("adm1_name", "adm2_name", "total_households", "alert_count",
                           "adm1_code", "adm2_code")
REGION_REPORT_COLUMNS = ("adm1_name", "total_households", "alert_count", "adm1_code")

# Display headers of the exported tables, in column order.
DISTRICT_HEADERS = ("Région d'accueil", "Cercle d'accueil", "Ménages affectés",
                    "Nombre Alertes", "PCode Région", "PCode Cercle")
REGION_HEADERS = ("Région d'accueil", "Ménages affectés", "Nombre Alertes", "PCode Région")

LEVELS = ("cercles", "regions")


def district_report(alerts: DataFrame, gazetteer: DataFrame, start=None, end=None) -> DataFrame:
    """Households and alerts per district with region and district names and codes.

    One row per district code in range and per distinct gazetteer tuple with
    that code: a district spelled two ways gives two rows with the same totals.
    """
    summary = summary_by_district(alerts, start, end)
    return summary.join(distinct_districts(gazetteer), "adm2_code", "inner").select(
        *DISTRICT_REPORT_COLUMNS
    )


def region_report(alerts: DataFrame, gazetteer: DataFrame, start=None, end=None) -> DataFrame:
    """Households and alerts per region code, with every gazetteer spelling of its name.

    A code without a gazetteer pair keeps one row with a null name.
    """
    summary = summary_by_region(alerts, start, end)
    return summary.join(distinct_regions(gazetteer), "adm1_code", "left").select(
        *REGION_REPORT_COLUMNS
    )


def level_report(alerts: DataFrame, gazetteer: DataFrame, level: str = "cercles",
                 start=None, end=None) -> DataFrame:
    """District report for ``cercles``, region report for ``regions``."""
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}, got {level!r}")
    if level == "cercles":
        return district_report(alerts, gazetteer, start, end)
    return region_report(alerts, gazetteer, start, end)


def sort_report(report: DataFrame, keys: Sequence[str] | None = ("total_households",),
                ascending: Sequence[bool] | bool = False) -> DataFrame:
    """District report ordered by ``keys`` (default: households, largest first) with positions."""
    if not keys:
        return _sort_report(report, [], True)
    return _sort_report(report, list(keys), ascending)


def caption_columns(level: str, start=None, end=None, prefix: str = "Alertes") -> tuple[Column, Column]:
    """Map title and export file stem for a level and an inclusive date range."""
    lo, hi = date_bounds(start, end)
    stem = F.concat(
        F.lit(f"{prefix}_{level}_"), F.date_format(lo, "yyyy-MM-dd"), F.lit(" - "),
        F.date_format(hi, "yyyy-MM-dd"),
    )
    title = F.concat(
        F.lit(f"{prefix} - Carte par {level}: "), format_date_fr(lo), F.lit(" - "),
        format_date_fr(hi),
    )
    return title, stem


def report_captions(alerts: DataFrame, gazetteer: DataFrame, level: str = "cercles",
                    start=None, end=None, prefix: str = "Alertes") -> DataFrame:
    """One row: ``title``, ``stem`` and how many report rows the level shows for the range."""
    title, stem = caption_columns(level, start, end, prefix)
    report = level_report(alerts, gazetteer, level, start, end)
    return report.agg(F.count(F.lit(1)).alias("report_rows")).select(
        title.alias("title"), stem.alias("stem"), "report_rows"
    )


def commune_report(alerts: DataFrame, gazetteer: DataFrame, start=None, end=None) -> DataFrame:
    """Households and alerts per host commune within each district over a date range.

    ``alerts`` carry the raw ``commune_accueil``.  A commune resolves inside
    its line's district by folded name (case, accents, white space); when
    several communes of a district fold alike, the smallest code is taken, so
    each line counts once.  Lines whose commune does not resolve are totalled
    under a null commune of their district.
    """
    from alertlens.functions.text import clean_cell, fold_text
    from alertlens.operators.summaries import in_date_range, summarize

    communes = (
        gazetteer.where(F.col("adm3_code").isNotNull() & F.col("adm3_name").isNotNull())
        .select("adm2_code", fold_text(F.col("adm3_name")).alias("_folded"), "adm3_code", "adm3_name")
        .groupBy("adm2_code", "_folded")
        .agg(F.min(F.struct("adm3_code", "adm3_name")).alias("_commune"))
    )
    typed = alerts.withColumn("_folded", fold_text(clean_cell(F.col("commune_accueil"))))
    resolved = typed.join(communes, ["adm2_code", "_folded"], "left").select(
        "adm2_code", "event_date", "households",
        F.col("_commune.adm3_code").alias("adm3_code"), F.col("_commune.adm3_name").alias("adm3_name"),
    )
    return summarize(resolved, ["adm2_code", "adm3_code", "adm3_name"],
                     where=in_date_range("event_date", start, end)).select(
        "adm2_code", "adm3_code", "adm3_name", "total_households", "alert_count"
    )


def district_gaps(alerts: DataFrame, gazetteer: DataFrame, start=None, end=None) -> DataFrame:
    """Gazetteer districts with no current alert in the date range."""
    summary = summary_by_district(alerts, start, end).select("adm2_code")
    return distinct_districts(gazetteer).where(F.col("adm2_code").isNotNull()).join(
        summary, "adm2_code", "left_anti"
    ).select("adm1_name", "adm2_name", "adm1_code", "adm2_code")


def cross_feed_duplicates(alerts: DataFrame) -> DataFrame:
    """Alerts that several feeds report alike: same district, event date and household count.

    One row per such (district, date, count) reported by more than one feed,
    with how many feeds and lines report it.  Lines missing a date or a count
    are not compared.
    """
    keyed = alerts.where(F.col("event_date").isNotNull() & F.col("households").isNotNull())
    return (
        keyed.groupBy("adm2_code", "event_date", "households")
        .agg(F.count_distinct("feed").alias("feeds"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("feeds") > 1)
    )


def stored_district_report(stored_alerts: DataFrame, files: DataFrame, gazetteer: DataFrame,
                           start=None, end=None) -> DataFrame:
    """District report from the stored cleaned table (as written by cleaning).

    Here the event date is a stored column, so the range is a plain filter
    that reaches the Parquet scan and skips row groups by their date
    statistics; the current-snapshot restriction is a semi-join with one row
    per feed.
    """
    from alertlens.operators.snapshots import current_files
    from alertlens.operators.summaries import filter_date_range, summarize

    in_range = filter_date_range(stored_alerts, "event_date", start, end)
    current = in_range.join(current_files(files).select("file_id"), "file_id", "left_semi")
    return summarize(current, "adm2_code").join(distinct_districts(gazetteer), "adm2_code", "inner").select(
        *DISTRICT_REPORT_COLUMNS
    )


def shock_report(alerts: DataFrame, start=None, end=None) -> DataFrame:
    """Households and alerts per district and kind of shock over a date range.

    ``alerts`` carry the raw ``type_choc``.  The kind of shock is typed by
    hand, so spellings that differ only in case, accents or spacing are
    folded into one ``shock`` key; a missing kind is its own null group.
    """
    from alertlens.functions.text import clean_cell, fold_text
    from alertlens.operators.summaries import in_date_range, summarize

    typed = alerts.withColumn("shock", fold_text(clean_cell(F.col("type_choc"))))
    return summarize(typed, ["adm2_code", "shock"], where=in_date_range("event_date", start, end)).select(
        "adm2_code", "shock", "total_households", "alert_count"
    )


def displacement_pressure(alerts: DataFrame, boundaries: DataFrame, start=None, end=None,
                          persons: str = "effectifs_individus") -> DataFrame:
    """Districts ranked by displaced persons per 1,000 inhabitants over an inclusive date range.

    ``alerts`` carry the raw ``persons`` cell; lines without a number there are counted as ``unknown``.
    A district without a known population has no rate and no position.  Equal rates share a position and
    the next ones are skipped.
    """
    counted = alerts.withColumn("_in", in_date_range("event_date", start, end)).withColumn(
        "_persons", parse_number(clean_cell(F.col(persons))))
    totals = counted.groupBy("adm2_code").agg(
        F.count_if("_in").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("_in"), F.col("_persons"))), F.lit(0.0)).alias("persons"),
        F.count_if(F.col("_in") & F.col("_persons").isNull()).alias("unknown")).where("lines > 0")
    residents = boundaries.where(F.col("layer") == "adm2").select(
        F.col("code").alias("adm2_code"), F.col("pop_2017").cast("bigint").alias("population"))
    rate = F.when(F.col("population") > 0, 1000 * F.col("persons") / F.col("population"))
    # One row per district, so a window without partitions is small.
    position = F.when(F.col("per_1000").isNotNull(), F.rank().over(Window.orderBy(F.desc_nulls_last("per_1000"))))
    return (totals.join(residents, "adm2_code", "left").withColumn("per_1000", rate).withColumn("position", position)
            .select("adm2_code", "persons", "unknown", "population", "per_1000", "position"))
