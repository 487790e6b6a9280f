"""Named jobs over an alert store folder.

Each job takes ``(spark, tables_dir)`` plus optional parameters, reads the
stored tables it needs (``{tables_dir}/{name}.parquet``) and returns a lazy
``DataFrame``.  Jobs whose purpose is to write (cleaned alerts, quarantine,
exports) write to a fresh folder under the session's shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.functions.dates import date_form, parse_date
from alertlens.functions.styling import DISTRICT_BREAKS, REGION_BREAKS
from alertlens.functions.text import clean_cell
from alertlens.operators import cells, headers, places, search, snapshots, summaries
from alertlens.operators import types as column_types
from alertlens.plans import alerts as alert_plans
from alertlens.plans import alias_preview, history, layers, monitoring, quality, version_table
from alertlens.plans import reports as report_plans
from alertlens.session import run_folder
from alertlens.sources import sinks
from alertlens.sources.tables import TEXT_COLUMNS, AlertTables

BOUNDARY_COLUMNS = ["code", "layer", "name", "rings"]
DEFAULT_SEARCH = '"hommes armés" MARE_CER'


def _tables(spark: SparkSession, tables_dir: str) -> AlertTables:
    return AlertTables(spark, tables_dir)


def _current(t: AlertTables, keep=()) -> DataFrame:
    """Cleaned alerts of current snapshots, carrying the raw columns in ``keep``."""
    raw_cols = list(dict.fromkeys([*alert_plans.RAW_COLUMNS, *keep]))
    return alert_plans.current_alerts(
        t.alert_rows(raw_cols), t.workbook_files(), t.place_aliases(), t.gazetteer(), keep=keep
    )


def _all_clean(t: AlertTables) -> DataFrame:
    """Cleaned alerts of every snapshot."""
    rows = t.alert_rows(list(alert_plans.RAW_COLUMNS))
    return alert_plans.clean_alerts(rows, t.place_aliases(), t.gazetteer())


def _current_raw(t: AlertTables, columns) -> DataFrame:
    """Raw lines of current snapshots with their feed."""
    return snapshots.lines_of_current_files(t.alert_rows(list(columns)), t.workbook_files())


def _output(spark: SparkSession, out_dir: str | None, job: str, level: str, start, end, prefix: str) -> str:
    """Folder named by the level and range's file stem, under ``out_dir`` or a fresh run folder."""
    stem = spark.range(1).select(report_plans.caption_columns(level, start, end, prefix)[1]).first()[0]
    return f"{(out_dir or run_folder(spark, job)).rstrip('/')}/{stem}"


# Cleaning and resolution

def clean_alerts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Clean every line, resolve districts, write the cleaned table, return it read back.

    Each written file is sorted by event date, so Parquet row-group statistics
    let a later date-range filter skip most of the table.
    """
    df = _all_clean(_tables(spark, tables_dir))
    path = out or run_folder(spark, "clean_alerts")
    df.sortWithinPartitions("event_date").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def current_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned alerts of each feed's current snapshot."""
    return _current(_tables(spark, tables_dir))


def join_place_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned line with codes attached; unmatched places kept with null codes."""
    t = _tables(spark, tables_dir)
    return alert_plans.join_place_codes_all(
        t.alert_rows(list(alert_plans.RAW_COLUMNS)), t.place_aliases(), t.gazetteer()
    )


def null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with the cell rule applied to its text cells."""
    return cells.null_tokens(_tables(spark, tables_dir).alert_rows(), TEXT_COLUMNS)


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type and value count of each raw text column."""
    rows = _tables(spark, tables_dir).alert_rows(list(TEXT_COLUMNS))
    return column_types.infer_column_types(rows, TEXT_COLUMNS)


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, unique identifiers for every file's header cells."""
    return headers.normalize_headers(_tables(spark, tables_dir).workbook_headers()).select(
        "file_id", "position", "raw_header", "clean_name"
    )


def parse_event_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed event and alert dates of every raw line, with the event date's form."""
    rows = _tables(spark, tables_dir).alert_rows(["file_id", "sheet_row", "date_evenement", "date_alerte"])
    event = clean_cell(F.col("date_evenement"))
    return rows.select(
        "file_id", "sheet_row", "date_evenement",
        parse_date(event).alias("event_date"),
        date_form(event).alias("event_form"),
        parse_date(clean_cell(F.col("date_alerte"))).alias("alert_date"),
    )


def rewrite_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's place rewritten by the ordered alias rules, first occurrence each."""
    t = _tables(spark, tables_dir)
    rows = t.alert_rows(["file_id", "sheet_row", "cercle_accueil"]).withColumn(
        "_value", clean_cell(F.col("cercle_accueil"))
    )
    return places.rewrite_ordered(rows, t.place_aliases(), "_value", "rewritten").select(
        "file_id", "sheet_row", "cercle_accueil", "rewritten"
    )


def search_rows(spark: SparkSession, tables_dir: str, query: str = DEFAULT_SEARCH) -> DataFrame:
    """Raw lines where every word or quoted phrase of ``query`` occurs in some cell."""
    return search.search_rows(_tables(spark, tables_dir).alert_rows(), query, TEXT_COLUMNS)


# Reports

def district_report(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Households and alerts per district of current snapshots over a date range."""
    t = _tables(spark, tables_dir)
    return report_plans.district_report(_current(t), t.gazetteer(), start, end)


def region_report(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Households and alerts per region of current snapshots over a date range."""
    t = _tables(spark, tables_dir)
    return report_plans.region_report(_current(t), t.gazetteer(), start, end)


def summary_by_district(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Per-district totals without names."""
    return summaries.summary_by_district(_current(_tables(spark, tables_dir)), start, end)


def summary_by_region(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Per-region totals without names."""
    return summaries.summary_by_region(_current(_tables(spark, tables_dir)), start, end)


def distinct_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District dimension of the gazetteer."""
    return places.distinct_districts(_tables(spark, tables_dir).gazetteer())


def distinct_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region dimension of the gazetteer."""
    return places.distinct_regions(_tables(spark, tables_dir).gazetteer())


def sort_report(spark: SparkSession, tables_dir: str, start=None, end=None,
                keys=("total_households",), ascending=False) -> DataFrame:
    """District report ordered by chosen columns, with positions."""
    report = district_report(spark, tables_dir, start, end)
    return report_plans.sort_report(report, keys, ascending)


def report_captions(spark: SparkSession, tables_dir: str, level: str = "cercles",
                    start=None, end=None, prefix: str = "Alertes") -> DataFrame:
    """Map title, export stem and report row count for a level and range."""
    t = _tables(spark, tables_dir)
    return report_plans.report_captions(_current(t), t.gazetteer(), level, start, end, prefix)


def monthly_district_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly households and alerts per district from current snapshots."""
    return monitoring.monthly_district_trend(_current(_tables(spark, tables_dir)))


def displacement_surges(spark: SparkSession, tables_dir: str, weeks: int = 8, factor: float = 2) -> DataFrame:
    """Weeks in which displacement in a district jumped above its recent level."""
    return monitoring.displacement_surges(_current(_tables(spark, tables_dir)), weeks, factor)


def displacement_pressure(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Districts ranked by displaced persons per 1,000 inhabitants over a date range."""
    t = _tables(spark, tables_dir)
    return report_plans.displacement_pressure(_current(t, keep=("effectifs_individus",)),
                                              t.boundaries(["code", "layer", "pop_2017"]), start, end)


def alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, place and household count of each alert over all uploads of its feed."""
    t = _tables(spark, tables_dir)
    return history.alert_history(t.alert_rows(list(alert_plans.RAW_COLUMNS)), t.workbook_files(), t.place_aliases())


def report_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District totals as the report stood at the end of every month."""
    t = _tables(spark, tables_dir)
    return history.report_vintages(t.alert_rows(list(alert_plans.RAW_COLUMNS)), t.workbook_files(),
                                   t.place_aliases(), t.gazetteer())


def household_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of households per district."""
    return monitoring.household_quantiles(_current(_tables(spark, tables_dir)))


def commune_report(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Households and alerts per host commune of current snapshots over a date range."""
    t = _tables(spark, tables_dir)
    return report_plans.commune_report(_current(t, keep=("commune_accueil",)), t.gazetteer(), start, end)


def district_gaps(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Gazetteer districts with no current alert in the date range."""
    t = _tables(spark, tables_dir)
    return report_plans.district_gaps(_current(t), t.gazetteer(), start, end)


def cross_feed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current alerts that several feeds report with the same district, date and count."""
    return report_plans.cross_feed_duplicates(_current(_tables(spark, tables_dir)))


def shock_report(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Households and alerts per district and kind of shock of current snapshots over a date range."""
    return report_plans.shock_report(_current(_tables(spark, tables_dir), keep=("type_choc",)), start, end)


def stored_district_report(spark: SparkSession, tables_dir: str, start=None, end=None,
                           stored: str | None = None) -> DataFrame:
    """District report read from the stored cleaned table, written first unless ``stored`` names it."""
    t = _tables(spark, tables_dir)
    alerts = spark.read.parquet(stored) if stored else clean_alerts(spark, tables_dir)
    return report_plans.stored_district_report(alerts, t.workbook_files(), t.gazetteer(), start, end)


# Quality

def rejected_alerts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write raw lines that cleaning cannot use, with a reason, and return them read back."""
    t = _tables(spark, tables_dir)
    rows = t.alert_rows(["file_id", "sheet_row", "cercle_accueil", "date_evenement", "effectifs_menages"])
    df = quality.rejected_alerts(rows, t.place_aliases(), t.gazetteer())
    path = out or run_folder(spark, "rejected_alerts")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def unmatched_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place spellings of current snapshots that resolve to no district."""
    t = _tables(spark, tables_dir)
    lines = _current_raw(t, ["file_id", "cercle_accueil", "date_evenement", "effectifs_menages"])
    return quality.unmatched_places(lines, t.place_aliases(), t.gazetteer())


def suggest_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closest district name for each unmatched place spelling (edit distance up to 3)."""
    t = _tables(spark, tables_dir)
    unmatched = unmatched_places(spark, tables_dir).select("place", "lines")
    return quality.suggest_aliases(unmatched, t.gazetteer())


def preview_aliases(spark: SparkSession, tables_dir: str, start=None, end=None,
                    proposed: DataFrame | None = None) -> DataFrame:
    """Districts whose totals would change with another alias table, from what to what.

    ``proposed`` is a whole alias table; by default the present one with all suggested aliases added.
    """
    t = _tables(spark, tables_dir)
    if proposed is None:
        proposed = alias_preview.with_suggestions(t.place_aliases(), suggest_aliases(spark, tables_dir))
    lines = alert_plans.typed_lines(_current_raw(t, alert_plans.RAW_COLUMNS))
    return alias_preview.preview_aliases(lines, t.place_aliases(), proposed, t.gazetteer(), start, end)


def gazetteer_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District names under several codes and codes under several names."""
    return quality.gazetteer_conflicts(_tables(spark, tables_dir).gazetteer())


def alias_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of the alias table against the gazetteer."""
    t = _tables(spark, tables_dir)
    return quality.alias_checks(t.place_aliases(), t.gazetteer())


def boundary_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes with no polygon and polygons with no gazetteer code, per level."""
    t = _tables(spark, tables_dir)
    return quality.boundary_gaps(t.boundaries(["code", "layer", "name"]), t.gazetteer())


def region_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines whose typed region differs from their district's region."""
    return quality.region_mismatches(_current(_tables(spark, tables_dir), keep=("region_accueil",)))


# Ingest monitoring

def header_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which clean header names appear at which positions, in how many files and when."""
    t = _tables(spark, tables_dir)
    return monitoring.header_inventory(headers.normalize_headers(t.workbook_headers()), t.workbook_files())


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines copied more than once within a snapshot file."""
    return monitoring.repeated_lines(_tables(spark, tables_dir).alert_rows())


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines added and removed by each snapshot against its feed's previous one."""
    t = _tables(spark, tables_dir)
    return monitoring.snapshot_diff(t.alert_rows(), t.workbook_files())


def feed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads, current snapshot and resolution rate per feed."""
    t = _tables(spark, tables_dir)
    return monitoring.feed_status(t.alert_rows(["file_id", "cercle_accueil"]), t.workbook_files(),
                                  t.place_aliases(), t.gazetteer())


def late_alerts(spark: SparkSession, tables_dir: str, threshold_days: int = 30) -> DataFrame:
    """Alerts first reported more than ``threshold_days`` after their event."""
    t = _tables(spark, tables_dir)
    return monitoring.late_alerts(_all_clean(t), t.workbook_files(), threshold_days)


def latest_alert_versions(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Per feed and reference, the line from the newest snapshot holding it.

    The result is a stored table, ``table`` (by default a new one).  Snapshots that it does not hold yet
    are merged into it; the lines of the others are not read again.
    """
    t = _tables(spark, tables_dir)
    versions = version_table.VersionTable(spark, table or run_folder(spark, "alert_versions"))
    files = versions.not_merged(t.workbook_files())
    rows = t.alert_rows(list(alert_plans.RAW_COLUMNS)).join(files.select("file_id"), "file_id", "left_semi")
    cleaned = alert_plans.clean_alerts(rows, t.place_aliases(), t.gazetteer())
    versions.merge(monitoring.alerts_with_files(cleaned, files), files)
    return versions.read().select(*monitoring.VERSION_COLUMNS)


def approx_distinct_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct place spellings per feed over all its snapshots."""
    t = _tables(spark, tables_dir)
    return monitoring.approx_distinct_places(t.alert_rows(["file_id", "cercle_accueil"]), t.workbook_files())


# Map layers and exports

def label_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label point of every boundary feature."""
    return layers.label_points(_tables(spark, tables_dir).boundaries(["code", "layer", "rings"]))


def bubble_layer(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """District circles sized by households, for districts with alerts in range."""
    t = _tables(spark, tables_dir)
    summary = summaries.summary_by_district(_current(t), start, end)
    return layers.bubble_layer(summary, t.boundaries(BOUNDARY_COLUMNS))


def choropleth_districts(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """District polygons with alerts in range, classed and coloured by households."""
    t = _tables(spark, tables_dir)
    summary = summaries.summary_by_district(_current(t), start, end)
    return layers.choropleth_districts(summary, t.boundaries(BOUNDARY_COLUMNS))


def choropleth_regions(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Region polygons with alerts in range, classed and coloured by households."""
    t = _tables(spark, tables_dir)
    summary = summaries.summary_by_region(_current(t), start, end)
    return layers.choropleth_regions(summary, t.boundaries(BOUNDARY_COLUMNS))


def legend_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legend of the district classes, with an NA entry when a household count is missing."""
    return layers.legend_table(_current(_tables(spark, tables_dir)), DISTRICT_BREAKS)


def legend_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legend of the region classes, with an NA entry when a household count is missing."""
    return layers.legend_table(_current(_tables(spark, tables_dir)), REGION_BREAKS)


def map_bundle(spark: SparkSession, tables_dir: str, level: str = "cercles", start=None, end=None,
               prefix: str = "Alertes", with_geometry: bool = False) -> DataFrame:
    """All features of the exported map for a level and range, with its title."""
    t = _tables(spark, tables_dir)
    alerts = _current(t)
    if level == "cercles":
        summary = summaries.summary_by_district(alerts, start, end)
    else:
        summary = summaries.summary_by_region(alerts, start, end)
    title, _ = report_plans.caption_columns(level, start, end, prefix)
    return layers.map_bundle(summary, t.boundaries(BOUNDARY_COLUMNS), title, level, with_geometry)


def export_map_features(spark: SparkSession, tables_dir: str, level: str = "cercles", start=None,
                        end=None, prefix: str = "Alertes", out_dir: str | None = None) -> DataFrame:
    """Write the exported map as GeoJSON features named by level and range; return them read back."""
    bundle = map_bundle(spark, tables_dir, level, start, end, prefix, with_geometry=True)
    path = _output(spark, out_dir, "export_map_features", level, start, end, prefix)
    sinks.write_map_features(bundle, path)
    return sinks.read_map_features(spark, path)


def export_report_csv(spark: SparkSession, tables_dir: str, level: str = "cercles", start=None,
                      end=None, prefix: str = "Alertes", out_dir: str | None = None) -> DataFrame:
    """Write the level's report as CSV with display headers; return the files read back."""
    t = _tables(spark, tables_dir)
    report = report_plans.level_report(_current(t), t.gazetteer(), level, start, end)
    if level == "cercles":
        columns, labels = report_plans.DISTRICT_REPORT_COLUMNS, report_plans.DISTRICT_HEADERS
    else:
        columns, labels = report_plans.REGION_REPORT_COLUMNS, report_plans.REGION_HEADERS
    path = _output(spark, out_dir, "export_report_csv", level, start, end, prefix)
    sinks.write_report_csv(report, path, columns, labels)
    back = sinks.read_report_csv(spark, path, columns)
    return back.select(*[
        F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in sinks.REPORT_TEXT_COLUMNS
    ])

