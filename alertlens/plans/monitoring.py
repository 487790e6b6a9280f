"""Ingest monitoring and time-based views over snapshots.

All of these are aggregations whose keys include the line or the alert
reference, so each reduces with partial aggregation before its shuffle.
Lines are compared through a SHA-256 fingerprint of their eleven cleaned
cells, which keeps long free-text cells out of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlens.functions.dates import utc_date
from alertlens.functions.numbers import count_rows
from alertlens.functions.text import clean_cell
from alertlens.operators.places import canonicalize_places, known_place_names
from alertlens.operators.snapshots import current_files, snapshot_order_key
from alertlens.operators.summaries import summarize
from alertlens.sources.tables import TEXT_COLUMNS


def cleaned_cells(rows: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """The cell rule applied to every text cell; ids pass through."""
    return rows.select("file_id", "sheet_row", *[clean_cell(F.col(c)).alias(c) for c in columns])


def line_fingerprint(columns=TEXT_COLUMNS) -> Column:
    """SHA-256 of the cells as a JSON array, so nulls and text never collide."""
    return F.unhex(F.sha2(F.to_json(F.array(*[F.col(c) for c in columns])), 256))


def repeated_lines(rows: DataFrame) -> DataFrame:
    """Lines that occur on more than one row of the same file.

    ``copies`` counts the rows; ``sheet_rows`` their distinct sheet rows.
    """
    shown = ("alert_ref", "date_evenement", "cercle_accueil", "effectifs_menages")
    # Equal lines have equal cells, so the cells shown can be keys.  One shuffle serves both steps.
    cells = (cleaned_cells(rows).select("file_id", line_fingerprint().alias("line"), "sheet_row", *shown)
             .repartition("file_id", "line"))
    per_row = cells.groupBy("file_id", "line", *shown, "sheet_row").agg(count_rows().alias("n"))
    grouped = per_row.groupBy("file_id", "line", *shown).agg(
        F.sum("n").alias("copies"), count_rows().alias("sheet_rows"))
    return grouped.where(F.col("copies") > 1).select("file_id", *shown, "copies", "sheet_rows")


def file_sequence(files: DataFrame) -> DataFrame:
    """Each file with its place in its feed (by upload time, then path) and the file just before it."""
    order = Window.partitionBy("feed").orderBy("modified_at", "path", "file_id")
    return files.select("feed", "file_id", F.row_number().over(order).alias("turn"),
                        F.lag("file_id").over(order).alias("previous_file_id"))


def snapshot_diff(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Lines added and removed by each snapshot against its feed's previous one.

    Lines are multisets.  They are dealt once by feed and line; there each
    snapshot's count of a line is compared with the count in the snapshot before,
    and a line that the next snapshot lacks counts as removed by that one.
    """
    seq = file_sequence(files)
    counts = (cleaned_cells(rows).select("file_id", line_fingerprint().alias("line"))
              .join(seq.select("file_id", "feed", "turn"), "file_id")
              .select("feed", "line", "turn").repartition("feed", "line")
              .groupBy("feed", "line", "turn").agg(count_rows().alias("n")))
    order = Window.partitionBy("feed", "line").orderBy("turn")
    before = F.when(F.lag("turn").over(order) == F.col("turn") - 1, F.lag("n").over(order)).otherwise(0)
    gone = F.when(F.lead("turn").over(order) == F.col("turn") + 1, 0).otherwise(F.col("n"))
    compared = counts.withColumns({"before": before, "gone": gone})
    zero = F.lit(0).cast("bigint")
    here = F.struct("turn", F.col("n").alias("lines"), F.greatest(F.col("n") - F.col("before"), zero).alias("added"),
                    F.greatest(F.col("before") - F.col("n"), zero).alias("removed"))
    following = F.struct((F.col("turn") + 1).alias("turn"), zero.alias("lines"), zero.alias("added"),
                         F.col("gone").cast("bigint").alias("removed"))
    per_file = (compared.select("feed", F.inline(F.array(here, following))).groupBy("feed", "turn")
                .agg(*[F.sum(c).alias(c) for c in ("lines", "added", "removed")]))
    return seq.join(per_file, ["feed", "turn"], "left").select(
        "feed", "file_id", "previous_file_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "added", "removed")])


def feed_status(rows: DataFrame, files: DataFrame, aliases: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Uploads, empty uploads, current snapshot and how much of it resolves, per feed.

    One scan of the lines gives every file's line count; places are resolved
    only on lines of current files (other lines carry a null place).
    """
    cur = current_files(files)
    flagged = rows.select("file_id", clean_cell(F.col("cercle_accueil")).alias("place")).join(
        cur.select("file_id", F.lit(True).alias("_current")), "file_id", "left"
    ).withColumn("place", F.when(F.col("_current"), F.col("place")))
    names = known_place_names(gazetteer).withColumnRenamed("adm2_name", "_known")
    per_file = (
        canonicalize_places(flagged, aliases, "place")
        .join(names, F.col("place") == F.col("_known"), "left")
        .groupBy("file_id")
        .agg(count_rows().alias("lines"), F.count("_known").alias("resolved_lines"))
    )
    key = snapshot_order_key()
    return (
        files.join(per_file, "file_id", "left")
        .groupBy("feed")
        .agg(
            count_rows().alias("files"),
            F.count_if(F.col("lines").isNull()).alias("empty_files"),
            F.min("modified_at").alias("first_upload"),
            F.max("modified_at").alias("last_upload"),
            F.max_by("file_id", key).alias("current_file_id"),
            F.max_by("lines", key).alias("current_lines"),
            F.max_by("resolved_lines", key).alias("resolved_lines"),
        )
        .select(
            "feed", "files", "empty_files", "first_upload", "last_upload", "current_file_id",
            F.coalesce("current_lines", F.lit(0)).cast("bigint").alias("current_lines"),
            F.coalesce("resolved_lines", F.lit(0)).cast("bigint").alias("resolved_lines"),
        )
    )


def alerts_with_files(alerts: DataFrame, files: DataFrame) -> DataFrame:
    """Cleaned alerts with a reference, joined to their file's feed, upload time and path."""
    return alerts.where(F.col("alert_ref").isNotNull()).join(
        files.select("file_id", "feed", "modified_at", "path"), "file_id", "inner"
    )


def late_alerts(alerts: DataFrame, files: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Alerts first reported more than ``threshold_days`` after their event date.

    ``first_seen`` is the earliest upload holding the reference; the delay
    counts days to its UTC calendar date.
    """
    grouped = alerts_with_files(alerts, files).groupBy("feed", "alert_ref").agg(
        F.min("event_date").alias("event_date"), F.min("modified_at").alias("first_seen")
    )
    delay = F.datediff(utc_date(F.col("first_seen")), F.col("event_date"))
    return grouped.where(F.col("event_date").isNotNull()).select(
        "feed", "alert_ref", "event_date", "first_seen", delay.cast("int").alias("delay_days")
    ).where(F.col("delay_days") > threshold_days)


VERSION_COLUMNS = ("feed", "alert_ref", "file_id", "sheet_row", "seen_at", "event_date", "place",
                   "households", "adm1_code", "adm2_code")


def alert_versions(lines: DataFrame) -> DataFrame:
    """Keep, per feed and reference, the line of the newest file holding it.

    ``lines`` carries ``feed``, ``modified_at`` and ``path`` of each line's
    file.  Newest means latest upload, ties to the greatest path, then the
    smallest sheet row.  One row per (feed, alert_ref, adm2_code) of that line.
    One aggregate per (feed, alert_ref, adm2_code) reduces the lines; a window
    over that small result, per reference, keeps the newest version's rows.
    """
    key = F.struct("modified_at", "path", (-F.col("sheet_row")).alias("neg_row"))
    payload = F.struct(*[c for c in ("file_id", "sheet_row", "modified_at", "path", "event_date",
                                     "place", "households", "adm1_code")])
    per_district = lines.groupBy("feed", "alert_ref", "adm2_code").agg(
        F.max_by(payload, key).alias("v"), F.max(key).alias("k")
    )
    per_ref = Window.partitionBy("feed", "alert_ref")
    best = per_district.withColumn("k_best", F.max("k").over(per_ref)).where(F.col("k") == F.col("k_best"))
    return best.select(
        "feed", "alert_ref",
        F.col("v.file_id").alias("file_id"),
        F.col("v.sheet_row").alias("sheet_row"),
        F.col("v.modified_at").alias("seen_at"),
        F.col("v.event_date").alias("event_date"),
        F.col("v.place").alias("place"),
        F.col("v.households").alias("households"),
        F.col("v.adm1_code").alias("adm1_code"),
        "adm2_code",
        F.col("v.path").alias("path"),
    )


def merge_alert_versions(table: DataFrame, snapshot_lines: DataFrame) -> DataFrame:
    """Upsert a snapshot's lines into a keyed version table (as made by ``alert_versions``).

    The reduction is associative, so merging snapshots one by one gives the
    same table as one pass over all of them.
    """
    existing = table.select(
        "feed", "alert_ref", "file_id", "sheet_row", F.col("seen_at").alias("modified_at"), "path",
        "event_date", "place", "households", "adm1_code", "adm2_code",
    )
    incoming = snapshot_lines.select(*existing.columns)
    return alert_versions(existing.unionByName(incoming))


def household_quantiles(alerts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of households per district.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    district with a large share of alerts does not concentrate work.  With the
    default accuracy the rank error is at most n / 10000.  Missing counts are
    skipped by the aggregates themselves, and districts without any count
    are dropped after aggregating.
    """
    q = F.percentile_approx("households", [0.5, 0.9], accuracy)
    return (
        alerts.groupBy("adm2_code")
        .agg(F.count("households").alias("n"), q.alias("q"))
        .where(F.col("n") > 0)
        .select("adm2_code", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_distinct_places(rows: DataFrame, files: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct place spellings per feed, with exact line counts.

    Each file gets an HLL sketch of its cleaned place cells; a feed's sketches
    are then unioned.  Sketches of old files can be kept and merged with new
    ones without rescanning lines.
    """
    per_file = rows.select("file_id", clean_cell(F.col("cercle_accueil")).alias("place")).groupBy(
        "file_id"
    ).agg(count_rows().alias("lines"), F.hll_sketch_agg("place", lg_config_k).alias("sketch"))
    return (
        per_file.join(files.select("file_id", "feed"), "file_id", "inner")
        .groupBy("feed")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_places"),
        )
        .select("feed", "lines", F.col("distinct_places").cast("bigint").alias("distinct_places"))
    )


def monthly_district_trend(alerts: DataFrame) -> DataFrame:
    """Households and alerts per district and calendar month of the event date.

    Lines without a date fall in a null month whose count is zero, so the
    aggregate drops them; no row filter is pushed below the snapshot join.
    """
    monthly = alerts.withColumn("month", F.trunc("event_date", "month"))
    return summarize(monthly, ["adm2_code", "month"], where=F.col("event_date").isNotNull())


def header_inventory(headers: DataFrame, files: DataFrame) -> DataFrame:
    """Per (position, clean name): files and feeds using it, first and last upload."""
    joined = headers.select("file_id", "position", "clean_name").join(
        files.select("file_id", "feed", "modified_at"), "file_id", "left"
    )
    return joined.groupBy("position", "clean_name").agg(
        F.count_distinct("file_id").alias("files"),
        F.count_distinct("feed").alias("feeds"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )


def displacement_surges(alerts: DataFrame, weeks: int = 8, factor: float = 2) -> DataFrame:
    """Weeks in which a district's displaced households exceed ``factor`` times their recent level.

    The level is the mean of the ``weeks`` calendar weeks before; weeks without alerts count as 0, also
    before the district's first alert.  Weeks start on Monday.  The window runs over weekly totals.
    """
    monday = F.date_trunc("week", F.col("event_date")).cast("date")
    weekly = summarize(alerts.where(F.col("event_date").isNotNull()).withColumn("week", monday), ["adm2_code", "week"])
    before = (Window.partitionBy("adm2_code").orderBy(F.datediff("week", F.lit("1970-01-05").cast("date")))
              .rangeBetween(-7 * weeks, -1))
    return (weekly.withColumn("baseline", F.coalesce(F.sum("total_households").over(before), F.lit(0.0)) / weeks)
            .where(F.col("total_households") > factor * F.col("baseline")))
