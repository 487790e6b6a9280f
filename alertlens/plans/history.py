"""What the uploads of a feed say over time: histories of single alerts and vintages of the report.

A feed's uploads are put in order once, in a table of one row per file.  Lines meet that table by file
id and are reduced per file before anything is compared over time.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlens.functions.dates import utc_date
from alertlens.operators.places import canonicalize_places
from alertlens.operators.summaries import DEFAULT_START, summarize
from alertlens.plans.alerts import clean_alerts, typed_lines


def ordered_files(files: DataFrame) -> DataFrame:
    """``feed, file_id, turn, modified_at, next_at``: a feed's uploads in order, and when each was replaced."""
    in_feed = Window.partitionBy("feed").orderBy("modified_at", "path", "file_id")
    return files.select("feed", "file_id", "modified_at", F.row_number().over(in_feed).alias("turn"),
                        F.lead("modified_at").over(in_feed).alias("next_at"))


def alert_history(rows: DataFrame, files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Which date, place and household count each alert carried, from which upload to which.

    An alert is a feed and a reference.  Of several lines of one file the first counts.  Consecutive
    uploads that hold the alert unchanged make one row; ``valid_to`` is the time of the first upload that
    no longer does, null while the newest one does.  Lines without a reference are left out; places
    outside the gazetteer stay.
    """
    known = rows.join(ordered_files(files), "file_id")
    keep = ("feed", "turn", "modified_at", "next_at")
    typed = canonicalize_places(typed_lines(known, keep).where(F.col("alert_ref").isNotNull()), aliases, "place")
    # All windows share one order, so lines are dealt by alert and sorted once.
    in_turn = Window.partitionBy("feed", "alert_ref").orderBy("turn", "sheet_row")
    before = F.lag("turn").over(in_turn)
    held = typed.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("turn")))
    unchanged = [F.lag(c).over(in_turn).eqNullSafe(F.col(c)) for c in ("event_date", "place", "households")]
    follows = reduce(and_, unchanged, before.eqNullSafe(F.col("turn") - 1))
    runs = held.withColumn("starts", ~follows).withColumn("ends", F.lead("starts", 1, True).over(in_turn))
    ends = runs.where("starts OR ends").withColumn(
        "valid_to", F.when(F.col("ends"), F.col("next_at")).otherwise(F.lead("next_at").over(in_turn)))
    return ends.where("starts").select(
        "feed", "alert_ref", F.col("file_id").alias("from_file_id"), F.col("modified_at").alias("valid_from"), "valid_to",
        "event_date", "place", "households")


def standing_files(files: DataFrame) -> DataFrame:
    """``as_of, file_id``: each feed's newest upload at the end of every month, from the first upload's month to the last's.

    Days are those of UTC.  The windows run over one row per file.
    """
    newest = F.max(F.last_day(utc_date(F.col("modified_at")))).over(Window.partitionBy())
    stands = ordered_files(files).select(
        "file_id", F.last_day(utc_date(F.col("modified_at"))).alias("since"),
        # The month in which the next upload comes is no longer this one's.
        F.coalesce(F.last_day(F.add_months(utc_date(F.col("next_at")), -1)), newest).alias("until"))
    month = F.sequence(F.trunc("since", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))
    months = stands.where("since <= until").select("file_id", F.explode(month).alias("month"))
    return months.select(F.last_day("month").alias("as_of"), "file_id")


def report_vintages(rows: DataFrame, files: DataFrame, aliases: DataFrame, gazetteer: DataFrame,
                    start=DEFAULT_START) -> DataFrame:
    """Totals per district as the report stood at the end of every month.

    ``as_of`` is a month's last day.  The report of that day holds the newest upload of each feed up to then
    and events from ``start`` to that day.  Only files that stood at some month's end are cleaned, and their
    lines are summed per day before they meet the months.
    """
    standing = standing_files(files)
    read = rows.join(standing.select("file_id").distinct(), "file_id", "left_semi")
    dated = clean_alerts(read, aliases, gazetteer).where(F.col("event_date") >= F.lit(start))
    daily = summarize(dated, ["file_id", "adm2_code", "event_date"])
    return (daily.join(standing, "file_id").where(F.col("event_date") <= F.col("as_of")).groupBy("as_of", "adm2_code")
            .agg(F.sum("total_households").alias("total_households"),
                 F.sum("alert_count").cast("bigint").alias("alert_count")))
