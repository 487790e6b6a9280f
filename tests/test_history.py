"""Histories, vintages, surges and pressure on small uploads worked out by hand; all rows are made up."""

from __future__ import annotations

import datetime as dt

from alertlens.plans.history import alert_history, report_vintages
from alertlens.plans.monitoring import displacement_surges
from alertlens.plans.reports import displacement_pressure
from test_operators import aliases, gazetteer


def uploads(spark, rows):
    return spark.createDataFrame([(i, feed, f"{feed}/{i}.xlsx", when) for i, feed, when in rows],
                                 "file_id bigint, feed string, path string, modified_at timestamp")


def sheet_lines(spark, rows):
    return spark.createDataFrame(
        rows, "file_id bigint, sheet_row int, alert_ref string, date_evenement string, cercle_accueil string, effectifs_menages string")


def at(month, day=10, year=2019):
    return dt.datetime(year, month, day, 12)


def test_an_alert_that_leaves_and_returns_gets_a_new_row(spark):
    files = uploads(spark, [(i, "A", at(i)) for i in range(1, 7)] + [(9, "B", at(1))])
    same = ("x", "2019-01-01", "MARE", "5")
    rows = [(1, 8, *same), (2, 8, *same), (2, 9, "x", "2019-01-01", "MARE", "99"),
            (3, 8, "x", "2019-01-01", "MARE", "6"), (5, 8, "x", "2019-01-01", "MARE", "6"), (6, 8, "x", "2019-01-01", "MARE", "6"),
            (9, 8, *same), (9, 9, "NA", "2019-01-01", "MARE", "6"), (9, 10, "y", None, "Nowhere", None)]
    got = sorted(alert_history(sheet_lines(spark, rows), files, aliases(spark)).collect())
    day = dt.date(2019, 1, 1)
    want = [("A", "x", 1, at(1), at(3), day, "Maré", 5.0), ("A", "x", 3, at(3), at(4), day, "Maré", 6.0),
            ("A", "x", 5, at(5), None, day, "Maré", 6.0), ("B", "x", 9, at(1), None, day, "Maré", 5.0),
            ("B", "y", 9, at(1), None, None, "Nowhere", None)]
    assert [tuple(r) for r in got] == want
    # The newest sheet once more, unchanged.
    again = alert_history(sheet_lines(spark, rows + [(7, 8, *rows[5][2:])]), uploads(
        spark, [(i, "A", at(i)) for i in range(1, 8)] + [(9, "B", at(1))]), aliases(spark))
    assert sorted(again.collect()) == got


def test_vintages_keep_what_the_report_said(spark):
    files = [(1, "A", at(1)), (2, "A", at(3, 31)), (3, "B", at(2))]
    rows = [(1, 8, "a", "2019-01-05", "MARE", "10"), (2, 8, "a", "2019-01-05", "MARE", "12"),
            (2, 9, "b", "2019-04-01", "MARE", "1"), (3, 8, "c", "2018-12-31", "Wasa", None), (3, 9, "d", "2017-12-31", "Wasa", "3")]
    got = {tuple(r) for r in report_vintages(sheet_lines(spark, rows), uploads(spark, files), aliases(spark), gazetteer(spark)).collect()}
    jan, feb, mar, apr = (dt.date(2019, m, d) for m, d in ((1, 31), (2, 28), (3, 31), (4, 30)))
    want = {(jan, "QM0308", 10.0, 1), (feb, "QM0308", 10.0, 1), (feb, "QM0204", 0.0, 1),
            (mar, "QM0308", 12.0, 1), (mar, "QM0204", 0.0, 1)}
    assert got == want
    # A later upload, empty, adds a month and changes none before it.
    later = report_vintages(sheet_lines(spark, rows), uploads(spark, [*files, (4, "A", at(4))]), aliases(spark), gazetteer(spark))
    assert {tuple(r) for r in later.collect()} == want | {(apr, "QM0204", 0.0, 1)}


def test_surges_count_silent_weeks_as_nothing(spark):
    monday = dt.date(2019, 1, 7)
    # Weeks from the first Monday, with households: 16, then 4 (equal to twice the level), 5, and 1 after long silence.
    rows = [("D", 0, 16.0), ("D", 1, 3.0), ("D", 1, 1.0), ("D", 2, 6.0), ("D", 30, 1.0), ("D", 31, None), ("E", 1, 2.0)]
    alerts = spark.createDataFrame([(d, monday + dt.timedelta(7 * w + 3), n) for d, w, n in rows] + [("D", None, 900.0)],
                                   "adm2_code string, event_date date, households double")
    got = sorted(tuple(r) for r in displacement_surges(alerts).collect())
    week = [monday + dt.timedelta(7 * w) for w in range(32)]
    assert got == [("D", week[0], 16.0, 1, 0.0), ("D", week[2], 6.0, 1, 2.5), ("D", week[30], 1.0, 1, 0.0), ("E", week[1], 2.0, 1, 0.0)]


def test_equal_pressure_shares_a_position(spark):
    day = dt.date(2019, 5, 1)
    alerts = spark.createDataFrame(
        [("A", day, " 30 "), ("A", day, "env. 40"), ("B", day, "10"), ("C", day, "20"), ("D", day, None), ("E", day, "5"),
         ("F", day, "7"), ("A", dt.date(2017, 1, 1), "1000"), ("A", None, "1000"), ("G", dt.date(2017, 1, 1), "1")],
        "adm2_code string, event_date date, effectifs_individus string")
    boundaries = spark.createDataFrame(
        [("A", "adm2", 1000), ("B", "adm2", 1000), ("C", "adm2", 2000), ("D", "adm2", 10), ("E", "adm2", 0), ("F", "adm1", 5)],
        "code string, layer string, pop_2017 bigint")
    got = sorted(tuple(r) for r in displacement_pressure(alerts, boundaries).collect())
    assert got == [("A", 30.0, 1, 1000, 30.0, 1), ("B", 10.0, 0, 1000, 10.0, 2), ("C", 20.0, 0, 2000, 10.0, 2),
                   ("D", 0.0, 1, 10, 0.0, 4), ("E", 5.0, 0, 0, None, None), ("F", 7.0, 0, None, None, None)]


def test_lines_are_not_sorted_before_they_are_dealt_by_alert(spark):
    # A sort there takes memory in proportion to the part of the table that a task reads.
    files = uploads(spark, [(1, "A", at(1))])
    history = alert_history(sheet_lines(spark, [(1, 8, "x", "2019-01-01", "MARE", "5")]), files, aliases(spark))
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert not [step for step in plan.splitlines() if "SortAggregate" in step and "alert_ref" in step]
