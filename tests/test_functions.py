"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from alertlens.functions import (
    class_colour,
    classify_breaks,
    clean_cell,
    date_form,
    feature_label,
    fold_place,
    fold_text,
    format_date_fr,
    header_identifier,
    html_escape,
    parent_code,
    parse_date,
    parse_number,
    plain_number,
    range_label,
    replace_first,
    utc_date,
)
from alertlens.functions.styling import DISTRICT_BREAKS


# Cell values below, typing slips included, are made up for these tests.


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw, expected", [
    ("  Maré\t", "Maré"), ("\n\t ", None), ("", None), ("N/A", None), (" NA ", None), ("RAS", None),
    ("na", "na"), ("Ras", "Ras"), ("a  b", "a  b"), (None, None),
])
def test_clean_cell(spark, raw, expected):
    assert one(spark, clean_cell, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("a:b:c", "a/b:c"), ("abc", "abc"), (None, None), (":", "/"), ("x$1:y", "x$1/y"),
])
def test_replace_first_only_first(spark, raw, expected):
    assert one(spark, lambda c: replace_first(c, ":", "/"), raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("2019-03-05", dt.date(2019, 3, 5)),
    ("201ç-03-05", dt.date(2019, 3, 5)),
    ("2019:03/05", dt.date(2019, 3, 5)),
    ("2019-03-05 10:30:00", dt.date(2019, 3, 5)),
    ("43529", dt.date(2019, 3, 5)),
    ("43466.75", dt.date(2019, 1, 1)),
    ("2019-02-30", None),
    ("05/03/2019", None),
    ("RAS", None),
    ("0", None),
    ("-5", None),
    ("2091-01-01", dt.date(2091, 1, 1)),
    ("99999999999999", None),
    ("2019-03/05", None),
    (None, None),
])
def test_parse_date(spark, raw, expected):
    assert one(spark, parse_date, raw) == expected


@pytest.mark.parametrize("raw, form", [
    (None, "null"), ("2019-03-05", "iso"), ("2019-03-05 10:00", "iso"), ("201ç-03-05", "repaired"),
    ("2019-03-05 10:30:07", "iso"), ("2019-03-05 environ", "invalid"), ("2019-03-05 au 2019-04-01", "invalid"),
    ("4352ç", "repaired"), ("43529.75", "serial"), ("20190305", "invalid"),
    ("2019:03/05", "repaired"), ("43529", "serial"), ("05/03/2019", "invalid"), ("2019-02-30", "invalid"),
])
def test_date_form(spark, raw, form):
    assert one(spark, date_form, raw) == form


@pytest.mark.parametrize("raw, expected", [
    ("12", 12.0), ("12.0", 12.0), ("-3", -3.0), ("12,5", None), ("env. 40", None), ("1 200", None),
    ("12.", None), (".5", None), ("99999999999999999999", 1e20), (None, None),
])
def test_parse_number(spark, raw, expected):
    assert one(spark, parse_number, raw) == expected


@pytest.mark.parametrize("value, text", [
    (1200.0, "1200"), (100000.0, "100000"), (1e7, "10000000"), (12.5, "12.5"), (0.0, "0"),
    (-40.0, "-40"), (12345678.5, "12345678.5"), (None, None),
])
def test_plain_number(spark, value, text):
    assert one(spark, plain_number, value, "v double") == text


@pytest.mark.parametrize("raw, expected", [
    ("QM0104", "QM01"), ("Z", ""), (None, None), ("QM01", "QM"),
])
def test_parent_code(spark, raw, expected):
    assert one(spark, parent_code, raw) == expected


def test_format_date_fr(spark):
    assert one(spark, format_date_fr, dt.date(2018, 8, 1), "v date") == "01 août 2018"
    assert one(spark, format_date_fr, dt.date(2020, 12, 31), "v date") == "31 décembre 2020"


def test_html_escape(spark):
    assert one(spark, html_escape, "A&B <x> d'y") == "A&amp;B &lt;x&gt; d'y"


def test_feature_label(spark):
    df = spark.createDataFrame([("Maré & co", 100000.0, 3)], "n string, t double, c bigint")
    label = df.select(feature_label(F.col("n"), F.col("t"), F.col("c"))).first()[0]
    assert label == (
        "<div><b>Maré &amp; co </b> </div><div>Ménages déplacés (alerte): 100000</div>"
        "<div>Nombre d'alertes: 3 </div>"
    )


@pytest.mark.parametrize("value, cls", [
    (-1.0, None), (0.0, 1), (999.0, 1), (1000.0, 2), (4999.9, 2), (20000.0, 5), (1e9, 5), (None, None),
])
def test_classify_breaks(spark, value, cls):
    assert one(spark, lambda c: classify_breaks(c, DISTRICT_BREAKS), value, "v double") == cls


@pytest.mark.parametrize("cls, colour", [(1, "#FCE3E4"), (5, "#EE5859"), (None, "#808080"), (9, "#808080")])
def test_class_colour(spark, cls, colour):
    assert one(spark, class_colour, cls, "v int") == colour


def test_range_label(spark):
    df = spark.createDataFrame([(0.0, 1000.0), (20000.0, None)], "lo double, hi double")
    labels = [r[0] for r in df.select(range_label(F.col("lo"), F.col("hi"))).collect()]
    assert labels == ["0 – 1,000", "20,000 – Inf"]


@pytest.mark.parametrize("raw, expected", [
    ("Date (évènement)", "Date_evenement"),
    ("Effectifs Estimatif des ménages", "Effectifs_Estimatif_des_menages"),
    ("Cercle d'Accueil", "Cercle_dAccueil"),
    ("a   b", "a__b"),
    ("Age 0-5 ans", "Age_-_ans"),
    ("Statut : 1 = oui", "Statut____oui"),
    ("Besoins ?", "Besoins"),
    ("Tel 1", "Tel"),
    ("...12", ""),
    ("Œuvre partenaire", "OEuvre_partenaire"),
    ("N° Alerte", "N_Alerte"),
    ("\tRemarques", "Remarques"),
])
def test_header_identifier(spark, raw, expected):
    assert one(spark, header_identifier, raw) == expected


def test_fold_functions(spark):
    assert one(spark, fold_text, "  Sarou-Résé  ") == "sarou-rese"
    assert one(spark, fold_place, "BASSOBA_TOMA_CER") == "bassoba toma"
    assert one(spark, fold_place, "Tégousso-toré") == "tegousso tore"


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2020, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "v timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date(F.col("v"))).first()[0] == dt.date(2020, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
