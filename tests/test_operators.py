"""Operators on small rows built here: cells, places, headers, types, search, ordering."""

from __future__ import annotations

import pytest

import datetime as dt

from pyspark.sql import functions as F

from alertlens.operators.cells import map_prefixed_columns, null_tokens, relabel_columns
from alertlens.operators.ordering import sort_report
from alertlens.operators.places import (
    canonicalize_places,
    distinct_districts,
    join_place_codes,
    rewrite_ordered,
)
from alertlens.operators.search import search_rows, search_terms
from alertlens.operators.summaries import filter_date_range, summary_by_district
from alertlens.operators.types import infer_column_types
from alertlens.plans.alerts import clean_alerts

# Alias rules, gazetteer rows and sheet lines below are made up for these tests.
ALIASES = [(1, "MARE_CER", "Maré"), (2, "MARE", "Maré"), (3, "MARE_CER", "Other"),
           (4, "KORO", "Koro"), (5, "KOULIKORO", "Koulikoro"), (6, "YANFO", "\tYanfo")]
GAZETTEER = [
    ("QM030801", "c1", "Maré", "QM0308", "Bosa", "QM03"),
    ("QM030802", "c2", "Maré", "QM0308", "Bosa", "QM03"),
    ("QM010501", "c3", "Kitaso", "QM0105", "Damati", "QM01"),
    ("QM100301", "c4", "Kitaso", "QM1003", "Sarou", "QM10"),
    ("QM020401", "c5", "Wasa", "QM0204", "Lébo", "QM02"),
    ("QM020402", "c6", "Wasa ", "QM0204", "Lébo", "QM02"),
]
GAZ_SCHEMA = "adm3_code string, adm3_name string, adm2_name string, adm2_code string, adm1_name string, adm1_code string"


def aliases(spark):
    return spark.createDataFrame(ALIASES, "position int, alias string, canonical string")


def gazetteer(spark):
    return spark.createDataFrame(GAZETTEER, GAZ_SCHEMA)


def raw_rows(spark, rows):
    cols = ("alert_ref", "date_evenement", "cercle_accueil", "effectifs_menages")
    return spark.createDataFrame(
        [(1, i + 8, *r) for i, r in enumerate(rows)],
        "file_id bigint, sheet_row int, " + ", ".join(f"{c} string" for c in cols),
    )


def test_null_tokens_every_string_column(spark):
    df = spark.createDataFrame([(1, " N/A ", "na", "\t"), (2, "x  y", None, "RAS")],
                               "id int, a string, b string, c string")
    out = [tuple(r) for r in null_tokens(df).orderBy("id").collect()]
    assert out == [(1, None, "na", None), (2, "x  y", None, None)]


def test_map_prefixed_columns_ignores_case(spark):
    df = spark.createDataFrame([("a", "b", "c")], "Date_x string, DATE_y string, other string")
    out = map_prefixed_columns(df, "date", F.upper).first()
    assert tuple(out) == ("A", "B", "c")


def test_relabel_by_mapping_and_position(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert relabel_columns(df, {"a": "x"}).columns == ["x", "b"]
    assert relabel_columns(df, ["p", "q"]).columns == ["p", "q"]


def test_alias_lookup_takes_lowest_position(spark):
    df = spark.createDataFrame([("MARE_CER",), ("Maré",), ("GAO",), (None,)], "place string")
    out = [r[0] for r in canonicalize_places(df, aliases(spark)).collect()]
    assert sorted(out, key=str) == sorted(["Maré", "Maré", "GAO", None], key=str)


def test_join_place_codes_multiplies_and_keeps_unmatched(spark):
    df = spark.createDataFrame([("Kitaso",), ("Maré",), ("Nowhere",), (None,)], "place string")
    out = join_place_codes(df, distinct_districts(gazetteer(spark)), "left").collect()
    by_place = {}
    for r in out:
        by_place.setdefault(r["place"], []).append((r["adm2_code"], r["adm1_code"]))
    assert sorted(by_place["Kitaso"]) == [("QM0105", "QM01"), ("QM1003", "QM10")]
    assert by_place["Maré"] == [("QM0308", "QM03")]
    assert by_place["Nowhere"] == [(None, None)]
    assert by_place[None] == [(None, None)]


def test_clean_alerts_rules(spark):
    rows = raw_rows(spark, [
        ("r1", "2019-03-05", "MARE_CER", " 12 "),
        ("r2", "201ç-03-06", "KOULIKORO", "env. 4"),
        ("r3", "RAS", "  Kitaso\t", "3"),
        ("r4", "2019-02-30", "GAO", "1"),
        ("r5", "43529", "YANFO", "2"),
        ("r6", None, "N/A", "5"),
    ])
    out = clean_alerts(rows, aliases(spark), gazetteer(spark)).collect()
    got = sorted((r["alert_ref"], r["event_date"], r["place"], r["households"], r["adm2_code"], r["adm1_code"])
                 for r in out)
    assert got == [
        ("r1", dt.date(2019, 3, 5), "Maré", 12.0, "QM0308", "QM03"),
        ("r3", None, "Kitaso", 3.0, "QM0105", "QM01"),
        ("r3", None, "Kitaso", 3.0, "QM1003", "QM10"),
    ]


def test_rewrite_ordered_shadowing(spark):
    df = spark.createDataFrame([("KOULIKORO",), ("MARE_CER MARE_CER",), (None,), ("x",)], "v string")
    out = {r["v"]: r["rewritten"] for r in rewrite_ordered(df, aliases(spark), "v").collect()}
    assert out["KOULIKORO"] == "KOULIKoro"
    assert out["MARE_CER MARE_CER"] == "Maré Maré_CER"
    assert out[None] is None
    assert out["x"] == "x"


def test_infer_column_types(spark):
    rows = [("TRUE", "1", "1.5", "x", None, "2019-01-01"),
            ("false", "-22", "2", "3", " ", "junk"),
            (None, "99999999999999999999", "-0.25", None, "NA", None)]
    df = spark.createDataFrame(rows, "b string, i string, d string, s string, e string, date_x string")
    out = {r["column_name"]: (r["spark_type"], r["non_null"])
           for r in infer_column_types(df, df.columns).collect()}
    assert out == {"b": ("boolean", 2), "i": ("double", 3), "d": ("double", 3), "s": ("string", 2),
                   "e": ("boolean", 0), "date_x": ("date", 2)}


def test_search_terms_and_rows(spark):
    assert search_terms('"hommes armés" MARE_CER  x') == ["hommes armés", "MARE_CER", "x"]
    assert search_terms('MARE_CER"hommes armés"x') == ["hommes armés", "MARE_CER", "x"]
    assert search_terms("") == []
    df = spark.createDataFrame(
        [(1, "Hommes Armés vus", "mare_cer"), (2, "hommes  armés", "MARE_CER"), (3, None, "MARE_CER hommes armés")],
        "id int, a string, b string",
    )
    hits = sorted(r["id"] for r in search_rows(df, '"hommes armés" MARE_CER', ["a", "b"]).collect())
    assert hits == [1, 3]
    assert search_rows(df, "", ["a", "b"]).count() == 3


def test_sort_report_orders_and_numbers(spark):
    report = spark.createDataFrame(
        [("A", "n1", 5.0, 1, "QM01", "QM0101"), ("A", "n2", None, 2, "QM01", "QM0102"),
         ("B", "n3", 5.0, 3, "QM02", "QM0201"), ("B", "n0", 9.0, 4, "QM02", "QM0100")],
        "adm1_name string, adm2_name string, total_households double, alert_count bigint, "
        "adm1_code string, adm2_code string",
    )
    desc = [(r["position"], r["adm2_code"]) for r in sort_report(report, ["total_households"], False).collect()]
    assert desc == [(1, "QM0100"), (2, "QM0101"), (3, "QM0201"), (4, "QM0102")]
    asc = [r["adm2_code"] for r in sort_report(report, ["total_households"], True).collect()]
    assert asc == ["QM0102", "QM0101", "QM0201", "QM0100"]
    plain = [r["adm2_code"] for r in sort_report(report).collect()]
    assert plain == sorted(plain)


def alerts_frame(spark, rows):
    return spark.createDataFrame(rows, "adm2_code string, adm1_code string, event_date date, households double")


def test_empty_sums_and_bounds(spark):
    d = dt.date
    df = alerts_frame(spark, [
        ("QM0101", "QM01", d(2019, 1, 1), None), ("QM0101", "QM01", d(2019, 12, 31), None),
        ("QM0102", "QM01", d(2018, 12, 31), 5.0), ("QM0102", "QM01", None, 7.0),
        ("QM0103", "QM01", d(2020, 1, 1), 1.0),
    ])
    out = {r["adm2_code"]: (r["total_households"], r["alert_count"])
           for r in summary_by_district(df, "2019-01-01", "2019-12-31").collect()}
    assert out == {"QM0101": (0.0, 2)}
    assert summary_by_district(df, "2019-12-31", "2019-01-01").count() == 0
    assert filter_date_range(df, "event_date", "2019-01-01", "2019-12-31").count() == 2


def test_a_short_list_of_sort_flags_is_refused():
    from alertlens.operators.ordering import order_columns

    with pytest.raises(ValueError):
        order_columns(["a", "b"], [True])


def test_distinct_regions_keep_each_spelling_once(spark):
    from alertlens.operators.places import distinct_regions

    got = sorted(tuple(r) for r in distinct_regions(gazetteer(spark)).collect())
    assert got == [("Bosa", "QM03"), ("Damati", "QM01"), ("Lébo", "QM02"), ("Sarou", "QM10")]
