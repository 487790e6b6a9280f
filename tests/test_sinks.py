"""Report CSV and GeoJSON writers on odd rows built here (made up for these tests)."""

from __future__ import annotations

import json

from alertlens.plans.layers import map_bundle
from alertlens.plans.reports import DISTRICT_HEADERS, DISTRICT_REPORT_COLUMNS
from alertlens.sources.sinks import read_map_features, read_report_csv, write_map_features, write_report_csv


def test_report_csv_round_trip_with_odd_text(spark, tmp_path):
    # With every field quoted, an empty name and a null name both come back as null.
    rows = [("Région \"Nord\", 1", "Cercle\nA", 1200.0, 3, "QM01", "QM0101"),
            (None, "", 12.5, 1, "QM02", "QM0201"),
            ("Lébo", "Wasa ", 1e7, 40, "QM03", None)]
    report = spark.createDataFrame(
        rows, "adm1_name string, adm2_name string, total_households double, alert_count bigint, "
              "adm1_code string, adm2_code string")
    path = str(tmp_path / "out")
    write_report_csv(report, path, DISTRICT_REPORT_COLUMNS, DISTRICT_HEADERS)
    back = sorted(read_report_csv(spark, path, DISTRICT_REPORT_COLUMNS).collect(), key=lambda r: r["adm1_code"])
    assert [tuple(r) for r in back] == [
        ("Région \"Nord\", 1", "Cercle\nA", "1200", "3", "QM01", "QM0101"),
        (None, None, "12.5", "1", "QM02", "QM0201"),
        ("Lébo", "Wasa ", "10000000", "40", "QM03", None),
    ]
    text = "".join(p.read_text(encoding="utf-8") for p in sorted((tmp_path / "out").glob("part-*.csv")))
    assert '"Région ""Nord"", 1"' in text


def test_geojson_features_with_holes_and_points(spark, tmp_path):
    outer = [{"x": 0.0, "y": 0.0}, {"x": 0.0, "y": 4.0}, {"x": 4.0, "y": 4.0}, {"x": 4.0, "y": 0.0}, {"x": 0.0, "y": 0.0}]
    hole = [{"x": 1.0, "y": 1.0}, {"x": 2.0, "y": 1.0}, {"x": 2.0, "y": 2.0}, {"x": 1.0, "y": 2.0}, {"x": 1.0, "y": 1.0}]
    boundaries = spark.createDataFrame(
        [("QM0101", "adm2", "A & B", [outer, hole])],
        "code string, layer string, name string, rings array<array<struct<x:double,y:double>>>")
    summary = spark.createDataFrame([("QM0101", 1500.0, 7)], "adm2_code string, total_households double, alert_count bigint")
    from pyspark.sql import functions as F

    bundle = map_bundle(summary, boundaries, F.lit("title"), "cercles", with_geometry=True)
    path = str(tmp_path / "features")
    write_map_features(bundle, path)
    got = {r["layer"]: json.loads(r["feature"]) for r in read_map_features(spark, path).collect()}
    assert set(got) == {"base", "fill", "circle"}
    polygon = got["fill"]["geometry"]["coordinates"]
    assert len(polygon) == 1 and len(polygon[0]) == 2
    assert got["circle"]["geometry"]["type"] == "Point"
    assert got["circle"]["properties"]["radius_m"] == 7.0
    assert got["fill"]["properties"]["class"] == 2 and "A &amp; B" in got["fill"]["properties"]["label"]
