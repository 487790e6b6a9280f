"""Writers for report CSV files and map GeoJSON features, and their readers.

Both write with Spark's own file sinks, one file per partition, so a large
output is written in parallel; small reports come out as one or a few files
once adaptive execution has coalesced the final shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.functions.geometry import geojson_polygon_coordinates
from alertlens.functions.numbers import plain_number

REPORT_TEXT_COLUMNS = ("adm1_name", "adm2_name", "total_households", "alert_count",
                       "adm1_code", "adm2_code")

# Per-layer drawing style of exported features.
LAYER_STYLE = {
    "base": {"stroke": False, "color": "grey", "weight": 1.0, "fill_opacity": 0.5},
    "fill": {"stroke": True, "color": "white", "weight": 2.0, "fill_opacity": 0.9},
    "circle": {"stroke": True, "color": "#FCE3E4", "weight": 3.0, "fill_opacity": 0.9},
}


def report_as_text(report: DataFrame, columns: Sequence[str], headers: Sequence[str]) -> DataFrame:
    """Report columns as display text: plain-digit numbers, French headers."""
    out = []
    for c, h in zip(columns, headers):
        if c == "total_households":
            v = plain_number(F.col(c))
        else:
            v = F.col(c).cast("string")
        out.append(v.alias(h))
    return report.select(*out)


def write_report_csv(report: DataFrame, path: str, columns: Sequence[str],
                     headers: Sequence[str], mode: str = "errorifexists") -> str:
    """Write a report as CSV with a header row and every field quoted.

    A null is written as an empty field (quoted, like every field) and reads
    back as null.  Leading and trailing spaces of names are kept.
    """
    (
        report_as_text(report, columns, headers)
        .write.mode(mode)
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return path


def read_report_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read report CSV files back as text columns named ``columns`` (by position).

    Quoted fields may hold line breaks, so records are read whole
    (``multiLine``); report files are small, one task per file.  With every
    field quoted, a null and an empty text are both written ``""`` and both
    read back as null.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
        .csv(path)
    )


def feature_json(bundle: DataFrame) -> DataFrame:
    """One GeoJSON ``Feature`` text per bundle row.

    Polygon layers become MultiPolygons with anticlockwise outer rings;
    circles become Points at their label position.  Properties carry the
    layer, code, class, fill, label, radius, title and drawing style.
    """
    style = F.create_map(
        *[x for layer, st in LAYER_STYLE.items()
          for x in (F.lit(layer), F.struct(*[F.lit(v).alias(k) for k, v in st.items()]))]
    )
    point = F.to_json(F.struct(F.lit("Point").alias("type"),
                               F.array("lon", "lat").alias("coordinates")))
    polygon = F.to_json(F.struct(F.lit("MultiPolygon").alias("type"),
                                 geojson_polygon_coordinates(F.col("rings")).alias("coordinates")))
    geometry = F.when(F.col("rings").isNull(), point).otherwise(polygon)
    props = F.to_json(F.struct(
        "layer", "code", "class", "fill", "label", "radius_m", "title",
        F.element_at(style, F.col("layer")).alias("style"),
    ))
    text = F.concat(F.lit('{"type":"Feature","geometry":'), geometry,
                    F.lit(',"properties":'), props, F.lit("}"))
    return bundle.select(text.alias("value"))


def write_map_features(bundle: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write bundle rows as newline-delimited GeoJSON features."""
    feature_json(bundle).write.mode(mode).text(path)
    return path


FEATURE_SCHEMA = (
    "type string, geometry struct<type: string, coordinates: string>, "
    "properties struct<layer: string, code: string, class: int, fill: string, label: string, "
    "radius_m: double, title: string, "
    "style: struct<stroke: boolean, color: string, weight: double, fill_opacity: double>>"
)


def read_map_features(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON feature lines back into flat columns plus the feature text."""
    lines = spark.read.text(path)
    parsed = F.from_json("value", FEATURE_SCHEMA)
    return lines.select(parsed.alias("f"), F.col("value").alias("feature")).select(
        F.col("f.properties.layer").alias("layer"),
        F.col("f.properties.code").alias("code"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.properties.class").alias("class"),
        F.col("f.properties.fill").alias("fill"),
        F.col("f.properties.label").alias("label"),
        F.col("f.properties.radius_m").alias("radius_m"),
        F.col("f.properties.title").alias("title"),
        "feature",
    )
