"""Map layers: label points, bubbles, choropleths, legends and the export bundle.

Boundaries are a fixed, small set of features carrying their geometry.  The
area summaries (one row per area) are joined to them, so neither geometry nor
alert lines are shuffled by these joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.functions.geometry import label_point
from alertlens.functions.styling import (
    CLASS_COLOURS,
    DISTRICT_BREAKS,
    MISSING_COLOUR,
    REGION_BREAKS,
    class_colour,
    classify_breaks,
    feature_label,
    range_label,
    symbol_radius,
)

RINGS_TYPE = "array<array<struct<x:double,y:double>>>"
LEVEL_LAYERS = {"cercles": "adm2", "regions": "adm1"}
LEVEL_BREAKS = {"cercles": DISTRICT_BREAKS, "regions": REGION_BREAKS}


def label_points(boundaries: DataFrame) -> DataFrame:
    """Label point of every feature: area centroid of its largest ring."""
    p = label_point(F.col("rings"))
    return boundaries.select("code", "layer", p["lon"].alias("lon"), p["lat"].alias("lat"))


def features_with_measures(boundaries: DataFrame, summary: DataFrame, layer: str,
                           code_col: str) -> DataFrame:
    """Features of ``layer`` whose code has a summary row, with the summary's measures.

    The membership test and the measure lookup are one inner join.
    """
    feats = boundaries.where(F.col("layer") == layer)
    measures = summary.select(
        F.col(code_col).alias("code"), "total_households", "alert_count"
    )
    return feats.join(measures, "code", "inner")


def bubble_layer(summary: DataFrame, boundaries: DataFrame, factor: float = 5.0) -> DataFrame:
    """One circle per district feature with alerts: label point, radius, tooltip."""
    joined = features_with_measures(boundaries, summary, "adm2", "adm2_code")
    p = label_point(F.col("rings"))
    return joined.select(
        "code",
        "name",
        p["lon"].alias("lon"),
        p["lat"].alias("lat"),
        symbol_radius(F.col("total_households"), factor).alias("radius_m"),
        "total_households",
        "alert_count",
        feature_label(F.col("name"), F.col("total_households"), F.col("alert_count")).alias("label"),
    )


def choropleth_layer(summary: DataFrame, boundaries: DataFrame, layer: str, code_col: str,
                     breaks: Sequence[float], colours: Sequence[str] = CLASS_COLOURS) -> DataFrame:
    """Polygons of ``layer`` with alerts, classed by households, with fill and tooltip."""
    joined = features_with_measures(boundaries, summary, layer, code_col)
    cls = classify_breaks(F.col("total_households"), breaks)
    return joined.select(
        "code",
        "name",
        "rings",
        "total_households",
        "alert_count",
        cls.alias("class"),
        class_colour(cls, colours).alias("fill"),
        feature_label(F.col("name"), F.col("total_households"), F.col("alert_count")).alias("label"),
    )


def choropleth_districts(summary: DataFrame, boundaries: DataFrame,
                         breaks: Sequence[float] = DISTRICT_BREAKS) -> DataFrame:
    """District polygons classed by total households."""
    return choropleth_layer(summary, boundaries, "adm2", "adm2_code", breaks)


def choropleth_regions(summary: DataFrame, boundaries: DataFrame,
                       breaks: Sequence[float] = REGION_BREAKS) -> DataFrame:
    """Region polygons classed by total households."""
    return choropleth_layer(summary, boundaries, "adm1", "adm1_code", breaks)


def legend_table(alerts: DataFrame, breaks: Sequence[float],
                 colours: Sequence[str] = CLASS_COLOURS) -> DataFrame:
    """Legend entries: one per class, plus an ``NA`` entry if any alert lacks households.

    The NA test is a single aggregate over the alerts (ignoring dates); the
    class entries are then expanded from a literal array.
    """
    entries = []
    for k, lo in enumerate(breaks, start=1):
        hi = breaks[k] if k < len(breaks) else None
        lower = F.lit(float(lo))
        upper = F.lit(None).cast("double") if hi is None else F.lit(float(hi))
        entries.append(
            F.struct(
                F.lit(k).alias("class"),
                lower.alias("lower"),
                upper.alias("upper"),
                range_label(lower, upper).alias("label"),
                F.lit(colours[k - 1]).alias("fill"),
            )
        )
    na_entry = F.struct(
        F.lit(None).cast("int").alias("class"),
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
        F.lit("NA").alias("label"),
        F.lit(MISSING_COLOUR).alias("fill"),
    )
    flag = alerts.agg(F.coalesce(F.bool_or(F.col("households").isNull()), F.lit(False)).alias("has_na"))
    listed = F.when(F.col("has_na"), F.concat(F.array(*entries), F.array(na_entry))).otherwise(
        F.array(*entries)
    )
    return flag.select(F.inline(listed))


def map_bundle(summary: DataFrame, boundaries: DataFrame, title, level: str = "cercles",
               with_geometry: bool = False) -> DataFrame:
    """Everything the exported map shows, as one feature table.

    Layers: ``base`` (every district feature, grey), ``fill`` (the level's
    choropleth) and, for districts, ``circle`` (one per coloured district at
    its label point, radius = its alert count).  ``summary`` is the level's
    area summary.  Every row carries ``title``; ``with_geometry`` adds the
    polygon ``rings`` (null for circles) for export.  Fill and circle rows
    come from one pass over the coloured polygons, so the alerts are
    summarised once.
    """
    if level not in LEVEL_LAYERS:
        raise ValueError(f"level must be one of {tuple(LEVEL_LAYERS)}, got {level!r}")
    null_s, null_d, null_i = (F.lit(None).cast(t) for t in ("string", "double", "int"))
    geometry = [F.col("rings").alias("rings")] if with_geometry else []
    no_geometry = [F.lit(None).cast(RINGS_TYPE).alias("rings")] if with_geometry else []
    base = boundaries.where(F.col("layer") == "adm2").select(
        F.lit("base").alias("layer"), "code", null_i.alias("class"),
        F.lit(MISSING_COLOUR).alias("fill"), null_s.alias("label"), null_d.alias("lon"),
        null_d.alias("lat"), null_d.alias("radius_m"), *geometry,
    )
    if level == "cercles":
        fills = choropleth_districts(summary, boundaries)
    else:
        fills = choropleth_regions(summary, boundaries)
    fill = F.struct(
        F.lit("fill").alias("layer"), F.col("code"), F.col("class"), F.col("fill"), F.col("label"),
        null_d.alias("lon"), null_d.alias("lat"), null_d.alias("radius_m"), *geometry,
    )
    entries = [fill]
    if level == "cercles":
        p = label_point(F.col("rings"))
        entries.append(F.struct(
            F.lit("circle").alias("layer"), F.col("code"), null_i.alias("class"),
            F.lit(CLASS_COLOURS[0]).alias("fill"), null_s.alias("label"),
            p["lon"].alias("lon"), p["lat"].alias("lat"),
            F.col("alert_count").cast("double").alias("radius_m"), *no_geometry,
        ))
    out = base.unionByName(fills.select(F.inline(F.array(*entries))))
    return out.withColumn("title", title)
