"""Polygon column functions over ``array<array<struct<x double, y double>>>`` rings.

Geometry stays a nested array column; every function is a built-in
higher-order expression, evaluated once per feature.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ring_sums(ring: Column) -> Column:
    """Shoelace sums of a ring: struct(a2 = twice the signed area, cx6a, cy6a).

    ``cx6a`` and ``cy6a`` are the centroid numerators, so the centroid is
    ``cx6a / (3 * a2)``.  The ring wraps around, so a closed ring (last point
    equal to the first) and an open one give the same sums.
    """
    n = F.size(ring)

    def term(p, i):
        q = F.element_at(ring, ((i + 1) % n) + 1)
        cross = p["x"] * q["y"] - q["x"] * p["y"]
        return F.struct(
            cross.alias("a2"),
            ((p["x"] + q["x"]) * cross).alias("cx"),
            ((p["y"] + q["y"]) * cross).alias("cy"),
        )

    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))
    return F.aggregate(
        F.transform(ring, term),
        zero,
        lambda acc, t: F.struct(
            (acc["a2"] + t["a2"]).alias("a2"),
            (acc["cx"] + t["cx"]).alias("cx"),
            (acc["cy"] + t["cy"]).alias("cy"),
        ),
    )


def ring_signed_area(ring: Column) -> Column:
    """Signed planar area of a ring: negative when clockwise (y up)."""
    return _ring_sums(ring)["a2"] / 2.0


def label_point(rings: Column) -> Column:
    """Area centroid of the ring with the largest absolute area.

    Ties go to the first such ring.  Returns ``struct(lon, lat)``, with null
    fields when the chosen ring has zero area or there is no ring.
    """
    sums = F.transform(rings, _ring_sums)
    stats = F.transform(
        sums,
        lambda t, j: F.struct(F.abs(t["a2"]).alias("abs_a2"), (-j).alias("neg_index"), t.alias("sums")),
    )
    best = F.array_max(stats)
    a2 = best["sums"]["a2"]
    denom = F.when(a2 != 0, a2 * 3.0)
    return F.struct(
        F.try_divide(best["sums"]["cx"], denom).alias("lon"),
        F.try_divide(best["sums"]["cy"], denom).alias("lat"),
    )


def polygons_from_rings(rings: Column) -> Column:
    """Group shapefile rings into polygons: each clockwise ring starts a polygon.

    Anticlockwise rings are holes of the polygon before them (a hole with no
    outer ring before it starts its own polygon).  Result:
    ``array<array<ring>>``.
    """
    empty = F.array().cast("array<array<array<struct<x:double,y:double>>>>")

    def step(acc, ring):
        outer = ring_signed_area(ring) <= 0
        start_new = outer | (F.size(acc) == 0)
        appended = F.concat(acc, F.array(F.array(ring)))
        last = F.element_at(acc, -1)
        extended = F.concat(
            F.slice(acc, F.lit(1), F.greatest(F.size(acc) - 1, F.lit(0))),
            F.array(F.concat(last, F.array(ring))),
        )
        return F.when(start_new, appended).otherwise(extended)

    return F.aggregate(rings, empty, step)


def geojson_polygon_coordinates(rings: Column) -> Column:
    """GeoJSON MultiPolygon coordinates from clockwise shapefile rings.

    Rings are reversed so that outer rings run anticlockwise and holes
    clockwise, as GeoJSON expects.
    """
    return F.transform(
        polygons_from_rings(rings),
        lambda poly: F.transform(
            poly,
            lambda ring: F.reverse(F.transform(ring, lambda p: F.array(p["x"], p["y"]))),
        ),
    )
