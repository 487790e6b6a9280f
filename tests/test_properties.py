"""Property tests: geometry invariants and cleaning laws on generated rows."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from alertlens.functions.geometry import label_point, ring_signed_area
from alertlens.functions.text import clean_cell, header_identifier

RING_TYPE = "array<array<struct<x:double,y:double>>>"


def star(n, r1, r2, cx, cy):
    pts = []
    for i in range(2 * n):
        r = r1 if i % 2 == 0 else r2
        a = math.pi * i / n
        pts.append((cx + r * math.cos(a), cy + r * math.sin(a)))
    return pts


polygons = st.builds(star, st.integers(3, 9), st.floats(1, 5), st.floats(0.2, 0.9),
                     st.floats(-20, 20), st.floats(-20, 20))


@settings(max_examples=15, deadline=None)
@given(poly=polygons, shift=st.integers(0, 20))
def test_label_point_ignores_direction_and_start(spark, poly, shift):
    k = shift % len(poly)
    variants = [poly, poly[::-1], poly[k:] + poly[:k]]
    rows = [(i, [[{"x": x, "y": y} for x, y in v + v[:1]]]) for i, v in enumerate(variants)]
    df = spark.createDataFrame(rows, f"i int, rings {RING_TYPE}")
    pts = [(r["p"]["lon"], r["p"]["lat"]) for r in df.select(label_point(F.col("rings")).alias("p")).orderBy("i").collect()]
    for lon, lat in pts[1:]:
        assert math.isclose(lon, pts[0][0], abs_tol=1e-9) and math.isclose(lat, pts[0][1], abs_tol=1e-9)
    areas = df.select(ring_signed_area(F.col("rings")[0]).alias("a")).orderBy("i").collect()
    assert math.isclose(areas[0]["a"], -areas[1]["a"], rel_tol=1e-9)


cells = st.text(alphabet=st.sampled_from(list("aé Z\t\n_:NA/RS")), max_size=8)


@settings(max_examples=30, deadline=None)
@given(values=st.lists(cells, min_size=1, max_size=10))
def test_cell_rule_matches_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(clean_cell(F.col("v"))).collect()]
    expected = []
    for v in values:
        t = v.strip(" \t\n\r\f\v")
        expected.append(None if t in ("", "N/A", "NA", "RAS") else t)
    assert got == expected


@settings(max_examples=20, deadline=None)
@given(values=st.lists(st.text(alphabet=st.sampled_from(list("Aé(): 1._?'\tœ")), max_size=10), min_size=1, max_size=8))
def test_header_identifier_steps(spark, values):
    import re

    table = str.maketrans("éèêëàâäîïôöùûüçÉÈÊËÀÂÄÎÏÔÖÙÛÜÇ", "eeeeaaaiioouuucEEEEAAAIIOOUUUC")

    def reference(s):
        s = s.strip(" \t\n\r\f\v").translate(table).replace("œ", "oe").replace("Œ", "OE")
        s = "".join(ch for ch in s if ord(ch) < 128)
        s = re.sub(r"[() ]", "_", s).replace("__", "_")
        s = re.sub(r"[0-9=:/.,?']", "", s)
        if s.endswith("_"):
            s = s[:-1]
        return re.sub(r"[ \t\n\r\f\v]+", " ", s).strip(" ")

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(header_identifier(F.col("v"))).collect()]
    assert got == [reference(v) for v in values]


letters = st.text(alphabet=st.sampled_from(list("abAB_é:$\\")), max_size=6)


@settings(max_examples=25, deadline=None)
@given(values=st.lists(letters, min_size=1, max_size=6), pattern=letters.filter(bool), repl=letters)
def test_replace_first_matches_python(spark, values, pattern, repl):
    from alertlens.functions.text import replace_first

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(replace_first(F.col("v"), pattern, repl)).collect()]
    assert got == [v.replace(pattern, repl, 1) for v in values]


@settings(max_examples=15, deadline=None)
@given(values=st.lists(letters, min_size=1, max_size=5),
       rules=st.lists(st.tuples(letters.filter(bool), letters), min_size=1, max_size=5))
def test_rewrite_ordered_matches_python(spark, values, rules):
    from alertlens.operators.places import rewrite_ordered

    aliases = spark.createDataFrame([(i + 1, a, c) for i, (a, c) in enumerate(rules)],
                                    "position int, alias string, canonical string")
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r["rewritten"] for r in rewrite_ordered(df, aliases, "v").orderBy("i").collect()]
    expected = []
    for v in values:
        for a, c in rules:
            v = v.replace(a, c, 1)
        expected.append(v)
    assert got == expected


@settings(max_examples=30, deadline=None)
@given(words=st.lists(st.text(alphabet=st.sampled_from(list("ab é")), min_size=1, max_size=4), max_size=4))
def test_search_terms_round_trip(words):
    from alertlens.operators.search import search_terms

    phrases = [w for w in words if w.strip()]
    query = " ".join(f'"{p}"' for p in phrases)
    assert search_terms(query) == phrases
