"""Readers on small files built here: a workbook, a shapefile and a gazetteer CSV."""

from __future__ import annotations

import struct
import zipfile

from alertlens.sources import shapefiles
from alertlens.sources.gazetteer_csv import scan_gazetteer

# The workbook, shapefile and CSV contents below are made up for these tests.
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_workbook(path):
    """A two-sheet workbook with shared and inline strings, numbers, booleans and gaps."""
    sheet = (
        f'<worksheet xmlns="{MAIN}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
        '<row r="7"><c r="A7" t="s"><v>1</v></c><c r="B7"/><c r="C7" t="inlineStr"><is><t>Date (évènement)</t></is></c></row>'
        '<row r="8"><c r="A8" t="s"><v>2</v></c><c r="C8"><v>43529.75</v></c></row>'
        '<row r="9"><c r="B9" t="b"><v>1</v></c><c r="D9" t="inlineStr"><is><t xml:space="preserve"> a_x0009_b </t></is></c></row>'
        "</sheetData></worksheet>"
    )
    shared = (f'<sst xmlns="{MAIN}"><si><t>VEILLE</t></si><si><t>N° Alerte</t></si>'
              '<si><r><t>MARE</t></r><r><t>_CER</t></r></si></sst>')
    workbook = (f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                '<sheet name="Listes" sheetId="1" r:id="rId1"/><sheet name="VEILLE" sheetId="2" r:id="rId2"/>'
                "</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            "</Relationships>")
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", workbook)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/sharedStrings.xml", shared)
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
        zf.writestr("xl/worksheets/sheet2.xml", sheet)


def write_shapefile(base, records):
    """Polygon shapefile with a code field, a number field and a date field."""
    shp, shx = bytearray(b"\x00" * 100), bytearray(b"\x00" * 100)
    for i, rings in enumerate(records, start=1):
        pts = [p for r in rings for p in r]
        parts, acc = [], 0
        for r in rings:
            parts.append(acc)
            acc += len(r)
        xs, ys = [p[0] for p in pts], [p[1] for p in pts]
        body = struct.pack("<i4dii", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
        body += struct.pack(f"<{len(parts)}i", *parts) + struct.pack(f"<{2 * len(pts)}d", *[c for p in pts for c in p])
        shx += struct.pack(">ii", len(shp) // 2, len(body) // 2)
        shp += struct.pack(">ii", i, len(body) // 2) + body
    for buf in (shp, shx):
        buf[0:4] = struct.pack(">i", 9994)
        buf[24:28] = struct.pack(">i", len(buf) // 2)
        buf[28:36] = struct.pack("<ii", 1000, 5)
    (base.parent / (base.name + ".shp")).write_bytes(bytes(shp))
    (base.parent / (base.name + ".shx")).write_bytes(bytes(shx))
    fields = [("code", "C", 10, 0), ("pop", "N", 8, 0), ("valid", "D", 8, 0)]
    header_len = 32 + 32 * len(fields) + 1
    record_len = 1 + sum(f[2] for f in fields)
    dbf = bytearray(struct.pack("<BBBBIHH20x", 3, 120, 1, 1, len(records), header_len, record_len))
    for name, kind, width, dec in fields:
        dbf += struct.pack("<11sc4xBB14x", name.encode(), kind.encode(), width, dec)
    dbf += b"\x0d"
    values = [("QMé1", "120", "20191104"), ("QM02", "", "")]
    for code, pop, valid in values[: len(records)]:
        dbf += b" " + code.encode("utf-8").ljust(10) + pop.encode().rjust(8) + valid.encode().ljust(8)
    (base.parent / (base.name + ".dbf")).write_bytes(bytes(dbf) + b"\x1a")
    (base.parent / (base.name + ".cpg")).write_text("UTF-8")
    (base.parent / (base.name + ".prj")).write_text('GEOGCS["GCS_WGS_1984"]')


def test_scan_shapefiles(spark, tmp_path):
    island = [(2.25, 0.0), (2.25, 0.5), (2.75, 0.5), (2.75, 0.0), (2.25, 0.0)]
    square = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]
    write_shapefile(tmp_path / "layer_a", [[island, square], [square]])
    scan = shapefiles.scan_shapefiles(spark, str(tmp_path))
    feats = shapefiles.boundary_features(
        scan, {"code": ("code", "string"), "pop": ("pop", "bigint"), "valid_on": ("valid", "date")}
    ).orderBy("code").collect()
    assert [(r["code"], r["pop"], str(r["valid_on"]), r["layer"], len(r["rings"])) for r in feats] == [
        ("QM02", None, "None", "layer_a", 1), ("QMé1", 120, "2019-11-04", "layer_a", 2)]
    assert [(p["x"], p["y"]) for p in feats[1]["rings"][0]] == island


def test_scan_gazetteer_csv(spark, tmp_path):
    (tmp_path / "g.csv").write_text(
        "adm3_code,adm3_name,adm2_name,adm2_code,adm1_name,adm1_code\n"
        "QM030801,Soso,Maré,QM0308,Bosa,0003\n", encoding="utf-8")
    row = scan_gazetteer(spark, str(tmp_path / "g.csv")).first()
    assert (row["adm2_name"], row["adm1_code"]) == ("Maré", "0003")


def alert_workbook(path, header, lines):
    """A one-sheet workbook with ``header`` on row 7 and ``lines`` below (inline strings)."""
    from xml.sax.saxutils import escape

    def row(n, cells):
        return f'<row r="{n}">' + "".join(
            f'<c r="{chr(65 + i)}{n}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'
            for i, v in enumerate(cells) if v is not None) + "</row>"

    body = row(7, header) + "".join(row(8 + i, c) for i, c in enumerate(lines))
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                                       '<sheet name="VEILLE" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
                    "</Relationships>")
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')


def test_a_projected_layer_is_refused(spark):
    import pytest

    from alertlens.sources.shapefiles import boundary_features

    scan = spark.sql("select '/maps/adm1' stem, map('NAME', 'x') attributes, true projected, "
                     "cast(null as array<array<struct<x:double,y:double>>>) rings")
    with pytest.raises(Exception, match="longitude and latitude: layer /maps/adm1"):
        boundary_features(scan, {"name": ("NAME", "string")}).collect()


def sheet_member(tmp_path, rows):
    """An archive whose only member is a sheet with ``rows``, made up for these tests."""
    with zipfile.ZipFile(tmp_path / "sheet.zip", "w") as zf:
        zf.writestr("s.xml", f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    return zipfile.ZipFile(tmp_path / "sheet.zip")
