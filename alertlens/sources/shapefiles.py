"""Boundary ingest: polygon shapefiles (``.shp``, ``.dbf``, ``.prj``, ``.cpg``) as features.

Spark reads every file of a folder with ``binaryFile``.  Geometry files and
attribute files are decoded independently on executors (``mapInArrow``) into
one row per record, then paired by (file stem, record number) with an
equi-join, so no layer is gathered into one task beyond its own files.
Attributes come back as text in a map; ``boundary_features`` names and types
the fields a caller wants.
"""

from __future__ import annotations

import struct
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POLYGON_TYPES = {5, 15, 25}

_RING = pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))
_GEOMETRY_SCHEMA = pa.schema([("stem", pa.string()), ("record", pa.int32()),
                              ("shape_type", pa.int32()), ("rings", pa.list_(_RING))])
_ATTRIBUTE_SCHEMA = pa.schema([("stem", pa.string()), ("record", pa.int32()),
                               ("attributes", pa.map_(pa.string(), pa.string()))])


def decode_polygons(content: bytes):
    """``(record number, shape type, rings)`` for each record of a ``.shp`` file.

    Null shapes give no ring; Z and M polygons keep their x and y only.
    """
    if len(content) < 100 or struct.unpack(">i", content[:4])[0] != 9994:
        raise ValueError("not a shapefile")
    pos, end = 100, len(content)
    while pos + 8 <= end:
        rec_no, words = struct.unpack(">ii", content[pos:pos + 8])
        body = content[pos + 8: pos + 8 + 2 * words]
        pos += 8 + 2 * words
        shape_type = struct.unpack("<i", body[:4])[0] if len(body) >= 4 else 0
        rings = []
        if shape_type in POLYGON_TYPES:
            n_parts, n_points = struct.unpack("<ii", body[36:44])
            parts = list(struct.unpack(f"<{n_parts}i", body[44:44 + 4 * n_parts]))
            start = 44 + 4 * n_parts
            coords = struct.unpack(f"<{2 * n_points}d", body[start:start + 16 * n_points])
            bounds = parts + [n_points]
            for a, b in zip(bounds[:-1], bounds[1:]):
                rings.append([{"x": coords[2 * i], "y": coords[2 * i + 1]} for i in range(a, b)])
        yield rec_no, shape_type, rings


def decode_dbase(content: bytes, encoding: str = "utf-8"):
    """``(record index from 1, {field: text})`` for each live record of a ``.dbf`` file.

    Values are stripped; blank values are left out.  Deleted records are skipped.
    """
    n_records, header_len, record_len = struct.unpack("<IHH", content[4:12])
    fields, pos = [], 32
    while pos < header_len - 1 and content[pos] != 0x0D:
        raw = content[pos:pos + 32]
        name = raw[:11].split(b"\x00")[0].decode("ascii", "replace")
        fields.append((name, chr(raw[11]), raw[16]))
        pos += 32
    for i in range(n_records):
        start = header_len + i * record_len
        rec = content[start:start + record_len]
        if not rec or rec[:1] == b"*":
            continue
        values, off = {}, 1
        for name, _kind, length in fields:
            text = rec[off:off + length].decode(encoding, "replace").strip()
            off += length
            if text:
                values[name] = text
        yield i + 1, values


def _geometry_decoder(batches):
    for batch in batches:
        rows = []
        for rec in batch.to_pylist():
            for rec_no, shape_type, rings in decode_polygons(rec["content"]):
                rows.append({"stem": rec["stem"], "record": rec_no, "shape_type": shape_type,
                             "rings": rings})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_GEOMETRY_SCHEMA)


def _attribute_decoder(batches):
    for batch in batches:
        rows = []
        for rec in batch.to_pylist():
            encoding = (rec.get("encoding") or "utf-8").strip() or "utf-8"
            for rec_no, values in decode_dbase(rec["content"], encoding):
                rows.append({"stem": rec["stem"], "record": rec_no, "attributes": list(values.items())})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_ATTRIBUTE_SCHEMA)


def _with_stem(files: DataFrame) -> DataFrame:
    return files.select(
        F.regexp_extract("path", r"^(.*)\.[^./]+$", 1).alias("stem"),
        F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1)).alias("ext"),
        "content",
    )


def scan_shapefiles(spark: SparkSession, path: str) -> DataFrame:
    """One row per shapefile record: ``stem``, ``record``, ``shape_type``, ``rings``,
    ``attributes`` (text map), ``crs`` (the ``.prj`` text) and ``projected``.

    ``projected`` is true when the layer's coordinate system is not
    geographic (longitude, latitude), which the map layers cannot use.
    """
    files = _with_stem(
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    text = F.decode(F.col("content"), "UTF-8")
    prj = files.where(F.col("ext") == "prj").select("stem", F.trim(text).alias("crs"))
    cpg = files.where(F.col("ext") == "cpg").select("stem", F.trim(text).alias("encoding"))
    geometry = files.where(F.col("ext") == "shp").select("stem", "content").mapInArrow(
        _geometry_decoder, "stem string, record int, shape_type int, "
        "rings array<array<struct<x:double,y:double>>>"
    )
    attributes = (
        files.where(F.col("ext") == "dbf").select("stem", "content")
        .join(cpg, "stem", "left")
        .mapInArrow(_attribute_decoder, "stem string, record int, attributes map<string,string>")
    )
    return (
        geometry.join(attributes, ["stem", "record"], "left")
        .join(prj, "stem", "left")
        .withColumn("projected", F.coalesce(F.upper(F.col("crs")).startswith("PROJCS"), F.lit(False)))
    )


def boundary_features(scan: DataFrame, fields: Mapping[str, tuple[str, str]],
                      layer: F.Column | None = None) -> DataFrame:
    """Name and type attributes: ``fields`` maps output name to (dBASE field, Spark type).

    Dates (type ``date``) are read from ``YYYYMMDD``; other types use
    ``try_cast``.  ``layer`` (default: the file name without folder) is added
    as ``layer``.  A projected layer fails the job with an error that names it.
    """
    cols = []
    for out, (field, kind) in fields.items():
        v = F.col("attributes")[field]
        if kind == "date":
            cols.append(F.try_to_date(v, "yyyyMMdd").alias(out))
        elif kind == "string":
            cols.append(v.alias(out))
        else:
            cols.append(v.try_cast(kind).alias(out))
    layer_col = layer if layer is not None else F.regexp_extract("stem", r"([^/]+)$", 1)
    refusal = F.concat(F.lit("not in longitude and latitude: layer "), F.col("stem"))
    rings = F.when(F.col("projected"), F.raise_error(refusal)).otherwise(F.col("rings"))
    return scan.select(*cols, layer_col.alias("layer"), rings.alias("rings"))
