"""Alert sheets uploaded as CSV, decoded to the same rows as workbooks.

Spreadsheet programs save CSV with the separator and encoding of the computer they run on, and neither is
written in the file.  Both are found from its content.  The scan has the columns of ``workbooks.SCAN_SCHEMA``, so
whatever reads scanned workbooks (``uploads.alert_lines``, ``uploads.files_set_aside``) reads these too.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from alertlens.sources.workbooks import SCAN_SCHEMA, scan_batches

SEPARATORS = (";", ",", "\t", "|")
# The csv module refuses longer fields unless told otherwise.
MAX_FIELD = 2**31 - 1


def decode_text(content: bytes) -> str:
    """Text of a file in UTF-8, with or without a byte order mark, or else in Windows-1252."""
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return content.decode("cp1252", errors="replace")


def records(text: str, separator: str) -> Iterator[list[str]]:
    """Rows of a CSV text; a line break inside a quoted field starts none."""
    return csv.reader(io.StringIO(text, newline=""), delimiter=separator)


def find_separator(text: str, header_row: int) -> str:
    """The separator that cuts the header row into the most cells; the first of ``SEPARATORS`` if none cuts it."""
    def width(separator: str) -> int:
        rows = (row for number, row in enumerate(records(text, separator), 1) if number == header_row)
        return len(next(rows, []))

    return max(SEPARATORS, key=width)


def decode_csv(text: str, header_row: int) -> Iterator[tuple[int, list[str | None]]]:
    """``(row number, cells)`` from the header row on; empty cells are null."""
    for number, row in enumerate(records(text, find_separator(text, header_row)), 1):
        if number >= header_row:
            yield number, [cell or None for cell in row]


def csv_decoder(header_row: int = 7, batch_rows: int = 4096, lines: bool = True):
    """``mapInArrow`` function from ``binaryFile`` batches to scan rows."""

    def decode(batches):
        csv.field_size_limit(MAX_FIELD)
        for batch in batches:
            for rec in batch.to_pylist():
                file = {"path": rec["path"], "modified_at": rec["modificationTime"], "size_bytes": rec["length"]}
                rows = decode_csv(decode_text(rec["content"]), header_row)
                yield from scan_batches(file, rows if lines else islice(rows, 1), header_row, batch_rows)

    return decode


def scan_csv(spark: SparkSession, path: str, header_row: int = 7, lines: bool = True) -> DataFrame:
    """Scan every ``.csv`` under ``path`` (recursively) into file, header and line rows, or without ``lines`` the first two.

    ``sheet_row`` is the row's number in the file, from 1.  A file is read by one task.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[cC][sS][vV]")
             .option("recursiveFileLookup", "true").load(path))
    return files.mapInArrow(csv_decoder(header_row, lines=lines), SCAN_SCHEMA)
