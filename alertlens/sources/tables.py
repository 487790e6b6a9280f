"""Stored tables of the alert store, read as Parquet with explicit column lists.

Each table lives at ``{tables_dir}/{name}.parquet``.  Readers select only the
columns a job needs, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Text cells of a sheet line, in sheet order (header positions 1 to 11).
TEXT_COLUMNS = (
    "alert_ref",
    "date_alerte",
    "date_evenement",
    "region_accueil",
    "cercle_accueil",
    "commune_accueil",
    "effectifs_menages",
    "effectifs_individus",
    "type_choc",
    "source_info",
    "observations",
)

ALERT_ROWS_SCHEMA = (
    "file_id bigint, sheet_row int, "
    + ", ".join(f"{c} string" for c in TEXT_COLUMNS)
)
WORKBOOK_FILES_SCHEMA = (
    "file_id bigint, feed string, path string, modified_at timestamp, "
    "size_bytes bigint, sheet_names array<string>, uploaded_by string"
)
WORKBOOK_HEADERS_SCHEMA = "file_id bigint, position int, raw_header string"
GAZETTEER_SCHEMA = (
    "adm3_code string, adm3_name string, adm2_name string, adm2_code string, "
    "adm1_name string, adm1_code string, valid_on date, adm0_code string"
)
PLACE_ALIASES_SCHEMA = "position int, alias string, canonical string"
RINGS_TYPE = "array<array<struct<x:double,y:double>>>"
BOUNDARIES_SCHEMA = (
    "code string, layer string, name string, parent_code string, pop_2017 bigint, "
    f"area_km double, valid_on date, rings {RINGS_TYPE}"
)


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one stored table, optionally pruned to ``columns``."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parquet files under ``path``, or no rows where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


class AlertTables:
    """Lazy handles on the tables of one alert store folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name, columns)

    def alert_rows(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self.read("alert_rows", columns)

    def workbook_files(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self.read("workbook_files", columns)

    def workbook_headers(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self.read("workbook_headers", columns)

    def gazetteer(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self.read("gazetteer", columns)

    def place_aliases(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self.read("place_aliases", columns)

    def boundaries(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self.read("boundaries", columns)
