"""Place resolution: alias lookup, ordered rewriting and gazetteer joins.

Alias tables and gazetteers are small dimensions.  Joins against them are
plain equi-joins, which Spark turns into broadcast hash joins while the
dimension stays under ``spark.sql.autoBroadcastJoinThreshold`` and into
sort-merge joins beyond it, so the fact table is never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.functions.text import parent_code, replace_first_col

DISTRICT_COLUMNS = ("adm1_name", "adm1_code", "adm2_name", "adm2_code")
REGION_COLUMNS = ("adm1_name", "adm1_code")


def distinct_districts(gazetteer: DataFrame) -> DataFrame:
    """District dimension: distinct (adm1_name, adm1_code, adm2_name, adm2_code).

    Comparison is exact and nulls equal each other, so a district spelled two
    ways or a name under two codes gives several rows.
    """
    return gazetteer.select(*DISTRICT_COLUMNS).distinct()


def distinct_regions(gazetteer: DataFrame) -> DataFrame:
    """Region dimension: distinct (adm1_name, adm1_code)."""
    return gazetteer.select(*REGION_COLUMNS).distinct()


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """One canonical name per alias: that of the lowest-position rule."""
    return aliases.groupBy("alias").agg(
        F.min_by("canonical", "position").alias("canonical")
    )


def canonicalize_places(df: DataFrame, aliases: DataFrame, col: str = "place") -> DataFrame:
    """Replace whole values of ``col`` equal to an alias by its canonical name.

    Other values, null included, pass through.  Row count is unchanged since
    the lookup has one row per alias.
    """
    lookup = alias_lookup(aliases).withColumnRenamed("alias", "_alias").withColumnRenamed(
        "canonical", "_canonical"
    )
    joined = df.join(lookup, F.col(col) == F.col("_alias"), "left")
    return joined.withColumn(col, F.coalesce(F.col("_canonical"), F.col(col))).drop(
        "_alias", "_canonical"
    )


def rewrite_ordered(df: DataFrame, aliases: DataFrame, col: str = "place",
                    out: str = "rewritten") -> DataFrame:
    """Apply alias rules in position order as first-occurrence substring rewrites.

    Each rule sees the previous rule's output, so a short alias inside a longer
    one can shadow it.  The ordered rule list is computed once as a scalar
    subquery, attached as a column, and folded over each value with
    ``aggregate``.
    """
    rules = aliases.select(
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", "alias", "canonical"))),
            lambda r: F.struct(r["alias"].alias("alias"), r["canonical"].alias("canonical")),
        )
    ).scalar()
    with_rules = df.withColumn("_rules", rules)
    return with_rules.withColumn(
        out,
        F.aggregate(
            F.col("_rules"),
            F.col(col),
            lambda acc, r: replace_first_col(acc, r["alias"], r["canonical"]),
        ),
    ).drop("_rules")


def join_place_codes(df: DataFrame, districts: DataFrame, how: str = "left",
                     col: str = "place") -> DataFrame:
    """Attach region name and district code by exact district name, then derive the region code.

    ``how="left"`` keeps places that match no district (with null codes);
    ``how="inner"`` drops them.  A place matching k district tuples gives k
    rows.  The region code is the district code without its last two
    characters.
    """
    dim = districts.select(
        F.col("adm2_name").alias("_adm2_name"),
        "adm1_name",
        F.col("adm2_code"),
    )
    joined = df.join(dim, F.col(col) == F.col("_adm2_name"), how).drop("_adm2_name")
    return joined.withColumn("adm1_code", parent_code(F.col("adm2_code")))


def drop_unmatched(df: DataFrame, code: str = "adm2_code") -> DataFrame:
    """Drop rows whose place got no district code."""
    return df.where(F.col(code).isNotNull())


def known_place_names(gazetteer: DataFrame) -> DataFrame:
    """Distinct non-null district names of a gazetteer, as ``adm2_name``."""
    return gazetteer.select("adm2_name").where(F.col("adm2_name").isNotNull()).distinct()
