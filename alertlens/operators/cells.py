"""Column-wise operators: null tokens, prefixed columns, projection and labels."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlens.functions.text import NULL_TOKENS, clean_cell


def null_tokens(df: DataFrame, columns: Iterable[str] | None = None,
                tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Apply the cell rule to ``columns`` (default: every string column).

    Each cell is stripped of white space at both ends; an empty result or a
    null token becomes null.  Other columns pass through unchanged.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: clean_cell(F.col(c), tokens) for c in columns})


def map_prefixed_columns(df: DataFrame, prefix: str,
                         fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fn`` to every column whose name starts with ``prefix``, ignoring case."""
    targets = [c for c in df.columns if c.lower().startswith(prefix.lower())]
    return df.withColumns({c: fn(F.col(c)) for c in targets}) if targets else df


def relabel_columns(df: DataFrame, names: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Rename by mapping ``{old: new}`` or positionally by a list of new names."""
    if isinstance(names, Mapping):
        return df.withColumnsRenamed(dict(names))
    return df.toDF(*names)
