"""A bounded sample of labelled documents for fitting a classifier."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Sample(NamedTuple):
    """Texts with their labels, and the share of label 1 among all labelled rows."""

    texts: list[str]
    labels: list[int]
    share: float


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_label: int = 2000,
                    max_chars: int = 100_000, use: Column | None = None, text: str = "text",
                    doc_id: str = "doc_id") -> Sample:
    """Up to ``rows_per_label`` documents of either label, chosen by a hash of their ids.

    ``use`` is a condition on the labels table that picks the rows to learn from.  Ids that are null or
    labelled both ways, null labels and null texts are passed over, as are texts of more than
    ``max_chars`` characters, so what reaches the driver is bounded.
    """
    rows = labels if use is None else labels.where(use)
    known = (rows.where(rows[doc_id].isNotNull() & rows[label].isin(0, 1))
             .groupBy(rows[doc_id].alias("known_id"))
             .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("most"))
             .where("label = most").drop("most"))
    counts = {r.label: r.n for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("known_id"), "known_id").limit(rows_per_label)
        chosen = part if chosen is None else chosen.unionByName(part)
    # Repeated document rows could multiply the sample, hence the second limit.
    found = (docs.select(docs[doc_id].alias("known_id"), docs[text].alias("text"))
             .where(F.length("text") <= max_chars)
             .join(F.broadcast(chosen), "known_id").limit(2 * rows_per_label)
             .select("known_id", "label", "text").collect())
    found.sort(key=lambda r: (r.known_id, r.text))
    return Sample([r.text for r in found], [r.label for r in found],
                  counts.get(1, 0) / max(1, sum(counts.values())))
