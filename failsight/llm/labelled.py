"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_labels(labels: DataFrame, label: str, keep: Column, rows: int) -> DataFrame:
    """Up to ``rows`` documents of each class (0 and 1) for which ``keep`` holds: ``doc_id``, ``label``, ``weight``.

    ``weight`` makes up for a class of which fewer are taken. Rows are chosen
    by a hash of the id. A document labelled twice counts once, with its
    larger label; null ids and labels don't count.
    """
    known = (labels.where(keep & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    parts = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
             .withColumn("weight", F.lit(max(1.0, sizes.get(c, 0) / rows))) for c in (0, 1)]
    return parts[0].unionByName(parts[1])


def with_labels(docs: DataFrame, sample: DataFrame, longest: int) -> DataFrame:
    """The sampled documents' texts of at most ``longest`` characters. ``sample`` is bounded, so it is broadcast."""
    return (docs.select("doc_id", "text").where(F.length("text") <= longest)
            .join(F.broadcast(sample), "doc_id"))
