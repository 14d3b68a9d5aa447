"""Evaluating an expensive expression once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus the named columns, each computed exactly once per row.

    The optimizer inlines projected expressions into later filters, so a
    filter on a field of a parsed JSON struct would parse the record again
    for every reference. Producing the columns from a one-row generator
    (``inline`` of a one-element array) keeps them as plain inputs: filters
    stop at the generator and the parse runs once.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
