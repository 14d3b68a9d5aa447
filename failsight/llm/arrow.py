"""Reading Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow schema of columns given as in ``CREATE TABLE``; to be called outside of tasks."""
    return to_arrow_schema(StructType.fromDDL(columns))


def small_batches(frame: DataFrame, size: str = "8m") -> DataFrame:
    """``frame``, with its session sending at most ``size`` of rows to Python at once: long texts would fill its memory."""
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
    return frame


def rows(batches: Iterator[pa.RecordBatch], at_once: int = 256) -> Iterator[tuple]:
    """The batches' rows as tuples; only a few rows are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            part = batch.slice(start, at_once)
            yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def batched(records: Iterator[tuple], schema: pa.Schema, at_once: int = 5000) -> Iterator[pa.RecordBatch]:
    """Tuples as record batches of ``schema``."""
    waiting: list[tuple] = []
    for record in records:
        waiting.append(record)
        if len(waiting) == at_once:
            yield _batch(waiting, schema)
            waiting = []
    if waiting:
        yield _batch(waiting, schema)


def _batch(records: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*records, strict=True)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
