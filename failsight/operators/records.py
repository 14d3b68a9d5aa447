"""Record-level cleanup of the event archive.

The archive can hold the same topic record more than once (a landing job
that ran twice); all copies share ``record_offset`` and are identical. Every
report counts a record once, so reports run their filter and projection
first and then drop copies: the dedupe shuffle carries only the rows and
columns the report needs. Because copies are identical, the dedupe is a
``distinct`` over ``record_offset`` and the projected columns - a hash
aggregate that also drops copies within each input partition before the
shuffle - rather than a keep-first aggregate, which Spark plans as a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILED = "LOGIN_FAILED"
SUCCEEDED = "LOGIN_SUCCESS"
SCANNED = "PORT_SCAN"
CONNECTED = "CONNECTION"
# The four event types sensors emit, compared exactly.
CANONICAL_TYPES = [FAILED, SUCCEEDED, SCANNED, CONNECTED]


def distinct_records(df: DataFrame, columns: Sequence[str | Column], where: Column | None = None) -> DataFrame:
    """Rows of ``df`` passing ``where``, projected to ``record_offset`` plus
    ``columns``, with one row per ``record_offset``.

    Copies of a record are identical, so filtering before the dedupe keeps
    exactly the records that would pass after it.
    """
    out = df if where is None else df.where(where)
    cols = [F.col("record_offset")] + [F.col(c) if isinstance(c, str) else c for c in columns]
    projected = out.select(*cols)
    if archive_is_unique(df):
        return projected
    return projected.distinct()


# Session setting declaring that the archive read holds each record once (for
# example the output of dedupe_net_events); reports then skip the dedupe
# shuffle.
UNIQUE_ARCHIVE_SETTING = "failsight.archive.unique"


def archive_is_unique(df: DataFrame) -> bool:
    return df.sparkSession.conf.get(UNIQUE_ARCHIVE_SETTING, "false").lower() == "true"


def is_failure(event_type="event_type") -> Column:
    return F.col(event_type) == F.lit(FAILED)


def failures(df: DataFrame, columns: Sequence[str | Column], need: Sequence[str] = ("source_ip", "timestamp"),
             event_type: str = FAILED) -> DataFrame:
    """Distinct records of type ``event_type`` (exact) whose ``need`` columns are not null."""
    cond = F.col("event_type") == F.lit(event_type)
    for c in need:
        cond = cond & F.col(c).isNotNull()
    return distinct_records(df, columns, cond)
