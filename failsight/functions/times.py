"""Time columns derived from fractional epoch seconds.

Sensors stamp events with fractional epoch seconds (a double). Windows are
epoch-aligned and half-open, ``[start, start + size)``, so an event at
``t`` falls in the window starting at ``floor(t / size) * size``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dated(seconds) -> Column:
    """Epoch ``seconds`` of the years 1 to 9999, null for any other: no date or timestamp holds those."""
    return F.when(col_of(seconds).between(-62_135_596_800, 253_402_300_799), col_of(seconds))


def window_start(seconds, size: int | Column = 60) -> Column:
    """Start (epoch seconds, BIGINT) of the ``size``-second window holding ``seconds``; null if a BIGINT can't hold it."""
    return F.try_multiply(F.floor(col_of(seconds) / F.lit(size)).cast("long"), F.lit(size).cast("long"))


def epoch_date(seconds) -> Column:
    """UTC calendar date of epoch ``seconds``; null outside the years 1 to 9999."""
    return F.date_from_unix_date(F.floor(_dated(seconds) / F.lit(86400)).cast("int"))


def epoch_hour(seconds) -> Column:
    """Start of the UTC hour holding epoch ``seconds``, as a timestamp; null outside the years 1 to 9999."""
    return F.timestamp_seconds(window_start(_dated(seconds), 3600))


def instant(seconds) -> Column:
    """Epoch ``seconds`` as a timestamp, rounded to the nearest microsecond; null outside the years 1 to 9999."""
    return F.timestamp_micros(F.round(_dated(seconds) * F.lit(1_000_000)).cast("long"))


def epoch_seconds(ts) -> Column:
    """Seconds since the epoch of timestamp ``ts``, with microseconds, as a double."""
    return F.unix_micros(col_of(ts)) / F.lit(1_000_000.0)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds (double) for two timestamps."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1_000_000.0)
