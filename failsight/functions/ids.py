"""Alert identifiers.

An alert id is a 36-character UUID-shaped text. By default it is derived
from the alert itself (label, window bounds and source address), so a replayed
micro-batch or a rerun produces the same id and a keyed store can skip it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_text(hex32: Column) -> Column:
    """Format 32 hex digits as 8-4-4-4-12."""
    return F.concat_ws("-", F.substring(hex32, 1, 8), F.substring(hex32, 9, 4),
                       F.substring(hex32, 13, 4), F.substring(hex32, 17, 4),
                       F.substring(hex32, 21, 12))


def alert_id(label, window_start, window_end, source_ip) -> Column:
    """Deterministic id: md5 of ``label|window_start|window_end|source_ip``."""
    parts = [F.col(c) if isinstance(c, str) else c for c in (label, window_start, window_end, source_ip)]
    return uuid_text(F.md5(F.concat_ws("|", *[p.cast("string") for p in parts])))


def random_alert_id() -> Column:
    """A random UUID per alert (not stable across reruns)."""
    return F.expr("uuid()")
