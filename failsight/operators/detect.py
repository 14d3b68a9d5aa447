"""The brute-force rule as DataFrame operators.

The rule: count failed logins (``event_type`` exactly ``LOGIN_FAILED``) per
source address per epoch-aligned, half-open 60 second window, keep windows
with three or more failures, and raise one "Brute Force" alert per window
and address. Each step works on batch and streaming DataFrames alike.

Skew: one attacking address may send a large share of all traffic. The
count is an ordinary grouped count, so Spark pre-aggregates on the map side
and only one partial count per window, address and input partition crosses
the shuffle; no salting is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failsight.functions.ids import alert_id as derived_alert_id
from failsight.functions.ids import random_alert_id
from failsight.functions.times import window_start

LABEL = "Brute Force"
WINDOW_SECONDS = 60
THRESHOLD = 3


def count_failures(failures: DataFrame, seconds: str | Column = "timestamp", size: int = WINDOW_SECONDS,
                   key: str = "source_ip", count_name: str = "fail_count") -> DataFrame:
    """Failures per (window_start, key); ``seconds`` is epoch seconds."""
    return (failures
            .groupBy(window_start(seconds, size).alias("window_start"), F.col(key))
            .agg(F.count(F.lit(1)).alias(count_name)))


def threshold_filter(counts: DataFrame, threshold: int = THRESHOLD, count_name: str = "fail_count") -> DataFrame:
    """Keep windows with at least ``threshold`` failures."""
    if threshold < 1:
        raise ValueError("threshold must be at least 1")
    return counts.where(F.col(count_name) >= threshold)


def build_alerts(counts: DataFrame, size: int = WINDOW_SECONDS, label: str = LABEL,
                 ids: str = "derived") -> DataFrame:
    """One alert row per surviving window.

    ``ids="derived"`` makes ``alert_id`` an md5 of label, window bounds and
    address in UUID form, so reruns give the same id; ``ids="random"``
    issues random UUIDs.
    """
    end = (F.col("window_start") + F.lit(size)).cast("long")
    if ids == "derived":
        aid = derived_alert_id(F.lit(label), F.col("window_start"), end, F.col("source_ip"))
    elif ids == "random":
        aid = random_alert_id()
    else:
        raise ValueError("ids must be 'derived' or 'random'")
    return counts.select(
        F.col("window_start").cast("long").alias("window_start"),
        end.alias("window_end"),
        F.col("source_ip"),
        F.col("fail_count").cast("int").alias("fail_count"),
        F.lit(label).alias("alert"),
        aid.alias("alert_id"),
    )


def detect_brute_force(failures: DataFrame, seconds: str | Column = "timestamp", size: int = WINDOW_SECONDS,
                       threshold: int = THRESHOLD, label: str = LABEL, ids: str = "derived") -> DataFrame:
    """Alerts for a DataFrame of failed logins with ``source_ip`` and a time column."""
    counts = count_failures(failures, seconds, size)
    return build_alerts(threshold_filter(counts, threshold), size, label, ids)
