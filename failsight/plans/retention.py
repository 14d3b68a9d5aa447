"""Keeping the event archive small without losing the evidence for alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failsight.operators.records import is_failure
from failsight.operators.sequences import running_max_before
from failsight.plans.common import alert_table, table
from failsight.session import run_folder
from failsight.sources import tables

# Reference SQL (DuckDB): what is left of the archive after 7 days.
KEPT_RECORDS_SQL = """
WITH e AS (SELECT DISTINCT * FROM net_events),
c AS (SELECT max(arrival_ts) - INTERVAL 168 HOUR AS cutoff FROM net_events)
SELECT e.*, CASE WHEN e.arrival_ts >= c.cutoff THEN 'recent' ELSE 'evidence' END AS kept_as
FROM e, c
WHERE e.arrival_ts >= c.cutoff OR (e.event_type = 'LOGIN_FAILED' AND EXISTS (
  SELECT 1 FROM alerts_security a
  WHERE a.source_ip = e.source_ip AND a.window_start <= e.timestamp AND e.timestamp < a.window_end))
"""


def expire_archive(spark: SparkSession, tables_dir: str, keep_days: float = 7, folder: str | None = None) -> DataFrame:
    """Write what is worth keeping of the event archive to ``folder`` and return it.

    Records that arrived within ``keep_days`` of the latest one stay, and so
    do older failed logins inside the window of a stored alert for their
    address; ``kept_as`` says which. Expiring the result again changes nothing.

    A failure lies in some alert's window if, of the windows that start by
    then, the latest end is still ahead. That is a running maximum per
    address, so alerts and failures are never paired.
    """
    archive = table(spark, tables_dir, tables.EVENT_ARCHIVE)
    latest = archive.agg(F.unix_micros(F.max("arrival_ts")).alias("t")).first().t
    arrived = F.unix_micros("arrival_ts")
    recent = F.coalesce(arrived >= F.lit(None if latest is None else latest - int(keep_days * 86_400_000_000)), F.lit(False))
    kept = archive.where(recent).distinct().withColumn("kept_as", F.lit("recent"))

    old = archive.where(~recent & is_failure() & F.col("source_ip").isNotNull() & F.col("timestamp").isNotNull()).distinct()
    windows = alert_table(spark, tables_dir).where("source_ip is not null and window_start is not null").select(
        "source_ip", F.col("window_start").cast("double").alias("timestamp"), "window_end")
    rows = old.withColumn("is_record", F.lit(True)).unionByName(windows, allowMissingColumns=True)
    ordered = running_max_before(rows, "timestamp", "window_end", ["source_ip"], 60, tiebreak=["is_record"], out="latest_end")
    evidence = ordered.where(F.col("is_record") & (F.col("latest_end") > F.col("timestamp")))

    out = folder or f"{run_folder(spark, 'expire_archive')}/net_events.parquet"
    kept.unionByName(evidence.select(*archive.columns, F.lit("evidence").alias("kept_as"))).write.parquet(out)
    return spark.read.parquet(out)
