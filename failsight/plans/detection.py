"""Windowed detection rules over the event archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failsight.functions.times import epoch_date, epoch_hour, window_start
from failsight.operators import detect
from failsight.operators.records import SCANNED, failures
from failsight.plans.common import archive

# Reference SQL (DuckDB) for the archive brute-force rule, used by the tests.
BRUTE_FORCE_WINDOWS_SQL = """
WITH f AS (
  SELECT DISTINCT ON (record_offset) record_offset, timestamp, source_ip
  FROM net_events
  WHERE event_type = 'LOGIN_FAILED' AND source_ip IS NOT NULL AND timestamp IS NOT NULL
), c AS (
  SELECT CAST(floor(timestamp / 60) * 60 AS BIGINT) AS window_start, source_ip, count(*) AS n
  FROM f GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT window_start, window_start + 60 AS window_end, source_ip, CAST(n AS INT) AS fail_count,
       'Brute Force' AS alert,
       regexp_replace(md5(concat_ws('|', 'Brute Force', window_start, window_start + 60, source_ip)),
                      '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\\1-\\2-\\3-\\4-\\5') AS alert_id
FROM c
"""


def detect_brute_force_history(spark: SparkSession, tables_dir: str, threshold: int = detect.THRESHOLD,
                               size: int = detect.WINDOW_SECONDS) -> DataFrame:
    """Every (window, source address) in the archive with ``threshold`` or more
    failed logins in a ``size``-second event-time window, as alerts.

    Plan: pushed-down scan of three columns, dedupe of landing copies on
    ``record_offset``, then a grouped count with map-side partial counts.
    """
    fails = failures(archive(spark, tables_dir), ["timestamp", "source_ip"])
    return detect.detect_brute_force(fails, "timestamp", size, threshold)


# Reference SQL (DuckDB) for the port-scan rule.
PORT_SCAN_WINDOWS_SQL = """
WITH s AS (
  SELECT DISTINCT ON (record_offset) record_offset, timestamp, source_ip, port
  FROM net_events
  WHERE event_type = 'PORT_SCAN' AND source_ip IS NOT NULL AND timestamp IS NOT NULL
)
SELECT CAST(floor(timestamp / 60) * 60 AS BIGINT) AS window_start, source_ip,
       count(*) AS scans, count(DISTINCT port) AS ports
FROM s GROUP BY 1, 2 HAVING count(*) >= 3
"""


def port_scan_detection(spark: SparkSession, tables_dir: str, threshold: int = 3,
                        size: int = detect.WINDOW_SECONDS) -> DataFrame:
    """The windowed threshold rule applied to ``PORT_SCAN`` events: scans and
    distinct ports per source address and window, for windows at or above
    ``threshold`` scans."""
    scans = failures(archive(spark, tables_dir), ["timestamp", "source_ip", "port"], event_type=SCANNED)
    return (scans.groupBy(window_start("timestamp", size).alias("window_start"), "source_ip")
            .agg(F.count(F.lit(1)).alias("scans"), F.count_distinct("port").alias("ports"))
            .where(F.col("scans") >= threshold))


# Reference SQL (DuckDB) for password spraying: many account names per window.
PASSWORD_SPRAY_SQL = """
WITH f AS (
  SELECT DISTINCT ON (record_offset) record_offset, timestamp, source_ip, "user"
  FROM net_events
  WHERE event_type = 'LOGIN_FAILED' AND source_ip IS NOT NULL AND "user" IS NOT NULL AND timestamp IS NOT NULL
)
SELECT CAST(floor(timestamp / 60) * 60 AS BIGINT) AS window_start, source_ip,
       count(DISTINCT "user") AS users, count(*) AS failures
FROM f GROUP BY 1, 2 HAVING count(DISTINCT "user") >= 3
"""


def password_spray_detection(spark: SparkSession, tables_dir: str, min_users: int = 3,
                             size: int = detect.WINDOW_SECONDS) -> DataFrame:
    """Source addresses failing against ``min_users`` or more distinct account
    names inside one ``size``-second window."""
    fails = failures(archive(spark, tables_dir), ["timestamp", "source_ip", "user"],
                     need=("source_ip", "user", "timestamp"))
    return (fails.groupBy(window_start("timestamp", size).alias("window_start"), "source_ip")
            .agg(F.count_distinct("user").alias("users"), F.count(F.lit(1)).alias("failures"))
            .where(F.col("users") >= min_users))


# Reference SQL (DuckDB) for one account attacked from many addresses.
DISTRIBUTED_ATTACK_SQL = """
WITH f AS (
  SELECT DISTINCT ON (record_offset) record_offset, timestamp, source_ip, "user"
  FROM net_events
  WHERE event_type = 'LOGIN_FAILED' AND source_ip IS NOT NULL AND "user" IS NOT NULL AND timestamp IS NOT NULL
)
SELECT CAST(floor(timestamp / 600) * 600 AS BIGINT) AS window_start, "user",
       count(DISTINCT source_ip) AS sources, count(*) AS failures
FROM f GROUP BY 1, 2 HAVING count(DISTINCT source_ip) >= 3
"""


def distributed_attack_per_user(spark: SparkSession, tables_dir: str, min_sources: int = 3,
                                size: int = 600) -> DataFrame:
    """Account names failing from ``min_sources`` or more distinct source
    addresses inside one ``size``-second window (default ten minutes)."""
    fails = failures(archive(spark, tables_dir), ["timestamp", "source_ip", "user"],
                     need=("source_ip", "user", "timestamp"))
    return (fails.groupBy(window_start("timestamp", size).alias("window_start"), "user")
            .agg(F.count_distinct("source_ip").alias("sources"), F.count(F.lit(1)).alias("failures"))
            .where(F.col("sources") >= min_sources))


# Reference SQL (DuckDB): many accounts per day from one address, each tried
# only a few times.
CREDENTIAL_STUFFING_SQL = """
WITH f AS (
  SELECT DISTINCT ON (record_offset) record_offset, timestamp, source_ip, "user"
  FROM net_events
  WHERE event_type = 'LOGIN_FAILED' AND source_ip IS NOT NULL AND "user" IS NOT NULL AND timestamp IS NOT NULL
), u AS (
  SELECT CAST(to_timestamp(floor(timestamp / 86400) * 86400) AS DATE) AS event_date, source_ip, "user", count(*) AS n
  FROM f GROUP BY 1, 2, 3
)
SELECT event_date, source_ip, count(*) AS users, sum(n) AS failures, max(n) AS max_tries
FROM u GROUP BY 1, 2 HAVING count(*) >= 10 AND max(n) <= 2
"""


def credential_stuffing_detection(spark: SparkSession, tables_dir: str, min_users: int = 10,
                                  max_tries: int = 2) -> DataFrame:
    """Source addresses that, within one UTC day, fail logins against at
    least ``min_users`` distinct accounts while trying no account more than
    ``max_tries`` times: replayed credential lists rather than guessing one
    password. Columns: event_date, source_ip, users, failures, max_tries."""
    fails = failures(archive(spark, tables_dir), ["timestamp", "source_ip", "user"],
                     need=("source_ip", "user", "timestamp"))
    per_user = (fails.groupBy(epoch_date("timestamp").alias("event_date"), "source_ip", "user")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_user.groupBy("event_date", "source_ip")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("failures"), F.max("n").alias("max_tries"))
            .where((F.col("users") >= min_users) & (F.col("max_tries") <= max_tries)))


# Reference SQL (DuckDB): hosts probed on many ports in an hour.
SCANNED_HOSTS_HOURLY_SQL = """
WITH s AS (
  SELECT DISTINCT ON (record_offset) record_offset, timestamp, source_ip, dest_ip, port
  FROM net_events
  WHERE event_type = 'PORT_SCAN' AND dest_ip IS NOT NULL AND timestamp IS NOT NULL
)
SELECT to_timestamp(floor(timestamp / 3600) * 3600) AS hour_start, dest_ip, count(*) AS scans,
       count(DISTINCT port) AS ports, count(DISTINCT source_ip) AS sources
FROM s GROUP BY 1, 2 HAVING count(DISTINCT port) >= 3
"""


def scanned_hosts_hourly(spark: SparkSession, tables_dir: str, min_ports: int = 3) -> DataFrame:
    """Destination hosts probed on at least ``min_ports`` distinct ports
    within one UTC hour, with the scans and distinct scanning sources: the
    target-side view of port scanning (one host swept by many sources shows
    here even when each source stays under the per-source rule)."""
    scans = failures(archive(spark, tables_dir), ["timestamp", "source_ip", "dest_ip", "port"],
                     need=("dest_ip", "timestamp"), event_type=SCANNED)
    return (scans.groupBy(epoch_hour("timestamp").alias("hour_start"), "dest_ip")
            .agg(F.count(F.lit(1)).alias("scans"), F.count_distinct("port").alias("ports"),
                 F.count_distinct("source_ip").alias("sources"))
            .where(F.col("ports") >= min_ports))
