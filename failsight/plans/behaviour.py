"""Multi-event attack patterns: sessions, guessing that worked, scan then attack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failsight.functions.addresses import is_ipv4, network_prefix
from failsight.functions.times import instant
from failsight.operators.records import FAILED, SCANNED, SUCCEEDED, distinct_records, failures
from failsight.operators.sequences import count_in_range, latest_marked, previous_in_order
from failsight.plans.common import archive

# Reference SQL (DuckDB): attack sessions split by more than five quiet minutes.
ATTACK_SESSIONS_SQL = """
WITH f AS (SELECT DISTINCT ON (record_offset) * FROM net_events
           WHERE event_type = 'LOGIN_FAILED' AND source_ip IS NOT NULL AND timestamp IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL OR timestamp - lag(timestamp) OVER w > 300 THEN 1 ELSE 0 END AS s
      FROM f WINDOW w AS (PARTITION BY source_ip ORDER BY timestamp, record_offset)),
n AS (SELECT *, sum(s) OVER (PARTITION BY source_ip ORDER BY timestamp, record_offset) AS sid FROM g)
SELECT source_ip, make_timestamp(CAST(round(min(timestamp) * 1000000) AS BIGINT)) AS session_start,
       make_timestamp(CAST(round((max(timestamp) + 300) * 1000000) AS BIGINT)) AS session_end,
       count(*) AS failures, count(DISTINCT "user") AS users, count(DISTINCT dest_ip) AS targets
FROM n GROUP BY source_ip, sid
"""


def attack_sessions(spark: SparkSession, tables_dir: str, gap_s: float = 300.0,
                    bucket_s: float = 60.0) -> DataFrame:
    """Each source address's failed logins grouped into sessions: a new
    session starts when the gap to the previous failure exceeds ``gap_s``.
    ``session_end`` is the last failure plus ``gap_s``.

    Skew-safe: the previous failure and the session start are found inside
    (address, ``bucket_s``) partitions and stitched across buckets.
    """
    fails = failures(archive(spark, tables_dir), ["timestamp", "source_ip", "user", "dest_ip"])
    with_prev = previous_in_order(fails, "timestamp", ["source_ip"], bucket_s, tiebreak=["record_offset"])
    starts = with_prev.withColumn(
        "is_start", F.col("prev").isNull() | ((F.col("timestamp") - F.col("prev")) > F.lit(gap_s)))
    sessions = latest_marked(starts, "timestamp", ["source_ip"], bucket_s, "is_start",
                             tiebreak=["record_offset"], out="session_t0")
    return (sessions.groupBy("source_ip", "session_t0")
            .agg(F.max("timestamp").alias("t1"), F.count(F.lit(1)).alias("failures"),
                 F.count_distinct("user").alias("users"), F.count_distinct("dest_ip").alias("targets"))
            .select("source_ip", instant("session_t0").alias("session_start"),
                    instant(F.col("t1") + F.lit(gap_s)).alias("session_end"), "failures", "users", "targets"))


# Reference SQL (DuckDB): successes preceded by three or more failures in a minute.
SUCCESS_AFTER_FAILURES_SQL = """
WITH r AS (SELECT DISTINCT ON (record_offset) * FROM net_events WHERE source_ip IS NOT NULL AND timestamp IS NOT NULL),
s AS (SELECT * FROM r WHERE event_type = 'LOGIN_SUCCESS'),
f AS (SELECT source_ip, timestamp FROM r WHERE event_type = 'LOGIN_FAILED')
SELECT s.record_offset, s.source_ip, s."user", s.dest_ip,
       make_timestamp(CAST(round(s.timestamp * 1000000) AS BIGINT)) AS success_time,
       (SELECT count(*) FROM f WHERE f.source_ip = s.source_ip AND f.timestamp BETWEEN s.timestamp - 60 AND s.timestamp)
         AS prior_failures
FROM s WHERE prior_failures >= 3
"""


def breaches(spark: SparkSession, tables_dir: str, lookback_s: float = 60.0, min_failures: int = 3,
             bucket_s: float = 60.0) -> DataFrame:
    """Successful logins whose source address had ``min_failures`` or more
    failed logins in ``[t - lookback_s, t]``, with ``t`` as ``timestamp``.

    The count is a difference of running failure counts per address at the
    two ends of the range (:func:`failsight.operators.sequences.count_in_range`);
    no success is paired with individual failures, so a burst of failures
    costs nothing extra.
    """
    recs = distinct_records(archive(spark, tables_dir), ["timestamp", "source_ip", "user", "dest_ip", "event_type"],
                            F.col("source_ip").isNotNull() & F.col("timestamp").isNotNull()
                            & F.col("event_type").isin(FAILED, SUCCEEDED))
    fails = recs.where(F.col("event_type") == FAILED).select("source_ip", "timestamp")
    wins = recs.where(F.col("event_type") == SUCCEEDED)
    probes = wins.select("source_ip", "record_offset", (F.col("timestamp") - F.lit(lookback_s)).alias("low"),
                         F.col("timestamp").alias("high"))
    prior = (count_in_range(fails, probes, "timestamp", ["source_ip"], bucket_s, "record_offset", "low", "high",
                            out="prior_failures")
             .where(F.col("prior_failures") >= min_failures))
    return wins.join(prior, "record_offset").select("record_offset", "source_ip", "user", "dest_ip", "timestamp", "prior_failures")


def success_after_failures(spark: SparkSession, tables_dir: str, lookback_s: float = 60.0,
                           min_failures: int = 3, bucket_s: float = 60.0) -> DataFrame:
    """Successful logins right after a burst of failures from the same address: guessing that worked."""
    return breaches(spark, tables_dir, lookback_s, min_failures, bucket_s).select(
        "record_offset", "source_ip", "user", "dest_ip", instant("timestamp").alias("success_time"), "prior_failures")


# Reference SQL (DuckDB): a port scan followed within the hour by three failures.
SCAN_THEN_BRUTE_FORCE_SQL = """
WITH r AS (SELECT DISTINCT ON (record_offset) * FROM net_events WHERE source_ip IS NOT NULL AND timestamp IS NOT NULL),
s AS (SELECT source_ip, min(timestamp) AS first_scan FROM r WHERE event_type = 'PORT_SCAN' GROUP BY 1),
f AS (SELECT s.source_ip, s.first_scan, r.timestamp FROM s JOIN r ON r.source_ip = s.source_ip
      WHERE r.event_type = 'LOGIN_FAILED' AND r.timestamp > s.first_scan AND r.timestamp <= s.first_scan + 3600)
SELECT source_ip, make_timestamp(CAST(round(any_value(first_scan) * 1000000) AS BIGINT)) AS first_scan,
       make_timestamp(CAST(round(min(timestamp) * 1000000) AS BIGINT)) AS first_failure, count(*) AS failures_after
FROM f GROUP BY 1 HAVING count(*) >= 3
"""


def scan_then_brute_force(spark: SparkSession, tables_dir: str, within_s: float = 3600.0,
                          min_failures: int = 3) -> DataFrame:
    """Source addresses with ``min_failures`` or more failed logins in
    ``(first_scan, first_scan + within_s]`` after their first port scan.

    Both sides join on the address and a time slot: a first scan stands in
    the few slots that its range covers, and the failures of a hot address
    spread over as many keys as it was active slots. Counting uses partial
    aggregation.
    """
    base = F.col("source_ip").isNotNull() & F.col("timestamp").isNotNull()
    events = archive(spark, tables_dir)
    first_scan = (distinct_records(events, ["source_ip", "timestamp"], base & (F.col("event_type") == SCANNED))
                  .groupBy("source_ip").agg(F.min("timestamp").alias("first_scan")))
    fails = distinct_records(events, ["source_ip", "timestamp"], base & (F.col("event_type") == FAILED))
    slot = lambda seconds: F.floor(seconds / F.lit(within_s))
    covered = F.sequence(slot(F.col("first_scan")), slot(F.col("first_scan") + F.lit(within_s)))
    after = (fails.withColumn("slot", slot(F.col("timestamp")))
             .join(first_scan.withColumn("slot", F.explode(covered)), ["source_ip", "slot"])
             .where((F.col("timestamp") > F.col("first_scan"))
                    & (F.col("timestamp") <= F.col("first_scan") + F.lit(within_s))))
    return (after.groupBy("source_ip")
            .agg(F.first("first_scan").alias("first_scan"), F.min("timestamp").alias("t_fail"),
                 F.count(F.lit(1)).alias("failures_after"))
            .where(F.col("failures_after") >= min_failures)
            .select("source_ip", instant("first_scan").alias("first_scan"), instant("t_fail").alias("first_failure"),
                    "failures_after"))


# Reference SQL (DuckDB): failed logins resuming after a quiet stretch of days.
RETURNING_ATTACKERS_SQL = """
WITH f AS (SELECT DISTINCT ON (record_offset) * FROM net_events
           WHERE event_type = 'LOGIN_FAILED' AND source_ip IS NOT NULL AND timestamp IS NOT NULL),
d AS (SELECT source_ip, CAST(to_timestamp(floor(timestamp / 86400) * 86400) AS DATE) AS day, count(*) AS n
      FROM f GROUP BY 1, 2),
g AS (SELECT *, lag(day) OVER (PARTITION BY source_ip ORDER BY day) AS prev FROM d)
SELECT source_ip, prev AS last_active, day AS returned_on, CAST(day - prev AS BIGINT) AS quiet_days,
       n AS failures_on_return
FROM g WHERE prev IS NOT NULL AND day - prev >= 7
"""


def returning_attackers(spark: SparkSession, tables_dir: str, min_quiet_days: int = 7) -> DataFrame:
    """Source addresses whose failed logins resume after at least
    ``min_quiet_days`` days without any: one row per return, with the last
    active day before it, the day of return, the gap and the failures that
    day.

    Works on one row per (address, day); the previous active day comes from
    the skew-safe ordered operator over 30-day buckets, so an address with
    years of history never lands in one task.
    """
    fails = failures(archive(spark, tables_dir), ["timestamp", "source_ip"])
    days = (fails.groupBy("source_ip", F.floor(F.col("timestamp") / 86400).cast("long").alias("day"))
            .agg(F.count(F.lit(1)).alias("failures_on_return")))
    with_prev = previous_in_order(days, "day", ["source_ip"], 30)
    gap = F.col("day") - F.col("prev")
    return (with_prev.where(F.col("prev").isNotNull() & (gap >= min_quiet_days))
            .select("source_ip", F.date_from_unix_date(F.col("prev").cast("int")).alias("last_active"),
                    F.date_from_unix_date(F.col("day").cast("int")).alias("returned_on"),
                    gap.alias("quiet_days"), "failures_on_return"))


# Reference SQL (DuckDB): each first login from a network is compared with the account's whole past.
NEW_ORIGIN_LOGINS_SQL = """
WITH r AS (SELECT DISTINCT ON (record_offset) *, regexp_extract(source_ip, '^[0-9]+\\.[0-9]+') || '.0.0/16' AS network FROM net_events
           WHERE "user" IS NOT NULL AND timestamp IS NOT NULL AND regexp_full_match(
             source_ip, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')),
l AS (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY timestamp, record_offset) AS place,
             min(timestamp) OVER (PARTITION BY "user") AS since FROM r WHERE event_type = 'LOGIN_SUCCESS')
SELECT record_offset, "user", source_ip, network, make_timestamp(CAST(round(timestamp * 1000000) AS BIGINT)) AS login_time,
       (SELECT count(DISTINCT e.network) FROM l AS e WHERE e."user" = l."user" AND e.place < l.place) AS known_networks,
       (SELECT count(*) FROM r WHERE event_type = 'LOGIN_FAILED' AND r."user" = l."user" AND r.network = l.network
                                 AND r.timestamp < l.timestamp) AS earlier_failures
FROM l WHERE timestamp - since >= 604800
         AND NOT EXISTS (SELECT 1 FROM l AS e WHERE e."user" = l."user" AND e.network = l.network AND e.place < l.place)
"""


def new_origin_logins(spark: SparkSession, tables_dir: str, learn_s: float = 604_800.0) -> DataFrame:
    """Logins from a /16 network that their account had never used, at least ``learn_s`` seconds after its first login.

    Such a login may use a stolen password even when no failures came before.
    ``known_networks`` had been used until then, and ``earlier_failures``
    counts failed logins to the account from the new network.

    Logins are first reduced to one for each account and network, so ordering
    an account's networks takes at most 65,536 rows. Failures are summed per
    minute; only those of a login's own minute are looked at one by one.
    """
    records = distinct_records(archive(spark, tables_dir), ["user", "source_ip", "timestamp", "event_type", network_prefix("source_ip", 16).alias("network")],
                               F.col("user").isNotNull() & F.col("timestamp").isNotNull() & is_ipv4("source_ip")
                               & F.col("event_type").isin(FAILED, SUCCEEDED))
    own, minute = ["user", "network"], F.floor(F.col("timestamp") / 60).alias("minute")
    firsts = (records.where(F.col("event_type") == SUCCEEDED).groupBy(*own)
              .agg(F.min(F.struct("timestamp", "record_offset", "source_ip")).alias("login")).select(*own, "login.*"))
    order = Window.partitionBy("user").orderBy("timestamp", "record_offset")
    found = (firsts.select("*", (F.row_number().over(order) - 1).cast("long").alias("known_networks"), F.first("timestamp").over(order).alias("since"))
             .where(F.col("timestamp") - F.col("since") >= learn_s).drop("since"))
    logins = found.select(*own, minute, F.col("timestamp").alias("at"))
    fails = records.where(F.col("event_type") == FAILED).select(*own, minute, "timestamp")
    before = (fails.groupBy(*own, "minute").agg(F.count("*").alias("n"))
              .join(logins.withColumnRenamed("minute", "until"), own).where("minute < until").select(*own, "n"))
    within = fails.join(logins, [*own, "minute"]).where("timestamp < at").select(*own, F.lit(1).cast("long").alias("n"))
    earlier = before.unionByName(within).groupBy(*own).agg(F.sum("n").alias("n"))
    return found.join(earlier, own, "left").select(
        "record_offset", "user", "source_ip", "network", instant("timestamp").alias("login_time"), "known_networks",
        F.coalesce("n", F.lit(0)).alias("earlier_failures"))
