"""Reports over failed logins in the event archive.

Every report reads only the columns it needs, filters to failed logins at
the scan, drops landing copies, and aggregates with map-side partial
aggregation, so a hot attacking address costs one partial row per input
partition rather than one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failsight.functions.addresses import is_ipv4, network_prefix
from failsight.functions.times import epoch_date, epoch_hour, instant, window_start
from failsight.operators.records import FAILED, SUCCEEDED, distinct_records, failures
from failsight.plans.common import archive

_FAIL_CTE = """
WITH f AS (
  SELECT DISTINCT ON (record_offset) *
  FROM net_events
  WHERE event_type = 'LOGIN_FAILED' {extra}
)
"""


def _fail_cte(extra: str = "AND source_ip IS NOT NULL AND timestamp IS NOT NULL") -> str:
    return _FAIL_CTE.format(extra=extra)


# Reference SQL (DuckDB): daily failures per address with the busiest minute.
DAILY_FAILURES_PER_IP_SQL = _fail_cte() + """
, m AS (
  SELECT CAST(floor(timestamp / 60) * 60 AS BIGINT) AS ws, source_ip, count(*) AS n FROM f GROUP BY 1, 2
)
SELECT CAST(to_timestamp(ws) AS DATE) AS event_date, source_ip, sum(n) AS failures,
       max(n) AS max_per_minute, count(*) FILTER (WHERE n >= 3) AS windows_alerting
FROM m GROUP BY 1, 2
"""


def failures_per_ip_daily(spark: SparkSession, tables_dir: str, threshold: int = 3) -> DataFrame:
    """Per UTC day and source address: failed logins, the most in one
    60-second window, and how many windows reached ``threshold``.

    Windows are epoch-aligned, so a window never spans midnight and the
    daily figures roll up from per-minute counts.
    """
    fails = failures(archive(spark, tables_dir), ["timestamp", "source_ip"])
    minutes = (fails.groupBy(window_start("timestamp").alias("ws"), "source_ip")
               .agg(F.count(F.lit(1)).alias("n")))
    return (minutes.groupBy(epoch_date("ws").alias("event_date"), "source_ip")
            .agg(F.sum("n").alias("failures"), F.max("n").alias("max_per_minute"),
                 F.count_if(F.col("n") >= threshold).alias("windows_alerting")))


# Reference SQL (DuckDB): top addresses by failures with their share.
TOP_ATTACKER_IPS_SQL = _fail_cte("AND source_ip IS NOT NULL") + """
, a AS (SELECT source_ip, count(*) AS failures, count(DISTINCT dest_ip) AS distinct_targets FROM f GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, source_ip) AS INT) AS rank, source_ip, failures,
       failures / (SELECT sum(failures) FROM a) AS share, distinct_targets
FROM a QUALIFY rank <= 20
"""


def top_attacker_ips(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` source addresses with the most failed logins, ties broken by
    address (binary order), with their share of all failures and their
    distinct targets.

    The top ``k`` is a bounded ``orderBy().limit()`` (each partition keeps
    its own top ``k``); the total is a scalar subquery, not a join.
    """
    fails = failures(archive(spark, tables_dir), ["source_ip", "dest_ip"], need=("source_ip",))
    per_ip = (fails.groupBy("source_ip")
              .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("dest_ip").alias("distinct_targets")))
    total = per_ip.agg(F.sum("failures")).scalar()
    top = per_ip.orderBy(F.col("failures").desc(), F.col("source_ip").asc()).limit(k)
    order = Window.orderBy(F.col("failures").desc(), F.col("source_ip").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "source_ip", "failures",
                      (F.col("failures") / total).alias("share"), "distinct_targets")


# Reference SQL (DuckDB): top five per day with shared ranks.
TOP_ATTACKERS_DAILY_SQL = _fail_cte() + """
, d AS (SELECT CAST(to_timestamp(floor(timestamp / 86400) * 86400) AS DATE) AS event_date, source_ip,
               count(*) AS failures FROM f GROUP BY 1, 2)
SELECT event_date, source_ip, CAST(rank() OVER (PARTITION BY event_date ORDER BY failures DESC) AS INT) AS rank,
       failures, failures / sum(failures) OVER (PARTITION BY event_date) AS share
FROM d QUALIFY rank <= 5
"""


def top_attackers_daily(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The top ``k`` source addresses by failed logins on each UTC day; equal
    counts share a rank and the next rank skips (1, 2, 2, 4).

    ``rank() <= k`` lets Spark insert a per-partition group limit before the
    shuffle, so each day's window sees at most ``k`` candidates per input
    partition. Day totals come from a separate small aggregate.
    """
    fails = failures(archive(spark, tables_dir), ["timestamp", "source_ip"])
    daily = (fails.groupBy(epoch_date("timestamp").alias("event_date"), "source_ip")
             .agg(F.count(F.lit(1)).alias("failures")))
    totals = daily.groupBy("event_date").agg(F.sum("failures").alias("day_total"))
    by_day = Window.partitionBy("event_date").orderBy(F.col("failures").desc())
    ranked = daily.withColumn("rank", F.rank().over(by_day)).where(F.col("rank") <= k)
    return (ranked.join(totals, "event_date")
            .select("event_date", "source_ip", F.col("rank").cast("int").alias("rank"), "failures",
                    (F.col("failures") / F.col("day_total")).alias("share")))


# Reference SQL (DuckDB): hourly failures per protocol plus an ALL row.
HOURLY_FAILURES_BY_PROTOCOL_SQL = _fail_cte("AND timestamp IS NOT NULL") + """
, h AS (SELECT to_timestamp(floor(timestamp / 3600) * 3600) AS hour_start, coalesce(protocol, '(none)') AS protocol,
               source_ip FROM f)
SELECT hour_start, protocol, count(*) AS failures, count(DISTINCT source_ip) AS sources FROM h GROUP BY 1, 2
UNION ALL
SELECT hour_start, 'ALL', count(*), count(DISTINCT source_ip) FROM h GROUP BY 1
"""


def failures_by_protocol_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed logins and distinct sources per UTC hour and protocol, with a
    null protocol reported as ``(none)``, plus an ``ALL`` row per hour.

    One ``rollup`` pass computes both levels from a single scan.
    """
    fails = failures(archive(spark, tables_dir), ["timestamp", "source_ip", "protocol"], need=("timestamp",))
    hourly = fails.select(epoch_hour("timestamp").alias("hour_start"),
                          F.coalesce(F.col("protocol"), F.lit("(none)")).alias("protocol"), "source_ip")
    rolled = (hourly.rollup("hour_start", "protocol")
              .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("source_ip").alias("sources"),
                   F.grouping_id().alias("level")))
    return (rolled.where(F.col("level") < 3)
            .select("hour_start",
                    F.when(F.col("level") == 1, F.lit("ALL")).otherwise(F.col("protocol")).alias("protocol"),
                    "failures", "sources"))


# Reference SQL (DuckDB): first failure day per address.
NEW_ATTACKERS_DAILY_SQL = _fail_cte() + """
, d AS (SELECT source_ip, CAST(to_timestamp(floor(timestamp / 86400) * 86400) AS DATE) AS day, timestamp FROM f)
SELECT source_ip, min(day) AS first_date,
       make_timestamp(CAST(round(min(timestamp) * 1000000) AS BIGINT)) AS first_seen,
       count(*) FILTER (WHERE day = (SELECT min(day) FROM d d2 WHERE d2.source_ip = d.source_ip))
         AS failures_first_day,
       count(*) AS failures_total
FROM d GROUP BY source_ip
"""


def new_attackers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each source address, the UTC day and time of its first failed
    login, its failures on that day and in total.

    Two aggregates: per (address, day), then per address taking the first
    day's count with ``min_by``.
    """
    fails = failures(archive(spark, tables_dir), ["timestamp", "source_ip"])
    daily = (fails.groupBy("source_ip", epoch_date("timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_ts")))
    return (daily.groupBy("source_ip")
            .agg(F.min("day").alias("first_date"), F.min("first_ts").alias("first_ts"),
                 F.min_by("n", "day").alias("failures_first_day"), F.sum("n").alias("failures_total"))
            .select("source_ip", "first_date", instant("first_ts").alias("first_seen"),
                    "failures_first_day", "failures_total"))


# Reference SQL (DuckDB): account names under attack.
TARGETED_USERS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (record_offset) record_offset, "user", event_type, source_ip, dest_ip
  FROM net_events WHERE event_type IN ('LOGIN_FAILED', 'LOGIN_SUCCESS')
)
SELECT "user", count(*) FILTER (WHERE event_type = 'LOGIN_FAILED') AS failures,
       count(DISTINCT source_ip) FILTER (WHERE event_type = 'LOGIN_FAILED') AS sources,
       count(DISTINCT dest_ip) FILTER (WHERE event_type = 'LOGIN_FAILED') AS targets,
       count(*) FILTER (WHERE event_type = 'LOGIN_SUCCESS') AS successes
FROM r GROUP BY "user" HAVING count(*) FILTER (WHERE event_type = 'LOGIN_FAILED') > 0
"""


def targeted_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account name (exact text, null as one group) among failed logins:
    failures, distinct attacking addresses, distinct targets, and successful
    logins with the same name. One pass over failures and successes."""
    recs = distinct_records(archive(spark, tables_dir), ["user", "event_type", "source_ip", "dest_ip"],
                            F.col("event_type").isin(FAILED, SUCCEEDED))
    failed = F.col("event_type") == FAILED
    return (recs.groupBy("user")
            .agg(F.count_if(failed).alias("failures"),
                 F.count_distinct(F.when(failed, F.col("source_ip"))).alias("sources"),
                 F.count_distinct(F.when(failed, F.col("dest_ip"))).alias("targets"),
                 F.count_if(F.col("event_type") == SUCCEEDED).alias("successes"))
            .where(F.col("failures") > 0))


# Reference SQL (DuckDB): daily failures per /16 and /24 network.
SUBNET_FAILURES_SQL = _fail_cte("AND timestamp IS NOT NULL") + """
, v AS (
  SELECT CAST(to_timestamp(floor(timestamp / 86400) * 86400) AS DATE) AS event_date, source_ip,
         string_split(source_ip, '.') AS p
  FROM f WHERE regexp_full_match(source_ip,
    '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}')
)
SELECT event_date, 16 AS prefix_len, p[1] || '.' || p[2] || '.0.0/16' AS network, count(*) AS failures,
       count(DISTINCT source_ip) AS sources FROM v GROUP BY 1, 2, 3
UNION ALL
SELECT event_date, 24, p[1] || '.' || p[2] || '.' || p[3] || '.0/24', count(*), count(DISTINCT source_ip)
FROM v GROUP BY 1, 2, 3
"""


def subnet_failure_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily failed logins and distinct sources per /16 and /24 network of
    well-formed IPv4 source addresses."""
    fails = failures(archive(spark, tables_dir), ["timestamp", "source_ip"], need=("timestamp",))
    valid = fails.where(is_ipv4("source_ip"))
    nets = valid.select(
        epoch_date("timestamp").alias("event_date"), "source_ip",
        F.explode(F.array(
            F.struct(F.lit(16).alias("prefix_len"), network_prefix("source_ip", 16).alias("network")),
            F.struct(F.lit(24).alias("prefix_len"), network_prefix("source_ip", 24).alias("network")),
        )).alias("net"))
    return (nets.groupBy("event_date", F.col("net.prefix_len").alias("prefix_len"), F.col("net.network").alias("network"))
            .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("source_ip").alias("sources")))


# Reference SQL (DuckDB): hourly pressure per destination host.
DEST_SERVER_PRESSURE_SQL = _fail_cte("AND dest_ip IS NOT NULL AND timestamp IS NOT NULL") + """
SELECT to_timestamp(floor(timestamp / 3600) * 3600) AS hour_start, dest_ip, count(*) AS failures,
       count(DISTINCT source_ip) AS sources, count(DISTINCT "user") AS users
FROM f GROUP BY 1, 2
"""


def dest_server_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed logins per UTC hour and destination host, with distinct
    attacking addresses and account names."""
    fails = failures(archive(spark, tables_dir), ["timestamp", "dest_ip", "source_ip", "user"],
                     need=("dest_ip", "timestamp"))
    return (fails.groupBy(epoch_hour("timestamp").alias("hour_start"), "dest_ip")
            .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("source_ip").alias("sources"),
                 F.count_distinct("user").alias("users")))


# Reference SQL (DuckDB): hourly failures against the trailing day.
FAILURE_RATE_TREND_SQL = _fail_cte() + """
, h AS (SELECT source_ip, CAST(floor(timestamp / 3600) * 3600 AS BIGINT) AS hs, count(*) AS failures
        FROM f GROUP BY 1, 2)
, t AS (SELECT source_ip, hs, failures,
               coalesce(sum(failures) OVER (PARTITION BY source_ip ORDER BY hs
                                            RANGE BETWEEN 86400 PRECEDING AND 3600 PRECEDING), 0) / 24.0 AS tm
        FROM h)
SELECT source_ip, to_timestamp(hs) AS hour_start, failures, tm AS trailing_mean,
       CASE WHEN tm = 0 THEN NULL ELSE failures / tm END AS ratio
FROM t
"""


def failure_rate_trend(spark: SparkSession, tables_dir: str, trailing_hours: int = 24) -> DataFrame:
    """Hourly failed logins per source address against that address's mean
    over the previous ``trailing_hours`` hours (hours without failures count
    as zero); ``ratio`` is null when the trailing mean is zero.

    The trailing sum is a range window over per-hour aggregates, so each
    address's window holds at most one row per hour of history.
    """
    fails = failures(archive(spark, tables_dir), ["timestamp", "source_ip"])
    hourly = (fails.groupBy("source_ip", window_start("timestamp", 3600).alias("hs"))
              .agg(F.count(F.lit(1)).alias("failures")))
    trailing = (Window.partitionBy("source_ip").orderBy("hs")
                .rangeBetween(-trailing_hours * 3600, -3600))
    mean = F.coalesce(F.sum("failures").over(trailing), F.lit(0)) / F.lit(float(trailing_hours))
    return (hourly.withColumn("trailing_mean", mean)
            .select("source_ip", F.timestamp_seconds("hs").alias("hour_start"), "failures", "trailing_mean",
                    F.when(F.col("trailing_mean") == 0, F.lit(None).cast("double"))
                    .otherwise(F.col("failures") / F.col("trailing_mean")).alias("ratio")))


# Reference SQL (DuckDB): daily failures from each /24 source network to each host.
ATTACKER_TARGET_MATRIX_SQL = _fail_cte("AND dest_ip IS NOT NULL AND timestamp IS NOT NULL") + """
, v AS (
  SELECT CAST(to_timestamp(floor(timestamp / 86400) * 86400) AS DATE) AS event_date, source_ip, dest_ip,
         string_split(source_ip, '.') AS p
  FROM f WHERE regexp_full_match(source_ip,
    '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}')
)
SELECT event_date, p[1] || '.' || p[2] || '.' || p[3] || '.0/24' AS source_network, dest_ip,
       count(*) AS failures, count(DISTINCT source_ip) AS sources
FROM v GROUP BY 1, 2, 3
"""


def attacker_target_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed logins per UTC day, source /24 network (well-formed IPv4
    sources only) and destination host, with distinct source addresses:
    shows one network working through many servers."""
    fails = failures(archive(spark, tables_dir), ["timestamp", "source_ip", "dest_ip"],
                     need=("dest_ip", "timestamp"))
    return (fails.where(is_ipv4("source_ip"))
            .groupBy(epoch_date("timestamp").alias("event_date"),
                     network_prefix("source_ip", 24).alias("source_network"), "dest_ip")
            .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("source_ip").alias("sources")))
