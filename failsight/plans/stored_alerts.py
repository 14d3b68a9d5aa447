"""Reports and maintenance over the stored alert table (``alerts_security``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failsight.functions.addresses import is_ipv4
from failsight.functions.envelope import encode_alert
from failsight.functions.times import epoch_date, window_start
from failsight.operators import detect
from failsight.operators.records import failures
from failsight.plans.common import alert_table, archive, table
from failsight.plans.detection import BRUTE_FORCE_WINDOWS_SQL, detect_brute_force_history

ALERT_COLUMNS = ["alert_id", "alert", "source_ip", "fail_count", "window_start", "window_end", "severity"]

# Reference SQL (DuckDB): per-attacker summary of stored alerts.
ALERT_SUMMARY_PER_IP_SQL = """
SELECT source_ip, count(*) AS alerts, sum(fail_count) AS failures, max(fail_count) AS max_fail_count,
       min(window_start) AS first_window, max(window_start) AS last_window,
       count(window_start) AS timed_alerts, max(severity) AS max_severity
FROM alerts_security GROUP BY source_ip
"""


def alert_summary_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source address: alerts, summed and largest failure counts, first
    and last alert window, timed alerts and the highest severity."""
    return (alert_table(spark, tables_dir).groupBy("source_ip")
            .agg(F.count(F.lit(1)).alias("alerts"), F.sum("fail_count").alias("failures"),
                 F.max("fail_count").alias("max_fail_count"), F.min("window_start").alias("first_window"),
                 F.max("window_start").alias("last_window"), F.count("window_start").alias("timed_alerts"),
                 F.max("severity").alias("max_severity")))


# Reference SQL (DuckDB): addresses alerting on many days, with the longest streak.
REPEAT_OFFENDERS_SQL = """
WITH d AS (SELECT source_ip, CAST(to_timestamp(floor(window_start / 86400) * 86400) AS DATE) AS alert_date
           FROM alerts_security WHERE window_start IS NOT NULL),
u AS (SELECT DISTINCT source_ip, alert_date FROM d),
i AS (SELECT source_ip, alert_date,
             alert_date - CAST(row_number() OVER (PARTITION BY source_ip ORDER BY alert_date) AS INT) AS island FROM u),
runs AS (SELECT source_ip, max(n) AS longest_run FROM (SELECT source_ip, island, count(*) AS n FROM i GROUP BY 1, 2) GROUP BY 1),
agg AS (SELECT source_ip, count(DISTINCT alert_date) AS days, count(*) AS alerts, min(alert_date) AS first_date,
               max(alert_date) AS last_date FROM d GROUP BY 1)
SELECT agg.*, runs.longest_run FROM agg JOIN runs USING (source_ip) WHERE days >= 3
"""


def repeat_offenders(spark: SparkSession, tables_dir: str, min_days: int = 3) -> DataFrame:
    """Source addresses whose timed alerts fall on at least ``min_days``
    distinct UTC dates, with alert counts, first and last date and the
    longest run of consecutive alert dates.

    Runs are found on the distinct (address, date) pairs, at most one row
    per address and day, so the per-address window stays small.
    """
    timed = (alert_table(spark, tables_dir).where(F.col("window_start").isNotNull())
             .select("source_ip", epoch_date("window_start").alias("alert_date")))
    per_day = timed.groupBy("source_ip", "alert_date").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("source_ip").orderBy("alert_date")
    islands = per_day.withColumn("island", F.date_sub(F.col("alert_date"), F.row_number().over(order)))
    runs = islands.groupBy("source_ip", "island").agg(F.count(F.lit(1)).alias("run"), F.sum("n").alias("n"),
                                                      F.min("alert_date").alias("d0"), F.max("alert_date").alias("d1"))
    return (runs.groupBy("source_ip")
            .agg(F.sum("run").alias("days"), F.sum("n").alias("alerts"), F.min("d0").alias("first_date"),
                 F.max("d1").alias("last_date"), F.max("run").alias("longest_run"))
            .where(F.col("days") >= min_days))


def _time_series_sql(grain: int) -> str:
    return f"""
SELECT CAST(floor(window_start / {grain}) * {grain} AS BIGINT) AS bucket_start, source_ip,
       count(*) AS alerts, sum(fail_count) AS failures
FROM alerts_security WHERE window_start IS NOT NULL GROUP BY 1, 2
"""


# Reference SQL (DuckDB): per-address alert time series at the default grain.
ALERT_TIME_SERIES_SQL = _time_series_sql(60)


def time_series(alerts: DataFrame, grain: int = 60) -> DataFrame:
    """Alerts and summed failures per source address per ``grain``-second
    bucket of the alert window start; empty buckets are omitted."""
    return (alerts.where(F.col("window_start").isNotNull())
            .groupBy(window_start("window_start", grain).alias("bucket_start"), "source_ip")
            .agg(F.count(F.lit(1)).alias("alerts"), F.sum("fail_count").alias("failures")))


def alert_time_series(spark: SparkSession, tables_dir: str, grain: int = 60) -> DataFrame:
    """The stored alerts as a :func:`time_series`."""
    return time_series(alert_table(spark, tables_dir), grain)


# Reference SQL (DuckDB): the dashboard filter with its defaults (all
# addresses, no time bounds, at least 3 failures).
FILTER_ALERTS_SQL = "SELECT * FROM alerts_security WHERE fail_count >= 3"


def select_alerts(alerts: DataFrame, ips: Sequence[str] = (), from_ts: int | None = None,
                  to_ts: int | None = None, min_count: int = 3) -> DataFrame:
    """Keep alerts from any of ``ips`` (exact; empty means all), with at least
    ``min_count`` failures and, per given bound, ``from_ts <= window_start
    < to_ts``. Filters are plain predicates, so they reach the Parquet scan."""
    cond = F.col("fail_count") >= F.lit(min_count)
    if ips:
        cond = cond & F.col("source_ip").isin(list(ips))
    if from_ts is not None:
        cond = cond & F.col("window_start").isNotNull() & (F.col("window_start") >= F.lit(from_ts))
    if to_ts is not None:
        cond = cond & F.col("window_start").isNotNull() & (F.col("window_start") < F.lit(to_ts))
    return alerts.where(cond)


def filter_alerts(spark: SparkSession, tables_dir: str, ips: Sequence[str] = (), from_ts: int | None = None,
                  to_ts: int | None = None, min_count: int = 3) -> DataFrame:
    """The dashboard filter over the stored alerts; rows come back unchanged."""
    return select_alerts(alert_table(spark, tables_dir), ips, from_ts, to_ts, min_count).select(*ALERT_COLUMNS)


# Reference SQL (DuckDB): stored alerts breaking the rule's invariants.
ALERT_TABLE_QUALITY_SQL = """
SELECT alert_id, 'below_threshold' AS issue FROM alerts_security WHERE fail_count < 3
UNION ALL SELECT alert_id, 'window_length' FROM alerts_security
  WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND window_end - window_start <> 60
UNION ALL SELECT alert_id, 'window_unaligned' FROM alerts_security WHERE window_start IS NOT NULL AND window_start % 60 <> 0
UNION ALL SELECT alert_id, 'half_window' FROM alerts_security WHERE (window_start IS NULL) <> (window_end IS NULL)
UNION ALL SELECT alert_id, 'label' FROM alerts_security WHERE alert <> 'Brute Force'
UNION ALL SELECT alert_id, 'not_ipv4' FROM alerts_security WHERE NOT regexp_full_match(source_ip,
  '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}')
"""


def alert_table_quality(spark: SparkSession, tables_dir: str, threshold: int = detect.THRESHOLD,
                        size: int = detect.WINDOW_SECONDS, label: str = detect.LABEL) -> DataFrame:
    """One row per stored alert and broken invariant: ``below_threshold``,
    ``window_length``, ``window_unaligned``, ``half_window``, ``label`` or
    ``not_ipv4``."""
    ws, we = F.col("window_start"), F.col("window_end")
    checks = [
        ("below_threshold", F.col("fail_count") < threshold),
        ("window_length", ws.isNotNull() & we.isNotNull() & ((we - ws) != size)),
        ("window_unaligned", ws.isNotNull() & (F.pmod(ws, F.lit(size)) != 0)),
        ("half_window", ws.isNull() != we.isNull()),
        ("label", F.col("alert") != label),
        ("not_ipv4", ~is_ipv4("source_ip")),
    ]
    issues = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
                      lambda x: x.isNotNull())
    return alert_table(spark, tables_dir).select("alert_id", F.explode(issues).alias("issue"))


# Reference SQL (DuckDB): what each timed alert's attacker did in its window.
ALERT_ENRICHMENT_SQL = """
WITH a AS (SELECT * FROM alerts_security WHERE window_start IS NOT NULL AND window_end IS NOT NULL),
f AS (SELECT DISTINCT ON (record_offset) * FROM net_events WHERE event_type = 'LOGIN_FAILED'),
j AS (SELECT a.alert_id, a.source_ip, a.window_start, f.record_offset, f."user", f.dest_ip, f.protocol
      FROM a LEFT JOIN f ON f.source_ip = a.source_ip AND f.timestamp >= a.window_start AND f.timestamp < a.window_end),
u AS (SELECT alert_id, "user", count(*) AS n FROM j WHERE "user" IS NOT NULL GROUP BY 1, 2),
t AS (SELECT alert_id, arg_min("user", (-n, "user")) AS top_user FROM u GROUP BY 1)
SELECT j.alert_id, any_value(source_ip) AS source_ip, any_value(window_start) AS window_start,
       count(record_offset) AS observed, count(DISTINCT "user") AS users, count(DISTINCT dest_ip) AS targets,
       count(DISTINCT protocol) AS protocols, any_value(t.top_user) AS top_user
FROM j LEFT JOIN t USING (alert_id) GROUP BY j.alert_id
"""


def alert_enrichment(spark: SparkSession, tables_dir: str, bucket: int = detect.WINDOW_SECONDS) -> DataFrame:
    """For each stored alert with window bounds, the attacker's failed logins
    inside ``[window_start, window_end)``: how many, distinct accounts,
    hosts and protocols, and the most tried account (ties: least name).

    The range condition becomes an equi-join on (address, ``bucket``-second
    slot): each alert is expanded to the slots its window covers and each
    failure sits in one slot, so a hot address is spread over time slots
    instead of meeting every alert in one task.
    """
    alerts = (alert_table(spark, tables_dir)
              .where(F.col("window_start").isNotNull() & F.col("window_end").isNotNull())
              .select("alert_id", "source_ip", "window_start", "window_end"))
    slots = alerts.select("alert_id", "source_ip", "window_start", "window_end", F.explode(F.sequence(
        F.floor(F.col("window_start") / bucket).cast("long"),
        F.greatest(F.floor(F.col("window_start") / bucket),
                   F.ceil(F.col("window_end") / bucket) - 1).cast("long"))).alias("slot"))
    fails = (failures(archive(spark, tables_dir), ["timestamp", "source_ip", "user", "dest_ip", "protocol"])
             .withColumn("slot", F.floor(F.col("timestamp") / bucket).cast("long")))
    hits = (slots.join(fails, ["source_ip", "slot"])
            .where((F.col("timestamp") >= F.col("window_start")) & (F.col("timestamp") < F.col("window_end")))
            .select("alert_id", "record_offset", "user", "dest_ip", "protocol"))
    stats = (hits.groupBy("alert_id")
             .agg(F.count(F.lit(1)).alias("observed"), F.count_distinct("user").alias("users"),
                  F.count_distinct("dest_ip").alias("targets"), F.count_distinct("protocol").alias("protocols")))
    per_user = hits.where(F.col("user").isNotNull()).groupBy("alert_id", "user").agg(F.count(F.lit(1)).alias("n"))
    top = per_user.groupBy("alert_id").agg(
        F.min_by("user", F.struct((-F.col("n")).alias("neg"), F.col("user").alias("u"))).alias("top_user"))
    return (alerts.join(stats, "alert_id", "left").join(top, "alert_id", "left")
            .select("alert_id", "source_ip", "window_start",
                    F.coalesce("observed", F.lit(0)).cast("long").alias("observed"),
                    F.coalesce("users", F.lit(0)).cast("long").alias("users"),
                    F.coalesce("targets", F.lit(0)).cast("long").alias("targets"),
                    F.coalesce("protocols", F.lit(0)).cast("long").alias("protocols"), "top_user"))


# Reference SQL (DuckDB): stored timed alerts against what the archive supports.
ALERT_RECONCILIATION_SQL = f"""
WITH e AS ({BRUTE_FORCE_WINDOWS_SQL}),
s AS (SELECT window_start, source_ip, count(*) AS stored_rows, max(fail_count) AS stored_max
      FROM alerts_security WHERE window_start IS NOT NULL GROUP BY 1, 2),
m AS (SELECT a.window_start, a.source_ip, count(*) AS matched
      FROM alerts_security a JOIN e ON a.window_start = e.window_start AND a.source_ip = e.source_ip
                                     AND a.fail_count = e.fail_count GROUP BY 1, 2)
SELECT coalesce(e.window_start, s.window_start) AS window_start, coalesce(e.source_ip, s.source_ip) AS source_ip,
       CASE WHEN s.stored_rows IS NULL THEN 'missing' WHEN e.fail_count IS NULL THEN 'unsupported'
            ELSE 'count_mismatch' END AS status,
       e.fail_count AS expected_count, coalesce(s.stored_rows, 0) AS stored_rows, s.stored_max
FROM e FULL JOIN s ON e.window_start = s.window_start AND e.source_ip = s.source_ip
LEFT JOIN m ON m.window_start = coalesce(e.window_start, s.window_start) AND m.source_ip = coalesce(e.source_ip, s.source_ip)
WHERE s.stored_rows IS NULL OR e.fail_count IS NULL OR m.matched IS NULL
"""


def alert_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare stored timed alerts with the alerts the archive supports:
    ``missing`` (only expected), ``unsupported`` (only stored) and
    ``count_mismatch`` (no stored row has the expected count)."""
    expected = detect_brute_force_history(spark, tables_dir).select(
        "window_start", "source_ip", F.col("fail_count").alias("expected_count"))
    stored = (alert_table(spark, tables_dir).where(F.col("window_start").isNotNull())
              .select("window_start", "source_ip", F.col("fail_count").alias("stored_count"),
                      F.lit(1).alias("stored")))
    joined = expected.join(stored, ["window_start", "source_ip"], "full_outer")
    per_key = (joined.groupBy("window_start", "source_ip")
               .agg(F.max("expected_count").alias("expected_count"), F.count("stored").alias("stored_rows"),
                    F.max("stored_count").alias("stored_max"),
                    F.count_if(F.col("stored_count") == F.col("expected_count")).alias("matched")))
    status = (F.when(F.col("stored_rows") == 0, F.lit("missing"))
              .when(F.col("expected_count").isNull(), F.lit("unsupported"))
              .when(F.col("matched") == 0, F.lit("count_mismatch")))
    return (per_key.select("window_start", "source_ip", status.alias("status"),
                           F.col("expected_count").cast("int").alias("expected_count"), "stored_rows",
                           F.col("stored_max").cast("int").alias("stored_max"))
            .where(F.col("status").isNotNull()))


def publish_alert_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored alert as the self-describing JSON envelope the alert topic
    carries: the four base fields, window bounds when ``window_start`` is
    known and severity when set."""
    return alert_table(spark, tables_dir).select("alert_id", encode_alert().alias("envelope"))


def register_views(spark: SparkSession, tables_dir: str, names: Sequence[str] = ("alerts_security",)) -> list[str]:
    """Expose stored tables as temporary views for SQL (dashboards,
    analysts); returns the view names."""
    for name in names:
        table(spark, tables_dir, name).createOrReplaceTempView(name)
    return list(names)


# The dashboard filter as parameterised SQL over the ``alerts_security`` view.
FILTER_ALERTS_PARAM_SQL = """
SELECT alert_id, alert, source_ip, fail_count, window_start, window_end, severity
FROM alerts_security
WHERE fail_count >= :min_count
  AND (cardinality(:ips) = 0 OR array_contains(:ips, source_ip))
  AND (:from_ts IS NULL OR (window_start IS NOT NULL AND window_start >= :from_ts))
  AND (:to_ts IS NULL OR (window_start IS NOT NULL AND window_start < :to_ts))
"""


def filter_alerts_sql(spark: SparkSession, tables_dir: str, ips: Sequence[str] = (), from_ts: int | None = None,
                      to_ts: int | None = None, min_count: int = 3) -> DataFrame:
    """:func:`filter_alerts` through Spark SQL with named parameters, as a
    templated dashboard query runs it; values are bound, never spliced into
    the text."""
    register_views(spark, tables_dir)
    args = {"ips": F.array(*[F.lit(ip) for ip in ips]), "from_ts": from_ts, "to_ts": to_ts,
            "min_count": min_count}
    return spark.sql(FILTER_ALERTS_PARAM_SQL, args=args)
