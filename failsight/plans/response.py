"""Choosing the detector's rule, and acting on what it finds."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from failsight.functions.addresses import address_number, address_text, is_ipv4
from failsight.functions.times import window_start
from failsight.operators.detect import THRESHOLD, count_failures
from failsight.operators.records import FAILED, SUCCEEDED, distinct_records, failures
from failsight.operators.sequences import count_in_range
from failsight.plans.behaviour import breaches
from failsight.plans.common import archive
from failsight.session import run_folder

DAY = 86_400

# Reference SQL (DuckDB): every break-in is compared with all alerts of its address, for each setting.
RULE_BACKTEST_SQL = """
WITH r AS (SELECT DISTINCT ON (record_offset) * FROM net_events WHERE source_ip IS NOT NULL AND timestamp IS NOT NULL),
f AS (SELECT * FROM r WHERE event_type = 'LOGIN_FAILED'),
b AS (SELECT * FROM r AS s WHERE event_type = 'LOGIN_SUCCESS'
      AND 3 <= (SELECT count(*) FROM f WHERE f.source_ip = s.source_ip AND f.timestamp BETWEEN s.timestamp - 60 AND s.timestamp)),
s AS (SELECT w AS window_s, t AS threshold FROM (SELECT unnest([60, 300, 900, 3600]) AS w), (SELECT unnest([3, 5, 10, 20]) AS t)),
c AS (SELECT w AS window_s, source_ip, (floor(timestamp / w) + 1) * w AS ended, count(*) AS n
      FROM f, (SELECT unnest([60, 300, 900, 3600]) AS w) GROUP BY ALL),
a AS (SELECT s.*, c.source_ip, ended, n FROM s JOIN c ON c.window_s = s.window_s AND n >= threshold),
t AS (SELECT s.*, count(n) AS alerts, count(DISTINCT source_ip) AS sources, coalesce(sum(n), 0) AS failures
      FROM s LEFT JOIN a USING (window_s, threshold) GROUP BY ALL),
h AS (SELECT window_s, threshold, count(DISTINCT b.record_offset) AS announced
      FROM b JOIN a ON a.source_ip = b.source_ip AND ended BETWEEN b.timestamp - 86400 AND b.timestamp GROUP BY ALL)
SELECT t.*, coalesce(announced, 0) AS announced, (SELECT count(*) FROM b) - coalesce(announced, 0) AS missed
FROM t LEFT JOIN h USING (window_s, threshold)
"""


def detection_rule_backtest(spark: SparkSession, tables_dir: str, windows: Sequence[int] = (60, 300, 900, 3600),
                            thresholds: Sequence[int] = (3, 5, 10, 20)) -> DataFrame:
    """What the brute-force rule would have raised with other window lengths and thresholds, one row for each setting.

    ``alerts``, their ``sources`` and ``failures``; and of the logins that
    succeeded after a burst of failures, how many had an alert for their
    address within the day before (``announced``) or not (``missed``).

    The archive is counted once, in steps that divide all window lengths; the
    longer windows add up those counts. From there on a busy address has a row
    for each step, not for each failure.
    """
    if not windows or not thresholds or min(*windows, *thresholds, 1) < 1:
        raise ValueError("window lengths and thresholds must be at least 1")
    windows, thresholds = sorted(set(windows)), sorted(set(thresholds))
    steps = count_failures(failures(archive(spark, tables_dir), ["timestamp", "source_ip"]), size=math.gcd(*windows))
    counts = (steps.where("window_start is not null")
              .select("source_ip", "window_start", "fail_count", F.explode(F.array(*map(F.lit, windows))).alias("window_s"))
              .groupBy("source_ip", "window_s", window_start("window_start", F.col("window_s")).alias("start"))
              .agg(F.sum("fail_count").alias("n")).where(F.col("n") >= thresholds[0]))
    folder = run_folder(spark, "rule_backtest")
    counts.write.parquet(f"{folder}/counts")
    reached = F.explode(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t <= F.col("n"))).alias("threshold")
    alerts = spark.read.parquet(f"{folder}/counts").select("source_ip", "window_s", reached, "n", (F.col("start") + F.col("window_s")).cast("double").alias("at"))

    setting = ["window_s", "threshold"]
    raised = (alerts.groupBy(*setting, "source_ip").agg(F.count("*").alias("alerts"), F.sum("n").alias("failures"))
              .groupBy(*setting).agg(F.sum("alerts").alias("alerts"), F.count("*").alias("sources"), F.sum("failures").alias("failures")))
    pairs = [(w, t) for w in windows for t in thresholds]
    settings = spark.createDataFrame(pairs, "window_s int, threshold int")
    each = F.inline(F.array(*(F.struct(F.lit(w).alias("window_s"), F.lit(t).alias("threshold")) for w, t in pairs)))
    found = breaches(spark, tables_dir).select("source_ip", "record_offset", "timestamp")
    probes = found.select("*", each).select(
        "source_ip", *setting, F.struct("record_offset", *setting).alias("probe"),
        (F.col("timestamp") - DAY).alias("low"), F.col("timestamp").alias("high"))
    warned = (count_in_range(alerts, probes, "at", ["source_ip", *setting], DAY, "probe", "low", "high")
              .groupBy("probe.window_s", "probe.threshold")
              .agg(F.count_if(F.col("count") > 0).alias("announced"), F.count_if(F.col("count") == 0).alias("missed")))
    numbers = ["alerts", "sources", "failures", "announced", "missed"]
    return (settings.join(raised, setting, "left").join(warned, setting, "left")
            .select(*setting, *(F.coalesce(n, F.lit(0)).alias(n) for n in numbers)))


# Reference SQL (DuckDB): every attacker tries all prefix lengths against all spared addresses.
BLOCKLIST_SQL = """
WITH r AS (SELECT DISTINCT ON (record_offset) *, list_reduce([CAST(x AS BIGINT) FOR x IN string_split(source_ip, '.')], lambda a, b: a * 256 + b) AS n
           FROM (SELECT * FROM net_events WHERE regexp_full_match(
             source_ip, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])'))),
w AS (SELECT DISTINCT n FROM (SELECT n FROM r WHERE event_type = 'LOGIN_FAILED' AND timestamp IS NOT NULL
                              GROUP BY n, floor(timestamp / 60) HAVING count(*) >= 3)),
s AS (SELECT DISTINCT n FROM r WHERE event_type = 'LOGIN_SUCCESS' AND n NOT IN (FROM w)),
k AS (SELECT w.n, p FROM w, range(24, 33) t(p) WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.n >> (32 - p) = w.n >> (32 - p))),
c AS (SELECT n, min(p) AS p FROM k GROUP BY n),
g AS (SELECT p, n >> (32 - p) AS net, min(n) AS low, max(n) AS high, count(*) AS attackers,
             sum((SELECT count(*) FROM r WHERE r.n = c.n AND event_type = 'LOGIN_FAILED')) AS failures FROM c GROUP BY ALL),
z AS (SELECT *, list_max([q FOR q IN range(0, 33) IF low >> (32 - q) = high >> (32 - q)]) AS q FROM g)
SELECT concat_ws('.', low >> 24, (low >> 16) & 255, (low >> 8) & 255, ((low & 255) >> (32 - q)) << (32 - q)) || '/' || q AS network, attackers, failures
FROM z
"""


def _network(number: Column, prefix: Column) -> Column:
    """The lowest address number of the network of length ``prefix`` that holds ``number``."""
    size = F.element_at(F.array(*(F.lit(1 << (32 - p)) for p in range(33))), prefix + 1)
    return number - F.pmod(number, size)


def firewall_blocklist(spark: SparkSession, tables_dir: str, min_prefix: int = 24, folder: str | None = None) -> DataFrame:
    """Networks to block: all addresses with an alert, as few and as small networks as cover them without a normal user.

    A normal user's address has a successful login and no alert. No network is
    larger than ``min_prefix``. The networks are also written as text, one on
    each line, to ``blocklist`` in the new ``folder``.

    Every address is counted once for each prefix length, so networks are
    judged by plain grouped sums and no address is compared with another.
    """
    if not 0 <= min_prefix <= 32:
        raise ValueError("min_prefix must be from 0 to 32")
    records = distinct_records(archive(spark, tables_dir), ["source_ip", "timestamp", "event_type"],
                               is_ipv4("source_ip") & F.col("event_type").isin(FAILED, SUCCEEDED))
    failed = F.col("event_type") == FAILED
    minutes = records.groupBy("source_ip", window_start("timestamp").alias("minute")).agg(
        F.count_if(failed).alias("failures"), F.count_if(~failed).alias("logins"))
    addresses = minutes.groupBy(address_number("source_ip").alias("number")).agg(
        F.sum("failures").alias("failures"), F.coalesce(F.bool_or((F.col("failures") >= THRESHOLD) & F.col("minute").isNotNull()), F.lit(False)).alias("attacker"),
        (F.sum("logins") > 0).alias("user")).where("attacker or user")
    attacker = F.col("attacker")
    networks = (addresses.withColumn("prefix", F.explode(F.sequence(F.lit(min_prefix), F.lit(32))))
                .groupBy("prefix", _network(F.col("number"), F.col("prefix")).alias("low"))
                .agg(F.bool_or(~attacker).alias("spared"), F.count_if(attacker).alias("attackers"),
                     F.sum(F.when(attacker, F.col("failures"))).alias("failures"),
                     F.min(F.when(attacker, F.col("number"))).alias("first"), F.max(F.when(attacker, F.col("number"))).alias("last")))
    folder = folder or run_folder(spark, "firewall_blocklist")
    networks.write.parquet(f"{folder}/networks")
    networks = spark.read.parquet(f"{folder}/networks")
    free = networks.where("not spared").withColumn("around", _network(F.col("low"), F.greatest(F.col("prefix") - 1, F.lit(0))))
    # A free network counts if the next larger one isn't free.
    larger = networks.where("spared").select((F.col("prefix") + 1).alias("prefix"), F.col("low").alias("around"))
    largest = free.where(F.col("prefix") == min_prefix).unionByName(
        free.where(F.col("prefix") > min_prefix).join(larger, ["prefix", "around"], "left_semi"))
    differ = F.col("first").bitwiseXOR(F.col("last"))
    length = F.when(differ == 0, 32).otherwise(32 - F.length(F.bin(differ)))
    found = largest.select(F.concat(address_text(_network(F.col("first"), length)), F.lit("/"), length).alias("network"), "attackers", "failures")
    found.select("network").write.text(f"{folder}/blocklist")
    return found
