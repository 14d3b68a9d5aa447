"""What attacks led to, and what an automatic response would have stopped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from failsight.functions.times import instant, window_start
from failsight.operators.detect import THRESHOLD, WINDOW_SECONDS
from failsight.operators.records import FAILED, SCANNED, SUCCEEDED, distinct_records
from failsight.operators.sequences import count_covering, previous_in_order, running_max_before
from failsight.plans.behaviour import breaches
from failsight.plans.common import archive
from failsight.session import run_folder

# Reference SQL (DuckDB): blocks as merged intervals, records placed by comparison with every alert.
BLOCK_POLICY_SQL = """
WITH r AS (SELECT DISTINCT ON (record_offset) * FROM net_events WHERE source_ip IS NOT NULL AND timestamp IS NOT NULL),
a AS (SELECT source_ip, CAST(floor(timestamp / 60) * 60 AS BIGINT) + 60 AS t FROM r WHERE event_type = 'LOGIN_FAILED'
      GROUP BY 1, 2 HAVING count(*) >= 3),
p AS (SELECT *, lag(t) OVER (PARTITION BY source_ip ORDER BY t) AS before FROM a),
b AS (SELECT source_ip, count(*) AS alerts, count(*) FILTER (before IS NULL OR t - before > 3600) AS blocks,
             sum(CASE WHEN before IS NULL THEN 3600 ELSE least(t - before, 3600) END) AS blocked_s FROM p GROUP BY 1),
s AS (SELECT source_ip, event_type, EXISTS (SELECT 1 FROM a WHERE a.source_ip = r.source_ip AND r.timestamp >= a.t
                                            AND r.timestamp < a.t + 3600) AS stopped FROM r)
SELECT source_ip, any_value(alerts) AS alerts, any_value(blocks) AS blocks, any_value(blocked_s) AS blocked_s,
       count(*) FILTER (event_type = 'LOGIN_FAILED') AS failures,
       count(*) FILTER (stopped AND event_type = 'LOGIN_FAILED') AS stopped_failures,
       count(*) FILTER (stopped AND event_type = 'LOGIN_SUCCESS') AS stopped_logins,
       count(*) FILTER (stopped AND event_type = 'PORT_SCAN') AS stopped_scans
FROM b JOIN s USING (source_ip) GROUP BY 1
"""


def block_policy_replay(spark: SparkSession, tables_dir: str, block_s: int = 3600, bucket_s: int = 6 * 3600) -> DataFrame:
    """What blocking every alerted address for ``block_s`` seconds would have stopped, per address with an alert.

    A block starts when its alert's window ends; blocks that overlap or touch
    are one. Records inside a block still count towards alerts, so an attack
    that goes on extends it. Columns: ``alerts``, ``blocks``, ``blocked_s``
    (their total length), ``failures`` (all of the address) and the failures,
    logins and scans inside a block.

    Records are first counted per address and minute. Blocks start on full
    minutes, so a block's end can only divide a minute at one second, and two
    counts for each minute are enough. From there on, even an address with a
    third of all traffic has one row a minute, and its history is cut into
    pieces of ``bucket_s`` seconds, stitched by one row each.
    """
    if block_s < 1:
        raise ValueError("block_s must be at least 1")
    types = {"failures": FAILED, "logins": SUCCEEDED, "scans": SCANNED}
    records = distinct_records(archive(spark, tables_dir), ["source_ip", "timestamp", "event_type"],
                               F.col("source_ip").isNotNull() & F.col("timestamp").isNotNull()
                               & F.col("event_type").isin(*types.values()))
    minute, size = F.col("minute"), WINDOW_SECONDS
    records = records.withColumn("minute", window_start("timestamp", size))
    early = F.col("timestamp") - minute < block_s % size
    minutes = records.groupBy("source_ip", "minute").agg(
        *(F.count_if(F.col("event_type") == t).alias(n) for n, t in types.items()),
        *(F.count_if((F.col("event_type") == t) & early).alias(f"early_{n}") for n, t in types.items()))
    minutes = minutes.withColumn("alert_end", F.when(F.col("failures") >= THRESHOLD, minute + size))
    seen = running_max_before(minutes, "minute", "alert_end", ["source_ip"], bucket_s, out="last_end")
    end = F.col("last_end") + block_s
    since = F.col("alert_end") - F.col("last_end")

    def stopped(name: str) -> Column:
        inside = F.when(minute + size <= end, F.col(name)).when(minute < end, F.col(f"early_{name}"))
        return F.coalesce(F.sum(inside), F.lit(0)).alias(f"stopped_{name}")

    alerted = F.col("alert_end").isNotNull()
    return (seen.groupBy("source_ip")
            .agg(F.count("alert_end").alias("alerts"),
                 F.count_if(alerted & (since.isNull() | (since > block_s))).alias("blocks"),
                 F.sum(F.when(alerted, F.least(since, F.lit(block_s)))).cast("long").alias("blocked_s"),
                 F.sum("failures").alias("failures"), *(stopped(n) for n in types))
            .where("alerts > 0"))


# Reference SQL (DuckDB): every breach is compared with all later records of its address and account.
BREACH_AFTERMATH_SQL = """
WITH r AS (SELECT DISTINCT ON (record_offset) * FROM net_events WHERE source_ip IS NOT NULL AND timestamp IS NOT NULL),
b AS (SELECT * FROM r AS s WHERE event_type = 'LOGIN_SUCCESS' AND 3 <= (SELECT count(*) FROM r AS f
        WHERE f.event_type = 'LOGIN_FAILED' AND f.source_ip = s.source_ip AND f.timestamp BETWEEN s.timestamp - 60 AND s.timestamp)),
a AS (SELECT b.record_offset, count(*) AS events, count(DISTINCT r.dest_ip) AS hosts,
             count(DISTINCT r."user") FILTER (r.event_type = 'LOGIN_SUCCESS' AND r."user" IS DISTINCT FROM b."user") AS accounts
      FROM b JOIN r ON r.source_ip = b.source_ip AND r.timestamp > b.timestamp AND r.timestamp <= b.timestamp + 86400 GROUP BY 1),
u AS (SELECT b.record_offset, count(DISTINCT r.dest_ip) AS hosts,
             count(DISTINCT r.source_ip) FILTER (r.source_ip <> b.source_ip) AS sources
      FROM b JOIN r ON r."user" = b."user" AND r.event_type = 'LOGIN_SUCCESS'
                    AND r.timestamp > b.timestamp AND r.timestamp <= b.timestamp + 86400 GROUP BY 1)
SELECT record_offset, source_ip, "user", make_timestamp(CAST(round(timestamp * 1000000) AS BIGINT)) AS success_time,
       coalesce(a.events, 0) AS attacker_events, coalesce(a.hosts, 0) AS attacker_hosts, coalesce(a.accounts, 0) AS more_accounts,
       coalesce(u.hosts, 0) AS account_hosts, coalesce(u.sources, 0) AS other_sources
FROM b LEFT JOIN a USING (record_offset) LEFT JOIN u USING (record_offset)
"""


def breach_aftermath(spark: SparkSession, tables_dir: str, within_s: float = 86_400.0, bucket_s: float = 60.0) -> DataFrame:
    """For each login that succeeded after a burst of failures: what its address and its account did in the next day.

    Of the same address: ``attacker_events``, ``attacker_hosts`` (distinct
    targets) and ``more_accounts`` (distinct other accounts that it logged in
    to). Of the same account's successful logins: ``account_hosts`` and
    ``other_sources`` (distinct other addresses); 0 for a breach without one.

    No breach is paired with records. A value is new to a breach at ``t`` if
    it shows up at ``s`` within the day and was last seen at ``p``, no later
    than ``t``. So each record stands for the interval of breach times from
    ``max(p, s - within_s)`` to ``s`` to which it adds one distinct value, and
    a breach's count is the number of intervals around it.
    """
    folder = run_folder(spark, "breach_aftermath")
    breaches(spark, tables_dir).write.parquet(f"{folder}/breaches")
    found = spark.read.parquet(f"{folder}/breaches")
    records = distinct_records(archive(spark, tables_dir), ["timestamp", "source_ip", "user", "dest_ip", "event_type"],
                               F.col("source_ip").isNotNull() & F.col("timestamp").isNotNull())
    login, none = F.col("event_type") == SUCCEEDED, F.lit("")

    def values(rows: DataFrame, *kinds: tuple[str, Column, Column, Column, Column]) -> DataFrame:
        """``rows`` as values of several kinds: name, who is counted for (two columns), the value and whether it counts."""
        each = [F.when(counts & value.isNotNull(), F.struct(F.lit(name).alias("kind"), a.alias("a"), b.alias("b"), value.alias("value")))
                for name, a, b, value, counts in kinds]
        return rows.select("timestamp", F.inline(F.filter(F.array(*each), lambda s: s.isNotNull())))

    ip, user, host = (F.col(c) for c in ("source_ip", "user", "dest_ip"))
    of_source = records.join(found.select("source_ip").distinct(), "source_ip", "left_semi")
    of_user = records.where(login).join(found.select("user").distinct(), "user", "left_semi")
    seen = (values(of_source, ("hosts", ip, none, host, F.lit(True)), ("accounts", ip, none, user, login),
                   ("own", ip, user, none, login & user.isNotNull()))
            .unionByName(values(of_user, ("account_hosts", user, none, host, login), ("sources", user, none, ip, login))))
    start = F.col("timestamp") - within_s
    who = ["kind", "a", "b"]
    news = (previous_in_order(seen, "timestamp", [*who, "value"], bucket_s)
            .select(*who, F.greatest("prev", start).alias("low"), F.col("timestamp").alias("high")).where("low < high"))
    events = of_source.select(F.lit("events").alias("kind"), ip.alias("a"), none.alias("b"), start.alias("low"),
                              F.col("timestamp").alias("high"))
    asked = [(k, ip, none) for k in ("events", "hosts", "accounts")] + [("own", ip, user)] + [(k, user, none) for k in ("account_hosts", "sources")]
    probes = (found.select("record_offset", "timestamp", F.inline(F.array(*(
        F.struct(F.lit(k).alias("kind"), a.alias("a"), b.alias("b")) for k, a, b in asked))))
        .where("a is not null and b is not null"))
    counts = count_covering(events.unionByName(news), probes, "timestamp", who, bucket_s, ["record_offset"], "low", "high")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("count"))), F.lit(0))
    totals = counts.groupBy("record_offset").agg(
        of("events").alias("attacker_events"), of("hosts").alias("attacker_hosts"), (of("accounts") - of("own")).alias("more_accounts"),
        of("account_hosts").alias("account_hosts"), (of("sources") - of("own")).alias("other_sources"))
    return found.join(totals, "record_offset").select(
        "record_offset", "source_ip", "user", instant("timestamp").alias("success_time"), "attacker_events", "attacker_hosts",
        "more_accounts", "account_hosts", "other_sources")
