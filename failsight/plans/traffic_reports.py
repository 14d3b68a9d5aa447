"""Reports over all traffic in the event archive, and archive maintenance."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failsight.functions.addresses import address_kind
from failsight.functions.event_json import encode_event
from failsight.functions.text import canonical_user
from failsight.functions.times import epoch_date, epoch_seconds, instant
from failsight.operators.joins import bounded_broadcast
from failsight.operators.records import (CANONICAL_TYPES, CONNECTED, FAILED, SCANNED, SUCCEEDED,
                                         archive_is_unique, distinct_records)
from failsight.plans.common import archive, table
from failsight.schemas import NET_EVENTS_SCHEMA
from failsight.session import run_folder
from failsight.sources import tables
from failsight.sources.tables import nothing_stored
from failsight.sources.topics import Topic, as_records, publish

_DAY = "CAST(to_timestamp(floor(timestamp / 86400) * 86400) AS DATE)"

# Reference SQL (DuckDB): event counts over every subset of day, type, protocol.
TRAFFIC_CUBE_SQL = f"""
WITH r AS (SELECT DISTINCT ON (record_offset) * FROM net_events WHERE timestamp IS NOT NULL)
SELECT {_DAY} AS event_date, event_type, protocol,
       grouping(event_date) = 1 AS all_dates, grouping(event_type) = 1 AS all_types,
       grouping(protocol) = 1 AS all_protocols,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'LOGIN_FAILED') AS failures
FROM r GROUP BY CUBE (event_date, event_type, protocol)
"""


def traffic_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and failed logins over day, event type and protocol with all
    subtotals; ``all_*`` flags mark the dimensions summed over (a null in
    the data stays null with its flag false)."""
    recs = distinct_records(archive(spark, tables_dir), ["timestamp", "event_type", "protocol"],
                            F.col("timestamp").isNotNull())
    # Counted per combination first, so the cube copies a small table eight times and not every event.
    counts = (recs.groupBy(epoch_date("timestamp").alias("event_date"), "event_type", "protocol")
              .agg(F.count(F.lit(1)).alias("n")).withColumn("failed", F.when(F.col("event_type") == FAILED, F.col("n")).otherwise(0)))
    cube = (counts.cube("event_date", "event_type", "protocol")
            .agg(F.sum("n").alias("events"), F.sum("failed").alias("failures"),
                 F.grouping("event_date").alias("gd"), F.grouping("event_type").alias("gt"),
                 F.grouping("protocol").alias("gp")))
    return cube.select("event_date", "event_type", "protocol",
                       (F.col("gd") == 1).alias("all_dates"), (F.col("gt") == 1).alias("all_types"),
                       (F.col("gp") == 1).alias("all_protocols"), "events", "failures")


# Reference SQL (DuckDB): per-address activity span.
IP_ACTIVITY_SPAN_SQL = """
WITH r AS (SELECT DISTINCT ON (record_offset) * FROM net_events WHERE source_ip IS NOT NULL AND timestamp IS NOT NULL)
SELECT source_ip, make_timestamp(CAST(round(min(timestamp) * 1000000) AS BIGINT)) AS first_seen,
       make_timestamp(CAST(round(max(timestamp) * 1000000) AS BIGINT)) AS last_seen, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'LOGIN_FAILED') AS failures,
       count(*) FILTER (WHERE event_type = 'LOGIN_SUCCESS') AS successes,
       count(*) FILTER (WHERE event_type = 'PORT_SCAN') AS scans,
       count(*) FILTER (WHERE event_type = 'CONNECTION') AS connections
FROM r GROUP BY source_ip
"""


def ip_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source address: first and last event time and counts by type."""
    recs = distinct_records(archive(spark, tables_dir), ["source_ip", "timestamp", "event_type"],
                            F.col("source_ip").isNotNull() & F.col("timestamp").isNotNull())
    et = F.col("event_type")
    return (recs.groupBy("source_ip")
            .agg(F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"), F.count(F.lit(1)).alias("events"),
                 F.count_if(et == FAILED).alias("failures"), F.count_if(et == SUCCEEDED).alias("successes"),
                 F.count_if(et == SCANNED).alias("scans"), F.count_if(et == CONNECTED).alias("connections"))
            .select("source_ip", instant("t0").alias("first_seen"), instant("t1").alias("last_seen"),
                    "events", "failures", "successes", "scans", "connections"))


# Reference SQL (DuckDB): how late events reach the broker, per day.
LATE_EVENT_PROFILE_SQL = f"""
WITH r AS (SELECT DISTINCT ON (record_offset) * FROM net_events WHERE timestamp IS NOT NULL),
l AS (SELECT {_DAY} AS event_date, epoch_us(arrival_ts) / 1e6 - timestamp AS lag FROM r)
SELECT event_date, count(*) AS events, count(*) FILTER (WHERE lag < 0) AS negative,
       count(*) FILTER (WHERE lag > 60) AS over_60s, count(*) FILTER (WHERE lag > 3600) AS over_1h,
       count(*) FILTER (WHERE lag > 86400) AS over_1d, max(lag) AS max_lag_s
FROM l GROUP BY 1
"""


def late_event_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event day: how far broker arrival trails the event time
    (negative, over a minute, an hour, a day, and the largest lag)."""
    recs = distinct_records(archive(spark, tables_dir), ["timestamp", "arrival_ts"],
                            F.col("timestamp").isNotNull())
    lag = epoch_seconds("arrival_ts") - F.col("timestamp")
    return (recs.select(epoch_date("timestamp").alias("event_date"), lag.alias("lag"))
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("lag") < 0).alias("negative"),
                 F.count_if(F.col("lag") > 60).alias("over_60s"), F.count_if(F.col("lag") > 3600).alias("over_1h"),
                 F.count_if(F.col("lag") > 86400).alias("over_1d"), F.max("lag").alias("max_lag_s")))


# Reference SQL (DuckDB): event types outside the canonical four.
EVENT_TYPE_VARIANTS_SQL = """
WITH r AS (SELECT DISTINCT ON (record_offset) * FROM net_events)
SELECT event_type,
       CASE WHEN upper(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g'))
                 IN ('LOGIN_FAILED', 'LOGIN_SUCCESS', 'PORT_SCAN', 'CONNECTION')
            THEN upper(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) END AS nearest,
       count(*) AS records, count(DISTINCT source_ip) AS sources
FROM r WHERE event_type IS NULL OR event_type NOT IN ('LOGIN_FAILED', 'LOGIN_SUCCESS', 'PORT_SCAN', 'CONNECTION')
GROUP BY event_type
"""


def event_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event types other than the four canonical ones (null included), the
    canonical type each would match after trimming and upper-casing, and
    how many records and sources carry it: what the exact-match rule skips."""
    et = F.col("event_type")
    recs = distinct_records(archive(spark, tables_dir), ["event_type", "source_ip"],
                            et.isNull() | ~et.isin(*CANONICAL_TYPES))
    cleaned = F.upper(F.regexp_replace(et, r"^\s+|\s+$", ""))
    return (recs.groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("source_ip").alias("sources"))
            .select("event_type", F.when(cleaned.isin(*CANONICAL_TYPES), cleaned).alias("nearest"),
                    "records", "sources"))


# Reference SQL (DuckDB): ports that disagree with their protocol.
PORT_PROTOCOL_CHECK_SQL = """
WITH r AS (SELECT DISTINCT ON (record_offset) * FROM net_events WHERE protocol IS NOT NULL)
SELECT r.record_offset, r.protocol, r.port, s.port AS expected_port,
       CASE WHEN s.protocol IS NULL THEN 'unknown_protocol' ELSE 'port_mismatch' END AS issue
FROM r LEFT JOIN service_ports s ON r.protocol = s.protocol
WHERE s.protocol IS NULL OR r.port IS NULL OR r.port <> s.port
"""


def port_protocol_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose protocol is not in the service-port list, or whose port
    is missing or differs from the listed port."""
    recs = distinct_records(archive(spark, tables_dir), ["protocol", "port"], F.col("protocol").isNotNull())
    ports = table(spark, tables_dir, tables.SERVICE_PORTS).select(
        "protocol", F.col("port").alias("expected_port"), F.lit(True).alias("listed"))
    joined = recs.join(bounded_broadcast(ports), "protocol", "left")
    issue = (F.when(F.col("listed").isNull(), F.lit("unknown_protocol"))
             .when(F.col("port").isNull() | (F.col("port") != F.col("expected_port")), F.lit("port_mismatch")))
    return (joined.select("record_offset", "protocol", "port", "expected_port", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


# Reference SQL (DuckDB): records per kind of source address.
INVALID_SOURCE_IP_SQL = """
WITH r AS (SELECT DISTINCT ON (record_offset) * FROM net_events),
k AS (
  SELECT CASE WHEN source_ip IS NULL THEN 'null' WHEN source_ip = '' THEN 'empty'
              WHEN source_ip <> regexp_replace(source_ip, '^\\s+|\\s+$', '', 'g') THEN 'padded'
              WHEN regexp_full_match(source_ip,
                '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}')
                THEN 'ipv4'
              WHEN contains(source_ip, ':') THEN 'ipv6' ELSE 'other' END AS kind, event_type
  FROM r)
SELECT kind, count(*) AS records, count(*) FILTER (WHERE event_type = 'LOGIN_FAILED') AS failures
FROM k GROUP BY kind
"""


def invalid_source_ip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and failed logins per kind of source address (null, empty,
    padded, ipv4, ipv6, other)."""
    recs = distinct_records(archive(spark, tables_dir), [address_kind("source_ip").alias("kind"), "event_type"])
    return (recs.groupBy("kind")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("event_type") == FAILED).alias("failures")))


ARCHIVE_COLUMNS = [f.name for f in NET_EVENTS_SCHEMA.fields]

# Reference SQL (DuckDB): one row per topic record.
DEDUPE_NET_EVENTS_SQL = "SELECT DISTINCT ON (record_offset) * FROM net_events"


def dedupe_net_events(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Drop repeated landings (same ``record_offset``) from the archive and
    write the result as Parquet partitioned by UTC arrival date.

    Returns the written table. ``output`` defaults to a fresh folder under
    the session's checkpoint root. Offsets already in the output are
    skipped, so a rerun adds no rows and nothing is overwritten. A rebalance
    by date before the write lets adaptive execution size the files of each
    day instead of every task writing a small file per day.
    """
    out = output or run_folder(spark, "dedupe_net_events")
    deduped = archive(spark, tables_dir).distinct()
    try:
        written = spark.read.schema(NET_EVENTS_SCHEMA).parquet(out).select("record_offset")
        deduped = deduped.join(written, "record_offset", "left_anti")
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
    (deduped.withColumn("arrival_date", F.to_date("arrival_ts"))
     .hint("rebalance", "arrival_date")
     .write.mode("append").partitionBy("arrival_date").parquet(out))
    return spark.read.schema(NET_EVENTS_SCHEMA).parquet(out).select(*ARCHIVE_COLUMNS)


def encode_events_json(spark: SparkSession, tables_dir: str, target: Topic | str | None = None) -> DataFrame:
    """Archived events written back as event-topic JSON, one per record, and
    published with key ``network.logs`` to ``target`` (a Kafka topic or a
    topic folder; default a fresh folder under the checkpoint root).

    Returns ``record_offset`` and the JSON ``value``.
    """
    recs = archive(spark, tables_dir)
    recs = recs if archive_is_unique(recs) else recs.distinct()
    encoded = recs.select("record_offset", encode_event().alias("value"))
    dest = target or run_folder(spark, "encode_events_json")
    publish(as_records(encoded, key="network.logs"), dest)
    return encoded


# Reference SQL is not given: DuckDB has no full Unicode case folding.
def user_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account names that collapse to the same canonical form (NFKC, trimmed,
    case-folded) as at least one other distinct name, with record and
    failed-login counts per exact name.

    Names are first aggregated to one row per distinct name, so the Python
    normalisation runs once per name, not once per event.
    """
    recs = distinct_records(archive(spark, tables_dir), ["user", "event_type"], F.col("user").isNotNull())
    per_name = (recs.groupBy("user")
                .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("event_type") == FAILED).alias("failures")))
    named = per_name.withColumn("canonical", canonical_user("user"))
    variants = Window.partitionBy("canonical")
    return (named.withColumn("variants", F.count(F.lit(1)).over(variants))
            .where(F.col("variants") > 1)
            .select("user", "canonical", "records", "failures"))
