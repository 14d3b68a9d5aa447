"""Batch jobs over the raw event topic (``log_records``)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failsight.functions.event_json import with_parsed_event
from failsight.functions.times import instant
from failsight.operators import detect
from failsight.operators.joins import bounded_broadcast
from failsight.operators.records import FAILED
from failsight.plans.common import alert_topic, event_topic, table
from failsight.schemas import EVENT_TEXT_FIELDS
from failsight.session import run_folder
from failsight.sources import tables
from failsight.sources.tables import nothing_stored

LANDED_COLUMNS = ["record_offset", "arrival_ts", "event_time", "timestamp", *EVENT_TEXT_FIELDS, "port"]


def parsed_records(records: DataFrame) -> DataFrame:
    """Topic records with the event parsed: ``record_offset``, ``partition``,
    ``arrival_ts``, ``value``, ``is_object``, the seven typed fields and ``reason``
    (why the detector cannot use the record, null when it can)."""
    return with_parsed_event(records.select("record_offset", "partition", "arrival_ts", "value"))


def typed_events(parsed: DataFrame) -> DataFrame:
    """Landed rows: every record whose value is a JSON object."""
    return parsed.where(F.col("is_object")).select(
        "record_offset", "arrival_ts", instant("timestamp").alias("event_time"), "timestamp",
        *EVENT_TEXT_FIELDS, "port")


def usable_failures(parsed: DataFrame) -> DataFrame:
    """Records the detector can use whose type is exactly ``LOGIN_FAILED``."""
    return parsed.where(F.col("reason").isNull() & (F.col("event_type") == FAILED))


def landing_rows(records: DataFrame) -> DataFrame:
    """Event-topic records shaped for landing: the typed columns, the
    quarantine ``reason``, ``kind`` (``event`` or ``quarantine``) and the
    ``event_date`` partition; works on batch and streaming frames."""
    parsed = parsed_records(records)
    return parsed.select(
        "record_offset", "arrival_ts", instant("timestamp").alias("event_time"), "timestamp",
        *EVENT_TEXT_FIELDS, "port", F.when(~F.col("is_object"), F.col("reason")).alias("reason"),
        F.when(F.col("is_object"), F.lit("event")).otherwise(F.lit("quarantine")).alias("kind"),
    ).withColumn("event_date", F.to_date("event_time"))


def land_network_logs(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Land the event topic as a typed table partitioned by UTC event date
    and quarantine records that are not JSON objects with their offset and
    reason. Offsets already landed are skipped, so a rerun adds no rows.
    Returns the typed table.

    Both outputs come from one parse and one write: rows are partitioned by
    ``kind`` (``kind=event`` is the typed table, ``kind=quarantine`` the
    rejects) and by ``event_date``, so each record's JSON is parsed once.
    Continuous landing from a topic uses
    :func:`failsight.streaming.landing.land_stream` instead, which needs no
    anti-join: its checkpoint and file-sink log make each record land once.
    """
    out = folder or run_folder(spark, "land_network_logs")
    rows = landing_rows(event_topic(spark, tables_dir))
    try:
        landed = spark.read.parquet(out).select("record_offset")
        rows = rows.join(landed, "record_offset", "left_anti")
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
    (rows.hint("rebalance", "kind", "event_date")
     .write.mode("append").partitionBy("kind", "event_date").parquet(out))
    return spark.read.parquet(out).where("kind = 'event'").select(*LANDED_COLUMNS)


def landed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records of a landing folder: offset, arrival time, reason."""
    return spark.read.parquet(folder).where("kind = 'quarantine'").select("record_offset", "arrival_ts", "reason")


# Reference SQL is not given: DuckDB's JSON reader differs from the rules on
# repeated keys and trailing text.
def rejected_record_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-topic records the detector cannot use, per UTC arrival date and
    first failing reason."""
    parsed = parsed_records(event_topic(spark, tables_dir))
    return (parsed.where(F.col("reason").isNotNull())
            .groupBy(F.to_date("arrival_ts").alias("arrival_date"), "reason")
            .agg(F.count(F.lit(1)).alias("records")))


def latest_positions(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """Committed position per (group, topic, partition): the offset of the
    latest commit (ties: the larger offset)."""
    if group_id is not None:
        commits = commits.where(F.col("group_id") == group_id)
    latest = F.max_by(F.struct("committed_offset", "commit_ts"), F.struct("commit_ts", "committed_offset"))
    return (commits.groupBy("group_id", "topic", "partition").agg(latest.alias("c"))
            .select("group_id", "topic", "partition", F.col("c.committed_offset").alias("position"),
                    F.col("c.commit_ts").alias("last_commit_ts")))


# Reference SQL (DuckDB): records at or past each group's committed position.
CONSUMER_LAG_SQL = """
WITH p AS (
  SELECT group_id, topic, partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS position,
         max(commit_ts) AS last_commit_ts
  FROM offset_commits GROUP BY 1, 2, 3
), r AS (
  SELECT topic, partition, record_offset, arrival_ts FROM log_records
  UNION ALL SELECT topic, partition, record_offset, arrival_ts FROM alert_messages
)
SELECT p.group_id, p.topic, p.partition, p.position, p.last_commit_ts, count(r.record_offset) AS lag,
       min(r.arrival_ts) AS oldest_unread_ts
FROM p LEFT JOIN r ON r.topic = p.topic AND r.partition = p.partition AND r.record_offset >= p.position
GROUP BY 1, 2, 3, 4, 5
"""


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and partition: committed position, time of that
    commit, records at or beyond it and the oldest of them.

    Positions are one row per group and partition, so they are broadcast
    (behind a size check) and the topic records are filtered where they
    lie, then counted with partial aggregation - no shuffle of the topics.
    """
    positions = latest_positions(table(spark, tables_dir, tables.OFFSET_COMMITS))
    records = (event_topic(spark, tables_dir).select("topic", "partition", "record_offset", "arrival_ts")
               .unionByName(alert_topic(spark, tables_dir).select("topic", "partition", "record_offset",
                                                                   "arrival_ts")))
    pos = bounded_broadcast(positions.select("group_id", "topic", "partition", "position"))
    unread = (records.join(pos, ["topic", "partition"])
              .where(F.col("record_offset") >= F.col("position"))
              .groupBy("group_id", "topic", "partition")
              .agg(F.count(F.lit(1)).alias("lag"), F.min("arrival_ts").alias("oldest_unread_ts")))
    return (positions.join(unread, ["group_id", "topic", "partition"], "left")
            .select("group_id", "topic", "partition", "position", "last_commit_ts",
                    F.coalesce("lag", F.lit(0)).cast("long").alias("lag"), "oldest_unread_ts"))


def replay_from_committed_offsets(spark: SparkSession, tables_dir: str, group_id: str = "detector-group",
                                  threshold: int = detect.THRESHOLD) -> DataFrame:
    """Brute-force alerts over the event-topic records the detector group had
    not yet read: per partition, offsets at or beyond its latest committed
    position (all records of a partition with no commit).

    For a Kafka source the same positions become ``startingOffsets``; here
    they filter the stored topic through a broadcast of the positions.
    """
    records = event_topic(spark, tables_dir)
    positions = (latest_positions(table(spark, tables_dir, tables.OFFSET_COMMITS), group_id)
                 .select("topic", "partition", "position"))
    resumed = (records.join(bounded_broadcast(positions), ["topic", "partition"], "left")
               .where(F.col("position").isNull() | (F.col("record_offset") >= F.col("position"))))
    fails = usable_failures(parsed_records(resumed))
    alerts = detect.detect_brute_force(fails, "timestamp", threshold=threshold)
    return alerts.select("window_start", "window_end", "source_ip", "fail_count")
