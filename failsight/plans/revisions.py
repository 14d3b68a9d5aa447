"""The daily attack report, kept correct as late records arrive, with every version kept."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failsight.functions.times import epoch_date, window_start
from failsight.operators.detect import THRESHOLD
from failsight.operators.records import failures
from failsight.plans.common import archive
from failsight.session import run_folder
from failsight.sources.tables import nothing_stored

# Reference SQL (DuckDB): every revision counts anew all that had arrived by its day.
REPORT_REVISIONS_SQL = """
WITH f AS (SELECT DISTINCT ON (record_offset) source_ip, CAST(floor(timestamp / 60) AS BIGINT) AS minute,
                  CAST(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000) AS DATE) AS event_date,
                  CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS report_date
           FROM net_events WHERE event_type = 'LOGIN_FAILED' AND source_ip IS NOT NULL AND timestamp IS NOT NULL),
d AS (SELECT DISTINCT event_date, report_date FROM f),
w AS (SELECT d.event_date, d.report_date, source_ip, minute, count(*) AS n
      FROM d JOIN f ON f.event_date = d.event_date AND f.report_date <= d.report_date GROUP BY ALL)
SELECT event_date, report_date, row_number() OVER (PARTITION BY event_date ORDER BY report_date) AS revision,
       sum(n) AS failures, count(DISTINCT source_ip) AS sources, count(*) FILTER (n >= 3) AS alerts
FROM w GROUP BY event_date, report_date
"""


def report_revisions(fails: DataFrame) -> DataFrame:
    """All versions of the report on each ``event_date``, one for every ``report_date`` on which failures of it arrived.

    A source is new on the day its first failure arrives, and a window's alert
    on the day its third does. So each day only adds to the one before, and
    the versions are running sums over daily numbers.
    """
    day = ["event_date", "report_date"]
    window = ["event_date", "source_ip", "minute"]
    counts = fails.groupBy(*window, "report_date").agg(F.count("*").alias("n"))
    reached = F.sum("n").over(Window.partitionBy(*window).orderBy("report_date"))
    counts = counts.withColumn("alert", ((reached >= THRESHOLD) & (reached - F.col("n") < THRESHOLD)).cast("long"))
    sources = counts.groupBy("event_date", "source_ip", "report_date").agg(F.sum("n").alias("n"), F.sum("alert").alias("alerts"))
    first = F.row_number().over(Window.partitionBy("event_date", "source_ip").orderBy("report_date")) == 1
    daily = (sources.withColumn("new", first.cast("long")).groupBy(*day)
             .agg(F.sum("n").alias("failures"), F.sum("new").alias("sources"), F.sum("alerts").alias("alerts")))
    order = Window.partitionBy("event_date").orderBy("report_date")
    return daily.select(*day, F.row_number().over(order).alias("revision"),
                        *(F.sum(c).over(order).alias(c) for c in ("failures", "sources", "alerts")))


def daily_report_revisions(spark: SparkSession, tables_dir: str, folder: str | None = None, until: dt.date | None = None) -> DataFrame:
    """The daily report (failures, their sources, brute-force alerts) with its revisions, numbered from 1 for each day.

    A failure counts for the UTC day of its own time, from the day it arrived.
    The revisions are kept in ``revisions`` under ``folder``: given that of an
    earlier run, this one adds those of later days and changes none, so it
    counts only event days that have news. ``until`` is the last day of arrival
    to report; name yesterday while today's records are still coming.
    """
    stored = f"{folder or run_folder(spark, 'report_revisions')}/revisions"
    fails = failures(archive(spark, tables_dir), ["source_ip", "timestamp", "arrival_ts"]).select(
        "source_ip", window_start("timestamp").alias("minute"), epoch_date("timestamp").alias("event_date"), F.to_date("arrival_ts").alias("report_date"))
    fails = fails.where("event_date is not null")
    if until:
        fails = fails.where(F.col("report_date") <= F.lit(until))
    try:
        last = spark.read.parquet(stored).agg(F.max("report_date")).first()[0]
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        last = None
    if last:
        fails = fails.join(fails.where(F.col("report_date") > F.lit(last)).select("event_date").distinct(), "event_date", "left_semi")
    revisions = report_revisions(fails)
    if last:
        revisions = revisions.where(F.col("report_date") > F.lit(last))
    revisions.write.mode("append").parquet(stored)
    return spark.read.parquet(stored)
