"""Streaming jobs over the event topic, run over a stored topic snapshot.

Each job reads its topic table as a file stream with a checkpoint, runs
until the available input is processed and returns the result. Given a
``folder``, a later run continues there with the records that have come
since. The same building blocks run continuously against Kafka
(:func:`failsight.sources.topics.read_topic_stream`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failsight.functions.event_json import json_string_field
from failsight.functions.times import window_start
from failsight.operators import detect
from failsight.session import prepare
from failsight.sources import tables
from failsight.streaming.detector import current_alerts, detect_stream, ensure_folder, failures_on_clock, total_counts
from failsight.streaming.runner import job_paths, run_available


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return tables.read_table_stream(spark, tables_dir, tables.EVENT_TOPIC)


def _counted(spark: SparkSession, failures: DataFrame, job: str, folder: str | None, keys: str) -> DataFrame:
    """Count the streamed ``failures`` for each of ``keys`` (names and types) over what is available.

    Each micro-batch appends its own counts, so the stream keeps no state; the result adds them up.
    """
    paths = job_paths(spark, job, folder)
    out, schema = paths.output("counts"), f"{keys}, fail_count long, batch long"
    ensure_folder(spark, out, schema)
    names = spark.read.schema(keys).parquet(out).columns

    def store(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*names).agg(F.count("*").alias("fail_count"))
        counts.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(out)

    run_available(failures.select(*names).writeStream.foreachBatch(store).option("checkpointLocation", paths.checkpoint("counts")))
    return total_counts(spark.read.schema(schema).parquet(out), names)


def detect_brute_force_stream(spark: SparkSession, tables_dir: str, threshold: int = detect.THRESHOLD,
                              folder: str | None = None) -> DataFrame:
    """Stream the event topic and alert on 3 or more failed logins per source
    address per 60 s event-time window; returns the published alerts."""
    paths = job_paths(spark, "detect_brute_force_stream", folder)
    detect_stream(spark, _topic_stream(spark, tables_dir), paths, threshold=threshold)
    return current_alerts(spark, paths)


def detect_brute_force_arrival_clock(spark: SparkSession, tables_dir: str, threshold: int = detect.THRESHOLD,
                                     folder: str | None = None) -> DataFrame:
    """The same rule with 60 s windows on broker arrival time, so the
    event's own timestamp is never read."""
    paths = job_paths(spark, "detect_brute_force_arrival_clock", folder)
    detect_stream(spark, _topic_stream(spark, tables_dir), paths, clock="arrival", threshold=threshold)
    return current_alerts(spark, paths)


def brute_force_sliding(spark: SparkSession, tables_dir: str, threshold: int = 10, size_s: int = 300,
                        slide_s: int = 60, folder: str | None = None) -> DataFrame:
    """Failed logins per source address in ``size_s`` windows advancing every
    ``slide_s`` seconds (event time), alerting at ``threshold``."""
    failures = failures_on_clock(_topic_stream(spark, tables_dir)).withColumn("last", window_start("seconds", slide_s))
    starts = F.sequence(F.col("last"), F.col("last") - (size_s - 1) // slide_s * slide_s, F.lit(-slide_s).cast("long"))
    windows = (failures.select("source_ip", "seconds", F.explode(starts).alias("window_start"))
               .where(F.col("seconds") < F.col("window_start") + size_s))
    counts = _counted(spark, windows, "brute_force_sliding", folder, "window_start long, source_ip string")
    return detect.threshold_filter(counts, threshold).select("window_start", (F.col("window_start") + size_s).alias("window_end"), "source_ip",
                        F.col("fail_count").cast("int").alias("fail_count"))


def live_failure_counter(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Failed logins and distinct source addresses per event-time minute and
    protocol (the JSON string value of ``protocol``, else null).

    The stream counts per address too, so distinct sources are exact and a
    busy address is one row.
    """
    failures = failures_on_clock(_topic_stream(spark, tables_dir)).withColumn("protocol", json_string_field("value", "protocol"))
    found = _counted(spark, failures.withColumn("minute_start", window_start("seconds")), "live_failure_counter", folder,
                     "minute_start long, protocol string, source_ip string")
    return found.groupBy("minute_start", "protocol").agg(F.sum("fail_count").alias("failures"), F.count("*").alias("sources"))
