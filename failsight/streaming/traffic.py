"""From scheduled producer runs to stored alerts, with every event traced to its alert.

Runs stream in as the scheduler finishes them. Their events are published as
JSON, each with the run's id as a header, and from there the detector and the
alert sink do what they do with any topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from failsight.functions.event_json import encode_event, with_parsed_event
from failsight.functions.times import window_start
from failsight.operators.records import FAILED
from failsight.plans.stored_alerts import time_series
from failsight.plans.traffic_generator import generated_events
from failsight.schemas import EVENT_TEXT_FIELDS
from failsight.session import prepare
from failsight.sources import tables
from failsight.sources.alert_store import CatalogAlertTable
from failsight.streaming.alert_sink import table_in
from failsight.streaming.end_to_end import run_pipeline, start_pipeline, with_current_counts
from failsight.streaming.runner import StreamPaths, job_paths, run_available

PUBLISHED_SCHEMA = "run_id string, slot int, seq int, arrival_ts timestamp, key string, value string"


def traffic_publisher(runs: DataFrame, paths: StreamPaths, seed: int) -> DataStreamWriter:
    """Writer that publishes the events of successful ``runs`` (a stream), each exactly once, to ``paths.output('events')``."""
    done = runs.where((F.col("state") == "success") & (F.col("start_ts") <= F.col("end_ts")))
    events = generated_events(done, seed).select(
        "run_id", "slot", "seq", F.current_timestamp().alias("arrival_ts"), F.lit("network.logs").alias("key"), encode_event().alias("value"))
    return (events.writeStream.format("parquet").option("path", paths.output("events"))
            .option("checkpointLocation", paths.checkpoint("published")))


def as_topic(published: DataFrame) -> DataFrame:
    """Published events, stored or streamed, with the columns of topic records; run, slot and place there make the offset."""
    return published.withColumns({"record_offset": F.xxhash64("run_id", "slot", "seq"), "partition": F.lit(0)})


def start_traffic(spark: SparkSession, runs: DataFrame, table: CatalogAlertTable, folder: str, seed: int = 42) -> list[StreamingQuery]:
    """Publish traffic for each of ``runs``, detect alerts and store them in ``table`` until the returned queries are
    stopped. Started again with the same ``folder``, it goes on where it was stopped."""
    prepare(spark)
    paths = StreamPaths(folder)
    publishing = traffic_publisher(runs, paths, seed).start()
    # The detector reads what the publisher has committed, so that has to exist first.
    while publishing.isActive and publishing.lastProgress is None:
        publishing.awaitTermination(1)
    events = spark.readStream.schema(PUBLISHED_SCHEMA).parquet(paths.output("events"))
    return [publishing, *start_pipeline(spark, as_topic(events), table, folder)]


def traced_events(spark: SparkSession, table: CatalogAlertTable, paths: StreamPaths) -> DataFrame:
    """Every published event with ``alert_id`` and ``fail_count`` of the stored alert that counts it, else null."""
    events = with_parsed_event(spark.read.schema(PUBLISHED_SCHEMA).parquet(paths.output("events")))
    window = F.when(F.col("event_type") == FAILED, window_start("timestamp"))
    alerts = with_current_counts(table.read(), paths).select("source_ip", "window_start", "alert_id", "fail_count")
    return (events.withColumn("window_start", window).join(alerts, ["source_ip", "window_start"], "left")
            .select("run_id", "timestamp", *EVENT_TEXT_FIELDS, "port", "alert_id", "fail_count"))


def generated_traffic_to_alerts(spark: SparkSession, tables_dir: str, seed: int = 42, folder: str | None = None) -> DataFrame:
    """Publish traffic for all producer runs, detect and store its alerts, and trace each event to its alert.

    Topics and alert table start empty. Given the ``folder`` of an earlier run,
    the job goes on there with runs that were added since; its events and alerts
    stay, and late failures still count. The stored alerts' time series is the
    view ``<table>_chart``.
    """
    prepare(spark)
    paths = job_paths(spark, "generated_traffic", folder)
    run_available(traffic_publisher(tables.read_table_stream(spark, tables_dir, tables.SCHEDULER_RUNS), paths, seed))
    table, _ = table_in(spark, paths.root)
    run_pipeline(spark, as_topic(spark.readStream.schema(PUBLISHED_SCHEMA).parquet(paths.output("events"))), table, paths)
    time_series(with_current_counts(table.read(), paths)).createOrReplaceTempView(f"{table.name}_chart")
    return traced_events(spark, table, paths)
