"""The whole pipeline as one job: event topic -> detector -> alert topic ->
sink -> keyed alert table.

Both stages are streaming queries with their own checkpoints: the detector
publishes envelopes (with window bounds) to the alert topic, and the sink
consumes that topic into the table, widening it with the window columns
when they are missing. A restart of either stage resumes from its
checkpoint; replayed envelopes carry the same derived alert ids and are
skipped by the keyed insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from failsight.schemas import ALERT_FIELDS
from failsight.session import prepare
from failsight.sources import tables
from failsight.sources.alert_store import CatalogAlertTable
from failsight.sources.topics import Topic
from failsight.streaming.alert_sink import run_alert_sink, table_from_snapshot
from failsight.streaming.detector import ENVELOPE_SCHEMA, current_alerts, detect_stream, ensure_folder
from failsight.streaming.runner import StreamPaths, job_paths


def start_pipeline(spark: SparkSession, records: DataFrame, table: CatalogAlertTable, folder: str,
                   alert_target: Topic | None = None, clock: str = "event") -> list[StreamingQuery]:
    """Detect alerts on the event-topic stream ``records`` and store them in ``table`` until the returned queries are
    stopped. Started again with the same ``folder``, it goes on where it was stopped."""
    prepare(spark)
    paths = StreamPaths(folder)
    table.create([(n, t) for n, t, _ in ALERT_FIELDS])
    ensure_folder(spark, paths.output("alert_topic"), ENVELOPE_SCHEMA)
    detecting = detect_stream(spark, records, paths, clock=clock, alert_target=alert_target, bounded=False)
    published = spark.readStream.schema("key string, value string").parquet(paths.output("alert_topic"))
    return [*detecting, run_alert_sink(published, table, paths.checkpoint("sink"), paths.output("alert_quarantine"), bounded=False)]


def run_pipeline(spark: SparkSession, records: DataFrame, table: CatalogAlertTable, paths: StreamPaths) -> None:
    """Detect and store the alerts of what ``records`` holds now; a later run with the same ``paths`` goes on from there."""
    detect_stream(spark, records, paths)
    published = spark.readStream.schema("key string, value string").parquet(paths.output("alert_topic"))
    run_alert_sink(published, table, paths.checkpoint("sink"), paths.output("alert_quarantine"))


def with_current_counts(alerts: DataFrame, paths: StreamPaths) -> DataFrame:
    """Stored ``alerts``, those of the detector at ``paths`` with all failures that came after they were published."""
    counts = current_alerts(alerts.sparkSession, paths).select("alert_id", F.col("fail_count").alias("_now"))
    return (alerts.join(counts, "alert_id", "left").withColumn("fail_count", F.coalesce("_now", "fail_count"))
            .select(alerts.columns))


def end_to_end_detect_and_store(spark: SparkSession, tables_dir: str, table: CatalogAlertTable | None = None,
                                folder: str | None = None) -> DataFrame:
    """Detect brute-force alerts on the event topic, publish them and store
    them in the keyed alert table; returns the table afterwards. Without
    ``table``, the stored alerts of ``tables_dir`` are its current state. With the ``folder`` of an
    earlier run, both stages go on where that run ended, and failures that came since count in its alerts too."""
    prepare(spark)
    paths = job_paths(spark, "end_to_end", folder)
    target = table or table_from_snapshot(spark, tables_dir, "end_to_end", paths.root)
    run_pipeline(spark, tables.read_table_stream(spark, tables_dir, tables.EVENT_TOPIC), target, paths)
    return with_current_counts(target.read(), paths).select(*[n for n, _, _ in ALERT_FIELDS])
