"""Giving stored alerts without a time their window back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failsight.functions.times import epoch_seconds, window_start
from failsight.operators.detect import WINDOW_SECONDS
from failsight.plans.alert_topic import accepted_alerts
from failsight.plans.common import alert_table, alert_topic
from failsight.schemas import ALERT_FIELDS
from failsight.session import run_folder


def dated_alerts(alerts: DataFrame, messages: DataFrame) -> DataFrame:
    """Stored ``alerts``, those without ``window_start`` dated by the message that first brought them.

    The window is the one that the message names or else, as an alert is
    published when its window closes, the last to end by the message's arrival.
    ``dated_by`` is ``stored``, ``payload``, ``arrival`` or, for an alert that
    no accepted message brought, null.

    Only ids of undated alerts meet the messages, and of a message delivered
    many times only the first copy leaves its task.
    """
    undated = alerts.where("window_start is null")
    first = (accepted_alerts(messages).join(undated.select("alert_id").distinct(), "alert_id", "left_semi")
             .groupBy("alert_id").agg(F.min(F.struct("arrival_ts", "record_offset", "window_start", "window_end")).alias("sent")))
    closed = window_start(epoch_seconds("sent.arrival_ts"), WINDOW_SECONDS)
    named = F.col("sent.window_start").isNotNull() & F.col("sent.window_end").isNotNull()
    found = undated.join(first, "alert_id", "left")
    kind = {c: alerts.schema[c].dataType for c in ("window_start", "window_end")}
    dated = found.withColumns({
        "window_start": F.when(named, F.col("sent.window_start")).otherwise(closed - WINDOW_SECONDS).cast(kind["window_start"]),
        "window_end": F.when(named, F.col("sent.window_end")).otherwise(F.coalesce(closed, "window_end")).cast(kind["window_end"]),
        "dated_by": F.when(named, "payload").when(F.col("sent").isNotNull(), "arrival")}).drop("sent")
    return alerts.where("window_start is not null").withColumn("dated_by", F.lit("stored")).unionByName(dated)


def date_untimed_alerts(spark: SparkSession, tables_dir: str, alerts: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """Write the alert table with windows for alerts that were stored without one, so that time series show them.

    ``alerts`` is the table to date, by default the stored alerts of
    ``tables_dir``; the new one is ``alerts_dated`` under ``folder``. Dating
    that one again changes no window.
    """
    stored = alerts if alerts is not None else alert_table(spark, tables_dir)
    out = f"{folder or run_folder(spark, 'dated_alerts')}/alerts_dated"
    dated_alerts(stored.select(*[n for n, _, _ in ALERT_FIELDS]), alert_topic(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out).select("alert_id", "alert", "source_ip", "fail_count", "window_start", "window_end", "severity", "dated_by")
