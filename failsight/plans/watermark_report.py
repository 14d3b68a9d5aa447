"""What a zero-delay event-time stream would discard as late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failsight.functions.times import window_start
from failsight.operators import detect
from failsight.operators.sequences import running_max_before
from failsight.plans.common import event_topic
from failsight.plans.event_topic import parsed_records


def watermark_dropped_rows(spark: SparkSession, tables_dir: str, size: int = detect.WINDOW_SECONDS,
                           threshold: int = detect.THRESHOLD, bucket_s: int = 1) -> DataFrame:
    """Failed logins a zero-delay event-time detector drops as late, and the
    effect on alerts.

    Records are replayed in arrival order (arrival time, partition, offset).
    The watermark a record meets is the latest event time among usable
    records that arrived before it; a failure whose window has already ended
    by then is dropped. For each dropped failure the report gives that
    watermark, how late the failure was, the failures its window holds with
    and without the late ones, and the effect: ``missed_alert`` (the window
    would alert only with late rows), ``lower_count`` (it alerts with a
    smaller count) or ``none``.

    The watermark is a running maximum in arrival order, computed inside
    ``bucket_s``-second buckets of arrival time (one second of topic traffic
    per task) and carried across them from one summary row per bucket, so
    no task holds the whole topic.
    """
    parsed = parsed_records(event_topic(spark, tables_dir)).where(F.col("reason").isNull())
    events = parsed.select("record_offset", "partition", F.unix_micros("arrival_ts").alias("arrival_us"),
                           "arrival_ts", "timestamp", "source_ip", (F.col("event_type") == "LOGIN_FAILED")
                           .alias("is_failure"))
    marked = running_max_before(events, "arrival_us", "timestamp", [], bucket_s * 1_000_000,
                                tiebreak=["partition", "record_offset"], out="watermark")
    fails = marked.where("is_failure").withColumn("window_start", window_start("timestamp", size))
    fails = fails.withColumn("late", F.coalesce(F.col("window_start") + F.lit(size) <= F.col("watermark"),
                                                F.lit(False)))
    per_window = (fails.groupBy("window_start", "source_ip")
                  .agg(F.count(F.lit(1)).alias("all_failures"), F.count_if(~F.col("late")).alias("on_time")))
    effect = (F.when((F.col("all_failures") >= threshold) & (F.col("on_time") < threshold), F.lit("missed_alert"))
              .when(F.col("on_time") >= threshold, F.lit("lower_count"))
              .otherwise(F.lit("none")))
    return (fails.where("late").join(per_window, ["window_start", "source_ip"])
            .select("record_offset", "source_ip", F.timestamp_seconds("timestamp").alias("event_time"),
                    "arrival_ts", "window_start",
                    F.timestamp_seconds("watermark").alias("watermark"),
                    (F.col("watermark") - F.col("timestamp")).alias("late_by_s"),
                    "all_failures", "on_time", effect.alias("alert_effect")))
