"""When the detector raises an alert, by the clock it counts on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failsight.functions.times import epoch_seconds, instant, seconds_between, window_start
from failsight.operators.detect import THRESHOLD, WINDOW_SECONDS
from failsight.operators.records import FAILED
from failsight.plans.common import event_topic
from failsight.plans.event_topic import parsed_records
from failsight.session import run_folder


def alert_latency_by_clock(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD,
                           size: int = WINDOW_SECONDS) -> DataFrame:
    """When event-time and arrival-time detectors raise each alert, and how far one is ahead of the other.

    The event clock raises an alert once its window has ended and ``threshold``
    of its failures have arrived, the arrival clock when its window ends. Alerts
    of both kinds match if they share a failure. One row per alert: ``clock``
    (``event`` or ``arrival``), ``window_start``, ``source_ip``, ``fail_count``,
    ``raised_at``, ``other_raised_at`` (the earliest match, null if the other
    clock misses the attack) and ``lead_s`` (how much sooner this one is).

    Failures are parsed and stored once. All counts and matches then come from
    one row for each address and pair of windows, so a burst of any size costs
    as much as a single failure.
    """
    parsed = parsed_records(event_topic(spark, tables_dir)).where(F.col("event_type") == FAILED)
    on_time = F.when(F.col("reason").isNull(), window_start("timestamp", size))
    path = f"{run_folder(spark, 'alert_latency')}/failures"
    (parsed.where(F.col("reason").isNull() | (F.col("reason") == "bad_timestamp"))
     .select("source_ip", "arrival_ts", on_time.alias("event"), window_start(epoch_seconds("arrival_ts"), size).alias("arrival"))
     .write.parquet(path))
    failures = spark.read.parquet(path)
    shared = failures.groupBy("source_ip", "event", "arrival").agg(F.count("*").alias("n"))

    by_arrival = Window.partitionBy("source_ip", "event").orderBy("arrival_ts")
    enough = (failures.where("event is not null").withColumn("nth", F.row_number().over(by_arrival))
              .where(F.col("nth") == threshold).select("source_ip", "event", "arrival_ts"))
    closed = lambda clock: instant(F.col(clock) + size)

    def alerts(clock: str) -> DataFrame:
        counts = shared.where(F.col(clock).isNotNull()).groupBy("source_ip", clock).agg(F.sum("n").cast("int").alias("fail_count"))
        return counts.where(F.col("fail_count") >= threshold)

    event = alerts("event").join(enough, ["source_ip", "event"]).withColumn(
        "raised_at", F.when(closed("event").isNotNull(), F.greatest(closed("event"), "arrival_ts"))).drop("arrival_ts")
    arrival = alerts("arrival").withColumn("raised_at", closed("arrival"))
    both = (shared.join(event.select("source_ip", "event", F.col("raised_at").alias("event_raised")), ["source_ip", "event"])
            .join(arrival.select("source_ip", "arrival", F.col("raised_at").alias("arrival_raised")), ["source_ip", "arrival"]))

    def compared(own: DataFrame, clock: str, other: str) -> DataFrame:
        first = both.groupBy("source_ip", clock).agg(F.min(f"{other}_raised").alias("other_raised_at"))
        return own.join(first, ["source_ip", clock], "left").select(
            F.lit(clock).alias("clock"), F.col(clock).alias("window_start"), "source_ip", "fail_count", "raised_at",
            "other_raised_at", seconds_between("other_raised_at", "raised_at").alias("lead_s"))

    return compared(event, "event", "arrival").unionByName(compared(arrival, "arrival", "event"))
