"""The brute-force detector as a Structured Streaming job.

Records stream in from the event topic, are parsed with an explicit event
schema, and unusable ones are quarantined with a reason. Failed logins are
counted per source address and window, on the event's own time (default) or
the time the record reached the broker.

No record is ever too late: the counts have no watermark, and no streaming
state either. Each micro-batch counts what it brings and appends that to a
table, where readers add it up. So the stream holds nothing that grows with its
age, and neither a lagging partition nor a record dated in the future changes
another record's count.

Windows close by the wall clock. An alert is published once, when its window
has closed and enough failures have arrived; failures that come later correct
the count that :func:`current_alerts` returns. Three folders carry this over
restarts:

* ``counts`` gets the failures that each micro-batch adds to a window, in a
  folder for the hour in which the window ends. They carry the micro-batch's
  number, so one that is repeated after a crash counts once.
* ``alert_topic`` holds the published envelopes and is also the record of
  which alerts were published. For a Kafka topic, a stream of its own sends
  them on.
* ``quarantine`` holds the unusable records.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from failsight.functions.envelope import encode_alert, with_decoded_alert
from failsight.functions.times import epoch_seconds, window_start
from failsight.operators import detect
from failsight.operators.records import FAILED
from failsight.plans.event_topic import parsed_records
from failsight.sources.tables import nothing_stored
from failsight.sources.topics import Topic
from failsight.streaming.runner import StreamPaths, run_all_available, run_available

#: The detector's stored counts. ``stored_by`` tells attempts at the same micro-batch apart.
COUNTS_SCHEMA = "window_start long, source_ip string, fail_count long, batch long, stored_by string"
ENVELOPE_SCHEMA = "key string, value string, alert_id string"


def failures_on_clock(records: DataFrame, clock: str = "event") -> DataFrame:
    """Failed logins the detector can use: ``value``, ``source_ip`` and ``seconds`` on ``clock``.

    On the event clock a record needs ``timestamp`` to be a JSON number; on
    the arrival clock (broker time) and the processing clock (the time the
    micro-batch runs) the timestamp is never read.
    """
    parsed = parsed_records(records)
    usable = F.col("reason").isNull()
    if clock == "event":
        seconds = F.col("timestamp")
    elif clock in ("arrival", "processing"):
        usable = usable | (F.col("reason") == "bad_timestamp")
        seconds = epoch_seconds(F.col("arrival_ts") if clock == "arrival" else F.current_timestamp())
    else:
        raise ValueError("clock must be 'event', 'arrival' or 'processing'")
    return (parsed.where(usable & (F.col("event_type") == FAILED))
            .select("value", "source_ip", seconds.alias("seconds")).where(window_start("seconds").isNotNull()))


def rejected_records(records: DataFrame) -> DataFrame:
    """Records the detector cannot use, with the reason (quarantine rows)."""
    return (parsed_records(records).where(F.col("reason").isNotNull())
            .select("record_offset", "partition", "arrival_ts", "value", "reason"))


def _fail_on_rejects(batch: DataFrame, batch_id: int) -> None:
    """Stop the job on the first unusable record (strict mode)."""
    bad = batch.select("record_offset", "reason").limit(1).collect()
    if bad:
        raise ValueError(f"unusable event record at offset {bad[0].record_offset}: {bad[0].reason}")


def store_counts(counts: DataFrame, folder: str, size: int, batch_id: int, stored_by: str) -> None:
    """Append a micro-batch's ``counts`` to the detector's, by the hour in which their window ends."""
    end = F.col("window_start") + size
    hour = F.call_function("div", end - F.pmod(end, F.lit(3600)), F.lit(3600))
    (counts.withColumns({"batch": F.lit(batch_id).cast("long"), "stored_by": F.lit(stored_by), "hour": hour})
     .hint("rebalance", "hour").write.mode("append").partitionBy("hour").parquet(folder))


def total_counts(stored: DataFrame, keys: Sequence[str] = ("window_start", "source_ip")) -> DataFrame:
    """``fail_count`` for each of ``keys``, added up over micro-batches; repeats of one are alike and count once."""
    once = stored.groupBy(*keys, "batch").agg(F.max("fail_count").alias("fail_count"))
    return once.groupBy(*keys).agg(F.sum("fail_count").alias("fail_count"))


def ensure_folder(spark: SparkSession, folder: str, schema: str) -> None:
    """Make ``folder`` readable before its first rows come, on any file system."""
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)


def envelopes(alerts: DataFrame) -> DataFrame:
    """Alert-topic records for alerts: no key, the envelope with window bounds."""
    return alerts.select(F.lit(None).cast("string").alias("key"),
                         encode_alert(severity=None).alias("value"), "alert_id")


def read_alert_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts published to an alert-topic folder, decoded from their envelopes."""
    dec = with_decoded_alert(spark.read.parquet(folder).select("value")).where("d.accepted")
    return dec.select("d.window_start", "d.window_end", "d.source_ip", "d.fail_count", "d.alert", "d.alert_id")


def _alerts(counts: DataFrame, size: int, threshold: int = 1) -> DataFrame:
    return detect.build_alerts(detect.threshold_filter(total_counts(counts), threshold), size)


def publish_alerts(spark: SparkSession, paths: StreamPaths, size: int = detect.WINDOW_SECONDS,
                   closed_at: Column | None = None, threshold: int = detect.THRESHOLD) -> None:
    """Publish alerts that weren't yet; with ``closed_at`` (epoch seconds), only of windows that have ended by then."""
    topic = paths.output("alert_topic")
    alerts = _alerts(spark.read.schema(COUNTS_SCHEMA).parquet(paths.output("counts")), size, threshold)
    if closed_at is not None:
        alerts = alerts.where(F.col("window_end") <= closed_at)
    published = spark.read.schema(ENVELOPE_SCHEMA).parquet(topic).select("alert_id")
    envelopes(alerts.join(published, "alert_id", "left_anti")).write.mode("append").parquet(topic)


def current_alerts(spark: SparkSession, paths: StreamPaths, size: int = detect.WINDOW_SECONDS) -> DataFrame:
    """The published alerts, with all failures counted that have arrived since."""
    alerts = _alerts(spark.read.schema(COUNTS_SCHEMA).parquet(paths.output("counts")), size)
    published = spark.read.schema(ENVELOPE_SCHEMA).parquet(paths.output("alert_topic")).select("alert_id")
    return alerts.join(published, "alert_id", "left_semi").select(
        "window_start", "window_end", "source_ip", "fail_count", "alert", "alert_id")


class AlertPublisher:
    """Stores the detector's counts and publishes each alert once its window has closed.

    Time passes in steps (:meth:`publish_closed`). A step publishes the windows
    that ended since the last one and reads the counts of those hours only. A
    window that reaches the threshold after its step is published as its count
    is stored, unless it had reached it before, as that had its turn. So
    neither reads published alerts, old history or writes anything while
    nothing happens. Only the first step after a start, which may follow a
    crash, compares all counts with all published alerts.
    """

    #: Counts of up to this many hours are read from their own folders.
    FOLDERS = 48

    def __init__(self, spark: SparkSession, paths: StreamPaths, size: int = detect.WINDOW_SECONDS,
                 threshold: int = detect.THRESHOLD):
        self.spark, self.paths, self.size, self.threshold = spark, paths, size, threshold
        self.closed_until: int | None = None
        # Both streams of the detector call this object, from threads of their own.
        self.turn = threading.Lock()

    def _stored(self, low: int, high: int) -> DataFrame | None:
        """Counts of windows that ended from ``low`` to ``high``, or None if there are none."""
        folder, hours = self.paths.output("counts"), range(low // 3600, high // 3600 + 1)
        chosen = f"{folder}/hour={{{','.join(map(str, hours))}}}" if len(hours) <= self.FOLDERS else folder
        try:
            counts = self.spark.read.schema(COUNTS_SCHEMA).parquet(chosen)
        except AnalysisException as error:
            if not nothing_stored(error):
                raise
            return None
        return counts.where((F.col("window_start") + self.size).between(low, high))

    def _publish(self, counts: DataFrame) -> None:
        if not counts.isEmpty():
            envelopes(detect.build_alerts(counts, self.size)).write.mode("append").parquet(self.paths.output("alert_topic"))

    def store_failures(self, batch: DataFrame, batch_id: int) -> None:
        """Count the failures of a micro-batch, and publish windows that reach the threshold too late for their step."""
        token = uuid.uuid4().hex
        counts = detect.count_failures(batch, "seconds", self.size).persist()
        try:
            with self.turn:
                store_counts(counts, self.paths.output("counts"), self.size, batch_id, token)
                if self.closed_until is None:
                    return
                late = counts.where(F.col("window_start") + self.size <= self.closed_until)
                ends = late.agg(F.min("window_start"), F.max("window_start")).first()
                if ends[0] is not None:
                    stored = (self._stored(ends[0] + self.size, ends[1] + self.size)
                              .join(late.select("window_start", "source_ip"), ["window_start", "source_ip"], "left_semi"))
                    reached = lambda rows: detect.threshold_filter(total_counts(rows), self.threshold)
                    before = reached(stored.where(F.col("stored_by") != token))
                    self._publish(reached(stored).join(before, ["window_start", "source_ip"], "left_anti"))
        finally:
            counts.unpersist()

    def publish_closed(self, now: int) -> None:
        """Publish the alerts of all windows that have ended by ``now`` (epoch seconds)."""
        with self.turn:
            if self.closed_until is None:
                publish_alerts(self.spark, self.paths, self.size, F.lit(now), self.threshold)
            elif now > self.closed_until:
                ended = self._stored(self.closed_until + 1, now)
                if ended is not None:
                    self._publish(detect.threshold_filter(total_counts(ended), self.threshold))
            self.closed_until = max(now, self.closed_until or now)

    def writers(self, failures: DataFrame, every_s: int) -> list[DataStreamWriter]:
        """Writers for the streaming ``failures`` and for the steps, which go on while the topic is idle."""
        ticks = self.spark.readStream.format("rate").load().writeStream.trigger(processingTime=f"{every_s} seconds")
        return [failures.writeStream.foreachBatch(self.store_failures)
                .option("checkpointLocation", self.paths.checkpoint("counts")),
                ticks.foreachBatch(lambda batch, batch_id: self.publish_closed(int(time.time())))
                .option("checkpointLocation", self.paths.checkpoint("steps"))]


def _forwarder(spark: SparkSession, paths: StreamPaths, topic: Topic) -> DataStreamWriter:
    """Writer that sends published envelopes on to Kafka: at least once, under ids by which a sink skips repeats."""
    sent = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(paths.output("alert_topic")).select("key", "value")
    return (sent.writeStream.format("kafka").option("kafka.bootstrap.servers", topic.servers)
            .option("topic", topic.name).option("checkpointLocation", paths.checkpoint("forwarded")))


def detect_stream(spark: SparkSession, records: DataFrame, paths: StreamPaths, clock: str = "event",
                  threshold: int = detect.THRESHOLD, alert_target: Topic | None = None, bounded: bool = True,
                  size: int = detect.WINDOW_SECONDS, on_error: str = "quarantine",
                  publish_every_s: int = 5) -> list[StreamingQuery]:
    """Run the detector over the event-topic stream ``records``.

    Quarantined records go to ``paths.output('quarantine')`` (with
    ``on_error="fail"`` the first unusable record stops the job instead) and
    alert envelopes to ``paths.output('alert_topic')``, and from there to
    ``alert_target`` if given. With ``bounded=True`` the job processes what is
    available, publishes all alerts found and stops; otherwise the queries keep
    running and are returned. Either kind of run can continue the other's
    ``paths``, with the same clock and window ``size``.
    """
    if threshold < 1:
        raise ValueError("threshold must be at least 1")
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    ensure_folder(spark, paths.output("counts"), COUNTS_SCHEMA)
    ensure_folder(spark, paths.output("alert_topic"), ENVELOPE_SCHEMA)
    rejects = rejected_records(records).writeStream.option("checkpointLocation", paths.checkpoint("quarantine"))
    if on_error == "quarantine":
        quarantine = rejects.format("parquet").outputMode("append"), paths.output("quarantine")
    else:
        quarantine = rejects.foreachBatch(_fail_on_rejects), None
    publisher = AlertPublisher(spark, paths, size, threshold)
    counting, steps = publisher.writers(failures_on_clock(records, clock).select("source_ip", "seconds"), publish_every_s)
    if bounded:
        run_all_available([quarantine, (counting, None)])
        publish_alerts(spark, paths, size, threshold=threshold)
        if alert_target:
            run_available(_forwarder(spark, paths, alert_target))
        return []
    writers = [counting, steps]
    if alert_target:
        writers.append(_forwarder(spark, paths, alert_target))
    return [quarantine[0].start(quarantine[1]), *(w.start() for w in writers)]
