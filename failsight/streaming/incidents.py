"""Few notifications from many alerts: when an incident opens, and each time it has grown tenfold.

An attack raises an alert for every minute it lasts. Alerts of one address
without a long quiet time between them are one incident. What is open is kept
in Spark's state store, one small row for each address, so a restart goes on
there and a notification is written exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from failsight.session import prepare
from failsight.streaming.alert_counts import track_first_deliveries
from failsight.streaming.runner import job_paths, run_available

ALERTS_SCHEMA = "alert_id string, record_offset long, arrival_ts timestamp, source_ip string, fail_count int"
OPEN_SCHEMA = "opened long, latest long, alerts long, failures long"
NOTICE_SCHEMA = "record_offset long, source_ip string, kind string, opened long, notified long, alerts long, failures long"


def _digits(failures: int) -> int:
    """Digits of the number; it gains one at 10, 100 and so on."""
    return len(str(max(failures, 0)))


def notifications(alerts: DataFrame, quiet_s: float = 21_600.0) -> DataFrame:
    """Notifications of a stream of ``alerts``, each of which comes once.

    An address has an alert a minute at most, so its alerts of one micro-batch
    fit in memory even when it is the busiest of all. They are taken in order
    of arrival; across micro-batches, in the order in which the topic brings them.
    """
    quiet = int(quiet_s * 1_000_000)

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        opened, latest, alerts, failures = state.get if state.exists else (None, None, 0, 0)
        due = []
        for offset, at, count in pd.concat(frames).sort_values(["at", "record_offset"])[["record_offset", "at", "n"]].itertuples(index=False):
            opens = latest is None or at - latest > quiet
            if opens:
                opened, alerts, failures = at, 0, 0
            before, latest, alerts, failures = failures, at, alerts + 1, failures + count
            if opens or _digits(failures) > _digits(before):
                due.append((offset, key[0], "opened" if opens else "grown", opened, at, alerts, failures))
        state.update(tuple(int(v) for v in (opened, latest, alerts, failures)))
        yield pd.DataFrame(due, columns=["record_offset", "source_ip", "kind", "opened", "notified", "alerts", "failures"])

    found = (alerts.select("source_ip", "record_offset", F.unix_micros("arrival_ts").alias("at"), F.coalesce("fail_count", F.lit(0)).cast("long").alias("n"))
             .groupBy("source_ip").applyInPandasWithState(follow, NOTICE_SCHEMA, OPEN_SCHEMA, "append", GroupStateTimeout.NoTimeout))
    return found.select("record_offset", "source_ip", "kind", F.timestamp_micros("opened").alias("opened_at"),
                        F.timestamp_micros("notified").alias("notified_at"), "alerts", "failures")


def incident_notifications(spark: SparkSession, tables_dir: str, quiet_s: float = 21_600.0, folder: str | None = None) -> DataFrame:
    """Follow the alert topic and return its notifications: an address's first alert after more than ``quiet_s`` quiet
    seconds opens an incident, and one that lifts its failures to 10, 100, 1000 or more says how it has grown.

    Repeated deliveries of an alert count once. With the ``folder`` of an earlier run, only messages that came since
    are read; open incidents go on.
    """
    prepare(spark)
    paths = job_paths(spark, "incidents", folder)
    # As a pattern, the folder may be missing while no alert was ever accepted.
    alerts = spark.readStream.schema(ALERTS_SCHEMA).parquet(f"{track_first_deliveries(spark, tables_dir, paths.root)}*")
    out = paths.output("notifications")
    run_available(notifications(alerts, quiet_s).writeStream.format("parquet").option("checkpointLocation", paths.checkpoint("notifications")), out)
    return spark.read.schema("record_offset long, source_ip string, kind string, opened_at timestamp, notified_at timestamp, "
                             "alerts long, failures long").parquet(out)
