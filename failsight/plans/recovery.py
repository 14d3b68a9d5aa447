"""Repairing event records that the detector couldn't use, and raising the alerts it missed because of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from failsight.functions.event_json import json_number, with_parsed_event
from failsight.functions.once import evaluate_once
from failsight.functions.times import epoch_seconds, window_start
from failsight.operators import detect
from failsight.operators.records import is_failure
from failsight.plans.common import event_topic
from failsight.plans.event_topic import parsed_records
from failsight.session import run_folder
from failsight.streaming.detector import ensure_folder, envelopes

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _read(text: Column, schema: str) -> Column:
    return F.from_json(text, schema, _STRICT)


def object_text(value: Column) -> Column:
    """The JSON text of the object that ``value`` is or, as an array of one, holds; null for anything else."""
    objects = _read(value, "array<map<string,string>>")
    only = (F.size(objects) == 1) & objects[0].isNotNull()
    return F.when(_read(value, "map<string,string>").isNotNull(), value).when(only, _read(value, "array<string>")[0])


def _misspelt(fields: Column, name: str) -> Column:
    """The value of the last key that differs from ``name`` only in letter case."""
    found = F.filter(F.map_entries(fields), lambda e: (F.lower(e["key"]) == name) & (e["key"] != name))
    return F.try_element_at(found, F.lit(-1))["value"]


def _utc_instant(text: Column) -> Column:
    """Epoch seconds of a time written like ``2024-03-31T05:06:07Z``, else null."""
    written = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z")
    return F.when(written, epoch_seconds(F.try_to_timestamp(text)))


def repaired_records(records: DataFrame) -> DataFrame:
    """Event-topic ``records`` as the detector would read them after repairs.

    An object may be the only one of an array or have single quotes, keys may
    differ in letter case, and a time may be written as text; without a time,
    the record's arrival counts. ``event_type`` is upper-cased and trimmed.
    ``usable`` tells whether the detector counts the record as a failure
    unrepaired, and ``reason`` why a record is beyond repair.

    Records that the detector can use are parsed once, only the others again.
    """
    first = parsed_records(records)
    quoted = F.replace("value", F.lit("'"), F.lit('"'))
    broken = F.col("reason").isNotNull()
    second = with_parsed_event(first.select(
        "record_offset", "partition", "arrival_ts", "value", broken.alias("broken"),
        F.struct("source_ip", "event_type", "timestamp").alias("read"),
        F.when(broken, F.coalesce(object_text(F.col("value")), object_text(quoted))).alias("text")), "text")
    fields = evaluate_once(second, texts=_read(F.col("text"), "map<string,string>"),
                           numbers=F.when(F.col("timestamp").isNull(), _read(F.col("text"), "map<string,variant>")))
    # A repeated key takes its last value.
    stamps = F.filter(F.map_entries("texts"), lambda e: e["key"] == "timestamp")
    written = F.try_element_at(stamps, F.lit(-1))["value"]
    seconds = F.coalesce("timestamp", F.when(written.isNull(), json_number(_misspelt(F.col("numbers"), "timestamp"))),
                         _utc_instant(F.coalesce(written, _misspelt(F.col("texts"), "timestamp"))), epoch_seconds("arrival_ts"))

    def repaired(name: str) -> Column:
        return F.when(F.col("broken"), F.coalesce(name, _misspelt(F.col("texts"), name))).otherwise(F.col("read")[name])

    found = evaluate_once(fields, ip=repaired("source_ip"), kind=repaired("event_type"),
                          seconds=F.when(F.col("broken"), seconds).otherwise(F.col("read.timestamp")))
    return found.select(
        "record_offset", "partition", "arrival_ts", "value", F.col("ip").alias("source_ip"),
        F.upper(F.regexp_replace("kind", r"(?U)\A\s+|\s+\z", "")).alias("event_type"), "seconds",
        (~F.col("broken") & is_failure("read.event_type")).alias("usable"),
        F.when(F.col("value").isNull(), "null_value").when(F.col("broken") & F.col("text").isNull(), "not_json_object")
        .when(F.col("ip").isNull(), "missing_source_ip").when(F.col("kind").isNull(), "missing_event_type").alias("reason"))


def append_new(rows: DataFrame, folder: str, key: Sequence[str]) -> None:
    """Append the ``rows`` whose ``key`` isn't stored in ``folder`` yet."""
    ensure_folder(rows.sparkSession, folder, rows.schema)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*key)
    rows.join(stored, list(key), "left_anti").select(*rows.columns).write.mode("append").parquet(folder)


def recover_missed_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None,
                          threshold: int = detect.THRESHOLD) -> DataFrame:
    """Windows that reach the threshold with more failures than the detector counted, once records are repaired.

    ``fail_count`` has all failures of the window and ``counted_before`` those
    that needed no repair. Alerts that the detector missed altogether are
    published to ``alert_topic`` under ``folder``, with the ids that it would
    have given them, and records beyond repair go to ``quarantine`` there. A
    repeated run on the same folder adds only what is new.

    The topic is parsed in one pass, which stores failures and rejects.
    """
    work = run_folder(spark, "recovered_records")
    out = folder or work
    records = repaired_records(event_topic(spark, tables_dir)).withColumn("window_start", window_start("seconds"))
    rejected = F.col("reason").isNotNull()
    (records.where(rejected | (is_failure() & F.col("window_start").isNotNull()))
     .select("record_offset", "partition", "arrival_ts", F.when(rejected, F.col("value")).alias("value"), "reason",
             "window_start", "source_ip", "usable", F.when(rejected, "rejected").otherwise("failure").alias("kind"))
     .write.partitionBy("kind").parquet(f"{work}/records"))
    stored = spark.read.parquet(f"{work}/records")
    append_new(stored.where("kind = 'rejected'").select("record_offset", "partition", "arrival_ts", "value", "reason"),
               f"{out}/quarantine", ["partition", "record_offset"])
    counts = (stored.where("kind = 'failure'").groupBy("window_start", "source_ip")
              .agg(F.count(F.lit(1)).cast("int").alias("fail_count"), F.count_if("usable").cast("int").alias("counted_before"))
              .where((F.col("fail_count") >= threshold) & (F.col("fail_count") > F.col("counted_before"))))
    missed = detect.build_alerts(counts.where(F.col("counted_before") < threshold))
    append_new(envelopes(missed), f"{out}/alert_topic", ["alert_id"])
    return counts
