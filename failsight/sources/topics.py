"""Topic sources and sinks.

A topic is either a Kafka topic (``Topic(servers=..., name=...)``) or, for
offline runs and tests, a folder of Parquet files with Kafka's record shape
(``key``, ``value`` as text). Batch and streaming writers accept both.

Kafka needs the ``spark-sql-kafka`` package on the classpath; without it
Spark reports that the ``kafka`` source cannot be found.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Topic:
    servers: str
    name: str


def read_topic_stream(spark: SparkSession, topic: Topic, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to a Kafka topic from ``starting_offsets`` (default: its
    earliest record), yielding the consumer columns with text key and value."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", topic.servers)
           .option("subscribe", topic.name)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(F.col("offset").alias("record_offset"), "topic", "partition",
                      F.col("key").cast("string").alias("record_key"),
                      F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("value"))


def committed_offsets(positions: DataFrame, topic: str, partitions: int) -> str:
    """``starting_offsets`` for ``topic`` from committed ``positions`` (``topic``, ``partition``, ``position``; one row
    for each partition); partitions without one start at their earliest record."""
    rows = positions.where((F.col("topic") == topic) & (F.col("partition") < partitions)).collect()
    return json.dumps({topic: {str(n): -2 for n in range(partitions)} | {str(r.partition): r.position for r in rows}})


def as_records(df: DataFrame, value: str = "value", key: str | None = None) -> DataFrame:
    """Shape a frame as topic records: ``key`` (text, may be null) and ``value``."""
    k = F.lit(key) if key is not None else F.lit(None).cast("string")
    return df.select(k.cast("string").alias("key"), F.col(value).cast("string").alias("value"))


def publish(records: DataFrame, target: Topic | str, mode: str = "append") -> None:
    """Write ``key``/``value`` records to a Kafka topic or a topic folder."""
    if isinstance(target, Topic):
        (records.write.format("kafka").option("kafka.bootstrap.servers", target.servers)
         .option("topic", target.name).save())
    else:
        records.write.mode(mode).parquet(target)
