"""Schemas of the event records, alerts and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields a sensor writes for each network event, in producer order.
EVENT_FIELDS = ["timestamp", "source_ip", "dest_ip", "user", "event_type", "protocol", "port"]
EVENT_TEXT_FIELDS = ["source_ip", "dest_ip", "user", "event_type", "protocol"]

EVENT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("dest_ip", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("port", T.IntegerType()),
])

# Alert payload fields with their envelope types, in envelope order. The
# first four are required; the rest are optional and may be absent.
ALERT_FIELDS = [
    ("alert_id", "string", False),
    ("alert", "string", False),
    ("source_ip", "string", False),
    ("fail_count", "int32", False),
    ("window_start", "int64", True),
    ("window_end", "int64", True),
    ("severity", "int32", True),
]

ALERT_TABLE_SCHEMA = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("alert", T.StringType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("fail_count", T.IntegerType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("severity", T.IntegerType()),
])

TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("record_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

NET_EVENTS_SCHEMA = T.StructType([
    T.StructField("record_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    *EVENT_SCHEMA.fields,
])

DAG_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("dag_id", T.StringType()),
    T.StructField("logical_ts", T.TimestampType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("try_number", T.IntegerType()),
    T.StructField("external_trigger", T.BooleanType()),
])

OFFSET_COMMITS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_ts", T.TimestampType()),
])

SERVICE_PORTS_SCHEMA = T.StructType([
    T.StructField("protocol", T.StringType()),
    T.StructField("port", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "net_events": NET_EVENTS_SCHEMA,
    "log_records": TOPIC_RECORD_SCHEMA,
    "alert_messages": TOPIC_RECORD_SCHEMA,
    "alerts_security": ALERT_TABLE_SCHEMA,
    "dag_runs": DAG_RUNS_SCHEMA,
    "offset_commits": OFFSET_COMMITS_SCHEMA,
    "service_ports": SERVICE_PORTS_SCHEMA,
}
