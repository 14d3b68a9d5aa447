"""The pipeline that runs until stopped, fed through a folder instead of Kafka."""

from __future__ import annotations

import json
import time

from failsight.schemas import TOPIC_RECORD_SCHEMA
from failsight.sources.alert_store import CatalogAlertTable
from failsight.sources.topics import committed_offsets
from failsight.streaming.end_to_end import start_pipeline


def test_pipeline_goes_on_after_a_stop(spark, tmp_path):
    topic, folder = str(tmp_path / "topic"), str(tmp_path / "job")
    table = CatalogAlertTable(spark, "live_alerts", str(tmp_path / "table"))
    for n, address in enumerate(("192.0.2.40", "192.0.2.41")):
        # Made-up failed logins.
        values = [json.dumps({"timestamp": 1704067200 + t, "source_ip": address, "event_type": "LOGIN_FAILED"}) for t in range(3)]
        rows = [(10 * n + i, "network.logs", 0, None, None, v) for i, v in enumerate(values)]
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.mode("append").parquet(topic)
        queries = start_pipeline(spark, spark.readStream.schema(TOPIC_RECORD_SCHEMA).parquet(topic), table, folder)
        try:
            deadline = time.time() + 90
            while table.read().count() <= n and time.time() < deadline:
                time.sleep(1)
        finally:
            for query in queries:
                query.stop()
        assert all(q.exception() is None for q in queries)
    assert sorted((r.source_ip, r.fail_count) for r in table.read().collect()) == [("192.0.2.40", 3), ("192.0.2.41", 3)]


def test_committed_offsets_name_every_partition(spark):
    positions = spark.createDataFrame([("network.logs", 1, 42), ("other", 0, 7)], "topic string, partition int, position long")
    assert json.loads(committed_offsets(positions, "network.logs", 3)) == {"network.logs": {"0": -2, "1": 42, "2": -2}}
