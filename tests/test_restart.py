"""Streams that stop and go on give what one long run gives."""

from __future__ import annotations

from collections import Counter

import duckdb
from pyspark.sql import functions as F

from failsight.schemas import TOPIC_RECORD_SCHEMA
from failsight.streaming import alert_sink, restart, traffic
from failsight.streaming.end_to_end import end_to_end_detect_and_store
from tests import reference_json as ref
from tests.test_alert_sink import COLUMNS, _expected_table


def windows(records):
    """Failures per window and address of ``(record, value)`` pairs, as lists of records."""
    found = {}
    for record, value in records:
        reason, f = ref.parse_event(value)
        if reason is None and f["event_type"] == "LOGIN_FAILED":
            found.setdefault((int(f["timestamp"] // 60) * 60, f["source_ip"]), []).append(record)
    return found


def test_detector_restart(spark, sf001, tmp_path):
    con = duckdb.connect()
    # Made up for the test: a second partition without a commit, and a stop in the middle of the first.
    con.execute(f"CREATE TABLE r AS SELECT * REPLACE (CAST(record_offset % 5 = 0 AS INT) AS partition) FROM '{sf001}/log_records.parquet'")
    [(stop,)] = con.sql("SELECT CAST(median(record_offset) AS BIGINT) FROM r").fetchall()
    con.execute(f"COPY r TO '{tmp_path}/log_records.parquet'")
    con.execute(f"""COPY (SELECT * FROM (VALUES ('detector-group', 'network.logs', 0, {stop}::BIGINT, TIMESTAMPTZ '2024-04-01'),
        ('detector-group', 'network.logs', 0, {stop + 9}::BIGINT, TIMESTAMPTZ '2024-04-01'), ('detector-group', 'alerts.security', 0, 1::BIGINT, TIMESTAMPTZ '2024-01-01'),
        ('detector-group', 'network.logs', 0, 5::BIGINT, TIMESTAMPTZ '2024-04-02')) t(group_id, topic, partition, committed_offset, commit_ts))
        TO '{tmp_path}/offset_commits.parquet'""")
    records = con.sql("SELECT partition = 0 AND record_offset < " + str(stop) + ", value FROM r").fetchall()
    want = sorted((*key, len(seen), sum(seen)) for key, seen in windows(records).items() if len(seen) > 2)
    for _ in range(2):  # the second call finds nothing new
        rows = restart.detector_restart(spark, str(tmp_path), folder=str(tmp_path / "job")).collect()
        assert sorted((r.window_start, r.source_ip, r.fail_count, r.read_before) for r in rows) == want
        assert len({r.alert_id for r in rows}) == len(rows) and all(r.window_end == r.window_start + 60 for r in rows)
    assert any(0 < before < n for *_, n, before in want)
    assert not (tmp_path / "job" / "checkpoints" / "counts" / "state").exists()  # nothing that grows with the stream's age
    published = spark.read.parquet(str(tmp_path / "job" / "alert_topic"))
    assert published.count() == published.select("alert_id").distinct().count() == len(want)


def copy_part(tables_dir, name, folder, part):
    """Add the rows for which ``part`` holds to a table that grows file by file."""
    duckdb.sql(f"COPY (SELECT * FROM '{tables_dir}/{name}.parquet' WHERE {part}) TO '{folder}/{name}.parquet/{abs(hash(part))}.parquet'")


def test_traffic_goes_on_after_a_stop(spark, sf001, tmp_path):
    (tmp_path / "dag_runs.parquet").mkdir()
    for n, part in enumerate(("epoch(logical_ts) % 20 = 0", "epoch(logical_ts) % 20 <> 0")):
        copy_part(sf001, "dag_runs", tmp_path, part)
        rows = traffic.generated_traffic_to_alerts(spark, str(tmp_path), folder=str(tmp_path / "job")).collect()
        runs = duckdb.sql(f"SELECT run_id FROM '{tmp_path}/dag_runs.parquet/*.parquet' WHERE state = 'success' AND start_ts <= end_ts").fetchall()
        assert Counter(r.run_id for r in rows if r.event_type != "LOGIN_FAILED") == {run: 10 for run, in runs}
        groups = {}
        for r in rows:
            if r.event_type == "LOGIN_FAILED":
                groups.setdefault((r.source_ip, r.timestamp // 60), []).append((r.alert_id, r.fail_count))
            else:
                assert r.alert_id is None and r.fail_count is None
        alerts = {key: found for key, found in groups.items() if len(found) > 2}
        assert all(set(found) == {(None, None)} for key, found in groups.items() if key not in alerts)
        assert all(len(set(found)) == 1 and found[0][1] == len(found) for found in alerts.values())
        assert len({found[0][0] for found in alerts.values()}) == len(alerts) > 0
    table, found = alert_sink.table_in(spark, str(tmp_path / "job"))
    assert found and table.read().count() == len(alerts)
    assert spark.table(f"{table.name}_chart").agg(F.sum("failures")).first()[0] == sum(map(len, alerts.values()))
    at_once = traffic.generated_traffic_to_alerts(spark, sf001).collect()
    assert sorted(map(str, at_once)) == sorted(map(str, rows))  # the same seed, so the same events and alerts


def test_sink_reads_new_messages_only(spark, sf001, tmp_path):
    (tmp_path / "alert_messages.parquet").mkdir()
    duckdb.sql(f"COPY (FROM '{sf001}/alerts_security.parquet') TO '{tmp_path}/alerts_security.parquet'")
    [(middle,)] = duckdb.sql(f"SELECT CAST(median(record_offset) AS BIGINT) FROM '{sf001}/alert_messages.parquet'").fetchall()
    for part in (f"record_offset < {middle}", f"record_offset >= {middle}"):
        copy_part(sf001, "alert_messages", tmp_path, part)
        rows = alert_sink.sink_alerts_to_table(spark, str(tmp_path), folder=str(tmp_path / "job")).collect()
        name = alert_sink.table_in(spark, str(tmp_path / "job"))[0].name
        spark.sql(f"DROP TABLE {name}")  # the next session's catalog may not know it; its files stay
    _, want = _expected_table(sf001)
    assert {r.alert_id: tuple(r[c] for c in COLUMNS) for r in rows} == want
    progress = spark.read.text(str(tmp_path / "job" / "checkpoints" / "sink" / "sources" / "0"))
    assert progress.where("value LIKE '%path%'").count() == 2


def test_late_failures_count_in_the_stored_alert(spark, tmp_path):
    # Made up for the test: four failures, two more in the same minute after a restart.
    duckdb.sql(f"""COPY (SELECT 'x' AS alert_id, 'Brute Force' AS alert, 'a' AS source_ip, 3::INT AS fail_count, NULL::BIGINT AS window_start,
                         NULL::BIGINT AS window_end, NULL::INT AS severity) TO '{tmp_path}/alerts_security.parquet'""")
    for first, n in ((0, 4), (4, 2)):
        rows = [(i, "network.logs", 0, None, None, f'{{"source_ip": "b", "event_type": "LOGIN_FAILED", "timestamp": {60 + i}}}') for i in range(first, first + n)]
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.mode("append").parquet(str(tmp_path / "log_records.parquet"))
        found = end_to_end_detect_and_store(spark, str(tmp_path), folder=str(tmp_path / "job"))
        assert sorted((r.source_ip, r.fail_count) for r in found.collect()) == [("a", 3), ("b", first + n)]
