from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest
from failsight.plans import event_topic as et
from tests import reference_json as ref
from tests.oracle import assert_same


def _records(tables_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.sql(f"SELECT record_offset, arrival_ts, value, partition FROM '{tables_dir}/{name}.parquet'").fetchall()


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_land_network_logs_matches_python_reader(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    want = {}
    for off, arr, value, _ in _records(tables_dir, "log_records"):
        reason, fields = ref.parse_event(value)
        if fields is not None:
            want[off] = fields
    got = {r.record_offset: r for r in et.land_network_logs(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for off, f in want.items():
        g = got[off]
        for n in ["timestamp", "port", *ref.TEXT]:
            assert g[n] == f[n], (off, n, g[n], f[n])
        if f["timestamp"] is not None:
            want_time = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(f["timestamp"] * 1e6))
            assert g.event_time == want_time, (off, g.event_time, want_time)
        else:
            assert g.event_time is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rejected_record_summary_matches_python_reader(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    want = Counter()
    for off, arr, value, _ in _records(tables_dir, "log_records"):
        reason, _ = ref.parse_event(value)
        if reason:
            want[(_utc(arr).date(), reason)] += 1
    got = {(r.arrival_date, r.reason): r.records for r in et.rejected_record_summary(spark, tables_dir).collect()}
    assert got == dict(want)


def test_land_is_idempotent_and_quarantines(spark, sf0001, tmp_path):
    folder = str(tmp_path / "landed")
    first = et.land_network_logs(spark, sf0001, folder).count()
    second = et.land_network_logs(spark, sf0001, folder).count()
    assert first == second > 0
    want = {off: reason for off, arr, value, _ in _records(sf0001, "log_records")
            for reason, fields in [ref.parse_event(value)] if fields is None}
    got = {r.record_offset: r.reason for r in et.landed_quarantine(spark, folder).collect()}
    assert got == want and want


def test_consumer_lag_matches_sql(spark, sf001):
    assert_same(et.consumer_lag(spark, sf001), sf001, et.CONSUMER_LAG_SQL)


def test_replay_counts_only_unread_records(spark, sf001, tmp_path):
    # The stored commits sit at the end of the topic, so the test writes its
    # own commit table with a resume point in the middle of partition 0.
    folder = str(tmp_path / "tables")
    spark.read.parquet(f"{sf001}/log_records.parquet").write.parquet(f"{folder}/log_records.parquet")
    offsets = sorted(r[0] for r in _records(sf001, "log_records"))
    resume = offsets[len(offsets) // 2]
    commits = spark.createDataFrame(
        [("detector-group", "network.logs", 0, offsets[10], dt.datetime(2024, 4, 1)),
         ("detector-group", "network.logs", 0, resume, dt.datetime(2024, 4, 2)),
         ("alerts-sink-group", "alerts.security", 0, offsets[-1], dt.datetime(2024, 4, 3))],
        "group_id string, topic string, partition int, committed_offset bigint, commit_ts timestamp")
    commits.write.parquet(f"{folder}/offset_commits.parquet")
    counts = Counter()
    for off, arr, value, part in _records(sf001, "log_records"):
        if off < resume:
            continue
        reason, f = ref.parse_event(value)
        if reason is None and f["event_type"] == "LOGIN_FAILED":
            counts[(int(f["timestamp"] // 60) * 60, f["source_ip"])] += 1
    want = sorted((ws, ws + 60, ip, n) for (ws, ip), n in counts.items() if n >= 3)
    got = sorted(tuple(r) for r in et.replay_from_committed_offsets(spark, folder).collect())
    assert got == want and want


def test_stream_landing_lands_each_record_once(spark, sf0001, tmp_path):
    from failsight.schemas import TOPIC_RECORD_SCHEMA
    from failsight.streaming.landing import land_stream

    topic, folder, checkpoint = (str(tmp_path / n) for n in ("topic", "landed", "checkpoint"))
    records = spark.read.parquet(f"{sf0001}/log_records.parquet")
    first, second = records.randomSplit([0.5, 0.5], seed=1)
    first.write.parquet(topic)
    stream = spark.readStream.schema(TOPIC_RECORD_SCHEMA).parquet(topic)
    land_stream(stream, folder, checkpoint, bounded=True)
    second.write.mode("append").parquet(topic)
    land_stream(stream, folder, checkpoint, bounded=True)
    land_stream(stream, folder, checkpoint, bounded=True)
    want = {off for off, arr, value, _ in _records(sf0001, "log_records") if ref.parse_event(value)[1] is not None}
    got = [r.record_offset for r in spark.read.parquet(folder).where("kind = 'event'").collect()]
    assert sorted(got) == sorted(want)
    quarantined = spark.read.parquet(folder).where("kind = 'quarantine'").count()
    assert quarantined == len(_records(sf0001, "log_records")) - len(want)
