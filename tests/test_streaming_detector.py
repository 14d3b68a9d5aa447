from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import duckdb

from failsight.streaming import jobs
from tests import reference_json as ref


def _records(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.sql(f"SELECT record_offset, arrival_ts, value FROM '{tables_dir}/log_records.parquet'").fetchall()


def _usable(tables_dir, need_timestamp=True):
    for off, arr, value in _records(tables_dir):
        reason, f = ref.parse_event(value)
        if reason is None or (not need_timestamp and reason == "bad_timestamp"):
            yield off, arr, value, f


def _ws(seconds, size=60):
    return math.floor(seconds / size) * size


def test_event_time_stream_equals_batch_rule(spark, sf001):
    counts = Counter()
    for off, arr, value, f in _usable(sf001):
        if f["event_type"] == "LOGIN_FAILED":
            micros = round(f["timestamp"] * 1e6)
            counts[(micros // 60_000_000 * 60, f["source_ip"])] += 1
    want = sorted((ws, ws + 60, ip, n, "Brute Force") for (ws, ip), n in counts.items() if n >= 3)
    got = jobs.detect_brute_force_stream(spark, sf001).collect()
    assert sorted((r.window_start, r.window_end, r.source_ip, r.fail_count, r.alert) for r in got) == want
    assert want
    ids = [r.alert_id for r in got]
    assert len(set(ids)) == len(ids) and all(len(i) == 36 for i in ids)


def test_arrival_clock_stream(spark, sf001):
    counts = Counter()
    for off, arr, value, f in _usable(sf001, need_timestamp=False):
        if f["event_type"] == "LOGIN_FAILED":
            t = arr.astimezone(dt.timezone.utc).timestamp()
            counts[(_ws(t), f["source_ip"])] += 1
    want = sorted((ws, ws + 60, ip, n) for (ws, ip), n in counts.items() if n >= 3)
    got = jobs.detect_brute_force_arrival_clock(spark, sf001).collect()
    assert sorted((r.window_start, r.window_end, r.source_ip, r.fail_count) for r in got) == want


def test_sliding_windows(spark, sf001):
    counts = Counter()
    for off, arr, value, f in _usable(sf001):
        if f["event_type"] == "LOGIN_FAILED":
            last = _ws(round(f["timestamp"] * 1e6) / 1e6)
            for k in range(5):
                counts[(last - 60 * k, f["source_ip"])] += 1
    for threshold in (10, 4):
        want = sorted((ws, ws + 300, ip, n) for (ws, ip), n in counts.items() if n >= threshold)
        got = jobs.brute_force_sliding(spark, sf001, threshold=threshold).collect()
        assert sorted(tuple(r) for r in got) == want
    assert want


def test_live_failure_counter(spark, sf001):
    fails = defaultdict(int)
    sources = defaultdict(set)
    for off, arr, value, f in _usable(sf001):
        if f["event_type"] == "LOGIN_FAILED":
            proto = ref.first_object(value).get("protocol")
            proto = proto if isinstance(proto, str) else None
            key = (_ws(round(f["timestamp"] * 1e6) / 1e6), proto)
            fails[key] += 1
            sources[key].add(f["source_ip"])
    def order(x):
        return x[0], x[1] is None, x[1] or ""

    want = sorted(((k[0], k[1], n, len(sources[k])) for k, n in fails.items()), key=order)
    got = jobs.live_failure_counter(spark, sf001).collect()
    assert sorted(((r.minute_start, r.protocol, r.failures, r.sources) for r in got), key=order) == want
    assert any(k[1] is None for k in fails)


def test_stream_reads_tables_stored_as_folders(spark, sf001, tmp_path):
    folder = str(tmp_path / "tables")
    spark.read.parquet(f"{sf001}/log_records.parquet").repartition(3).write.parquet(f"{folder}/log_records.parquet")
    want = sorted(tuple(r) for r in jobs.detect_brute_force_stream(spark, sf001).collect())
    got = sorted(tuple(r) for r in jobs.detect_brute_force_stream(spark, folder).collect())
    assert got == want and want
