from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import duckdb

from failsight.plans import backfill, detection, watermark_report
from failsight.streaming import end_to_end, retries
from failsight.streaming.alert_sink import table_from_snapshot
from tests import reference_json as ref

COLUMNS = ["alert_id", "alert", "source_ip", "fail_count", "window_start", "window_end", "severity"]


def _rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.sql(sql.format(d=tables_dir)).fetchall()


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_end_to_end_appends_stream_alerts(spark, sf001):
    stored = _rows(sf001, "SELECT " + ", ".join(COLUMNS) + " FROM '{d}/alerts_security.parquet'")
    counts = Counter()
    for off, value in _rows(sf001, "SELECT record_offset, value FROM '{d}/log_records.parquet'"):
        reason, f = ref.parse_event(value)
        if reason is None and f["event_type"] == "LOGIN_FAILED":
            counts[(round(f["timestamp"] * 1e6) // 60_000_000 * 60, f["source_ip"])] += 1
    new = sorted((ip, n, ws, ws + 60) for (ws, ip), n in counts.items() if n >= 3)
    got = end_to_end.end_to_end_detect_and_store(spark, sf001).collect()
    ids = {r[0] for r in stored}
    assert sorted(tuple(r[c] for c in COLUMNS) for r in got if r.alert_id in ids) == sorted(tuple(r) for r in stored)
    added = [r for r in got if r.alert_id not in ids]
    assert sorted((r.source_ip, r.fail_count, r.window_start, r.window_end) for r in added) == new and new
    assert all(r.alert == "Brute Force" and r.severity is None and len(r.alert_id) == 36 for r in added)
    assert len({r.alert_id for r in got}) == len(got)


def test_backfill_merges_and_is_idempotent(spark, sf001):
    stored = [dict(zip(COLUMNS, r)) for r in
              _rows(sf001, "SELECT " + ", ".join(COLUMNS) + " FROM '{d}/alerts_security.parquet'")]
    detected = {(r.source_ip, r.window_start): r for r in detection.detect_brute_force_history(spark, sf001).collect()}
    table = table_from_snapshot(spark, sf001, "backfill_test")
    # Made-up stored rows for two detected windows, with wrong counts and a
    # missing window end, so the merge has rows to update.
    picks = sorted(detected)[:2]
    extra = [dict(alert_id=f"00000000-0000-0000-0000-00000000000{i}", alert="Brute Force", source_ip=ip,
                  fail_count=99, window_start=ws, window_end=None, severity=5) for i, (ip, ws) in enumerate(picks)]
    spark.createDataFrame([tuple(e[c] for c in COLUMNS) for e in extra],
                          "alert_id string, alert string, source_ip string, fail_count int, window_start bigint, "
                          "window_end bigint, severity int").write.insertInto(table.name)
    stored += extra
    first = backfill.backfill_alerts_from_archive(spark, sf001, table=table).collect()
    want = []
    for s in stored:
        d = detected.get((s["source_ip"], s["window_start"])) if s["window_start"] is not None else None
        if d is not None:
            s = dict(s, fail_count=d.fail_count, window_end=d.window_end)
        want.append(tuple(s[c] for c in COLUMNS))
    stored_ids = {s["alert_id"] for s in stored}
    stored_keys = {(s["source_ip"], s["window_start"]) for s in stored}
    new = [d for k, d in detected.items() if k not in stored_keys]
    assert sorted(tuple(r[c] for c in COLUMNS) for r in first if r.alert_id in stored_ids) == sorted(want)
    got_new = [r for r in first if r.alert_id not in stored_ids]
    assert sorted((r.source_ip, r.window_start, r.fail_count, r.window_end) for r in got_new) == \
        sorted((d.source_ip, d.window_start, d.fail_count, d.window_end) for d in new)
    assert new and all(r.severity is None and r.alert == "Brute Force" for r in got_new)
    updated = {r.alert_id: r for r in first}
    assert all(updated[e["alert_id"]].severity == 5 and updated[e["alert_id"]].fail_count != 99 for e in extra)
    second = backfill.backfill_alerts_from_archive(spark, sf001, table=table).collect()
    assert sorted(tuple(r) for r in second) == sorted(tuple(r) for r in first)


def _first_deliveries(tables_dir):
    first = {}
    for off, arr, value in sorted(_rows(tables_dir, "SELECT record_offset, arrival_ts, value FROM '{d}/alert_messages.parquet'")):
        ok, vals = ref.decode_envelope(value)
        if ok and vals["alert_id"] not in first:
            first[vals["alert_id"]] = (vals, _utc(arr))
    return first


def test_stream_payload_dedup(spark, sf001):
    last = {}
    keep = []
    for off, part, arr, value in sorted(_rows(sf001, "SELECT record_offset, partition, arrival_ts, value "
                                                      "FROM '{d}/log_records.parquet' WHERE value IS NOT NULL")):
        t = _utc(arr)
        prev = last.get((part, value))
        if prev is None or (t - prev).total_seconds() > 600:
            keep.append(off)
        last[(part, value)] = t
    got = sorted(r.record_offset for r in retries.stream_payload_dedup(spark, sf001).collect())
    total = _rows(sf001, "SELECT count(*) FROM '{d}/log_records.parquet' WHERE value IS NOT NULL")[0][0]
    assert got == keep and len(keep) < total


def test_watermark_dropped_rows(spark, sf001):
    recs = []
    for off, part, arr, value in _rows(sf001, "SELECT record_offset, partition, arrival_ts, value FROM '{d}/log_records.parquet'"):
        reason, f = ref.parse_event(value)
        if reason is None:
            recs.append((_utc(arr), part, off, f))
    recs.sort(key=lambda r: (r[0], r[1], r[2]))
    wm = None
    dropped = {}
    windows = defaultdict(lambda: [0, 0])
    for arr, part, off, f in recs:
        if f["event_type"] == "LOGIN_FAILED":
            ws = math.floor(f["timestamp"] / 60) * 60
            late = wm is not None and ws + 60 <= wm
            windows[(ws, f["source_ip"])][0] += 1
            windows[(ws, f["source_ip"])][1] += not late
            if late:
                dropped[off] = (ws, f["source_ip"])
        wm = f["timestamp"] if wm is None else max(wm, f["timestamp"])
    got = {r.record_offset: r for r in watermark_report.watermark_dropped_rows(spark, sf001).collect()}
    assert set(got) == set(dropped) and dropped
    for off, key in dropped.items():
        full, on_time = windows[key]
        assert (got[off].all_failures, got[off].on_time) == (full, on_time)
