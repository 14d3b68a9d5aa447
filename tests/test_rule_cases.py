"""The brute-force rule on small hand-made inputs, batch and streaming."""

from __future__ import annotations

import json

from failsight.plans import detection
from failsight.schemas import NET_EVENTS_SCHEMA

T0 = 1704067200  # 2024-01-01 00:00:00 UTC

# Made-up events for the test: (source_ip, event_type, seconds after T0).
CASES = [
    *[("192.0.2.1", "LOGIN_FAILED", t) for t in (1, 2, 3)],
    *[("192.0.2.2", "LOGIN_FAILED", t) for t in (1, 2)],
    *[("192.0.2.3", "LOGIN_FAILED", t) for t in (1, 2, 3, 4, 5)],
    *[("192.0.2.4", "LOGIN_FAILED", t) for t in (58, 59, 60, 61)],
    *[("192.0.2.5", "LOGIN_FAILED", t) for t in (0, 30, 59.999999, 60)],
    *[("192.0.2.6", "LOGIN_FAILED", t) for t in (1, 2, 3, 61, 62, 63, 64)],
    *[("192.0.2.7", "LOGIN_FAILED", t) for t in (5, 5, 5)],
    *[("192.0.2.8", "LOGIN_FAILED", t) for t in (1, 2, 4)], ("192.0.2.8", "LOGIN_SUCCESS", 3),
    *[("192.0.2.9", "LOGIN_FAILED", t) for t in (1, 2)], ("192.0.2.9", "login_failed", 3),
    *[("192.0.2.10", "PORT_SCAN", t) for t in (1, 2, 3)],
    *[("not-an-ip", "LOGIN_FAILED", t) for t in (1, 2, 3)],
    *[(" 192.0.2.11", "LOGIN_FAILED", t) for t in (1, 2)], ("192.0.2.11", "LOGIN_FAILED", 3),
    *[(None, "LOGIN_FAILED", t) for t in (1, 2, 3)],
    ("LOGIN_FAILED ", "LOGIN_FAILED ", 1),
]

EXPECTED = {
    (T0, "192.0.2.1", 3), (T0, "192.0.2.3", 5), (T0, "192.0.2.5", 3), (T0, "192.0.2.6", 3),
    (T0 + 60, "192.0.2.6", 4), (T0, "192.0.2.7", 3), (T0, "192.0.2.8", 3), (T0, "not-an-ip", 3),
}


def _net_events(spark, folder, copies_of=("192.0.2.2",)):
    rows = []
    offset = 100
    for i, (ip, etype, t) in enumerate(CASES):
        row = (offset + i, None, float(T0 + t), ip, "198.51.100.7", f"user{i % 3}", etype, "SSH", 22)
        rows.append(row)
        if ip in copies_of:
            rows.append(row)  # a landing copy: same record, counted once
    rows.append((999, None, None, "192.0.2.12", None, None, "LOGIN_FAILED", None, None))
    spark.createDataFrame(rows, NET_EVENTS_SCHEMA).write.parquet(f"{folder}/net_events.parquet")


def test_batch_rule_cases(spark, tmp_path):
    folder = str(tmp_path)
    _net_events(spark, folder)
    got = {(r.window_start, r.source_ip, r.fail_count) for r in detection.detect_brute_force_history(spark, folder).collect()}
    assert got == EXPECTED


def _record(offset, ip, etype, t, **extra):
    obj = {"timestamp": T0 + t, "source_ip": ip, "dest_ip": "198.51.100.7", "user": "u",
           "event_type": etype, "protocol": "SSH", "port": 22, **extra}
    return (offset, "network.logs", 0, "network.logs", None, json.dumps(obj))
