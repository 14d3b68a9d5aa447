"""Alerts recovered from repaired records, against a plain reader of the same repairs."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime, timezone

import pytest

from failsight.plans import recovery
from failsight.schemas import TOPIC_RECORD_SCHEMA
from failsight.streaming.detector import read_alert_folder
from tests import reference_json as ref

ARRIVAL = datetime(2024, 3, 31, 5, 0, 30, tzinfo=timezone.utc)


def one_object(value):
    """The pairs of the object that ``value`` is or, as an array of one, holds."""
    try:
        found, _ = json.JSONDecoder(object_pairs_hook=lambda pairs: ("object", pairs)).raw_decode(value.lstrip())
    except ValueError:
        return None
    if isinstance(found, list) and len(found) == 1:
        found = found[0]
    return found[1] if isinstance(found, tuple) else None


def repaired(value, arrival):
    """(reason, window, address, event type) of a record after repairs."""
    if value is None:
        return "null_value", None, None, None
    pairs = one_object(value) or one_object(value.replace("'", '"'))
    if pairs is None:
        return ("missing_source_ip" if value.strip() in ("{}", "[{}]") else "not_json_object"), None, None, None
    got = {}
    for name in ("source_ip", "event_type", "timestamp"):
        same = [v for k, v in pairs if k == name]
        other = [v for k, v in pairs if k != name and k.lower() == name]
        got[name] = same[-1] if same and same[-1] is not None else other[-1] if other else None
    for name in ("source_ip", "event_type"):
        if got[name] is None:
            return f"missing_{name}", None, None, None
    at = got["timestamp"]
    if isinstance(at, str) and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", at):
        try:
            at = datetime.fromisoformat(at).timestamp()
        except ValueError:
            at = None
    if isinstance(at, bool) or not isinstance(at, (int, float)):
        at = arrival.timestamp()
    return None, int(at // 60) * 60, str(got["source_ip"]), str(got["event_type"]).strip().upper()


def expected(rows):
    after, before = Counter(), Counter()
    for r in rows:
        reason, window, ip, kind = repaired(r.value, r.arrival_ts.astimezone(timezone.utc))
        if reason is None and kind == "LOGIN_FAILED":
            after[window, ip] += 1
        reason, f = ref.parse_event(r.value)
        if reason is None and f["event_type"] == "LOGIN_FAILED":
            before[int(f["timestamp"] // 60) * 60, f["source_ip"]] += 1
    return {key: (n, before[key]) for key, n in after.items() if n >= 3 and n > before[key]}


def check(spark, tables_dir, folder):
    rows = spark.read.parquet(f"{tables_dir}/log_records.parquet").collect()
    want = expected(rows)
    rejects = Counter(reason for r in rows if (reason := repaired(r.value, r.arrival_ts)[0]))
    for _ in range(2):  # the second run publishes and rejects nothing new
        found = recovery.recover_missed_alerts(spark, tables_dir, folder=folder).collect()
        assert {(r.window_start, r.source_ip): (r.fail_count, r.counted_before) for r in found} == want
        assert len(found) == len(want)
        sent = read_alert_folder(spark, f"{folder}/alert_topic").collect()
        assert sorted((r.window_start, r.source_ip, r.fail_count) for r in sent) == sorted(
            (*key, n) for key, (n, before) in want.items() if before < 3)
        assert Counter(r.reason for r in spark.read.parquet(f"{folder}/quarantine").collect()) == rejects
    return want


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_stored_topics(spark, request, tmp_path, name):
    assert check(spark, request.getfixturevalue(name), str(tmp_path))


def test_each_repair(spark, tmp_path):
    # Made up for the test: every kind of damage, at 05:00 on one day.
    good = '{"source_ip": "%s", "event_type": "LOGIN_FAILED", "timestamp": 1711861201.5}'
    damaged = [
        "[%s]", "[%s] tail", "[%s, 1]", "[[%s]]", '{"source_ip": null, "Source_IP": "b", "SOURCE_ip": "%s", "event_type": "login_failed ", "timestamp": 1711861202}',
        "{'source_ip': '%s', 'event_type': 'LOGIN_FAILED', 'timestamp': 1711861203}", "[{'source_ip': '%s', 'event_type': 'LOGIN_FAILED'}]",
        '{"source_ip": "%s", "Event_Type": "\\tLogin_Failed", "TIMESTAMP": 1711861204}', '{"source_ip": "%s", "event_type": "LOGIN_FAILED", "timestamp": "2024-03-31T05:00:07Z"}',
        '{"source_ip": "%s", "event_type": "LOGIN_FAILED", "timestamp": "2024-02-31T05:00:07Z"}', '{"source_ip": "%s", "event_type": "LOGIN_FAILED", "timestamp": "1711000000", "Timestamp": 5}',
        '{"source_ip": "%s", "event_type": "LOGIN_FAILED", "timestamp": null, "Timestamp": "2024-03-31T05:00:08Z"}', '{"source_ip": "%s", "event_type": "LOGIN_FAILED", "Timestamp": "soon"}',
        '{"source_ip": "%s", "event_type": null}', '{"event_type": "LOGIN_FAILED", "user": "%s"}', '{"source_ip": "%s", "event_type": "LOGIN_FAILED", "timestamp": true}',
    ]
    values = [None, "", "null", "[]", "[null]", "{}", "5"]
    for n, text in enumerate(damaged):
        # Two sound failures, so that a repaired third one makes an alert.
        values += [good % f"10.0.0.{n}"] * 2 + [(text % (good % f"10.0.0.{n}")) if text.startswith("[%") or text == "[[%s]]" else text % f"10.0.0.{n}"]
    values += [good % "full"] * 4 + ['{"source_ip": "full", "event_type": "LOGIN_FAILED"}'] + [good % "sound"] * 5
    spark.createDataFrame([(i, "network.logs", 0, None, ARRIVAL, v) for i, v in enumerate(values)], TOPIC_RECORD_SCHEMA).write.parquet(
        f"{tmp_path}/log_records.parquet")
    want = check(spark, str(tmp_path), str(tmp_path / "job"))
    beyond = {2, 3, 13, 14}
    assert want == {(1711861200, f"10.0.0.{n}"): (3, 2) for n in range(len(damaged)) if n not in beyond} | {(1711861200, "full"): (5, 4)}
