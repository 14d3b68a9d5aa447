"""Column codecs on small made-up rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from failsight.functions.envelope import decode_alert, encode_alert
from failsight.functions.event_json import REASONS, parse_event
from failsight.functions.ids import alert_id

# Made-up alert for the test.
ENVELOPE = ('{"schema":{"type":"struct","fields":[{"type":"string","field":"alert_id"},'
            '{"type":"string","field":"alert"},{"type":"string","field":"source_ip"},'
            '{"type":"int32","field":"fail_count"}]},"payload":{"alert_id":"4479c365-4b2a-53bd-faf5-053009530525",'
            '"alert":"Brute Force","source_ip":"192.0.2.1","fail_count":3}}')


def test_alert_id_and_base_envelope_text(spark):
    row = spark.createDataFrame([("Brute Force", 1704067200, 1704067260, "192.0.2.1", 3)],
                                "alert string, ws bigint, we bigint, ip string, n int").select(
        alert_id("alert", "ws", "we", "ip").alias("id"), "alert", "ip", "n").select(
        "id", encode_alert("id", "alert", "ip", "n", window_start=None, severity=None).alias("env")).first()
    assert row.id == "4479c365-4b2a-53bd-faf5-053009530525"
    assert row.env == ENVELOPE


def test_envelope_round_trip_with_optional_fields(spark):
    rows = [("a", "Brute Force", "192.0.2.1", 3, 1704067200, 1704067260, None),
            ("b", "Brute Force", "", 4, None, None, 5),
            ("c", "brute force", "not-an-ip", 7, 1704067260, None, 2)]
    df = spark.createDataFrame(rows, "alert_id string, alert string, source_ip string, fail_count int, "
                                     "window_start bigint, window_end bigint, severity int")
    out = df.select("*", encode_alert().alias("env")).select("*", decode_alert("env").alias("d")).collect()
    for r in out:
        assert r.d.accepted
        assert (r.d.alert_id, r.d.alert, r.d.source_ip, r.d.fail_count, r.d.window_start, r.d.window_end,
                r.d.severity) == tuple(r[:7])
        names = [f["field"] for f in json.loads(r.env)["schema"]["fields"]]
        assert names[:4] == ["alert_id", "alert", "source_ip", "fail_count"]


def test_envelope_rejections(spark):
    bad = {
        "bare payload": '{"alert_id":"x","alert":"Brute Force","source_ip":"1","fail_count":3}',
        "count as text": ENVELOPE.replace('"fail_count":3', '"fail_count":"3"'),
        "missing field": ENVELOPE.replace(',"fail_count":3', ''),
        "cut off": ENVELOPE[:80],
        "null required": ENVELOPE.replace('"source_ip":"192.0.2.1"', '"source_ip":null'),
        "not struct": ENVELOPE.replace('"type":"struct"', '"type":"map"'),
    }
    df = spark.createDataFrame([(k, v) for k, v in bad.items()], "case string, value string")
    got = {r.case: r.d.accepted for r in df.select("case", decode_alert("value").alias("d")).collect()}
    assert got == {k: False for k in bad}


def test_event_reasons_in_order(spark):
    # Made-up event records, one per rejection reason.
    cases = {
        None: "null_value",
        "{bad": "not_json_object",
        "[1, 2]": "not_json_object",
        "": "not_json_object",
        '{"event_type": "LOGIN_FAILED", "timestamp": 1}': "missing_source_ip",
        '{"source_ip": "a", "timestamp": 1}': "missing_event_type",
        '{"source_ip": "a", "event_type": "X", "timestamp": "2024-01-01"}': "bad_timestamp",
        '{"source_ip": "a", "event_type": "X", "timestamp": 1.5, "port": "x"} tail': None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r.value: r.e.reason for r in df.select("value", parse_event("value").alias("e")).collect()}
    assert got == cases
    assert {v for v in cases.values() if v} <= set(REASONS)


def test_address_kinds_and_networks(spark):
    from failsight.functions.addresses import address_kind, is_ipv4, network_prefix

    # Made-up addresses for the test.
    cases = {None: "null", "": "empty", " 10.0.0.1": "padded", "10.0.0.1\t": "padded", "10.0.0.1": "ipv4",
             "10.0.0.01": "other", "256.1.1.1": "other", "1.2.3": "other", "::1": "ipv6",
             "fe80::1%eth0": "ipv6", "not-an-ip": "other", "+1.2.3.4": "other", "0.0.0.0": "ipv4"}
    df = spark.createDataFrame([(k,) for k in cases], "ip string")
    rows = df.select("ip", address_kind("ip").alias("kind"), is_ipv4("ip").alias("v4"),
                     network_prefix("ip", 24).alias("n24"), network_prefix("ip", 16).alias("n16")).collect()
    assert {r.ip: r.kind for r in rows} == cases
    assert {r.ip for r in rows if r.v4} == {"10.0.0.1", "0.0.0.0"}
    got = {r.ip: (r.n16, r.n24) for r in rows}
    assert got["10.0.0.1"] == ("10.0.0.0/16", "10.0.0.0/24")
    assert all(v == (None, None) for ip, v in got.items() if ip not in ("10.0.0.1", "0.0.0.0"))
