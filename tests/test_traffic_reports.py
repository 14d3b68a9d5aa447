from __future__ import annotations

import json
import math
from collections import defaultdict

import duckdb
import pytest

from failsight.functions.text import canonical_name
from failsight.plans import traffic_reports as tr
from tests.oracle import assert_same

CASES = [
    (tr.traffic_cube, tr.TRAFFIC_CUBE_SQL),
    (tr.ip_activity_span, tr.IP_ACTIVITY_SPAN_SQL),
    (tr.late_event_profile, tr.LATE_EVENT_PROFILE_SQL),
    (tr.event_type_variants, tr.EVENT_TYPE_VARIANTS_SQL),
    (tr.port_protocol_check, tr.PORT_PROTOCOL_CHECK_SQL),
    (tr.invalid_source_ip_report, tr.INVALID_SOURCE_IP_SQL),
    (tr.dedupe_net_events, tr.DEDUPE_NET_EVENTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_traffic_report_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_traffic_report_on_odd_tables(spark, odd, fn, sql):
    assert_same(fn(spark, odd), odd, sql, allow_empty=True)


def _archive_rows(tables_dir):
    con = duckdb.connect()
    return con.sql(f"SELECT DISTINCT ON (record_offset) * FROM '{tables_dir}/net_events.parquet'").fetchall()


def test_user_name_variants_against_brute_force(spark, sf001):
    forms = defaultdict(set)
    counts = defaultdict(lambda: [0, 0])
    for r in _archive_rows(sf001):
        user, etype = r[5], r[6]
        if user is None:
            continue
        forms[canonical_name(user)].add(user)
        counts[user][0] += 1
        counts[user][1] += etype == "LOGIN_FAILED"
    want = sorted((u, c, *counts[u]) for c, us in forms.items() if len(us) > 1 for u in us)
    got = sorted(tuple(r) for r in tr.user_name_variants(spark, sf001).collect())
    assert want and got == want


def test_canonical_name_folds_case_width_and_space():
    # Made-up account names for the test.
    assert canonical_name(" Admin ") == canonical_name("ADMIN") == "admin"
    assert canonical_name("straße") == canonical_name("STRASSE")
    assert canonical_name("ａｄｍｉｎ") == "admin"
    assert canonical_name("é") == canonical_name("é")


def test_encode_events_json_round_trips(spark, sf001):
    rows = {r[0]: r for r in _archive_rows(sf001)}
    got = tr.encode_events_json(spark, sf001).collect()
    assert len(got) == len(rows)
    names = ["timestamp", "source_ip", "dest_ip", "user", "event_type", "protocol", "port"]
    for r in got:
        obj = json.loads(r.value)
        assert list(obj) == names
        src = rows[r.record_offset]
        for i, n in enumerate(names):
            want = src[2 + i]
            if isinstance(want, float):
                assert obj[n] == want or (math.isnan(want) and math.isnan(obj[n]))
            else:
                assert obj[n] == want


def test_dedupe_rerun_adds_no_rows(spark, sf0001, tmp_path):
    out = str(tmp_path / "deduped")
    first = tr.dedupe_net_events(spark, sf0001, out).count()
    second = tr.dedupe_net_events(spark, sf0001, out).count()
    offsets = [r.record_offset for r in spark.read.parquet(out).select("record_offset").collect()]
    assert first == second == len(set(offsets)) > 0
