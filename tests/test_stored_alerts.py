from __future__ import annotations

import pytest

from failsight.plans import behaviour, scheduler
from failsight.plans import stored_alerts as sa
from tests.oracle import assert_same

CASES = [
    (sa.alert_summary_per_ip, sa.ALERT_SUMMARY_PER_IP_SQL),
    (sa.repeat_offenders, sa.REPEAT_OFFENDERS_SQL),
    (sa.alert_time_series, sa.ALERT_TIME_SERIES_SQL),
    (sa.filter_alerts, sa.FILTER_ALERTS_SQL),
    (sa.alert_table_quality, sa.ALERT_TABLE_QUALITY_SQL),
    (sa.alert_enrichment, sa.ALERT_ENRICHMENT_SQL),
    (sa.alert_reconciliation, sa.ALERT_RECONCILIATION_SQL),
    (scheduler.generator_run_audit, scheduler.GENERATOR_RUN_AUDIT_SQL),
    (scheduler.missed_schedule_slots, scheduler.MISSED_SCHEDULE_SLOTS_SQL),
    (behaviour.attack_sessions, behaviour.ATTACK_SESSIONS_SQL),
    (behaviour.success_after_failures, behaviour.SUCCESS_AFTER_FAILURES_SQL),
    (behaviour.scan_then_brute_force, behaviour.SCAN_THEN_BRUTE_FORCE_SQL),
    (behaviour.returning_attackers, behaviour.RETURNING_ATTACKERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql, allow_empty=fn is sa.alert_table_quality)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_on_odd_tables(spark, odd, fn, sql):
    assert_same(fn(spark, odd), odd, sql, allow_empty=True)


def test_filter_alerts_parameters(spark, sf001):
    base = sa.filter_alerts(spark, sf001, min_count=0).collect()
    ips = sorted({r.source_ip for r in base})[:2]
    starts = sorted(r.window_start for r in base if r.window_start is not None)
    lo, hi = starts[len(starts) // 4], starts[3 * len(starts) // 4]
    got = sa.filter_alerts(spark, sf001, ips=ips, from_ts=lo, to_ts=hi, min_count=4).collect()
    want = [r for r in base if r.source_ip in ips and r.fail_count >= 4 and r.window_start is not None
            and lo <= r.window_start < hi]
    assert sorted(got) == sorted(want)


def test_time_series_coarse_grain(spark, sf001):
    rows = sa.alert_time_series(spark, sf001, grain=3600).collect()
    assert rows and all(r.bucket_start % 3600 == 0 for r in rows)


def test_publish_envelopes_round_trip(spark, sf001):
    import json
    got = sa.publish_alert_envelopes(spark, sf001).collect()
    table = {r.alert_id: r for r in spark.read.parquet(f"{sf001}/alerts_security.parquet").collect()}
    assert len(got) == len(table)
    for r in got:
        env = json.loads(r.envelope)
        row = table[r.alert_id]
        names = [f["field"] for f in env["schema"]["fields"]]
        want = ["alert_id", "alert", "source_ip", "fail_count"]
        if row.window_start is not None:
            want += ["window_start", "window_end"]
        if row.severity is not None:
            want += ["severity"]
        assert names == want and list(env["payload"]) == want
        assert all(env["payload"][n] == row[n] for n in want)


def test_filter_alerts_sql_matches_dataframe_filter(spark, sf001):
    base = sa.filter_alerts(spark, sf001, min_count=0).collect()
    ips = sorted({r.source_ip for r in base})[:3]
    starts = sorted(r.window_start for r in base if r.window_start is not None)
    for kwargs in ({}, {"ips": ips}, {"from_ts": starts[10], "to_ts": starts[-10], "min_count": 4},
                   {"ips": ips, "to_ts": starts[len(starts) // 2]}):
        want = sorted(sa.filter_alerts(spark, sf001, **kwargs).collect())
        got = sorted(sa.filter_alerts_sql(spark, sf001, **kwargs).collect())
        assert got == want, kwargs
