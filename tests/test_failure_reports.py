from __future__ import annotations

import pytest

from failsight.plans import failure_reports as fr
from tests.oracle import assert_same

CASES = [
    (fr.failures_per_ip_daily, fr.DAILY_FAILURES_PER_IP_SQL),
    (fr.top_attacker_ips, fr.TOP_ATTACKER_IPS_SQL),
    (fr.top_attackers_daily, fr.TOP_ATTACKERS_DAILY_SQL),
    (fr.failures_by_protocol_hourly, fr.HOURLY_FAILURES_BY_PROTOCOL_SQL),
    (fr.new_attackers_daily, fr.NEW_ATTACKERS_DAILY_SQL),
    (fr.targeted_users, fr.TARGETED_USERS_SQL),
    (fr.subnet_failure_rollup, fr.SUBNET_FAILURES_SQL),
    (fr.dest_server_pressure, fr.DEST_SERVER_PRESSURE_SQL),
    (fr.failure_rate_trend, fr.FAILURE_RATE_TREND_SQL),
    (fr.attacker_target_matrix, fr.ATTACKER_TARGET_MATRIX_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_failure_report_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_failure_report_on_odd_tables(spark, odd, fn, sql):
    assert_same(fn(spark, odd), odd, sql, allow_empty=True)


def test_top_attackers_daily_shares_ranks(spark, sf001):
    rows = fr.top_attackers_daily(spark, sf001).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.event_date, []).append((r.rank, r.failures))
    for ranks in by_day.values():
        ranks.sort()
        for (r1, f1), (r2, f2) in zip(ranks, ranks[1:]):
            assert (r1 == r2) == (f1 == f2)


def test_unique_archive_setting_skips_dedupe_with_same_results(spark, sf001, tmp_path):
    from failsight.operators.records import UNIQUE_ARCHIVE_SETTING
    from failsight.plans import traffic_reports

    folder = str(tmp_path / "clean")
    clean = traffic_reports.dedupe_net_events(spark, sf001, str(tmp_path / "deduped"))
    clean.write.parquet(f"{folder}/net_events.parquet")
    want = sorted(fr.failures_per_ip_daily(spark, sf001).collect())
    spark.conf.set(UNIQUE_ARCHIVE_SETTING, "true")
    try:
        got = sorted(fr.failures_per_ip_daily(spark, folder).collect())
    finally:
        spark.conf.unset(UNIQUE_ARCHIVE_SETTING)
    assert got == want
