from __future__ import annotations

import pytest

from failsight.plans import detection
from tests.oracle import assert_same


def test_brute_force_history_matches_sql(spark, sf001):
    df = detection.detect_brute_force_history(spark, sf001)
    assert df.columns == ["window_start", "window_end", "source_ip", "fail_count", "alert", "alert_id"]
    assert_same(df, sf001, detection.BRUTE_FORCE_WINDOWS_SQL)
    ids = [r.alert_id for r in df.select("alert_id").collect()]
    assert len(set(ids)) == len(ids) and all(len(i) == 36 for i in ids)


@pytest.mark.parametrize("fn,sql", [
    (detection.port_scan_detection, detection.PORT_SCAN_WINDOWS_SQL),
    (detection.password_spray_detection, detection.PASSWORD_SPRAY_SQL),
    (detection.distributed_attack_per_user, detection.DISTRIBUTED_ATTACK_SQL),
    (detection.credential_stuffing_detection, detection.CREDENTIAL_STUFFING_SQL),
    (detection.scanned_hosts_hourly, detection.SCANNED_HOSTS_HOURLY_SQL),
])
def test_window_rules_match_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def test_brute_force_on_odd_tables(spark, odd):
    assert_same(detection.detect_brute_force_history(spark, odd), odd, detection.BRUTE_FORCE_WINDOWS_SQL,
                allow_empty=True)
