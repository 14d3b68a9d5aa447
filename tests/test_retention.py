from __future__ import annotations

import os

from failsight.plans import retention
from tests.conftest import data_root
from tests.oracle import assert_same


def test_recent_records_stay(spark, odd):
    assert_same(retention.expire_archive(spark, odd), odd, retention.KEPT_RECORDS_SQL)


def test_evidence_stays_and_expiring_twice_changes_nothing(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.1")  # smaller tables hold no evidence
    once = retention.expire_archive(spark, folder, folder=f"{tmp_path}/net_events.parquet")
    assert_same(once, folder, retention.KEPT_RECORDS_SQL)
    assert {r.kept_as for r in once.select("kept_as").distinct().collect()} == {"recent", "evidence"}
    spark.read.parquet(f"{folder}/alerts_security.parquet").write.parquet(f"{tmp_path}/alerts_security.parquet")
    twice = retention.expire_archive(spark, str(tmp_path))
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
