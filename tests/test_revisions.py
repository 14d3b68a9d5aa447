"""Report revisions, alert dating and logins from new networks."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from failsight.plans import behaviour, dating, revisions
from tests.oracle import assert_same


@pytest.fixture
def late(tmp_path):
    # Made up for the test: failures and logins that arrive up to five days late, many in the same minute.
    duckdb.sql(f"""
        COPY (SELECT i AS record_offset, to_timestamp(1.7e9 + t + hash(i, 1) % 6 * 80000) AS arrival_ts, 1.7e9 + t AS timestamp,
                     '10.' || hash(i, 2) % 4 || '.0.1' AS source_ip, 'x' AS dest_ip, ['u', 'v', NULL][1 + CAST(hash(i, 3) % 3 AS BIGINT)] AS "user",
                     CASE WHEN hash(i, 4) % 50 = 0 THEN 'LOGIN_SUCCESS' ELSE 'LOGIN_FAILED' END AS event_type, 'SSH' AS protocol, 22 AS port
              FROM (SELECT i, (hash(i) % 400) * 2500.5 AS t FROM range(5000) r(i))) TO '{tmp_path}/net_events.parquet'""")
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["sf001", "odd", "late"])
def test_revisions(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(revisions.daily_report_revisions(spark, folder), folder, revisions.REPORT_REVISIONS_SQL)


def test_a_later_run_only_adds_revisions(spark, late, tmp_path):
    out, key = str(tmp_path / "out"), lambda rows: sorted(tuple(r) for r in rows)
    early = key(revisions.daily_report_revisions(spark, late, out, until=dt.date(2023, 11, 18)).collect())
    again = key(revisions.daily_report_revisions(spark, late, out, until=dt.date(2023, 11, 18)).collect())
    both = revisions.daily_report_revisions(spark, late, out)
    assert early and again == early and set(early) < set(key(both.collect()))
    assert_same(both, late, revisions.REPORT_REVISIONS_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd", "late"])
def test_new_origin_logins(spark, request, tables):
    folder, learn = request.getfixturevalue(tables), 604800 if tables == "sf001" else 20000
    sql = behaviour.NEW_ORIGIN_LOGINS_SQL.replace("604800", str(learn))
    assert_same(behaviour.new_origin_logins(spark, folder, learn_s=learn), folder, sql, allow_empty=tables == "odd")
