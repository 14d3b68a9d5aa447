"""Blocks and aftermaths equal those found by comparing everything with everything."""

from __future__ import annotations

import duckdb
import pytest

from failsight.plans import impact
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_block_policy(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(impact.block_policy_replay(spark, folder), folder, impact.BLOCK_POLICY_SQL)


@pytest.mark.parametrize("seconds", [1, 59, 90, 600])
def test_blocks_that_end_within_a_minute(spark, sf0001, seconds):
    sql = impact.BLOCK_POLICY_SQL.replace("3600", str(seconds))
    assert_same(impact.block_policy_replay(spark, sf0001, block_s=seconds, bucket_s=120), sf0001, sql)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_breach_aftermath(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(impact.breach_aftermath(spark, folder), folder, impact.BREACH_AFTERMATH_SQL)


def test_aftermath_of_a_busy_address(spark, tmp_path):
    # Made up for the test: few addresses, hosts and accounts, and times that often coincide.
    duckdb.sql(f"""
        COPY (SELECT i AS record_offset, TIMESTAMPTZ '2024-03-01' AS arrival_ts, 1.7e9 + (hash(i) % 4000) * 60.5 AS timestamp,
                     ['a', 'b', NULL][1 + CAST(hash(i, 1) % 3 AS BIGINT)] AS source_ip, ['x', 'y', 'z', NULL][1 + CAST(hash(i, 2) % 4 AS BIGINT)] AS dest_ip,
                     ['u', 'v', NULL][1 + CAST(hash(i, 3) % 3 AS BIGINT)] AS "user",
                     ['LOGIN_FAILED', 'LOGIN_FAILED', 'LOGIN_SUCCESS', 'PORT_SCAN'][1 + CAST(hash(i, 4) % 4 AS BIGINT)] AS event_type,
                     'SSH' AS protocol, 22 AS port
              FROM range(9000) t(i)) TO '{tmp_path}/net_events.parquet'""")
    assert_same(impact.breach_aftermath(spark, str(tmp_path), bucket_s=600), str(tmp_path), impact.BREACH_AFTERMATH_SQL)
    assert_same(impact.block_policy_replay(spark, str(tmp_path)), str(tmp_path), impact.BLOCK_POLICY_SQL)
