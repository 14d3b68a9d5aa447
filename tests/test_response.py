"""Rule settings and blocked networks equal those found by comparing everything with everything."""

from __future__ import annotations

import ipaddress

import duckdb
import pytest

from failsight.plans import response
from tests.oracle import assert_same


@pytest.fixture
def crowded(tmp_path):
    # Made up for the test: attackers and users share few networks, and times often coincide.
    duckdb.sql(f"""
        COPY (SELECT i AS record_offset, TIMESTAMPTZ '2024-03-01' AS arrival_ts, 1.7e9 + (hash(i) % 90) * 30.5 AS timestamp,
                     '10.0.' || (hash(i, 1) % 3) || '.' || (hash(i, 2) % 5 * 40 + hash(i, 3) % 9) AS source_ip, 'x' AS dest_ip, 'u' AS "user",
                     CASE WHEN hash(i, 4) % 40 = 0 OR hash(i, 3) % 9 = 7 THEN 'LOGIN_SUCCESS' ELSE 'LOGIN_FAILED' END AS event_type, 'SSH' AS protocol, 22 AS port
              FROM range(6000) t(i)) TO '{tmp_path}/net_events.parquet'""")
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["sf0001", "odd", "crowded"])
def test_rule_backtest(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(response.detection_rule_backtest(spark, folder), folder, response.RULE_BACKTEST_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd", "crowded"])
def test_blocklist(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(response.firewall_blocklist(spark, folder), folder, response.BLOCKLIST_SQL)


@pytest.mark.parametrize("prefix", [0, 16, 32])
def test_blocklist_covers_each_attacker_once_and_no_user(spark, crowded, tmp_path, prefix):
    out = str(tmp_path / "out")
    rows = response.firewall_blocklist(spark, crowded, min_prefix=prefix, folder=out).collect()
    networks = [ipaddress.ip_network(r.network) for r in rows]
    assert sorted(r.value for r in spark.read.text(f"{out}/blocklist").collect()) == sorted(r.network for r in rows)
    attackers = {r[0] for r in duckdb.sql(f"""SELECT source_ip FROM '{crowded}/net_events.parquet' WHERE event_type = 'LOGIN_FAILED'
                                              GROUP BY source_ip, floor(timestamp / 60) HAVING count(*) >= 3""").fetchall()}
    users = {r[0] for r in duckdb.sql(f"SELECT source_ip FROM '{crowded}/net_events.parquet' WHERE event_type = 'LOGIN_SUCCESS'").fetchall()}
    held = lambda ip: sum(ipaddress.ip_address(ip) in n for n in networks)
    assert attackers and all(held(ip) == 1 for ip in attackers)
    assert not any(held(ip) for ip in users - attackers)
    assert all(n.prefixlen >= prefix for n in networks)
