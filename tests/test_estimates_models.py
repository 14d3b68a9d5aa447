from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from failsight.plans import estimates, models, traffic_generator
from tests.oracle import assert_same, duck


def _exact(tables_dir, sql):
    return duck(tables_dir).sql(sql).fetchall()


def test_approx_distinct_sources_within_bounds(spark, sf001):
    exact = {(h.replace(tzinfo=None), t): (n, d) for h, t, n, d in _exact(sf001, """
        SELECT to_timestamp(floor(timestamp / 3600) * 3600) AT TIME ZONE 'UTC', event_type, count(*),
               count(DISTINCT source_ip)
        FROM (SELECT DISTINCT ON (record_offset) * FROM net_events)
        WHERE timestamp IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2""")}
    got = estimates.approx_distinct_sources_hourly(spark, sf001).collect()
    assert len(got) == len(exact)
    close = 0
    for r in got:
        n, d = exact[(r.hour_start, r.event_type)]
        assert r.events == n
        close += abs(r.approx_sources - d) <= 0.05 * d
    assert close >= 0.95 * len(got)


def test_approx_targets_within_bounds(spark, sf001):
    exact = {ip: (n, t, u) for ip, n, t, u in _exact(sf001, """
        SELECT source_ip, count(*), count(DISTINCT dest_ip), count(DISTINCT "user")
        FROM (SELECT DISTINCT ON (record_offset) * FROM net_events)
        WHERE event_type = 'LOGIN_FAILED' AND source_ip IS NOT NULL GROUP BY 1""")}
    got = estimates.approx_distinct_targets_per_attacker(spark, sf001).collect()
    assert {r.source_ip for r in got} == set(exact)
    ok_t = ok_u = 0
    for r in got:
        n, t, u = exact[r.source_ip]
        assert r.failures == n
        ok_t += abs(r.approx_targets - t) <= 0.05 * t and (t == 0 or r.approx_targets >= 1)
        ok_u += abs(r.approx_users - u) <= 0.05 * u and (u == 0 or r.approx_users >= 1)
    assert ok_t >= 0.95 * len(got) and ok_u >= 0.95 * len(got)


def test_window_quantiles_rank_error(spark, sf001):
    per_day = defaultdict(list)
    for d, n in _exact(sf001, """
        SELECT CAST(to_timestamp(floor(ws / 86400) * 86400) AS DATE), n FROM (
          SELECT floor(timestamp / 60) * 60 AS ws, source_ip, count(*) AS n
          FROM (SELECT DISTINCT ON (record_offset) * FROM net_events)
          WHERE event_type = 'LOGIN_FAILED' AND source_ip IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2)"""):
        per_day[d].append(n)
    got = {r.event_date: r for r in estimates.approx_window_count_quantiles(spark, sf001).collect()}
    assert set(got) == set(per_day)
    for d, counts in per_day.items():
        counts.sort()
        r = got[d]
        assert r.windows == len(counts) and r.max == counts[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = q * len(counts)
            lo = sum(c < v for c in counts)
            hi = sum(c <= v for c in counts)
            assert lo - 0.01 * len(counts) - 1 <= target <= hi + 0.01 * len(counts) + 1


def test_heavy_hitters_match_sql(spark, sf001):
    assert_same(estimates.heavy_hitter_sources(spark, sf001), sf001, estimates.HEAVY_HITTERS_SQL)


def test_frequent_values_keep_their_error(spark):
    draw = random.Random(4)
    # Shares fall from 4 % to nothing, among more values than the sketch has room for.
    values = [str(v) for v in range(1, 61) for _ in range(4000 // v)] + [f"rare {n}" for n in range(80_000)]
    draw.shuffle(values)
    exact, total = Counter(values), len(values)
    for phi, error in ((0.01, 0.001), (0.004, 0.002)):
        rows = spark.createDataFrame([(v,) for v in values], "v string").repartition(5)
        found = {r.v: r.estimate for r in estimates.frequent_values(rows, "v", phi, error).collect()}
        assert {v for v, n in exact.items() if n >= phi * total} <= found.keys()
        assert all(exact[v] <= n <= exact[v] + error * total and exact[v] >= (phi - error) * total for v, n in found.items())
    assert estimates.frequent_values(rows.limit(0), "v", 0.01, 0.001).count() == 0


def test_sample_is_stratified_reproducible_and_unchanged(spark, sf001):
    a = estimates.sampled_event_profile(spark, sf001, fraction=0.1, seed=3)
    b = estimates.sampled_event_profile(spark, sf001, fraction=0.1, seed=3).repartition(7)
    rows_a, rows_b = sorted(a.collect()), sorted(b.collect())
    assert rows_a == rows_b
    strata = Counter(t for (t,) in _exact(sf001, "SELECT event_type FROM (SELECT DISTINCT ON (record_offset) * FROM net_events)"))
    kept = Counter(r.event_type for r in rows_a)
    for t, n in strata.items():
        assert abs(kept[t] - 0.1 * n) <= 4 * math.sqrt(0.1 * n * 0.9) + 1
    offsets = [r.record_offset for r in rows_a]
    assert len(offsets) == len(set(offsets))
    archive = {r[0]: r for r in duckdb.connect().sql(
        f"SELECT DISTINCT ON (record_offset) * FROM '{sf001}/net_events.parquet'").fetchall()}
    for r in rows_a[:200]:
        src = archive[r.record_offset]
        assert (r.timestamp, r.source_ip, r.user, r.event_type, r.port) == (src[2], src[3], src[5], src[6], src[8])


def _components(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = defaultdict(list)
    for ip, user, day in links:
        by_group[(user, day)].append(ip)
        find(ip)
    for ips in by_group.values():
        for ip in ips[1:]:
            a, b = find(ips[0]), find(ip)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for ip in parent:
        members[find(ip)].append(ip)
    return {ip: (min(m, key=lambda s: s.encode()), len(m)) for m in members.values() for ip in m}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_campaign_components_match_union_find(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    want = _components(_exact(tables_dir, models.CAMPAIGN_LINKS_SQL))
    got = {r.source_ip: (r.campaign_id, r.campaign_size) for r in
           models.attack_campaign_components(spark, tables_dir).collect()}
    assert got == want
    if folder == "sf001":
        assert any(size > 1 for _, size in got.values())


def test_behaviour_clusters_cover_every_source(spark, sf001):
    got = models.ip_behavior_clusters(spark, sf001).collect()
    sources = {ip for (ip,) in _exact(sf001, "SELECT DISTINCT source_ip FROM net_events WHERE source_ip IS NOT NULL")}
    assert {r.source_ip for r in got} == sources
    assert all(0 <= r.cluster < 5 and r.distance >= 0 for r in got)
    assert 0 < sum(r.is_outlier for r in got) < len(got)


def test_surge_model_covers_every_hour(spark, sf001):
    got = models.failure_surge_model(spark, sf001).collect()
    hours = sorted(r.hour_start for r in got)
    assert all((b - a).total_seconds() == 3600 for a, b in zip(hours, hours[1:]))
    total = _exact(sf001, """SELECT count(*) FROM (SELECT DISTINCT ON (record_offset) * FROM net_events)
                             WHERE event_type = 'LOGIN_FAILED' AND timestamp IS NOT NULL""")[0][0]
    assert sum(r.failures for r in got) == total
    assert any(r.is_surge for r in got)


def test_generator_laws(spark, sf001):
    runs = {r[0]: r for r in _exact(sf001, "SELECT run_id, start_ts, end_ts FROM dag_runs WHERE state = 'success'")}
    events = traffic_generator.generate_network_traffic(spark, sf001, seed=11).collect()
    per_run = defaultdict(list)
    for e in events:
        per_run[e.run_id].append(e)
    assert set(per_run) == set(runs)
    ports = traffic_generator.PROTOCOL_PORTS
    for run_id, evs in per_run.items():
        normal = [e for e in evs if e.event_type != "LOGIN_FAILED"]
        fails = [e for e in evs if e.event_type == "LOGIN_FAILED"]
        assert len(normal) == 10 and 0 <= len(fails) <= 10
        assert len({e.source_ip for e in fails}) <= 3
        assert all(e.protocol in ("SSH", "FTP", "RDP") for e in fails)
        assert all(e.port == ports[e.protocol] for e in evs)
        _, start, end = runs[run_id]
        assert all(start.timestamp() - 1e-6 <= e.timestamp <= end.timestamp() + 1e-6 for e in evs)
    again = traffic_generator.generate_network_traffic(spark, sf001, seed=11).collect()
    assert sorted(again) == sorted(events)


def test_generator_proportions_over_many_runs(spark):
    runs = spark.range(2000).selectExpr("concat('run-', id) AS run_id",
                                        "timestamp'2024-03-01 00:00:00' + make_interval(0,0,0,0,0,0,id*10) AS start_ts",
                                        "timestamp'2024-03-01 00:00:05' + make_interval(0,0,0,0,0,0,id*10) AS end_ts")
    ev = traffic_generator.generated_events(runs, seed=5)
    fails = ev.where("event_type = 'LOGIN_FAILED'").count()
    assert abs(fails / 2000 - 5) <= 0.25
    types = Counter(r.event_type for r in ev.where("event_type <> 'LOGIN_FAILED'").select("event_type").collect())
    for t, w in zip(traffic_generator.NORMAL_TYPES, traffic_generator.NORMAL_WEIGHTS):
        assert abs(types[t] / 20000 - w) <= 0.02
    pool = traffic_generator.run_slots(runs, seed=5).collect()
    by_run = defaultdict(list)
    for r in pool:
        by_run[r.run_id].append(r)
    for rs in by_run.values():
        rs.sort(key=lambda r: r.slot)
        prev = 1
        for r in rs:
            assert 1 <= r.pool_size <= 3 and prev <= r.pool_size <= prev + 1
            assert r.pool_size == prev or r.attack
            prev = r.pool_size
    assert abs(sum(r.attack for r in pool) / len(pool) - 0.5) <= 0.02


def test_surge_model_leave_one_out_baseline(spark, sf001):
    import datetime as dt

    hourly = dict(_exact(sf001, """
        SELECT CAST(floor(timestamp / 3600) * 3600 AS BIGINT), count(*)
        FROM (SELECT DISTINCT ON (record_offset) * FROM net_events)
        WHERE event_type = 'LOGIN_FAILED' AND timestamp IS NOT NULL GROUP BY 1"""))
    hours = range(min(hourly), max(hourly) + 3600, 3600)
    slots = defaultdict(list)
    for h in hours:
        t = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=h)
        slots[(t.isoweekday() % 7 + 1, t.hour)].append((h, hourly.get(h, 0)))
    got = {int((r.hour_start - dt.datetime(1970, 1, 1)).total_seconds()): r
           for r in models.failure_surge_model(spark, sf001).collect()}
    for (weekday, hour), members in slots.items():
        for h, x in members:
            others = [y for g, y in members if g != h]
            r = got[h]
            assert (r.weekday, r.hour_of_day, r.failures, r.history) == (weekday, hour, x, len(others))
            if others:
                mean = sum(others) / len(others)
                std = math.sqrt(max(sum(y * y for y in others) / len(others) - mean * mean, 0.0))
                assert abs(r.expected - mean) < 1e-9 and abs(r.stddev - std) < 1e-6
                if std > 0:
                    assert abs(r.z_score - (x - mean) / std) < 1e-6
                    assert r.is_surge == (len(others) >= 2 and (x - mean) / std >= 3.0)


def test_traffic_stream_runs_live(spark):
    import time

    query = (traffic_generator.traffic_stream(spark, seed=3, runs_per_second=5)
             .writeStream.format("memory").queryName("generated_traffic_test").outputMode("append")
             .trigger(processingTime="1 second").start())
    try:
        deadline = time.time() + 60
        while time.time() < deadline:
            time.sleep(2)
            runs = spark.sql("SELECT run_id, count_if(event_type <> 'LOGIN_FAILED') AS normal "
                             "FROM generated_traffic_test GROUP BY run_id").collect()
            if len(runs) >= 5:
                break
        assert len(runs) >= 5 and all(r.normal == 10 for r in runs)
    finally:
        query.stop()
