"""Alert times of both clocks equal those of a plain count over all records."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import duckdb
import pytest

from failsight.plans.clocks import alert_latency_by_clock
from tests import reference_json as ref


def plain(records):
    """``records``: (arrival in epoch microseconds, value)."""
    event, arrival = defaultdict(list), defaultdict(list)
    for n, (at, value) in enumerate(records):
        reason, f = ref.parse_event(value)
        if reason in (None, "bad_timestamp") and f["event_type"] == "LOGIN_FAILED":
            arrival[at // 60_000_000 * 60, f["source_ip"]].append((at, n))
            if reason is None:
                event[int(f["timestamp"] // 60) * 60, f["source_ip"]].append((at, n))
    end = lambda key: (key[0] + 60) * 1_000_000
    raised = {"event": {k: max(end(k), sorted(v)[2][0]) for k, v in event.items() if len(v) > 2},
              "arrival": {k: end(k) for k, v in arrival.items() if len(v) > 2}}
    rows, groups = [], {"event": event, "arrival": arrival}
    for clock, other in (("event", "arrival"), ("arrival", "event")):
        of_record = {n: raised[other][k] for k, v in groups[other].items() if k in raised[other] for _, n in v}
        for key, at in raised[clock].items():
            first = min((of_record[n] for _, n in groups[clock][key] if n in of_record), default=None)
            rows.append((clock, *key, len(groups[clock][key]), at, first, None if first is None else (first - at) / 1e6))
    return sorted(rows, key=str)


def micros(t):
    return None if t is None else round((t.astimezone(dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def found(spark, folder):
    return sorted(((r.clock, r.window_start, r.source_ip, r.fail_count, micros(r.raised_at), micros(r.other_raised_at), r.lead_s)
                   for r in alert_latency_by_clock(spark, folder).collect()), key=str)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_alert_latency(spark, request, tables):
    folder = request.getfixturevalue(tables)
    records = duckdb.sql(f"SELECT epoch_us(arrival_ts), value FROM '{folder}/log_records.parquet'").fetchall()
    want = plain(records)
    assert want and found(spark, folder) == want


def test_attacks_that_one_clock_misses(spark, tmp_path):
    # Made up for the test: a slow attack that arrives at once, and a quick one that arrives bit by bit.
    seen = [(7200 + n, 60 * n, "a") for n in range(4)] + [(9000 + 60 * n, 600 + n, "b") for n in range(4)]
    rows = [(n, dt.datetime.fromtimestamp(at, dt.timezone.utc), json.dumps({"source_ip": ip, "event_type": "LOGIN_FAILED", "timestamp": t}))
            for n, (at, t, ip) in enumerate(seen)]
    (spark.createDataFrame(rows, "record_offset long, arrival_ts timestamp, value string")
     .selectExpr("*", "'network.logs' AS topic", "0 AS partition", "CAST(NULL AS STRING) AS record_key")
     .write.parquet(f"{tmp_path}/log_records.parquet"))
    want = plain([(at * 1_000_000, value) for (at, _, _), (_, _, value) in zip(seen, rows)])
    assert [(r[0], r[2], r[5]) for r in want] == [("arrival", "a", None), ("event", "b", None)]
    assert found(spark, str(tmp_path)) == want
