"""Skew-safe ordered operators against brute force on random inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from failsight.operators.sequences import count_in_range, latest_marked, previous_in_order, running_max_before

EVENTS = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 40), st.booleans()),
                  min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, events):
    rows = [(i, k, float(t), m) for i, (k, t, m) in enumerate(events)]
    return spark.createDataFrame(rows, "id long, k string, t double, m boolean")


@SETTINGS
@given(events=EVENTS, bucket=st.sampled_from([1, 3, 7, 100]))
def test_previous_and_latest_marked(spark, events, bucket):
    df = _frame(spark, events)
    prev = {r.id: r.prev for r in previous_in_order(df, "t", ["k"], bucket, tiebreak=["id"]).collect()}
    marked = {r.id: r.marked_at for r in latest_marked(df, "t", ["k"], bucket, "m", tiebreak=["id"]).collect()}
    for i, (k, t, m) in enumerate(events):
        earlier = [(t2, j) for j, (k2, t2, _) in enumerate(events) if k2 == k and (t2, j) < (t, i)]
        assert prev[i] == (float(max(earlier)[0]) if earlier else None)
        upto = [t2 for j, (k2, t2, m2) in enumerate(events) if k2 == k and m2 and (t2, j) <= (t, i)]
        assert marked[i] == (float(max(upto)) if upto else None)


@SETTINGS
@given(events=EVENTS, bucket=st.sampled_from([1, 3, 7, 100]), width=st.integers(0, 12))
def test_count_in_range(spark, events, bucket, width):
    df = _frame(spark, events)
    probes = df.where("m").select("k", "id", (F.col("t") - F.lit(width)).alias("low"), F.col("t").alias("high"))
    got = {r.id: r["count"] for r in count_in_range(df, probes, "t", ["k"], bucket, "id", "low", "high").collect()}
    want = {i: sum(1 for k2, t2, _ in events if k2 == k and t - width <= t2 <= t)
            for i, (k, t, m) in enumerate(events) if m}
    assert got == want


@SETTINGS
@given(events=EVENTS, bucket=st.sampled_from([1, 3, 100]), fanout=st.sampled_from([2, 5]))
def test_global_running_max(spark, events, bucket, fanout):
    rows = [(i, float(t), float((i * 7919) % 23)) for i, (_, t, _) in enumerate(events)]
    df = spark.createDataFrame(rows, "id long, t double, v double")
    got = {r.id: r.max_before for r in
           running_max_before(df, "t", "v", [], bucket, tiebreak=["id"], fanout=fanout).collect()}
    for i, t, v in rows:
        before = [v2 for j, t2, v2 in rows if (t2, j) < (t, i)]
        assert got[i] == (max(before) if before else None)
