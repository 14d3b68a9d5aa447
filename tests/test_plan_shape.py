"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from failsight.plans import detection, event_topic, failure_reports


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_detector_plan_is_jvm_only_with_pushdown(spark, sf001, capsys):
    plan = _plan(detection.detect_brute_force_history(spark, sf001), capsys)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "EqualTo(event_type,LOGIN_FAILED)" in plan
    assert "ReadSchema: struct<record_offset:bigint,timestamp:double,source_ip:string,event_type:string>" in plan
    # One shuffle drops landing copies, one groups the windows.
    assert len(re.findall(r"^\(\d+\) Exchange\b", plan, re.M)) == 2
    assert "SortAggregate" not in plan


def test_daily_top_k_limits_before_the_shuffle(spark, sf001, capsys):
    plan = _plan(failure_reports.top_attackers_daily(spark, sf001), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_event_json_is_parsed_once_per_record(spark, sf001, capsys):
    plan = _plan(event_topic.rejected_record_summary(spark, sf001), capsys)
    filters = [block for block in plan.split("\n\n") if block.lstrip().startswith("(") and "Filter" in block.split("\n")[0]]
    assert filters and all("from_json" not in block for block in filters)
    assert "Generate" in plan


def test_bounded_broadcast_checks_size(spark, capsys):
    from failsight.operators.joins import bounded_broadcast

    big = spark.range(50).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(big.join(bounded_broadcast(small, max_rows=10), "k"), capsys)
        assert "BroadcastHashJoin" not in _plan(big.join(bounded_broadcast(big.select("k"), max_rows=10), "k"), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_consumer_lag_does_not_shuffle_topic_records(spark, sf001, capsys):
    plan = _plan(event_topic.consumer_lag(spark, sf001), capsys)
    assert "BroadcastHashJoin" in plan
    assert re.search(r"record_offset#\d+L? >= position#\d+L?", plan)
