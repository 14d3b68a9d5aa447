from __future__ import annotations

import os

from failsight.__main__ import main, resolve
from failsight.plans import detection
from failsight.streaming import jobs


def test_resolve_names():
    assert resolve("detection.detect_brute_force_history") is detection.detect_brute_force_history
    assert resolve("streaming.jobs.live_failure_counter") is jobs.live_failure_counter


def test_cli_writes_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "alerts")
    assert main(["detection.password_spray_detection", sf0001, out, "--param", "min_users=2"]) == 0
    assert os.path.isdir(out)
    want = detection.password_spray_detection(spark, sf0001, min_users=2).count()
    assert spark.read.parquet(out).count() == want > 0
